"""Tests for the query plan properties that let jobs scale to large tables."""

import inspect

import pytest

from tallybridge.jobs import JOBS
from tallybridge.plans.budget.indicators import indicator_sync
from tallybridge.plans.budget.outturns import outturn_sync
from tallybridge.plans.relay.admin import clear_requests
from tallybridge.plans.relay.schedules import cron_firings
from tallybridge.plans.submissions.accounts import search_accounts
from tallybridge.plans.submissions.intake import submission_errors
from tallybridge.plans.submissions.log import submission_log_page
from tallybridge.plans.submissions.value_sets import submission_values_by_uid
from tallybridge.plans.tracker.documents import project_field_values
from tallybridge.plans.tracker.validation import entity_validation
from tests.support.plans import explain_plan
from tests.support.recording import scalable_plans
from tests.test_results import (
    REFERENCE_IMPLEMENTATIONS,
    REFERENCE_SQL,
    run_with_plan_checks,
)


def has_unchecked_plans(job):
    """Return whether the job needs only the sample tables and is not covered by the result tests."""
    parameters = inspect.signature(job).parameters
    required = [
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and job not in {
        *REFERENCE_SQL,
        *REFERENCE_IMPLEMENTATIONS,
        search_accounts,
        clear_requests,
    }


@pytest.mark.parametrize(
    "job", list(filter(has_unchecked_plans, JOBS)), ids=lambda job: job.__name__
)
def test_remaining_jobs_avoid_cross_joins_broadcast_hints_and_row_wise_udfs(
    spark, sample, job
):
    run_with_plan_checks(job, spark, sample)


@pytest.mark.parametrize(
    ("sync", "source", "options"),
    [
        (outturn_sync, "budget_outturns", {"vote": "V007"}),
        (indicator_sync, "indicator_projections", {}),
    ],
)
def test_sync_scans_source_once_with_filter_pushdown(
    spark, sample, sync, source, options
):
    plans = []
    with scalable_plans(spark, plans) as check_plan:
        check_plan(sync(spark, sample, fiscal_year="2024-2025", **options))
    [plan] = [plan for plan in plans if f"{source}.parquet" in plan]
    assert (
        plan.count(f"{source}.parquet") == 1
        and "EqualTo(fiscal_year,2024-2025)" in plan
    )
    assert ("EqualTo(vote_code,V007)" in plan) == bool(options)
    assert "item_description" not in plans[-1] and "indicator_name" not in plans[-1]


@pytest.mark.parametrize("job", [submission_errors, submission_values_by_uid])
def test_bodies_are_parsed_once(spark, sample, job):
    assert explain_plan(job(spark, sample)).count("from_json") == 1


def test_log_page_uses_top_k_and_prunes_response_column(spark, sample):
    plan = explain_plan(submission_log_page(spark, sample))
    assert "TakeOrderedAndProject" in plan and "response" not in plan


def test_validation_scans_entities_once(spark, sample):
    assert (
        explain_plan(entity_validation(spark, sample)).count("tracked_entities.parquet")
        == 1
    )


@pytest.mark.parametrize("job", [cron_firings, project_field_values])
def test_row_wise_jobs_do_not_shuffle(spark, sample, job):
    assert "Exchange" not in explain_plan(job(spark, sample))
