"""Check each job's full output against a reference on sample, corrupted and empty tables."""

import pytest

from tallybridge.plans import json_faults
from tallybridge.plans.budget import (
    delivery,
    indicators,
    outturns,
    reports,
    resync,
    scans,
    value_store,
)
from tallybridge.plans.budget import sql as budget_sql
from tallybridge.plans.feeds import cache, changes, year_cache
from tallybridge.plans.feeds import sql as feed_sql
from tallybridge.plans.hierarchy import (
    change_requests,
    definitions,
    geometry,
    load,
    metadata,
    paced_delivery,
    provisioning,
    reporting,
    tree,
)
from tallybridge.plans.hierarchy import sql as hierarchy_sql
from tallybridge.plans.mappings import export, imports, upkeep
from tallybridge.plans.mappings import sql as mapping_sql
from tallybridge.plans.relay import (
    admin,
    dispatch,
    drain,
    enqueue,
    payloads,
    schedules,
    servers,
)
from tallybridge.plans.relay import sql as relay_sql
from tallybridge.plans.submissions import (
    intake,
    log,
    purge,
    push,
    replies,
    retention,
    retries,
    value_sets,
)
from tallybridge.plans.submissions import sql as submission_sql
from tallybridge.plans.tracker import documents, rules, sync, validation
from tallybridge.plans.tracker import sql as tracker_sql
from tallybridge.streaming import change_pull, deliveries, indicator_store, submissions
from tallybridge.streaming import sql as stream_sql
from tests.brute_force import hierarchy, mappings, relay, snapshots, tracker
from tests.brute_force import json_faults as faults_by_hand
from tests.brute_force import submissions as reports_by_hand
from tests.support.compare import assert_same_rows
from tests.support.recording import scalable_plans
from tests.support.tables import LazyTables, run_sql, get_sample_dir

REFERENCE_SQL = {
    upkeep.mapping_duplicate_keys: mapping_sql.CLASHING_CODES,
    upkeep.mapping_search: mapping_sql.BUDGET_ELEMENT_MAPPINGS,
    upkeep.unmapped_codes: mapping_sql.UNMAPPED_CODES,
    export.mapping_export: mapping_sql.EXPORTED_MAPPINGS,
    outturns.outturn_sync: budget_sql.OUTTURN_VALUES,
    outturns.outturn_batch_payloads: budget_sql.UNIT_BATCHES,
    value_store.data_value_merge: budget_sql.LATEST_CELLS,
    reports.outturn_dimension_totals: budget_sql.DIMENSION_TOTALS,
    reports.budget_absorption: budget_sql.ABSORPTION,
    indicators.indicator_sync: budget_sql.INDICATOR_VALUES,
    delivery.indicator_send_params: budget_sql.SEND_PARAMS,
    delivery.value_push_delivery: budget_sql.FIRST_DELIVERY_OUTCOMES,
    changes.change_feed_pages: feed_sql.CHANGE_PAGES,
    year_cache.year_snapshot_cache: feed_sql.CACHED_RECORDS,
    log.submission_log_state: submission_sql.LOG_ENTRIES,
    log.submission_log_page: submission_sql.SUCCESSFUL_LOG_PAGE,
    log.submission_daily_status: submission_sql.DAILY_STATUS_COUNTS,
    purge.submission_log_purge: submission_sql.PURGE_COUNTS,
    retention.log_retention: submission_sql.RETAINED_PARTITIONS,
    retries.submission_retry_candidates: submission_sql.FAILED_SUBMISSIONS,
    rules.program_rule_rows: tracker_sql.RULE_USAGE,
    validation.entity_option_check: tracker_sql.OPTION_CHECKS,
    validation.entity_attribute_gaps: tracker_sql.ATTRIBUTE_GAPS,
    documents.project_indicator_targets: tracker_sql.INDICATOR_TARGETS,
    tree.unit_parent_check: hierarchy_sql.PARENT_CHECKS,
    tree.unit_children_and_groups: hierarchy_sql.CHILDREN_AND_GROUPS,
    tree.unit_ancestors: hierarchy_sql.ANCESTORS,
    tree.named_district_units: hierarchy_sql.DISTRICT_UNITS,
    metadata.hierarchy_sync: hierarchy_sql.OBJECTS_SENT,
    enqueue.request_enqueue: relay_sql.ENQUEUED_REQUESTS,
    enqueue.request_blacklist_filter: relay_sql.UNLISTED_REQUESTS,
    admin.request_clear: relay_sql.REQUESTS_AFTER_CLEARING,
    admin.request_list_query: relay_sql.MOST_RETRIED_REQUESTS,
    dispatch.request_dispatch_check: relay_sql.DISPATCH_CHECKS,
    dispatch.request_dependency_chains: relay_sql.DEPENDENCY_CHAINS,
    dispatch.batch_first_error: relay_sql.FIRST_ERRORS,
    servers.server_allowed_traffic: relay_sql.ALLOWED_TRAFFIC,
    schedules.schedules_due: relay_sql.DUE_SCHEDULES,
    change_pull.stream_change_pull: stream_sql.CHANGE_WINDOWS,
    deliveries.stream_submission_status: stream_sql.CURRENT_STATUSES,
    indicator_store.stream_indicator_sync: stream_sql.INDICATOR_STORE,
}

# Maps each reference module to the jobs for which it defines a brute-force function of the same name.
_JOBS_BY_REFERENCE_MODULE = {
    faults_by_hand: [json_faults.json_faults],
    reports_by_hand: [
        intake.submission_intake,
        intake.submission_errors,
        value_sets.submission_value_sets,
        value_sets.submission_values_by_uid,
        push.submission_push,
        replies.push_acceptance,
        replies.import_totals,
        replies.import_conflicts,
        replies.import_response_errors,
        replies.submission_reconciliation,
        retries.submission_requeue_batches,
        submissions.stream_submission_intake,
        deliveries.stream_overdue_submissions,
    ],
    snapshots: [
        scans.outturn_snapshot_scan,
        scans.indicator_snapshot_scan,
        scans.indicator_snapshot_values,
        scans.outcome_snapshot_scan,
        scans.budget_code_lists,
        scans.outturn_pattern_values,
        cache.snapshot_cache_index,
    ],
    mappings: [
        imports.mapping_import_csv,
        imports.mapping_import_sheet,
        imports.mapping_upsert,
        resync.mapping_import_resync,
        resync.skipped_lines_current,
        upkeep.mapping_suggestions,
    ],
    tracker: [
        validation.entity_validation,
        validation.entity_value_types,
        validation.option_normalisation,
        documents.project_field_values,
        sync.project_entity_match,
        sync.project_tracker_payloads,
        sync.project_attribute_changes,
        sync.project_sync,
    ],
    hierarchy: [
        geometry.unit_geometry_outlines,
        geometry.facility_covering_units,
        geometry.facility_inside_parent,
        metadata.unit_payloads,
        definitions.unit_revision_diff,
        definitions.unit_patch_operations,
        definitions.unit_patch_apply,
        load.org_unit_load,
        provisioning.hierarchy_provisioning,
        paced_delivery.hierarchy_paced_delivery,
        change_requests.unit_change_requests,
        reporting.reporting_completeness,
        reporting.hierarchy_value_rollup,
    ],
    relay: [
        payloads.request_json_validity,
        payloads.payload_value_rows,
        payloads.aggregate_payload_errors,
        payloads.tracker_payload_errors,
        payloads.tracker_response_objects,
        payloads.relay_import_totals,
        dispatch.copy_retry_reset,
        schedules.async_job_poll,
        schedules.cron_firings,
        schedules.cron_schedules_due,
        servers.server_registry_upsert,
        drain.relay_queue_drain,
    ],
}
REFERENCE_IMPLEMENTATIONS = {
    job: getattr(module, job.__name__)
    for module, jobs in _JOBS_BY_REFERENCE_MODULE.items()
    for job in jobs
}

# Columns with implementation-specific text. These are covered by other tests.
IGNORED_COLUMNS = {
    intake.submission_intake: ["task_id"],
    validation.entity_validation: ["message"],
}


def run_with_plan_checks(job, spark, data_dir):
    """Run the job and return its result. On the sample tables, also check all of its query plans."""
    if data_dir != get_sample_dir("sf0.01"):
        return job(spark, data_dir)
    with scalable_plans(spark) as check_plan:
        return check_plan(job(spark, data_dir))


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_result_matches_reference_sql(spark, any_data, job):
    result_df = run_with_plan_checks(job, spark, any_data)
    expected_columns, expected_rows = run_sql(REFERENCE_SQL[job], any_data)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS, ids=lambda job: job.__name__)
def test_result_matches_reference_implementation(spark, any_data, job):
    result_df = run_with_plan_checks(job, spark, any_data).drop(
        *IGNORED_COLUMNS.get(job, ())
    )
    assert_same_rows(
        result_df.collect(), REFERENCE_IMPLEMENTATIONS[job](LazyTables(any_data))
    )
