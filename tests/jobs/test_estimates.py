"""Compare sketch estimates with exact results and evaluate the failure model on held-out submissions."""

import math
import random
from datetime import date, datetime
from statistics import mean

import pytest

from tallybridge.plans.submissions import estimates
from tallybridge.plans.submissions.failure_model import delivery_failure_model
from tests.brute_force.common import group_rows, deduplicate
from tests.brute_force.submissions import get_first_results, valid
from tests.support.compare import collect_sorted_rows
from tests.support.rows import make_event, time_after_noon, submission
from tests.support.tables import LazyTables, get_sample_dir

MAY = datetime(2025, 5, 1)


def test_approx_reporting_units_are_within_five_percent(spark, any_data):
    reports = [
        (body["dataSet"], month, body["orgUnit"])
        for submission_row, body in valid(LazyTables(any_data))
        for month in (submission_row["received_at"].date().replace(day=1), None)
    ]
    exact_groups = group_rows(reports, lambda report: report[:2])
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimates.approx_reporting_units(spark, any_data)
        )
    }
    assert actual.keys() == exact_groups.keys()
    for key, group in exact_groups.items():
        assert actual[key] == (
            len(group),
            pytest.approx(len(set(group)), rel=0.05, abs=2),
        )


def test_stored_sketches_merge_without_source_submissions(spark, data, out, table):
    sketches = []
    for start_id in (0, 10_000):
        submissions = [
            submission(n, unit=f"U{n:010}") for n in range(start_id, start_id + 20_000)
        ]
        estimates.approx_reporting_units(spark, data(submissions=submissions), out)
        sketches.append(table("unit_sketches"))
    merged_df = estimates.estimate_reporting_units(sketches[0].union(sketches[1]))
    expected = [
        (month, 40_000, pytest.approx(30_000, rel=0.05))
        for month in (None, date(2025, 3, 1))
    ]
    assert (
        collect_sorted_rows(merged_df, "month_start", "n_submissions", "approx_units")
        == expected
    )


def assert_latencies_within_rank_error(spark, data_dir):
    tables = LazyTables(data_dir)
    first_results = get_first_results(tables)
    submissions_with_results = (
        row
        for row in deduplicate(tables["submissions"], "submission_id")
        if row["submission_id"] in first_results
    )
    by_sender = group_rows(submissions_with_results, lambda row: row["sender"])
    actual = {
        row[0]: row[1:]
        for row in estimates.approx_delivery_latency(spark, data_dir).collect()
    }
    assert actual.keys() == by_sender.keys()
    for sender, (n, *quantiles) in actual.items():
        latencies = sorted(
            first_results[row["submission_id"]]["event_at"] - row["received_at"]
            for row in by_sender[sender]
        )
        assert n == len(latencies)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * n), 1)
            max_rank = min(math.ceil((probability + 0.005) * n), n)
            assert (
                latencies[min_rank - 1].total_seconds()
                <= estimate
                <= latencies[max_rank - 1].total_seconds()
            )


def test_latency_quantiles(spark, any_data):
    assert_latencies_within_rank_error(spark, any_data)


def test_latency_quantiles_for_sender_exceeding_exact_sketch_capacity(spark, data):
    rng = random.Random(6)
    events = [
        make_event(n, n, minutes=rng.lognormvariate(0, 2) - 0.1) for n in range(60_000)
    ]
    submissions = [{"submission_id": n, "sender": "busy"} for n in range(60_000)]
    assert_latencies_within_rank_error(
        spark, data(submissions=submissions, submission_events=events)
    )


def area_under_roc(scores_and_labels):
    positive_scores, negative_scores = (
        [score for score, failed in scores_and_labels if failed is label]
        for label in (True, False)
    )
    return mean(
        sum((pos > neg) + (pos == neg) / 2 for neg in negative_scores)
        / len(negative_scores)
        for pos in positive_scores
    )


def test_model_outperforms_sender_failure_rate_baseline_on_holdout(spark, out, table):
    data_dir = get_sample_dir("sf0.1")
    tables = LazyTables(data_dir)
    labels = {
        key: result["status"] in ("failed", "ERROR")
        for key, result in get_first_results(tables).items()
    }
    submissions = {row["submission_id"]: row for row in tables["submissions"]}
    train_ids = [
        key
        for key in submissions.keys() & labels.keys()
        if submissions[key]["received_at"] < MAY
    ]
    by_sender = group_rows(train_ids, lambda key: submissions[key]["sender"])
    failure_rates = {
        sender: mean(map(labels.get, keys)) for sender, keys in by_sender.items()
    }
    failure_rates[None] = mean(map(labels.get, train_ids))

    predictions = collect_sorted_rows(delivery_failure_model(spark, data_dir, out))
    assert [row[:2] for row in predictions] == sorted(
        (k, labels.get(k)) for k in submissions if submissions[k]["received_at"] >= MAY
    )
    labelled = [row for row in predictions if row[1] is not None]
    model_auc = area_under_roc([(risk, failed) for _, failed, risk in labelled])
    baseline_auc = area_under_roc(
        [
            (failure_rates[submissions[key]["sender"]], failed)
            for key, failed, _ in labelled
        ]
    )
    assert model_auc > baseline_auc
    assert mean(row[2] for row in labelled) == pytest.approx(
        mean(row[1] for row in labelled), abs=0.02
    )
    reported_aucs = dict(
        collect_sorted_rows(table("model_quality"), "scorer", "area_under_roc")
    )
    assert reported_aucs == pytest.approx(
        {"risk": model_auc, "baseline": baseline_auc}, abs=1e-3
    )


def test_risk_scores_have_no_label_leakage(spark, data):
    senders = ["a", "b", None]
    submissions = [
        submission(n, sender=senders[n % 3], received_at=time_after_noon(days=n))
        for n in range(70)
    ]
    submissions.append(
        {"submission_id": 70, "sender": "new", "received_at": MAY, "body": None}
    )
    train_events = [
        make_event(n, n, status="failed" if n % 3 == 0 or n % 7 == 0 else None)
        for n in range(50)
    ]
    runs = [
        collect_sorted_rows(
            delivery_failure_model(
                spark, data(submissions=submissions, submission_events=events)
            ).drop("failed")
        )
        for events in (
            train_events,
            train_events + [make_event(n, n, status="ERROR") for n in range(52, 71)],
        )
    ]
    assert runs[0] == runs[1]
    assert len(runs[0]) == 19 and all(0 <= risk <= 1 for _, risk in runs[0])


@pytest.mark.parametrize(
    "events", [[], [make_event(1, 1, status="failed")]], ids=["no_label", "one_label"]
)
def test_risk_is_constant_with_fewer_than_two_classes(spark, data, events):
    submissions = [
        submission(1, sender="a"),
        submission(2, sender="a", received_at=MAY),
        submission(3, received_at=MAY),
    ]
    first_risk, second_risk = collect_sorted_rows(
        delivery_failure_model(
            spark, data(submissions=submissions, submission_events=events)
        ),
        "risk",
    )
    assert 0 <= first_risk == second_risk <= 1
