"""Tests for streaming jobs across micro-batches, restarts and mapping changes."""

import uuid
from pathlib import Path

import pytest

from tallybridge.errors import ConfigurationError
from tallybridge.plans.mappings.imports import mapping_import_csv
from tallybridge.storage.folders import Folder
from tallybridge.storage.tables import Table, list_live_versions
from tallybridge.streaming import change_pull, deliveries, indicator_store, submissions
from tallybridge.streaming.mappings import LiveMappings
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.rows import (
    BUDGET_MAPPINGS,
    make_event,
    make_indicator,
    make_landed_file,
    time_after_noon,
    submission,
    make_value_mapping,
)
from tests.support.tables import NOON, read_sorted_rows, write_rows


@pytest.fixture
def land(tmp_path):
    """Return a helper that writes rows to a new file in a table's inbox and returns the inbox path."""

    def add_file(table_name, *rows):
        write_rows(tmp_path / table_name / f"{uuid.uuid4()}.parquet", table_name, rows)
        return str(tmp_path / table_name)

    return add_file


def test_intake_writes_exactly_once_despite_crash_and_redeliveries(
    spark, data, land, out
):
    data_dir = data(code_mappings=[make_value_mapping("a", "A")])
    inbox = land("submissions", submission(1, {"a": 1}), {"submission_id": 2})
    with crashing(submissions, "append_new", on_call=3):
        submissions.run_intake(spark, data_dir, out, inbox_dir=inbox)
    land("submissions", submission(1, {"a": 1}), {"submission_id": 2}, submission(3))
    result = submissions.run_intake(spark, data_dir, out, inbox_dir=inbox)
    expected = [(1, "queued", 1), (2, "invalid_json", None), (3, "queued", 0)]
    assert (
        collect_sorted_rows(result, "submission_id", "status", "n_values") == expected
    )
    written = [
        read_sorted_rows(f"{out}/{name}", "submission_id")
        for name in ("payloads", "rejects", "status_events")
    ]
    assert written == [[1, 3], [2], [1, 2, 3]]


def test_intake_reloads_mappings_and_tolerates_corrupt_mapping_table(
    spark, data, land, out, monkeypatch
):
    data_dir = data(code_mappings=[make_value_mapping("a", "A")])
    path = Path(data_dir, "code_mappings.parquet")
    mapping_updates = [
        lambda: write_rows(
            path,
            "code_mappings",
            [make_value_mapping("a", "A"), make_value_mapping("b", "B")],
        ),
        # Simulate a corrupt mapping table.
        lambda: path.write_text("not Parquet"),
        lambda: None,
    ]
    ingest_batch = submissions.take_in

    def ingest_batch_and_update_mappings(*args):
        ingest_batch(*args)
        mapping_updates.pop(0)()

    monkeypatch.setattr(submissions, "take_in", ingest_batch_and_update_mappings)
    for submission_id in (1, 2, 3):
        inbox = land("submissions", submission(submission_id, {"a": 1, "b": 2}))
    result = submissions.run_intake(
        spark, data_dir, out, inbox_dir=inbox, files_per_batch=1
    )
    assert collect_sorted_rows(result, "n_values") == [1, 2, 2]


def test_live_mappings_refresh_after_import(spark, data):
    data_dir = data(
        code_mappings=[make_value_mapping("a", "A")],
        landed_files=[make_landed_file("mapping_csv", "code\nb")],
    )
    mappings = LiveMappings(spark, data_dir)
    mapping_import_csv(spark, data_dir, data_dir)
    assert collect_sorted_rows(mappings.current(), "code") == ["a", "b"]


def test_status_counts_late_and_redelivered_events_once_after_crash(spark, land, out):
    inbox = land("submission_events", make_event(2, 1, "retry", "queued", minutes=5))
    deliveries.run_status(spark, inbox, out)
    land(
        "submission_events",
        make_event(2, 1, "retry", "queued", minutes=5),
        make_event(3, 1, status="failed", minutes=-99_999),
    )
    with crashing(Table, "upsert"):
        deliveries.run_status(spark, inbox, out)
    assert collect_sorted_rows(deliveries.run_status(spark, inbox, out)) == [
        (1, "queued", 2, time_after_noon(minutes=5), 2, 1)
    ]


def test_batch_with_existing_and_new_id_updates_only_their_state(
    spark, land, out, monkeypatch
):
    progress_reports = []
    run_stream = deliveries.run_stream
    monkeypatch.setattr(
        deliveries,
        "run_stream",
        lambda *args: progress_reports.extend(run_stream(*args)),
    )
    inbox = land(
        "submission_events",
        *(make_event(n, n // 2, status="SUCCESS") for n in range(2000)),
    )
    deliveries.run_status(spark, inbox, out, state_partitions=2)
    redelivered = make_event(0, 0, status="SUCCESS")
    late = make_event(2000, 0, "retry", minutes=-999_999)
    land("submission_events", redelivered, late, make_event(2001, 5000))
    statuses = deliveries.run_status(spark, inbox, out)
    assert (
        collect_sorted_rows(statuses.filter("submission_id = 0"))
        == [(0, "SUCCESS", 1, NOON, 3, 1)]
        and statuses.count() == 1001
    )
    assert progress_reports[-1].numInputRows == 3
    state_metrics = sorted(
        (state.numRowsTotal, state.numRowsUpdated)
        for state in progress_reports[-1].stateOperators
    )
    assert state_metrics == [(1001, 2), (2002, 2)]
    assert read_sorted_rows(
        list_live_versions(Folder(spark, out) / "submission_status")[-1].path,
        "submission_id",
    ) == [0, 5000]


def test_overdue_entry_is_retracted_when_on_time_result_arrives(spark, land, out):
    submissions_dir = land(
        "submissions", *map(submission, (1, 2, 3)), {"submission_id": 4}
    )
    events_dir = land(
        "submission_events",
        make_event(1, 1, minutes=16),
        make_event(2, 2, "retry"),
        make_event(3, 5, minutes=99),
    )

    def run_overdue_check(**options):
        result = deliveries.run_overdue_watch(
            spark, submissions_dir, events_dir, out, state_partitions=2, **options
        )
        return collect_sorted_rows(result, "submission_id", "state")

    assert run_overdue_check() == [(1, "late"), (2, "unanswered"), (3, "unanswered")]
    land(
        "submission_events", make_event(4, 1, minutes=15), make_event(5, 2, minutes=-1)
    )
    land("submissions", submission(5), submission(1))
    assert run_overdue_check() == [(3, "unanswered"), (5, "late")]
    assert run_overdue_check(as_of=time_after_noon(minutes=15)) == []


def test_older_pull_does_not_overwrite_indicator_store(spark, data, land, out):
    data_dir = data(code_mappings=BUDGET_MAPPINGS)
    inbox = land(
        "indicator_projections",
        make_indicator(q1_actual_target="new"),
        make_indicator(vote_code="?"),
    )
    with crashing(Table, "upsert"):
        indicator_store.run_indicator_sync(spark, data_dir, out, inbox_dir=inbox)
    stale_row = make_indicator(
        row_id=3,
        pulled_at=time_after_noon(days=-1),
        q1_actual_target="old",
        q1_reason="why",
    )
    land("indicator_projections", stale_row)
    store = indicator_store.run_indicator_sync(spark, data_dir, out, inbox_dir=inbox)
    assert collect_sorted_rows(store, "value", "comment", "row_id") == [
        ("new", "why", 1)
    ]
    assert read_sorted_rows(f"{out}/quarantine", "row_id", "reason") == [
        (2, "unmapped_vote")
    ]


def test_indicator_sync_fails_to_start_with_conflicting_mappings(
    spark, data, land, out
):
    data_dir = data(code_mappings=[*BUDGET_MAPPINGS, {"what": "de", "code": "i1"}])
    with pytest.raises(ConfigurationError):
        indicator_store.run_indicator_sync(
            spark,
            data_dir,
            out,
            inbox_dir=land("indicator_projections", make_indicator()),
        )


def test_pull_changes_writes_only_new_events(spark, land, out):
    def list_output_files():
        return set(Path(out).glob("*changes/*"))

    event_with_ts = {"event_id": 1, "ts": time_after_noon(minutes=14)}
    event_without_ts = {"event_id": 2}
    inbox = land("events", event_with_ts, event_without_ts)
    change_pull.pull_changes(spark, inbox, out)
    files_before = list_output_files()
    change_pull.pull_changes(spark, inbox, out)
    assert list_output_files() == files_before
    land(
        "events",
        event_with_ts,
        event_without_ts,
        {"event_id": 3, "ts": time_after_noon(minutes=15)},
        {"event_id": 1, "ts": NOON},
    )
    windows = change_pull.pull_changes(spark, inbox, out)
    assert collect_sorted_rows(windows) == [
        (NOON, None, 2, time_after_noon(minutes=14)),
        (time_after_noon(minutes=15), None, 1, time_after_noon(minutes=15)),
    ]
    assert read_sorted_rows(f"{out}/untimed_changes", "event_id") == [2]
