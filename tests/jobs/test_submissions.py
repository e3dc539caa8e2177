"""Tests for submission intake, the worker, and submission log maintenance."""

import json
from datetime import date
from pathlib import Path

import pytest

from tallybridge.errors import ConfigurationError
from tallybridge.plans.submissions import (
    accounts,
    intake,
    log,
    purge,
    push,
    retries,
    value_sets,
)
from tallybridge.sources.schemas import SCHEMAS
from tallybridge.sources.tables import get_log_table, read_table
from tallybridge.storage.dated_tables import DatePartitionedTable
from tallybridge.storage.folders import Folder
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.rows import (
    DATA_SET,
    UNIT,
    make_event,
    make_landed_file,
    time_after_noon,
    submission,
    make_value_mapping,
)
from tests.support.tables import NOON, read_json_lines, read_sorted_rows

MAPPINGS = [make_value_mapping("a", "ElementA")]


def test_intake_logs_each_submission_once_and_stores_rejects_with_errors(
    spark, data, out
):
    submissions = [
        submission(1),
        submission(1),
        submission(2, period="2025-01"),
        {"submission_id": 3, "body": "[]"},
    ]
    first_df = intake.submission_intake(spark, data(submissions=submissions), out)
    second_df = intake.submission_intake(
        spark, data(submissions=[*submissions, submission(4)]), out
    )
    queued_rows = read_sorted_rows(f"{out}/queued", "submission_id", "task_id")
    assert queued_rows == collect_sorted_rows(
        second_df.filter("status = 'queued'"), "submission_id", "task_id"
    )
    assert collect_sorted_rows(first_df, "submission_id", "task_id") == [
        queued_rows[0],
        (2, None),
        (3, None),
    ]
    assert len({task_id for _, task_id in queued_rows}) == 2
    assert read_sorted_rows(f"{out}/rejects", "submission_id", "body", "errors") == [
        (2, submissions[2]["body"], [{"field": "period", "problem": "pattern"}]),
        (3, "[]", [{"field": "body", "problem": "not_object"}]),
    ]


def test_worker_posts_each_value_set_once_after_crash(spark, data, out):
    submissions = [submission(1, {"a": 1.50, "unknown": 2}), {"submission_id": 2}]
    data_dir = data(submissions=submissions, code_mappings=MAPPINGS)
    with crashing(value_sets, "post_payloads"):
        value_sets.submission_value_sets(spark, data_dir, out, run_time=NOON)
    for _ in range(2):
        value_sets.submission_value_sets(
            spark, data_dir, out, run_time=time_after_noon(days=1)
        )
    payload = {
        "dataSet": DATA_SET,
        "completeDate": "2025-03-10",
        "period": "202501",
        "orgUnit": UNIT,
    }
    payload["dataValues"] = [{"dataElement": "ElementA", "value": "1.5"}]
    assert [
        (line["submission_id"], line["payload"])
        for line in read_json_lines(f"{out}/outbox")
    ] == [(1, payload)]
    assert list(map(json.loads, read_sorted_rows(f"{out}/payload_log", "payload"))) == [
        payload
    ]


def test_worker_treats_keys_as_element_ids_with_uid_scheme(spark, data):
    data_dir = data(
        submissions=[submission(1, {"a": 1, "ElementA": 2})], code_mappings=MAPPINGS
    )
    assert collect_sorted_rows(
        value_sets.submission_value_sets(spark, data_dir, scheme="uid"), "value"
    ) == ["2"]


def test_push_logs_every_attempt_and_retries_only_failures(spark, data, out):
    data_dir = data(
        submissions=[submission(1, {"a": 1}), submission(2)], code_mappings=MAPPINGS
    )
    push.submission_push(spark, data_dir, out, run_time=NOON, n_senders=1)
    outcomes_df = push.submission_push(
        spark, data_dir, out, run_time=time_after_noon(hours=1), n_senders=1
    )
    assert collect_sorted_rows(outcomes_df, "outcome", "n_attempts") == [
        ("delivered", 1),
        ("failed", 2),
    ]
    assert len(read_json_lines(f"{out}/pushed_sets")) == 1
    entries_df = log.build_log_entries(read_table(spark, out, "submission_events"))
    assert collect_sorted_rows(entries_df, "status", "last_attempt_at") == [
        ("failed", time_after_noon(hours=1)),
        ("success", NOON),
    ]


def test_incremental_merge_with_replayed_events_matches_full_rebuild(spark, rough, out):
    events_df = read_table(spark, rough, "submission_events")
    for batch_df in map(
        events_df.where, ("hash(event_id) < 0", "hash(event_id) >= 0", "event_id < 99")
    ):
        merged_df = log.merge_events(batch_df, Folder(spark, out))
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        log.build_log_entries(events_df)
    )


@pytest.mark.parametrize(
    ("filters", "ids"),
    [
        ({}, [1, 2, 3]),
        ({"status": "failed"}, [2]),
        ({"task_id": "t"}, [1]),
        ({"submission_id": 3}, [3]),
        ({"submitted_at": NOON}, [1]),
        ({"from_date": date(2025, 3, 11)}, [2, 3]),
        ({"to_date": date(2025, 3, 11)}, [1, 2]),
        ({"page": -1, "page_size": 1}, [3]),
        ({"page_size": 0}, [1, 2, 3]),
    ],
)
def test_log_filters_are_optional(spark, data, filters, ids):
    events = [
        make_event(1, 1, "queued", task_id="t"),
        make_event(2, 2, status="failed", minutes=720),
        make_event(3, 3, minutes=721),
    ]
    assert (
        collect_sorted_rows(
            log.search_log(spark, data(submission_events=events), **filters),
            "submission_id",
        )
        == ids
    )


def test_account_filters_are_optional(spark, out):
    # Synthetic test accounts.
    rows = [
        (1, "U1", "a", "a@example.invalid", True, False),
        (2, "U2", "b", None, False, True),
    ]
    spark.createDataFrame(rows, SCHEMAS["accounts"]).write.parquet(
        f"{out}/accounts.parquet"
    )
    assert collect_sorted_rows(
        accounts.search_accounts(spark, out), "item_no", "account_id", "total"
    ) == [(1, 2, 2), (2, 1, 2)]
    filters = dict(
        account_id=1,
        uid="U1",
        username="a",
        email="a@example.invalid",
        active=True,
        admin=False,
    )
    for name, value in filters.items():
        assert collect_sorted_rows(
            accounts.search_accounts(spark, out, **{name: value}), "account_id", "total"
        ) == [(1, 1)]


@pytest.fixture
def old_and_new(data):
    """Create an old submission with a recent event, a recent submission with an old event, and two orphaned events."""
    events = [
        make_event(1, 1, minutes=5),
        make_event(2, 2, minutes=-5),
        make_event(3, 9, minutes=-1),
        make_event(4, 9),
    ]
    return data(
        submissions=[
            submission(1, received_at=time_after_noon(seconds=-1)),
            submission(2),
        ],
        submission_events=events,
    )


@pytest.mark.parametrize(
    ("step", "call"), [("append", 2), ("delete", 1), ("delete", 2)]
)
def test_purge_recovers_from_crash_and_is_idempotent(
    spark, old_and_new, out, table, step, call
):
    with crashing(DatePartitionedTable, step, call):
        purge.purge_log(spark, old_and_new, out, cutoff=NOON)
    purge.purge_log(spark, old_and_new, out, cutoff=NOON)
    assert set(
        collect_sorted_rows(
            purge.purge_log(spark, old_and_new, out, cutoff=NOON.isoformat()),
            "n_deleted",
        )
    ) == {0}
    assert collect_sorted_rows(table("submissions"), "submission_id") == [2]
    assert collect_sorted_rows(table("submission_events"), "event_id") == [2, 4]
    assert read_table(spark, old_and_new, "submissions").count() == 2


@pytest.mark.parametrize("cutoff", [None, "", "March", "2025-02-30"])
def test_purge_requires_valid_cutoff(spark, empty, cutoff):
    with pytest.raises(ConfigurationError):
        purge.purge_log(spark, empty, cutoff=cutoff)


def test_deletes_single_submission_and_its_events(spark, old_and_new, out, table):
    purge.delete_submission(spark, old_and_new, out, submission_id=2)
    assert collect_sorted_rows(table("submissions"), "submission_id") == [1]
    assert collect_sorted_rows(table("submission_events"), "event_id") == [1, 3, 4]


def test_subsequent_delete_writes_only_tombstones_until_space_is_reclaimed(
    spark, old_and_new, out, table
):
    purge.delete_submission(spark, old_and_new, out, submission_id=9)
    purge.delete_submission(spark, old_and_new, out, submission_id=2)
    [tombstone_path] = Path(out, "submissions", "deletions").glob("*-added")
    assert (
        read_sorted_rows(tombstone_path, "marked_key") == [2]
        and len(list(Path(out, "submissions").glob("version=*"))) == 1
    )
    assert collect_sorted_rows(table("submission_events"), "event_id") == [1]
    purge.purge_log(
        spark, old_and_new, out, cutoff=time_after_noon(days=-1), reclaim=True
    )
    [(month, [version])] = (
        get_log_table(Folder(spark, out), "submissions").live_parts().items()
    )
    assert read_sorted_rows(
        f"{out}/submissions/version={version}/filed_on={month}", "submission_id"
    ) == [1]


def test_failed_submissions_are_requeued_once_per_attempt_then_dead_lettered(
    spark, data, out
):
    def run_retry_job(n_retries):
        events = [make_event(n, 1, "retry") for n in range(n_retries)] + [
            make_event(9, 1, status="failed", minutes=1)
        ]
        retries.submission_retry_candidates(
            spark, data(submissions=[submission(1)], submission_events=events), out
        )

    for n_retries in (0, 0, 2, 3, 3):
        run_retry_job(n_retries)
    body = submission(1)["body"]
    assert read_sorted_rows(f"{out}/worker_inbox", "retry_count", "body") == [
        (0, body),
        (2, body),
    ]
    assert read_sorted_rows(f"{out}/dead_letters", "submission_id", "body") == [
        (1, body)
    ]


def test_requeue_appends_one_retry_event_per_entry_and_is_idempotent(spark, data, out):
    batch = make_landed_file("requeue", {"task_ids": ["t", "lost", "t", 5]})
    data_dir = data(
        landed_files=[batch],
        submission_events=[make_event(1, 7, "queued", task_id="t")],
    )
    for run_time in (NOON, time_after_noon(hours=1)):
        report_df = retries.submission_requeue_batches(
            spark, data_dir, out, run_time=run_time
        )
    assert collect_sorted_rows(report_df) == [(1, True, "dead", 2, 2, 1, "lost")]
    assert (
        read_sorted_rows(f"{out}/retry_events", "submission_id", "kind", "event_at")
        == [(7, "retry", NOON)] * 2
    )
    assert len({"t", *read_sorted_rows(f"{out}/retry_events", "task_id")}) == 3


def test_submissions_that_share_task_ids_are_counted_once_per_batch(spark, data):
    task_ids_by_submission = {
        1: "a",
        2: "a",
        3: "ab",
        4: "ab",
        5: "abd",
        6: "acd",
        7: "ad",
        8: "e",
    }
    id_pairs = [
        (submission_id, task_id)
        for submission_id, task_ids in task_ids_by_submission.items()
        for task_id in task_ids
    ]
    events = [
        make_event(n, submission_id, task_id=task_id)
        for n, (submission_id, task_id) in enumerate(id_pairs)
    ]
    batches = [
        make_landed_file("requeue", {"task_ids": list(task_ids)})
        for task_ids in ("a", "abcd", "b", "c", "bc")
    ]
    report_df = retries.submission_requeue_batches(
        spark, data(landed_files=batches, submission_events=events)
    )
    assert collect_sorted_rows(report_df, "file_id", "n_submissions") == [
        (1, 7),
        (2, 7),
        (3, 3),
        (4, 1),
        (5, 4),
    ]
