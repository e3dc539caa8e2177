"""Tests for intake, delivery, requeue, search and purge on one log. Reports and target responses are synthetic."""

import pytest

from tallybridge.errors import ConfigurationError
from tallybridge.plans.submissions import intake, log, purge, push, retries
from tallybridge.plans.submissions.delivery_log import DeliveryLog
from tallybridge.sources.tables import read_table
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.rows import (
    make_event,
    make_landed_file,
    submission,
    make_value_mapping,
)
from tests.support.scripted_target import RecordingTarget

MAPPINGS = [make_value_mapping("a", "ElementA")]
URL = "https://target.invalid/sets"


@pytest.fixture
def target(tmp_path, monkeypatch):
    recording_target = RecordingTarget(tmp_path / "received")
    monkeypatch.setattr(push, "HttpTarget", lambda *_: recording_target)
    return recording_target


def test_login_page_response_fails_and_retry_with_same_timestamp_is_counted(
    spark, data, out, target
):
    data_dir = data(
        submissions=[submission(n, {"a": n}) for n in range(200)],
        code_mappings=MAPPINGS,
    )
    target.reply = "<html>login</html>"
    outcomes_df = push.submission_push(spark, data_dir, out, url=URL)
    assert set(collect_sorted_rows(outcomes_df, "outcome", "error")) == {
        ("failed", "unreadable")
    }
    target.reply = '{"status":"SUCCESS"}'
    push.submission_push(spark, data_dir, out, url=URL)
    entries_df = log.build_log_entries(read_table(spark, out, "submission_events"))
    assert (
        collect_sorted_rows(entries_df, "status", "retry_count")
        == [("SUCCESS", 1)] * 200
    )
    assert [
        int(payload["dataValues"][0]["value"]) for payload in target.received()
    ] == [*range(200)] * 2


def test_delivery_sends_each_task_once_across_crash_requeue_and_purge(
    spark, data, out, target
):
    submissions = [
        submission(1, {"a": 1}),
        submission(2, {"a": 2}),
        {"submission_id": 3},
    ]
    data_dir = data(
        submissions=submissions,
        code_mappings=MAPPINGS,
        submission_events=[
            make_event(1, 1, "queued", task_id="earlier"),
            make_event(2, 3, "queued", task_id="earlier"),
        ],
        landed_files=[
            make_landed_file("requeue", {"task_ids": ["earlier", "lost", "earlier"]})
        ],
    )
    with crashing(DeliveryLog, "record_results"):
        push.deliver_submissions(spark, data_dir, out, url=URL)
    assert collect_sorted_rows(read_table(spark, out, "submissions"), "body") == [
        submissions[0]["body"],
        submissions[1]["body"],
    ]

    [task_id] = collect_sorted_rows(
        log.search_log(spark, out, submission_id=2, status="queued"), "task_id"
    )
    first_result, second_result = (
        collect_sorted_rows(
            retries.requeue_task(spark, out, task=task_id), "outcome", "new_task_id"
        )
        for _ in range(2)
    )
    assert (
        first_result == second_result
        and first_result[0][0] == "requeued"
        and first_result[0][1] != task_id
    )
    assert collect_sorted_rows(
        retries.requeue_task(spark, out, task="lost"), "task_id", "outcome"
    ) == [("lost", "not_found")]

    expected = [
        (1, 1, 2, "accepted", "accepted", "SUCCESS"),
        (2, 1, 1, "accepted", "accepted", "SUCCESS"),
    ]
    assert (
        collect_sorted_rows(push.deliver_submissions(spark, data_dir, out, url=URL))
        == expected
    )
    events_df = read_table(spark, out, "submission_events").filter("submission_id = 1")
    kinds = [
        kind for *_, kind in collect_sorted_rows(events_df, *log.EVENT_ORDER, "kind")
    ]
    assert kinds == ["queued", "result", "retry", "result", "retry", "result"]

    purge.delete_submission(spark, out, out, submission_id=1)
    assert (
        collect_sorted_rows(push.deliver_submissions(spark, data_dir, out, url=URL))
        == expected[1:]
    )
    assert len(target.received()) == 5


def test_intake_rejects_log_in_input_directory(spark, data):
    data_dir = data()
    with pytest.raises(ConfigurationError):
        intake.submission_intake(spark, data_dir, f"{data_dir}/")
