"""Tests for retrying failed relay sends. No network calls are made; servers and bodies are synthetic."""

import json
import random
import uuid
from datetime import timedelta

import pytest

from tallybridge.plans.relay import delivery
from tallybridge.plans.relay.enqueue import request_enqueue
from tallybridge.plans.relay.retries import (
    get_due_retries,
    get_latest_attempts,
    list_failed_sends,
    reset_send_retries,
)
from tallybridge.sending.courier import Dispatcher
from tallybridge.sending.retry_queue import RetryPolicy
from tallybridge.settings import RUN_TIME
from tallybridge.sources.tables import read_table
from tallybridge.storage import folders
from tallybridge.storage.folders import Folder
from tallybridge.storage.tables import Table
from tests.jobs.test_relay_delivery import SERVERS, request
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.recording import scalable_plans
from tests.support.scripted_target import RecordingTarget

BACKOFF = timedelta(minutes=5)


def minute(n):
    return RUN_TIME + timedelta(minutes=n)


@pytest.mark.parametrize(
    ("backoff", "now", "due"),
    [
        (BACKOFF, 4, ["undated"]),
        (BACKOFF, 5, ["once", "undated"]),
        (BACKOFF, 10, ["once", "twice", "undated"]),
        (timedelta(0), 0, ["undated"]),
        (timedelta(0), 1, ["once", "twice", "undated"]),
    ],
)
def test_retry_is_due_after_backoff_and_never_in_the_same_run(
    spark, out, backoff, now, due
):
    histories = {
        "once": ["down"],
        "twice": ["down"] * 2,
        "spent": ["down"] * 4,
        "arrived": ["down", None],
    }
    rows = [
        (key, n, minute(0), error)
        for key, errors in histories.items()
        for n, error in enumerate(errors, 1)
    ]
    schema = "key string, attempt_no int, run_at timestamp_ntz, error string"
    sends_df = spark.createDataFrame(
        [*rows, ("undated", 1, None, "down")], schema
    ).coalesce(1)
    latest_attempts_df = get_latest_attempts(
        sends_df, Folder(spark, out), RetryPolicy(3, backoff)
    )
    assert (
        collect_sorted_rows(get_due_retries(latest_attempts_df, minute(now)), "key")
        == due
    )


def test_exhausted_request_is_retried_after_reset_and_unblocks_dependents_on_success(
    spark, data, out, table, tmp_path, monkeypatch
):
    target = RecordingTarget(tmp_path / "received", down_for="flaky")
    monkeypatch.setattr(delivery, "EnvelopeTarget", lambda _: target)
    requests = [
        request("flaky", cc_servers=["mirror"]),
        request("child", depends_on=1),
        request("grandchild", depends_on=2),
        request("free"),
        request("flaky too", destination_server="mirror"),
    ]
    data_dir = data(relay_requests=requests, relay_servers=SERVERS)
    request_enqueue(spark, data_dir, out)

    def deliver(run_minute):
        return delivery.deliver_queue(
            spark,
            data_dir,
            out,
            max_retries=1,
            backoff=BACKOFF,
            run_time=minute(run_minute),
        )

    def get_received_bodies():
        return [envelope["body"] for envelope in target.received()]

    deliver(0)
    with scalable_plans(spark) as check_plan:
        failed_df = check_plan(list_failed_sends(spark, out, backoff=BACKOFF))
    assert collect_sorted_rows(failed_df, "request_id", "due_at", "n_held") == [
        (1, minute(5), 2),
        (5, minute(5), 0),
    ]

    with crashing(Table, "upsert"), scalable_plans(spark):
        deliver(5)
    assert collect_sorted_rows(reset_send_retries(spark, out, server="hub")) == [
        (1, "destination", "hub", 1)
    ]
    assert reset_send_retries(spark, out, server="hub").isEmpty()
    deliver(5)
    assert sorted(get_received_bodies()) == [
        "flaky",
        "flaky",
        "flaky too",
        "flaky too",
        "free",
    ]

    target.down_for = "mirror"
    deliver(10)
    assert get_received_bodies()[5:] == ["flaky", "flaky", "child", "grandchild"]
    target.down_for = "nothing"
    deliver(15)
    assert [envelope["server"] for envelope in target.received()[9:]] == ["mirror"]
    queue = collect_sorted_rows(
        table("relay_requests"), "request_id", "status", "retries", "cc_status"
    )
    assert [row[1:3] for row in queue] == [
        ("completed", 1),
        *[("completed", 0)] * 3,
        ("failed", 1),
    ]
    assert [
        (copy["status"], copy["retries"]) for copy in json.loads(queue[0][3]).values()
    ] == [("completed", 1)]


@pytest.mark.parametrize("wave_size", [8, 1000])
def test_run_stages_only_due_bodies_without_duplication(
    spark, data, out, tmp_path, monkeypatch, wave_size
):
    bodies = [random.Random(n).randbytes(100_000).hex() for n in range(16)]
    requests = [request("flaky"), request("fine")]
    requests += [request(body, depends_on=1 + n % 2) for n, body in enumerate(bodies)]
    data_dir = data(relay_requests=requests, relay_servers=SERVERS)
    output = Folder(spark, out)
    request_enqueue(spark, data_dir, out)
    target = RecordingTarget(tmp_path / "received", down_for="flaky")
    servers_df = read_table(spark, data_dir, "relay_servers")
    dispatcher = Dispatcher(
        target, output / "sends", ["key"], n_senders=1, wave_size=wave_size
    )

    def measure_write_amplification(minutes):
        staging_dir = tmp_path / f"staged{minutes}"
        monkeypatch.setattr(
            folders,
            "fresh_folder",
            lambda _: Folder(spark, str(staging_dir / uuid.uuid4().hex)),
        )
        delivery.process_queue(
            output,
            servers_df,
            dispatcher,
            policy=RetryPolicy(1, BACKOFF),
            run_time=minute(minutes),
        )
        return sum(
            path.stat().st_size for path in staging_dir.rglob("*.parquet")
        ) / sum(map(len, bodies))

    assert 0.5 < measure_write_amplification(0) < 1.5
    assert measure_write_amplification(1) < 0.1
    target.down_for = "nothing"
    assert measure_write_amplification(5) < 0.75
    received = [envelope["body"] for envelope in target.received()]
    assert sorted(received[:10]) == sorted(["flaky", "fine", *bodies[1::2]])
    assert received[10] == "flaky" and sorted(received[11:]) == sorted(bodies[::2])


def test_no_failures_to_list_or_reset_before_first_send(spark, out):
    assert (
        list_failed_sends(spark, out).collect()
        == reset_send_retries(spark, out).collect()
        == []
    )
