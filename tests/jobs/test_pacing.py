"""Tests for rate limiting and delays, using a simulated clock. Servers, units and responses are synthetic."""

from dataclasses import replace
from datetime import timedelta
from itertools import pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from tallybridge.errors import ConfigurationError
from tallybridge.plans.hierarchy import paced_delivery, provisioning
from tallybridge.plans.hierarchy.paced_delivery import (
    SEND_KEY,
    ChunkDelays,
    read_chunks,
    send_chunks_throttled,
)
from tallybridge.sending import senders
from tallybridge.sending.courier import Dispatcher
from tallybridge.sending.forwarding import forward_payloads
from tallybridge.sending.senders import (
    Sender,
    RateLimitSchedule,
    simulated_clock,
    wall_clock,
)
from tallybridge.sending.targets import DryRunTarget, SendResult
from tallybridge.storage.folders import Folder
from tallybridge.storage.outboxes import post_payloads, read_payloads, route
from tallybridge.storage.tables import Table
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.rows import unit
from tests.support.scripted_target import RecordingTarget
from tests.support.tables import read_sorted_rows, write_tables

URLS = {"east": "https://east.invalid/api", "west": "https://west.invalid/api"}


@pytest.fixture(scope="module")
def provisioned(spark, tmp_path_factory):
    """Return the data and output folders. The outbox has one level definition and five chunks: A, then B-D, then E."""
    units = [
        unit(1, "/A"),
        unit(2, "/A/B"),
        unit(3, "/A/C"),
        unit(4, "/A/D"),
        unit(5, "/A/B/E"),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("data"),
        org_units=units,
        unit_levels=[{"uid": "L", "name": "Land", "level": 1}],
        relay_servers=[
            {"name": name, "url": url, "suspended": True} for name, url in URLS.items()
        ],
    )
    output = Folder(spark, str(tmp_path_factory.mktemp("provisioned")))
    provisioning.provision_server(
        spark, data_dir, output.path, facility_level=4, chunk_size=1
    )
    return data_dir, output


def test_rate_limit_is_shared_across_senders_and_steps_and_disabled_by_default(
    spark, out
):
    outbox = Folder(spark, out) / "outbox"
    payloads_df = spark.range(40).selectExpr("id", "'{}' AS payload")
    post_payloads(
        payloads_df, outbox, ["id"], via=route(step=(col("id") % 2).cast("int"))
    )
    unlimited = Dispatcher(
        DryRunTarget(), Folder(spark, out) / "unlimited", ["key"], clock=simulated_clock
    )
    forward_payloads(read_payloads(outbox), unlimited)
    assert set(read_sorted_rows(f"{out}/unlimited", "sent_at")) == {0}

    limited = replace(
        unlimited, attempts=Folder(spark, out) / "limited", max_rate=4, notes=["step"]
    )
    forward_payloads(read_payloads(outbox), limited)
    send_times, steps = zip(*read_sorted_rows(f"{out}/limited", "sent_at", "step"))
    assert (
        send_times[0] == 0
        and min(after - before for before, after in pairwise(send_times)) == 0.25
    )
    assert steps == (0,) * 20 + (1,) * 20
    with pytest.raises(ConfigurationError):
        replace(unlimited, max_rate=0)


def test_wall_clock_delay_starts_after_response(monkeypatch):
    now = [100.0]

    def advance_clock(seconds):
        now[0] += seconds

    monkeypatch.setattr(senders, "time", Mock(time=lambda: now[0], sleep=advance_clock))
    sender = Sender(
        lambda _: advance_clock(2) or SendResult(200),
        wall_clock,
        RateLimitSchedule(),
        0,
    )
    sends = [(1, {"pause": 5}), (2, None), (1, None), (1, {"not_before": 120})]
    assert [sender.take("{}", lane, timing)[3] for lane, timing in sends] == [
        100,
        102,
        107,
        120,
    ]


def test_delays_survive_restart_and_are_tracked_per_server(
    spark, provisioned, tmp_path
):
    chunks_df = read_chunks(provisioned[1] / "provisioning_outbox")
    delays = ChunkDelays(last_level=3)
    target = RecordingTarget(tmp_path / "received")
    dispatcher = Dispatcher(
        target,
        Folder(spark, f"{tmp_path}/sends"),
        SEND_KEY,
        wave_size=4,
        clock=simulated_clock,
    )
    with crashing(Dispatcher, "attempt", on_call=2):
        send_chunks_throttled(chunks_df, {"east": URLS["east"]}, dispatcher, delays)
    assert len(target.received()) == 4
    sends_df = send_chunks_throttled(chunks_df, URLS, dispatcher, delays)
    schedule = list(enumerate([0, 0, 5, 10, 15, 20], 3))
    expected = [
        (server, n if n > 3 else 1, sent_at)
        for server in URLS
        for n, sent_at in schedule
    ]
    assert collect_sorted_rows(sends_df, "server", "payload_no", "sent_at") == expected
    assert max(collect_sorted_rows(sends_df, "free_at")) == 23
    posted = sorted(
        (envelope["url"], envelope["http_method"]) for envelope in target.received()
    )
    assert posted == [(url, "POST") for url in URLS.values() for _ in schedule]


def test_failed_chunk_does_not_block_others_and_is_listed_until_delivered(
    spark, provisioned, tmp_path, monkeypatch
):
    data_dir, output = provisioned
    target = RecordingTarget(tmp_path / "received", down_for=r"\"id\":\"C\"")
    monkeypatch.setattr(paced_delivery, "EnvelopeTarget", lambda _: target)

    def deliver():
        options = {
            "servers": ["east", "East"],
            "pause": timedelta(0),
            "last_pause": timedelta(0),
        }
        errors = collect_sorted_rows(
            paced_delivery.deliver_hierarchy(spark, data_dir, output.path, **options),
            "error",
        )
        return (
            errors,
            collect_sorted_rows(Table(output / "failed_units").read()),
            len(target.received()),
        )

    assert deliver() == (
        [None] * 5 + ["http_error"],
        [("east", 6, "C", "http_error")],
        6,
    )
    assert collect_sorted_rows(Table(output / "unknown_servers").read(), "server") == [
        "East"
    ]
    target.down_for = "\0"
    assert deliver() == ([None] * 6, [], 7)
