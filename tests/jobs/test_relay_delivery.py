"""Tests for relay request delivery. No network calls are made; servers, tokens and bodies are synthetic."""

import io
import json
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import col

from tallybridge.plans.hierarchy.change_requests import unit_change_requests
from tallybridge.plans.relay import delivery, drain
from tallybridge.sending import targets
from tallybridge.sending.courier import Dispatcher
from tallybridge.sending.dependencies import deliver_after_parents
from tallybridge.sending.targets import SendResult, EnvelopeTarget
from tallybridge.storage.folders import Folder
from tallybridge.storage.tables import Table
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.recording import scalable_plans
from tests.support.rows import unit
from tests.support.scripted_target import RecordingTarget
from tests.support.tables import read_sorted_rows

SERVERS = [
    {"name": "edge"},
    {"name": "hub", "url": "https://hub.invalid/in", "allowed_sources": ["edge"]},
    {
        "name": "mirror",
        "url": "https://mirror.invalid/x",
        "http_method": "PUT",
        "allowed_sources": ["edge"],
    },
    {
        "name": "night",
        "url": "https://night.invalid",
        "allowed_sources": ["edge"],
        "end_hour": 5,
    },
]


@pytest.fixture
def target(tmp_path, monkeypatch):
    recording_target = RecordingTarget(tmp_path / "received", down_for="refused")
    monkeypatch.setattr(delivery, "EnvelopeTarget", lambda _: recording_target)
    return recording_target


def request(body, **columns):
    return {
        "source_server": "edge",
        "destination_server": "hub",
        "content_type": "text/xml",
        "body": body,
        **columns,
    }


def get_received_requests(target):
    """Return the method, URL and body of the HTTP request built from each received envelope."""
    http_requests = (
        EnvelopeTarget().request(json.dumps(envelope)) for envelope in target.received()
    )
    return [
        (req.get_method(), req.full_url, req.data.decode()) for req in http_requests
    ]


def test_envelope_is_sent_to_its_url_with_matching_server_token(monkeypatch):
    http_requests = []

    def fake_urlopen(req, timeout):
        http_requests.append(req)
        return addinfourl(io.BytesIO(), {}, req.full_url, 204)

    monkeypatch.setattr(targets, "urlopen", fake_urlopen)
    envelope = {
        "server": "hub",
        "url": "https://hub.invalid",
        "http_method": "PATCH",
        "content_type": "text/xml",
    }
    overrides = [
        {"body": "<é>\r\n"},
        {"server": "other"},
        {"url": "file:///etc/hostname"},
        {"http_method": ""},
    ]
    with EnvelopeTarget({"hub": "Token made-up"}).connect() as send:
        results = [send(json.dumps(envelope | override)) for override in overrides]
    assert results[:2] == [SendResult(204, "")] * 2 and all(
        result.error for result in results[2:]
    )
    assert [
        (req.data, req.get_header("Content-type"), req.get_header("Authorization"))
        for req in http_requests
    ] == [
        ("<é>\r\n".encode(), "text/xml", "Token made-up"),
        (b"", "text/xml", None),
    ]


@pytest.mark.parametrize("wave_size", [30, 1000])
def test_failed_send_blocks_only_its_descendants(spark, out, target, wave_size):
    parents = (
        {n: n // 2 or None for n in range(1, 32)}
        | {n: n - 1 for n in range(32, 70)}
        | {70: 71, 71: 70, 72: 99}
    )
    rows = [
        (str(n), parent and str(parent), json.dumps([n, "refused" * (n in (5, 60))]))
        for n, parent in parents.items()
    ]
    payloads = spark.createDataFrame(rows, "key string, parent string, payload string")
    attempts = deliver_after_parents(
        payloads, Dispatcher(target, Folder(spark, out), ["key"], wave_size=wave_size)
    )
    sent_ids = [n for n, _ in target.received()]
    assert sorted(sent_ids) == [
        n for n in range(1, 61) if n not in (10, 11, 20, 21, 22, 23)
    ]
    assert all(
        sent_ids.index(parents[n]) < position
        for position, n in enumerate(sent_ids)
        if n > 1
    )
    assert collect_sorted_rows(attempts.filter(col("error").isNotNull()), "key") == [
        "5",
        "60",
    ] and attempts.count() == len(sent_ids)


def test_relay_sends_requests_and_copies_once_and_records_statuses_after_crash(
    spark, data, out, target, table
):
    requests = [
        request("first", cc_servers=["mirror", "night", "mirror", "gone"]),
        request("refused", depends_on=1, cc_servers=["mirror"]),
        request("held", depends_on=2),
        request("last", depends_on=1, destination_server="mirror"),
        request("lost", destination_server="gone"),
    ]
    data_dir = data(relay_requests=requests, relay_servers=SERVERS)
    with crashing(Table, "upsert"), scalable_plans(spark):
        delivery.relay_requests(spark, data_dir, out)
    assert get_received_requests(target) == [
        ("POST", "https://hub.invalid/in", "first"),
        ("PUT", "https://mirror.invalid/x", "first"),
        ("POST", "https://hub.invalid/in", "refused"),
        ("PUT", "https://mirror.invalid/x", "last"),
    ]

    def get_statuses():
        rows = collect_sorted_rows(
            table("relay_requests"), "request_id", "status", "cc_status"
        )
        return [
            (status, {n: copy["statusCode"] for n, copy in json.loads(cc).items()})
            for _, status, cc in rows
        ]

    delivery.relay_requests(spark, data_dir, out)
    other_statuses = [("failed", {"3": ""}), ("ready", {}), ("completed", {})]
    assert (
        get_statuses() == [("completed", {"3": "200", "4": ""}), *other_statuses]
        and len(target.received()) == 4
    )
    delivery.deliver_queue(spark, data_dir, out, hour=3)
    assert get_statuses() == [("completed", {"3": "200", "4": "200"}), *other_statuses]
    assert get_received_requests(target)[4:] == [
        ("POST", "https://night.invalid", "first")
    ]
    assert read_sorted_rows(f"{out}/quarantine", "request_id", "reason") == [
        (5, "unknown_destination")
    ]


def test_send_relay_outbox_resolves_dependencies_per_request(spark, data, out, target):
    requests = [
        request("refused"),
        request("held", depends_on=1),
        request("done", status="completed"),
    ]
    requests += [
        request("free", depends_on=3),
        request("after", depends_on=4, destination_server="mirror"),
    ]
    drain.drain_queue(spark, data(relay_requests=requests, relay_servers=SERVERS), out)
    outcomes = delivery.send_relay_outbox(
        spark, f"{out}/relay_outbox", f"{out}/attempts", n_senders=1
    )
    expected = [(1, "failed"), (2, "waiting"), (4, "delivered"), (5, "delivered")]
    assert collect_sorted_rows(outcomes, "request_id", "outcome") == expected
    assert get_received_requests(target)[1:] == [
        ("POST", SERVERS[1]["url"], "free"),
        ("PUT", SERVERS[2]["url"], "after"),
    ]


def test_revisions_are_enqueued_once_and_delivered_in_order(spark, data, out, target):
    definitions = [
        {"name": "Old", "uid": "local", "organisationUnitGroups": [{"id": "G 1"}]},
        {"organisationUnitGroups": [{"id": "G 1"}], "uid": "local", "name": "Old"},
        {"name": "New", "geometry": {}, "organisationUnitGroups": []},
    ]
    revisions = [
        {"revision": 10 * n, "definition": json.dumps(definition)}
        for n, definition in enumerate(definitions)
    ]
    routes = {
        "create_server": "hub",
        "update_server": "mirror",
        "group_server": "hub",
        "update_copies": ["hub"],
    }
    for history in (revisions[:2], revisions, revisions):
        data_dir = data(
            org_units=[unit(1, "/U", revisions=history)], relay_servers=SERVERS
        )
        unit_change_requests(spark, data_dir, out, source="edge", **routes)
    assert read_sorted_rows(f"{out}/queue", "status") == ["ready"] * 3
    delivery.deliver_queue(spark, data_dir, out)
    rename_patch = '[{"op":"add","path":"/name","value":"New"}]'
    create_request, *patch_requests = get_received_requests(target)
    assert create_request == (
        "POST",
        "https://hub.invalid/in",
        '{"id":"U","name":"Old"}',
    )
    assert sorted(patch_requests) == [
        (
            "PATCH",
            "https://hub.invalid/in/G%201",
            '[{"op":"add","path":"/organisationUnits/-","value":{"id":"U"}}]',
        ),
        ("PATCH", "https://hub.invalid/in/U", rename_patch),
        ("PATCH", "https://mirror.invalid/x/U", rename_patch),
    ]
