"""Tests for payload delivery. No network requests are made: the URL, token and responses are fake."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from tallybridge.sending import targets
from tallybridge.sending.courier import Dispatcher
from tallybridge.sending.forwarding import forward_payloads, send_outbox
from tallybridge.sending.targets import SendResult, DropFolderTarget, HttpTarget
from tallybridge.storage.folders import Folder
from tallybridge.storage.ledgers import append_new
from tallybridge.storage.outboxes import (
    enqueue_changed_payloads,
    post_payloads,
    read_payloads,
)
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.scripted_target import ScriptedTarget
from tests.support.tables import read_json_lines

URL = "https://target.invalid/values"


@pytest.fixture
def attempts(spark, out):
    return Folder(spark, out) / "attempts"


@pytest.fixture
def payloads(spark):
    return spark.range(60).selectExpr(
        "id", "-id AS age", "id div 10 AS cell", "to_json(struct(id, cell)) AS payload"
    )


def test_payloads_with_same_partition_key_are_sent_in_order_by_one_sender(
    payloads, attempts, out
):
    dispatcher = Dispatcher(
        DropFolderTarget(f"{out}/drop"), attempts, ["id"], n_senders=3
    )
    dispatcher.deliver(payloads, lane=["cell"], order=["age"])
    files = [
        list(map(json.loads, path.read_text().splitlines()))
        for path in Path(out, "drop").iterdir()
    ]
    assert len(files) <= 3
    for cell in range(6):
        ids_per_file = [
            [payload["id"] for payload in file if payload["cell"] == cell]
            for file in files
        ]
        assert [ids for ids in ids_per_file if ids] == [
            list(range(10 * cell + 9, 10 * cell - 1, -1))
        ]


def test_restart_sends_only_incomplete_batches(payloads, attempts, out):
    dispatcher = Dispatcher(
        DropFolderTarget(f"{out}/drop"), attempts, ["id"], n_senders=2, wave_size=20
    )
    with crashing(type(payloads), "mapInArrow", on_call=2):
        dispatcher.deliver(payloads)
    assert 0 < len(read_json_lines(f"{out}/drop")) < 60
    assert set(
        collect_sorted_rows(
            dispatcher.standing(dispatcher.deliver(payloads)), "outcome", "n_attempts"
        )
    ) == {("delivered", 1)}
    assert sorted(payload["id"] for payload in read_json_lines(f"{out}/drop")) == list(
        range(60)
    )


@pytest.mark.parametrize("expects_report", [False, True])
def test_failures_are_recorded_and_retried_up_to_max_attempts(
    spark, attempts, expects_report
):
    responses = [
        (200, '{"status":"SUCCESS"}'),
        (201, ""),
        (200, '{"status":"ERROR"}'),
        (503, "down"),
    ]
    responses.append((None, None, "lost"))
    payloads_df = spark.createDataFrame(
        list(enumerate(map(json.dumps, responses))), "id int, payload string"
    )
    dispatcher = Dispatcher(
        ScriptedTarget(),
        attempts,
        ["id"],
        n_senders=1,
        max_attempts=2,
        expects_report=expects_report,
    )
    for _ in range(3):
        attempts_df = dispatcher.deliver(payloads_df)
    assert collect_sorted_rows(dispatcher.standing(attempts_df)) == [
        (0, "delivered", 1, None),
        (1, "failed", 2, "unreadable") if expects_report else (1, "delivered", 1, None),
        (2, "failed", 2, "refused"),
        (3, "failed", 2, "http_error"),
        (4, "failed", 2, "lost"),
    ]


@pytest.mark.parametrize(
    ("layout", "write"), [("json", post_payloads), ("parquet", append_new)]
)
def test_outbox_payloads_are_sent_individually(
    spark, payloads, attempts, out, layout, write
):
    write(payloads.filter("id < 2"), Folder(spark, out) / "outbox", ["id"])
    outcomes_df = send_outbox(
        spark,
        f"{out}/outbox",
        attempts.path,
        url="no-such-scheme://x",
        layout=layout,
        n_senders=1,
    )
    assert collect_sorted_rows(outcomes_df, "key", "outcome") == [
        ('{"id":0}', "failed"),
        ('{"id":1}', "failed"),
    ]


def test_versions_of_same_key_are_forwarded_oldest_first(spark, attempts, out):
    outbox = Folder(spark, out) / "outbox"
    for state in (9, 1, 5):
        enqueue_changed_payloads(
            spark.range(1).selectExpr(
                "id", f"to_json(struct({state} AS state)) AS payload"
            ),
            outbox,
            ["id"],
        )
    forward_payloads(
        read_payloads(outbox),
        Dispatcher(DropFolderTarget(f"{out}/drop"), attempts, ["key"]),
    )
    assert [payload["state"] for payload in read_json_lines(f"{out}/drop")] == [9, 1, 5]


def test_invalid_payload_fails_without_affecting_others(monkeypatch):
    monkeypatch.setattr(
        targets,
        "urlopen",
        lambda request, timeout: addinfourl(io.BytesIO(b"{}"), {}, URL, 200),
    )
    with HttpTarget(URL + "/{de}").connect() as send:
        assert [
            send(payload).error is None for payload in ("{}", "[]", "{", '{"de":1}')
        ] == [False, False, False, True]


@pytest.mark.parametrize(
    ("options", "method", "url", "body"),
    [
        ({"url": URL}, "POST", URL, b'{"de":"a b"}'),
        ({"url": URL, "as_query": True}, "POST", f"{URL}?de=a+b", None),
        (
            {"url": URL + "/{de}", "method": "PUT"},
            "PUT",
            f"{URL}/a%20b",
            b'{"de":"a b"}',
        ),
    ],
    ids=["body", "query", "member_in_url"],
)
def test_http_target_builds_expected_request(monkeypatch, options, method, url, body):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), request.full_url, request.data) == (
            method,
            url,
            body,
        )
        assert request.get_header("Authorization") == "made-up"
        return addinfourl(io.BytesIO(b"{}"), {}, url, 201)

    monkeypatch.setattr(targets, "urlopen", fake_urlopen)
    with HttpTarget(**options, headers={"Authorization": "made-up"}).connect() as send:
        assert send('{"de":"a b"}') == SendResult(201, "{}")


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (
            HTTPError(URL, 409, "Conflict", {}, io.BytesIO(b"locked")),
            SendResult(409, "locked"),
        ),
        (URLError("no route"), SendResult(error="<urlopen error no route>")),
        (TimeoutError(), SendResult(error="TimeoutError")),
    ],
    ids=["refusal", "unreachable", "timeout"],
)
def test_http_failures_are_returned_as_send_results(monkeypatch, error, answer):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(targets, "urlopen", failing_urlopen)
    with HttpTarget(URL).connect() as send:
        assert send("{}") == answer
