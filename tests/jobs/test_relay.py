"""Tests for the relay queue, server registry and schedules. Phone numbers and malformed bodies are synthetic."""

import json
from datetime import date, datetime

import pytest

from tallybridge.errors import ConfigurationError
from tallybridge.plans.relay import (
    admin,
    dispatch,
    drain,
    enqueue,
    payloads,
    schedules,
    servers,
)
from tallybridge.storage.tables import Table
from tests.brute_force.common import matches_pattern
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.rows import make_landed_file, time_after_noon
from tests.support.tables import NOON, LazyTables, read_sorted_rows, read_json_lines

SERVERS = [
    {"server_id": 10, "name": "hub", "uid": "Hub00000001", "allowed_sources": ["edge"]},
    {"name": "edge"},
]


def test_requests_are_enqueued_once_or_quarantined(spark, data, out):
    route = {"source_server": "edge", "destination_server": "hub"}
    posted = [
        {**route, "status": "failed", "cc_servers": ["hub", "x", "edge"]},
        {**route, "destination_server": "Hub"},
    ]
    for _ in range(2):
        enqueue.request_enqueue(
            spark, data(relay_requests=posted, relay_servers=SERVERS), out
        )
    [(status, copy_ids, week, copy_status)] = read_sorted_rows(
        f"{out}/queue", "status", "copy_ids", "report_week", "cc_status"
    )
    assert (status, copy_ids, week, list(json.loads(copy_status))) == (
        "ready",
        [10, 2],
        "11",
        ["2", "10"],
    )
    assert read_sorted_rows(f"{out}/quarantine", "request_id", "reason") == [
        (2, "unknown_destination")
    ]


def test_blacklisted_requests_are_quarantined(spark, data, out):
    requests = [{"msisdn": number} for number in ("+9991", " +9991", "")]
    data_dir = data(
        relay_requests=requests,
        landed_files=[make_landed_file("blacklist", "\t+9991\r\n\n+9991")],
    )
    assert collect_sorted_rows(
        enqueue.request_blacklist_filter(spark, data_dir, out), "request_id"
    ) == [2, 3]
    assert read_sorted_rows(f"{out}/quarantine", "request_id", "reason") == [
        (1, "blacklisted")
    ]


def test_backfilled_uids_are_well_formed_unique_and_independent_of_row_order(
    spark, any_data, data
):
    requests = sorted(
        LazyTables(any_data)["relay_requests"],
        key=lambda request: request["request_id"],
    )
    result = collect_sorted_rows(enqueue.request_uid_backfill(spark, any_data))
    seen = set()
    for request, (request_id, old, action, new) in zip(requests, result, strict=True):
        expected = (
            "malformed"
            if not matches_pattern("[A-Za-z0-9]{11}", old)
            else "repeated" if old in seen else "kept"
        )
        assert (request_id, old, action) == (
            request["request_id"],
            request["uid"],
            expected,
        )
        assert (
            new == old
            if action == "kept"
            else matches_pattern("[A-Za-z][A-Za-z0-9]{10}", new)
        )
        seen.add(old)
    assert len({row[3] for row in result}) == len(result)
    assert (
        collect_sorted_rows(
            enqueue.request_uid_backfill(spark, data(relay_requests=requests[::-1]))
        )
        == result
    )


def test_clear_requests_reports_deletions_and_deletes_nothing_on_rerun(
    spark, data, out, table
):
    data_dir = data(
        relay_requests=[{"batch_id": "b"}, {"depends_on": 1}, {"district": "d"}]
    )
    for expected_flags, n_deleted in (
        ([(2, True), (3, False)], 1),
        ([(2, False), (3, False)], 0),
    ):
        remaining_df = admin.clear_requests(
            spark, data_dir, out, batch_id="b", district=""
        )
        assert (
            collect_sorted_rows(remaining_df, "request_id", "dependency_deleted")
            == expected_flags
        )
        assert collect_sorted_rows(table("clear_totals"), "n_deleted") == [n_deleted]
    assert collect_sorted_rows(table("relay_requests"), "request_id") == [2, 3]
    with pytest.raises(ConfigurationError):
        admin.clear_requests(spark, data_dir, out, batch_id="")


def test_list_requests_can_require_a_registered_server(spark, data):
    data_dir = data(
        relay_requests=[{"source_server": "hub"}, {"source_server": "x"}],
        relay_servers=SERVERS,
    )
    page_df = admin.list_requests(
        spark, data_dir, fields="request_id,source[uid]", required=["source"]
    )
    assert collect_sorted_rows(page_df, "request_id", "source_uid", "total") == [
        (1, "Hub00000001", 1)
    ]


def test_list_servers_supports_field_selection_ordering_and_pagination(spark, data):
    page_df = admin.list_servers(
        spark,
        data(relay_servers=SERVERS),
        fields="name",
        order=["name:desc"],
        page_size=1,
    )
    assert collect_sorted_rows(page_df, "name", "total", "has_next") == [
        ("hub", 2, True)
    ]


def test_retry_reset_only_changes_retry_counts_of_failed_copies(
    spark, data, out, table
):
    before = {
        "failed": {
            "statusCode": 503,
            "retries": 3,
            "errors": 'said "no"',
            "more": [1.5, None],
        },
        "unsent": {"status": "", "retries": "many"},
        "uncounted": {"statusCode": "404"},
        "done": {"statusCode": "200", "retries": 2},
        "no_copy": {"statusCode": "500", "retries": 1},
    }
    unchanged = ['{"done": {"retries": 1}}', "{cut", None]
    copies = ["failed", "unsent", "uncounted", "done"]
    data_dir = data(
        relay_requests=[
            {"cc_servers": copies, "cc_status": s}
            for s in (json.dumps(before), *unchanged)
        ]
    )
    states = []
    for _ in range(2):
        dispatch.copy_retry_reset(spark, data_dir, out)
        states.append(
            [
                status
                for _, status in collect_sorted_rows(
                    table("relay_requests"), "request_id", "cc_status"
                )
            ]
        )
    after = before | {
        name: {**before[name], "retries": 0} for name in ("failed", "unsent")
    }
    assert json.loads(states[0][0]) == after and states[0][1:] == unchanged
    assert states[1] == states[0]


def test_server_registry_upsert_is_idempotent(spark, data, out, table):
    definitions = [
        {"name": "hub", "URL": "u", "allowedSources": []},
        {"name": "new", "allowedSources": ["hub"]},
    ]
    data_dir = data(
        relay_servers=SERVERS,
        landed_files=[
            make_landed_file("servers", [*definitions, {"name": "new", "URL": "v"}])
        ],
    )
    servers.server_registry_upsert(spark, data_dir, out)
    registry_df = table("relay_servers")
    assert collect_sorted_rows(registry_df, "server_id", "url", "allowed_sources") == [
        (2, "", None),
        (10, "u", ["edge"]),
        (11, "v", ["hub"]),
    ]
    uids = dict(collect_sorted_rows(registry_df, "name", "uid"))
    assert uids["hub"] == "Hub00000001" and matches_pattern(
        "[A-Za-z][A-Za-z0-9]{10}", uids["new"]
    )
    assert collect_sorted_rows(table("server_totals")) == [(1, 2)]
    servers.server_registry_upsert(spark, data_dir, out)
    assert collect_sorted_rows(table("relay_servers")) == collect_sorted_rows(
        registry_df
    )


def test_polling_keeps_one_schedule_per_job_until_it_completes(spark, data, out, table):
    def poll(run_time, *responses):
        jobs = [
            {"async_job_id": "j", "destination_server": "hub", "async_tasks": response}
            for response in responses
        ]
        schedules.async_job_poll(
            spark,
            data(relay_requests=jobs, relay_servers=SERVERS),
            out,
            run_time=run_time,
        )
        return collect_sorted_rows(
            table("job_schedules"), "request_id", "is_active", "next_run_at"
        )

    done = '[{}, {"completed": true}]'
    assert poll(NOON, "[]", None, done) == [
        (1, True, time_after_noon(seconds=30)),
        (2, True, time_after_noon(seconds=30)),
    ]
    assert poll(time_after_noon(seconds=30), done, "[{}]", done) == [
        (1, False, time_after_noon(seconds=30)),
        (2, True, time_after_noon(seconds=60)),
    ]


def test_due_schedules_are_written_with_their_last_and_next_run(
    spark, data, out, table
):
    month_end = datetime(2025, 3, 31, 2)
    requests = [
        {"schedule": {"repeat_kind": "monthly", "is_active": True, "next_run_at": NOON}}
    ]
    schedules.schedules_due(
        spark, data(relay_requests=requests), out, run_time=month_end
    )
    assert collect_sorted_rows(
        table("due_schedules"), "last_run_at", "new_next_run_at"
    ) == [(month_end, datetime(2025, 4, 30, 2))]


def test_cron_firings_for_non_default_month(spark, data):
    data_dir = data(
        relay_requests=[
            {
                "schedule": {
                    "repeat_kind": "cron",
                    "cron_expression": "45,15 6 28-31 * *",
                }
            }
        ]
    )
    firings_df = schedules.cron_firings(spark, data_dir, month=date(2024, 2, 10))
    assert collect_sorted_rows(firings_df) == [
        (1, "ok", 4, datetime(2024, 2, 28, 6, 15))
    ]


def test_full_schema_validation_includes_all_basic_validation_errors(spark, any_data):
    basic_errors = set(
        collect_sorted_rows(
            payloads.tracker_payload_errors(spark, any_data), "request_id", "location"
        )
    )
    schema_errors_df = payloads.tracker_schema_conformance(spark, any_data).filter(
        "document = 'body'"
    )
    assert basic_errors <= set(
        collect_sorted_rows(schema_errors_df, "request_id", "location")
    )


def test_full_schema_validation_checks_all_nested_fields(spark, data):
    event = dict.fromkeys(["event", "program", "programStage", "orgUnit"], "x") | {
        "eventDate": "2025-02-28"
    }
    entity = dict.fromkeys(["trackedEntity", "orgUnit", "trackedEntityType"], "x")
    body = {
        "dryRun": "no",
        "surplus": 1,
        "trackedEntities": [{**entity, "attributes": [{"attribute": "a"}]}],
        "events": [
            event,
            {
                **event,
                "dueDate": "2025-02-29",
                "notes": [{"note": 1}],
                "dataValues": {},
            },
        ],
        "relationships": [{"relationshipType": "t", "from": {}, "to": {"event": None}}],
    }
    stats = dict.fromkeys(["created", "updated", "deleted", "ignored"], 0)
    valid_report = {"status": "OK", "responseType": "ImportReport", "stats": stats}
    summaries = {
        "events": {
            "imported": 1.5,
            "importSummaries": [{"status": "OK", "reference": "r", "conflicts": [7]}],
        }
    }
    report = {
        **valid_report,
        "stats": {**stats, "ignored": -1},
        "trackerImportSummaries": summaries,
    }
    pairs = [
        (json.dumps(body), json.dumps(report)),
        ("{}", json.dumps(valid_report)),
        ("{}", ""),
        ("[", "<html>"),
    ]
    requests = [
        {"object_type": "TRACKER", "body": payload, "response": response}
        for payload, response in pairs
    ]
    assert collect_sorted_rows(
        payloads.tracker_schema_conformance(spark, data(relay_requests=requests))
    ) == [
        (1, "body", "dryRun", "type"),
        (1, "body", "events.1.dataValues", "type"),
        (1, "body", "events.1.dueDate", "pattern"),
        (1, "body", "events.1.notes.0.note", "type"),
        (1, "body", "relationships.0.from", "empty"),
        (1, "body", "relationships.0.to.event", "type"),
        (1, "body", "surplus", "extra"),
        (1, "body", "trackedEntities.0.attributes.0.value", "missing"),
        (1, "response", "stats.ignored", "negative"),
        (
            1,
            "response",
            "trackerImportSummaries.events.importSummaries.0.conflicts.0",
            "type",
        ),
        (
            1,
            "response",
            "trackerImportSummaries.events.importSummaries.0.status",
            "enum",
        ),
        (1, "response", "trackerImportSummaries.events.imported", "type"),
        (4, "body", "body", "type"),
        (4, "response", "response", "type"),
    ]


def test_drain_queue_posts_each_request_once_in_dependency_order_after_crash(
    spark, data, out, table
):
    chain = [
        {"request_id": n, "depends_on": n + 1 if n < 30 else None, "body": f"body {n}"}
        for n in range(1, 31)
    ]
    blocked = [{"suspended": True}, {"depends_on": 31}, {"depends_on": 33}]
    requests = [
        {**request, "source_server": "a", "destination_server": "b"}
        for request in chain + blocked
    ]
    data_dir = data(
        relay_requests=requests, relay_servers=[{"name": "b", "allowed_sources": ["a"]}]
    )
    with crashing(Table, "update"):
        drain.drain_queue(spark, data_dir, out)
    drain.drain_queue(spark, data_dir, out)
    assert collect_sorted_rows(drain.drain_queue(spark, data_dir, out), "outcome") == [
        "suspended",
        "waiting",
        "waiting",
    ]
    posted = [
        (line["route"]["step"], line["payload"]["body"])
        for line in read_json_lines(f"{out}/relay_outbox")
    ]
    assert posted == [(step, f"body {31 - step}") for step in range(1, 31)]
    assert (
        collect_sorted_rows(table("relay_requests"), "status")
        == ["completed"] * 30 + ["ready"] * 3
    )
