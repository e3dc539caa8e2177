"""Brute-force reference implementations for relay payloads, CC deliveries, schedules and the server registry."""

import re
from datetime import datetime, timedelta
from functools import cache

from tests.brute_force.common import (
    get_nested,
    get_landed_files,
    matches_pattern,
    group_rows,
    is_date,
    is_number,
    is_whole,
    get_nested_list,
    parse,
    scalar_to_text,
    get_nested_text,
)

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
JULY_MINUTES = [
    datetime(2025, 7, 1) + timedelta(minutes=n) for n in range(31 * 24 * 60)
]
TRACKER_RULES = {
    "body": (
        "",
        {
            "importStrategy": "CREATE UPDATE CREATE_AND_UPDATE DELETE",
            "atomicMode": "ALL OBJECT",
            "flushMode": "AUTO OBJECT",
            "validationMode": "FULL SKIP",
        },
        "trackedEntities enrollments events",
    ),
    "trackedEntities": ("trackedEntity orgUnit trackedEntityType", {}, ""),
    "enrollments": (
        "enrollment trackedEntity orgUnit program enrollmentDate",
        {"status": "ACTIVE COMPLETED CANCELLED"},
        "events",
    ),
    "events": (
        "event program programStage orgUnit eventDate",
        {"status": "ACTIVE COMPLETED SCHEDULE VISITED OVERDUE SKIPPED"},
        "",
    ),
}


def documents(tables, object_type, column="body"):
    return (
        (r["request_id"], parse(r[column]))
        for r in tables["relay_requests"]
        if r["object_type"] == object_type
    )


def request_json_validity(tables):
    def get_group_key(request):
        value = parse(request["body"])
        json_type = (
            "null" if value is None else JSON_TYPE_NAMES.get(type(value), "invalid")
        )
        return request["source_server"], request["content_type"], json_type

    for key, requests in group_rows(tables["relay_requests"], get_group_key).items():
        yield *key, len(requests), min(request["request_id"] for request in requests)


def payload_value_rows(tables):
    for request_id, body in documents(tables, "DATA_VALUES"):
        for position, element in enumerate(get_nested_list(body, "dataValues"), 1):
            if isinstance(element, dict):
                ids = (
                    get_nested_text(element, key) or ""
                    for key in ("dataElement", "categoryOptionCombo")
                )
                dimensions = (
                    get_nested_text(element, key) or get_nested_text(body, key) or ""
                    for key in ("period", "orgUnit")
                )
                value = element.get("value")
                is_supported = isinstance(value, str) or is_number(value)
                value_and_type = (
                    (scalar_to_text(value), JSON_TYPE_NAMES[type(value)])
                    if is_supported
                    else (None, "unsupported")
                )
                yield request_id, position, *ids, *dimensions, *value_and_type


def find_text_field_errors(value, required, optional=""):
    for key in f"{required} {optional}".split():
        if key not in value:
            if key in required.split():
                yield key, "missing"
        elif not isinstance(value[key], str):
            yield key, "type"
        elif key == "period" and not matches_pattern(r"\d{6,8}", value[key]):
            yield key, "pattern"
        elif key == "completeDate" and not is_date(value[key]):
            yield key, "pattern"


def find_value_set_errors(body):
    optional = "dataSet completeDate period orgUnit attributeOptionCombo"
    yield from ((0, *error) for error in find_text_field_errors(body, "", optional))
    yield from (
        (0, key, "extra") for key in body.keys() - {"dataValues", *optional.split()}
    )
    if "dataValues" not in body:
        yield 0, "dataValues", "missing"
    elif not get_nested_list(body, "dataValues"):
        yield 0, "dataValues", "empty" if body["dataValues"] == [] else "type"
    for position, element in enumerate(get_nested_list(body, "dataValues"), 1):
        if isinstance(element, dict):
            optional = "categoryOptionCombo attributeOptionCombo comment storedBy"
            yield from (
                (position, *error)
                for error in find_text_field_errors(
                    element, "dataElement period orgUnit value", optional
                )
            )
        else:
            yield position, "dataValues", "type"


def aggregate_payload_errors(tables):
    for request_id, body in documents(tables, "DATA_VALUES"):
        for error in (
            find_value_set_errors(body)
            if isinstance(body, dict)
            else [(0, "body", "type")]
        ):
            yield request_id, *error


def find_tracker_errors(value, section, path):
    if not isinstance(value, dict):
        yield path or ["body"], "type"
        return
    required, enums, array_fields = TRACKER_RULES[section]
    yield from (
        ([*path, key], error_type)
        for key, error_type in find_text_field_errors(value, required)
    )
    yield from (
        ([*path, key], "enum")
        for key in enums.keys() & value
        if value[key] not in enums[key].split()
    )
    for key in value.keys() & array_fields.split():
        if not isinstance(value[key], list):
            yield [*path, key], "type"
        for position, element in enumerate(get_nested_list(value, key)):
            yield from find_tracker_errors(element, key, [*path, key, str(position)])


def tracker_payload_errors(tables):
    for request_id, body in documents(tables, "TRACKER"):
        for path, error_type in find_tracker_errors(body, "body", []):
            yield request_id, ".".join(path), error_type


def tracker_response_objects(tables):
    for request_id, report in documents(tables, "TRACKER", "response"):
        for domain in ("trackedEntities", "enrollments", "events", "relationships"):
            for position, summary in enumerate(
                get_nested_list(
                    report, "trackerImportSummaries", domain, "importSummaries"
                ),
                1,
            ):
                conflicts = [
                    get_nested_text(conflict, "value")
                    for conflict in get_nested_list(summary, "conflicts")
                ]
                details = (
                    get_nested_text(report, "status"),
                    get_nested_text(summary, "status"),
                    get_nested_text(summary, "reference"),
                )
                yield request_id, domain, position, *details, len(conflicts), (
                    conflicts[0] if conflicts else None
                )


def relay_import_totals(tables):
    count_keys_by_type = {
        "TRACKER": ("stats", "created"),
        "DATA_VALUES": ("importCount", "imported"),
    }
    parsable_requests = (
        r for r in tables["relay_requests"] if isinstance(parse(r["response"]), dict)
    )
    for (server, object_type), requests in group_rows(
        parsable_requests, lambda r: (r["destination_server"], r["object_type"])
    ).items():
        if object_type in count_keys_by_type:
            responses = [parse(request["response"]) for request in requests]
            counts_key, created_key = count_keys_by_type[object_type]
            counts = (
                [get_nested(r, counts_key, name) for r in responses]
                for name in (created_key, "updated", "ignored", "deleted")
            )
            totals = (
                sum(int(n) for n in values if is_whole(n) and n >= 0)
                for values in counts
            )
            yield server, object_type, len(responses), sum(
                response.get("status") == "ERROR" for response in responses
            ), *totals


def copy_retry_reset(tables):
    for request in tables["relay_requests"]:
        for server in set(request["cc_servers"]) - {None}:
            entry = get_nested(parse(request["cc_status"]), server, kind=dict) or {}
            failed = (scalar_to_text(entry.get("statusCode")) or "").startswith(
                ("4", "5")
            ) or entry.get("status") == ""
            retries_before = (
                entry["retries"] if type(entry.get("retries")) is int else None
            )
            yield request["request_id"], server, failed, retries_before, (
                0 if failed and "retries" in entry else retries_before
            )


def async_job_poll(tables):
    server_ids = {
        server["name"]: server["server_id"] for server in tables["relay_servers"]
    }
    for request in (
        request for request in tables["relay_requests"] if request["async_job_id"]
    ):
        tasks, server_id = get_nested(
            parse(request["async_tasks"]), kind=list
        ), server_ids.get(request["destination_server"])
        is_completed = any(
            get_nested(task, "completed") is True for task in tasks or []
        )
        state = (
            "unreadable"
            if tasks is None
            else "completed" if is_completed else "running" if tasks else "no_tasks"
        )
        next_run = (
            None
            if is_completed or server_id is None
            else datetime(2025, 7, 1, 0, 0, 30)
        )
        n_tasks = None if tasks is None else len(tasks)
        yield request["request_id"], request[
            "async_job_id"
        ], state, n_tasks, server_id, next_run


def cron_values(field, lowest, highest):
    values = set()
    for item in (
        [field.replace("*", f"{lowest}-{highest}")]
        if matches_pattern(r"\*(/\d+)?", field)
        else field.split(",")
    ):
        if not (parts := re.fullmatch(r"(\d+)(?:-(\d+)(?:/(\d+))?)?", item, re.ASCII)):
            return None
        start = int(parts[1])
        end = int(parts[2] or parts[1])
        step = int(parts[3] or 1)
        if not (lowest <= start <= end <= highest and 1 <= step <= highest):
            return None
        values.update(range(start, end + 1, step))
    return values


@cache
def july_firings(expression):
    fields = re.split(r"\s+", (expression or "").strip(" "), flags=re.ASCII)
    if len(fields) != 5:
        return "not_cron", 0, None
    allowed_values = list(
        map(cron_values, fields, (0, 0, 1, 1, 0), (59, 23, 31, 12, 7))
    )
    if None in allowed_values:
        return "bad_field", 0, None
    minutes, hours, days, months, weekdays = allowed_values
    weekdays = {day or 7 for day in weekdays}
    candidate_times = (
        ts for ts in JULY_MINUTES if ts.minute in minutes and ts.hour in hours
    )
    fire_times = [
        ts
        for ts in candidate_times
        if ts.day in days and ts.month in months and ts.isoweekday() in weekdays
    ]
    return "ok", len(fire_times), min(fire_times, default=None)


def cron_firings(tables):
    for request in tables["relay_requests"]:
        if get_nested(request, "schedule", "repeat_kind") == "cron":
            yield request["request_id"], *july_firings(
                request["schedule"]["cron_expression"]
            )


def cron_schedules_due(tables):
    for request in tables["relay_requests"]:
        schedule = request["schedule"]
        if schedule and schedule["is_active"] and schedule["repeat_kind"] == "cron":
            if july_firings(schedule["cron_expression"])[2] == JULY_MINUTES[0]:
                yield request["request_id"], schedule["sched_type"], schedule[
                    "cron_expression"
                ]


def server_registry_upsert(tables):
    columns = ("url", "http_method", "start_hour", "end_hour", "suspended")
    field_types = dict(
        URL=str,
        HTTPMethod=str,
        startSubmissionPeriod=int,
        endSubmissionPeriod=int,
        suspended=bool,
    )
    configs = (
        config
        for file in get_landed_files(tables, "servers")
        for config in get_nested_list(parse(file["content"]))
    )
    configs_by_name = group_rows(
        (config for config in configs if get_nested_text(config, "name")),
        lambda config: config["name"],
    )

    def extract_settings(config):
        return [
            config[key] if type(config.get(key)) is field_type else field_type()
            for key, field_type in field_types.items()
        ]

    for server in tables["relay_servers"]:
        updates = configs_by_name.pop(server["name"], [])
        values = (
            extract_settings(updates[-1])
            if updates
            else [server[column] for column in columns]
        )
        counts = len(get_nested_list(server, "allowed_sources")), len(updates)
        yield server["name"], "updated" if updates else "kept", server[
            "server_id"
        ], *values, *counts
    for name, versions in configs_by_name.items():
        yield name, "created", None, *extract_settings(versions[-1]), len(
            get_nested_list(versions[0], "allowedSources")
        ), len(versions) - 1


def relay_queue_drain(tables):
    configs = [
        config
        for file in get_landed_files(tables, "servers")
        for config in get_nested_list(parse(file["content"]))
    ]
    allowed_sources = {
        get_nested_text(config, "name"): get_nested_list(config, "allowedSources")
        for config in reversed(configs)
    }
    allowed_sources |= {
        server["name"]: get_nested_list(server, "allowed_sources")
        for server in tables["relay_servers"]
    }
    servers = {
        name: settings[:5] for name, _, _, *settings in server_registry_upsert(tables)
    }
    queue = [
        r
        for r in tables["relay_requests"]
        if r["batch_id"] != "NightlyLoad" and r["district"] != "Velmora"
    ]
    ready_requests = [request for request in queue if request["status"] == "ready"]

    def get_unsent_outcome(request):
        if request["destination_server"] not in servers:
            return "unknown_destination"
        *_, start_hour, end_hour, is_suspended = servers[request["destination_server"]]
        source = request["source_server"]
        outcomes = {
            "suspended": request["suspended"] or is_suspended,
            "not_allowed": source is None
            or source not in allowed_sources[request["destination_server"]],
            "outside_hours": not start_hour <= 18 <= end_hour,
            "waiting": True,
        }
        return next(filter(outcomes.get, outcomes))

    completed_ids = {None} | {
        request["request_id"]
        for request in queue
        if request["status"] in ("", "completed")
    }
    waiting_requests = [
        request
        for request in ready_requests
        if get_unsent_outcome(request) == "waiting"
    ]
    wave_by_id = {}
    while (
        unblocked_ids := {
            request["request_id"]
            for request in waiting_requests
            if request["depends_on"] in completed_ids
        }
        - completed_ids
    ):
        wave_by_id |= dict.fromkeys(
            unblocked_ids, max(wave_by_id.values(), default=0) + 1
        )
        completed_ids |= unblocked_ids
    for request in ready_requests:
        wave_no = wave_by_id.get(request["request_id"])
        endpoint = servers.get(request["destination_server"], [None] * 2)[:2]
        yield request["request_id"], (
            "sent" if wave_no else get_unsent_outcome(request)
        ), wave_no, *endpoint
