"""Brute-force reference implementations for submission intake, value conversion and import responses."""

from datetime import date, timedelta

from tests.brute_force.common import (
    get_default_mappings,
    get_nested,
    get_landed_files,
    matches_pattern,
    group_rows,
    is_whole,
    get_nested_list,
    deduplicate,
    parse,
    scalar_to_text,
    get_nested_text,
)

IMPORT_COUNTS = ("imported", "updated", "ignored", "deleted")
SEVERITIES = ("SUCCESS", "WARNING", "ERROR")
PERIOD_SUFFIXES = {
    *(f"Q{n}" for n in range(1, 5)),
    "S1",
    "S2",
    *(
        f"{prefix}{n:0{width}}"
        for prefix, last in (("W", 53), ("BiW", 29))
        for n in range(1, last + 1)
        for width in (1, 2)
    ),
}


def is_period(text):
    return matches_pattern(r"\d{4}|\d{6}|\d{8}", text) or (
        matches_pattern(r"\d{4}", text[:4]) and text[4:] in PERIOD_SUFFIXES
    )


def find_request_errors(body):
    if not isinstance(body, dict):
        yield "body", "not_object"
        return
    for field in ("orgUnit", "period", "dataSet", "dataValues", "orgUnitName"):
        if field not in body:
            if field != "orgUnitName":
                yield field, "missing"
        elif not isinstance(body[field], dict if field == "dataValues" else str):
            yield field, "type"
        elif field in ("orgUnit", "dataSet") and not matches_pattern(
            "[A-Za-z][A-Za-z0-9]{10}", body[field]
        ):
            yield field, "pattern"
        elif field == "period" and not is_period(body[field]):
            yield field, "pattern"


def classify_submissions(tables):
    for submission in deduplicate(tables["submissions"], "submission_id"):
        body = parse(submission["body"])
        error_status = "schema_error" if isinstance(body, dict) else "invalid_json"
        yield submission, body, (
            error_status if any(find_request_errors(body)) else "queued"
        )


def valid(tables):
    return [
        (submission, body)
        for submission, body, status in classify_submissions(tables)
        if status == "queued"
    ]


def header(body):
    return body["orgUnit"], body["period"], body["dataSet"]


def results(tables):
    events = (
        event
        for event in deduplicate(tables["submission_events"], "event_id")
        if event["kind"] == "result"
    )
    return sorted(events, key=lambda event: (event["event_at"], event["event_id"]))


def get_first_results(tables):
    return {event["submission_id"]: event for event in reversed(results(tables))}


def get_import_count(response, name):
    value = get_nested(response, "importCount", name)
    return int(value) if is_whole(value) and value >= 0 else None


def submission_intake(tables):
    for submission, body, status in classify_submissions(tables):
        details = (
            (*header(body), len(body["dataValues"]))
            if status == "queued"
            else (None,) * 4
        )
        yield submission["submission_id"], status, *details


def stream_submission_intake(tables):
    mapped_codes = get_default_mappings(tables).keys()
    for submission, body, status in classify_submissions(tables):
        details = (
            (*header(body), len(body["dataValues"].keys() & mapped_codes))
            if status == "queued"
            else (None,) * 4
        )
        yield submission["submission_id"], status, *details


def submission_errors(tables):
    for submission, body, _ in classify_submissions(tables):
        for error in find_request_errors(body):
            yield submission["submission_id"], *error


def submission_value_sets(tables):
    mappings = get_default_mappings(tables)
    for submission, body in valid(tables):
        values = [
            (
                code,
                mappings[code]["dataelement"],
                mappings[code]["category_option_combo"],
                scalar_to_text(value) or "",
            )
            for code, value in body["dataValues"].items()
            if code in mappings
        ]
        for code, *rest in values or [(None,) * 4]:
            yield submission["submission_id"], code, *header(body), date(
                2025, 7, 1
            ), *rest


def submission_push(tables):
    for submission_id, status, *_, n_values in stream_submission_intake(tables):
        if status == "queued":
            error = None if n_values else "missing parameter: dataValues"
            yield submission_id, "failed" if error else "delivered", 1, error


def submission_values_by_uid(tables):
    mappings = get_default_mappings(tables, "dataelement")
    for submission, body in valid(tables):
        for key, value in body["dataValues"].items():
            if mapping := mappings.get(key):
                mapping_fields = mapping["mapping_id"], mapping["category_option_combo"]
                yield submission["submission_id"], key, body["orgUnit"], body[
                    "period"
                ], *mapping_fields, scalar_to_text(value) or ""


def stream_overdue_submissions(tables):
    first_results = get_first_results(tables)
    for submission, _ in valid(tables):
        first_result_at = get_nested(
            first_results, submission["submission_id"], "event_at"
        )
        if first_result_at is None or first_result_at > submission[
            "received_at"
        ] + timedelta(minutes=15):
            state = "late" if first_result_at else "unanswered"
            yield submission["submission_id"], submission["sender"], submission[
                "received_at"
            ], first_result_at, state


def push_acceptance(tables):
    for event in results(tables):
        response = parse(event["response"])
        outcomes = {
            "no_reply": event["http_status"] is None,
            "http_error": event["http_status"] not in (200, 201),
            "unreadable": not isinstance(response, dict),
            "refused": get_nested_text(response, "status") == "ERROR",
            "accepted": True,
        }
        yield event["event_id"], event["submission_id"], next(
            filter(outcomes.get, outcomes)
        )


def import_totals(tables):
    senders = {
        submission["submission_id"]: submission["sender"]
        for submission in tables["submissions"]
    }
    parsable_events = (
        event for event in results(tables) if isinstance(parse(event["response"]), dict)
    )
    events_by_sender_month = group_rows(
        parsable_events,
        lambda e: (
            senders.get(e["submission_id"]),
            e["event_at"].date().replace(day=1),
        ),
    )
    for key, events in events_by_sender_month.items():
        responses = [parse(event["response"]) for event in events]
        totals = [
            sum(get_import_count(response, name) or 0 for response in responses)
            for name in IMPORT_COUNTS
        ]
        statuses = {
            get_nested_text(response, "status") for response in responses
        } & set(SEVERITIES)
        yield *key, len(events), *totals, sum(totals), max(
            statuses, key=SEVERITIES.index, default=None
        )


def import_conflicts(tables):
    conflicts = (
        (event, c)
        for event in results(tables)
        for c in get_nested_list(parse(event["response"]), "conflicts")
    )
    for key, occurrences in group_rows(
        conflicts,
        lambda pair: (
            get_nested_text(pair[1], "object"),
            get_nested_text(pair[1], "value"),
        ),
    ).items():
        event_times = [event["event_at"] for event, _ in occurrences]
        yield *key, len(occurrences), len(
            {event["submission_id"] for event, _ in occurrences}
        ), min(event_times), max(event_times)


def find_response_errors(response):
    text_fields = ("status", "description", "httpStatus", "responseType")
    field_types = {
        **dict.fromkeys(text_fields, str),
        "importCount": dict,
        "conflicts": list,
        "httpStatusCode": object,
    }
    yield from (
        (key, "missing") for key in ("status", "importCount") if key not in response
    )
    for key, value in response.items():
        if key not in field_types:
            yield key, "extra"
        elif not isinstance(value, field_types[key]) or (
            key == "httpStatusCode" and not is_whole(value)
        ):
            yield key, "type"
        elif key == "status" and value not in SEVERITIES:
            yield key, "enum"
        elif key == "importCount":
            for name in IMPORT_COUNTS:
                if get_import_count(response, name) is None:
                    error_type = (
                        "missing"
                        if name not in value
                        else "negative" if is_whole(value[name]) else "type"
                    )
                    yield f"{key}.{name}", error_type
    for position, conflict in enumerate(get_nested_list(response, "conflicts")):
        if not isinstance(conflict, dict):
            yield f"conflicts.{position}", "type"
            continue
        for key in ("object", "value"):
            if get_nested_text(conflict, key) is None:
                yield f"conflicts.{position}.{key}", (
                    "type" if key in conflict else "missing"
                )


def import_response_errors(tables):
    for event in results(tables):
        if event["response"]:
            response = parse(event["response"])
            for error in (
                find_response_errors(response)
                if isinstance(response, dict)
                else [("response", "type")]
            ):
                yield event["event_id"], *error


def submission_reconciliation(tables):
    mapped_codes = get_default_mappings(tables).keys()
    latest_responses = {
        event["submission_id"]: parse(event["response"]) for event in results(tables)
    }
    for submission, body in valid(tables):
        n_sent = len(body["dataValues"].keys() & mapped_codes)
        counts = [
            get_import_count(latest_responses.get(submission["submission_id"]), name)
            for name in IMPORT_COUNTS[:3]
        ]
        n_accounted = None if None in counts else sum(counts)
        states = {
            "no_result": submission["submission_id"] not in latest_responses,
            "no_counts": n_accounted is None,
            "mismatch": n_accounted != n_sent,
            "some_ignored": counts[2],
            "complete": True,
        }
        state = next(filter(states.get, states))
        yield submission["submission_id"], n_sent, len(
            body["dataValues"]
        ) - n_sent, n_accounted, state


def submission_requeue_batches(tables):
    events_by_task = group_rows(
        tables["submission_events"], lambda event: event["task_id"]
    )
    for file in get_landed_files(tables, "requeue"):
        batch = parse(file["content"])
        entries = get_nested(batch, "task_ids", kind=list)
        if entries is None:
            yield file["file_id"], False, None, None, None, None, None
            continue
        task_ids = [entry for entry in entries if isinstance(entry, str)]
        matched_ids = [task_id for task_id in task_ids if task_id in events_by_task]
        submission_ids = {
            event["submission_id"]
            for task_id in matched_ids
            for event in events_by_task[task_id]
        }
        unmatched_ids = ",".join(
            task_id for task_id in task_ids if task_id not in events_by_task
        )
        queue = get_nested_text(batch, "queue") or "dead"
        yield file["file_id"], True, queue, len(matched_ids), len(entries) - len(
            matched_ids
        ), len(submission_ids), unmatched_ids
