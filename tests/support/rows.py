"""Factories for test input rows. All codes, names and reports are synthetic."""

import json
from datetime import timedelta

from tests.support.tables import NOON

UNIT, DATA_SET = "Facility001", "DataSet0001"

BUDGET_MAPPINGS = [
    {"what": "ou", "code": "V1", "source_orgunit": "V1", "dest_orgunit": "Ministry001"},
    {"what": "ou", "code": "V2", "source_orgunit": "V2", "dest_orgunit": None},
    {"what": "de", "code": "I1", "dataelement": "Element0001"},
]


def time_after_noon(**offset):
    return NOON + timedelta(**offset)


def make_value_mapping(code, data_element):
    return {
        "what": "de",
        "code": code,
        "dataelement": data_element,
        "source_name": "default",
        "instance_name": "default",
    }


def submission(submission_id, values=None, *, unit=UNIT, period="202501", **columns):
    body = {
        "orgUnit": unit,
        "period": period,
        "dataSet": DATA_SET,
        "dataValues": values or {},
    }
    return {"submission_id": submission_id, "body": json.dumps(body), **columns}


def make_event(
    event_id, submission_id, kind="result", status=None, minutes=0, **columns
):
    base_row = {
        "event_id": event_id,
        "submission_id": submission_id,
        "event_at": time_after_noon(minutes=minutes),
    }
    return {**base_row, "kind": kind, "status": status, **columns}


def make_budget_line(**columns):
    return {"fiscal_year": "2024-2025", "vote_code": "V1", "item_code": "I1", **columns}


def make_indicator(**columns):
    return {
        "fiscal_year": "2024-2025",
        "vote_code": "V1",
        "indicator_code": " i1\t",
        **columns,
    }


def make_landed_file(kind, content, **columns):
    return {
        "kind": kind,
        "content": content if isinstance(content, str | None) else json.dumps(content),
        **columns,
    }


def unit(unit_id, path, **columns):
    uid = path.rsplit("/", 1)[1]
    return {
        "unit_id": unit_id,
        "uid": uid,
        "name": uid,
        "path": path,
        "hierarchy_level": path.count("/"),
        **columns,
    }
