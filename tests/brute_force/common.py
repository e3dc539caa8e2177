"""Shared helpers for strict JSON parsing and mapping lookups."""

import json
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

INVALID_JSON = object()
WHITESPACE = "".join(
    chr(codepoint)
    for codepoint in range(0x3001)
    if chr(codepoint).isspace() and not 0x1C <= codepoint <= 0x1F
)


def _reject_json_constant(name):
    raise ValueError(name)


def parse(text):
    try:
        return json.loads(text, parse_constant=_reject_json_constant)
    except (TypeError, ValueError, RecursionError):
        return INVALID_JSON


def get_nested(value, *keys, kind=object):
    """Return the value at the nested key path if it is an instance of `kind`, otherwise None."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, kind) and value is not INVALID_JSON else None


def get_nested_text(value, *keys):
    return get_nested(value, *keys, kind=str)


def get_nested_list(value, *keys):
    return get_nested(value, *keys, kind=list) or []


def is_number(value):
    return type(value) in (int, float)


def is_whole(value):
    return is_number(value) and value == int(value)


def scalar_to_text(value):
    """Convert a JSON scalar to a string. Return None for null, arrays and objects."""
    if is_number(value):
        text = format(Decimal(repr(value)), "f")
        return (
            "0" if value == 0 else text.rstrip("0").rstrip(".") if "." in text else text
        )
    if isinstance(value, bool):
        return json.dumps(value)
    return value if isinstance(value, str) else None


def to_compact_json(value, sort_keys=True):
    return json.dumps(
        value, sort_keys=sort_keys, separators=(",", ":"), ensure_ascii=False
    )


def matches_pattern(pattern, text):
    return bool(re.fullmatch(pattern, text, re.ASCII))


def fold(text):
    return text.strip(WHITESPACE).lower()


def is_date(text):
    try:
        return matches_pattern(r"\d{4}-\d\d-\d\d", text) and bool(
            date.fromisoformat(text)
        )
    except (TypeError, ValueError):
        return False


def group_rows(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def deduplicate(rows, key):
    return list({row[key]: row for row in rows}.values())


def get_plan_mappings(tables, mapping_type):
    """Return the 'plan' instance's mappings newest first, so the oldest takes precedence when building a dict."""
    mappings = (
        m
        for m in tables["code_mappings"]
        if m["what"] == mapping_type and m["instance_name"] == "plan"
    )
    return sorted(mappings, key=lambda m: -m["mapping_id"])


def index_units_by_vote(tables):
    unit_mappings = (
        m for m in get_plan_mappings(tables, "ou") if m["source_orgunit"] is not None
    )
    return {m["source_orgunit"]: m["dest_orgunit"] or "" for m in unit_mappings}


def get_default_mappings(tables, key="code"):
    mappings = (
        m
        for m in tables["code_mappings"]
        if m["source_name"] == m["instance_name"] == "default"
    )
    return {m[key]: m for m in sorted(mappings, key=lambda m: m["mapping_id"])}


def get_landed_files(tables, kind):
    return sorted(
        (f for f in tables["landed_files"] if f["kind"] == kind),
        key=lambda f: f["file_id"],
    )
