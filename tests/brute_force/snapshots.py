"""Brute-force reference implementations for reading budget system snapshots."""

import hashlib
import re
from collections import Counter
from datetime import datetime

from tests.brute_force.common import (
    to_compact_json,
    get_nested,
    get_landed_files,
    fold,
    group_rows,
    is_number,
    parse,
    get_plan_mappings,
    get_nested_text,
    index_units_by_vote,
)

OPTION_COMBOS = {
    "release": "FcZgA2sys1F",
    "expenditure": "C26fobnyPLc",
    "approved": "abgX6hsxvaT",
    "planned": "Hwbi4DDMjjd",
}


def extract_records(file):
    content = parse(file["content"])
    nested_records = get_nested(content, "data", file["operation"], kind=list)
    return (
        get_nested(content, file["operation"], kind=list)
        if nested_records is None
        else nested_records
    )


def readable(tables, *operations):
    files = (
        f
        for f in get_landed_files(tables, "snapshot")
        if f["operation"] in operations and extract_records(f) is not None
    )
    return sorted(files, key=lambda file: file["landed_at"])


def records(tables, *operations):
    for file in readable(tables, *operations):
        for position, record in enumerate(extract_records(file), 1):
            yield file, position, record


def get_fiscal_year(file):
    return get_nested_text(parse(file["variables"]), "fiscalYear")


def get_fiscal_periods(fiscal_year):
    """Return a fiscal year's periods keyed by slot (q1-q4, target), or an empty dict if the year is malformed."""
    year_match = re.fullmatch(
        r"([0-9]{4})(?:[-/]([0-9]{4}))?", (fiscal_year or "").replace(" ", "")
    )
    if not year_match:
        return {}
    start = year_match[1]
    end = year_match[2] or year_match[1]
    return {
        "q1": f"{start}Q3",
        "q2": f"{start}Q4",
        "q3": f"{end}Q1",
        "q4": f"{end}Q2",
        "target": f"{start}July",
    }


def outturn_snapshot_scan(tables):
    for file, position, record in records(tables, "centralOutturns", "localOutturns"):
        government = file["operation"].removesuffix("Outturns")
        separator = "_" if government == "local" else ""
        quarter_fields = (
            f"Q{n}{separator}{measure}"
            for n in (1, 2, 3, 4)
            for measure in ("Release", "Expenditure")
        )
        amounts = (
            get_nested(record, field)
            for field in ("ApprovedBudget", "RevisedBudget", *quarter_fields)
        )
        codes = (
            get_nested_text(record, field)
            for field in ("Fiscal_Year", "Vote_Code", "Item_Code")
        )
        yield file["file_id"], position, government, *codes, *(
            float(a) if is_number(a) else None for a in amounts
        )


def indicator_snapshot_scan(tables):
    latest_file_ids = {
        get_fiscal_year(file): file["file_id"]
        for file in readable(tables, "indicatorProjections")
    }
    fields = [
        "Fiscal_Year",
        "Vote_Code",
        "Indicator_Code",
        "Target_Y1",
        "Q1_Actual_Target",
        "Q1_Reason_For_Variation",
    ]
    fields += [
        f"Q{n}_{name}"
        for n in (2, 3, 4)
        for name in ("Cum_Performance", "Reason_For_Variation")
    ]
    for file, position, record in records(tables, "indicatorProjections"):
        yield file["file_id"], position, file["file_id"] in latest_file_ids.values(), *(
            get_nested_text(record, f) for f in fields
        )


def indicator_snapshot_values(tables):
    units = index_units_by_vote(tables)
    budget_mappings = (
        m
        for m in tables["code_mappings"]
        if (m["what"], m["source_name"]) == ("de", "budget")
    )
    elements = {
        fold(mapping["code"]): mapping["dataelement"] for mapping in budget_mappings
    }
    for (
        file_id,
        position,
        is_current,
        year,
        vote,
        code,
        target,
        *quarter_values,
    ) in indicator_snapshot_scan(tables):
        if (
            not is_current
            or vote not in units
            or code is None
            or fold(code) not in elements
        ):
            continue
        slots = zip(
            get_fiscal_periods(year).items(),
            [*quarter_values[::2], target],
            [*quarter_values[1::2], None],
        )
        outputs = [
            (slot, kind, period, text)
            for (slot, period), value, reason in slots
            for kind, text in (("comment", reason), ("value", value))
            if value and text
        ]
        for seq, (slot, kind, period, text) in enumerate(outputs, 1):
            combos = (
                "HllvX50cXC0",
                "NWhCUsy6l47",
                "Px8Lqkxy2si" if slot == "target" else "HKtncMjp06U",
            )
            yield file_id, position, seq, slot, kind, units[vote], elements[
                fold(code)
            ], period, *combos, text


def outcome_snapshot_scan(tables):
    fields = [
        "Fiscal_Year",
        "Programme_Code",
        "Programme_Outcome_Indicator_Code",
        "Target_Y1",
    ]
    fields += [
        f"Q{n}_{name}" for n in (2, 4) for name in ("Actual", "Reason_For_Variation")
    ]
    for file, position, record in records(tables, "outcomeProjections"):
        yield file["file_id"], position, *(
            get_nested_text(record, field) for field in fields
        )


def budget_code_lists(tables):
    for operation, prefix in (("votes", "Vote"), ("budgetOutputs", "Budget_Output")):
        line_counts = Counter(
            line[f"{prefix.lower()}_code"] for line in tables["budget_outturns"]
        )
        entries = [
            (get_nested_text(r, f"{prefix}_Code"), get_nested_text(r, f"{prefix}_Name"))
            for *_, r in records(tables, operation)
        ]
        for code, occurrences in group_rows(entries, lambda entry: entry[0]).items():
            if code:
                yield operation, *occurrences[-1], len(occurrences), line_counts[code]


def outturn_pattern_values(tables):
    units = index_units_by_vote(tables)
    elements = {
        mapping["code"]: mapping["dataelement"]
        for mapping in get_plan_mappings(tables, "de")
    }
    for file, position, record in records(tables, "centralOutturns", "localOutturns"):
        periods = get_fiscal_periods(get_fiscal_year(file))
        dimensions = units.get(get_nested_text(record, "Vote_Code")), elements.get(
            get_nested_text(record, "Item_Code")
        )
        if not periods or None in dimensions:
            continue
        for field, amount in record.items():
            if field.lower() == "approvedbudget":
                measure, period = "approved", periods["target"]
            else:
                measure = fold(re.sub("^[_-]", "", field[2:]))
                period = periods.get(field[:2].lower())
            if period and is_number(amount):
                combo = OPTION_COMBOS.get(measure, "HllvX50cXC0")
                yield file[
                    "file_id"
                ], position, field, measure, *dimensions, period, combo, str(
                    round(amount)
                )


def request_text(file):
    variables = to_compact_json(get_nested(parse(file["variables"]), kind=dict) or {})
    operation, endpoint, schema = (
        file[name] or "" for name in ("operation", "endpoint", "schema_tag")
    )
    return f"op={operation}|vars={variables}|endpoint={endpoint}|schema={schema}"


def snapshot_cache_index(tables):
    for canonical_request, files in group_rows(
        get_landed_files(tables, "snapshot"), request_text
    ).items():
        candidates = [
            (file["landed_at"], file["file_id"])
            for file in files
            if extract_records(file) is not None
        ]
        landed_at, latest_file_id = max(candidates, default=(None, None))
        state = (
            "miss"
            if not candidates
            else "fresh" if landed_at >= datetime(2025, 6, 24) else "stale"
        )
        yield canonical_request, hashlib.sha256(canonical_request.encode()).hexdigest()[
            :12
        ], len(files), latest_file_id, state
