"""Reference implementations of the mapping import and suggestion jobs."""

from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

from tallybridge.plans.budget.sql import OUTTURN_VALUES
from tests.brute_force.common import (
    get_landed_files,
    matches_pattern,
    fold,
    group_rows,
    get_plan_mappings,
)
from tests.support.tables import run_sql

MAPPING_KEY = ("code", "source_name", "instance_name", "what")
CSV_COLUMNS = """code what name description dataset dataelement category_option_combo category_option category_combo
    instance_name source_name""".split()
SHEET_COLUMNS = [*CSV_COLUMNS, "source_orgunit", "destination_orgunit"]


def split_records(text):
    """Parse CSV text into records one character at a time. Return None if the quoting is malformed."""
    records = []
    fields = []
    field = ""
    state = "start"
    position = 0
    while position <= len(text):
        char = text[position : position + 1]
        if state != "quoted" and text.startswith("\r\n", position):
            char = "\r\n"
        position += len(char) or 1
        if state == "quoted":
            if not char:
                return None
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"':
            if state == "bare":
                return None
            state, field = "quoted", field + '"' * (state == "closed")
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char in ("\n", "\r\n", ""):
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            state, field = "bare", field + char
    return records


def uploads(tables, kind):
    """Yield each file's ID and its records as dicts, with None instead of records if the file is rejected."""
    for file in get_landed_files(tables, kind):
        rows = split_records(file["content"] or "")
        if not rows or (kind == "mapping_csv" and len(set(map(len, rows))) > 1):
            yield file["file_id"], None
            continue
        header = [fold(name) for name in rows[0]]
        columns = CSV_COLUMNS if kind == "mapping_csv" else SHEET_COLUMNS
        row_dicts = (
            dict(zip(header, fields + [""] * len(header))) for fields in rows[1:]
        )
        records = [{name: row.get(name, "") for name in columns} for row in row_dicts]
        yield file["file_id"], [
            {**r, "category_option_combo": r["category_option_combo"] or None}
            for r in records
        ]


def key_of(mapping):
    return tuple(mapping[name] for name in MAPPING_KEY)


def imported(tables, kind, n_columns):
    seen_keys = set(map(key_of, tables["code_mappings"]))
    for file_id, records in uploads(tables, kind):
        if records is None:
            yield file_id, 0, "file_rejected", *[None] * n_columns
        for record_no, record in enumerate(records or [], 1):
            yield file_id, record_no, (
                "ignored" if key_of(record) in seen_keys else "inserted"
            ), *record.values()
            seen_keys.add(key_of(record))


def mapping_import_csv(tables):
    return imported(tables, "mapping_csv", len(CSV_COLUMNS))


def mapping_import_sheet(tables):
    return imported(tables, "mapping_sheet", len(SHEET_COLUMNS))


def apply_mapping_sheets(tables):
    existing = tables["code_mappings"]
    columns = [*SHEET_COLUMNS[:-1], "dest_orgunit"]
    inserted = [
        dict(zip(columns, fields))
        for _, _, outcome, *fields in mapping_import_sheet(tables)
        if outcome == "inserted"
    ]
    return [
        {**m, "mapping_id": n}
        for n, m in enumerate(
            sorted(existing, key=lambda m: m["mapping_id"]) + inserted
        )
    ]


def find_skipped_rows(tables, mappings, feed):
    """Return (reason, code) by row ID for rows the feed's sync skips, or None if conflicting codes abort the sync."""
    mapped_votes = {
        m["source_orgunit"]
        for m in get_plan_mappings({"code_mappings": mappings}, "ou")
    } - {None}
    if feed == "outturn":
        rows = tables["budget_outturns"]
        code_column = "item_code"
        normalize = str
        mapped_codes = {
            m["code"] for m in get_plan_mappings({"code_mappings": mappings}, "de")
        }
    else:
        rows = tables["indicator_projections"]
        code_column = "indicator_code"
        normalize = fold
        mapped_codes = Counter(
            fold(m["code"])
            for m in mappings
            if (m["what"], m["source_name"]) == ("de", "budget")
        )
        if mapped_codes.total() > len(mapped_codes):
            return None
    skipped = {}
    for row in rows:
        if row["vote_code"] not in mapped_votes:
            skipped[row["row_id"]] = "unmapped_vote", row["vote_code"]
        elif (
            row[code_column] is None or normalize(row[code_column]) not in mapped_codes
        ):
            skipped[row["row_id"]] = "unmapped_element", row[code_column]
        elif not matches_pattern(
            r"\d{4}([-/]\d{4})?", (row["fiscal_year"] or "").replace(" ", "")
        ):
            skipped[row["row_id"]] = "bad_fiscal_year", row["fiscal_year"]
    return skipped


def skipped_lines_current(tables):
    for feed in ("outturn", "indicator"):
        skipped_before = find_skipped_rows(tables, tables["code_mappings"], feed)
        skipped_after = find_skipped_rows(tables, apply_mapping_sheets(tables), feed)
        run_no, skipped = (
            (1, skipped_before or {}) if skipped_after is None else (2, skipped_after)
        )
        yield from (
            (feed, row_id, run_no, *entry, skipped_before[row_id][0])
            for row_id, entry in skipped.items()
        )


def mapping_import_resync(tables):
    merged_mappings = apply_mapping_sheets(tables)
    merged_table = pa.Table.from_pylist(
        merged_mappings, pq.read_schema(f"{tables.data_dir}/code_mappings.parquet")
    )
    mapped_votes = {
        mapping["source_orgunit"] for mapping in get_plan_mappings(tables, "ou")
    }
    mapped_codes = {mapping["code"] for mapping in get_plan_mappings(tables, "de")}
    lines = {line["row_id"]: line for line in tables["budget_outturns"]}
    for row_id, *fields in run_sql(
        OUTTURN_VALUES, tables.data_dir, code_mappings=merged_table
    )[1]:
        no_unit = lines[row_id]["vote_code"] not in mapped_votes
        no_element = lines[row_id]["item_code"] not in mapped_codes
        missing_mapping = (
            "both"
            if no_unit and no_element
            else "unit" if no_unit else "element" if no_element else None
        )
        yield row_id, *fields, 2 if missing_mapping else 1, missing_mapping


def mapping_upsert(tables):
    def get_mapping_values(row):
        destination = row[
            "dest_orgunit" if "dest_orgunit" in row else "destination_orgunit"
        ]
        return (
            row["name"],
            row["dataelement"],
            row["category_option_combo"],
            row["source_orgunit"],
            destination,
        )

    updates_by_key = group_rows(
        (r for _, records in uploads(tables, "mapping_sheet") for r in records or []),
        key_of,
    )
    for mapping in tables["code_mappings"]:
        updates = updates_by_key.get(key_of(mapping), [])
        action = "updated" if updates else "kept"
        yield mapping["mapping_id"], *key_of(mapping), action, *get_mapping_values(
            [mapping, *updates][-1]
        ), len(updates)
    for key in updates_by_key.keys() - set(map(key_of, tables["code_mappings"])):
        yield None, *key, "created", *get_mapping_values(updates_by_key[key][-1]), len(
            updates_by_key[key]
        )


@cache
def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def mapping_suggestions(tables):
    candidates = get_plan_mappings(tables, "de")
    mapped_codes = {candidate["code"] for candidate in candidates}
    lines = (
        line
        for line in tables["budget_outturns"]
        if line["item_code"] and line["item_description"]
    )
    for code, item_lines in group_rows(lines, lambda line: line["item_code"]).items():
        if code not in mapped_codes:
            counts = Counter(line["item_description"] for line in item_lines)
            _, top_description = min(
                (-count, description) for description, count in counts.items()
            )
            scores = (
                (
                    edit_distance(top_description.lower(), c["name"].lower()),
                    c["mapping_id"],
                    c["code"],
                )
                for c in candidates
            )
            for rank, (distance, mapping_id, suggested_code) in enumerate(
                sorted(scores)[:3], 1
            ):
                yield code, rank, top_description, mapping_id, suggested_code, distance
