"""Helpers for reading and writing small tables without Spark."""

import json
import os
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybridge.sources.schemas import SCHEMAS

SAMPLE_TABLES = [name for name in SCHEMAS if name != "accounts"]

NOON = datetime(2025, 3, 10, 12)

# Defaults for non-nullable columns, so each test only needs to set the relevant ones.
COLUMN_DEFAULTS = {
    "submissions": {"received_at": NOON},
    "submission_events": {"event_at": NOON, "kind": "result"},
    "budget_outturns": {"pulled_at": NOON, "government": "central"},
    "indicator_projections": {"pulled_at": NOON},
    "code_mappings": dict.fromkeys(
        ["uid", "code", "name", "description", "dataset", "dataelement"], ""
    )
    | {"instance_name": "plan", "source_name": "budget"},
    "landed_files": {"landed_at": NOON},
    "tracked_entities": {"created_at": NOON},
    "org_units": {"name": "", "short_name": "", "address": "", "deleted": False},
    "unit_attributes": dict.fromkeys(["name", "short_name", "value_type"], "")
    | dict.fromkeys(["mandatory", "is_unique", "for_units"], False),
    "relay_requests": dict.fromkeys(
        ["uid", "batch_id", "object_type", "content_type", "body", "response"], ""
    )
    | dict.fromkeys(["async_job_id", "msisdn", "facility", "district"], "")
    | {
        "created_at": NOON,
        "cc_servers": [],
        "status": "ready",
        "retries": 0,
        "suspended": False,
    },
    "relay_servers": {
        "uid": "",
        "url": "",
        "http_method": "POST",
        "suspended": False,
        "start_hour": 0,
        "end_hour": 23,
    },
}


def get_sample_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


class LazyTables(dict):
    """Maps table names to lists of row dicts, loading each table from the data directory on first access."""

    def __init__(self, data_dir):
        super().__init__()
        self.data_dir = data_dir

    def __missing__(self, name):
        self[name] = pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        return self[name]


def write_rows(path, name, rows):
    """Write rows of the table `name` to one Parquet file. The first column defaults to the 1-based row number."""
    schema = pq.read_schema(
        f"{get_sample_dir('sf0.001')}/{name}.parquet"
    ).remove_metadata()
    filled_rows = [
        {schema.names[0]: n, **COLUMN_DEFAULTS.get(name, {}), **row}
        for n, row in enumerate(rows, 1)
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(filled_rows, schema), path)


def write_tables(data_dir, **tables) -> str:
    """Write the given tables to a data directory and return its path. Other sample tables are written empty."""
    for name in SAMPLE_TABLES:
        write_rows(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(sql, data_dir, **overrides):
    """Return the column names and rows of a DuckDB query on `data_dir`, with optional Arrow table overrides."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in overrides.items():
            connection.from_arrow(table).create_view(name, replace=True)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_sorted_rows(directory, *columns):
    """Read columns from a Parquet directory as sorted tuples, or as plain values if one column is given."""
    rows = pq.read_table(directory, columns=list(columns)).to_pylist()
    return sorted(
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    )


def read_json_lines(directory):
    """Read all records from a directory of JSON Lines files, in no particular order."""
    data_files = (path for path in Path(directory).rglob("[!._]*") if path.is_file())
    return [
        json.loads(line)
        for path in data_files
        for line in path.read_bytes().splitlines()
    ]
