"""Detect invalid JSON in the request bodies and responses received by the gateway.

The error type points to the cause: a truncated payload was cut off in transit and can be resent, a malformed one is
a sender error, and a markup response is a proxy error page or a sign-in form.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, zeroifnull

from tallybridge.functions import json_grammar
from tallybridge.operators.expand import compute_once
from tallybridge.sources.tables import read_table


class JsonColumn(NamedTuple):
    """A column expected to hold JSON in rows matching `where`, with SQL expressions for the row id and sender."""

    table: str
    column: str
    row_id: str
    sender: str = "string(NULL)"
    where: str = "true"


JSON_COLUMNS = (
    JsonColumn("submissions", "body", "submission_id", "sender"),
    JsonColumn("submission_events", "response", "event_id", where="response <> ''"),
    JsonColumn(
        "relay_requests",
        "body",
        "request_id",
        "source_server",
        "contains(lower(content_type), 'json')",
    ),
    JsonColumn("tracker_imports", "body", "request_id"),
    JsonColumn("tracker_imports", "response", "request_id", where="response <> ''"),
)


def find_malformed_json(df: DataFrame, spec: JsonColumn) -> DataFrame:
    """Return distinct rows that fail strict JSON validation, with `fault` and `n_chars`. Payloads are not shuffled."""
    classified = compute_once(
        df.filter(spec.where), fault=json_grammar.classify_error(col(spec.column))
    )
    invalid = classified.filter(col("fault").isNotNull()).select(
        lit(spec.table).alias("table_name"),
        lit(spec.column).alias("column_name"),
        expr(spec.row_id).alias("row_id"),
        expr(spec.sender).alias("sender"),
        "fault",
        zeroifnull(length(spec.column)).alias("n_chars"),
    )
    return invalid.distinct()


def json_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bodies and responses that are not strict JSON, distinguishing truncation from other errors.

    Relayed bodies are checked only if they have a JSON content type, and responses only if they are non-empty.
    There is no limit on length or nesting depth.
    """
    invalid_dfs = (
        find_malformed_json(read_table(spark, data_dir, spec.table), spec)
        for spec in JSON_COLUMNS
    )
    return reduce(DataFrame.union, invalid_dfs)
