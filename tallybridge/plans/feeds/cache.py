"""Build the index of cached snapshots."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.functions.json_source import canonical_members
from tallybridge.functions.json_text import build_object_from_map
from tallybridge.functions.text import or_empty
from tallybridge.settings import RUN_TIME
from tallybridge.sources.json_files import parse_snapshot_files
from tallybridge.sources.tables import read_landed_files

CACHE_KEY_LENGTH = 12


def canonical_request_text() -> Column:
    """Return a snapshot's request as a canonical string, independent of variable order and whitespace."""
    variables = build_object_from_map(canonical_members(col("variables")))
    operation, endpoint, schema = (
        or_empty(col(name)) for name in ("operation", "endpoint", "schema_tag")
    )
    return format_string(
        "op=%s|vars=%s|endpoint=%s|schema=%s", operation, variables, endpoint, schema
    )


def index_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    lifetime: timedelta = timedelta(0),
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Select the latest readable snapshot to serve for each distinct request.

    A snapshot is 'fresh' until its TTL (`lifetime`) expires. It is then 'stale' and should be served only if a new
    fetch fails. A TTL of zero or less disables expiry. A request without a readable file is a 'miss'.
    """
    sort_key = when(col("reason").isNull(), struct("landed_at", "file_id"))
    served = col("served")
    is_expired = (
        served["landed_at"] < timestamp_ntz_literal(run_time - lifetime)
        if lifetime > timedelta(0)
        else lit(False)
    )
    return (
        parse_snapshot_files(read_landed_files(spark, data_dir, "snapshot"))
        .select(
            canonical_request_text().alias("request_text"), sort_key.alias("arrival")
        )
        .groupBy("request_text")
        .agg(count("*").alias("n_files"), F.max("arrival").alias("served"))
        .select(
            "request_text",
            substring(sha2("request_text", 256), 1, CACHE_KEY_LENGTH).alias(
                "cache_key"
            ),
            "n_files",
            served["file_id"].alias("served_file_id"),
            when(served.isNull(), "miss")
            .when(is_expired, "stale")
            .otherwise("fresh")
            .alias("state"),
        )
    )


def snapshot_cache_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the cached snapshots with a one-week TTL."""
    return index_snapshots(spark, data_dir, lifetime=timedelta(weeks=1))
