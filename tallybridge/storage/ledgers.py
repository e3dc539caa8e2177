"""Append-only outputs with unique keys, such as logs and quarantines.

Progress is tracked only by the written data, and appends are idempotent: a rerun, or a restart after a
crash mid-write, adds only the missing keys. Each folder supports one writer at a time.
"""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallybridge.operators.keyed import anti_join_null_safe
from tallybridge.storage.folders import Folder


def appending(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer with its own staging directory.

    Hadoop stages every write in the same hidden subfolder and commits everything in it, including
    leftovers from killed jobs. A random attempt id gives each write a separate subfolder.
    """
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
    )


def build_bloom_filter_options(column: str) -> dict[str, str]:
    """Build Parquet options that write a Bloom filter on `column` for each row group, for point lookups."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        # A Bloom filter is capped at 1 MB, which is enough for roughly this many keys.
        "parquet.block.row.count.limit": "800000",
    }


def append_new(
    rows: DataFrame,
    folder: Folder,
    keys: Sequence[str],
    *,
    within: Column | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append the rows whose keys are not yet in a Parquet folder, and return the folder's full contents.

    `rows` must be unique by key. `within` is a predicate that all of them satisfy, e.g. from `build_key_prefilter`;
    existing rows that fail it are never shuffled, and often not read.
    """
    reader = folder.spark.read.schema(rows.schema)
    if folder.exists():
        existing_df = reader.parquet(folder.path)
        rows = anti_join_null_safe(
            rows, existing_df if within is None else existing_df.filter(within), keys
        )
    appending(rows).options(**(options or {})).parquet(folder.path)
    return reader.parquet(folder.path)


def read_ledger(folder: Folder, schema: str | StructType) -> DataFrame:
    """Read a Parquet folder with the given schema, or return an empty DataFrame if it does not exist yet."""
    if not folder.exists():
        return create_empty_df(folder.spark, schema)
    return folder.spark.read.schema(schema).parquet(folder.path)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate that restricts `column` to its min/max range in `rows`."""
    data_type = rows.schema[column].dataType
    bounds = rows.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return col(column).between(*(lit(bound).cast(data_type) for bound in bounds))
