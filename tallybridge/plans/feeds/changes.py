"""Cursor-based pagination of the change feed, so that pulls can be resumed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by

from tallybridge.errors import ConfigurationError
from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.functions.expressions import chunk_no
from tallybridge.operators.numbering import add_row_numbers
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import resolve_output_folder
from tallybridge.storage.tables import Table

FEED_ORDER = ["ts", "event_id"]


def summarize_pages(paged_df: DataFrame) -> DataFrame:
    """Return each page's size, first change, last change (the cursor) and `has_next` flag."""
    item_no = col("item_no")
    return (
        paged_df.groupBy("page_no")
        .agg(
            count("*").cast("int").alias("n_changes"),
            F.min("ts").alias("first_ts"),
            min_by("event_id", item_no).alias("first_id"),
            F.max("ts").alias("end_ts"),
            max_by("event_id", item_no).alias("end_id"),
        )
        .withColumn(
            "has_next", col("page_no") < paged_df.agg(F.max("page_no")).scalar()
        )
    )


def page_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime,
    until: datetime,
    after_ts: datetime | None = None,
    after_id: int | None = None,
    page_size: int = 200,
) -> DataFrame:
    """Paginate and write the distinct changes from `since` to `until` (both inclusive), and return page summaries.

    To resume a pull, pass the `end_ts` and `end_id` of the last consumed page as `after_ts` and `after_id`.
    """
    if (after_ts is None) != (after_id is None):
        raise ConfigurationError("a cursor needs both after_ts and after_id")
    ts = col("ts")
    changes_df = read_table(spark, data_dir, "events").filter(
        ts.between(timestamp_ntz_literal(since), timestamp_ntz_literal(until))
    )
    if after_ts is not None:
        changes_df = changes_df.filter(
            (ts > timestamp_ntz_literal(after_ts))
            | ((ts == timestamp_ntz_literal(after_ts)) & (col("event_id") > after_id))
        )
    numbered_df = add_row_numbers(changes_df.select(*FEED_ORDER).distinct(), FEED_ORDER)
    paged_df = numbered_df.withColumn("page_no", chunk_no(col("item_no"), page_size))
    return summarize_pages(
        Table(resolve_output_folder(spark, output_dir) / "paged_changes").replace(
            paged_df
        )
    )


def replay_changes(
    spark: SparkSession, data_dir: str, *, ids: Sequence[int]
) -> DataFrame:
    """Refetch the changes with the given event IDs, regardless of timestamp."""
    return (
        read_table(spark, data_dir, "events")
        .filter(col("event_id").isin(list(ids)))
        .distinct()
    )


def change_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the changes from 3 to 29 January 2024."""
    return page_changes(
        spark, data_dir, since=datetime(2024, 1, 3), until=datetime(2024, 1, 29)
    )
