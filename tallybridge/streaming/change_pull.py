"""Scheduled incremental pulls of the change feed, each resuming where the previous run ended."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tallybridge.sources.schemas import SCHEMAS
from tallybridge.sources.streams import FILES_PER_BATCH, read_stream
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import Folder, fresh_folder, resolve_output_folder
from tallybridge.storage.ledgers import append_new, build_range_filter, read_ledger
from tallybridge.streaming.runner import run_stream

CHANGE_COLUMNS = ["event_id", "ts", "event_type"]


def land_changes(batch_df: DataFrame, output: Folder, window: timedelta) -> None:
    """Append a batch's new changes to `changes` with their window start, or to `untimed_changes` if `ts` is null."""
    changes_df = batch_df.distinct()
    has_timestamp = col("ts").isNotNull()
    window_start = F.window("ts", f"{window.total_seconds()} seconds")["start"]
    windowed_df = changes_df.filter(has_timestamp).withColumn(
        "window_start", window_start
    )
    append_new(
        windowed_df,
        output / "changes",
        CHANGE_COLUMNS,
        within=build_range_filter(batch_df, "ts"),
    )
    append_new(
        changes_df.filter(~has_timestamp),
        output / "untimed_changes",
        CHANGE_COLUMNS,
        within=~has_timestamp,
    )


def pull_changes(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str | None = None,
    *,
    window: timedelta = timedelta(minutes=15),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new files from the feed's inbox and stop. Return counts of all landed changes per window and kind."""
    output = resolve_output_folder(spark, output_dir)
    feed_df = read_stream(spark, inbox_dir, "events", files_per_batch)
    run_stream(
        feed_df,
        lambda batch_df: land_changes(batch_df, output, window),
        output / "pull_progress",
    )
    return (
        read_ledger(
            output / "changes", f"{SCHEMAS['events']}, window_start timestamp_ntz"
        )
        .groupBy("window_start", col("event_type").alias("kind"))
        .agg(count("*").alias("n_changes"), F.max("ts").alias("last_ts"))
    )


def stream_change_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed in two incremental runs: older events first, then the rest."""
    feed_df = read_table(spark, data_dir, "events")
    is_older = col("event_id") <= lit(feed_df.agg(avg("event_id")).first()[0])
    inbox_dir = fresh_folder(spark).path
    output_dir = fresh_folder(spark).path
    for run_filter in (is_older, ~is_older):
        feed_df.filter(run_filter).write.mode("append").parquet(inbox_dir)
        window_counts_df = pull_changes(spark, inbox_dir, output_dir)
    return window_counts_df
