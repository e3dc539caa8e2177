"""Delivery monitoring: track each submission's current status and detect overdue results.

Any row may arrive late or be redelivered, so neither job sets a watermark, and both keep a small state per key
indefinitely. A batch accesses only the state of its own keys. At scale, use Spark's RocksDB state store.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    struct,
    when,
)

from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.plans.submissions.requests import validate_requests, filter_queued
from tallybridge.sources.streams import (
    FILES_PER_BATCH,
    read_stream,
    create_replay_inbox,
)
from tallybridge.storage.folders import resolve_output_folder
from tallybridge.storage.ledgers import create_empty_df
from tallybridge.storage.tables import Table
from tallybridge.streaming.runner import run_stream


def compute_current_statuses(events: DataFrame) -> DataFrame:
    """Return each submission's latest event and its event and retry counts. `events` must be deduplicated."""
    return (
        events.groupBy("submission_id")
        .agg(
            F.max(struct("event_at", "event_id", "status")).alias("last"),
            count("*").alias("n_events"),
            count_if(col("kind") == "retry").alias("retry_count"),
        )
        .selectExpr(
            "submission_id",
            "last.status",
            "last.event_id AS last_event_id",
            "last.event_at AS last_event_at",
            "n_events",
            "retry_count",
        )
    )


def track_statuses(events: DataFrame) -> DataFrame:
    """Apply `compute_current_statuses` to a stream with duplicate, out-of-order and arbitrarily late events.

    There are two stateful operators: deduplication by event id, and aggregation to one row per submission. The first
    spreads a skewed submission's events across all tasks, which partially aggregate them before the second.
    """
    projected_df = events.select(
        "event_id", "submission_id", "event_at", "kind", "status"
    )
    return compute_current_statuses(projected_df.dropDuplicates(["event_id"]))


def track_response_times(
    submissions: DataFrame, events: DataFrame, allowance: timedelta
) -> DataFrame:
    """Return each submission's `deadline`, first result time and `state`: 'late', 'unanswered' or null if neither.

    The two streams are unioned and aggregated with min and max instead of joined. Duplicates then have no effect,
    either side may arrive first, and the streaming state is one row per submission regardless of its event count.
    """
    receipts_df = filter_queued(validate_requests(submissions)).select(
        "submission_id", "sender", "received_at"
    )
    results_df = events.filter(col("kind") == "result").select(
        "submission_id", "event_at"
    )
    deadline = col("deadline")
    first_result_at = col("first_result_at")
    state = when(deadline.isNotNull() & first_result_at.isNull(), "unanswered").when(
        first_result_at > deadline, "late"
    )
    return (
        receipts_df.unionByName(results_df, allowMissingColumns=True)
        .groupBy("submission_id")
        .agg(
            F.max("sender").alias("sender"),
            F.max("received_at").alias("received_at"),
            F.min("event_at").alias("first_result_at"),
        )
        .withColumn(
            "deadline",
            col("received_at") + make_dt_interval(secs=lit(allowance.total_seconds())),
        )
        .withColumn("state", state)
    )


def run_status(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: timedelta | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert status changes from incoming events into the `submission_status` table, and return its contents."""
    output = resolve_output_folder(spark, output_dir)
    table = Table(output / "submission_status", ["submission_id"])
    statuses_df = track_statuses(
        read_stream(spark, inbox_dir, "submission_events", files_per_batch)
    )
    run_stream(
        statuses_df, table.upsert, output / "status_state", interval, state_partitions
    )
    return table.read(create_empty_df(spark, statuses_df.schema))


def run_overdue_watch(
    spark: SparkSession,
    submission_inbox_dir: str,
    event_inbox_dir: str,
    output_dir: str | None = None,
    *,
    allowance: timedelta = timedelta(minutes=15),
    as_of: datetime | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: timedelta | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the `overdue` table of valid submissions with no on-time result, and return those due before `as_of`.

    A row is deleted if an on-time result is ingested later. Without `as_of`, all deadlines are treated as passed.
    """
    output = resolve_output_folder(spark, output_dir)
    table = Table(output / "overdue", ["submission_id"])
    response_times_df = track_response_times(
        read_stream(spark, submission_inbox_dir, "submissions", files_per_batch),
        read_stream(spark, event_inbox_dir, "submission_events", files_per_batch),
        allowance,
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        table.upsert(batch_df, delete=col("state").isNull())

    run_stream(
        response_times_df,
        upsert_batch,
        output / "overdue_progress",
        interval,
        state_partitions,
    )
    overdue_df = table.read(create_empty_df(spark, response_times_df.schema))
    return (
        overdue_df.filter(col("deadline") < timestamp_ntz_literal(as_of))
        if as_of
        else overdue_df
    ).drop("deadline")


def stream_submission_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored delivery events through the status stream."""
    inbox_dir, n_files = create_replay_inbox(spark, data_dir, "submission_events")
    return run_status(spark, inbox_dir, files_per_batch=n_files)


def stream_overdue_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored submissions and events through the overdue monitoring stream."""
    inbox_dirs, file_counts = zip(
        *(
            create_replay_inbox(spark, data_dir, name)
            for name in ("submissions", "submission_events")
        )
    )
    return run_overdue_watch(spark, *inbox_dirs, files_per_batch=max(file_counts))
