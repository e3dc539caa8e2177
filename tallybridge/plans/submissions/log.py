"""Submission log: the current state of each submission, aggregated from its delivery events."""

import operator
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tallybridge.functions.dates import date_range, timestamp_ntz_literal
from tallybridge.functions.expressions import all_of, equality_filter
from tallybridge.operators.paging import DEFAULT_PAGE_SIZE, Page, paginate
from tallybridge.settings import RUN_TIME
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import Folder, resolve_output_folder
from tallybridge.storage.ledgers import append_new
from tallybridge.storage.tables import Table

# Sort key for a submission's events, independent of arrival order.
EVENT_ORDER = ["event_at", "event_id"]

# Maps each count column of the daily report to the statuses it includes.
STATUS_GROUPS = {
    "n_delivered": ("SUCCESS", "success", "WARNING"),
    "n_failed": ("failed", "ERROR"),
    "n_queued": ("queued",),
}


def build_log_entries(events: DataFrame) -> DataFrame:
    """Aggregate events into one log entry per submission. Duplicate events do not affect the result."""
    return _to_log_entries(_aggregate_log_state(events))


def merge_events(events: DataFrame, output: Folder) -> DataFrame:
    """Merge events into the `submission_log` table, upserting only affected submissions, and return its entries.

    Each field tracks the event that set it, so the merge reduces to min/max aggregations, which are idempotent
    and order-independent. Only retries need counting, so their event ids are stored in `retry_ids`.
    """
    table = Table(output / "submission_log", ["submission_id"])
    retries = (
        events.filter(col("kind") == "retry")
        .select("event_id", "submission_id")
        .distinct()
    )
    all_retries = append_new(retries, output / "retry_ids", ["event_id"])
    log_state = _aggregate_log_state(events)
    if table.exists():
        retry_counts = all_retries.groupBy("submission_id").agg(
            count("*").cast("int").alias("retry_count")
        )
        stored_state = table.read().unionByName(retry_counts, allowMissingColumns=True)
        affected_state = stored_state.join(
            events.select("submission_id").distinct(), "submission_id", "left_semi"
        )
        agg_exprs = (
            (F.min if name == "submitted_at" else F.max)(name).alias(name)
            for name in log_state.columns[1:]
        )
        log_state = (
            log_state.unionByName(affected_state)
            .groupBy("submission_id")
            .agg(*agg_exprs)
        )
    table.upsert(log_state)
    return _to_log_entries(table.read())


def submission_log_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivery events into the stored submission log and return the updated log."""
    return merge_events(
        read_table(spark, data_dir, "submission_events"),
        resolve_output_folder(spark, output_dir),
    )


def search_log(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str | None = None,
    task_id: str | None = None,
    submission_id: int | None = None,
    submitted_at: datetime | None = None,
    from_date: date | None = None,
    to_date: date | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of the log entries that match the given filters, newest first.

    `from_date` and `to_date` are inclusive bounds, both at 00:00 on the given date. When reading a delivery log,
    partitions outside the date range are pruned.
    """
    since, until = (submitted_at.date(),) * 2 if submitted_at else (from_date, to_date)
    submitted_col = col("submitted_at")
    bounds = (
        (operator.eq, submitted_at),
        (operator.ge, from_date),
        (operator.le, to_date),
    )
    entries = (
        build_log_entries(
            read_table(spark, data_dir, "submission_events", since=since, until=until)
        )
        .filter(
            equality_filter(status=status, task_id=task_id, submission_id=submission_id)
        )
        .filter(
            all_of(
                compare(submitted_col, timestamp_ntz_literal(bound))
                for compare, bound in bounds
                if bound
            )
        )
    )
    return paginate(
        entries, [submitted_col.desc(), "submission_id"], Page(page, page_size)
    )


def submission_log_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of successful submissions from February to May 2025."""
    entries = search_log(
        spark,
        data_dir,
        status="SUCCESS",
        from_date=date(2025, 2, 1),
        to_date=date(2025, 6, 1),
        page=2,
    )
    return entries.select(
        "submission_id",
        "item_no",
        "submitted_at",
        "total",
        "total_pages",
        "last_item",
        "has_next",
    )


def submission_daily_status(
    spark: SparkSession,
    data_dir: str,
    *,
    n_days: int = 200,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Count submissions per day by current status over the last `n_days`, zero-filling days with no submissions."""
    run_date = run_time.date()
    start_date = lit(run_date - timedelta(days=n_days - 1))
    end_date = lit(run_date)
    received = (
        read_table(spark, data_dir, "submissions")
        .select("submission_id", col("received_at").cast("date").alias("log_date"))
        .filter(col("log_date").between(start_date, end_date))
        .dropDuplicates(["submission_id"])
    )
    status_df = build_log_entries(
        read_table(spark, data_dir, "submission_events")
    ).select("submission_id", "status")
    calendar = spark.range(1, numPartitions=1).select(
        explode(date_range(start_date, end_date)).alias("log_date")
    )
    counts = (
        count_if(col("status").isin(*statuses)).alias(name)
        for name, statuses in STATUS_GROUPS.items()
    )
    return (
        received.join(status_df, "submission_id", "left")
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("log_date")
        .agg(count("submission_id").alias("n_received"), *counts)
        .withColumn("n_other", col("n_received") - sum(map(col, STATUS_GROUPS)))
    )


def _aggregate_log_state(events: DataFrame) -> DataFrame:
    """Aggregate events per submission, storing each string field as a struct of its event's sort key and `text`."""
    kind = col("kind")

    def latest_value(column: str, condition: Column) -> Column:
        return F.max(
            when(condition, struct(*EVENT_ORDER, col(column).alias("text")))
        ).alias(column)

    return events.groupBy("submission_id").agg(
        F.min("event_at").alias("submitted_at"),
        latest_value("status", lit(True)),
        count_distinct(when(kind == "retry", col("event_id")))
        .cast("int")
        .alias("retry_count"),
        F.max(when(kind.isin("result", "retry"), col("event_at"))).alias(
            "last_attempt_at"
        ),
        latest_value("task_id", col("task_id").isNotNull()),
        latest_value("errors", kind == "result"),
        latest_value("response", col("response") != ""),
    )


def _to_log_entries(log_state: DataFrame) -> DataFrame:
    return log_state.withColumns(
        {
            name: col(f"{name}.text")
            for name in ("status", "task_id", "errors", "response")
        }
    )
