"""Delivery log shared by the intake job, the worker and operators' requeue requests.

The log folder contains the `submissions` table of valid requests and the `submission_events` table. It is also a
valid data folder, so any job that searches, counts or purges submissions can run on it. Both tables are partitioned
by submission date and bucketed by `submission_id`, so the worker can look up tasks and their requests without
shuffling either table.

A 'queued' or 'retry' event represents a task to send a submission once. Each task gets one 'result' event.
A submission's events have consecutive ids, with each result directly after its task, and non-decreasing timestamps.
This preserves event order even when timestamps tie, and rerunning a step produces the same events.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from tallybridge.functions import variants
from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.functions.ids import synthetic_event_id, task_id
from tallybridge.operators.keyed import join_lookup
from tallybridge.operators.membership import filter_new_rows
from tallybridge.operators.numbering import add_row_numbers
from tallybridge.plans.submissions.log import EVENT_ORDER
from tallybridge.plans.submissions.requests import (
    HEADER_FIELDS,
    QUEUED,
    deduplicate_submissions,
)
from tallybridge.sending.courier import find_superseded_payloads
from tallybridge.sources.schemas import LOG_TABLES
from tallybridge.sources.tables import get_log_table, read_table, align_to_schema
from tallybridge.storage.dated_tables import DatePartitionedTable, PartitionPeriod
from tallybridge.storage.folders import Folder, checkpoint, stage
from tallybridge.storage.ledgers import create_empty_df, read_ledger

# Schema of the `queued` ledger, which records every submission ever queued, including purged ones.
QUEUED_SCHEMA = """
    submission_id bigint, received_at timestamp_ntz, sender string, status string,
    org_unit string, period string, data_set string, n_keys int, task_id string"""


class DeliveryLog:
    """A delivery log stored in a folder. Assumes a single writer at a time."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.request_table = get_log_table(folder, "submissions")
        self.event_table = get_log_table(folder, "submission_events")

    def exists(self) -> bool:
        """Return whether any intake run has written to the log."""
        return self.event_table.exists()

    def requests(self) -> DataFrame:
        """Read the stored requests."""
        return self.request_table.read(bucketed=True).drop("filed_on")

    def events(self) -> DataFrame:
        """Read the logged events."""
        return self.event_table.read(bucketed=True).drop("filed_on")

    def start_from(self, data_dir: str) -> None:
        """Seed the log with a data folder's deduplicated submissions and events, unless it already exists.

        Orphan events get a null partition date, since a purge may delete the earliest one and leave the rest.
        """
        if self.exists():
            return
        submissions, events = (
            read_table(self.folder.spark, data_dir, name) for name in LOG_TABLES
        )
        if not self.request_table.exists():
            self.request_table.append(
                deduplicate_submissions(submissions), col("received_at")
            )
        first_event_times = events.groupBy("submission_id").agg(
            F.min("event_at").alias("submitted_at")
        )
        submission_times = first_event_times.join(
            submissions.select("submission_id").distinct(), "submission_id", "left_semi"
        )
        enriched_events = join_lookup(
            events.dropDuplicates(["event_id"]), submission_times, "submission_id"
        )
        self.event_table.append(
            self._as_events(enriched_events), col("submitted_at"), skewed=True
        )

    def queue(self, requests: DataFrame) -> None:
        """Store requests and enqueue each under its `task_id`. A rerun after an interruption adds only missing rows."""
        self.request_table.append(
            _filter_unlogged(requests, self.request_table), col("received_at")
        )
        tasks = requests.selectExpr(
            "submission_id", "task_id", "received_at AS submitted_at", "1 AS send_no"
        )
        self._add(
            _filter_unlogged(tasks, self.event_table),
            QUEUED,
            lit(QUEUED),
            col("submitted_at"),
        )

    def standings(self) -> DataFrame:
        """Return each submission's `submitted_at`, `n_tasks`, `n_results`, and latest `status` and `event_at`."""
        is_result = col("kind") == "result"
        counts = count_if(~is_result).alias("n_tasks"), count_if(is_result).alias(
            "n_results"
        )
        submitted_at = F.min("event_at").alias("submitted_at")
        latest_event = F.max(struct(*EVENT_ORDER, "status")).alias("last")
        summary = (
            self.events()
            .groupBy("submission_id")
            .agg(submitted_at, *counts, latest_event)
        )
        return summary.select(
            "submission_id",
            "submitted_at",
            "n_tasks",
            "n_results",
            "last.status",
            "last.event_at",
        )

    def open_tasks(self) -> DataFrame:
        """Return `submission_id`, `send_no`, `submitted_at` and the latest `event_at` for each task with no result."""
        pending = self.standings().filter(col("n_results") < col("n_tasks"))
        send_no = explode(sequence(col("n_results") + 1, "n_tasks"))
        return pending.select(
            "submission_id", send_no.alias("send_no"), "submitted_at", "event_at"
        )

    def superseded(self) -> DataFrame:
        """Return the ids of failed submissions superseded by a later accepted submission of the same report."""
        queued = read_ledger(self.folder / "queued", QUEUED_SCHEMA).drop("status")
        reports = queued.join(self.standings(), "submission_id")
        is_delivered = ~col("status").isin(QUEUED, "failed", "ERROR")
        stale = find_superseded_payloads(
            reports, list(HEADER_FIELDS), ["received_at", "submission_id"], is_delivered
        )
        return stale.filter(col("status") == "failed").select("submission_id")

    def record_results(self, attempts: DataFrame, run_time: datetime) -> None:
        """Append result events for open tasks, given each task's `n_values` and delivery attempt.

        The status is 'failed' if delivery failed, otherwise the target's response status, defaulting to 'success'.
        """
        response_status = variants.get_string(
            variants.try_parse(col("response")), "status"
        )
        status = coalesce(
            when(col("error") != "refused", "failed"), response_status, lit("success")
        )
        self._add(
            attempts.withColumn("errors", col("error")),
            "result",
            status,
            _clamp_event_time(run_time),
        )

    def retry_failed(self, max_retries: int, run_time: datetime) -> DataFrame:
        """Requeue currently failed submissions that have retries left. Those the target refused are not retried.

        Skips `superseded` submissions, since retrying them would overwrite newer values, and returns their ids.
        """
        failed = self.standings().filter(
            (col("status") == "failed") & (col("n_tasks") <= max_retries)
        )
        superseded = stage(self.superseded())
        retryable = failed.join(superseded, "submission_id", "left_anti")
        self.requeue(
            retryable.select("submission_id", col("n_tasks").alias("retry_no")),
            ["retry_no"],
            run_time,
        )
        return superseded

    def requeue(
        self, requests: DataFrame, key_columns: Sequence[str], run_time: datetime
    ) -> DataFrame:
        """Create a task for each request whose submission is in the log, and return those requests with `new_task_id`.

        `key_columns` identify and order the requests within a submission. Requeuing is idempotent: a request that
        was already processed gets the same id and adds no events.
        """
        new_task_id = task_id(lit("retry"), *map(col, ("submission_id", *key_columns)))
        matched = join_lookup(requests, self.standings(), "submission_id", "inner")
        with_ids = checkpoint(matched.withColumn("new_task_id", new_task_id))
        new_requests = filter_new_rows(
            with_ids.withColumn("task_id", col("new_task_id")),
            self.events(),
            ["submission_id", "task_id"],
        )
        if not new_requests.isEmpty():
            numbered = add_row_numbers(
                new_requests, key_columns, within=["submission_id"]
            )
            tasks = numbered.withColumn("send_no", col("n_tasks") + col("item_no"))
            self._add(tasks, "retry", lit(QUEUED), _clamp_event_time(run_time))
        return with_ids.select(*requests.columns, "new_task_id")

    def _add(self, df: DataFrame, kind: str, status: Column, event_at: Column) -> None:
        event_no = 2 * col("send_no") + int(kind == "result")
        event_id = synthetic_event_id(lit("delivery"), col("submission_id")) + event_no
        events = df.withColumns(
            {
                "event_id": event_id,
                "event_at": event_at,
                "kind": lit(kind),
                "status": status,
            }
        )
        self.event_table.append(self._as_events(events), col("submitted_at"))

    def _as_events(self, df: DataFrame) -> DataFrame:
        return align_to_schema(
            df,
            create_empty_df(
                self.folder.spark,
                f"{self.event_table.schema}, submitted_at timestamp_ntz",
            ),
        )


def create_log(
    spark: SparkSession,
    log_dir: str,
    *,
    period: PartitionPeriod = "day",
    n_buckets: int | None = None,
) -> DataFrame:
    """Set a delivery log's partitioning and bucketing before first use, and return each table's effective layout.

    Without this step, a log is partitioned by month with one bucket per shuffle partition. For a large log,
    partition by day and set the bucket count to the desired task parallelism.
    """
    layouts = [
        (name, *get_log_table(Folder(spark, log_dir), name).layout(period, n_buckets))
        for name in LOG_TABLES
    ]
    return spark.createDataFrame(
        layouts, "table_name string, period string, n_buckets int"
    )


def _filter_unlogged(df: DataFrame, table: DatePartitionedTable) -> DataFrame:
    return (
        filter_new_rows(df, table.read(), ["submission_id"]) if table.exists() else df
    )


def _clamp_event_time(run_time: datetime) -> Column:
    return greatest("event_at", timestamp_ntz_literal(run_time))
