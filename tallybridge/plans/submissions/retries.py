"""Retry submissions, either automatically after a failure or on an operator's requeue request."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from tallybridge.functions import variants
from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.functions.expressions import collect_in_order
from tallybridge.functions.ids import synthetic_event_id, task_id
from tallybridge.functions.text import first_non_empty
from tallybridge.operators.expand import (
    compute_once,
    explode_with_position,
    with_parsed_json,
)
from tallybridge.operators.keyed import last_per_key, join_lookup
from tallybridge.operators.numbering import add_row_numbers
from tallybridge.plans.submissions.delivery_log import DeliveryLog
from tallybridge.plans.submissions.log import EVENT_ORDER
from tallybridge.plans.submissions.requests import deduplicate_submissions
from tallybridge.session import configure_session
from tallybridge.settings import MAX_RETRIES, RUN_TIME
from tallybridge.sources.tables import read_landed_files, read_table, align_to_schema
from tallybridge.storage.folders import Folder, checkpoint, resolve_output_folder
from tallybridge.storage.ledgers import append_new

DEFAULT_QUEUE = "dead"


def find_failed_submissions(
    events: DataFrame, submissions: DataFrame, max_retries: int
) -> DataFrame:
    """Return submissions whose latest event is a send failure, with their `body` and the `action` to take.

    Rejections by the target are excluded because resending the same values would not help.
    """
    latest = last_per_key(
        events.select("submission_id", *EVENT_ORDER, "kind", "status", "errors"),
        ["submission_id"],
        EVENT_ORDER,
        submitted_at=F.min("event_at"),
        retry_count=count_distinct(when(col("kind") == "retry", col("event_id"))).cast(
            "int"
        ),
    )
    bodies = deduplicate_submissions(submissions.select("submission_id", "body"))
    action = when(col("body").isNull(), "no_payload").when(
        col("retry_count") < max_retries, "retry"
    )
    return (
        latest.filter(col("status") == "failed")
        .join(bodies, "submission_id", "left")
        .select("submission_id", "submitted_at", "retry_count", "errors", "body")
        .withColumn("action", action.otherwise("give_up"))
    )


def submission_retry_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_retries: int = MAX_RETRIES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """List failed submissions, newest first, and requeue those with retries remaining.

    Bodies are appended to `worker_inbox` once per attempt, or to `dead_letters` when retries are exhausted.
    If `output_dir` is a delivery log, its failed submissions are requeued there for the next push.
    """
    events, submissions = (
        read_table(spark, data_dir, name)
        for name in ("submission_events", "submissions")
    )
    newest_first = [desc("submitted_at"), "submission_id"]
    failed = add_row_numbers(
        find_failed_submissions(events, submissions, max_retries), newest_first
    )

    output = resolve_output_folder(spark, output_dir)
    action = col("action")
    retryable, exhausted = (
        failed.filter(action == name).drop("item_no", "action")
        for name in ("retry", "give_up")
    )
    append_new(retryable, output / "worker_inbox", ["submission_id", "retry_count"])
    append_new(exhausted, output / "dead_letters", ["submission_id"])
    if (log := DeliveryLog(output)).exists():
        log.retry_failed(max_retries, run_time)
    return failed.select(
        "submission_id", "item_no", "submitted_at", "retry_count", "errors", "action"
    )


def explode_requeue_entries(batches: DataFrame) -> DataFrame:
    """Explode `task_ids` into one row per entry. An empty or unreadable batch yields one row with `entry_no` 0."""
    document = col("document")
    parsed = compute_once(
        with_parsed_json(batches, "content"),
        task_ids=variants.elements(document, "task_ids"),
        queue=first_non_empty(
            variants.get_string(document, "queue"), lit(DEFAULT_QUEUE)
        ),
    ).withColumn("readable", col("task_ids").isNotNull())
    return explode_with_position(
        parsed, col("task_ids"), "entry_no", "entry", keep_empty=True
    ).select(
        "file_id",
        "readable",
        "queue",
        "entry_no",
        variants.get_string(col("entry")).alias("task_id"),
    )


def build_retry_events(resolved_entries: DataFrame, run_time: datetime) -> DataFrame:
    """Build a retry event with a new task id for each entry that matched a submission.

    Ids are derived deterministically from the entry, so a batch always produces the same events.
    """
    entry_key = [lit("requeue"), col("file_id"), col("entry_no")]
    return resolved_entries.filter(col("submission_id").isNotNull()).select(
        synthetic_event_id(*entry_key).alias("event_id"),
        "submission_id",
        timestamp_ntz_literal(run_time).alias("event_at"),
        lit("retry").alias("kind"),
        lit("queued").alias("status"),
        task_id(*entry_key).alias("task_id"),
    )


def requeue_logged_submissions(
    log: DeliveryLog, entries: DataFrame, earlier_events: DataFrame, run_time: datetime
) -> None:
    """Requeue every logged submission that used a batch entry's task id, in either the log or `earlier_events`."""
    tasks = (
        log.events()
        .select("task_id", "submission_id")
        .union(earlier_events.select("task_id", "submission_id"))
    )
    matched_entries = join_lookup(
        entries.select("file_id", "entry_no", "task_id"),
        tasks.distinct(),
        "task_id",
        "inner",
    )
    log.requeue(matched_entries, ["file_id", "entry_no"], run_time)


def requeue_task(
    spark: SparkSession, log_dir: str, *, task: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Requeue the submission for one task in a delivery log, and return its new task id or 'not_found'.

    Idempotent: repeated calls return the same new task. To send again, requeue the new task.
    """
    log = DeliveryLog(Folder(configure_session(spark), log_dir))
    task_submissions = (
        log.events()
        .filter(col("task_id") == task)
        .select("task_id", "submission_id")
        .distinct()
    )
    requested_task = spark.range(1, numPartitions=1).select(lit(task).alias("task_id"))
    requeued = log.requeue(task_submissions, ["task_id"], run_time)
    if requeued.isEmpty():
        return align_to_schema(requested_task, requeued).withColumn(
            "outcome", lit("not_found")
        )
    return requeued.withColumn("outcome", lit("requeued"))


def submission_requeue_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Requeue the tasks listed in operators' batch requests, and report the unmatched tasks per batch.

    New events are appended to `retry_events`. If `output_dir` is a delivery log, its submissions are
    requeued there for the next push. Reprocessing a batch is idempotent.
    """
    events = read_table(spark, data_dir, "submission_events")
    entries = checkpoint(
        explode_requeue_entries(read_landed_files(spark, data_dir, "requeue"))
    )
    tasks = events.select("task_id", "submission_id").distinct()
    matched_tasks = checkpoint(
        join_lookup(tasks, entries.select("task_id").distinct(), "task_id", "left_semi")
    )
    # If several submissions share a task id, assign the retry to the latest one.
    latest_per_task = matched_tasks.groupBy("task_id").agg(
        F.max("submission_id").alias("submission_id")
    )
    resolved_entries = join_lookup(entries, latest_per_task, "task_id")

    output = resolve_output_folder(spark, output_dir)
    append_new(
        align_to_schema(build_retry_events(resolved_entries, run_time), events),
        output / "retry_events",
        ["task_id"],
    )
    if (log := DeliveryLog(output)).exists():
        requeue_logged_submissions(log, entries, matched_tasks, run_time)

    not_found = col("submission_id").isNull()
    failed_ids = collect_in_order(when(not_found, col("task_id")), "entry_no")
    report = (
        resolved_entries.groupBy("file_id", "readable", "queue")
        .agg(
            count("submission_id").cast("int").alias("n_requeued"),
            count_if(not_found & (col("entry_no") > 0)).cast("int").alias("n_failed"),
            concat_ws(",", failed_ids).alias("failed_ids"),
        )
        .join(_count_submissions_per_batch(entries, matched_tasks), "file_id", "left")
        .fillna({"n_submissions": 0})
    )
    detail_cols = ("queue", "n_requeued", "n_failed", "n_submissions", "failed_ids")
    return report.select(
        "file_id",
        "readable",
        *(when(col("readable"), col(c)).alias(c) for c in detail_cols),
    )


def _count_submissions_per_batch(
    entries: DataFrame, matched_tasks: DataFrame
) -> DataFrame:
    """Count the distinct submissions associated with each batch's tasks.

    A task id may be shared by a very large number of submissions and listed in many batches. To avoid join
    fan-out, submissions with the same small set of tasks are pre-aggregated into cohorts before joining to batches.
    """
    signatures = matched_tasks.groupBy("submission_id").agg(
        F.min("task_id").alias("first_task"),
        F.max("task_id").alias("last_task"),
        count("*").alias("n_tasks"),
    )
    # The min and max task ids uniquely identify a set of up to two tasks. A submission with more gets its own cohort.
    cohort_key = struct(
        "first_task",
        "last_task",
        when(col("n_tasks") > 2, col("submission_id")).alias("alone"),
    )
    cohorts = (
        join_lookup(matched_tasks, signatures, "submission_id")
        .groupBy("task_id", cohort_key.alias("cohort"))
        .count()
    )
    return (
        join_lookup(
            entries.select("file_id", "task_id").distinct(), cohorts, "task_id", "inner"
        )
        .dropDuplicates(["file_id", "cohort"])
        .groupBy("file_id")
        .agg(F.sum("count").cast("int").alias("n_submissions"))
    )
