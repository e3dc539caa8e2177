"""Delivery loop: ingest submissions, send the queued ones, log the responses, and retry."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    size,
    struct,
    when,
)

from tallybridge.functions import variants
from tallybridge.operators.expand import compute_once
from tallybridge.plans.mappings.lookups import Scheme, build_value_key_lookup
from tallybridge.plans.submissions.delivery_log import DeliveryLog
from tallybridge.plans.submissions.intake import submission_intake
from tallybridge.plans.submissions.log import EVENT_ORDER
from tallybridge.plans.submissions.requests import (
    HEADER_FIELDS,
    validate_requests,
    filter_queued,
)
from tallybridge.plans.submissions.retries import (
    explode_requeue_entries,
    requeue_logged_submissions,
)
from tallybridge.plans.submissions.value_sets import (
    render_value_set_json,
    build_value_sets,
)
from tallybridge.sending.courier import N_SENDERS, Dispatcher, classify_response
from tallybridge.sending.targets import DropFolderTarget, HttpTarget
from tallybridge.settings import MAX_RETRIES, RUN_TIME
from tallybridge.sources.tables import read_landed_files, read_table
from tallybridge.storage.folders import Folder, checkpoint, resolve_output_folder
from tallybridge.storage.ledgers import create_empty_df

# Composite key that identifies one send. The worker's dispatcher uses this key and makes one attempt per task.
TASK_KEY = ["submission_id", "send_no"]


def send_queued(
    log: DeliveryLog, keys: DataFrame, dispatcher: Dispatcher, run_time: datetime
) -> None:
    """Run the worker: send each open task's stored request as a value set and log the results.

    `keys` comes from `build_value_key_lookup`. Value sets for the same report are sent in the order received.
    """
    tasks = checkpoint(log.open_tasks())
    if tasks.isEmpty():
        return
    requests = filter_queued(
        validate_requests(log.requests().join(tasks, "submission_id", "left_semi"))
    )
    value_sets = checkpoint(
        build_value_sets(requests, keys, run_time.date())
    ).withColumn("n_values", size("data_values"))
    pending = tasks.join(value_sets, "submission_id")
    attempts = dispatcher.deliver(
        pending.withColumn("payload", render_value_set_json()),
        lane=list(HEADER_FIELDS),
        order=["received_at"],
    )
    log.record_results(pending.join(attempts, TASK_KEY), run_time)


def run_delivery_cycle(
    data_dir: str,
    output: Folder,
    dispatcher: Dispatcher,
    scheme: Scheme = "code",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the `deliver_submissions` workflow with the given dispatcher."""
    spark, log = output.spark, DeliveryLog(output)
    keys = build_value_key_lookup(read_table(spark, data_dir, "code_mappings"), scheme)
    submission_intake(spark, data_dir, output.path)
    send_queued(log, keys, dispatcher, run_time)
    entries = explode_requeue_entries(read_landed_files(spark, data_dir, "requeue"))
    requeue_logged_submissions(
        log, entries, read_table(spark, data_dir, "submission_events"), run_time
    )
    send_queued(log, keys, dispatcher, run_time)

    classified = compute_once(
        log.events(),
        verdict=classify_response(
            col("http_status"), variants.try_parse(col("response"))
        ),
    )
    result = when(
        col("kind") == "result", struct(*EVENT_ORDER, "n_values", "verdict", "status")
    )
    retry_count = count_if(col("kind") == "retry").cast("int").alias("retry_count")
    summary = classified.groupBy("submission_id").agg(
        retry_count, F.min(result).alias("first"), F.max(result).alias("last")
    )
    return summary.selectExpr(
        "submission_id",
        "last.n_values",
        "retry_count",
        "first.verdict AS first_verdict",
        "last.verdict AS last_verdict",
        "last.status",
    )


def deliver_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    url: str | None = None,
    headers: Mapping[str, str] | None = None,
    scheme: Scheme = "code",
    n_senders: int = N_SENDERS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest submissions, send the queued ones, apply operators' requeue requests, and send again.

    `output_dir` is the delivery log. There are no automatic retries, and reruns do not repeat sends or requeues.
    Returns each logged submission's value count, retry count, first and last verdict, and status.
    """
    output = resolve_output_folder(spark, output_dir)
    return run_delivery_cycle(
        data_dir,
        output,
        _build_dispatcher(output, url, headers, n_senders),
        scheme,
        run_time,
    )


def submission_push(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    url: str | None = None,
    headers: Mapping[str, str] | None = None,
    scheme: Scheme = "code",
    n_senders: int = N_SENDERS,
    max_retries: int = MAX_RETRIES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest submissions, requeue failed ones, push everything queued, and return the outcomes.

    `output_dir` is the delivery log. Value sets are posted to `url`, or written to `pushed_sets` if it is not set.
    Each run retries a failed submission once, up to `max_retries` in total. A submission is skipped as 'superseded'
    if the target has accepted a later submission for the same report, which the retry would overwrite.
    """
    output = resolve_output_folder(spark, output_dir)
    log = DeliveryLog(output)
    keys = build_value_key_lookup(read_table(spark, data_dir, "code_mappings"), scheme)
    superseded = (
        log.retry_failed(max_retries, run_time)
        if log.exists()
        else create_empty_df(spark, "submission_id bigint")
    )
    submission_intake(spark, data_dir, output.path)
    send_queued(log, keys, _build_dispatcher(output, url, headers, n_senders), run_time)

    latest_error = max_by("errors", struct(*EVENT_ORDER))
    grouped_results = (
        log.events().filter(col("kind") == "result").groupBy("submission_id")
    )
    summary = grouped_results.agg(
        count("*").alias("n_attempts"), latest_error.alias("error")
    )
    flagged = summary.join(
        superseded.withColumn("outcome", lit("superseded")), "submission_id", "left"
    )
    outcome = coalesce(
        "outcome", when(col("error").isNull(), "delivered"), lit("failed")
    )
    return flagged.select(
        "submission_id", outcome.alias("outcome"), "n_attempts", "error"
    )


def _build_dispatcher(
    output: Folder, url: str | None, headers: Mapping[str, str] | None, n_senders: int
) -> Dispatcher:
    target = (
        HttpTarget(url, headers or {})
        if url
        else DropFolderTarget((output / "pushed_sets").uri(), ["dataValues"])
    )
    return Dispatcher(
        target, output / "push_attempts", TASK_KEY, n_senders, max_attempts=1
    )
