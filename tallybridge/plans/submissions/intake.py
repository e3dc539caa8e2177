"""Submission intake: queue valid requests and record rejected ones with their validation errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, size, when

from tallybridge.errors import ConfigurationError
from tallybridge.functions.ids import task_id
from tallybridge.operators.membership import build_key_prefilter
from tallybridge.plans.submissions.delivery_log import QUEUED_SCHEMA, DeliveryLog
from tallybridge.plans.submissions.requests import (
    HEADER_FIELDS,
    QUEUED,
    validate_requests,
    deduplicate_submissions,
)
from tallybridge.sources.tables import DataFolders, read_table
from tallybridge.storage.folders import Folder, checkpoint, resolve_output_folder, stage
from tallybridge.storage.ledgers import (
    appending,
    build_bloom_filter_options,
    read_ledger,
)

SUBMISSION_KEY = ["submission_id"]


def build_intake_entries(validated: DataFrame) -> DataFrame:
    """Convert validated requests to log entries with their `body`, plus `task_id` if queued or `errors` if rejected."""
    is_queued = col("status") == QUEUED
    return validated.select(
        "submission_id",
        "received_at",
        "sender",
        "status",
        *HEADER_FIELDS,
        when(is_queued, size("data_values")).alias("n_keys"),
        when(is_queued, task_id(lit("submission"), col("submission_id"))).alias(
            "task_id"
        ),
        "body",
        when(~is_queued, col("errors")).alias("errors"),
    )


def rejects(entries: DataFrame) -> DataFrame:
    """Return the rejected requests with the columns needed to report errors to their senders."""
    columns = ["submission_id", "received_at", "sender", "status", "body", "errors"]
    return entries.filter(col("status") != QUEUED).select(columns)


def submission_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the posted requests, queue the valid ones in the delivery log, and write the rest to `rejects`.

    `output_dir` is the log folder and must differ from the data folder. The `queued` ledger records every submission
    ever queued, so a rerun parses only new request bodies and never logs a submission twice, even after a purge.
    Returns each submission's status.
    """
    output = resolve_output_folder(spark, output_dir)
    if output.uri() in (
        Folder(spark, path).uri() for path in DataFolders(data_dir).paths
    ):
        raise ConfigurationError(
            "the delivery log needs a folder of its own, or it would hide the posted submissions"
        )
    submissions = deduplicate_submissions(read_table(spark, data_dir, "submissions"))
    columns = ["submission_id", "status", *HEADER_FIELDS, "n_keys", "task_id"]
    processed = read_ledger(output / "queued", QUEUED_SCHEMA).union(
        read_ledger(output / "rejects", QUEUED_SCHEMA)
    )
    if (output / "queued").exists():
        incoming_ids = stage(submissions.select(SUBMISSION_KEY))
        processed = stage(
            _join_on_submission_ids(processed.select(columns), incoming_ids)
        )
        new_ids = stage(incoming_ids.join(processed, SUBMISSION_KEY, "left_anti"))
        if new_ids.isEmpty():
            return processed
        submissions = _join_on_submission_ids(submissions, new_ids)
    entries = checkpoint(build_intake_entries(validate_requests(submissions)))

    # Write the ledgers last, so a submission is marked as processed only after the log has been updated.
    valid_entries = entries.filter(col("status") == QUEUED)
    DeliveryLog(output).queue(valid_entries)
    for name, df in (
        ("queued", valid_entries.drop("body", "errors")),
        ("rejects", rejects(entries)),
    ):
        appending(df).options(**build_bloom_filter_options("submission_id")).parquet(
            (output / name).path
        )
    return entries.select(columns).union(processed.select(columns))


def submission_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct schema validation errors for each rejected submission."""
    validated = validate_requests(read_table(spark, data_dir, "submissions"))
    return rejects(validated).select("submission_id", inline("errors")).distinct()


def _join_on_submission_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.filter(build_key_prefilter(ids, SUBMISSION_KEY)).join(ids, SUBMISSION_KEY)
