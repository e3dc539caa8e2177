"""Streaming intake that validates incoming submissions and converts them to value sets."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallybridge.operators.membership import build_key_prefilter
from tallybridge.plans.mappings.lookups import Scheme, build_value_key_lookup
from tallybridge.plans.submissions.intake import (
    SUBMISSION_KEY,
    build_intake_entries,
    rejects,
)
from tallybridge.plans.submissions.requests import (
    QUEUED,
    validate_requests,
    filter_queued,
    deduplicate_submissions,
)
from tallybridge.plans.submissions.value_sets import (
    build_value_set_payloads,
    build_value_sets,
)
from tallybridge.settings import RUN_TIME
from tallybridge.sources.streams import (
    FILES_PER_BATCH,
    read_stream,
    create_replay_inbox,
)
from tallybridge.storage.folders import Folder, checkpoint, resolve_output_folder
from tallybridge.storage.ledgers import (
    append_new,
    build_bloom_filter_options,
    read_ledger,
)
from tallybridge.streaming.mappings import LiveMappings
from tallybridge.streaming.runner import run_stream


def take_in(
    batch: DataFrame, keys: DataFrame, output: Folder, complete_date: date
) -> None:
    """Append a batch of validated requests to `payloads`, `rejects` and `status_events`, skipping existing rows.

    Submissions are deduplicated against the outputs to avoid unbounded in-memory state.
    The status is written last, so any submission with a status also has its payload or reject record.
    """
    validated_df = checkpoint(
        deduplicate_submissions(
            batch.withColumn("body", when(col("status") != QUEUED, col("body")))
        )
    )
    key_prefilter = build_key_prefilter(validated_df, SUBMISSION_KEY)
    outputs = {
        "payloads": build_value_set_payloads(
            build_value_sets(filter_queued(validated_df), keys, complete_date)
        ),
        "rejects": rejects(validated_df),
        "status_events": build_intake_entries(validated_df).drop("body", "errors"),
    }
    for name, df in outputs.items():
        append_new(
            df,
            output / name,
            SUBMISSION_KEY,
            within=key_prefilter,
            options=build_bloom_filter_options("submission_id"),
        )


def run_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: timedelta | None = None,
    scheme: Scheme = "code",
    complete_date: date | None = None,
) -> DataFrame:
    """Ingest submissions from `inbox_dir` and return the status of every submission processed so far.

    Mappings in `data_dir` are reloaded when they change. If `complete_date` is omitted, each value set
    uses its processing date.
    """
    output = resolve_output_folder(spark, output_dir)
    mappings = LiveMappings(spark, data_dir)

    def process_batch(batch_df: DataFrame) -> None:
        take_in(
            batch_df,
            build_value_key_lookup(mappings.current(), scheme),
            output,
            complete_date or date.today(),
        )

    requests_df = validate_requests(
        read_stream(spark, inbox_dir, "submissions", files_per_batch)
    )
    run_stream(requests_df, process_batch, output / "intake_progress", interval)
    statuses_df = read_ledger(
        output / "status_events",
        "submission_id bigint, status string, org_unit string, period string, data_set string",
    )
    return statuses_df.join(
        read_ledger(output / "payloads", "submission_id bigint, n_values int"),
        SUBMISSION_KEY,
        "left",
    )


def stream_submission_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored submissions through the streaming intake."""
    inbox_dir, files_per_batch = create_replay_inbox(spark, data_dir, "submissions")
    return run_intake(
        spark,
        data_dir,
        inbox_dir=inbox_dir,
        files_per_batch=files_per_batch,
        complete_date=RUN_TIME.date(),
    )
