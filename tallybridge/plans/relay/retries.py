"""Retry scheduling, blocked request counts and retry resets for failed relay sends.

Retry counts are derived from the `sends` log and `resets` ledger rather than stored, so they stay correct after a crash.
"""

from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.functions.expressions import equality_filter, is_true
from tallybridge.operators.ancestry import aggregate_ancestors
from tallybridge.operators.keyed import last_per_key
from tallybridge.sending.retry_queue import RetryPolicy
from tallybridge.session import configure_session
from tallybridge.settings import MAX_RETRIES
from tallybridge.storage.folders import Folder, stage
from tallybridge.storage.ledgers import append_new, read_ledger

RECIPIENT_KEY = ["request_id", "role", "server"]

_SEND_LOG_SCHEMA = """
    key string, request_id bigint, role string, server string, run_at timestamp_ntz, attempt_no int,
    http_status int, error string
"""
_RESET_LOG_SCHEMA = "key string, attempt_no int"


def get_latest_attempts(
    sends: DataFrame, output: Folder, policy: RetryPolicy
) -> DataFrame:
    """Return each recipient's latest logged attempt, with the number of `retries` since its first attempt or last reset.

    `will_retry` flags failures that the policy will retry; their `due_at` is `run_at` plus the backoff.
    """
    resets = (
        read_ledger(output / "resets", _RESET_LOG_SCHEMA)
        .groupBy("key")
        .agg(F.max("attempt_no").alias("counted_from"))
    )
    latest = last_per_key(sends, ["key"], ["attempt_no"]).join(resets, "key", "left")
    retries = col("attempt_no") - coalesce("counted_from", lit(1))
    will_retry = col("error").isNotNull() & (retries < policy.max_retries)
    due_at = when(will_retry, col("run_at") + policy.wait(retries + 1))
    return latest.withColumns(
        {"retries": retries, "will_retry": will_retry, "due_at": due_at}
    ).drop("counted_from")


def get_due_retries(latest_attempts: DataFrame, run_time: datetime) -> DataFrame:
    """Return `key` and `n_attempts` for sends due for retry at `run_time`. A restarted run skips its own attempts."""
    is_too_early = (col("due_at") > timestamp_ntz_literal(run_time)) | (
        col("run_at") >= timestamp_ntz_literal(run_time)
    )
    return latest_attempts.filter(
        col("will_retry") & ~is_true(is_too_early)
    ).selectExpr("key", "attempt_no AS n_attempts")


def list_failed_sends(
    spark: SparkSession,
    output_dir: str,
    *,
    max_retries: int = MAX_RETRIES,
    backoff: timedelta = timedelta(0),
) -> DataFrame:
    """List relay sends whose latest attempt failed, with the number of requests each one blocks.

    `n_held` counts the unsent requests that transitively depend on the send; a copy blocks none. `due_at` is the next
    retry time under the given `max_retries` and `backoff`, or null once retries are exhausted.
    """
    output = Folder(configure_session(spark), output_dir)
    latest_attempts = stage(
        get_latest_attempts(
            read_ledger(output / "sends", _SEND_LOG_SCHEMA),
            output,
            RetryPolicy(max_retries, backoff),
        )
    )
    failed = latest_attempts.filter(col("error").isNotNull())
    queue = read_ledger(
        output / "queue", "request_id bigint, depends_on bigint"
    ).dropna()
    edges = queue.selectExpr(
        "string(request_id) AS key", "string(depends_on) AS parent"
    )
    nodes = (
        edges.join(latest_attempts, "key", "left_anti")
        .union(failed.selectExpr("key", "string(NULL)"))
        .toDF("node", "parent")
    )
    blocked = aggregate_ancestors(stage(nodes), {}).filter(col("length") > 1)
    blocked_counts = blocked.groupBy(col("root").alias("key")).agg(
        count("*").alias("n_held")
    )
    failed_with_counts = failed.join(blocked_counts, "key", "left").fillna(
        {"n_held": 0}
    )
    return failed_with_counts.select(
        *RECIPIENT_KEY, "http_status", "error", "retries", "due_at", "n_held"
    )


def reset_send_retries(
    spark: SparkSession,
    output_dir: str,
    *,
    server: str | None = None,
    role: Literal["destination", "copy"] | None = None,
    request_id: int | None = None,
) -> DataFrame:
    """Reset the retry counters of failed relay sends to 0, for example after a server outage.

    The optional arguments filter the sends. Each regains its full retry budget and initial backoff; its logged
    attempts are preserved. Returns the sends whose counter was above 0, with their `retries_before`.
    """
    output = Folder(configure_session(spark), output_dir)
    sends = read_ledger(output / "sends", _SEND_LOG_SCHEMA).filter(
        equality_filter(server=server, role=role, request_id=request_id)
    )
    latest_attempts = get_latest_attempts(sends, output, RetryPolicy())
    to_reset = stage(
        latest_attempts.filter(col("error").isNotNull() & (col("retries") > 0))
    )
    append_new(
        to_reset.select("key", "attempt_no"), output / "resets", ["key", "attempt_no"]
    )
    return to_reset.select(*RECIPIENT_KEY, col("retries").alias("retries_before"))
