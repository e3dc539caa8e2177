"""Push indicator values to an unreliable target, retrying failures in subsequent runs."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallybridge.errors import ConfigurationError
from tallybridge.functions.expressions import equality_filter
from tallybridge.plans.budget.delivery import (
    CELL_KEY,
    CELL_PARAMS,
    VALUE_KEY,
    prepare_request_params,
)
from tallybridge.plans.budget.indicators import STANDARD_COMBOS, IndicatorCombos
from tallybridge.sending.courier import N_SENDERS, Dispatcher
from tallybridge.sending.retry_queue import RetryPolicy, RetryQueue
from tallybridge.sending.targets import HttpTarget
from tallybridge.settings import MAX_RETRIES, RUN_TIME, SYNC_INSTANCE
from tallybridge.storage.folders import Folder
from tallybridge.storage.ledgers import create_empty_df

OUTCOME_COLUMNS = [
    *VALUE_KEY,
    "outcome",
    "closed_run",
    "n_attempts",
    "last_http_status",
]

# Retryable HTTP statuses below 500: Request Timeout and Too Many Requests.
_RETRYABLE_HTTP_STATUSES = (408, 429)

_VALUE_SCHEMA = (
    f"row_id bigint, seq int, {', '.join(f'{param} string' for param in CELL_PARAMS)}, is_comment boolean,"
    " pulled_at timestamp_ntz, payload string"
)


def create_value_queue(
    output: Folder, dispatcher: Dispatcher, policy: RetryPolicy = RetryPolicy()
) -> RetryQueue:
    """Create the retry queue for indicator values in `output`.

    The target reports the result of a single-value request through the HTTP status only.
    """
    return RetryQueue(
        output,
        replace(dispatcher, by_status=True),
        CELL_KEY,
        ["pulled_at", "row_id"],
        policy,
    )


def is_outage(http_status: Column) -> Column:
    """Return whether a failure was caused by the target rather than the value, so a retry may succeed."""
    return (
        http_status.isNull()
        | (http_status >= 500)
        | http_status.isin(*_RETRYABLE_HTTP_STATUSES)
    )


def push_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    url: str,
    headers: Mapping[str, str] | None = None,
    max_retries: int = MAX_RETRIES,
    backoff: timedelta = timedelta(0),
    instance: str = SYNC_INSTANCE,
    combos: IndicatorCombos = STANDARD_COMBOS,
    n_senders: int = N_SENDERS,
    max_rate: float | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Enqueue new indicator values and make one delivery attempt for each open value that is due.

    An HTTP status of 400 or above, or no response, is a failure. Failed values are retried in the next run or, if
    `backoff` is set, after that delay, which doubles with each failure. After `max_retries` a value is marked
    'given_up' and goes to `dead_letters`. Once a newer value arrives for the same cell, the older one is marked
    'superseded' and never resent. Every attempt is logged in `attempts` with its run and response. Returns the
    status of every value, including the due time of 'open' ones.
    """
    output = Folder(spark, output_dir)
    queue = create_value_queue(
        output,
        _create_sender(output, url, headers, n_senders, max_rate),
        RetryPolicy(max_retries, backoff),
    )
    return _build_outcome_report(
        queue.run(
            prepare_request_params(spark, data_dir, output, instance, combos), run_time
        )
    )


def list_dead_letters(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the dead-lettered values with their cell, last response and `is_outage` flag."""
    output = Folder(spark, output_dir)
    dead_letters_df = _require_started(
        create_value_queue(output, _create_sender(output))
    ).dead_letters(create_empty_df(spark, _VALUE_SCHEMA))
    cell_cols = (
        col("cell")[param].alias(column) for param, column in CELL_PARAMS.items()
    )
    response_cols = (
        "last_http_status",
        "last_error",
        is_outage(col("last_http_status")).alias("is_outage"),
    )
    return dead_letters_df.select(
        *VALUE_KEY, *cell_cols, "closed_run", "n_attempts", *response_cols, "payload"
    )


def resend_dead_letters(
    spark: SparkSession,
    output_dir: str,
    *,
    url: str,
    headers: Mapping[str, str] | None = None,
    org_unit: str | None = None,
    period: str | None = None,
    refused_too: bool = False,
    max_retries: int = MAX_RETRIES,
    backoff: timedelta = timedelta(0),
    n_senders: int = N_SENDERS,
    max_rate: float | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the value push once, requeuing values dead-lettered during an outage with their retry counts reset.

    `refused_too` also requeues values the target rejected, e.g. after a locked period is reopened. `org_unit` and
    `period` filter the selection. A value whose cell has since received a newer one is marked 'superseded' and not
    sent. If the last run was interrupted, this only completes that run. Returns the same report as `push_values`.
    """
    output = Folder(spark, output_dir)
    queue = create_value_queue(
        output,
        _create_sender(output, url, headers, n_senders, max_rate),
        RetryPolicy(max_retries, backoff),
    )
    matches_filter = equality_filter(**{"cell.ou": org_unit, "cell.pe": period})
    is_retryable = lit(refused_too) | is_outage(col("last_http_status"))
    return _build_outcome_report(
        _require_started(queue).run(
            create_empty_df(spark, _VALUE_SCHEMA),
            run_time,
            revive=matches_filter & is_retryable,
        )
    )


def _create_sender(
    output: Folder,
    url: str = "",
    headers: Mapping[str, str] | None = None,
    n_senders: int = N_SENDERS,
    max_rate: float | None = None,
) -> Dispatcher:
    target = HttpTarget(url, headers or {}, as_query=True)
    return Dispatcher(
        target, output / "attempts", VALUE_KEY, n_senders, max_rate=max_rate
    )


def _require_started(queue: RetryQueue) -> RetryQueue:
    if not queue.n_runs():
        raise ConfigurationError(
            f"no value push has finished a run in {queue.folder.path}"
        )
    return queue


def _build_outcome_report(status_df: DataFrame) -> DataFrame:
    return status_df.select(
        *OUTCOME_COLUMNS, col("last_error").alias("error"), "due_at"
    )
