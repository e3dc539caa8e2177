"""Send payloads in bulk with bounded concurrency, skipping those already delivered."""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallybridge.errors import ConfigurationError
from tallybridge.functions import variants
from tallybridge.functions.expressions import is_true
from tallybridge.functions.json_text import make_struct
from tallybridge.operators.keyed import join_lookup
from tallybridge.operators.numbering import add_row_numbers
from tallybridge.sending import senders, targets
from tallybridge.storage.folders import Folder, stage
from tallybridge.storage.ledgers import appending, read_ledger

# Pickle the sender code into the task closure, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(senders)
cloudpickle.register_pickle_by_value(targets)

ACCEPTED_HTTP_STATUSES = (200, 201)

# Number of concurrent requests the target system can handle.
N_SENDERS = 5

# Adds large columns, such as the payload itself, to staged rows just before they are sent.
PayloadBuilder = Callable[[DataFrame], DataFrame]


def classify_response(http_status: Column, response: Column) -> Column:
    """Classify a parsed response as 'no_reply', 'http_error', 'unreadable', 'refused' or 'accepted'."""
    return (
        when(http_status.isNull(), "no_reply")
        .when(~http_status.isin(*ACCEPTED_HTTP_STATUSES), "http_error")
        .when(~variants.is_object(response), "unreadable")
        .when(variants.get_string(response, "status") == "ERROR", "refused")
        .otherwise("accepted")
    )


def build_send_constraints(
    *,
    pause: Column | None = None,
    not_before: Column | None = None,
    name: Column | None = None,
    after: Column | None = None,
) -> Column:
    """Build the `terms` column, which holds a payload's send constraints beyond ordering.

    `pause` blocks the payload's lane for that many seconds after the send. `not_before` is the earliest send time.
    With `after`, it is sent only if the payload with that `name` succeeded earlier in the same lane and attempt.
    """
    constraints = {
        "pause": pause,
        "not_before": not_before,
        "name": name,
        "after": after,
    }
    return make_struct(
        **{key: value for key, value in constraints.items() if value is not None}
    )


def find_superseded_payloads(
    payloads: DataFrame,
    cell_keys: Sequence[str],
    order: Sequence[str],
    is_delivered: Column,
) -> DataFrame:
    """Return undelivered payloads that would overwrite a newer, delivered payload with the same `cell_keys`."""
    keyed_df = payloads.withColumns(
        {"_cell": struct(*cell_keys), "_place": struct(*order)}
    )
    latest_df = (
        keyed_df.where(is_delivered)
        .groupBy("_cell")
        .agg(F.max("_place").alias("_newest"))
    )
    joined_df = join_lookup(
        keyed_df.where(~is_true(is_delivered)), latest_df, "_cell", "inner"
    )
    return joined_df.where(col("_place") < col("_newest")).select(payloads.columns)


def split_into_batches(
    df: DataFrame,
    order: Sequence[str],
    batch_size: int,
    build_payloads: PayloadBuilder | None = None,
) -> list[DataFrame]:
    """Stage the rows and split them into batches of `batch_size`, by an `order` that must have no ties.

    Parquet statistics let each batch read only its own rows. `build_payloads` is applied once for all batches,
    after the rows have been ordered.
    """
    staged_df = stage(df)
    if not (n_rows := staged_df.count()):
        return []
    if n_rows <= batch_size:
        return [stage(build_payloads(staged_df)) if build_payloads else staged_df]
    numbered_df, item_no = stage(add_row_numbers(staged_df, order)), col("item_no")
    if build_payloads:
        numbered_df = stage(
            build_payloads(numbered_df)
            .repartitionByRange(item_no)
            .sortWithinPartitions(item_no)
        )
    return [
        numbered_df.where(item_no.between(offset + 1, offset + batch_size)).drop(
            item_no
        )
        for offset in range(0, n_rows, batch_size)
    ]


@dataclass(frozen=True)
class Dispatcher:
    """Delivers payloads identified by `keys` to a target, and logs every attempt in the `attempts` folder.

    Payloads are sent in batches of about `wave_size`, each split across `n_senders` tasks that send sequentially.
    A batch's results are persisted before the next starts, so a crash resends at most one batch. Set `wave_size` to
    None if the caller splits and stages the batches itself. Speculative execution must be disabled, or it would
    launch extra senders.

    Import endpoints return a JSON report, so any other response, such as a login page, is a failure.
    Disable `expects_report` for endpoints that return no report. With `by_status`, the response body is ignored
    and any HTTP status below 400 is a success.

    `max_rate` limits the total payloads per second across all senders, batches and runs, as measured by `clock`.
    `notes` lists additional payload columns to log with each attempt.
    """

    target: targets.Target
    attempts: Folder
    keys: Sequence[str]
    n_senders: int = N_SENDERS
    wave_size: int | None = 500_000
    max_attempts: float = math.inf
    expects_report: bool = True
    by_status: bool = False
    max_rate: float | None = None
    clock: senders.Clock = senders.wall_clock
    notes: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.n_senders < 1 or (self.max_rate is not None and self.max_rate <= 0):
            raise ConfigurationError(
                "the number of senders and the rate must be positive"
            )

    def deliver(
        self,
        payloads: DataFrame,
        *,
        lane: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Send each undelivered `payload` once, and return the full attempt log.

        `lane` is the partition key: payloads that share it go through one sender, sorted by `order`.
        Each attempt records its `attempt_no`, the delivery run's timestamp `run_ns`, the target's response, an `error`
        if it failed, and the clock times when it was sent (`sent_at`) and its lane was available again (`free_at`).
        """
        return self.attempt(self.undelivered(payloads), lane=lane, order=order)

    def undelivered(self, payloads: DataFrame) -> DataFrame:
        """Return the undelivered payloads that have attempts left, with their `n_attempts` so far."""
        status_df = payloads.join(
            self.standing(self.attempts_at(payloads)), list(self.keys), "left"
        )
        is_pending = ~col("outcome").eqNullSafe("delivered") & (
            col("n_attempts") < self.max_attempts
        )
        return (
            status_df.fillna({"n_attempts": 0})
            .where(is_pending)
            .drop("outcome", "error")
        )

    def restore_order(
        self, payloads: DataFrame, *, lane: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Replay the rest of a lane after a late or retried payload was delivered out of order.

        The target is last-write-wins, so it would otherwise keep the stale value. Returns the full attempt log.
        """
        delivered_at = F.max(when(col("error").isNull(), col("run_ns"))).alias(
            "arrived"
        )
        deliveries_df = (
            self.attempts_at(payloads)
            .groupBy(*self.keys)
            .agg(delivered_at, count("*").alias("n_attempts"))
        )
        delivered_df = payloads.drop("payload").join(
            deliveries_df.dropna(), list(self.keys)
        )
        lane_window = Window.partitionBy(*lane).orderBy(*order, *self.keys)
        flagged_df = delivered_df.withColumn(
            "is_overwritten", col("arrived") < F.max("arrived").over(lane_window)
        )
        replay_df = flagged_df.select(
            *self.keys,
            "n_attempts",
            F.max("is_overwritten").over(lane_window).alias("is_due"),
        )
        return self.attempt(
            payloads.join(replay_df.where("is_due"), list(self.keys)),
            lane=lane,
            order=order,
        )

    def standing(self, attempts_df: DataFrame) -> DataFrame:
        """Return each payload's `outcome` ('delivered' or 'failed'), `n_attempts` and last attempt's `error`."""
        last_error = max_by("error", "attempt_no")
        return attempts_df.groupBy(*self.keys).agg(
            when(last_error.isNull(), "delivered").otherwise("failed").alias("outcome"),
            count("*").alias("n_attempts"),
            last_error.alias("error"),
        )

    def attempts_at(self, payloads: DataFrame) -> DataFrame:
        """Read the full attempt log, taking the types of the key and note columns from `payloads`."""
        columns_ddl = ", ".join(
            f"{name} {dtype}"
            for name, dtype in payloads.select(*self.keys, *self.notes).dtypes
        )
        base_schema = StructType.fromDDL(
            f"{columns_ddl}, attempt_no int, run_ns bigint"
        )
        return read_ledger(
            self.attempts,
            StructType([*base_schema, *from_arrow_schema(senders.SEND_RESULT_SCHEMA)]),
        )

    def attempt(
        self, due_df: DataFrame, *, lane: Sequence[str] = (), order: Sequence[str] = ()
    ) -> DataFrame:
        """Make attempt `n_attempts` + 1 for each payload, subject to any `terms`, and return the full attempt log."""
        attempt_columns = {
            "attempt_no": (col("n_attempts") + 1).cast("int"),
            "run_ns": lit(time.time_ns()),
        }
        constraints = (
            col("terms")
            if "terms" in due_df.columns
            else lit(None).cast("struct<pause: double>")
        )
        prepared_df = due_df.withColumns(
            {
                **attempt_columns,
                "lane": xxhash64(*(lane or self.keys)),
                "terms": constraints,
            }
        )
        columns = [
            *self.keys,
            *self.notes,
            *attempt_columns,
            *senders.SENDER_INPUT_COLUMNS,
        ]
        schema = self.attempts_at(due_df).schema
        for batch_df in self._waves(
            prepared_df.select(*dict.fromkeys([*order, *columns]))
        ):
            partitioned_df = batch_df.repartition(
                self.n_senders, "lane"
            ).sortWithinPartitions(*order, *self.keys)
            send = partial(senders.send_batches, self.target, self.clock, self._slots())
            results_df = partitioned_df.select(columns).mapInArrow(send, schema)
            appending(results_df.withColumn("error", self._error())).parquet(
                self.attempts.path
            )
        return self.attempts_at(due_df)

    def _slots(self) -> senders.RateLimitSchedule:
        """Build the rate limit schedule for the next batch, starting one interval after the last logged send."""
        if self.max_rate is None:
            return senders.RateLimitSchedule()
        interval = 1 / self.max_rate
        last_sent_at = (
            read_ledger(self.attempts, "sent_at double")
            .agg(F.max("sent_at"))
            .first()[0]
        )
        return senders.RateLimitSchedule(
            self.n_senders,
            self.clock(0 if last_sent_at is None else last_sent_at + interval),
            interval,
        )

    def _waves(self, pending_df: DataFrame) -> list[DataFrame]:
        """Stage the payloads and batch them by lane range, so Parquet statistics let each batch skip the others."""
        if self.wave_size is None:
            return [pending_df]
        staged_df = stage(
            pending_df.repartitionByRange("lane").sortWithinPartitions("lane")
        )
        n_batches = math.ceil(staged_df.count() / self.wave_size)
        lower_bounds = [
            2**64 * batch_no // n_batches - 2**63 for batch_no in range(n_batches)
        ]
        return [
            staged_df.where(col("lane").between(start, stop - 1))
            for start, stop in pairwise([*lower_bounds, 2**63])
        ]

    def _error(self) -> Column:
        if self.by_status:
            status = col("http_status")
            failure = when(status.isNull(), "no_reply").when(
                status >= targets.MIN_HTTP_ERROR_STATUS, "http_error"
            )
            return coalesce("error", failure)
        category = classify_response(
            col("http_status"), variants.try_parse(col("response"))
        )
        failure_categories = [
            "http_error",
            "refused",
            *(["unreadable"] if self.expects_report else []),
        ]
        return coalesce("error", when(category.isin(failure_categories), category))
