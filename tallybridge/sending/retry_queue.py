"""Deliver values across runs, retrying failures when due and never sending an older value after a newer one."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    make_dt_interval,
    struct,
    when,
    zeroifnull,
)

from tallybridge.errors import ConfigurationError
from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.functions.expressions import is_true
from tallybridge.operators.keyed import join_lookup
from tallybridge.operators.membership import build_key_prefilter, filter_new_rows
from tallybridge.sending.courier import Dispatcher
from tallybridge.settings import MAX_RETRIES
from tallybridge.storage.folders import Folder, stage
from tallybridge.storage.ledgers import append_new, build_bloom_filter_options
from tallybridge.storage.tables import PUBLISHED_MARKER, Table, publish

OPEN = "open"
DELIVERED = "delivered"
SUPERSEDED = "superseded"
GIVEN_UP = "given_up"

# The `shelf` partition in which a run records the dead letters it has requeued.
_REQUEUED = "revived"

_INITIAL_RETRY_COLUMNS = (
    "0 AS n_attempts",
    "0 AS n_forgiven",
    "int(NULL) AS last_http_status",
    "string(NULL) AS last_error",
)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit and exponential backoff: the delay starts at `backoff` and doubles per failure up to `max_backoff`.

    With no backoff, a failure is retried on the next run.
    """

    max_retries: int = MAX_RETRIES
    backoff: timedelta = timedelta(0)
    max_backoff: timedelta = timedelta(days=1)

    def __post_init__(self) -> None:
        if self.max_retries < 0 or min(self.backoff, self.max_backoff) < timedelta(0):
            raise ConfigurationError(
                "neither the number of retries nor the back-off can be negative"
            )

    def wait(self, n_failures: Column) -> Column:
        """Return the backoff interval after `n_failures` failures."""
        base_seconds = self.backoff.total_seconds()
        max_seconds = max(self.backoff, self.max_backoff).total_seconds()
        return make_dt_interval(
            secs=least(base_seconds * F.pow(2, n_failures - 1), lit(max_seconds))
        )

    def due_at(self, n_failures: Column, run_time: datetime) -> Column:
        """Return the earliest retry time for a value that has just failed, or null to retry on the next run."""
        return when(
            lit(self.backoff > timedelta(0)),
            timestamp_ntz_literal(run_time) + self.wait(n_failures),
        )


@dataclass(frozen=True)
class RetryQueue:
    """A persistent delivery queue in which the latest value by `order` must win for each `cell` key.

    A run first persists its plan: the open and incoming values, with superseded ones marked as closed.
    It then attempts each due value, logging to a `run_no=<n>` subfolder of the dispatcher's attempts, and finally
    publishes the outcomes to `runs`. Values that exhaust their retries also go to `dead_letters`. An interrupted run
    resumes from its plan and log, so no logged attempt is repeated. A closed value is rewritten only if requeued.
    """

    folder: Folder
    courier: Dispatcher
    cell: Sequence[str]
    order: Sequence[str]
    policy: RetryPolicy = RetryPolicy()

    def n_runs(self) -> int:
        """Return the number of completed runs."""
        return len(self._finished())

    def has_open_values(self) -> bool:
        """Return whether the last run left any values to retry."""
        return bool(self._shelves(self._finished()[-1:], [OPEN]))

    def run(
        self, values: DataFrame, run_time: datetime, *, revive: Column | None = None
    ) -> DataFrame:
        """Execute one run, and return the resulting delivery status (see `standing`).

        `values` must have the dispatcher's keys, which identify new values, the `cell` and `order` columns, and a
        `payload`. If the last run was interrupted, this resumes it instead, and new values wait for the next run.

        The `dead_letters` matching `revive` are requeued with a full retry budget, unless a newer value for the same
        cell has been enqueued since. A resumed run requeues only the dead letters in its original plan.
        """
        run_no = self.n_runs() + 1
        plan_table = Table(self.folder / "plans" / str(run_no))
        dispatcher = replace(
            self.courier, attempts=self.courier.attempts / f"run_no={run_no}"
        )
        if plan_table.exists():
            plan_df = plan_table.read()
        else:
            new_plan_df = self._plan(values, run_no, run_time, revive)
            observation = Observation()
            plan_df = plan_table.replace(
                new_plan_df.observe(observation, count_if("is_due").alias("n_due"))
            )
            if (
                dispatcher.wave_size
                and 0 < observation.get["n_due"] <= dispatcher.wave_size
            ):
                # The persisted plan is the only batch, so the dispatcher can skip sorting and staging it again.
                dispatcher = replace(dispatcher, wave_size=None)

        unattempted_df = plan_df.filter("is_due").join(
            dispatcher.attempts_at(plan_df), list(dispatcher.keys), "left_anti"
        )
        outcomes_df = self._settle(
            plan_df.drop("is_due"), dispatcher.attempt(unattempted_df), run_no, run_time
        )
        requeued_df = plan_df.filter(col("closed_run").isNotNull()).select(
            *dispatcher.keys, "closed_run"
        )
        publish(
            self.folder / "runs",
            lambda version: self._write(outcomes_df, requeued_df, version, run_no),
            "added",
        )
        return self.standing(values)

    def standing(self, values: DataFrame) -> DataFrame:
        """Return the delivery status of every value ever enqueued, taking the key types from `values`.

        Each row has its `outcome`, `closed_run`, `n_attempts`, `last_http_status` and `last_error`, plus `due_at` while
        it is open. `n_forgiven` counts the attempts made before it was last requeued. Only open and dead-lettered
        values keep their `payload`.
        """
        completed_runs = self._finished()
        paths = self._shelves(completed_runs, [DELIVERED, SUPERSEDED]) + self._shelves(
            completed_runs[-1:], [OPEN]
        )
        return self._read(values, paths).unionByName(self.dead_letters(values))

    def dead_letters(self, values: DataFrame) -> DataFrame:
        """Return the currently dead-lettered rows of `standing`. The `dead_letters` folder also keeps requeued ones."""
        completed_runs = self._finished()
        dead_letters_df = self._read(values, self._shelves(completed_runs, [GIVEN_UP]))
        if requeued_paths := self._shelves(completed_runs, [_REQUEUED]):
            return dead_letters_df.join(
                self._read(values, requeued_paths),
                [*self.courier.keys, "closed_run"],
                "left_anti",
            )
        return dead_letters_df

    def _read(self, values: DataFrame, paths: Sequence[str]) -> DataFrame:
        empty_df = self._opened(values).limit(0)
        return (
            self.folder.spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    def _opened(self, values: DataFrame) -> DataFrame:
        keyed_df = values.withColumns(
            {"cell": struct(*self.cell), "place": struct(*self.order)}
        )
        initial_state = (
            f"'{OPEN}' AS outcome",
            "int(NULL) AS closed_run",
            "CAST(NULL AS TIMESTAMP_NTZ) AS due_at",
        )
        return keyed_df.selectExpr(
            *self.courier.keys,
            "cell",
            "place",
            "payload",
            *initial_state,
            *_INITIAL_RETRY_COLUMNS,
        )

    def _plan(
        self, values: DataFrame, run_no: int, run_time: datetime, revive: Column | None
    ) -> DataFrame:
        """Build the run's plan. Closed values are shuffled only if they may share a cell with an incoming value."""
        open_df = self._read(values, self._shelves(self._finished()[-1:], [OPEN]))
        backoff_elapsed = ~is_true(col("due_at") > timestamp_ntz_literal(run_time))
        incoming_df = candidates_df = self._arrivals(values, run_no, revive)
        if incoming_df is None:
            # Only an incoming value can supersede one that the last run left open.
            return open_df.withColumn("is_due", backoff_elapsed)
        if run_no > 1:
            candidates_df = incoming_df.unionByName(
                self.standing(values).filter(build_key_prefilter(incoming_df, ["cell"]))
            )
        latest_df = candidates_df.groupBy("cell").agg(F.max("place").alias("newest"))
        is_stale = is_true(col("place") < col("newest"))
        status_columns = {
            "outcome": when(is_stale, SUPERSEDED).otherwise(OPEN),
            "is_due": ~is_stale & backoff_elapsed,
        }
        return (
            join_lookup(incoming_df.unionByName(open_df), latest_df, "cell")
            .withColumns(status_columns)
            .drop("newest")
        )

    def _arrivals(
        self, values: DataFrame, run_no: int, revive: Column | None
    ) -> DataFrame | None:
        """Stage and return the new and requeued values, or None if there cannot be any. Evaluates `values` once."""
        observation = Observation()
        input_df = stage(
            self._opened(values).observe(observation, count("*").alias("n_offered"))
        )
        n_input = observation.get["n_offered"]
        if not n_input and revive is None:
            return None
        if run_no == 1:
            return input_df
        new_df = filter_new_rows(input_df, self.standing(values), self.courier.keys)
        if revive is not None:
            requeued_df = self.dead_letters(values).filter(revive)
            return stage(
                new_df.unionByName(
                    requeued_df.withColumn("n_forgiven", col("n_attempts"))
                )
            )
        # The count joins only the key columns. Payloads are shuffled only if the input mixes new and known values.
        n_new = new_df.count()
        if n_new == n_input:
            return input_df
        return stage(new_df) if n_new else None

    def _settle(
        self, plan_df: DataFrame, attempts: DataFrame, run_no: int, run_time: datetime
    ) -> DataFrame:
        keys = list(self.courier.keys)
        attempt_no = col("attempt_no")
        outcome = col("outcome")
        n_failures = attempt_no - zeroifnull("n_forgiven")
        failure_outcome = when(
            n_failures > self.policy.max_retries, GIVEN_UP
        ).otherwise(OPEN)
        attempt_updates = {
            "outcome": when(col("error").isNull(), DELIVERED).otherwise(
                failure_outcome
            ),
            "n_attempts": attempt_no,
            "last_http_status": col("http_status"),
            "last_error": col("error"),
            "due_at": self.policy.due_at(n_failures, run_time),
        }
        conditional_updates = {
            name: when(attempt_no.isNull(), col(name)).otherwise(value)
            for name, value in attempt_updates.items()
        }
        outcome_updates = {
            "closed_run": when(outcome != OPEN, run_no),
            "due_at": when(outcome == OPEN, col("due_at")),
            "payload": when(outcome.isin(OPEN, GIVEN_UP), col("payload")),
        }
        results_df = attempts.select(*keys, "attempt_no", "http_status", "error")
        return (
            plan_df.join(results_df, keys, "left")
            .withColumns(conditional_updates)
            .withColumns(outcome_updates)
            .select(plan_df.columns)
        )

    def _write(
        self,
        outcomes_df: DataFrame,
        requeued_df: DataFrame,
        version: Folder,
        run_no: int,
    ) -> None:
        requeue_markers_df = requeued_df.withColumn("shelf", lit(_REQUEUED))
        output_df = outcomes_df.withColumn("shelf", col("outcome")).unionByName(
            requeue_markers_df, allowMissingColumns=True
        )
        output_df.write.options(
            **build_bloom_filter_options(self.courier.keys[0])
        ).partitionBy("shelf").parquet(version.path)
        if (given_up_partition := version / f"shelf={GIVEN_UP}").exists():
            dead_letters_df = version.spark.read.schema(outcomes_df.schema).parquet(
                given_up_partition.path
            )
            folder = self.folder / "dead_letters" / f"closed_run={run_no}"
            append_new(
                dead_letters_df.drop("outcome", "closed_run", "due_at"),
                folder,
                self.courier.keys,
            )

    def _finished(self) -> list[str]:
        return (self.folder / "runs").subfolders_with(PUBLISHED_MARKER)

    def _shelves(self, versions: Sequence[str], outcomes: Sequence[str]) -> list[str]:
        """Return the existing partition paths for the given run versions and outcomes."""
        runs_folder = self.folder / "runs"
        requested = {
            (version, f"shelf={name}") for version in versions for name in outcomes
        }
        return [
            (runs_folder / version / partition).path
            for version, partition in sorted(
                requested.intersection(runs_folder.matching("*/*"))
            )
        ]
