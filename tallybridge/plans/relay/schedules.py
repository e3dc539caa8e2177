"""Compute when scheduled requests are due. Triggering the work is left to an external scheduler."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    exists,
    expr,
    last_day,
    lit,
    make_dt_interval,
    size,
    when,
)

from tallybridge.functions import cron, variants
from tallybridge.functions.dates import date_range, timestamp_ntz_literal
from tallybridge.functions.expressions import is_true, size_or_zero
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import join_lookup
from tallybridge.plans.relay.servers import build_server_lookup
from tallybridge.settings import RUN_TIME
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import resolve_output_folder
from tallybridge.storage.tables import Table

# SQL interval unit for each calendar-based repeat kind.
REPEAT_UNITS = {
    "hourly": "HOUR",
    "daily": "DAY",
    "weekly": "WEEK",
    "monthly": "MONTH",
    "yearly": "YEAR",
}


def next_run_time(now: Column) -> Column:
    """Return the next run time after `now`, or null if the schedule has no calendar or interval recurrence."""
    repeat_kind = col("repeat_kind")
    repeat_seconds = col("repeat_seconds")
    next_run = when(
        (repeat_kind == "interval") & (repeat_seconds > 0),
        now + make_dt_interval(secs=repeat_seconds),
    )
    for name, unit in REPEAT_UNITS.items():
        next_run = next_run.when(repeat_kind == name, now + expr(f"INTERVAL 1 {unit}"))
    return next_run


def schedules_due(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write due schedules to `due_schedules`. The next run is computed from `run_time`, not from the missed run."""
    now = timestamp_ntz_literal(run_time)
    next_run_at = col("next_run_at")
    due_schedules = (
        _read_schedules(spark, data_dir)
        .filter(col("is_active") & (next_run_at <= now))
        .select(
            "request_id",
            "sched_type",
            "repeat_kind",
            (now - next_run_at).cast("long").alias("overdue_seconds"),
            now.alias("last_run_at"),
            next_run_time(now).alias("new_next_run_at"),
        )
    )
    return (
        Table(resolve_output_folder(spark, output_dir) / "due_schedules")
        .replace(due_schedules)
        .drop("last_run_at")
    )


def cron_firings(
    spark: SparkSession, data_dir: str, *, month: date = RUN_TIME.date()
) -> DataFrame:
    """Validate each cron schedule and compute its firing count and first firing time in the given date's month.

    The count is the product of the matching days, hours and minutes, which avoids enumerating every minute.
    """
    first_day = lit(month.replace(day=1))
    fields, days = col("fields"), col("days")
    schedules = _read_schedules(spark, data_dir).filter(col("repeat_kind") == "cron")
    expanded = compute_once(
        schedules, fields=cron.expand_fields(col("cron_expression"))
    )
    firing_days = F.filter(
        date_range(first_day, last_day(first_day)),
        lambda day: cron.matches_date(fields, day),
    )
    hours = fields[cron.HOUR]
    minutes = fields[cron.MINUTE]
    first_offset = make_dt_interval(hours=array_min(hours), mins=array_min(minutes))
    return compute_once(
        expanded, days=when(cron.validation_status(fields) == "ok", firing_days)
    ).select(
        "request_id",
        cron.validation_status(fields).alias("state"),
        (size_or_zero(days) * size_or_zero(hours) * size_or_zero(minutes))
        .cast("long")
        .alias("n_firings"),
        (array_min(days).cast("timestamp_ntz") + first_offset).alias("first_firing_at"),
    )


def cron_schedules_due(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the active cron schedules that match the minute of `run_time`."""
    schedules = _read_schedules(spark, data_dir).filter(
        col("is_active") & (col("repeat_kind") == "cron")
    )
    expanded = compute_once(
        schedules, fields=cron.expand_fields(col("cron_expression"))
    )
    due_schedules = expanded.filter(
        cron.matches_timestamp(col("fields"), timestamp_ntz_literal(run_time))
    )
    return due_schedules.select("request_id", "sched_type", "cron_expression")


def get_async_job_states(
    requests: DataFrame, servers: DataFrame, next_poll_time: datetime
) -> DataFrame:
    """Return each asynchronous import's `state`, based on its latest status response, and its next poll time."""
    tasks, state = col("tasks"), col("state")
    async_requests = requests.filter(col("async_job_id") != "")
    jobs = compute_once(
        async_requests, tasks=variants.elements(variants.parse(col("async_tasks")))
    ).withColumn(
        "state",
        when(tasks.isNull(), "unreadable")
        .when(size(tasks) == 0, "no_tasks")
        .when(
            exists(
                tasks, lambda task: is_true(variants.get_boolean(task, "completed"))
            ),
            "completed",
        )
        .otherwise("running"),
    )
    destinations = build_server_lookup(
        servers, "destination_server", server_id="server_id"
    )
    return join_lookup(jobs, destinations, "destination_server").select(
        "request_id",
        "async_job_id",
        state,
        array_size(tasks).alias("n_tasks"),
        "server_id",
        when(
            (state != "completed") & col("server_id").isNotNull(),
            timestamp_ntz_literal(next_poll_time),
        ).alias("next_run_at"),
    )


def async_job_poll(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    repeat_seconds: int = 30,
) -> DataFrame:
    """Return the state of each asynchronous import and upsert polling schedules into `job_schedules`.

    Each unfinished job on a registered server has one active schedule, which is deactivated when the job completes.
    """
    requests, servers = (
        read_table(spark, data_dir, name)
        for name in ("relay_requests", "relay_servers")
    )
    jobs = get_async_job_states(
        requests, servers, run_time + timedelta(seconds=repeat_seconds)
    )

    table = Table(
        resolve_output_folder(spark, output_dir) / "job_schedules", ["request_id"]
    )
    active = jobs.filter(col("next_run_at").isNotNull()).select(
        "request_id",
        "async_job_id",
        "server_id",
        "next_run_at",
        lit("interval").alias("repeat_kind"),
        lit(repeat_seconds).alias("repeat_seconds"),
        lit(True).alias("is_active"),
    )
    existing = table.read(active.limit(0)).filter("is_active")
    completed = existing.join(
        jobs.filter(col("state") == "completed").select("request_id"),
        "request_id",
        "left_semi",
    )
    table.upsert(active.unionByName(completed.withColumn("is_active", lit(False))))
    return jobs


def _read_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relay_requests").select(
        "request_id", "schedule.*"
    )
