"""Delete submissions and their events.

These jobs operate on the delivery log in `output_dir`, which is initialized from the input tables if it does not
exist. The log is partitioned by date, so a purge drops fully expired partitions. In a partition that retains some
rows, a delete writes only the deleted keys (tombstones). Plain input tables are never modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallybridge.errors import ConfigurationError
from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.operators.keyed import join_lookup
from tallybridge.plans.submissions.delivery_log import DeliveryLog
from tallybridge.storage.dated_tables import UNDATED, DatePartitionedTable
from tallybridge.storage.folders import resolve_output_folder, stage


def purge_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime | str,
    reclaim: bool = False,
) -> DataFrame:
    """Delete the submissions received before the cutoff, and count deleted and retained rows per table and day.

    Events are deleted or retained with their submission. Orphan events expire by their own `event_at`.
    `reclaim` also rewrites partitions that contain deleted rows, physically removing those rows from live files.
    """
    cutoff_ts = _parse_cutoff(cutoff)
    log = _open_log(spark, data_dir, output_dir)
    expired = log.request_table.read(until=cutoff_ts.date()).filter(
        col("received_at") < timestamp_ntz_literal(cutoff_ts)
    )
    expired_events = join_lookup(
        log.event_table.read(),
        expired.select("submission_id"),
        "submission_id",
        "left_semi",
    )
    undated = log.event_table.read(since=UNDATED).filter(
        col("event_at") < timestamp_ntz_literal(cutoff_ts)
    )
    orphan_events = join_lookup(
        undated,
        log.request_table.read().select("submission_id"),
        "submission_id",
        "left_anti",
    )
    counts = _purge_log_rows(log, expired, expired_events.unionByName(orphan_events))
    if reclaim:
        log.event_table.reclaim()
        log.request_table.reclaim()
    return counts


def delete_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    submission_id: int,
) -> DataFrame:
    """Delete one submission and its events, and count deleted and retained rows per table and day."""
    log = _open_log(spark, data_dir, output_dir)
    id_filter = col("submission_id") == submission_id
    return _purge_log_rows(
        log,
        log.request_table.read().filter(id_filter),
        log.event_table.read().filter(id_filter),
    )


def submission_log_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge everything received before March 2025 from a fresh copy of the log."""
    return purge_log(spark, data_dir, cutoff=datetime(2025, 3, 1))


def _parse_cutoff(cutoff: datetime | str) -> datetime:
    try:
        return (
            cutoff if isinstance(cutoff, datetime) else datetime.fromisoformat(cutoff)
        )
    except (TypeError, ValueError) as error:
        raise ConfigurationError(
            f"the cutoff must be a time such as 2025-03-01T00:00:00, not {cutoff!r}"
        ) from error


def _open_log(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DeliveryLog:
    log = DeliveryLog(resolve_output_folder(spark, output_dir))
    log.start_from(data_dir)
    return log


def _purge_log_rows(
    log: DeliveryLog, submissions: DataFrame, events: DataFrame
) -> DataFrame:
    # Delete events first. If the job fails between the two deletes, a rerun can still identify what to delete
    # from the remaining submissions. The reverse order would orphan their events.
    event_counts = _delete_and_count(log.event_table, events, "submission_events")
    return _delete_and_count(log.request_table, submissions, "submissions").unionByName(
        event_counts
    )


def _delete_and_count(
    table: DatePartitionedTable, rows_to_delete: DataFrame, table_name: str
) -> DataFrame:
    """Delete the given rows, staged so they are evaluated once, and count deleted and retained rows per day."""
    log_date = col(table.time).cast("date").alias("log_date")
    baseline = table.read().select(
        log_date, lit(0).alias("n_deleted"), lit(1).alias("n_kept")
    )
    rows_to_delete = stage(rows_to_delete.select(table.key, table.time, "filed_on"))
    table.delete(rows_to_delete)
    count_deltas = baseline.union(rows_to_delete.select(log_date, lit(1), lit(-1)))
    by_day = count_deltas.groupBy(lit(table_name).alias("table_name"), "log_date")
    return by_day.agg(*(F.sum(name).alias(name) for name in ("n_deleted", "n_kept")))
