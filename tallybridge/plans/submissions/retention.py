"""Enforce the delivery log's retention period and list obsolete folders for storage cleanup."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tallybridge.errors import ConfigurationError
from tallybridge.functions.expressions import map_lookup
from tallybridge.plans.submissions.delivery_log import DeliveryLog
from tallybridge.plans.submissions.purge import purge_log
from tallybridge.settings import RUN_TIME
from tallybridge.sources.schemas import LOG_TABLES
from tallybridge.sources.tables import get_log_table
from tallybridge.storage.dated_tables import UNDATED, DatePartitionedTable
from tallybridge.storage.folders import Folder, resolve_output_folder

RETENTION_DAYS = 100


def log_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    keep_days: int = RETENTION_DAYS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Purge submissions older than `keep_days` from the log and report the effect on each partition.

    Each partition is reported as 'dropped', 'rewritten' without its purged rows, or 'untouched', based on the log's
    files. `filed_on` is null for orphan events. Afterwards no live file contains a purged row, and `list_dead_folders`
    lists the obsolete folders. If `output_dir` has no log, one is initialized from the input tables.
    """
    if keep_days < 0:
        raise ConfigurationError(f"the log cannot be kept for {keep_days} days")
    folder = resolve_output_folder(spark, output_dir)
    DeliveryLog(folder).start_from(data_dir)
    tables = {name: get_log_table(folder, name) for name in LOG_TABLES}
    snapshots = {
        name: (table.read(), table.live_parts()) for name, table in tables.items()
    }
    purge_log(
        spark,
        data_dir,
        folder.path,
        cutoff=run_time - timedelta(days=keep_days),
        reclaim=True,
    )
    request_diff, event_diff = (
        _diff_partitions(name, table, *snapshots[name])
        for name, table in tables.items()
    )
    return request_diff.union(event_diff)


def list_dead_folders(spark: SparkSession, log_dir: str) -> DataFrame:
    """List the log's obsolete partition folders and their sizes for storage cleanup.

    Before deleting a folder, wait for any jobs that were reading the log when it was replaced to finish.
    """
    folder = Folder(spark, log_dir)
    if not DeliveryLog(folder).exists():
        raise ConfigurationError(f"there is no delivery log in {log_dir}")
    obsolete_folders = [
        (
            name,
            None if day == UNDATED else day,
            part.path,
            sum(size for _, size, _ in part.listing()),
        )
        for name in LOG_TABLES
        for day, part in get_log_table(folder, name).dead_parts()
    ]
    return spark.createDataFrame(
        obsolete_folders,
        "table_name string, filed_on date, path string, n_bytes bigint",
    )


def _diff_partitions(
    name: str,
    table: DatePartitionedTable,
    old_rows: DataFrame,
    old_parts: Mapping[date, list[str]],
) -> DataFrame:
    """Compare each partition of a table with an earlier snapshot."""
    current_parts = table.live_parts()
    filed_on = col("filed_on")
    is_kept = col("is_kept")
    actions = {
        str(day): (
            "dropped"
            if day not in current_parts
            else "untouched" if current_parts[day] == versions else "rewritten"
        )
        for day, versions in old_parts.items()
    }
    rows = old_rows.select(filed_on, lit(False).alias("is_kept")).union(
        table.read().select(filed_on, lit(True))
    )
    counts = rows.groupBy(filed_on).agg(
        count_if(~is_kept).alias("n_before"), count_if(is_kept).alias("n_kept")
    )
    return counts.select(
        lit(name).alias("table_name"),
        when(filed_on.cast("string") != str(UNDATED), filed_on).alias("filed_on"),
        map_lookup(actions, filed_on.cast("string")).alias("action"),
        (col("n_before") - col("n_kept")).alias("n_deleted"),
        "n_kept",
    )
