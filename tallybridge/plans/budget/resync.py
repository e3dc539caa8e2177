"""Resync budget lines that were skipped for missing mappings once operators have mapped their codes."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallybridge.errors import ConflictingCodesError
from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.plans.budget.indicators import indicator_sync
from tallybridge.plans.budget.outturns import map_budget_lines, outturn_sync
from tallybridge.plans.mappings.imports import mapping_import_sheet
from tallybridge.settings import RUN_TIME, SYNC_INSTANCE
from tallybridge.sources.tables import overlay_data_folders, read_table
from tallybridge.storage.folders import Folder, resolve_output_folder
from tallybridge.storage.ledgers import append_new, create_empty_df
from tallybridge.storage.tables import Table

logger = logging.getLogger(__name__)

# Feed name -> (sync function, output subfolder, data element code column).
FEEDS = {
    "outturn": (outturn_sync, "outturns", "item_code"),
    "indicator": (indicator_sync, "indicators", "indicator_code"),
}

_SKIPPED_SCHEMA = "feed string, row_id bigint, run_no int, reason string, code string, first_reason string"


def sync_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    instance: str = SYNC_INSTANCE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync both feeds to the `outturns` and `indicators` subfolders and return the currently skipped lines.

    Uses the mappings published in `output_dir`, if any. A run aborted by conflicting codes is recorded in
    `stopped_runs`; that feed's skipped lines are left unchanged and the other feed still runs.
    """
    output = Folder(spark, output_dir)
    for feed, (sync, subfolder, _) in FEEDS.items():
        try:
            sync(
                spark,
                overlay_data_folders(output, data_dir),
                (output / subfolder).path,
                instance=instance,
            )
        except ConflictingCodesError as exc:
            logger.warning("the %s sync was stopped: %s", feed, exc)
            run_no = Table(output / subfolder / "quarantine").next_version_no()
            failure_df = spark.range(1, numPartitions=1).select(
                *map(lit, (feed, run_no, timestamp_ntz_literal(run_time), str(exc)))
            )
            key_cols = ["feed", "run_no", "stopped_at"]
            append_new(
                failure_df.toDF(*key_cols, "problem"), output / "stopped_runs", key_cols
            )
    return list_skipped_lines(spark, output_dir)


def list_skipped_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the lines still skipped after `sync_feeds`, with the `code` an operator must map or correct.

    `run_no` is the feed's latest run that evaluated the line, and `first_reason` is the original skip reason.
    """
    skipped_dfs = [create_empty_df(spark, _SKIPPED_SCHEMA)]
    reason = col("reason")
    for feed, (_, subfolder, element_code_col) in FEEDS.items():
        if (
            quarantine := Table(Folder(spark, output_dir) / subfolder / "quarantine")
        ).exists():
            code = when(reason == "unmapped_vote", col("vote_code"))
            code = code.when(
                reason == "unmapped_element", col(element_code_col)
            ).otherwise(col("fiscal_year"))
            skipped_dfs.append(
                quarantine.read().select(
                    lit(feed), "row_id", "run_no", reason, code, "first_reason"
                )
            )
    return reduce(DataFrame.union, skipped_dfs)


def skipped_lines_current(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    instance: str = SYNC_INSTANCE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync both feeds, import the mapping sheets, resync, and return the lines that are still skipped."""
    output = resolve_output_folder(spark, output_dir)
    sync_feeds(spark, data_dir, output.path, instance=instance, run_time=run_time)
    mapping_import_sheet(
        spark, overlay_data_folders(output, data_dir), output.path, run_time=run_time
    )
    return sync_feeds(
        spark, data_dir, output.path, instance=instance, run_time=run_time
    )


def mapping_import_resync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    instance: str = SYNC_INSTANCE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the budget lines, import the mapping sheets, and resync into the same outbox.

    The import publishes `code_mappings` to `output_dir`, where it is shared with other imports and syncs. The outbox
    and the quarantine table of still-skipped lines are in the `outturns` subfolder. Returns all values with the
    `run_no` that sent them. For the second run, `closed_gap` names the missing mapping that was added: 'unit',
    'element' or 'both'.
    """
    output = resolve_output_folder(spark, output_dir)
    data_folders = overlay_data_folders(output, data_dir)
    sync_folder = output / "outturns"
    lines_df, mappings_df = (
        read_table(spark, data_folders, name)
        for name in ("budget_outturns", "code_mappings")
    )
    mapped_df = map_budget_lines(lines_df, mappings_df, instance)
    outturn_sync(spark, data_folders, sync_folder.path, instance=instance)
    mapping_import_sheet(spark, data_folders, output.path, run_time=run_time)
    values_df = outturn_sync(spark, data_folders, sync_folder.path, instance=instance)

    is_unit_missing = col("org_unit").isNull()
    is_element_missing = col("data_element").isNull()
    gap_type = (
        when(~is_element_missing, "unit")
        .when(~is_unit_missing, "element")
        .otherwise("both")
    )
    unmapped_df = mapped_df.filter(is_unit_missing | is_element_missing).select(
        "row_id", lit(2).alias("run_no"), gap_type.alias("closed_gap")
    )
    return values_df.join(unmapped_df, "row_id", "left").fillna({"run_no": 1})
