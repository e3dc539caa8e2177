"""Mirror the target's state after it ingests the outturn values, using last-write-wins per cell."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallybridge.operators.keyed import last_per_key, join_lookup
from tallybridge.plans.budget.outturns import (
    CELL_KEY,
    explode_outturn_values,
    read_reporting_lines,
)
from tallybridge.settings import SYNC_INSTANCE
from tallybridge.storage.folders import Folder, resolve_output_folder, stage
from tallybridge.storage.ledgers import append_new
from tallybridge.storage.tables import Table

WRITE_ORDER = ["pulled_at", "row_id", "seq"]

# All lines that write to the same cell have the same values in these columns.
PARTITION_KEY = ["org_unit", "data_element"]

# A task sorts up to nine values per line. Adaptive query execution cannot infer this fan-out from the shuffle size.
LINES_PER_TASK = 30_000

# Skew threshold: a partition key with more lines than this would make its task much larger than the others.
MAX_SCOPE_LINES = LINES_PER_TASK // 5


def get_latest_cells(lines: DataFrame) -> DataFrame:
    """Return the latest value, write count and distinct value count for each cell the reporting lines write to.

    Lines are shuffled once by `PARTITION_KEY`, then exploded and aggregated within the same task. Skewed keys skip
    the repartition: their values are aggregated map-side and then shuffled. `lines` is scanned several times.
    """
    skewed_keys_df = stage(
        lines.groupBy(*PARTITION_KEY)
        .count()
        .filter(col("count") > MAX_SCOPE_LINES)
        .select(PARTITION_KEY)
    )
    n_partitions = max(
        math.ceil(lines.count() / LINES_PER_TASK),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    non_skewed_df = join_lookup(
        lines, skewed_keys_df, PARTITION_KEY, "left_anti"
    ).repartition(n_partitions, *PARTITION_KEY)
    return _aggregate_cell_writes(non_skewed_df).unionByName(
        _aggregate_cell_writes(
            join_lookup(lines, skewed_keys_df, PARTITION_KEY, "left_semi")
        )
    )


def merge_pull(lines: DataFrame, output: Folder) -> DataFrame:
    """Upsert the values from one pull's reporting lines into `data_values` and return the full table.

    Exact counts require the full write history, so the lines are retained in `merged_lines`. Only the org unit and
    data element pairs in the pull are recomputed. Splitting, reordering or replaying pulls does not affect the result.
    """
    values_table = Table(output / "data_values", CELL_KEY)
    history_df = append_new(lines, output / "merged_lines", ["row_id"])
    if values_table.exists():
        history_df = stage(
            join_lookup(
                history_df,
                lines.select(PARTITION_KEY).distinct(),
                PARTITION_KEY,
                "left_semi",
            )
        )
    values_table.upsert(get_latest_cells(history_df))
    return values_table.read()


def data_value_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    instance: str = SYNC_INSTANCE,
) -> DataFrame:
    """Upsert the outturn values into `data_values` and return it, with write counts that identify overwritten cells."""
    return merge_pull(
        read_reporting_lines(spark, data_dir, instance),
        resolve_output_folder(spark, output_dir),
    )


def _aggregate_cell_writes(lines: DataFrame) -> DataFrame:
    writes_df = explode_outturn_values(lines).select(*CELL_KEY, "value", *WRITE_ORDER)
    distinct_values_df = last_per_key(
        writes_df, [*CELL_KEY, "value"], WRITE_ORDER, n_repeats=count("*")
    )
    cells_df = last_per_key(
        distinct_values_df,
        CELL_KEY,
        WRITE_ORDER,
        n_writes=F.sum("n_repeats"),
        n_distinct_values=count("*"),
    )
    return cells_df.select(
        *CELL_KEY, "value", "row_id", "n_writes", "n_distinct_values"
    )
