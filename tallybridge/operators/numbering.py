"""Scalable generation of consecutive row numbers and unique IDs."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from tallybridge.functions.ids import hashed_uid
from tallybridge.storage.folders import checkpoint


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    within: Sequence[str] = (),
    name: str = "item_no",
    n_items: Column | None = None,
) -> DataFrame:
    """Number the rows of each `within` group from 1, sorted by `order_by`, which must have no ties.

    If a row represents `n_items` items (a small positive count), it gets the number of its last item.

    `row_number` would sort a whole group in one task. Instead, the rows are range-partitioned evenly and
    numbered within each partition. Only the counts, one per partition and group, need a cumulative sum.
    """
    n_items = lit(1) if n_items is None else n_items
    indexed = (
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumn("_items", explode(sequence(lit(1), n_items)))
        .withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
        .filter(col("_items") == n_items)
    )
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    checkpointed = checkpoint(indexed)
    partition_stats = checkpointed.groupBy("_range", *within).agg(
        F.sum("_items").alias("_items"), F.max("_position").alias("_last")
    )
    cumulative_items = F.sum("_items").over(
        Window.partitionBy(*within).orderBy("_range")
    )
    join_key = struct("_range", *within)
    offsets = partition_stats.select(
        join_key.alias("_run"), (cumulative_items - col("_last")).alias("_shift")
    )
    with_offsets = checkpointed.withColumn("_run", join_key).join(
        offsets, "_run", "left"
    )
    return with_offsets.select(
        *df.columns, (col("_position") + col("_shift")).alias(name)
    )


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], existing: DataFrame, name: str
) -> DataFrame:
    """Add the sequential ID column `name`, ordered by `order_by` and continuing from the maximum in `existing`."""
    max_id = existing.agg(coalesce(F.max(name), lit(0))).scalar()
    return add_row_numbers(df, order_by, name=name).withColumn(name, col(name) + max_id)


def assign_uids(
    df: DataFrame, key: str, existing_uids: DataFrame, name: str = "uid"
) -> DataFrame:
    """Add a UID that is unique across rows and absent from the single-column DataFrame `existing_uids`.

    UIDs are hashes of the unique column `key`, so they are deterministic regardless of row order.
    The few rows with hash collisions are rehashed with a new salt until no collisions remain.
    """
    columns = df.columns
    used_uids = existing_uids.toDF(name)
    assigned_dfs = []
    for attempt in count():
        hashed = df.withColumn(name, hashed_uid(lit(key), col(key), lit(attempt)))
        uid_counts = (
            hashed.select(name)
            .unionByName(used_uids)
            .groupBy(name)
            .agg(F.count("*").alias("_claims"))
        )
        collisions = uid_counts.filter(col("_claims") > 1)
        flagged = checkpoint(hashed.join(collisions, name, "left"))
        assigned_dfs.append(
            flagged.filter(col("_claims").isNull()).select(*columns, name)
        )
        df = flagged.filter(col("_claims").isNotNull()).select(*columns)
        if df.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)
        used_uids = used_uids.unionByName(assigned_dfs[-1].select(name))
