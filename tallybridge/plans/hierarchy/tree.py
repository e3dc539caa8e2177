"""Parent, child, ancestor and descendant queries over org units. Deleted units are always included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    shiftright,
    size,
)

from tallybridge.functions import paths
from tallybridge.functions.expressions import collect_in_order, size_or_zero
from tallybridge.functions.text import non_empty, or_empty, join_sorted_distinct
from tallybridge.operators.ancestry import aggregate_ancestors
from tallybridge.operators.keyed import join_lookup
from tallybridge.settings import DISTRICT_LEVEL
from tallybridge.sources.tables import read_table

# Child ids that differ only in this many low bits share a bucket (`run`), so a bucket holds at most 65,536 ids.
_RUN_BITS = 16


def with_parent_uid(children: DataFrame, units: DataFrame) -> DataFrame:
    """Add `parent_uid`, the uid of the unit referenced by `parent_id`, or null if there is no match."""
    parents = units.select(
        col("unit_id").alias("parent_id"), col("uid").alias("parent_uid")
    )
    return join_lookup(children, parents, "parent_id")


def join_units_to_districts(units: DataFrame, districts: DataFrame) -> DataFrame:
    """Join units by path prefix to the districts at or above them, adding id, name and path as `district_*`."""
    district_lookup = districts.select("unit_id", "name", "path").toDF(
        "district_id", "district_name", "district_path"
    )
    # Districts normally share one depth. The array stays small regardless: n distinct depths need n * n / 2 slashes.
    depths = districts.agg(collect_set(size(paths.pieces(col("path"))))).scalar()
    by_depth = units.withColumn("depths", depths).withColumn("depth", explode("depths"))
    by_prefix = by_depth.select(
        *units.columns,
        paths.path_prefix(col("path"), col("depth")).alias("district_path"),
    )
    return join_lookup(by_prefix, district_lookup, "district_path", "inner")


def unit_parent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each unit's parent by id, by path and by master-list id, and flag mismatches."""
    units = read_table(spark, data_dir, "org_units")
    # Resolution strategy -> (child's join key expression, parent's key column).
    strategies = {
        "by_id": (col("parent_id"), "unit_id"),
        "by_path": (paths.parent_segment(col("path"), col("hierarchy_level")), "uid"),
        "by_mfl": (non_empty(col("mfl_parent")), "mfl_id"),
    }
    resolved = units.select(
        "unit_id",
        *(
            child_key.alias(f"{strategy}_link")
            for strategy, (child_key, _) in strategies.items()
        ),
    )
    for strategy, (_, parent_key) in strategies.items():
        parents = units.groupBy(col(parent_key).alias(f"{strategy}_link")).agg(
            F.min("unit_id").alias(strategy)
        )
        resolved = join_lookup(resolved, parents, f"{strategy}_link")
    return resolved.select(
        "unit_id",
        *strategies,
        expr("by_id <=> by_path AND by_id <=> by_mfl").alias("consistent"),
    )


def unit_children_and_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each unit's direct children and group memberships."""

    def concat_ordered(order_column: str, value_column: str) -> Column:
        return array_join(collect_in_order(col(value_column), order_column), ",")

    units = read_table(spark, data_dir, "org_units")
    # Sort and concatenate buckets in parallel, so a parent with many children only merges the partial results.
    children = (
        units.filter(col("parent_id").isNotNull())
        .groupBy("parent_id", shiftright("unit_id", _RUN_BITS).alias("run"))
        .agg(
            count("*").alias("n_children"),
            concat_ordered("unit_id", "uid").alias("uids"),
        )
        .groupBy(col("parent_id").alias("unit_id"))
        .agg(
            F.sum("n_children").alias("n_children"),
            concat_ordered("run", "uids").alias("child_uids"),
        )
    )
    groups = array_distinct(array_compact("unit_groups.uid"))
    return units.join(children, "unit_id", "left").select(
        "unit_id",
        coalesce("n_children", lit(0)).alias("n_children"),
        or_empty(col("child_uids")).alias("child_uids"),
        size_or_zero(groups).alias("n_groups"),
        join_sorted_distinct(groups).alias("group_uids"),
    )


def unit_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each unit's root, level and path from parent links to detect stale paths and cycles."""
    units = read_table(spark, data_dir, "org_units")
    nodes = units.selectExpr(
        "unit_id AS node", "parent_id AS parent", "concat('/', uid) AS rebuilt_path"
    )
    ancestry = aggregate_ancestors(
        nodes, {"rebuilt_path": lambda suffix, prefix: concat(prefix, suffix)}
    )
    return ancestry.join(units, ancestry["node"] == units["unit_id"]).selectExpr(
        "unit_id",
        "state",
        "root AS root_id",
        "int(length) AS depth",
        "rebuilt_path",
        "rebuilt_path != path OR length != hierarchy_level AS is_stale",
    )


def district_units(
    spark: SparkSession, data_dir: str, *, names: Sequence[str]
) -> DataFrame:
    """List the districts matching `names` exactly and all their descendants, to scope a sync or a cleanup."""
    units = read_table(spark, data_dir, "org_units")
    districts = units.filter(
        (col("hierarchy_level") == DISTRICT_LEVEL) & col("name").isin(list(names))
    )
    return join_units_to_districts(units, districts).select(
        "district_id", "unit_id", "district_name", "uid", "name", "hierarchy_level"
    )


def named_district_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units of the districts Velmora, Dunzhal and Nowhere."""
    return district_units(spark, data_dir, names=["Velmora", "Dunzhal", "Nowhere"])
