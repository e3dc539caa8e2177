"""Traversal of parent-child hierarchies of arbitrary depth."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, when

from tallybridge.operators.keyed import join_lookup
from tallybridge.storage.folders import stage

# Merges the aggregate of a path segment with that of the segment directly above it.
Combine = Callable[[Column, Column], Column]

HOPS_PER_PASS = 3

_BUILT_IN_COMBINERS: dict[str, Combine] = {
    "root": lambda _, upper: upper,
    # A dangling path keeps its length, which determines whether another pass is needed.
    "length": lambda lower, upper: lower + coalesce(upper, lit(0)),
    # Two segments with the same minimum node overlap, which only happens in a cycle.
    "least_node": least,
}


def aggregate_ancestors(
    nodes: DataFrame, aggregations: Mapping[str, Combine]
) -> DataFrame:
    """Aggregate values along the path from every node up to its root.

    `nodes` has a unique `node`, its `parent` (null for a root), and one column per aggregation holding the
    node's own value. The result has `node` and `state`: 'rooted', 'dangling' if an ancestor is
    missing, or 'loop' if the path enters a cycle. For rooted nodes it also has `root`, `length`
    (nodes on the path, both ends included) and the aggregates of the whole path; for others these are null.

    Uses pointer jumping: each node holds the aggregate of a segment of its path and extends it with
    its ancestors' segments, so the depth covered multiplies with every pass and the number of passes
    is logarithmic in the depth. Resolved nodes are not rewritten.
    """
    combiners = {**_BUILT_IN_COMBINERS, **aggregations}
    state = col("state")
    segments = nodes.selectExpr(
        "*",
        "node AS root",
        "1L AS length",
        "node AS least_node",
        "if(parent IS NULL, 'rooted', NULL) AS state",
    )
    columns = segments.columns
    next_node, hop_columns = _build_hop_columns(combiners)
    resolved = segments.filter(state.isNotNull())
    covered_depth = 1
    while True:
        pending = segments.filter(state.isNull())
        ancestor_lookup = resolved.union(pending).toDF(
            *(f"upper_{name}" for name in columns)
        )
        for _ in range(HOPS_PER_PASS):
            joined = join_lookup(
                pending.withColumn("upper_node", next_node),
                ancestor_lookup,
                "upper_node",
            )
            pending = joined.select(*(hop_columns.get(name, name) for name in columns))
        segments = stage(pending)
        resolved = resolved.union(segments.filter(state.isNotNull()))
        covered_depth *= HOPS_PER_PASS + 1
        # A path that ends beyond the covered depth contains a node that was resolved just within that depth.
        # If there is no such node, every pending node is in a cycle or descends from one.
        if segments.filter(
            (state != "loop") & (col("length") >= covered_depth - 1)
        ).isEmpty():
            break

    return resolved.union(segments.filter(state.isNull())).select(
        "node",
        coalesce(state, lit("loop")).alias("state"),
        *(
            when(state == "rooted", col(name)).alias(name)
            for name in ("root", "length", *aggregations)
        ),
    )


def _build_hop_columns(
    combiners: Mapping[str, Combine],
) -> tuple[Column, dict[str, Column]]:
    """Build the join key for the next hop and the columns that extend a segment with the matched ancestor's."""
    is_resolved = col("state").isNotNull()
    # Resolved nodes join to themselves to avoid skew on the null key.
    next_node = when(is_resolved, col("node")).otherwise(col("parent"))
    extended = {
        "parent": col("upper_parent"),
        "state": when(col("upper_length").isNull(), "dangling")
        .when(col("least_node") == col("upper_least_node"), "loop")
        .otherwise(col("upper_state")),
        **{
            name: combine(col(name), col(f"upper_{name}"))
            for name, combine in combiners.items()
        },
    }
    hop_columns = {
        name: when(is_resolved, col(name)).otherwise(value).alias(name)
        for name, value in extended.items()
    }
    return next_node, hop_columns
