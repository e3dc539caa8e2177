"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from tallybridge.llm.frames import stage_compacted
from tallybridge.operators.keyed import join_lookup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, as `parent`. These root nodes have no row of their own.

    `input_edges` has two node columns. Large-star and small-star steps alternate until every component is a star;
    the number of iterations is logarithmic in the size of the largest component. Each step is a per-node minimum
    followed by a join, so a node's neighbors are never collected in a single task.
    """
    endpoints = greatest(*input_edges.columns).alias("node"), least(
        *input_edges.columns
    ).alias("parent")
    edges = stage_compacted(
        input_edges.select(*endpoints).filter(col("node") != col("parent")).distinct()
    )
    while not _is_star_forest(edges):
        edges = stage_compacted(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its parent's smallest parent."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return join_lookup(edges, min_parents, "parent").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other parents to its smallest parent."""
    joined = join_lookup(
        edges,
        edges.groupBy("node").agg(F.min("parent").alias("least")),
        "node",
        "inner",
    )
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    roles = edges.select(posexplode(array("node", "parent")).alias("is_parent", "node"))
    role_counts = roles.groupBy("node").agg(
        (F.sum(1 - col("is_parent")) + F.max("is_parent")).alias("n_roles")
    )
    return role_counts.filter(col("n_roles") > 1).count() == 0
