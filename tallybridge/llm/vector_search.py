"""Exact top-k inner-product search, with a KD-tree per shard."""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from tallybridge.llm import arrays, kd_tree
from tallybridge.llm.frames import MAX_BROADCAST_BYTES, require, stage_compacted
from tallybridge.llm.kd_tree import NO_ID, NO_SCORE, KdTree
from tallybridge.operators.numbering import add_row_numbers
from tallybridge.storage.folders import LARGE_ROW_PARQUET_OPTIONS, stage
from tallybridge.storage.ledgers import create_empty_df

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# Ratio of the shards searched in a wave to the shards searched in all previous waves.
_WAVE_GROWTH_FACTOR = 8


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Quantize a vector to floor(scale * x). Return null if it is null or has a null or non-finite component."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    shard_size: int = 8192,
    block_size: int = 4096,
    leaf_size: int = 128,
    pass_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product, as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector` (see `quantize`), so scores are exact. A vector with the
    query's own id is excluded, and ties go to the lowest id. Rows with a null id or vector are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Null and missing components count as 0. A score that
    overflows 64 bits raises an error. Other columns are ignored. If either input is empty, so is the result.

    Vectors are hash-partitioned into shards of about `shard_size`, whose trees are staged once and never shuffled.
    Each pass over the trees broadcasts as many queries as fit into `pass_bytes` with their results (at least one).
    A task keeps them in memory and traverses one tree at a time, in blocks of `block_size` queries. Shards are
    searched in waves of increasing size. Each query's k-th best score is carried across trees and waves as a
    pruning threshold, so only a small multiple of `k` hits per query and wave is shuffled.
    """
    sizes = k, shard_size, block_size, pass_bytes
    require(
        min(sizes) >= 1 and leaf_size >= 2,
        "sizes must be positive, and leaves at least 2",
    )
    vectors = stage_compacted(_clean_vectors(vectors), shard_size)
    queries = stage_compacted(
        _clean_vectors(queries).toDF("query_id", "vector"), block_size
    )
    n_shards = math.ceil(vectors.count() / shard_size)
    passes = _split_query_passes(queries, k, pass_bytes)
    if not n_shards or not passes:
        return _rank_hits(create_empty_df(vectors.sparkSession, _HIT_SCHEMA), k)

    shards = vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(n_shards))
    ).groupBy("shard")
    trees = stage(
        shards.applyInArrow(
            lambda shard: _build_shard_index(shard, leaf_size),
            "shard bigint, tree binary",
        ),
        LARGE_ROW_PARQUET_OPTIONS,
    )
    return reduce(
        DataFrame.union,
        [
            _search_in_waves(trees, n_shards, pass_queries, k, block_size)
            for pass_queries in passes
        ],
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return (
        typed.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .dropna()
    )


def _split_query_passes(queries: DataFrame, k: int, pass_bytes: int) -> list[DataFrame]:
    """Split the queries into passes of at most `pass_bytes`, estimating row size from the longest vector."""
    n_queries, max_dim = queries.agg(count("*"), F.max(size("vector"))).first()
    if not n_queries:
        return []
    pass_size = max(1, pass_bytes // (8 * (1 + max_dim + 2 * k)))
    if n_queries <= pass_size:
        return [queries]
    numbered = stage(add_row_numbers(queries, ["query_id"]))
    return [
        numbered.filter(col("item_no").between(offset + 1, offset + pass_size))
        for offset in range(0, n_queries, pass_size)
    ]


def _search_in_waves(
    trees: DataFrame, n_shards: int, queries: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Search all shards for one pass of queries and return the staged, ranked hits."""
    sc = trees.sparkSession.sparkContext
    query_table = queries.toArrow().sort_by("query_id")
    query_ids = query_table["query_id"].to_numpy()
    broadcast_queries = sc.broadcast(
        (query_ids, _to_padded_matrix(query_table["vector"]))
    )
    top_hits = _rank_hits(create_empty_df(trees.sparkSession, _HIT_SCHEMA), k)
    start = 0
    while start < n_shards:
        stop = min(n_shards, max(1, start * (1 + _WAVE_GROWTH_FACTOR)))
        thresholds = sc.broadcast(
            _get_score_thresholds(
                top_hits.filter(col("rank") == k).toArrow(), query_ids
            )
        )
        wave_trees = trees.filter(col("shard").between(start, stop - 1)).select("tree")
        hits = wave_trees.mapInArrow(
            partial(_search_shards, broadcast_queries, thresholds, k, block_size),
            _HIT_SCHEMA,
        )
        top_hits = stage_compacted(
            _rank_hits(top_hits.drop("rank").unionByName(hits), k)
        )
        start = stop
        thresholds.destroy()
    broadcast_queries.destroy()
    return top_hits


def _get_score_thresholds(
    kth_hits: pa.Table, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and id that a new hit must outrank for each query. `query_ids` must be sorted."""
    scores = np.full(len(query_ids), NO_SCORE)
    ids = np.full(len(query_ids), NO_ID)
    indices = np.searchsorted(query_ids, kth_hits["query_id"].to_numpy())
    scores[indices], ids[indices] = (
        kth_hits["score"].to_numpy(),
        kth_hits["vec_id"].to_numpy(),
    )
    return scores, ids


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector."""
    combined = vectors.combine_chunks()
    lengths = combined.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    matrix[arrays.counts_to_group_ids(lengths), arrays.concat_ranges(0, lengths)] = (
        combined.flatten().fill_null(0).to_numpy()
    )
    return matrix


def _build_shard_index(shard: pa.Table, leaf_size: int) -> pa.Table:
    tree = KdTree.build(
        shard["vec_id"].to_numpy(), _to_padded_matrix(shard["vector"]), leaf_size
    )
    return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})


def _search_shards(
    queries: Broadcast,
    floors: Broadcast,
    k: int,
    block_size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trees = (
        KdTree.from_bytes(serialized.as_py())
        for batch in batches
        for serialized in batch["tree"]
    )
    hits = kd_tree.search(trees, *queries.value, k, *floors.value, block_size)
    yield pa.record_batch(list(hits), ["query_id", "vec_id", "score"])
