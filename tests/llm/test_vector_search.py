"""Tests for top-k vector search against a brute-force reference implementation."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallybridge.llm import kd_tree, queries, sql, vector_search
from tallybridge.llm.kd_tree import NO_ID, NO_SCORE, KdTree
from tallybridge.llm.vector_search import quantize, search_top_k
from tests.llm.support import assert_matches_sql, create_df, with_colliding_columns
from tests.support.compare import collect_sorted_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_vectors, k):
    for query_id, query in query_vectors:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def search_single_query(tree, query, k):
    return kd_tree.search(
        [tree],
        np.array([-1]),
        np.array([query]),
        k,
        np.array([NO_SCORE]),
        np.array([NO_ID]),
        1,
    )


@pytest.mark.parametrize(
    ("n_dimensions", "size"),
    [(2, 3), (16, 1000), (3, 10**9)],
    ids=["ties", "wide", "huge"],
)
def test_matches_brute_force_across_shards_and_blocks_with_skewed_vectors(
    spark, n_dimensions, size
):
    points = np.random.default_rng(size).integers(-size, size + 1, (900, n_dimensions))
    points[::3], points[20] = points[0], 0
    vectors = list(enumerate(points.tolist(), -100))
    input_dfs = (create_df(spark, rows, SCHEMA) for rows in (vectors, vectors[::20]))
    result_df = search_top_k(*input_dfs, 7, shard_size=70, block_size=16, leaf_size=4)
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(vectors, vectors[::20], 7)
    )


def test_queries_exceeding_broadcast_limit_are_batched(spark, monkeypatch):
    batch_sizes = []
    original_search = vector_search._search_in_waves

    def search_spy(trees, n_shards, query_batch, *options):
        batch_sizes.append(query_batch.count())
        return original_search(trees, n_shards, query_batch, *options)

    monkeypatch.setattr(vector_search, "_search_in_waves", search_spy)
    vectors = list(
        enumerate(np.random.default_rng(1).integers(-5, 6, (100, 3)).tolist())
    )
    input_dfs = (create_df(spark, rows, SCHEMA) for rows in (vectors, vectors[::4]))
    assert collect_sorted_rows(
        search_top_k(*input_dfs, 3, shard_size=50, pass_bytes=800)
    ) == list(brute_force_top_k(vectors, vectors[::4], 3))
    assert batch_sizes == [10, 10, 5]


def test_task_returns_at_most_k_hits_and_prunes_lower_scoring_trees(monkeypatch):
    visited, original_merge = [], kd_tree._merge
    monkeypatch.setattr(
        kd_tree,
        "_merge",
        lambda *args: (visited.extend(args[-1]), original_merge(*args)),
    )
    trees = [
        KdTree.build(ids, ids[:, None], 4) for ids in np.split(np.arange(300)[::-1], 10)
    ]
    _, ids, _ = kd_tree.search(
        trees,
        np.array([-1]),
        np.array([[1]]),
        5,
        np.array([NO_SCORE]),
        np.array([NO_ID]),
        1,
    )
    assert ids.tolist() == [299, 298, 297, 296, 295] and min(visited) >= 270


def test_bounding_boxes_prune_most_leaves(monkeypatch):
    leaf_visits, original_merge = [], kd_tree._merge
    monkeypatch.setattr(
        kd_tree, "_merge", lambda *args: leaf_visits.append(original_merge(*args))
    )
    points = np.random.default_rng(0).integers(-1000, 1000, (4096, 3))
    _, _, scores = search_single_query(
        KdTree.build(np.arange(4096), points, 8), [3, -2, 1], 5
    )
    assert scores.tolist() == sorted(points @ [3, -2, 1], reverse=True)[:5]
    assert len(leaf_visits) < 20


def test_int64_score_overflow_raises():
    with pytest.raises(OverflowError):
        search_single_query(
            KdTree.build(np.arange(2), np.full((2, 2), 2**40), 2), [2**40, 1], 1
        )


def test_handles_nulls_ragged_vectors_and_duplicate_ids(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [5]),
        (2, [1, 1, 9]),
        (3, []),
        (4, None),
        (None, [9, 9]),
        (5, [None, 4]),
    ]
    vectors = with_colliding_columns(create_df(spark, [*rows, (1, [-5])], SCHEMA))
    result_df = search_top_k(vectors, vectors.filter("vec_id IN (0, 4)"))
    assert collect_sorted_rows(result_df) == [
        (0, 1, 5, 8),
        (0, 2, 1, 5),
        (0, 3, 2, 3),
        (0, 4, 3, 0),
    ]
    assert (
        search_top_k(vectors.limit(0), vectors).collect()
        == search_top_k(vectors, vectors.limit(0)).collect()
        == []
    )


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_df(spark, enumerate(embeddings), "n int, embedding array<float>")
    quantized = collect_sorted_rows(df.select("n", quantize(col("embedding"))))
    assert [vector for _, vector in quantized] == [[512, -1], [], *[None] * 4]


def test_nearest_vectors_match_sql_on_sample_data(spark, sample):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample), sql.HIGHEST_INNER_PRODUCTS, sample
    )
