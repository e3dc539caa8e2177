"""Tests for DartMinHash and near-duplicate clustering, checked against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallybridge.errors import ConfigurationError
from tallybridge.llm import arrays, darts, frames, queries
from tallybridge.llm.components import connected_components
from tallybridge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    replace_words,
    generate_text,
    create_df,
    with_colliding_columns,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import LazyTables, get_sample_dir


def compute_expected_clusters(texts):
    tokenized_texts = [(text or "").lower().split() for text in texts]
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized_texts
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = (
            0
            if shingle_counts[a].keys().isdisjoint(shingle_counts[b])
            else (shingle_counts[a] & shingle_counts[b]).total()
        )
        if (
            intersection_size
            / (
                shingle_counts[a].total()
                + shingle_counts[b].total()
                - intersection_size
            )
            >= 0.8
        ):
            merged_ids = cluster_ids[a], cluster_ids[b]
            cluster_ids = [
                min(merged_ids) if cluster_id in merged_ids else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


@pytest.mark.parametrize(
    ("n_elements", "scale"), [(1, 1), (7, 0.05), (300, 1), (300, 500)]
)
def test_signatures_estimate_weighted_jaccard_similarity(n_elements, scale):
    weights = np.random.default_rng(n_elements).uniform(0.2, 3, (2, n_elements)) * scale
    elements = np.tile(arrays.mix64(np.arange(1, n_elements + 1, dtype=np.uint64)), 2)
    first_signature, second_signature = darts.compute_signatures(
        darts.WeightedSets(elements, weights.ravel(), np.arange(3) * n_elements), 4000
    )
    assert np.mean(first_signature == second_signature) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    [unbatched_signature] = darts.compute_signatures(
        darts.WeightedSets(
            elements[:n_elements], weights[0], np.arange(2) * n_elements
        ),
        4000,
    )
    assert np.array_equal(unbatched_signature, first_signature)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 300), 500)
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, edges, "a long, b long"))
        )
        == expected
    )


def test_clusters_near_threshold_pairs_in_skewed_buckets(docs, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(1)
    base_text = generate_text(150, 0)
    boilerplate = generate_text(60, 1)
    variants = [
        replace_words(base_text, rng.sample(range(150), rng.randint(1, 5)))
        for _ in range(150)
    ]
    transitive_chain = [
        replace_words(generate_text(100, 2), [0, *range(10, 10 * n, 10)])
        for n in range(1, 10)
    ]
    texts = [
        *variants,
        *transitive_chain,
        *(f"{boilerplate} {generate_text(12, n)}" for n in range(3, 60)),
        *[variants[5].upper()] * 100,
    ]
    rng.shuffle(texts)
    expected = compute_expected_clusters(texts)
    assert 60 < len({cluster_id for _, cluster_id in expected}) < 200
    assert (
        collect_sorted_rows(
            near_duplicate_classes(docs(*texts), SimilarityConfig(block_weight=8_000))
        )
        == expected
    )


def test_handles_null_short_long_and_duplicate_rows(docs):
    long_text = generate_text(100_000, 1)
    rows = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (4, "A  b"),
        (5, "a"),
        (6, long_text),
        (7, replace_words(long_text, {9})),
        (None, "a b"),
    ]
    rows += [
        (8, "same row"),
        (8, "same row"),
        (9, "z"),
        (9, "y"),
        (10, "z"),
        (None, "a b"),
    ]
    deduplicated_df = drop_near_duplicates(with_colliding_columns(docs(*rows)))
    expected = [
        (None, "a b"),
        (None, "a b"),
        (1, None),
        (3, "a b"),
        (5, "a"),
        (6, long_text),
        (8, "same row"),
        (9, "y"),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected
    assert_colliding_columns_preserved(deduplicated_df)


def test_returns_one_cluster_assignment_per_row(docs):
    clusters_df = near_duplicate_classes(
        with_colliding_columns(docs((2, "a"), (2, "a"), (1, "a"), (None, "a")))
    )
    assert collect_sorted_rows(clusters_df) == [(None, None), (1, 1), (2, 1), (2, 1)]


def test_handles_empty_input_and_rejects_invalid_threshold(docs):
    assert near_duplicate_classes(docs()).collect() == []
    with pytest.raises(ConfigurationError):
        SimilarityConfig(threshold=0)


def test_sample_corpus_matches_reference(spark):
    sample_dir = get_sample_dir("sf0.001")
    assert collect_sorted_rows(
        queries.near_dedup(spark, sample_dir)
    ) == compute_expected_clusters(
        [row["text"] for row in LazyTables(sample_dir)["documents"]]
    )
