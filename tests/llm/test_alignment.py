"""Tests for cross-tokenizer alignment against a brute-force alignment of the reference tokenizers' output."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallybridge.llm import queries
from tallybridge.llm.alignment import (
    align_tokens,
    count_pairs,
    parse_groups,
    score_links,
)
from tallybridge.llm.bpe_files import BYTE_MODEL, PIECE_MODEL
from tallybridge.llm.shared_cuts import group_bounds
from tests.llm.library_tokenizers import (
    EDGE_CASE_TEXTS,
    RANK_FILES,
    byte_library,
    encode_with_library,
    load_cached_tokenizer,
    piece_library,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    generate_text,
    sha256,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import LazyTables

SUMMARY_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def run_alignment(df):
    return align_tokens(
        df, load_cached_tokenizer(BYTE_MODEL), load_cached_tokenizer(PIECE_MODEL)
    )


def piece_bytes(piece_id):
    piece = piece_library().id_to_piece(piece_id)
    return (
        bytes([int(piece[3:5], 16)])
        if piece_library().is_byte(piece_id)
        else piece.replace("▁", " ").encode()
    )


def compute_expected_groups(text):
    b_ids = encode_with_library(PIECE_MODEL, text or "")
    if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        return []
    a_ids = encode_with_library(BYTE_MODEL, f" {text}")
    token_lengths = (len(byte_library().id_to_token(token)) for token in a_ids), (
        len(piece_bytes(token)) for token in b_ids
    )
    a_index, b_index = (
        {end: n for n, end in enumerate(accumulate(lengths, initial=0))}
        for lengths in token_lengths
    )
    spans = pairwise(sorted(a_index.keys() & b_index.keys()))
    return [
        (a_ids[a_index[start] : a_index[stop]], b_ids[b_index[start] : b_index[stop]])
        for start, stop in spans
    ]


def links_by_hand(groups):
    links = Counter()
    for a_ids, b_ids in groups:
        links.update(
            {
                (a, b): m * n
                for a, m in Counter(a_ids).items()
                for b, n in Counter(b_ids).items()
            }
        )
    return links


def compute_expected_scores(rows):
    groups_per_doc = [compute_expected_groups(text) for _, text in rows]
    links_per_doc = list(map(links_by_hand, groups_per_doc))
    pair_counts = Counter(pair for links in links_per_doc for pair in links)
    max_counts = Counter()
    for (a, _), count in pair_counts.items():
        max_counts[a] = max(max_counts[a], count)
    for (doc_id, _), groups, links in zip(rows, groups_per_doc, links_per_doc):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        n_best = sum(
            n for pair, n in links.items() if pair_counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(n * pair_counts[pair] for pair, n in links.items())
        n_tokens = (sum(len(group[side]) for group in groups) for side in (0, 1))
        yield doc_id, *n_tokens, len(
            groups
        ), links.total(), n_best, count_sum, serialized and sha256(serialized)


@pytest.mark.parametrize("density", [0.02, 0.2, 0.9])
def test_group_bounds_finds_all_shared_boundaries(density):
    rng = random.Random(0)
    text_ends = [0, 0, 1, 40, 40, 3000]
    boundaries = [
        np.unique([*text_ends, *(n for n in range(3000) if rng.random() < density)])
        for _ in "ab"
    ]
    bounds = group_bounds(
        *boundaries, *(np.searchsorted(offsets, text_ends) for offsets in boundaries)
    )
    assert [
        offsets[indices].tolist() for offsets, indices in zip(boundaries, bounds)
    ] == [np.intersect1d(*boundaries).tolist()] * 2


def test_interval_without_shared_boundary_forms_one_group():
    even = np.arange(0, 100_001, 2)
    odd = np.array([0, *range(1, 100_000, 2), 100_000])
    outer_bounds = np.array([0, len(even) - 1]), np.array([0, len(odd) - 1])
    assert np.array_equal(group_bounds(even, odd, *outer_bounds), outer_bounds)


def test_groups_and_links_match_reference_for_edge_cases(docs):
    rows = (
        run_alignment(docs(*EDGE_CASE_TEXTS))
        .withColumn("groups", parse_groups(col("groups")))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        groups = compute_expected_groups(row.text)
        assert list(map(tuple, row.groups)) == groups
        assert {
            divmod(pair, 2**32): n for pair, n in zip(row.pairs, row.pair_links)
        } == links_by_hand(groups)


def test_same_vocabulary_in_two_formats_aligns_one_to_one(docs):
    rows = align_tokens(
        docs(*EDGE_CASE_TEXTS),
        load_cached_tokenizer(BYTE_MODEL),
        load_cached_tokenizer(RANK_FILES[0]),
    ).collect()
    ids = {
        text: encode_with_library(BYTE_MODEL, text and f" {text}")
        for text in EDGE_CASE_TEXTS
    }
    assert {row.text: row.groups for row in rows} == {
        text: ";".join(f"{n}|{n}" for n in ids[text]) for text in ids
    }


@pytest.mark.parametrize("n_common", [0, 40, 10**6])
def test_scores_for_null_long_and_duplicate_rows_are_independent_of_broadcast_size(
    docs, n_common
):
    rows = [
        (1, None),
        (2, ""),
        (3, "a▁b"),
        (None, generate_text(50, 1)),
        *[(4, generate_text(60, 2))] * 2,
        (4, generate_text(30, 3)),
    ]
    rows += [
        (5, generate_text(30_000, 4)),
        (6, "x" + "a" * 100_000 + " " + "-" * 50_000),
    ]
    df = with_colliding_columns(docs(*rows)).selectExpr(
        "*", "'mine' AS row_no", "'mine' AS n_best", "'mine' AS groups"
    )
    scored_df = score_links(run_alignment(df), n_common=n_common)
    assert_same_rows(
        collect_sorted_rows(scored_df, *SUMMARY_COLUMNS),
        [row[:-1] for row in compute_expected_scores(rows)],
    )
    assert_colliding_columns_preserved(scored_df)
    assert set(collect_sorted_rows(scored_df, "row_no")) == {"mine"}


def test_all_pairs_tied_for_highest_count_are_marked_best(docs):
    [token_id] = encode_with_library(BYTE_MODEL, " 12")
    counts = collect_sorted_rows(
        count_pairs(run_alignment(docs("12", "12 12"))),
        "a_id",
        "b_id",
        "n_docs",
        "is_best",
    )
    assert counts == [
        (token_id, piece_id, 2, True)
        for piece_id in sorted(encode_with_library(PIECE_MODEL, "12"))
    ]


def test_handles_empty_input_and_documents_without_tokens(docs):
    assert score_links(run_alignment(docs())).collect() == []
    assert collect_sorted_rows(
        score_links(run_alignment(docs(None, ""))), *SUMMARY_COLUMNS
    ) == [(0, *[0] * 6), (1, *[0] * 6)]


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in LazyTables(sample)["documents"]]
    assert_same_rows(
        queries.tokenizer_alignment(spark, sample).collect(),
        compute_expected_scores(rows),
    )
