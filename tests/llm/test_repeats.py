"""Tests for substring deduplication, checked against a brute-force count of every window."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallybridge.llm import arrays, queries, recompression, sql
from tallybridge.llm.repeats import remove_repeats
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_executed_plan


def compute_expected_deduplication(texts, window):
    tokenized_texts = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    window_counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    for words in tokenized_texts:
        duplicate_starts = [
            i
            for i in range(len(words))
            if window_counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = {
            position for i in duplicate_starts for position in range(i, i + window)
        }
        yield len(words), len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_reference(df, texts, window):
    rows = collect_sorted_rows(
        remove_repeats(df, window), "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert [
        (*counts, re.findall(r"[^ \t-\r]+", kept_text))
        for _, *counts, kept_text in rows
    ] == list(compute_expected_deduplication(texts, window))


@pytest.mark.parametrize("n_distinct_words", [1, 2, 3, 1000])
def test_window_anchor_is_independent_of_context(n_distinct_words):
    word_hashes = arrays.mix64(
        np.random.default_rng(0).integers(1, n_distinct_words + 1, 600, np.uint64)
    )
    starts = np.arange(len(word_hashes) - 34)
    anchors, run_starts = recompression.find_anchors(word_hashes, starts, 35)
    isolated_anchors = [
        recompression.find_anchors(word_hashes[start : start + 35], starts[:1], 35)[0][
            0
        ]
        for start in starts
    ]
    assert (
        np.repeat(anchors, np.diff(run_starts, append=len(starts))).tolist()
        == isolated_anchors
    )
    assert n_distinct_words < 1000 or len(anchors) < len(starts) / 6


@pytest.mark.parametrize("window", [1, 12, 35])
def test_spliced_and_periodic_texts_match_reference(docs, window):
    rng = random.Random(window)
    sources = [
        generate_text(300, 1).split(),
        ["a"] * 99,
        ["a", "b"] * 50,
        rng.choices("xy", k=300),
        ["é " * 40] * 50,
    ]

    def sample_fragment():
        source = rng.choice([*sources, generate_text(40, rng.random()).split()])
        return source[
            (start := rng.randrange(len(source))) : start + rng.randint(1, 60)
        ]

    texts = [
        rng.choice(" \n\t").join(
            sample_fragment() + sample_fragment() + sample_fragment()
        )
        for _ in range(60)
    ]
    assert_matches_reference(docs(*texts), texts, window)


def test_handles_long_text_and_widely_duplicated_passage(docs):
    long_text = generate_text(150_000, 1)
    shared_passage = generate_text(35, 2)
    truncated_passage = shared_passage.rsplit(" ", 1)[0]
    texts = [
        f"{long_text} {long_text[500_000:501_000]}",
        f"{truncated_passage} end",
        *(f"{generate_text(9, n)} {shared_passage}" for n in range(3, 300)),
    ]
    assert_matches_reference(docs(*texts), texts, 35)


def test_hash_collisions_do_not_cause_false_duplicates(docs):
    # These two words were constructed so that their 64-bit hashes collide.
    colliding_words = ["jntxbqdvmmmmmmmm", "hnufvgodkxVqubEj"]
    assert len(set(arrays.Words(pa.array(colliding_words)).hashes())) == 1
    texts = [
        f"{generate_text(17, 1)} {word} {generate_text(17, 2)}"
        for word in colliding_words
    ]
    assert collect_sorted_rows(remove_repeats(docs(*texts)), "n_removed") == [0, 0]


def test_preserves_whitespace_in_remaining_text(docs):
    deduplicated_df = remove_repeats(docs(" one\n\ntwo a  b\tc three\n", "a b c"), 3)
    assert collect_sorted_rows(deduplicated_df, "kept_text") == [
        "",
        " one\n\ntwo three\n",
    ]


def test_handles_null_empty_and_duplicate_rows(docs):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b c"),
        (3, "a b c"),
        (3, "d e f"),
        (None, "g h i"),
        (None, "j k j k"),
    ]
    deduplicated_df = remove_repeats(
        with_colliding_columns(docs(*rows)).selectExpr("*", "'mine' AS n_words"), 2
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == [
        (None, 3, 0, "g h i"),
        (None, 4, 4, ""),
        (1, 0, 0, ""),
        (2, 0, 0, ""),
        (3, 3, 0, "d e f"),
        *[(3, 3, 3, "")] * 2,
    ]
    assert_colliding_columns_preserved(deduplicated_df)
    assert remove_repeats(docs()).collect() == []


def test_sample_corpus_matches_sql_with_two_file_scans(spark, sample):
    result_df = queries.substring_dedup(spark, sample)
    assert_matches_sql(result_df, sql.KEPT_WORDS, sample)
    assert (
        get_executed_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 2
    )
