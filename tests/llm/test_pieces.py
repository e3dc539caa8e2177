"""Tests for SentencePiece sampling, checked against the exact distribution and the library's decoder."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tallybridge.errors import ConfigurationError
from tallybridge.llm import queries
from tallybridge.llm.gumbel_search import sample_paths
from tallybridge.llm.piece_lattice import Lattice
from tallybridge.llm.piece_vocabulary import DEFAULT_MODEL, Vocabulary
from tallybridge.llm.pieces import decode_pieces, sample_encodings
from tests.llm.support import (
    assert_colliding_columns_preserved,
    generate_text,
    create_df,
    with_colliding_columns,
)
from tests.support.compare import collect_sorted_rows

ALPHA = 0.2
EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces ",
    "a\n\tb\r\n",
    "<s> </s> <0x41>",
    "水と📈 \U000e0041",
    "▁ mark",
    "\0",
    "é" * 40,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def compute_segmentation_probabilities(text, library, vocabulary):
    """Enumerate all segmentations of the text and return the probability of each."""

    def enumerate_segmentations(remaining):
        prefix_splits = [
            (library.piece_to_id(remaining[:n]), remaining[n:])
            for n in range(1, len(remaining) + 1)
        ]
        return (
            [
                (piece_id, *suffix_ids)
                for piece_id, suffix in prefix_splits
                if piece_id
                for suffix_ids in enumerate_segmentations(suffix)
            ]
            if remaining
            else [()]
        )

    normalized_text = f" {text}".replace(" ", "▁")
    weights = {
        ids: math.exp(ALPHA * vocabulary.log_probs[list(ids)].sum())
        for ids in enumerate_segmentations(normalized_text)
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw_samples(text, n_seeds, k, vocabulary):
    """Return a list of (ids, log probability, log inclusion probability) samples for each seed."""
    seeds = np.random.default_rng(1).integers(0, 2**64, n_seeds, np.uint64)
    samples_by_seed = [[] for _ in seeds]
    for samples, log_inclusions in sample_paths(
        Lattice(pa.array([text] * n_seeds), vocabulary, ALPHA), seeds, k
    ):
        paths = np.split(samples.pieces, samples.bounds[1:-1])
        for seed_index, path, *scores in zip(
            samples.texts, paths, samples.log_probs, log_inclusions
        ):
            samples_by_seed[seed_index].append((tuple(path.tolist()), *scores))
    return samples_by_seed


def test_oversized_sample_request_returns_each_segmentation_once(library, vocabulary):
    expected = compute_segmentation_probabilities("the café.", library, vocabulary)
    for samples in draw_samples("the café.", 3, len(expected) + 2, vocabulary):
        assert len(samples) == len(expected)
        assert {
            ids: math.exp(log_prob) for ids, log_prob, _ in samples
        } == pytest.approx(expected)
        assert {log_inclusion for *_, log_inclusion in samples} == {0}


def test_samples_without_replacement_with_unbiased_weights(library, vocabulary):
    first_draw_probs = compute_segmentation_probabilities("an it", library, vocabulary)
    n_seeds = 30_000
    second_draw_probs = {
        ids: sum(
            q * p / (1 - q)
            for other_ids, q in first_draw_probs.items()
            if other_ids != ids
        )
        for ids, p in first_draw_probs.items()
    }
    samples_by_seed = draw_samples("an it", n_seeds, 4, vocabulary)
    for draw_index, expected in enumerate((first_draw_probs, second_draw_probs)):
        counts = Counter(samples[draw_index][0] for samples in samples_by_seed)
        assert {ids: counts[ids] / n_seeds for ids in expected} == pytest.approx(
            expected, abs=0.01
        )
    estimate = (
        sum(
            len(ids) * math.exp(log_prob - log_inclusion)
            for samples in samples_by_seed
            for ids, log_prob, log_inclusion in samples
        )
        / n_seeds
    )
    assert estimate == pytest.approx(
        sum(len(ids) * p for ids, p in first_draw_probs.items()), rel=0.02
    )


def test_every_sample_decodes_to_original_text(docs, library, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_text(60_000, 1), "a" * 5_000, "水" * 50_000]
    encoded_df = sample_encodings(
        with_colliding_columns(docs(*texts)), vocabulary, n_samples=3
    )
    rows = decode_pieces(encoded_df, vocabulary).collect()
    assert {row.doc_id for row in rows} == set(range(len(texts)))
    assert len({(row.doc_id, *row.ids) for row in rows}) == len(rows)
    for row in rows:
        assert (
            row.round_trip and row.text == library.decode(row.ids) == texts[row.doc_id]
        )
        assert -math.inf < row.log_prob <= 0 and -math.inf < row.log_inclusion <= 0


def test_sampling_is_deterministic_per_key_and_seed(docs, vocabulary):
    rows = [(doc_id, generate_text(40, 2)) for doc_id in (1, 2, None)]
    baseline_rows = collect_sorted_rows(
        sample_encodings(docs(*rows).coalesce(1), vocabulary)
    )
    mixed_batch_df = sample_encodings(
        docs((9, generate_text(99, 3)), *reversed(rows), *rows), vocabulary
    )
    assert collect_sorted_rows(mixed_batch_df.filter("doc_id IS DISTINCT FROM 9")) == [
        row for row in baseline_rows for _ in range(2)
    ]
    assert (
        len(
            {
                tuple(row[2])
                for row in baseline_rows
                + collect_sorted_rows(sample_encodings(docs(*rows), vocabulary, seed=1))
            }
        )
        == 12
    )


def test_handles_null_and_empty_input_and_rejects_zero_samples(docs, vocabulary):
    assert collect_sorted_rows(sample_encodings(docs(None, ""), vocabulary)) == [
        (n, 1, [], 0.0, 0.0, True) for n in (0, 1)
    ]
    assert sample_encodings(docs(), vocabulary).count() == 0
    with pytest.raises(ConfigurationError):
        sample_encodings(docs(), vocabulary, n_samples=0)


def test_decode_handles_null_special_and_invalid_ids(spark, library, vocabulary):
    id_lists = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [None],
        [-1],
        [10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = decode_pieces(
        with_colliding_columns(
            create_df(spark, enumerate(id_lists), "n int, ids array<int>")
        ),
        vocabulary,
    )
    assert [text for _, text in collect_sorted_rows(decoded_df, "n", "text")] == [
        None,
        "",
        "hi",
        None,
        None,
        None,
        "�",
    ]
    assert_colliding_columns_preserved(decoded_df)


def test_sample_corpus_round_trips(spark, sample):
    counts_df = (
        queries.sampled_segmentations(spark, sample)
        .groupBy("sample_no", "round_trip")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(1, True, 1000), (2, True, 1000)]
