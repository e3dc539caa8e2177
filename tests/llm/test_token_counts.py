"""Tests for vectorized BPE merging and token counts, checked against the reference tokenizer libraries."""

import base64
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from tallybridge.errors import ConfigurationError
from tallybridge.llm import pair_merging, queries
from tallybridge.llm.bpe_files import BYTE_MODEL, PIECE_MODEL, load_tokenizer
from tallybridge.llm.pair_merging import MERGED_AWAY, MergeRules
from tallybridge.llm.token_counts import count_tokens
from tests.llm.library_tokenizers import (
    EDGE_CASE_TEXTS,
    RANK_FILES,
    byte_library,
    encode_with_library,
    load_cached_tokenizer,
    generate_unspaced_text,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import explain_plan
from tests.support.tables import LazyTables

parametrize_tokenizers = pytest.mark.parametrize("file", [PIECE_MODEL, BYTE_MODEL])

FRAGMENTS = st.sampled_from(
    [*" '\n\t\xa0▁.!1é水", "  ", "s", "re", "ll", "the", "ing"]
) | st.characters(codec="utf-8")


def assert_encoding_matches_library(file, texts):
    ids, offsets = load_cached_tokenizer(file).encode(pa.array(texts, pa.string()))
    expected = [encode_with_library(file, text) for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected
    assert load_cached_tokenizer(file).count(
        pa.array(texts, pa.string())
    ).tolist() == list(map(len, expected))


def apply_naive_bpe_merges(text, ranks):
    symbols = list(text)
    while candidates := [
        (ranks[a + b], position)
        for position, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        position = min(candidates)[1]
        symbols[position : position + 2] = [symbols[position] + symbols[position + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_merges_lowest_rank_then_leftmost_pair_across_windows(seed, monkeypatch):
    monkeypatch.setattr(pair_merging, "WINDOW_SYMBOLS", 8)
    rng = random.Random(seed)
    merged_pieces = [
        "".join(letters)
        for n in range(2, 6)
        for letters in product("ab", repeat=n)
        if rng.random() < 0.7
    ]
    pieces = ["a", "b", *merged_pieces]
    ranks = {piece: rng.randrange(6) for piece in merged_pieces}
    merge_pairs = (
        (left, right)
        for left, right in product(pieces, repeat=2)
        if left + right in ranks
    )
    rules = MergeRules.of(
        (pieces.index(a), pieces.index(b), ranks[a + b], pieces.index(a + b))
        for a, b in merge_pairs
    )
    texts = [
        generate_unspaced_text(rng.randint(1, 70), letters, n)
        for n in range(8)
        for letters in ("ab", "aaaaaaab")
    ]
    tokens = rules.merge(
        np.array(list(map(pieces.index, "".join(texts)))),
        np.array(list(map(len, texts))),
    )
    expected = [
        piece for text in texts for piece in apply_naive_bpe_merges(text, ranks)
    ]
    assert [pieces[token] for token in tokens if token != MERGED_AWAY] == expected


@parametrize_tokenizers
def test_encoding_matches_library_on_edge_cases(file):
    assert_encoding_matches_library(file, EDGE_CASE_TEXTS)
    assert_encoding_matches_library(file, ["", ""])


@parametrize_tokenizers
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=6))
def test_encoding_matches_library_on_arbitrary_texts(file, texts):
    assert_encoding_matches_library(file, texts)


@parametrize_tokenizers
def test_encoding_matches_library_on_very_long_words(file):
    long_runs = [
        "b" + "a" * 200_001,
        "x" + " " * 100_003 + "y",
        "the" * 30_000,
        generate_unspaced_text(100_000, "ACGT"),
    ]
    assert_encoding_matches_library(
        file, [*long_runs, generate_unspaced_text(100_000, "aeinrst")]
    )


@pytest.mark.parametrize("file", RANK_FILES)
def test_rank_files_match_library_on_edge_cases_and_sample_corpus(file, sample):
    texts = [row["text"] or "" for row in LazyTables(sample)["documents"]]
    assert_encoding_matches_library(
        file,
        [
            *EDGE_CASE_TEXTS,
            "b" + "a" * 5001,
            generate_unspaced_text(5000, "aeinrstéя水"),
            *texts,
        ],
    )


def test_rejects_rank_file_with_unreachable_token(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    file = tmp_path / "gap.tiktoken"
    file.write_bytes(
        b"\n".join(
            b"%b %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    with pytest.raises(ConfigurationError, match="merging their bytes"):
        load_tokenizer(str(file))


def test_counts_match_library_with_and_without_special_token_parsing(docs, tmp_path):
    # Synthetic special tokens, one for each matching mode.
    special_tokens = [
        AddedToken("<l>", lstrip=True),
        AddedToken("<r>", rstrip=True),
        AddedToken("zq", single_word=True),
        "<l>!",
    ]
    reference_tokenizer = Tokenizer.from_str(byte_library().to_str())
    file = str(tmp_path / "added.json")
    reference_tokenizer.add_special_tokens(special_tokens)
    reference_tokenizer.save(file)
    rng = random.Random(0)
    fragments = [
        "<l>",
        "<r>",
        "zq",
        "!",
        "<|endoftext|>",
        "<|end",
        " ",
        "  ",
        "\n",
        "\x1c",
        "it",
        "'s",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 9)) for n in range(500)),
        " " * 100_000 + "a<l>",
        None,
    ]
    tokenizer = load_tokenizer(file)
    for reference_tokenizer.encode_special_tokens in (False, True):
        counts_df = count_tokens(
            docs(*texts),
            tokenizer,
            special_as_text=reference_tokenizer.encode_special_tokens,
        )
        expected = [
            len(reference_tokenizer.encode(text or "", add_special_tokens=False))
            for text in texts
        ]
        assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
            enumerate(expected)
        )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "README.md", "absent.model"])
def test_rejects_unsupported_or_missing_tokenizer_files(file):
    with pytest.raises(ConfigurationError):
        load_tokenizer(file)


def test_handles_null_long_and_duplicate_rows(docs):
    rows = [
        (1, None),
        (2, ""),
        (None, "Grüße"),
        (3, "one two"),
        (3, "one two"),
        (3, "one two three"),
    ]
    rows.append((4, generate_text(300_000, 1)))
    counts_df = count_tokens(
        with_colliding_columns(docs(*rows)).selectExpr("*", "'mine' AS n_tokens"),
        load_cached_tokenizer(PIECE_MODEL),
        limit=2,
    )
    expected_sizes = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_library(PIECE_MODEL, text or "")),
        )
        for doc_id, text in rows
    ]
    actual = collect_sorted_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
    assert_same_rows(actual, [(*size, size[2] > 2) for size in expected_sizes])
    assert (3, 7, 2, False) in actual
    assert_colliding_columns_preserved(counts_df)


def test_handles_empty_input(docs):
    assert count_tokens(docs(), load_cached_tokenizer(PIECE_MODEL)).collect() == []


def test_counts_sample_corpus_in_one_pass_without_shuffle(spark, sample):
    texts_by_id = {
        row["doc_id"]: row["text"] or "" for row in LazyTables(sample)["documents"]
    }
    expected_sizes = [
        (doc_id, len(text.encode()), len(encode_with_library(PIECE_MODEL, text)))
        for doc_id, text in texts_by_id.items()
    ]
    counts_df = queries.token_counts(spark, sample)
    assert_same_rows(
        counts_df.collect(), [(*size, size[2] > 4096) for size in expected_sizes]
    )
    plan = explain_plan(counts_df, "simple")
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
