"""Tests for fill-in-the-middle examples against a reference implementation that slices whole texts."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tallybridge.errors import ConfigurationError
from tallybridge.llm import queries, sql
from tallybridge.llm.infilling import (
    InfillingConfig,
    TextSink,
    apply_infilling,
    invert_infilling,
    round_trip,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    generate_text,
    sha256,
    create_df,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

OUTPUT_COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

MULTILINE_TEXT = "first 📈\r\n\n  zweite Zeile ü x\n<\nP>\n<M\nlast <"
EDGE_CASE_ROWS = [
    *enumerate([MULTILINE_TEXT] * 30),
    *[(-5, MULTILINE_TEXT + "\n")] * 2,
    (-5, "the same id\nwith other lines"),
    (None, MULTILINE_TEXT),
    *enumerate([None, "", "\n", "<S>", "a\n<P>b\n<M>", "no line break"], 40),
]


def compute_expected_infilling(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}")
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(lines), "plain", None, None, text
    start, end = sorted(value % (len(lines) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (lines[:start], lines[start:end], lines[end:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if hash_values[3] % 100 < 50
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return doc_id, len(lines), form, len(prefix), len(middle), f"{context}<M>{middle}"


@pytest.mark.parametrize("piece_chars", [1, 7, 1 << 16])
def test_edge_case_rows_round_trip_at_any_chunk_size(docs, piece_chars):
    config = InfillingConfig(piece_chars=piece_chars)
    df = with_colliding_columns(docs(*EDGE_CASE_ROWS)).selectExpr(
        "*", "'mine' AS form", "'mine' AS OUTPUT"
    )
    result_df = round_trip(df, config, TextSink)
    expected = [
        (*compute_expected_infilling(doc_id, text), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"} and 0 in {
        row[4] for row in expected
    }
    assert_same_rows(
        collect_sorted_rows(result_df, *OUTPUT_COLUMNS, "restored"), expected
    )
    assert_colliding_columns_preserved(result_df)


def test_very_long_texts_and_lines_round_trip(docs):
    rows = [
        (1, generate_text(300_000, 1).replace(" a", "\n")),
        (2, "é" * 1_000_000),
        (3, "\n" * 200_000),
    ]
    examples_df = apply_infilling(docs(*rows)).cache()
    assert collect_sorted_rows(examples_df, *OUTPUT_COLUMNS) == [
        compute_expected_infilling(*row) for row in rows
    ]
    assert (
        collect_sorted_rows(
            invert_infilling(examples_df.select("doc_id", "form", "output")),
            "doc_id",
            "text",
        )
        == rows
    )
    examples_df.unpersist()


@pytest.mark.parametrize(("unit", "n_units"), [("word", 3), ("character", 13)])
def test_supports_custom_units_sentinels_and_rates(docs, unit, n_units):
    config = InfillingConfig(
        unit=unit, percent=50, spm_percent=0, marks=("[pre]", "[mid]", "[suf]")
    )
    rows = round_trip(docs(*["one <P> three"] * 40), config, TextSink).collect()
    assert {(row.n, row.form, row.output[:5], row.restored) for row in rows} == {
        (n_units, "plain", "one <", "one <P> three"),
        (n_units, "psm", "[pre]", "one <P> three"),
    }


def test_invert_infilling_handles_edge_cases(spark):
    rows = [
        ("spm", "<S>c<P>a<M>b"),
        ("plain", "<S>c<P>a"),
        (None, "<M>x"),
        ("psm", None),
    ]
    restored_df = invert_infilling(create_df(spark, rows, "form string, output string"))
    assert collect_sorted_rows(restored_df, "text") == ["", "<M>x", "<S>c<P>a", "abc"]


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    duplicates_df = spark.range(800, numPartitions=16).selectExpr(
        "1L AS doc_id", "'a\nb' AS text"
    )
    partition_sizes = collect_sorted_rows(
        apply_infilling(duplicates_df).groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 800 and max(partition_sizes) <= 250


@pytest.mark.parametrize(
    "options", [{"unit": "page"}, {"percent": 101}, {"marks": ("##", "<M>", "<S>")}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ConfigurationError):
        InfillingConfig(**options)


def test_handles_empty_table(docs):
    assert (
        round_trip(docs()).collect()
        == invert_infilling(apply_infilling(docs())).collect()
        == []
    )


def test_sample_corpus_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.fill_in_middle(spark, sample), sql.INFILLING_DIGESTS, sample
    )
