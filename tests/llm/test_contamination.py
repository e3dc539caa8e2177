"""Tests for benchmark decontamination against brute-force shingle overlap. The benchmark items are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from tallybridge.llm import frames, queries, sql
from tallybridge.llm.contamination import (
    ContainmentConfig,
    drop_contaminated,
    flag_contaminated,
)
from tallybridge.llm.tables import SCHEMAS
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    replace_words,
    generate_text,
    create_df,
    with_colliding_columns,
)
from tests.support.compare import collect_sorted_rows

BENCHMARK_ITEM = "Which river runs through the old town of Velmora?"


@pytest.fixture
def items(spark):
    return lambda *rows: create_df(spark, rows, SCHEMAS["benchmark"])


def collect_leaks(flagged_df):
    return [
        list(map(tuple, leaks))
        for _, _, leaks in collect_sorted_rows(flagged_df, "doc_id", "text", "leaks")
    ]


def shingles(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def test_containment_of_exact_edited_truncated_and_split_items_of_varying_size(
    docs, items, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(0)
    benchmark = [
        (size, generate_text(size, -size))
        for size in (5, 6, 8, 11, 12, 19, 20, 35, 36, 60, 150, 700)
    ]
    texts = []
    for size, item in benchmark * 3:
        words = item.split()
        position = rng.randrange(size)
        split_item = " ".join(
            [*words[:position], generate_text(50, position), *words[position:]]
        )
        for variant in (
            item,
            replace_words(item, {position}),
            " ".join(words[: size - position // 3]),
            split_item,
        ):
            texts.append(
                f"{generate_text(rng.randrange(300), rng.random())} {variant} {generate_text(position, rng.random())}"
            )
    shingles_by_item = {item_id: shingles(item) for item_id, item in benchmark}
    containment_scores = [
        [
            (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
            for item_id, item_shingles in shingles_by_item.items()
        ]
        for doc_shingles in map(shingles, texts)
    ]
    expected = [
        [pair for pair in pairs if pair[1] >= 0.8] for pairs in containment_scores
    ]
    assert 60 < sum(map(len, expected)) < len(texts)
    assert collect_leaks(flag_contaminated(docs(*texts), items(*benchmark))) == expected


def test_handles_null_short_long_and_duplicate_rows(docs, items):
    rows = [
        (1, None),
        (2, ""),
        (3, "far too short"),
        (4, f"{generate_text(200_000, 1)}\n{BENCHMARK_ITEM.upper()}"),
        (None, BENCHMARK_ITEM),
    ]
    df = with_colliding_columns(
        docs(
            *rows,
            (5, BENCHMARK_ITEM),
            (5, BENCHMARK_ITEM),
            (5, "the same id with clean words"),
        )
    )
    benchmark_df = with_colliding_columns(
        items(
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (8, None),
            (9, ""),
            (10, "far too short"),
        )
    )
    both_leaks = [(None, 1.0), (7, 1.0)]
    flagged_df = flag_contaminated(df.selectExpr("*", "'mine' AS leaks"), benchmark_df)
    assert collect_leaks(flagged_df) == [
        both_leaks,
        [],
        [],
        [(10, 1.0)],
        both_leaks,
        both_leaks,
        both_leaks,
        [],
    ]
    assert_colliding_columns_preserved(flagged_df)
    clean_df = drop_contaminated(df, benchmark_df)
    assert (
        collect_sorted_rows(clean_df, "doc_id") == [1, 2, 5]
        and clean_df.columns == df.columns
    )


def test_matches_short_items_and_scripts_without_spaces(spark, docs, items, tmp_path):
    benchmark = [
        "Velmora",
        "old town",
        "name the river",
        "who built this bridge?",
        "哪条河流经老城，谁建了桥",
        "?!",
        BENCHMARK_ITEM,
    ]
    item_ids_by_text = {
        "VELMORA!": [0],
        "Velmoran town, old towns; name the long river": [],
        "Name the\nriver, name the river. Who built this bridge": [2, 3],
        "who built this": [],
        "请问哪条河流经老城，谁建了桥呢": [4],
        "请问哪条河流经新城": [],
        "?!": [],
        f"{generate_text(50, 1)} {BENCHMARK_ITEM} {generate_text(50, 2)}": [0, 1, 6],
    }
    flagged_df = flag_contaminated(
        docs(*item_ids_by_text),
        items(*enumerate(benchmark)),
        ContainmentConfig(min_words=1),
    )
    assert collect_leaks(flagged_df) == [
        [(item_id, 1.0) for item_id in item_ids]
        for item_ids in item_ids_by_text.values()
    ]
    pq.write_table(
        create_df(spark, enumerate(item_ids_by_text), SCHEMAS["documents"]).toArrow(),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        items(*enumerate(benchmark)).toArrow(), tmp_path / "benchmark.parquet"
    )
    assert_matches_sql(
        queries.benchmark_decontamination(spark, str(tmp_path)),
        sql.CONTAINED_ITEMS,
        str(tmp_path),
    )


def test_reports_common_short_items_but_drops_only_distinctive_matches(docs, items):
    benchmark_df = items(
        *enumerate(["A", "yes", "none of the above", "who built this bridge?"])
    )
    clean_texts = [f"{generate_text(9, n)} a none of the above" for n in range(11)] + [
        "Yes, it is."
    ]
    df = docs(*clean_texts, *["Who built this bridge? A mason."] * 30)
    assert collect_sorted_rows(drop_contaminated(df, benchmark_df), "text") == sorted(
        clean_texts
    )
    match_rows = collect_sorted_rows(
        flag_contaminated(df, benchmark_df).filter("doc_id BETWEEN 10 AND 12"),
        "doc_id",
        "short_matches",
    )
    assert [matches for _, matches in match_rows] == [
        [(0, 12), (2, 11)],
        [(1, 1)],
        [(0, 12), (3, 1)],
    ]


def test_handles_empty_tables(docs, items):
    assert flag_contaminated(docs(), items((1, BENCHMARK_ITEM))).collect() == []
    assert collect_leaks(flag_contaminated(docs(BENCHMARK_ITEM), items())) == [[]]


def test_sample_corpus_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.benchmark_decontamination(spark, sample), sql.CONTAINED_ITEMS, sample
    )
