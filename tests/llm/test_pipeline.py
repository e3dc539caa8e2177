"""End-to-end corpus pipeline tests. The documents, benchmark item and email address are synthetic."""

import corpus_pipeline
from tallybridge.llm.piece_vocabulary import Vocabulary
from tallybridge.llm.pieces import decode_pieces
from tallybridge.llm.tables import SCHEMAS
from tallybridge.storage.folders import stage
from tests.llm.support import (
    replace_words,
    generate_text,
    create_df,
    with_colliding_columns,
)
from tests.support.compare import collect_sorted_rows

ITEM = generate_text(20, 1)
ORIGINAL = generate_text(200, 2)
LONG = generate_text(100_000, 3)


def write_corpus(spark, corpus_dir, documents):
    create_df(spark, documents, SCHEMAS["documents"]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(spark, [(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )


def test_each_stage_consumes_previous_stage_output(spark, out):
    pii_text = f"{generate_text(30, 4)} ada@mail.example {generate_text(30, 5)}"
    texts = [
        ORIGINAL,
        ORIGINAL,
        replace_words(ORIGINAL, {50}),
        f"{generate_text(99, 6)} {ITEM}",
        pii_text,
        LONG,
        None,
        "",
        "1 + 2",
    ]
    write_corpus(
        spark,
        out,
        [(n, text, "en") for n, text in enumerate(texts)]
        + [(9, generate_text(40, 7, "水火木金土"))],
    )
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, out), Vocabulary.load()
    ).filter("sample_no = 1")
    masked_text = pii_text.replace("ada@mail.example", "<EMAIL>")
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (0, ORIGINAL),
        (4, masked_text),
        (5, LONG),
    ]


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, out):
    rows = [
        (None, ORIGINAL, "en"),
        (1, None),
        (2, ""),
        *[(3, f"{ITEM} 10.0.0.1", "en", "web", 1)] * 2,
    ]
    write_corpus(spark, out, rows)
    docs_df = with_colliding_columns(create_df(spark, rows, SCHEMAS["documents"]))
    results = {
        name: stage(transform(spark, docs_df, out))
        for name, transform in corpus_pipeline.STAGES
    }
    assert {
        name: collect_sorted_rows(result_df, "doc_id")
        for name, result_df in results.items()
    } == {
        "language_id": [None, 3, 3],
        "near_dedup": [None, 1, 3],
        "benchmark_decontamination": [None, 1, 2],
        "personal_data": [None, 1, 2, 3, 3],
        "sentencepiece": [None, None, 1, 2, 3, 3, 3, 3],
    }
    assert collect_sorted_rows(results["personal_data"], "n_chars") == [
        None,
        0,
        *[len(f"{ITEM} <IP>")] * 2,
        len(ORIGINAL),
    ]
    assert all(
        results[name].dtypes == docs_df.dtypes
        for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_handles_empty_corpus(spark, out):
    write_corpus(spark, out, [])
    assert corpus_pipeline.run(spark, out).collect() == []
