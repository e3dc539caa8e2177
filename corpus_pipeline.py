"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
their input columns. Null and empty texts are dropped in the first stage, but later stages also accept them, as
documented by each operator. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallybridge.llm import (
    contamination,
    language,
    near_duplicates,
    personal_data,
    pieces,
)
from tallybridge.llm.piece_vocabulary import Vocabulary
from tallybridge.llm.tables import read_corpus
from tallybridge.storage.folders import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the existing labels, relabel each document, and drop those in no known language."""
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates. Rows with a null id are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is contaminated by an item in the `benchmark` table. Texts with no words are kept."""
    return contamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars` if present. Null text stays null."""
    masked_df = personal_data.mask_personal_data(
        docs, personal_data.default_span_model()
    )
    return (
        masked_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings for each row. Null or empty text yields one encoding with no ids."""
    return pieces.sample_encodings(docs, Vocabulary.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared staging directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
