"""Queries that run the operators with their default parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from tallybridge.functions.expressions import bind, collect_in_order
from tallybridge.functions.json_text import make_struct
from tallybridge.llm import (
    alignment,
    chat,
    contamination,
    infilling,
    language,
    licenses,
    near_duplicates,
    personal_data,
    pieces,
    repeats,
    vector_search,
)
from tallybridge.llm.bpe_files import BYTE_MODEL, PIECE_MODEL, load_tokenizer
from tallybridge.llm.piece_vocabulary import Vocabulary
from tallybridge.llm.span_patterns import PATTERN_KINDS
from tallybridge.llm.tables import read_corpus
from tallybridge.llm.token_counts import MAX_CONTEXT_TOKENS, count_tokens


def sampled_segmentations(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece encodings of every document."""
    return pieces.sample_encodings(
        read_corpus(spark, data_dir), Vocabulary.load(model_file)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated passages, and hash the remaining words joined by spaces."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    deduplicated = repeats.remove_repeats(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate class."""
    return near_duplicates.near_duplicate_classes(read_corpus(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, find the top 10 other embeddings by quantized inner product."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("vector", vector_search.quantize(col("embedding")))
    return vector_search.search_top_k(vectors, vectors.filter(col("vec_id") % 100 == 0))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the 25% of documents marked `held_out`."""
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 4 == 2
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's pattern-matched PII spans, plus all its spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return personal_data.find_personal_data(
        read_corpus(spark, data_dir), personal_data.default_span_model()
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, mention and notice labels, and highest notice score."""

    def format_labels(*label_columns: str) -> Column:
        return array_join(sort_array(array_distinct(concat(*label_columns))), ",")

    return licenses.scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word_no").alias("first_word"),
        array_max("mentions.word_no").alias("last_word"),
        format_labels("mentions.label").alias("base_labels"),
        format_labels("mentions.label", "notices.label").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations as examples, then hash the turns and trainable text parsed back from those examples."""
    parsed = transform(
        template.parse(col("text")),
        lambda t: concat_ws("\n", t["role"], t["text"], lit("")),
    )
    digest = bind(
        parsed,
        lambda lines: make_struct(
            n_turns=size(lines), sha256=sha2(array_join(lines, ""), 256)
        ),
    )
    parsed_examples = chat.expand_replies(turns, template).select(
        "conv_id",
        "n_turns",
        when(col("is_whole"), digest).alias("whole"),
        chat.trainable_text(template).alias("reply"),
        length("text").alias("n_chars"),
    )
    conversations = parsed_examples.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        array_join(collect_in_order(col("reply"), "n_turns"), "").alias("replies"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        col("whole.n_turns").cast("long").alias("n_turns"),
        col("whole.sha256").alias("turns_sha256"),
        length("replies").cast("long").alias("loss_chars"),
        sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the matched item ids and the highest containment score.

    `short_items` lists matched items of only a few words as id:count, where count is the number of distinct texts
    containing the item.
    """
    short_item_counts = transform(
        "short_matches",
        lambda match: concat_ws(":", match["item_id"], match["n_texts"]),
    )
    flagged = contamination.flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        array_join(short_item_counts, ",").alias("short_items"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = PIECE_MODEL,
    limit: int = MAX_CONTEXT_TOKENS,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window `limit`."""
    counts = count_tokens(
        read_corpus(spark, data_dir), load_tokenizer(tokenizer_file), limit=limit
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    a_file: str = BYTE_MODEL,
    b_file: str = PIECE_MODEL,
) -> DataFrame:
    """Align two tokenizations of each document, score the alignment against the corpus and hash the token groups."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    aligned = alignment.align_tokens(
        docs, load_tokenizer(a_file), load_tokenizer(b_file)
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = alignment.score_links(
        aligned.withColumn("groups_sha256", digest).drop("text", "groups")
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the example and of the text restored from it."""
    round_tripped = infilling.round_trip(
        read_corpus(spark, data_dir).select("doc_id", "text"), sink=infilling.Sha256Sink
    )
    return round_tripped.withColumnsRenamed(
        {"output": "output_sha256", "restored": "restored_sha256"}
    )
