"""License detection via an exact set-similarity join of text blocks and notice templates, without UDFs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    lower,
    map_entries,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tallybridge.functions.expressions import bind, typed_literal, array_or_empty
from tallybridge.functions.json_text import make_struct
from tallybridge.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    select_keyed_texts,
    require,
    stage_compacted,
)
from tallybridge.llm.license_templates import (
    LICENSE_NAME_PHRASES,
    TEMPLATES,
    LicenseTemplate,
)
from tallybridge.operators.expand import compute_once
from tallybridge.storage.folders import stage

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"

_TOKEN_COLUMNS = ["word", "next_word"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_NAME_PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, license name `mentions` and detected license `notices`.

    A mention is an occurrence of one of `phrases` as consecutive words, given as its zero-based `word_no` and `label`.
    A notice is the `label` and `score` of a template that matches a block of the text, as in `match_blocks`.
    Overlapping matches within a family are suppressed: a match is kept only if it reaches `threshold` without the
    words covered by higher-scoring matches. Ties are therefore all kept, as are separate notices, however close.
    Each label is listed once, with its highest score. Both arrays are sorted.

    Null or empty texts have zero words and empty arrays. Each row is scanned independently, regardless of its id.
    Other columns are ignored. A very long text is loaded whole in a single task. Empty input produces empty output.
    """
    by_label = _suppress_overlapping_matches(
        _match_blocks_with_positions(docs, templates, threshold)
    ).groupBy(*ROW_KEY, "label")
    notices = by_label.agg(F.max("score").alias("score")).groupBy(*ROW_KEY)
    notices = notices.agg(
        sort_array(collect_list(struct("label", "score"))).alias("found")
    )
    tokenized = compute_once(
        select_keyed_texts(docs, "doc_id"), words=_split_words(col("text"))
    )
    doc_stats = tokenized.select(
        *ROW_KEY,
        "doc_id",
        size("words").cast("long").alias("n_words"),
        _find_mentions(phrases).alias("mentions"),
    )
    return doc_stats.join(notices, ROW_KEY, "left").select(
        "doc_id", "n_words", "mentions", array_or_empty(col("found")).alias("notices")
    )


def match_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return all (text block, template) pairs where the block contains at least `threshold` of the template's tokens.

    Tokens are case-insensitive word bigrams. Each template is compared with blocks of twice its length, rounded up
    to a power of two, independently of other templates. Blocks overlap by half, so every notice fits within one.
    Each output row has the `ROW_KEY` columns, the block's first `word_no`, the template's `template_no`, `label` and
    `family`, and the fraction of template tokens matched as `score`.

    The join uses prefix filtering: both sides sort their tokens by global frequency, rarest first. If a pair has
    enough overlap, its first common token lies in a short prefix of each side, so only prefixes are joined. Length
    and positional filters prune more candidates before the exact overlap is computed.
    """
    matches = _match_blocks_with_positions(docs, templates, threshold)
    return matches.select(
        *ROW_KEY, "word_no", "template_no", "label", "family", "score"
    )


def _match_blocks_with_positions(
    docs: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Return the `match_blocks` rows plus `block_no` and sorted `hits`: each shared `token` and its position `at`."""
    require(
        0 < threshold <= 1,
        f"the threshold must be above 0 and at most 1, not {threshold}",
    )
    template_tokens = stage_compacted(_template_tokens(docs.sparkSession, templates))
    require(
        not template_tokens.isEmpty(), "there must be a template of at least two words"
    )
    vocabulary = broadcast_if_small(
        template_tokens.select(*_TOKEN_COLUMNS, "token").distinct(), 96
    )

    hits = stage(
        _explode_bigrams(select_keyed_texts(docs))
        .join(vocabulary, _TOKEN_COLUMNS)
        .select(*ROW_KEY, "word_no", "token")
    )
    counts = (
        hits.select("token")
        .union(template_tokens.select("token"))
        .groupBy("token")
        .count()
    )
    ranks = broadcast_if_small(
        stage_compacted(counts.select("token", struct("count", "token").alias("rank"))),
        64,
    )

    sorted_tokens = sort_array(collect_set("rank"))["token"]
    by_template = template_tokens.join(ranks, "token").groupBy(
        "template_no", "label", "family", "stride", "family_stride"
    )
    template_sets = by_template.agg(sorted_tokens.alias("wanted"))
    template_sets = stage_compacted(
        template_sets.withColumn(
            "needed", ceil(F.round(size("wanted") * threshold, 9)).cast("int")
        )
    )
    min_overlaps = template_sets.groupBy("stride").agg(
        F.min("needed").alias("least_needed")
    )
    token_strides = stage_compacted(
        template_tokens.select("token", "stride")
        .distinct()
        .join(min_overlaps, "stride")
        .join(ranks, "token")
    )

    stride = col("stride")
    block_start = col("word_no") - col("word_no") % stride
    hit = make_struct(at=col("word_no"), token=col("token")).alias("hit")
    group_cols = [*ROW_KEY, "stride", "least_needed"]
    blocks = (
        hits.join(broadcast_if_small(token_strides, 80), "token")
        .select(
            *group_cols,
            "rank",
            hit,
            explode(array(block_start, block_start - stride)).alias("word_no"),
        )
        .filter(col("word_no") >= 0)
        .groupBy(*group_cols, "word_no")
        .agg(sorted_tokens.alias("held"), collect_set("hit").alias("hits"))
        .filter(size("held") >= col("least_needed"))
    )
    shared_hits = sort_array(
        F.filter("hits", lambda hit: array_contains("wanted", hit["token"]))
    )
    block_no = (col("word_no") / col("family_stride")).cast("long")
    return _set_similarity_join(blocks, template_sets).withColumns(
        {"hits": shared_hits, "block_no": block_no}
    )


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep matches that still have `needed` tokens outside the spans of higher-scoring matches in the same family.

    A match's span is the template-length window containing the most of its tokens, or the union of all tied windows.
    """
    positions = col("hits")["at"]
    length = size("wanted")
    with_counts = compute_once(matches, counts=_sliding_counts(col("hits"), length))
    with_max_count = compute_once(with_counts, most=array_max("counts"))
    with_starts = compute_once(
        with_max_count,
        starts=F.filter(positions, lambda _, i: get("counts", i) == col("most")),
    )
    with_span_mask = compute_once(
        with_starts, is_placed=_coverage_mask(positions, col("starts"), length)
    )
    with_span = compute_once(
        with_span_mask, place=F.filter(positions, lambda _, i: get("is_placed", i))
    )

    neighbour_window = (
        Window.partitionBy(*ROW_KEY, "family").orderBy("block_no").rangeBetween(-1, 1)
    )
    with_neighbours = with_span.withColumn(
        "rivals", collect_list(struct("score", "place")).over(neighbour_window)
    )
    higher_scoring = F.filter(
        "rivals", lambda neighbour: neighbour["score"] > col("score")
    )
    with_overlap_mask = compute_once(
        with_neighbours,
        is_taken=_coverage_mask(positions, flatten(higher_scoring["place"]), lit(1)),
    )
    uncovered_tokens = F.filter(col("hits")["token"], lambda _, i: ~get("is_taken", i))
    return with_overlap_mask.filter(
        size(array_distinct(uncovered_tokens)) >= col("needed")
    )


def _sliding_counts(hits: Column, length: Column) -> Column:
    """Count the distinct tokens in the window of `length` words starting at each of the sorted hits.

    A hit counts towards the windows that contain it and start after the previous hit of the same token.
    """

    def get_earliest_starts(hits_by_token: Column) -> Column:
        def get_earliest_start(hit: Column, i: Column) -> Column:
            previous = get(hits_by_token, i - 1)
            return 1 + greatest(
                hit["at"] - length,
                when(previous["token"] == hit["token"], previous["at"]),
            )

        return transform(hits_by_token, get_earliest_start)

    earliest_starts = bind(
        sort_array(
            transform(hits, lambda hit: make_struct(token=hit["token"], at=hit["at"]))
        ),
        get_earliest_starts,
    )
    return transform(
        _cumulative_counts(hits["at"], earliest_starts),
        lambda n_started, n_expired: n_started - n_expired,
    )


def _coverage_mask(positions: Column, starts: Column, length: Column) -> Column:
    """Flag each of the sorted positions that falls in a window of `length` words beginning at any of `starts`."""
    ends = transform(starts, lambda start: start + length)
    return zip_with(
        _cumulative_counts(positions, starts),
        _cumulative_counts(positions, ends),
        lambda n_started, n_ended: n_started > n_ended,
    )


def _cumulative_counts(positions: Column, values: Column) -> Column:
    """Count the values less than or equal to each of the sorted positions, using a single sort of both arrays."""

    def tag_low_bit(numbers: Column, low_bit: int) -> Column:
        return transform(numbers, lambda number: 2 * number.cast("long") + low_bit)

    merged = sort_array(concat(tag_low_bit(values, 0), tag_low_bit(positions, 1)))
    merged_indices = array_compact(
        transform(merged, lambda entry, i: when(entry % 2 != 0, i))
    )
    return transform(merged_indices, lambda merged_index, i: merged_index - i)


def _set_similarity_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Join blocks to templates where the block's `held` and the template's `wanted` share at least `needed` tokens."""
    min_overlap = col("needed")
    block_size = size("held")
    template_size = size("wanted")
    block_prefix = F.slice("held", 1, block_size - col("least_needed") + 1)
    template_prefix = F.slice("wanted", 1, template_size - min_overlap + 1)
    probes = blocks.select("*", posexplode(block_prefix).alias("held_at", "token"))
    index = templates.select(
        "template_no",
        "stride",
        "needed",
        posexplode(template_prefix).alias("wanted_at", "token"),
    )
    length_filter = block_size >= min_overlap
    positional_filter = block_size - col("held_at") >= min_overlap
    is_duplicate_pair = arrays_overlap(
        F.slice("held", 1, col("held_at")), F.slice("wanted", 1, col("wanted_at"))
    )
    overlap = size(array_intersect("held", "wanted"))
    return (
        probes.join(broadcast_if_small(index), ["stride", "token"])
        .filter(length_filter & positional_filter)
        .join(
            broadcast_if_small(
                templates.drop("stride", "needed"), 96 + 8 * template_size
            ),
            "template_no",
        )
        .filter(~is_duplicate_pair & (overlap >= min_overlap))
        .withColumn("score", overlap / template_size)
    )


def _split_words(text: Column) -> Column:
    return array_or_empty(regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0))


def _explode_bigrams(texts: DataFrame) -> DataFrame:
    """Explode `text` into one row per word bigram."""
    tokenized = compute_once(texts, words=_split_words(col("text"))).drop("text")
    exploded = tokenized.select("*", posexplode("words").alias("word_no", "word"))
    return (
        exploded.withColumn("next_word", get("words", col("word_no") + 1))
        .drop("words")
        .dropna(subset="next_word")
    )


def _template_tokens(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return the templates' word bigrams, with one `token` id per distinct bigram.

    A template's blocks start every `stride` words; `family_stride` is the maximum stride in its family.
    """
    template_array = typed_literal(
        [t._asdict() for t in templates],
        "array<struct<label: string, family: string, text: string>>",
    )
    rows = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template_no", "template")
    )
    bigrams = _explode_bigrams(rows.select("template_no", "template.*"))
    first_occurrence = F.min(
        shiftleft(col("template_no").cast("long"), 32) + col("word_no")
    )
    max_word_no = F.max("word_no").over(Window.partitionBy("template_no"))
    stride = (
        when(max_word_no > 0, F.pow(2, F.length(F.bin(max_word_no))))
        .otherwise(1)
        .cast("int")
    )
    tokens = bigrams.withColumns(
        {
            "token": first_occurrence.over(Window.partitionBy(*_TOKEN_COLUMNS)),
            "stride": stride,
        }
    )
    return tokens.withColumn(
        "family_stride", F.max("stride").over(Window.partitionBy("family"))
    )


def _find_mentions(phrases: Mapping[str, str]) -> Column:
    """Find all occurrences of the phrases in `words`. A text is searched for a phrase only if it has all its words."""

    def find_occurrences(phrase: Column) -> Column:
        phrase_words = phrase["words"]
        starts = F.filter(
            sequence(lit(0), size("words") - 1),
            lambda pos: (get("words", pos) == phrase_words[0])
            & (F.slice("words", pos + 1, size(phrase_words)) == phrase_words),
        )
        mentions = transform(
            starts,
            lambda pos: make_struct(word_no=pos.cast("long"), label=phrase["label"]),
        )
        has_all_words = (size(phrase_words) > 0) & forall(
            phrase_words, lambda word: array_contains("words", word)
        )
        return array_or_empty(when(has_all_words, mentions))

    entries = map_entries(typed_literal(dict(phrases), "map<string,string>"))
    tokenized_phrases = transform(
        entries,
        lambda entry: make_struct(
            words=_split_words(entry["key"]), label=entry["value"]
        ),
    )
    return sort_array(flatten(transform(tokenized_phrases, find_occurrences)))
