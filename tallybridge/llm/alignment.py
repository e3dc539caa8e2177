"""Align two tokenizers over a corpus, for cross-vocabulary distillation or embedding transfer.

Each text is split into groups at the token boundaries that both tokenizers share. Within a group, every A token is
linked to every B token. A pair of ids is packed into a single integer: `a_id * 2**32 + b_id`.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    floor,
    inline_outer,
    lit,
    log2,
    monotonically_increasing_id,
    split,
    split_part,
    transform,
)

from tallybridge.functions.json_text import make_struct
from tallybridge.llm import arrays
from tallybridge.llm.bpe import Tokenizer
from tallybridge.llm.frames import (
    require,
    unique_column_name,
    stage_compacted,
    make_text_udf,
    with_struct_fields,
)
from tallybridge.llm.shared_cuts import group_bounds
from tallybridge.operators.keyed import join_lookup
from tallybridge.storage.folders import stage

# The most frequent pairs are broadcast for in-memory lookup, at 17 bytes each. The rest go through a join.
MAX_COMMON_PAIRS = 2_000_000

_ALIGNMENT_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,"
    " pairs array<bigint>, pair_links array<bigint>"
)
_SCORE_SCHEMA = "row_no bigint, n_best bigint, count_sum bigint, rare array<struct<pair bigint, n_links bigint>>"

# A text's index within its chunk and two token ids must fit in one 63-bit sort key.
_ID_BITS = 26
_ID_MASK = (1 << _ID_BITS) - 1


class _TokenBatch(NamedTuple):
    """Flattened token `ids` for a batch of texts, with `bounds` holding each text's offsets."""

    ids: np.ndarray
    bounds: np.ndarray


def align_tokens(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Encode each full text, prefixed with a space, with both tokenizers and add the alignment columns.

    `groups` encodes the ids as `a1,a2|b1;a3|b2,b3` (see `parse_groups`). `pairs` holds the distinct linked id pairs in
    ascending order, and `pair_links` the link count of each. `n_a`, `n_b`, `n_groups` and `n_links` are totals.

    A text has no tokens if it is null or empty, or does not round-trip byte for byte through both tokenizers. Even a
    very long text is held in memory by a single task; a group's links are counted per id and never materialised. The
    grouping is unique, so there are no ties. Duplicate rows are preserved, other columns pass through unless they
    share a name with an output column, and empty input gives empty output.
    """
    require(
        max(len(a.surfaces), len(b.surfaces)) <= _ID_MASK,
        f"a tokenizer can have {_ID_MASK} ids at most",
    )
    return with_struct_fields(
        docs, make_text_udf(partial(_align_batch, a, b), _ALIGNMENT_SCHEMA)(col("text"))
    )


def parse_groups(groups: Column) -> Column:
    """Parse the `groups` column into an array of structs with `a_ids` and `b_ids`."""

    def parse_ids(group: Column, side: int) -> Column:
        return split(split_part(group, lit("|"), lit(side)), ",").cast("array<int>")

    return transform(
        array_remove(split(groups, ";"), ""),
        lambda g: make_struct(a_ids=parse_ids(g, 1), b_ids=parse_ids(g, 2)),
    )


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return each linked `pair` with its `a_id`, `b_id` and document frequency, `n_docs`.

    `is_best` flags the most frequent pair for each A id, including ties.
    """
    partial_counts_df = aligned_df.select("pairs").mapInArrow(
        _count_batch_pairs, "pair bigint, n_docs bigint"
    )
    counts_df = stage_compacted(
        partial_counts_df.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    ).selectExpr(
        "pair",
        "int(shiftright(pair, 32)) AS a_id",
        f"int(pair & {_ID_MASK}) AS b_id",
        "n_docs",
    )
    max_counts_df = counts_df.groupBy("a_id").agg(F.max("n_docs").alias("highest"))
    return join_lookup(counts_df, max_counts_df, "a_id").selectExpr(
        *counts_df.columns, "n_docs = highest AS is_best"
    )


def score_links(
    aligned_df: DataFrame, *, n_common: int = MAX_COMMON_PAIRS
) -> DataFrame:
    """Score each row's links against corpus-wide pair counts, replacing `pairs` and `pair_links` with the scores.

    `count_sum` is the sum of each link's pair document frequency; `n_best` is the number of links whose pair
    `is_best`. All rows are counted, including duplicates and rows without an id. Rows without links score zero.

    The input is staged with all its columns, so drop unused ones first. To avoid skew from hot keys, the `n_common`
    most frequent pairs are broadcast and only the remaining links are shuffled. `n_common` does not affect the result.
    """
    require(
        n_common >= 0, f"the number of common pairs cannot be negative, like {n_common}"
    )
    row_id_col = unique_column_name(aligned_df, "row_no")
    staged_df = stage(
        aligned_df.drop("n_best", "count_sum").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    counts_df = count_pairs(staged_df).select("pair", "n_docs", "is_best")
    common = aligned_df.sparkSession.sparkContext.broadcast(
        _most_frequent_pairs(counts_df, n_common).toArrow().combine_chunks()
    )

    scored_df = staged_df.select(row_id_col, "pairs", "pair_links").mapInArrow(
        partial(_score_batches, common), _SCORE_SCHEMA
    )
    # Give each row without rare pairs a unique join key that matches no pair, to avoid skew on null keys.
    exploded_df = scored_df.select(
        "row_no", "n_best", "count_sum", inline_outer("rare")
    )
    joined_df = join_lookup(
        exploded_df.withColumn("pair", coalesce("pair", -1 - col("row_no"))),
        counts_df,
        "pair",
    )
    totals_df = joined_df.groupBy(col("row_no").alias(row_id_col)).agg(
        expr("max(n_best) + sum(if(is_best, n_links, 0)) AS n_best"),
        expr("max(count_sum) + sum(coalesce(n_links * n_docs, 0)) AS count_sum"),
    )
    return (
        staged_df.drop("pairs", "pair_links")
        .join(totals_df, row_id_col)
        .drop(row_id_col)
    )


def _most_frequent_pairs(counts_df: DataFrame, n_pairs: int) -> DataFrame:
    """Return at most `n_pairs` of the most frequent pairs, using a log-scale histogram to avoid a global sort."""
    log_bucket = floor(8 * log2("n_docs"))
    for bucket, bucket_size in sorted(
        counts_df.groupBy(log_bucket).count().collect(), reverse=True
    ):
        n_pairs -= bucket_size
        if n_pairs < 0:
            return counts_df.where(log_bucket > bucket)
    return counts_df


def _align_batch(a: Tokenizer, b: Tokenizer, texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    prefixed_texts = arrays.from_flat_bytes(*arrays.to_flat_bytes(texts, b" "))
    encoded = [
        _TokenBatch(
            *tokenizer.encode(texts if tokenizer.adds_space else prefixed_texts)
        )
        for tokenizer in (a, b)
    ]
    is_valid = pc.binary_length(texts).to_numpy() > 0
    for tokenizer, tokens in zip((a, b), encoded):
        is_valid &= pc.equal(
            _concat_surfaces(tokenizer.surfaces, *tokens), prefixed_texts
        ).to_numpy(zero_copy_only=False)
    a_tokens, b_tokens = (_filter_texts(tokens, is_valid) for tokens in encoded)

    a_group_bounds, b_group_bounds = group_bounds(
        _byte_offsets(a, a_tokens.ids),
        _byte_offsets(b, b_tokens.ids),
        a_tokens.bounds,
        b_tokens.bounds,
    )
    text_group_bounds = np.searchsorted(a_group_bounds, a_tokens.bounds)
    grouped = _TokenBatch(a_tokens.ids, a_group_bounds), _TokenBatch(
        b_tokens.ids, b_group_bounds
    )
    pairs, n_links, pair_bounds = _count_links(*grouped, text_group_bounds)
    fields = {
        "n_a": np.diff(a_tokens.bounds),
        "n_b": np.diff(b_tokens.bounds),
        "n_groups": np.diff(text_group_bounds),
        "n_links": np.diff(arrays.counts_to_bounds(n_links)[pair_bounds]),
        "groups": _format_groups(*grouped, a_tokens.bounds + b_tokens.bounds),
        "pairs": arrays.to_list_array(pairs, pair_bounds),
        "pair_links": arrays.to_list_array(n_links, pair_bounds),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _concat_surfaces(
    surfaces: pa.Array, ids: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Concatenate the surface forms of the ids between each pair of consecutive bounds."""
    _, offsets, data = surfaces.take(ids).buffers()
    text_bounds = np.frombuffer(offsets, np.int64)[bounds]
    return arrays.from_flat_bytes(
        np.frombuffer(data or b"", np.uint8, text_bounds[-1]), text_bounds
    )


def _filter_texts(tokens: _TokenBatch, keep_mask: np.ndarray) -> _TokenBatch:
    counts = np.diff(tokens.bounds)
    return _TokenBatch(
        tokens.ids[np.repeat(keep_mask, counts)],
        arrays.counts_to_bounds(counts * keep_mask),
    )


def _byte_offsets(tokenizer: Tokenizer, ids: np.ndarray) -> np.ndarray:
    return arrays.counts_to_bounds(pc.binary_length(tokenizer.surfaces).to_numpy()[ids])


def _format_groups(a: _TokenBatch, b: _TokenBatch, text_bounds: np.ndarray) -> pa.Array:
    """Serialise each text's groups to a string. Every id is followed by its delimiter, which is empty for the last id."""
    delimiters = pa.array([",", "|", ";", ""], pa.large_string())
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    codes[np.arange(len(a.ids)) + np.repeat(b.bounds[:-1], np.diff(a.bounds))] = (
        4 * a.ids
    )
    codes[np.arange(len(b.ids)) + np.repeat(a.bounds[1:], np.diff(b.bounds))] = (
        4 * b.ids
    )
    codes[a.bounds[1:] + b.bounds[:-1] - 1] |= 1
    codes[a.bounds[1:] + b.bounds[1:] - 1] |= 2
    codes[text_bounds[text_bounds > 0] - 1] |= 3

    is_used = np.bincount(codes) > 0
    used_codes = np.flatnonzero(is_used)
    id_strings = pa.array(used_codes // 4).cast(pa.large_string())
    delimited_ids = pc.binary_join_element_wise(
        id_strings, delimiters.take(used_codes % 4), delimiters[3]
    )
    return _concat_surfaces(
        delimited_ids, arrays.counts_to_bounds(is_used)[codes], text_bounds
    ).view(pa.string())


def _count_links(
    a: _TokenBatch, b: _TokenBatch, text_group_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct pairs, their link counts, and the per-text offsets into both arrays."""
    (a_group_ids, a_ids, a_counts), (b_group_ids, b_ids, b_counts) = _distinct_ids(
        a
    ), _distinct_ids(b)
    b_group_sizes = np.bincount(b_group_ids)
    n_matches = b_group_sizes[a_group_ids]
    b_indices = arrays.concat_ranges(
        arrays.counts_to_bounds(b_group_sizes)[a_group_ids], n_matches
    )
    text_indices = arrays.counts_to_group_ids(np.diff(text_group_bounds))[a_group_ids]
    keys = (
        np.repeat((text_indices << _ID_BITS | a_ids) << _ID_BITS, n_matches)
        | b_ids[b_indices]
    )
    weights = np.repeat(a_counts, n_matches) * b_counts[b_indices]

    distinct_keys, n_links = np.unique(keys, return_counts=True)
    repeated_indices = np.flatnonzero(weights > 1)
    np.add.at(
        n_links,
        np.searchsorted(distinct_keys, keys[repeated_indices]),
        weights[repeated_indices] - 1,
    )
    bounds = np.searchsorted(
        distinct_keys, np.arange(len(text_group_bounds)) << 2 * _ID_BITS
    )
    return (
        (distinct_keys >> _ID_BITS & _ID_MASK) << 32 | distinct_keys & _ID_MASK,
        n_links,
        bounds,
    )


def _distinct_ids(groups: _TokenBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group index, token id and occurrence count of each distinct (group, token id) combination."""
    keys, counts = np.unique(
        arrays.counts_to_group_ids(np.diff(groups.bounds)) << _ID_BITS | groups.ids,
        return_counts=True,
    )
    return keys >> _ID_BITS, keys & _ID_MASK, counts


def _count_batch_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            batch["pairs"].flatten().value_counts().flatten(), ["pair", "n_docs"]
        )


def _score_batches(
    common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's partial sums over the broadcast pairs, with its unmatched pairs in `rare`."""
    common_pairs, n_docs, is_best = (
        column.to_numpy() for column in common.value.columns
    )
    pair_index, n_docs, is_best = (
        pd.Index(common_pairs),
        np.append(n_docs, 0),
        np.append(is_best, False),
    )
    for batch in batches:
        bounds = arrays.counts_to_bounds(
            pc.list_value_length(batch["pairs"]).fill_null(0).to_numpy()
        )
        pairs, n_links = (
            batch[name].flatten().to_numpy() for name in ("pairs", "pair_links")
        )
        lookup_indices = pair_index.get_indexer(pairs)
        sums = [
            np.diff(arrays.counts_to_bounds(n_links * weights[lookup_indices])[bounds])
            for weights in (is_best, n_docs)
        ]
        rare_indices = np.flatnonzero(lookup_indices < 0)
        rare_pairs = pa.StructArray.from_arrays(
            [pairs[rare_indices], n_links[rare_indices]], ["pair", "n_links"]
        )
        columns = [
            batch[0],
            *sums,
            arrays.to_list_array(rare_pairs, np.searchsorted(rare_indices, bounds)),
        ]
        yield pa.record_batch(columns, ["row_no", "n_best", "count_sum", "rare"])
