"""Substring deduplication: remove every long passage that occurs more than once in the corpus."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, count

from tallybridge.functions.expressions import array_or_empty
from tallybridge.llm import arrays, recompression
from tallybridge.llm.arrays import Words
from tallybridge.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    flat_map_texts,
    join_on_row_key,
    select_keyed_texts,
    require,
    unique_column_name,
    make_text_udf,
    with_struct_fields,
)

WINDOW_WORDS = 35

_REMOVAL_SCHEMA = "kept_text string, n_words bigint, n_removed bigint"


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove all words covered by a duplicate window, adding the columns `kept_text`, `n_words` and `n_removed`.

    Words are split on ASCII whitespace and compared without normalisation. A window is `window` consecutive words,
    and is a duplicate if the same sequence starts at any other position in any document. All occurrences are removed,
    each word along with its trailing whitespace; the remaining text keeps its formatting.

    Recompression assigns each span of about ten windows a high-level symbol as its anchor. The first shuffle counts
    anchors and marks spans as unique if their anchor occurs once. The second counts 96-bit hashes of the windows
    around shared anchors and marks those that occur once as unique. These hashes are built from cryptographic digests
    of the words themselves, which distinguishes different words whose symbols collide. All remaining windows are
    duplicates. Only unique spans are joined back to their documents, and partial aggregation reduces a passage shared
    by millions of documents to one row per task before the shuffle.

    A null text has no words and yields ''. A text shorter than the window is unchanged. Each row is treated as a
    separate document regardless of its id, so identical rows count as duplicates of each other. Each text, however
    long, is held in memory by a single task. An empty input yields an empty DataFrame.
    """
    require(window >= 1, f"a window must have at least one word, not {window}")
    unshared_col = unique_column_name(docs, "unshared")
    verified_col = unique_column_name(docs, "verified")

    spans_df = flat_map_texts(
        select_keyed_texts(docs),
        partial(_emit_anchored_spans, window),
        f"{ROW_KEY_SCHEMA}, stretch bigint, anchor bigint",
    )
    prefiltered_df = join_on_row_key(
        docs, _collect_unique_spans(spans_df, ["anchor"], unshared_col)
    )

    # Including the id column lets this pass and the final one reuse the same shuffle of the texts.
    windows_df = flat_map_texts(
        select_keyed_texts(
            prefiltered_df, "doc_id", col(unshared_col).alias("cleared")
        ),
        partial(_emit_candidate_windows, window),
        f"{ROW_KEY_SCHEMA}, stretch bigint, name bigint, second_name int",
    )
    verified_df = join_on_row_key(
        prefiltered_df,
        _collect_unique_spans(windows_df, ["name", "second_name"], verified_col),
    )

    unique_spans = concat(
        array_or_empty(col(unshared_col)), array_or_empty(col(verified_col))
    )
    dedup_udf = make_text_udf(partial(_remove_repeated_words, window), _REMOVAL_SCHEMA)
    return with_struct_fields(verified_df, dedup_udf("text", unique_spans)).drop(
        unshared_col, verified_col
    )


def _collect_unique_spans(
    spans_df: DataFrame, hash_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Collect each document's spans whose hash occurs only once in the corpus into the array column `output_col`."""
    location_aggs = (F.min(column).alias(column) for column in (*ROW_KEY, "stretch"))
    unique_df = (
        spans_df.groupBy(*hash_cols)
        .agg(count("*").alias("n"), *location_aggs)
        .filter(col("n") == 1)
    )
    return (
        unique_df.groupBy(*ROW_KEY)
        .agg(collect_list("stretch").alias(output_col))
        .hint("shuffle_hash")
    )


def _emit_anchored_spans(
    window: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = Words(batch["text"])
    starts = _window_starts(words, window)
    anchors, first_windows = recompression.find_anchors(words.hashes(), starts, window)
    n_windows = np.diff(first_windows, append=len(starts))
    yield _build_span_batch(
        batch, words, starts[first_windows], n_windows, anchor=anchors.view(np.int64)
    )


def _emit_candidate_windows(
    window: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = Words(batch["text"])
    starts = _candidate_window_starts(words, window, batch["cleared"])
    covered_idx = np.flatnonzero(
        arrays.coverage_mask(starts, starts + window, len(words))
    )
    positions = np.searchsorted(covered_idx, starts)
    hash1, hash2 = (
        arrays.window_hashes(digest_half, window)[positions]
        for digest_half in words.digests(covered_idx)
    )
    yield _build_span_batch(
        batch,
        words,
        starts,
        1,
        name=hash1.view(np.int64),
        second_name=hash2.astype(np.int32),
    )


def _remove_repeated_words(window: int, texts: pa.Array, cleared: pa.Array) -> pa.Array:
    words = Words(texts)
    starts = _candidate_window_starts(words, window, cleared)
    removed_idx = np.flatnonzero(
        arrays.coverage_mask(starts, starts + window, len(words))
    )
    removed_bounds = np.searchsorted(removed_idx, words.bounds)
    n_removed = np.diff(removed_bounds)

    next_word_starts = np.append(words.starts, len(words.data))[removed_idx + 1]
    n_bytes = (
        np.minimum(next_word_starts, np.repeat(words.byte_bounds[1:], n_removed))
        - words.starts[removed_idx]
    )
    kept_bytes = np.delete(
        words.data, arrays.concat_ranges(words.starts[removed_idx], n_bytes)
    )
    kept_texts = arrays.from_flat_bytes(
        kept_bytes, words.byte_bounds - arrays.counts_to_bounds(n_bytes)[removed_bounds]
    )
    columns = [kept_texts.view(pa.string()), np.diff(words.bounds), n_removed]
    return pa.StructArray.from_arrays(columns, ["kept_text", "n_words", "n_removed"])


def _window_starts(words: Words, window: int) -> np.ndarray:
    return arrays.concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
    )


def _build_span_batch(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    n_windows: np.ndarray | int,
    **hash_cols: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per span, packing its word offset in the document and its window count into `stretch`."""
    doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
    span_batch = batch.select(ROW_KEY).take(doc_idx)
    span_batch = span_batch.append_column(
        "stretch", pa.array((starts - words.bounds[doc_idx]) << 32 | n_windows)
    )
    for name, values in hash_cols.items():
        span_batch = span_batch.append_column(name, pa.array(values))
    return span_batch


def _candidate_window_starts(
    words: Words, window: int, cleared: pa.Array
) -> np.ndarray:
    """Return the start positions of windows outside `cleared`, each document's packed spans known to be unique."""
    packed_spans = cleared.flatten().to_numpy()
    span_starts = (packed_spans >> 32) + np.repeat(
        words.bounds[:-1], cleared.value_lengths().fill_null(0).to_numpy()
    )
    starts = _window_starts(words, window)
    return starts[
        ~arrays.coverage_mask(
            span_starts, span_starts + (packed_spans & 0xFFFFFFFF), len(words)
        )[starts]
    ]
