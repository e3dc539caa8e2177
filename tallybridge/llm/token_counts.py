"""Token counting with rank-synchronous BPE merging, in a single pass over the texts and without a shuffle."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tallybridge.llm import arrays
from tallybridge.llm.bpe import Tokenizer
from tallybridge.llm.frames import require, make_text_udf

MAX_CONTEXT_TOKENS = 4096

# Larger batches contain more duplicate pre-tokens, which only need to be merged once.
_BATCH_BYTES, _BATCH_ROWS = 1 << 20, 10_000


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    limit: int = MAX_CONTEXT_TOKENS,
    special_as_text: bool = False,
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) for each untruncated text.

    Counts match the tokenizer's own library with no special tokens added. A special-token string within a text
    counts as one token for a .json tokenizer unless `special_as_text` is set, and as plain text for other formats.

    Null or empty texts have zero bytes and tokens. A very long text is held in memory by one task, and takes linear
    time even if it is a single word. Pairs of equal rank merge leftmost first. Duplicate rows are preserved, other
    columns pass through unless an output column overwrites them, and empty input gives empty output.
    """
    require(limit >= 0, f"the limit cannot be negative, like {limit}")
    count_fn = (
        _count
        if special_as_text or not tokenizer.special_pattern
        else _count_with_special_tokens
    )
    count_udf = make_text_udf(
        partial(count_fn, tokenizer),
        "bigint",
        max_bytes=_BATCH_BYTES,
        max_rows=_BATCH_ROWS,
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    with_counts = docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_udf(col("text"))}
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


def _count(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return pa.array(tokenizer.count(texts))


def _count_with_special_tokens(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Count each special-token string as one token, and tokenize the segments between them independently."""
    segments = [
        re.split(tokenizer.special_pattern, text) for text in arrays.to_strings(texts)
    ]
    n_segments = np.array(list(map(len, segments)))
    counts = tokenizer.count(pa.array(segments, pa.list_(pa.string())).flatten())
    return pa.array(
        np.add.reduceat(counts, arrays.counts_to_bounds(n_segments)[:-1])
        + n_segments
        - 1
    )
