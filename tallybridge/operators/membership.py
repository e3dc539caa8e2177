"""Membership checks for a small set of keys against a large table, without shuffling the whole table."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    expr,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallybridge.functions.expressions import collect_in_order
from tallybridge.operators.keyed import anti_join_null_safe

# Maximum ids in an IN list pushed down to Parquet, which checks them against each row group's min/max and Bloom filter.
MAX_IN_LIST_SIZE = 1000

# A Bloom filter for this many keys takes 8 MB. Larger inputs are bulk loads, better served by a plain join.
MAX_FILTERED_KEYS = 4_000_000

# These give a false positive rate of about 1 in 250.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 6


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are not in `existing_df`, which is pruned by `build_key_prefilter` before the anti join."""
    return anti_join_null_safe(
        df, existing_df.filter(build_key_prefilter(df, keys)), keys
    )


def build_key_prefilter(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a scan predicate for another table that matches every key in `df`, with few false positives.

    Key types must match in both tables. The keys of `df` are computed twice, once eagerly.
    """
    first_key = col(keys[0])
    is_integral = isinstance(df.schema[keys[0]].dataType, IntegralType)
    ids = first_key if is_integral else lit(None).cast("long")
    n_rows, n_ids, min_id, max_id = df.agg(
        count("*"), count(ids), F.min(ids), F.max(ids)
    ).first()
    if n_rows == 0:
        return lit(False)
    if n_rows == n_ids <= MAX_IN_LIST_SIZE:
        in_list = ", ".join({str(row[0]) for row in df.select(first_key).collect()})
        return expr(f"`{keys[0]}` IN ({in_list})")
    in_range = first_key.between(min_id, max_id) if n_rows == n_ids else lit(True)
    return (
        in_range & build_bloom_filter(df, keys, n_rows)
        if n_rows <= MAX_FILTERED_KEYS
        else in_range
    )


def build_bloom_filter(df: DataFrame, keys: Sequence[str], n_keys: int) -> Column:
    """Build a predicate that tests a row's keys against a Bloom filter of the keys in `df`, sized for `n_keys`.

    All bits of a key lie in one 64-bit word, so the filter is partially aggregated before the shuffle,
    and each probe is a single array access in generated code.
    """
    n_words = math.ceil(n_keys / _KEYS_PER_WORD)
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    word_index = (shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words).cast("int")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    key_mask = reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (call_function("shiftleft", one, position) for position in bit_positions),
    )

    zero_words = df.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "int(id) AS word_no", "0L AS bits"
    )
    words = (
        zero_words.union(df.select(word_index, key_mask))
        .groupBy("word_no")
        .agg(bit_or("bits").alias("bits"))
    )
    word = get(words.agg(collect_in_order(col("bits"), "word_no")).scalar(), word_index)
    return bitwise_not(word).bitwiseAND(key_mask) == 0
