"""Skew-tolerant deduplication by key and lookup joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    expr,
    max_by,
    min_by,
    struct,
    xxhash64,
)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, plus any `aggregates` over that key's rows."""
    return _select_row_per_key(df, keys, order_by, min_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, plus any `aggregates` over that key's rows."""
    return _select_row_per_key(df, keys, order_by, max_by, aggregates)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    There is no broadcast hint: Spark broadcasts the lookup table only if its size is under
    `spark.sql.autoBroadcastJoinThreshold`. Otherwise both sides are shuffled and adaptive query execution
    splits the skewed partitions. This requires each side to read directly from a shuffle, which a table
    just aggregated on the join key would not. Passing the key through an array forces that shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup_df.withColumns({key: element_at(array(key), 1) for key in keys}),
        keys,
        how,
    )


def anti_join_null_safe(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not occur in `other_df`, treating null keys as equal."""
    other_keys = other_df.select(*(col(key).alias(f"_taken_{key}") for key in keys))
    return df.join(
        other_keys,
        expr(" AND ".join(f"`{key}` <=> `_taken_{key}`" for key in keys)),
        "left_anti",
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_fn: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    # Unlike a window, partial aggregation leaves one candidate per key and task before the shuffle.
    non_key_struct = struct(*(name for name in df.columns if name not in keys))
    selected_row = select_fn(non_key_struct, struct(*order_by)).alias("_picked")
    # Spark uses a sort-based aggregate here and resolves most comparisons on the first key alone. A hash of all
    # keys is a much better sort prefix than a low-cardinality column.
    sort_prefix = [xxhash64(*keys)] if len(keys) > 1 else []
    grouped = df.groupBy(*sort_prefix, *keys).agg(
        selected_row, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return grouped.select(*keys, "_picked.*", *aggregates)
