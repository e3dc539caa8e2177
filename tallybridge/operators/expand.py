"""Shuffle-free row-wise transformations: evaluating expensive columns once and exploding arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    when,
)

from tallybridge.functions import variants
from tallybridge.functions.expressions import chunk_no
from tallybridge.functions.json_text import make_struct
from tallybridge.functions.shapes import JsonShape


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row.

    The optimizer inlines an ordinary column's expression into every filter that references it, which
    would reparse a document for each predicate. It never inlines the output of a generator.
    """
    return df.select("*", inline(F.array(make_struct(**columns))))


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str = "document"
) -> DataFrame:
    """Parse `json_col` as strict JSON into `output_col`, which is null for malformed input."""
    return compute_once(df, **{output_col: variants.parse(col(json_col))})


def explode_with_position(
    df: DataFrame,
    array: Column,
    position_col: str,
    element_col: str,
    *,
    keep_empty: bool = False
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position.

    With `keep_empty`, a null or empty array gives one row with position 0 and a null element.
    """
    explode = posexplode_outer if keep_empty else posexplode
    exploded = df.select("*", explode(array).alias(position_col, element_col))
    return exploded.withColumn(position_col, coalesce(col(position_col) + 1, lit(0)))


def explode_batches(df: DataFrame, array_col: str, batch_size: int) -> DataFrame:
    """Return one row per batch of up to `batch_size` elements, with the batch in `array_col` and a new `batch_no`."""
    n_batches = chunk_no(size(array_col), batch_size).cast("int")
    numbered = df.withColumn(
        "batch_no", F.explode(when(n_batches > 0, sequence(lit(1), n_batches)))
    )
    return numbered.withColumn(
        array_col,
        F.slice(array_col, (col("batch_no") - 1) * batch_size + 1, batch_size),
    )


def explode_schema_violations(
    df: DataFrame, key_col: str, json_col: str, schema: JsonShape
) -> DataFrame:
    """Validate `json_col` against `schema` and return one row of `key_col`, `path` and `problem` per violation."""
    return df.select(key_col, inline(schema.faults(variants.parse(col(json_col)))))
