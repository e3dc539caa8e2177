"""DataFrame helpers shared by the operators."""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    xxhash64,
)

from tallybridge.errors import ConfigurationError
from tallybridge.llm.arrays import chunk_slices
from tallybridge.storage.folders import stage

# Join key for per-document results: the document id (or a 64-bit text hash if the id is null) plus
# a 32-bit text hash. Rows with a null or duplicate id therefore still get the result for their own text.
ROW_KEY = ["doc_key", "text_key"]
ROW_KEY_SCHEMA = "doc_key bigint, text_key int"

MAX_BROADCAST_BYTES = 64 << 20

# Without this setting, AQE does not coalesce the final shuffle partitions of a cached plan.
_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# By default, Arrow batches send up to 64 MB of text to Python, and both sides keep several off-heap copies of each.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4_000_000


def require(condition: bool, message: str) -> None:
    """Validate an operator parameter, raising `ConfigurationError` if the condition is false."""
    if not condition:
        raise ConfigurationError(message)


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the `ROW_KEY` columns, `text` and any extra columns from the documents."""
    doc_key, text_key = _row_key(col("doc_id"), col("text"))
    return docs.select(
        doc_key.alias("doc_key"), text_key.alias("text_key"), "text", *extra_cols
    )


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to results that are unique by `ROW_KEY`. A left join adds the results' non-key columns."""
    doc_key, text_key = _row_key(col("doc.doc_id"), col("doc.text"))
    join_condition = (doc_key == col("found.doc_key")) & (
        text_key == col("found.text_key")
    )
    if how != "left":
        return docs.alias("doc").join(results.alias("found"), join_condition, how)
    result_cols = [name for name in results.columns if name not in ROW_KEY]
    joined = (
        docs.drop(*result_cols)
        .alias("doc")
        .join(results.alias("found"), join_condition, how)
    )
    return joined.select(
        "doc.*", *(col(f"found.{name}").alias(name) for name in result_cols)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, prefixed with underscores as needed to avoid colliding with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any columns with the same names."""
    name = unique_column_name(df, "record")
    struct_df = df.select("*", explode(array(struct_col)).alias(name))
    return struct_df.withColumns(
        {field: col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def stage_compacted(df: DataFrame, rows_per_file: int = 1_000_000) -> DataFrame:
    """Like `stage`, but coalesce to about `rows_per_file` rows per file to avoid a small file per shuffle partition."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_ADAPT_CACHED_PLANS)
    conf.set(_ADAPT_CACHED_PLANS, "true")
    try:
        return stage(
            df.coalesce(max(1, math.ceil(df.persist().count() / rows_per_file)))
        )
    finally:
        conf.set(_ADAPT_CACHED_PLANS, previous_value)
        df.unpersist()


def broadcast_if_small(staged_df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Add a broadcast hint if the staged data is estimated at `MAX_BROADCAST_BYTES` or less; otherwise it is shuffled."""
    n_bytes = staged_df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(staged_df) if n_bytes <= MAX_BROADCAST_BYTES else staged_df


def make_text_udf(
    func: Callable[..., pa.Array], schema: str, **limits: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to size-bounded chunks of a text column and any additional columns."""

    def evaluate(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(columns[0], **limits)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    _limit_arrow_batches(SparkSession.active())
    return arrow_udf(evaluate, schema)


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    **limits: int,
) -> DataFrame:
    """Flat-map `func` over chunks of rows, bounding the size of `text` in each chunk."""

    def evaluate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], **limits):
                yield from func(batch[chunk])

    _limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(evaluate, schema)


def _limit_arrow_batches(spark: SparkSession) -> None:
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def _row_key(doc_id: Column, text: Column) -> tuple[Column, Column]:
    return coalesce(doc_id.cast("long"), xxhash64(text)), F.hash(text)
