"""Split JSON files of any size into records, using multiple tasks per file.

Spark's text reader distributes a file's byte ranges across tasks. Each task summarizes its blocks by quote parity
and by net change in nesting depth, for a start both inside and outside a string. A running sum over these summaries
gives every block its starting state. Each block is then reduced to a structural outline, and the concatenated
outlines are used to validate the file and locate its record array. Finally, the blocks are split at that array's
commas. Only the summaries, the outlines and the records that span blocks are ever combined across blocks.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    expr,
    get,
    inline,
    lead,
    length,
    lit,
    row_number,
    startswith,
    substr,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybridge.errors import ConfigurationError
from tallybridge.functions import variants
from tallybridge.functions.expressions import collect_in_order, is_true
from tallybridge.functions.json_grammar import WHITESPACE_CHARS
from tallybridge.functions.json_source import make_arrow_udf, record_list_paths
from tallybridge.functions.json_text import make_struct
from tallybridge.operators.expand import compute_once, with_parsed_json
from tallybridge.operators.keyed import join_lookup
from tallybridge.sources.json_blocks import (
    BLOCK_KEY,
    BLOCK_SCHEMA,
    BLOCK_SPLIT_TYPE,
    BlockIndex,
    gather_blocks,
)
from tallybridge.storage.folders import LARGE_ROW_PARQUET_OPTIONS, Folder, stage

BLOCK_BYTES = 1 << 20

# A file rewritten at the same path counts as a new file.
ORIGIN_COLUMNS = ["origin", "landed_at"]

_FILE_KEY_EXPR = "xxhash64(_metadata.file_path)"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Spark decompresses files with these extensions, so their size on disk does not reflect their text size.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class SplitFiles(NamedTuple):
    """Result of `split_files`. Every row includes its file's `ORIGIN_COLUMNS`.

    `runs` holds chunks of consecutive `records` as JSON strings, with the chunk's offset in `records_before` and the
    file's total in `n_records`. `unreadable` holds the full `content` of rejected files by `part_no`, with a `reason`.
    """

    runs: DataFrame
    unreadable: DataFrame


def list_files(folder: Folder) -> DataFrame:
    """List each file's `ORIGIN_COLUMNS`, `file_key`, `n_bytes` and raw `content`, which is read only if selected."""
    return folder.spark.read.load(folder.path, "binaryFile").selectExpr(
        "path AS origin",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros(modificationTime) AS landed_at",
        f"{_FILE_KEY_EXPR} AS file_key",
        "length AS n_bytes",
        "content",
    )


def split_files(
    folder: Folder,
    files_df: DataFrame,
    operation: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> SplitFiles:
    """Split the files in `files_df`, a subset of `list_files(folder)`, into records.

    The record array is the whole document or, given an `operation`, the member of that name under `data`, falling back
    to the top level. A file is rejected as 'not_json' unless all of it is strict JSON in UTF-8, and as 'no_record_list'
    if it has no such array. Each record must fit in a row. Python holds one block at a time, regardless of file size.
    """
    if operation and "," in operation:
        raise ConfigurationError(
            f"the name of an operation cannot hold a comma, like {operation!r}"
        )
    files_df = stage(files_df.select(*ORIGIN_COLUMNS, "file_key", "n_bytes"))
    with _limit_arrow_batch_size(folder.spark):
        blocks_df = _read_indexed_blocks(folder, files_df, block_bytes)
        file_status_df = stage(
            files_df.join(
                _locate_record_arrays(blocks_df, record_list_paths(operation)),
                "file_key",
            )
        )
        valid_df = join_lookup(
            blocks_df, file_status_df.where(col("reason").isNull()), "file_key", "inner"
        )
        chunks_df = _extract_record_chunks(
            valid_df.where(col("block_no") >= col("list.block_no"))
        )

    rejected_df = join_lookup(
        blocks_df, file_status_df.where(col("reason").isNotNull()), "file_key", "inner"
    )
    content = try_validate_utf8(col("data").cast("string")).alias("content")
    unreadable_df = rejected_df.select(
        *ORIGIN_COLUMNS, col("block_no").alias("part_no"), content, "reason"
    )
    return SplitFiles(chunks_df, unreadable_df)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about one block's worth of bytes for everything staged within this context.

    Spark sizes batches for small rows, so it would otherwise send dozens of blocks at once. A worker holds several
    copies of a batch in memory: as Arrow and as Python values, before and after splitting.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_SETTING, None)
    spark.conf.set(_ARROW_BATCH_SETTING, BLOCK_BYTES)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_ARROW_BATCH_SETTING)
        else:
            spark.conf.set(_ARROW_BATCH_SETTING, previous_limit)


def _read_fragments(folder: Folder, files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Read files as one row per comma-delimited `fragment`. A file that fits in a block is a single fragment."""

    def read_files(file_keys: Sequence[int], **options: str | bool) -> DataFrame:
        # Spark already keeps the file listing on the driver, and prunes it with this predicate.
        keys_sql = ", ".join(["NULL", *map(str, file_keys)])
        text_df = folder.spark.read.text(folder.path, **options).where(
            f"{_FILE_KEY_EXPR} IN ({keys_sql})"
        )
        return text_df.selectExpr(
            f"{_FILE_KEY_EXPR} AS file_key",
            "_metadata.file_block_start AS range_start",
            "binary(value) AS fragment",
        )

    fits_in_block = (col("n_bytes") <= block_bytes) & ~col("origin").rlike(
        _COMPRESSED_FILE_PATTERN
    )
    rows = files_df.select("file_key", fits_in_block).collect()
    small_files = [key for key, is_small in rows if is_small]
    large_files = [key for key, is_small in rows if not is_small]
    if not small_files:
        return read_files(large_files, lineSep=",")
    # Spark skips a byte order mark only when it splits a file into lines.
    text = col("fragment")
    without_bom = when(
        startswith(text, lit(_BYTE_ORDER_MARK)),
        substr(text, lit(len(_BYTE_ORDER_MARK) + 1)),
    )
    small_df = (
        read_files(small_files, wholetext=True)
        .withColumn("fragment", without_bom.otherwise(text))
        .where(length(text) > 0)
    )
    return (
        small_df.union(read_files(large_files, lineSep=","))
        if large_files
        else small_df
    )


def _read_indexed_blocks(
    folder: Folder, files_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Read files as blocks of `data`, numbered by `block_no`, with their starting `in_string` state and `depth`."""
    fragments_df = _read_fragments(folder, files_df, block_bytes)
    assembled_df = fragments_df.mapInArrow(
        partial(gather_blocks, block_bytes), from_arrow_schema(BLOCK_SCHEMA)
    )
    blocks_df = stage(assembled_df, LARGE_ROW_PARQUET_OPTIONS)

    file_window = Window.partitionBy("file_key")
    ordered_window = file_window.orderBy("range_start", "piece_no")
    depth_delta = when(col("in_string"), col("rise_inside")).otherwise(
        col("rise_outside")
    )
    # The reader skips a byte order mark and drops a trailing comma at the end of a file.
    has_dropped_comma = (col("n_bytes") - F.sum("block_bytes").over(file_window)).isin(
        1, 1 + len(_BYTE_ORDER_MARK)
    )
    start_states_df = (
        join_lookup(blocks_df.drop("data"), files_df, "file_key")
        .withColumn(
            "in_string", _exclusive_running_sum(col("flips"), ordered_window) % 2 == 1
        )
        .select(
            *BLOCK_KEY,
            "in_string",
            _exclusive_running_sum(depth_delta, ordered_window).alias("depth"),
            row_number().over(ordered_window).alias("block_no"),
            when(
                has_dropped_comma & lead("piece_no").over(ordered_window).isNull(), ","
            )
            .otherwise("")
            .alias("ending"),
        )
    )
    return blocks_df.join(stage(start_states_df), BLOCK_KEY, "left").withColumn(
        "data", expr("concat(data, binary(ending))")
    )


def _locate_record_arrays(
    blocks_df: DataFrame, paths: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Locate each file's record array, or set `reason` if the file is invalid or has none.

    The `list` column holds the `block_no` and `offset` after which the array opens, and its `depth`.
    """
    key_names = sorted({name for path in paths for name in path})
    max_depth = max(map(len, paths))
    document = col("document")

    def build_outline(data: bytes, in_string: bool, depth: int, block_no: int) -> str:
        return BlockIndex(data, in_string, depth).outline(
            block_no, key_names, max_depth
        )

    def find_array_start(path: tuple[str, ...]) -> Column:
        keys = [f"key{key_names.index(name)}" for name in path]
        position = {"block_no": lit(1).cast("long"), "offset": lit(0).cast("long")}
        if path:
            marker_path = ".".join([*keys[:-1], f"at{key_names.index(path[-1])}"])
            position = {
                field: variants.get_integer(document, f"{marker_path}.{field}")
                for field in position
            }
        is_array = variants.elements(document, ".".join(keys)).isNotNull()
        return when(is_array, make_struct(**position, depth=lit(len(path) + 1)))

    outlines_df = blocks_df.withColumn(
        "part",
        make_arrow_udf(build_outline, pa.string())(
            "data", "in_string", "depth", "block_no"
        ),
    )
    file_outline = array_join(collect_in_order(col("part"), "block_no"), "").alias(
        "outline"
    )
    parsed_df = with_parsed_json(
        outlines_df.groupBy("file_key").agg(file_outline), "outline"
    )
    reason = when(document.isNull(), "not_json").when(
        col("list").isNull(), "no_record_list"
    )
    locations_df = compute_once(parsed_df, list=coalesce(*map(find_array_start, paths)))
    return locations_df.select("file_key", "list", reason.alias("reason"))


def _extract_record_chunks(blocks_df: DataFrame) -> DataFrame:
    """Extract chunks of records. Each file's blocks must start with the one in which its record array opens."""

    def split_block(
        data: bytes, in_string: bool, depth: int, array_depth: int, offset: int | None
    ) -> dict:
        return BlockIndex(data, in_string, depth).cut(array_depth, offset)

    offset = when(col("block_no") == col("list.block_no"), col("list.offset"))
    split_result = make_arrow_udf(split_block, BLOCK_SPLIT_TYPE)(
        "data", "in_string", "depth", "list.depth", offset
    )
    splits_df = stage(
        compute_once(blocks_df, cut=split_result).select(
            *ORIGIN_COLUMNS, "block_no", "cut.*"
        ),
        LARGE_ROW_PARQUET_OPTIONS,
    )

    file_window = Window.partitionBy(*ORIGIN_COLUMNS)
    ordered_window = file_window.orderBy("block_no")
    counts_df = (
        splits_df.withColumn(
            "n_ends",
            _exclusive_running_sum(col("ends_list").cast("int"), ordered_window),
        )
        .where(col("n_ends") == 0)
        .select(
            *ORIGIN_COLUMNS,
            "block_no",
            _exclusive_running_sum(col("n_commas"), ordered_window).alias(
                "commas_before"
            ),
            (F.sum("n_commas").over(file_window) + 1).alias("n_records"),
        )
    )
    numbered_df = splits_df.join(stage(counts_df), [*ORIGIN_COLUMNS, "block_no"])
    commas_before = col("commas_before")

    head = make_struct(records_before=commas_before, text=col("head"))
    tail = make_struct(records_before=commas_before + col("n_commas"), text=col("tail"))
    partials_df = numbered_df.select(
        *ORIGIN_COLUMNS, "n_records", "block_no", inline(array(head, tail))
    )
    record_text = btrim(
        array_join(collect_in_order(col("text"), "block_no"), ""), lit(WHITESPACE_CHARS)
    )
    boundary_df = partials_df.groupBy(
        *ORIGIN_COLUMNS, "n_records", "records_before"
    ).agg(array(record_text).alias("records"))
    interior_df = numbered_df.select(
        *ORIGIN_COLUMNS,
        "n_records",
        (commas_before + 1).alias("records_before"),
        "records",
    )
    # An empty JSON array yields an empty string, which is not a record.
    return interior_df.unionByName(boundary_df).where(is_true(get("records", 0) != ""))


def _exclusive_running_sum(amount: Column, ordered_window: WindowSpec) -> Column:
    return (
        F.sum(amount).over(ordered_window.rowsBetween(Window.unboundedPreceding, 0))
        - amount
    )
