"""Write JSON documents that are too large to fit in a single row or in a task's memory."""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    shiftright,
    when,
    xxhash64,
)

from tallybridge.functions.expressions import collect_in_order
from tallybridge.operators.keyed import join_lookup
from tallybridge.storage.folders import Folder, stage

# Records whose ids differ only in this many low-order bits are sorted together as one chunk.
_CHUNK_BITS = 9


def write_record_files(
    df: DataFrame,
    folder: Folder,
    root_key: str,
    fields: Mapping[str, Column],
    record_id_col: str = "row_id",
) -> None:
    """Write one document `{root_key: [records]}`, indented by two spaces, for each `file_name` in `df`.

    `fields` maps each record field to its serialized JSON value. Records are sorted by `record_id_col`, a unique
    integer. File names must not already exist, and may contain only letters, digits, dots, hyphens and underscores.

    Records are serialized and sorted in parallel, in small chunks. A file is a single byte stream, so one task then
    writes all of its chunks, spilling if necessary. The file is moved to its final path only once it is complete.
    """
    json_null = lit("null")
    lines = (
        concat(lit(f"      {json.dumps(key)}: "), coalesce(value, json_null))
        for key, value in fields.items()
    )
    record_text = concat(lit("    {\n"), concat_ws(",\n", *lines), lit("\n    }"))
    records_df = df.withColumn("run_no", shiftright(record_id_col, _CHUNK_BITS))
    chunks_df = records_df.groupBy("file_name", "run_no").agg(
        collect_in_order(record_text, record_id_col).alias("records")
    )
    bounds_df = records_df.groupBy("file_name").agg(
        F.min("run_no").alias("first_run"), F.max("run_no").alias("last_run")
    )

    prefix = when(
        col("run_no") == col("first_run"), f"{{\n  {json.dumps(root_key)}: [\n"
    ).otherwise("")
    suffix = when(col("run_no") == col("last_run"), "\n  ]\n}").otherwise(",")
    chunk_text = concat(prefix, array_join("records", ",\n"), suffix)
    text_df = join_lookup(chunks_df, stage(bounds_df), "file_name").withColumn(
        "text", chunk_text
    )
    # Spark would skip a shuffle on the join key itself, and might then split the join's partitions, splitting a file.
    partitioned_df = text_df.repartition(xxhash64("file_name"))
    sorted_df = partitioned_df.sortWithinPartitions("file_name", "run_no").select(
        "file_name", "text"
    )

    temp_folder = folder / f"_writing-{uuid.uuid4().hex}"
    sorted_df.write.partitionBy("file_name").option("maxRecordsPerFile", 0).text(
        temp_folder.path, compression="none"
    )
    for partition, part_file in temp_folder.matching("file_name=*/part-*"):
        (temp_folder / partition / part_file).rename(
            folder / partition.removeprefix("file_name=")
        )
