"""Read records from landed JSON files: plain arrays, and snapshots (saved responses from the budget system).

Files are split into records before parsing, so file size does not limit what can be read.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallybridge.functions import variants
from tallybridge.functions.expressions import is_true
from tallybridge.functions.json_source import extract_record_list
from tallybridge.operators.expand import (
    compute_once,
    explode_with_position,
    with_parsed_json,
)
from tallybridge.operators.keyed import join_lookup
from tallybridge.sources.large_json import ORIGIN_COLUMNS
from tallybridge.sources.schemas import LANDED_FILES_SCHEMA, LANDED_RECORDS_SCHEMA
from tallybridge.sources.tables import find_table, read_landed_files
from tallybridge.storage.folders import Folder
from tallybridge.storage.ledgers import read_ledger


def read_snapshots(
    spark: SparkSession, data_dir: str, operations: Collection[str]
) -> DataFrame:
    """Read the landed snapshots for the given operations and parse them with `parse_snapshot_files`.

    A snapshot that was split during ingestion has an extra row per chunk of records, with its offset in
    `records_before`.
    """
    matches_operation = col("operation").isin(*operations)
    parsed_df = parse_snapshot_files(
        read_landed_files(spark, data_dir, "snapshot").filter(matches_operation)
    )
    files_table = find_table(spark, data_dir, "landed_files")
    if not (
        isinstance(files_table, Folder) and get_records_folder(files_table).exists()
    ):
        return parsed_df
    metadata_df = (
        read_ledger(files_table, LANDED_FILES_SCHEMA)
        .filter(matches_operation)
        .drop("content")
    )
    chunks_df = join_lookup(
        read_ledger(get_records_folder(files_table), LANDED_RECORDS_SCHEMA),
        metadata_df,
        ORIGIN_COLUMNS,
        "inner",
    )
    chunks_df = chunks_df.withColumn(
        "records_before", col("records_before").cast("int")
    ).drop("origin")
    return parsed_df.withColumn("records_before", lit(0)).unionByName(
        chunks_df, allowMissingColumns=True
    )


def get_records_folder(landed_files: Folder) -> Folder:
    """Return the folder that stores the records of split snapshots, next to the landed files table."""
    return Folder(
        landed_files.spark, landed_files.path.removesuffix("files.parquet") + "records"
    )


def parse_snapshot_files(files_df: DataFrame) -> DataFrame:
    """Add `records`, an array of JSON strings, and `reason`, which is set if they cannot be extracted.

    Some writers keep the response's `data` envelope and others save only its contents. Both formats are supported.
    """
    return _add_records_and_reason(
        files_df, extract_record_list(col("content"), col("operation"))
    )


def parse_array_files(files_df: DataFrame) -> DataFrame:
    """Add `records` and `reason` to files that contain a top-level JSON array."""
    return _add_records_and_reason(files_df, extract_record_list(col("content")))


def explode_record_texts(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files into one row per `record_text`, numbered by `record_no`."""
    records_df = explode_with_position(
        parsed_df, col("records"), "record_no", "record_text"
    )
    if "records_before" in parsed_df.columns:
        records_df = records_df.withColumn(
            "record_no", col("records_before") + col("record_no")
        )
    return records_df.drop("records", "records_before", "content", "reason")


def explode_parsed_records(parsed_df: DataFrame) -> DataFrame:
    """Apply `explode_record_texts` and add the parsed `record` column."""
    return with_parsed_json(explode_record_texts(parsed_df), "record_text", "record")


def extract_fiscal_year() -> Column:
    """Extract the fiscal year from a snapshot's request variables."""
    return variants.get_string(variants.parse(col("variables")), "fiscalYear")


def _add_records_and_reason(files_df: DataFrame, parse_result: Column) -> DataFrame:
    records = col("found.records")
    reason = when(~is_true(col("found.is_json")), "not_json").when(
        records.isNull(), "no_record_list"
    )
    return (
        compute_once(files_df, found=parse_result)
        .withColumns({"records": records, "reason": reason})
        .drop("found")
    )
