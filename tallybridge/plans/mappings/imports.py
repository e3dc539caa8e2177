"""Load uploaded files into the mapping table.

The table is stored in `output_dir/code_mappings` and initialized from the data folder's `code_mappings`.
All jobs read it when `output_dir` is their data folder or is listed before their data folder.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.functions.expressions import size_or_zero
from tallybridge.operators.keyed import first_per_key, last_per_key
from tallybridge.operators.numbering import assign_ids, assign_uids
from tallybridge.plans.mappings.uploads import (
    CSV,
    SHEET,
    UploadFormat,
    explode_mapping_records,
    parse_uploads,
)
from tallybridge.settings import RUN_TIME
from tallybridge.sources.tables import (
    RECORD_POSITION_COLUMNS,
    read_landed_files,
    read_table,
    align_to_schema,
)
from tallybridge.storage.folders import Folder, checkpoint, resolve_output_folder
from tallybridge.storage.ledgers import append_new
from tallybridge.storage.quarantine import quarantine_files
from tallybridge.storage.tables import Table

MAPPING_KEY = ["code", "source_name", "instance_name", "what"]

# An update preserves these fields when their column is missing from the sheet.
OPTIONAL_FIELDS = ("description", "dataset", "category_option", "category_combo")


def filter_new_records(records: DataFrame, target: DataFrame) -> DataFrame:
    """Return the first record for each key that is not already in `target`."""
    return first_per_key(records, MAPPING_KEY, RECORD_POSITION_COLUMNS).join(
        target, MAPPING_KEY, "left_anti"
    )


def upsert_records(
    records: DataFrame, target: DataFrame, run_time: datetime
) -> DataFrame:
    """Return `target` with the last record for each key upserted. Records must include their file's `header`.

    Adds `action` and `n_records`. `updated_at` is set only when a field changes. New rows have no id or uid yet.
    """
    fields = [
        name
        for name in records.columns
        if name not in [*MAPPING_KEY, *RECORD_POSITION_COLUMNS, "header"]
    ]
    packed = records.select(
        *MAPPING_KEY,
        *RECORD_POSITION_COLUMNS,
        struct(*fields, "header").alias("record"),
    )
    latest = last_per_key(
        packed, MAPPING_KEY, RECORD_POSITION_COLUMNS, n_records=count("*")
    )
    in_upload = col("n_records").isNotNull()

    def merge_field(name: str) -> Column:
        is_provided_or_new = (
            array_contains("record.header", name) | col("mapping_id").isNull()
        )
        return when(
            is_provided_or_new if name in OPTIONAL_FIELDS else in_upload,
            col("record")[name],
        ).otherwise(col(name))

    values = {name: merge_field(name) for name in fields}
    is_unchanged = array(*values.values()).eqNullSafe(array(*fields))
    return (
        target.join(latest, MAPPING_KEY, "full")
        .withColumns(
            {
                **values,
                "updated_at": when(is_unchanged, col("updated_at")).otherwise(
                    timestamp_ntz_literal(run_time)
                ),
            }
        )
        .select(
            *target.columns,
            when(col("mapping_id").isNull(), "created")
            .when(in_upload, "updated")
            .otherwise("kept")
            .alias("action"),
            coalesce("n_records", lit(0)).alias("n_records"),
        )
    )


def to_new_mappings(
    records: DataFrame, order_by: Sequence[str], target: DataFrame, run_time: datetime
) -> DataFrame:
    """Convert records with unique keys to table rows, assigning new uids and ids that increase with `order_by`."""
    with_ids = assign_ids(
        records.drop("mapping_id", "uid"), order_by, target, "mapping_id"
    )
    with_uids = assign_uids(with_ids, "mapping_id", target.select("uid"))
    return align_to_schema(
        with_uids.withColumn("updated_at", timestamp_ntz_literal(run_time)), target
    )


def mapping_import_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Import uploaded CSV files, inserting only new keys. Each file is accepted or rejected as a whole.

    Returns every record as 'inserted' or 'ignored', and one 'file_rejected' row per rejected file.
    Also writes `quarantine` and `records_read`.
    """
    return _run_import(
        spark, data_dir, resolve_output_folder(spark, output_dir), CSV, run_time
    )


def mapping_import_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Import spreadsheet exports like CSV files, but pad short rows and also read the org unit columns."""
    return _run_import(
        spark, data_dir, resolve_output_folder(spark, output_dir), SHEET, run_time
    )


def mapping_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the latest version of each mapping from corrected sheets, preserving existing ids.

    Returns the merged table with each row's `action`, and writes the totals to `mapping_totals`.
    """
    output = resolve_output_folder(spark, output_dir)
    table = _get_mappings_table(output)
    target = table.read(read_table(spark, data_dir, "code_mappings"))
    valid_files = quarantine_files(
        parse_uploads(read_landed_files(spark, data_dir, SHEET.kind), SHEET), output
    )
    merged = checkpoint(
        upsert_records(
            explode_mapping_records(valid_files, SHEET, "header"), target, run_time
        )
    )

    is_created = col("action") == "created"
    is_updated = col("action") == "updated"
    existing = merged.filter(~is_created).select(target.columns)
    table.replace(
        existing.unionByName(
            to_new_mappings(merged.filter(is_created), MAPPING_KEY, target, run_time)
        )
    )
    totals = merged.agg(
        count_if(is_created).alias("n_created"), count_if(is_updated).alias("n_updated")
    )
    Table(output / "mapping_totals").replace(totals)
    mutable_columns = [
        "name",
        "dataelement",
        "category_option_combo",
        "source_orgunit",
        "dest_orgunit",
    ]
    return merged.select(
        "mapping_id", *MAPPING_KEY, "action", *mutable_columns, "n_records"
    )


def delete_mappings(
    spark: SparkSession, data_dir: str, output_dir: str, *, uids: Sequence[str]
) -> DataFrame:
    """Delete the mappings with the given uids and return the deleted rows."""
    table = _get_mappings_table(Folder(spark, output_dir))
    target = table.read(read_table(spark, data_dir, "code_mappings"))
    delete_condition = col("uid").isin(list(uids))
    table.delete(delete_condition, target)
    return target.filter(delete_condition)


def _get_mappings_table(output: Folder) -> Table:
    return Table(output / "code_mappings", ["mapping_id"])


def _run_import(
    spark: SparkSession,
    data_dir: str,
    output: Folder,
    upload_format: UploadFormat,
    run_time: datetime,
) -> DataFrame:
    table = _get_mappings_table(output)
    target = table.read(read_table(spark, data_dir, "code_mappings"))
    files = read_landed_files(spark, data_dir, upload_format.kind)
    valid_files = quarantine_files(parse_uploads(files, upload_format), output)
    records = explode_mapping_records(valid_files, upload_format)
    new_records = checkpoint(filter_new_records(records, target))

    table.insert(
        to_new_mappings(new_records, RECORD_POSITION_COLUMNS, target, run_time), target
    )
    records_read = valid_files.select(
        "file_id", size_or_zero(col("records")).alias("n_records")
    )
    append_new(records_read, output / "records_read", ["file_id"])

    outcomes = records.join(
        new_records.select(*RECORD_POSITION_COLUMNS, lit("inserted").alias("outcome")),
        RECORD_POSITION_COLUMNS,
        "left",
    )
    rejected_files = files.join(
        valid_files.select("file_id"), "file_id", "left_anti"
    ).select(
        "file_id", lit(0).alias("record_no"), lit("file_rejected").alias("outcome")
    )
    return rejected_files.unionByName(
        outcomes.fillna({"outcome": "ignored"}), allowMissingColumns=True
    )
