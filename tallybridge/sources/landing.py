"""Ingest raw files into the input tables."""

import json
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    regexp_replace,
    struct,
    try_validate_utf8,
    when,
)

from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import last_per_key
from tallybridge.operators.numbering import assign_ids
from tallybridge.session import configure_session
from tallybridge.sources.json_files import explode_record_texts, get_records_folder
from tallybridge.sources.large_json import ORIGIN_COLUMNS, list_files, split_files
from tallybridge.sources.schemas import LANDED_FILES_SCHEMA, SCHEMAS
from tallybridge.sources.tables import align_to_schema
from tallybridge.storage.folders import LARGE_ROW_PARQUET_OPTIONS, Folder, checkpoint
from tallybridge.storage.ledgers import append_new, appending, read_ledger
from tallybridge.storage.tables import Table

FileKind = Literal[
    "mapping_csv",
    "mapping_sheet",
    "snapshot",
    "units",
    "servers",
    "requeue",
    "blacklist",
]

MAX_ROW_BYTES = 8 << 20


def land_files(
    spark: SparkSession,
    files_dir: str,
    data_dir: str,
    *,
    kind: FileKind,
    operation: str | None = None,
    variables: str | None = None,
    endpoint: str | None = None,
    schema_tag: str | None = None,
    max_row_bytes: int = MAX_ROW_BYTES,
) -> DataFrame:
    """Append a folder's new UTF-8 text files to `landed_files`, oldest first, and return their ids.

    `operation`, `variables`, `endpoint` and `schema_tag` describe the request that produced a snapshot. A snapshot
    larger than `max_row_bytes` is split into records in parallel and stored in `landed_records`, where scans read it
    with the same record numbers. If it is unreadable, its text is stored in `landed_unreadable`.
    """
    source_folder = Folder(configure_session(spark), files_dir)
    data_folder = Folder(spark, data_dir)
    table = data_folder / "landed_files.parquet"
    landed_df = read_ledger(table, LANDED_FILES_SCHEMA)
    files_df = list_files(source_folder).join(landed_df, ORIGIN_COLUMNS, "left_anti")
    is_large = (col("n_bytes") > max_row_bytes) & lit(
        kind == "snapshot" and operation is not None
    )
    # Strip the byte order mark that spreadsheet programs add to their exports.
    text = regexp_replace(
        try_validate_utf8(col("content").cast("string")), r"^\x{FEFF}", ""
    )
    contents_df = files_df.filter(~is_large).select(
        *ORIGIN_COLUMNS, text.alias("content")
    )
    if not files_df.filter(is_large).isEmpty():
        contents_df = contents_df.unionByName(
            _land_split_snapshots(
                source_folder, files_df.filter(is_large), operation, data_folder
            )
        )

    metadata = dict(
        kind=kind,
        operation=operation,
        variables=variables,
        endpoint=endpoint,
        schema_tag=schema_tag,
    )
    enriched_df = contents_df.withColumns(
        {name: lit(value).cast("string") for name, value in metadata.items()}
    )
    new_files_df = assign_ids(
        enriched_df, ["landed_at", "origin"], landed_df, "file_id"
    )
    appending(align_to_schema(new_files_df, landed_df)).parquet(table.path)
    return new_files_df.select("file_id", "origin")


def land_projects(spark: SparkSession, files_dir: str, data_dir: str) -> DataFrame:
    """Upsert documents from new JSON files into the `projects` table. Each file is an array and may be of any size.

    Documents follow the table's schema, except that `investment_stats` may be any JSON value. They are deduplicated
    by project, keeping the last document in the latest file. Unreadable files and documents with a schema mismatch or
    no id go to `project_quarantine`. Returns each ingested project's `action`: 'created', 'updated' or 'kept'.
    """
    data_folder = Folder(configure_session(spark), data_dir)
    source_folder = Folder(spark, files_dir)
    table = Table(data_folder / "projects", ["project_id"])
    file_ledger = data_folder / "project_files"
    existing_df = table.read(
        read_ledger(data_folder / "projects.parquet", SCHEMAS["projects"])
    )
    landed_df = read_ledger(file_ledger, "origin string, landed_at timestamp_ntz")
    files_df = checkpoint(
        list_files(source_folder)
        .drop("content")
        .join(landed_df, ORIGIN_COLUMNS, "left_anti")
    )
    chunks_df, unreadable_df = split_files(source_folder, files_df)
    documents_df = checkpoint(_extract_project_documents(chunks_df))

    is_invalid = col("reason").isNotNull()
    invalid_df = (
        documents_df.filter(is_invalid).drop("document").withColumn("part_no", lit(1))
    )
    quarantine_df = invalid_df.unionByName(
        unreadable_df.withColumn("record_no", lit(0))
    )
    append_new(
        quarantine_df,
        data_folder / "project_quarantine",
        [*ORIGIN_COLUMNS, "record_no", "part_no"],
        options=LARGE_ROW_PARQUET_OPTIONS,
    )

    valid_df = documents_df.filter(~is_invalid).select(
        "document.project_id", "document", *ORIGIN_COLUMNS, "record_no"
    )
    previous_df = existing_df.select("project_id", struct("*").alias("before"))
    action = when(col("before").isNull(), "created").when(
        col("before") == col("document"), "kept"
    )
    latest_df = last_per_key(
        valid_df, ["project_id"], ["landed_at", "origin", "record_no"]
    )
    joined_df = latest_df.join(previous_df, "project_id", "left")
    actions_df = checkpoint(
        joined_df.select(
            "project_id", action.otherwise("updated").alias("action"), "document"
        )
    )
    table.update(
        actions_df.filter(col("action") != "kept").select("document.*"), existing_df
    )
    appending(files_df.select(ORIGIN_COLUMNS)).parquet(file_ledger.path)
    return actions_df.drop("document")


def _land_split_snapshots(
    source_folder: Folder, files_df: DataFrame, operation: str, data_folder: Folder
) -> DataFrame:
    """Store snapshot records and return each file with an empty placeholder `content` of the same parse status."""
    files_df = checkpoint(files_df.drop("content"))
    chunks_df, unreadable_df = split_files(source_folder, files_df, operation)
    append_new(
        chunks_df,
        get_records_folder(data_folder / "landed_files.parquet"),
        [*ORIGIN_COLUMNS, "records_before"],
        options=LARGE_ROW_PARQUET_OPTIONS,
    )
    append_new(
        unreadable_df,
        data_folder / "landed_unreadable",
        [*ORIGIN_COLUMNS, "part_no"],
        options=LARGE_ROW_PARQUET_OPTIONS,
    )
    file_status_df = files_df.join(
        unreadable_df.select(*ORIGIN_COLUMNS, "reason").distinct(),
        ORIGIN_COLUMNS,
        "left",
    )
    reason = col("reason")
    placeholder = when(reason.isNull(), json.dumps({operation: []})).when(
        reason == "no_record_list", "{}"
    )
    return file_status_df.select(*ORIGIN_COLUMNS, placeholder.alias("content"))


def _extract_project_documents(chunks_df: DataFrame) -> DataFrame:
    """Parse each record into a `document`. Invalid records get a `reason` and keep their raw text in `content`."""
    options = {"columnNameOfCorruptRecord": "misfit"}
    parsed = from_json("record_text", f"{SCHEMAS['projects']}, misfit string", options)
    is_corrupt = col("parsed.misfit").isNotNull()
    has_no_id = col("parsed.project_id").isNull()
    reason = when(is_corrupt, "bad_document").when(has_no_id, "no_id")
    return compute_once(explode_record_texts(chunks_df), parsed=parsed).select(
        *ORIGIN_COLUMNS,
        "record_no",
        col("parsed").dropFields("misfit").alias("document"),
        when(reason.isNotNull(), col("record_text")).alias("content"),
        reason.alias("reason"),
    )
