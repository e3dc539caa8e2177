"""Read input tables from a data folder, preferring a table published by a job as `<name>` over `<name>.parquet`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallybridge.session import configure_session
from tallybridge.sources.schemas import LOG_TABLES, SCHEMAS
from tallybridge.storage.dated_tables import DatePartitionedTable
from tallybridge.storage.folders import Folder
from tallybridge.storage.tables import Table

# Sort key for records across all landed files; a higher value means a later record.
RECORD_POSITION_COLUMNS = ["file_id", "record_no"]


class DataFolders(str):
    """A search path of data folders, usable as any `data_dir`. A table is read from the first folder that has it.

    The string value is the first folder's path. Paths are literal: no character has a special meaning.
    """

    paths: tuple[str, ...]

    def __new__(cls, *data_dirs: str) -> "DataFolders":
        folders = super().__new__(cls, data_dirs[0])
        folders.paths = tuple(
            path
            for data_dir in data_dirs
            for path in getattr(data_dir, "paths", [data_dir])
        )
        return folders


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Read the current rows of a table, with its declared columns.

    `since` and `until` enable partition pruning on date-partitioned logs, skipping submissions from other days along
    with all their events. They have no other effect and do not replace a row filter.
    """
    table = find_table(configure_session(spark), data_dir, table_name)
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    if isinstance(table, DatePartitionedTable):
        return table.read(since, until).select(columns)
    if isinstance(table, Table):
        return table.read().select(columns)
    return spark.read.schema(SCHEMAS[table_name]).parquet(table.path)


def find_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DatePartitionedTable | Table | Folder:
    """Resolve a table name to the published table or plain Parquet folder that `read_table` reads."""
    for folder in (Folder(spark, path) for path in DataFolders(data_dir).paths):
        published_table = Table(folder / table_name)
        parquet_folder = folder / f"{table_name}.parquet"
        if (
            table_name in LOG_TABLES
            and (log_table := get_log_table(folder, table_name)).exists()
        ):
            return log_table
        if published_table.exists():
            return published_table
        if parquet_folder.exists():
            break
    return parquet_folder


def get_log_table(folder: Folder, table_name: str) -> DatePartitionedTable:
    """Return one of the two date-partitioned delivery log tables."""
    schema, timestamp_column = LOG_TABLES[table_name]
    return DatePartitionedTable(
        folder / table_name, schema, "submission_id", timestamp_column
    )


def overlay_data_folders(output: Folder, data_dir: str) -> DataFolders:
    """Return a search path in which tables published in `output` take precedence over those in `data_dir`."""
    return DataFolders(output.path, data_dir)


def read_landed_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the landed files of the given kind."""
    return read_table(spark, data_dir, "landed_files").filter(col("kind") == kind)


def align_to_schema(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Select exactly the columns of `target_df` from `df`, filling missing columns with nulls."""
    missing_fields = (
        field for field in target_df.schema if field.name not in df.columns
    )
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    ).select(target_df.columns)
