"""Export the mapping table in the same format used for imports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybridge.plans.mappings.uploads import FILE_COLUMNS, FILE_TO_TABLE_COLUMNS
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import Folder, resolve_output_folder
from tallybridge.storage.tables import publish

# RFC 4180 quoting. Spark's defaults would trim cells, escape with backslashes, rewrite line breaks
# and drop a NUL before a quote.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is not splittable across tasks, and this is roughly a spreadsheet's row limit.
ROWS_PER_FILE = 1_000_000


def to_export_rows(mappings: DataFrame) -> DataFrame:
    """Select the mapping columns under their export names, replacing nulls with ''."""
    return mappings.select(
        *(
            col(FILE_TO_TABLE_COLUMNS.get(name, name)).alias(name)
            for name in FILE_COLUMNS
        )
    ).fillna("")


def write_export(df: DataFrame, folder: Folder) -> None:
    """Write the rows as CSV to `mappings`, and a header-only file to `template`."""
    for name, output_df in (("mappings", df), ("template", df.limit(0))):
        output_df.write.options(
            **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
        ).csv((folder / name).path)


def read_export(folder: Folder) -> DataFrame:
    """Read the exported mappings from `folder`."""
    schema = ", ".join(f"{name} string" for name in FILE_COLUMNS)
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv((folder / "mappings").path).fillna("")


def mapping_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all mappings and an empty template for editing, and return the rows read back from the export.

    Each export writes a new version to `output_dir/export`, which supersedes the previous one once complete.
    """
    export_df = to_export_rows(read_table(spark, data_dir, "code_mappings"))
    return read_export(
        publish(
            resolve_output_folder(spark, output_dir) / "export",
            lambda folder: write_export(export_df, folder),
        )
    )
