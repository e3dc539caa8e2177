"""Parse uploaded mapping files, resolving columns from each file's own header."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    exists,
    get,
    lit,
    reverse,
    size,
    transform,
    when,
)

from tallybridge.functions import delimited
from tallybridge.functions.expressions import size_or_zero
from tallybridge.functions.text import fold_key, non_empty, or_empty
from tallybridge.operators.expand import compute_once, explode_with_position

# The header of a mapping file, in export order.
FILE_COLUMNS = (
    "code",
    "what",
    "name",
    "description",
    "dataset",
    "dataelement",
    "category_option_combo",
    "category_option",
    "category_combo",
    "instance_name",
    "source_name",
    "source_orgunit",
    "destination_orgunit",
)

# The only column with a different name in the mapping table.
FILE_TO_TABLE_COLUMNS = {"destination_orgunit": "dest_orgunit"}


@dataclass(frozen=True)
class UploadFormat:
    """An upload type, the columns to read from it, and whether its records may differ in length."""

    kind: str
    columns: tuple[str, ...]
    ragged: bool


CSV = UploadFormat(
    "mapping_csv", FILE_COLUMNS[: FILE_COLUMNS.index("source_orgunit")], ragged=False
)
# Spreadsheets omit a row's trailing empty cells.
SHEET = UploadFormat("mapping_sheet", FILE_COLUMNS, ragged=True)


def parse_uploads(files: DataFrame, upload_format: UploadFormat) -> DataFrame:
    """Add each file's normalized `header`, its `records` as arrays of cells, and its rejection `reason`, if any."""
    content, lines = col("content"), col("lines")
    parsed = compute_once(
        files,
        lines=when(
            delimited.has_valid_quoting(content),
            transform(delimited.records(content), delimited.cells),
        ),
    )
    header = get(lines, 0)
    reason = when(content.isNotNull() & lines.isNull(), "bad_quoting").when(
        size_or_zero(lines) == 0, "no_header"
    )
    if not upload_format.ragged:
        reason = reason.when(
            exists(lines, lambda cells: size(cells) != size(header)), "ragged_record"
        )
    return parsed.withColumns(
        {
            "header": transform(header, fold_key),
            "records": F.slice(lines, 2, size_or_zero(lines)),
            "reason": reason,
        }
    ).drop("lines")


def explode_mapping_records(
    valid_files: DataFrame, upload_format: UploadFormat, *extra_columns: str
) -> DataFrame:
    """Explode valid files to one row per record: `file_id`, `record_no`, mapping table columns and `extra_columns`."""

    def find_position(name: Column) -> Column:
        # Search from the end so a duplicate name resolves to its last occurrence and a missing one is out of bounds.
        return (size("header") - array_position(reverse("header"), name)).cast("int")

    def get_cell(index: int, name: str) -> Column:
        value = get("cells", col("positions")[index])
        return (non_empty if name == "category_option_combo" else or_empty)(
            value
        ).alias(FILE_TO_TABLE_COLUMNS.get(name, name))

    with_positions = compute_once(
        valid_files,
        positions=transform(lit(list(upload_format.columns)), find_position),
    )
    return (
        explode_with_position(with_positions, col("records"), "record_no", "cells")
        .withColumn("cells", F.slice("cells", 1, size("header")))
        .select(
            "file_id",
            "record_no",
            *(
                get_cell(index, name)
                for index, name in enumerate(upload_format.columns)
            ),
            *extra_columns
        )
    )
