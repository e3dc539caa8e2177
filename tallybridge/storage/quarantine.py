"""Quarantine the rows and files that a job cannot process, along with the rejection reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallybridge.operators.membership import filter_new_rows
from tallybridge.storage.folders import Folder, checkpoint
from tallybridge.storage.ledgers import append_new
from tallybridge.storage.tables import Table


def quarantine_rows(
    df: DataFrame, output: Folder, key: str, columns: Sequence[str]
) -> None:
    """Append `columns` of the rows with a non-null `reason` to `output/quarantine`, once per key and reason."""
    rejected_df = df.filter(col("reason").isNotNull()).select(*columns, "reason")
    append_new(rejected_df, output / "quarantine", [key, "reason"])


def update_quarantine(validated_df: DataFrame, output: Folder, key: str) -> None:
    """Update the `output/quarantine` table with a run's validation results.

    Each input row has its `key` and, if the run skipped it, a `reason` and its original columns in the struct
    `skipped`. Skipped rows are upserted with the current `run_no`, keeping their initial reason as `first_reason`.
    The other input rows are removed from quarantine, and rows that the run did not process are left unchanged.
    """
    table = Table(output / "quarantine")
    run_no = lit(table.next_version_no()).alias("run_no")
    skipped_df = validated_df.filter(col("reason").isNotNull()).select(
        "skipped.*", "reason", run_no
    )
    if not table.exists():
        table.replace(skipped_df.withColumn("first_reason", col("reason")))
        return
    existing_df = table.read()
    joined_df = skipped_df.join(existing_df.select(key, "first_reason"), key, "left")
    updated_df = joined_df.withColumn(
        "first_reason", coalesce("first_reason", "reason")
    )
    table.replace(
        filter_new_rows(existing_df, validated_df, [key]).unionByName(updated_df)
    )


def quarantine_files(parsed_df: DataFrame, output: Folder) -> DataFrame:
    """Quarantine files that have a `reason`, with their full content, and return the rest. Parsing runs only once."""
    is_rejected = col("reason").isNotNull()
    files_df = checkpoint(
        parsed_df.withColumn("content", when(is_rejected, col("content")))
    )
    quarantine_rows(
        files_df, output, "file_id", ["file_id", "landed_at", "kind", "content"]
    )
    return files_df.filter(~is_rejected)
