"""Read tables as Parquet file streams, and replay stored tables as streams."""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.session import configure_session
from tallybridge.sources.schemas import SCHEMAS
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import fresh_folder

FILES_PER_BATCH = 1000

REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession,
    inbox_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox_dir`, using the table's declared schema."""
    reader = configure_session(spark).readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(inbox_dir)


def create_replay_inbox(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[str, int]:
    """Repartition a stored table and write it to a new inbox directory, to backfill a stream.

    Returns the inbox path and the number of files per batch needed to read it in `REPLAY_BATCHES` micro-batches.
    """
    files_per_batch = spark.sparkContext.defaultParallelism
    inbox_dir = fresh_folder(spark).path
    read_table(spark, data_dir, table_name).repartition(
        REPLAY_BATCHES * files_per_batch
    ).write.parquet(inbox_dir)
    return inbox_dir, files_per_batch
