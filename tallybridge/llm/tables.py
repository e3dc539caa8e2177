"""Corpus tables, each stored as a Parquet file or directory `<name>.parquet` under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.session import configure_session
from tallybridge.storage.folders import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet((Folder(spark, data_dir) / f"{table_name}.parquet").path)
    )
