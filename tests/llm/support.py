"""Test helpers for generating synthetic text and for building and checking small DataFrames."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "doc_key text_key record doc found row count words hashes shingles unshared verified cleared stretch first bucket"
    " group prediction ticket turns written cuts seed shard block rank entry day labels segments decision a.b"
).split()


def generate_text(n_words, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_words(text, positions):
    """Return the text with a numeric suffix added to the words at the given positions."""
    return " ".join(
        f"{word}{min(positions)}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def create_df(spark, rows, schema):
    """Create a DataFrame from rows and a DDL schema, coalesced to at most two partitions."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(2)


def with_colliding_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(df):
    assert {tuple(row[name] for name in COLLIDING_COLUMNS) for row in df.collect()} == {
        ("mine",) * len(COLLIDING_COLUMNS)
    }


def assert_matches_sql(result_df, sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)
