"""Cache each fiscal year's full indicator pull in one JSON file, as a fallback for source outages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    regexp_replace,
    sha2,
    substring,
)

from tallybridge.functions import variants
from tallybridge.functions.json_text import quote
from tallybridge.plans.budget.scans import INDICATOR_FIELDS, INDICATOR_FIGURES
from tallybridge.session import configure_session
from tallybridge.sources.json_files import explode_parsed_records
from tallybridge.sources.large_json import ORIGIN_COLUMNS, list_files, split_files
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import (
    LARGE_ROW_PARQUET_OPTIONS,
    Folder,
    resolve_output_folder,
)
from tallybridge.storage.json_documents import write_record_files
from tallybridge.storage.ledgers import append_new
from tallybridge.storage.tables import Table

OPERATION = "indicatorProjections"


def year_file_name(fiscal_year: Column) -> Column:
    """Build a file name from the sanitized year and a hash that distinguishes raw values, including null and ''."""
    sanitized_year = substring(regexp_replace(fiscal_year, "[^A-Za-z0-9-]", "_"), 1, 24)
    digest = substring(sha2(coalesce(quote(fiscal_year), lit("null")), 256), 1, 16)
    return concat(concat_ws("_", lit(OPERATION), sanitized_year, digest), lit(".json"))


def cache_years(indicators_df: DataFrame, cache: Folder) -> None:
    """Write the indicator rows of each uncached fiscal year, ordered by `row_id`."""
    cache.touch("_CACHE")
    with_file_name_df = indicators_df.withColumn(
        "file_name", year_file_name(col("fiscal_year"))
    )
    uncached_df = with_file_name_df.filter(
        ~col("file_name").isin([name for name, _, _ in cache.listing()])
    )
    if not uncached_df.isEmpty():
        json_fields = {
            field: quote(col(INDICATOR_FIGURES.get(name, name)))
            for name, field in INDICATOR_FIELDS.items()
        }
        write_record_files(
            uncached_df,
            cache,
            OPERATION,
            {"Row_ID": col("row_id").cast("string"), **json_fields},
        )


def load_year_cache(
    spark: SparkSession, cache_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all cached records into the `indicator_records` table, reading only the cache files.

    Supports files of any size, in either envelope format, compact or pretty-printed. A truncated or malformed file
    yields no records and is written to `quarantine` in full. Each record includes its position in the file
    (`record_no`) and the file's record count (`n_records`).
    """
    cache = Folder(configure_session(spark), cache_dir)
    output = resolve_output_folder(spark, output_dir)
    chunks_df, unreadable_df = split_files(cache, list_files(cache), OPERATION)
    # Spark's readers skip zero-byte files, so quarantine them explicitly.
    if empty_files := [
        name
        for name, n_bytes, _ in cache.listing()
        if name.endswith(".json") and not n_bytes
    ]:
        origins_df = spark.range(1).select(
            explode(lit([(cache / name).uri() for name in empty_files])).alias("origin")
        )
        empty_files_df = origins_df.selectExpr(
            "*", "1 AS part_no", "'' AS content", "'not_json' AS reason"
        )
        unreadable_df = unreadable_df.unionByName(
            empty_files_df, allowMissingColumns=True
        )
    append_new(
        unreadable_df,
        output / "quarantine",
        [*ORIGIN_COLUMNS, "part_no"],
        options=LARGE_ROW_PARQUET_OPTIONS,
    )

    record = col("record")
    fiscal_year, *string_cols = (
        variants.get_string(record, field).alias(name)
        for name, field in INDICATOR_FIELDS.items()
    )
    row_id = variants.get_integer(record, "Row_ID").alias("row_id")
    records_df = explode_parsed_records(chunks_df).select(
        row_id, fiscal_year, "record_no", "n_records", *string_cols
    )
    return Table(output / "indicator_records").replace(records_df)


def year_snapshot_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each fiscal year's indicator rows to one JSON file in `cache`, then load all records from the cache.

    An already cached year is not rewritten, even if it has new rows; delete its file to refresh it.
    """
    output = resolve_output_folder(spark, output_dir)
    cache_years(read_table(spark, data_dir, "indicator_projections"), output / "cache")
    return load_year_cache(spark, (output / "cache").path, output.path)
