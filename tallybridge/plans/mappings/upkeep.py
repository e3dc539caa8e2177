"""Reports that help operators keep the mapping table complete and unambiguous."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, lower, struct, when

from tallybridge.errors import ConfigurationError
from tallybridge.functions.expressions import equality_filter
from tallybridge.functions.text import fold_key
from tallybridge.operators.expand import explode_with_position
from tallybridge.operators.keyed import first_per_key, join_lookup
from tallybridge.operators.nearest import find_nearest_texts
from tallybridge.operators.paging import with_total_count
from tallybridge.plans.mappings.lookups import (
    find_conflicting_codes,
    build_indicator_lookup,
    filter_item_mappings,
    build_unit_lookup,
)
from tallybridge.settings import SYNC_INSTANCE, SYNC_SOURCE
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import checkpoint


def mapping_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate data element codes, ignoring case and surrounding whitespace. A single duplicate fails a sync."""
    return find_conflicting_codes(read_table(spark, data_dir, "code_mappings"))


def search_mappings(
    spark: SparkSession, data_dir: str, *, filters: Mapping[str, str] | None = None
) -> DataFrame:
    """List mappings whose string columns equal all `filters`, one row per dimension, with the total mapping count."""
    mappings = read_table(spark, data_dir, "code_mappings")
    filters = filters or {}
    if unknown := set(filters) - {
        name for name, data_type in mappings.dtypes if data_type == "string"
    }:
        raise ConfigurationError(
            f"mappings have no text fields named {sorted(unknown)}"
        )
    matching = mappings.filter(equality_filter(**filters))
    exploded = explode_with_position(
        matching, col("dimensions"), "dimension_no", "dimension", keep_empty=True
    ).select(
        "mapping_id",
        "dimension_no",
        "code",
        "name",
        "dataelement",
        "dimension.source_field",
        "dimension.dimension_type",
        col("dimension.category_option_combo").alias("dimension_combo"),
    )
    return with_total_count(exploded, matching)


def mapping_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data element mappings used by the budget syncs."""
    filters = {"what": "de", "instance_name": SYNC_INSTANCE, "source_name": SYNC_SOURCE}
    return search_mappings(spark, data_dir, filters=filters)


def unmapped_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    instance: str = SYNC_INSTANCE,
    source: str = SYNC_SOURCE,
) -> DataFrame:
    """List the unmapped source codes that the syncs skip, with the number of affected rows per code."""
    mappings = read_table(spark, data_dir, "code_mappings")
    source_codes = [
        _unpivot_codes_by_feed(
            read_table(spark, data_dir, "budget_outturns"),
            outturn_vote="vote_code",
            outturn_item="item_code",
        ),
        _unpivot_codes_by_feed(
            read_table(spark, data_dir, "indicator_projections"),
            indicator_vote="vote_code",
            indicator_code="indicator_code",
        ),
        _unpivot_codes_by_feed(
            read_table(spark, data_dir, "projects"),
            project_org="organization.parent.code",
        ),
    ]
    mapped_codes = [
        _unpivot_codes_by_feed(
            build_unit_lookup(mappings, instance),
            outturn_vote="vote_code",
            indicator_vote="vote_code",
            project_org="vote_code",
        ),
        _unpivot_codes_by_feed(
            filter_item_mappings(mappings, instance), outturn_item="code"
        ),
        _unpivot_codes_by_feed(
            build_indicator_lookup(mappings, source), indicator_code="code_key"
        ),
    ]
    lookup_key = when(col("feed") == "indicator_code", fold_key(col("code"))).otherwise(
        col("code")
    )
    return (
        reduce(DataFrame.unionByName, source_codes)
        .groupBy("feed", "code")
        .agg(count("*").alias("n_rows"))
        .withColumn("key", lookup_key)
        .join(
            reduce(DataFrame.unionByName, mapped_codes).toDF("feed", "key"),
            ["feed", "key"],
            "left_anti",
        )
        .drop("key")
    )


def mapping_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    instance: str = SYNC_INSTANCE,
    n_choices: int = 3,
) -> DataFrame:
    """Suggest mappings for each unmapped budget item by fuzzy matching its most frequent description to their names."""
    candidates = filter_item_mappings(
        read_table(spark, data_dir, "code_mappings"), instance
    )
    descriptions = get_most_frequent_descriptions(
        read_table(spark, data_dir, "budget_outturns")
    )
    unmapped = descriptions.join(
        candidates.select(col("code").alias("item_code")), "item_code", "left_anti"
    )
    queries = checkpoint(unmapped.withColumn("text", lower("description")))
    candidate_names = candidates.select(
        col("mapping_id").alias("candidate_id"), lower("name").alias("candidate")
    )
    matches = find_nearest_texts(queries, candidate_names, n_choices).withColumnRenamed(
        "candidate_id", "mapping_id"
    )
    suggestions = join_lookup(
        matches,
        candidates.select("mapping_id", col("code").alias("suggested_code")),
        "mapping_id",
    )
    return join_lookup(queries, suggestions, "text", "inner").select(
        "item_code",
        "choice_no",
        "description",
        "mapping_id",
        "suggested_code",
        "distance",
    )


def get_most_frequent_descriptions(outturns: DataFrame) -> DataFrame:
    """Return the most frequent non-empty `description` per item code. Ties go to the one that sorts first."""
    description_counts = (
        outturns.filter((col("item_code") != "") & (col("item_description") != ""))
        .groupBy("item_code", col("item_description").alias("description"))
        .agg((-count("*")).alias("rarity"))
    )
    return first_per_key(
        description_counts, ["item_code"], ["rarity", "description"]
    ).drop("rarity")


def _unpivot_codes_by_feed(df: DataFrame, **code_columns: str) -> DataFrame:
    """Unpivot `code_columns` in a single scan, producing one (`feed`, `code`) row per input row and feed."""

    def to_struct(feed: str, column: str) -> Column:
        return struct(lit(feed).alias("feed"), col(column).alias("code"))

    return df.select(
        inline(
            array(*(to_struct(feed, column) for feed, column in code_columns.items()))
        )
    )
