"""Aggregate facility reports along the org unit hierarchy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    sort_array,
    struct,
    transform_values,
    when,
)

from tallybridge.functions import paths, variants
from tallybridge.functions.numbers import is_finite
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import last_per_key, join_lookup
from tallybridge.plans.hierarchy.tree import join_units_to_districts
from tallybridge.plans.mappings.lookups import build_value_key_lookup
from tallybridge.plans.submissions.requests import (
    HEADER_FIELDS,
    validate_requests,
    filter_queued,
    get_valid_headers,
)
from tallybridge.settings import DISTRICT_LEVEL, FACILITY_LEVEL
from tallybridge.sources.tables import read_table


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of open facilities that submitted a valid report, per district, data set and period."""
    units = read_table(spark, data_dir, "org_units")
    level = col("hierarchy_level")
    open_facilities = units.filter((level == FACILITY_LEVEL) & ~col("deleted"))
    facilities = (
        join_units_to_districts(open_facilities, units.filter(level == DISTRICT_LEVEL))
        .filter(col("path") != col("district_path"))
        .select("district_id", col("uid").alias("org_unit"))
    )
    expected_counts = facilities.groupBy("district_id").agg(
        count("*").alias("n_expected")
    )
    reports = (
        get_valid_headers(read_table(spark, data_dir, "submissions"))
        .groupBy(*HEADER_FIELDS)
        .count()
    )
    reported_counts = (
        join_lookup(reports, facilities.distinct(), "org_unit", "inner")
        .groupBy("district_id", "data_set", "period")
        .agg(count("*").alias("n_reported"), F.sum("count").alias("n_submissions"))
    )
    return (
        join_lookup(reported_counts, expected_counts, "district_id")
        .select(
            "district_id",
            "data_set",
            "period",
            "n_expected",
            "n_reported",
            "n_submissions",
        )
        .withColumn("completeness", col("n_reported") / col("n_expected"))
    )


def hierarchy_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the numeric values in each unit's latest reports to district, region and country totals."""

    def parse_number(_: Column, value: Column) -> Column:
        tagged_number = variants.tagged_number_text(value).try_cast("double")
        return coalesce(
            variants.number(value), when(is_finite(tagged_number), tagged_number)
        )

    numbers = transform_values("data_values", parse_number)
    requests = filter_queued(
        validate_requests(read_table(spark, data_dir, "submissions"))
    )
    reports = compute_once(requests, numbers=numbers).select(
        *HEADER_FIELDS, "received_at", "submission_id", "numbers"
    )
    latest = last_per_key(
        reports, list(HEADER_FIELDS), ["received_at", "submission_id"]
    )

    with_ancestors = join_lookup(
        latest,
        _build_ancestor_lookup(read_table(spark, data_dir, "org_units")),
        "org_unit",
        "inner",
    )
    values = with_ancestors.select(
        "above", "period", explode("numbers").alias("code", "number")
    ).dropna(subset="number")
    mapped = join_lookup(
        values,
        build_value_key_lookup(read_table(spark, data_dir, "code_mappings")),
        "code",
        "inner",
    )
    # Pre-aggregate by ancestor set (i.e. by district) so that only the subtotals are exploded.
    return (
        mapped.groupBy("above", "data_element", "period")
        .agg(count("*").alias("n_values"), F.sum("number").alias("total"))
        .select("*", inline("above"))
        .groupBy("unit_id", "data_element", "period", "hierarchy_level")
        .agg(F.sum("n_values").alias("n_values"), F.sum("total").alias("total"))
    )


def _build_ancestor_lookup(units: DataFrame) -> DataFrame:
    """Map each uid (`org_unit`) to an array (`above`) of the units on its path at district level or higher."""
    rollup_units = units.filter(
        col("hierarchy_level").between(1, DISTRICT_LEVEL)
    ).select("uid", "unit_id", "hierarchy_level")
    segments = units.select(
        col("uid").alias("org_unit"), explode(paths.pieces(col("path"))).alias("uid")
    )
    ancestors = sort_array(collect_set(struct("unit_id", "hierarchy_level")))
    return (
        join_lookup(segments, rollup_units, "uid", "inner")
        .groupBy("org_unit")
        .agg(ancestors.alias("above"))
    )
