"""Approximate monitoring metrics, computed from sketches whose size is independent of the submission count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tallybridge.functions.dates import month_start, seconds_between
from tallybridge.plans.submissions.replies import read_result_events
from tallybridge.plans.submissions.requests import (
    get_valid_headers,
    deduplicate_submissions,
)
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import resolve_output_folder
from tallybridge.storage.tables import Table

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_monthly_sketches(requests: DataFrame) -> DataFrame:
    """Count requests and build a HyperLogLog sketch of the reporting org units (`units`) per data set and month."""
    return requests.groupBy(
        "data_set", month_start(col("received_at")).alias("month_start")
    ).agg(
        count("*").alias("n_submissions"),
        hll_sketch_agg("org_unit", SKETCH_BITS).alias("units"),
    )


def estimate_reporting_units(sketches: DataFrame) -> DataFrame:
    """Merge sketches into estimates per data set and month, plus an all-months rollup with a null `month_start`."""
    return sketches.groupingSets(
        [["data_set", "month_start"], ["data_set"]], "data_set", "month_start"
    ).agg(
        F.sum("n_submissions").alias("n_submissions"),
        hll_sketch_estimate(hll_union_agg("units")).alias("approx_units"),
    )


def approx_reporting_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct reporting units per data set, and write the monthly sketches to `unit_sketches`."""
    sketches = build_monthly_sketches(
        get_valid_headers(read_table(spark, data_dir, "submissions"))
    )
    return estimate_reporting_units(
        Table(resolve_output_folder(spark, output_dir) / "unit_sketches").replace(
            sketches
        )
    )


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sender's median and tail latency, in seconds from a submission's receipt to its first result."""
    submissions = deduplicate_submissions(
        read_table(spark, data_dir, "submissions").drop("body")
    )
    first_results = (
        read_result_events(spark, data_dir)
        .groupBy("submission_id")
        .agg(F.min("event_at").alias("answered_at"))
    )
    latency = seconds_between(col("received_at"), col("answered_at")).cast("double")
    quantiles = percentile_approx(latency, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        submissions.join(first_results, "submission_id")
        .groupBy("sender")
        .agg(
            count("*").alias("n_submissions"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
