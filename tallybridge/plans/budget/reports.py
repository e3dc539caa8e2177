"""Aggregate reports over budget lines."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, substring, when

from tallybridge.functions.json_text import make_struct
from tallybridge.functions.numbers import is_finite
from tallybridge.functions.periods import clean_fiscal_year
from tallybridge.functions.text import first_non_empty, fold_key, or_empty
from tallybridge.operators.keyed import last_per_key, join_lookup
from tallybridge.plans.budget.outturns import AMOUNT_COLUMNS
from tallybridge.plans.mappings.lookups import build_item_lookup
from tallybridge.settings import DEFAULT_OPTION_COMBO, SYNC_INSTANCE
from tallybridge.sources.tables import read_table

MEASURES = ("approved", "release", "expenditure")

# Together with the fiscal year, these columns identify a budget line across snapshots.
LINE_CODE_COLUMNS = [
    "government",
    "vote_code",
    "programme_code",
    "department_code",
    "project_code",
    "budget_output_code",
    "item_code",
]


def outturn_dimension_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    instance: str = SYNC_INSTANCE,
    default_combo: str = DEFAULT_OPTION_COMBO
) -> DataFrame:
    """Sum amounts by data element and option combo, resolving each measure's combo from its mapping's dimensions."""

    def aggregate_measure(measure: str) -> Column:
        return make_struct(
            n_amounts=F.sum(_count_reported_amounts(measure)),
            total=F.sum(_line_total(measure)),
        ).alias(measure)

    def is_measure_attribution(entry: Column) -> Column:
        return (entry["dimension_type"] == "attribution") & (
            fold_key(entry["source_field"]) == col("measure")
        )

    # Pre-aggregate by item to keep the unpivot and join small.
    item_totals = (
        read_table(spark, data_dir, "budget_outturns")
        .groupBy("fiscal_year", "item_code")
        .agg(*map(aggregate_measure, MEASURES))
        .unpivot(["fiscal_year", "item_code"], list(MEASURES), "measure", "tally")
        .filter(col("tally.n_amounts") > 0)
    )
    item_lookup = build_item_lookup(
        read_table(spark, data_dir, "code_mappings"), instance, "dimensions"
    )
    dimension = get(F.filter("dimensions", is_measure_attribution), 0)
    combo = first_non_empty(dimension["category_option_combo"], lit(default_combo))
    return (
        join_lookup(item_totals, item_lookup, "item_code", "inner")
        .groupBy("fiscal_year", "data_element", "measure", combo.alias("option_combo"))
        .agg(
            F.sum("tally.n_amounts").alias("n_amounts"),
            F.sum("tally.total").alias("total"),
        )
    )


def budget_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approved, released and spent amounts per year, vote and programme, from each line's latest snapshot."""
    snapshots = read_table(spark, data_dir, "budget_outturns").select(
        substring(clean_fiscal_year(col("fiscal_year")), 1, 4)
        .cast("int")
        .alias("start_year"),
        *(or_empty(col(code_col)).alias(code_col) for code_col in LINE_CODE_COLUMNS),
        "pulled_at",
        "row_id",
        *(_line_total(measure).alias(measure) for measure in MEASURES),
    )
    with_valid_year = snapshots.filter(col("start_year").isNotNull())
    latest_lines = last_per_key(
        with_valid_year, ["start_year", *LINE_CODE_COLUMNS], ["pulled_at", "row_id"]
    )

    group_columns = ["start_year", "vote_code", "programme_code"]
    grain = when(col("vote_code").isNull(), "year").when(
        col("programme_code").isNull(), "vote"
    )
    released = col("released")
    return (
        latest_lines.groupingSets(
            [group_columns[:1], group_columns[:2], group_columns], *group_columns
        )
        .agg(
            count("*").alias("n_lines"),
            F.sum("approved").alias("approved"),
            F.sum("release").alias("released"),
            F.sum("expenditure").alias("spent"),
        )
        .select(grain.otherwise("programme").alias("grain"), "*")
        .withColumn("absorption", when(released >= 1, col("spent") / released))
    )


def _finite_amounts(measure: str) -> list[Column]:
    amounts = (
        col(name)
        for name, column_measure, _ in AMOUNT_COLUMNS
        if column_measure == measure
    )
    return [when(is_finite(amount), amount).otherwise(0.0) for amount in amounts]


def _line_total(measure: str) -> Column:
    return reduce(operator.add, _finite_amounts(measure))


def _count_reported_amounts(measure: str) -> Column:
    return reduce(
        operator.add, ((amount != 0).cast("int") for amount in _finite_amounts(measure))
    )
