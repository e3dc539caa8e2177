"""Parse the budget system's snapshots into tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    regexp_extract,
    substring,
    when,
)

from tallybridge.functions import variants
from tallybridge.functions.expressions import equality_filter, map_lookup
from tallybridge.functions.numbers import integer_text, is_finite
from tallybridge.functions.periods import WHOLE_YEAR, fiscal_periods
from tallybridge.functions.text import first_non_empty, fold_key
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import last_per_key
from tallybridge.plans.budget.indicators import (
    SLOTS,
    explode_indicator_values,
    map_indicators,
    read_validated_mappings,
)
from tallybridge.plans.budget.outturns import map_budget_lines
from tallybridge.settings import (
    DEFAULT_OPTION_COMBO,
    MEASURE_OPTION_COMBOS,
    SYNC_INSTANCE,
)
from tallybridge.sources.json_files import (
    explode_parsed_records,
    read_snapshots,
    extract_fiscal_year,
)
from tallybridge.sources.tables import RECORD_POSITION_COLUMNS, read_table
from tallybridge.storage.folders import checkpoint, resolve_output_folder
from tallybridge.storage.quarantine import quarantine_files
from tallybridge.storage.tables import Table

GOVERNMENTS = {"centralOutturns": "central", "localOutturns": "local"}

# Output column -> source record field.
OUTTURN_CODES = {
    "fiscal_year": "Fiscal_Year",
    "vote_code": "Vote_Code",
    "item_code": "Item_Code",
}
INDICATOR_FIELDS = {
    "fiscal_year": "Fiscal_Year",
    "vote_code": "Vote_Code",
    "indicator_code": "Indicator_Code",
    "target_y1": "Target_Y1",
    "q1_value": "Q1_Actual_Target",
    "q1_reason": "Q1_Reason_For_Variation",
    "q2_value": "Q2_Cum_Performance",
    "q2_reason": "Q2_Reason_For_Variation",
    "q3_value": "Q3_Cum_Performance",
    "q3_reason": "Q3_Reason_For_Variation",
    "q4_value": "Q4_Cum_Performance",
    "q4_reason": "Q4_Reason_For_Variation",
}
OUTCOME_FIELDS = {
    "fiscal_year": "Fiscal_Year",
    "programme_code": "Programme_Code",
    "indicator_code": "Programme_Outcome_Indicator_Code",
    "target_y1": "Target_Y1",
    "q2_actual": "Q2_Actual",
    "q2_reason": "Q2_Reason_For_Variation",
    "q4_actual": "Q4_Actual",
    "q4_reason": "Q4_Reason_For_Variation",
}

# Snapshot value column -> corresponding column in the pulled indicator rows.
INDICATOR_FIGURES = {f"{slot}_value": value_col for slot, _, value_col, _ in SLOTS}

_QUARTER_FIELD = r"(?is)\AQ([1-4])[_-]?(.*)"
_ANNUAL_FIELD = r"(?i)\AApprovedBudget\z"


def outturn_records(snapshots_df: DataFrame) -> DataFrame:
    """Parse central and local records into a common schema. Local files use Q1_Release instead of Q1Release, etc."""
    record = col("record")
    government = map_lookup(GOVERNMENTS, col("operation"))

    def extract_amount(quarter: int, measure: str) -> Column:
        local_value, central_value = (
            variants.get_path(record, f"Q{quarter}{separator}{measure}")
            for separator in ("_", "")
        )
        return variants.number(
            when(government == "local", local_value).otherwise(central_value)
        )

    return explode_parsed_records(snapshots_df).select(
        "file_id",
        "record_no",
        government.alias("government"),
        *_extract_string_fields(OUTTURN_CODES),
        variants.number(record, "ApprovedBudget").alias("approved_budget"),
        variants.number(record, "RevisedBudget").alias("revised_budget"),
        *(
            extract_amount(quarter, measure).alias(f"q{quarter}_{measure.lower()}")
            for quarter in (1, 2, 3, 4)
            for measure in ("Release", "Expenditure")
        ),
    )


def outturn_snapshot_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fiscal_year: str | None = None,
    vote: str | None = None,
) -> DataFrame:
    """Load central and local outturn snapshots into the `outturn_records` table, quarantining unreadable files."""
    output = resolve_output_folder(spark, output_dir)
    records_df = outturn_records(
        quarantine_files(read_snapshots(spark, data_dir, GOVERNMENTS), output)
    )
    return Table(output / "outturn_records").replace(
        records_df.filter(equality_filter(fiscal_year=fiscal_year, vote_code=vote))
    )


def indicator_snapshot_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read indicator snapshots and flag the latest readable one per fiscal year, which is the one a sync would use."""
    snapshots_df = read_snapshots(spark, data_dir, ["indicatorProjections"])
    readable_df = quarantine_files(
        snapshots_df, resolve_output_folder(spark, output_dir)
    )
    file_metadata_df = readable_df.select(
        "file_id", "landed_at", extract_fiscal_year().alias("year")
    )
    latest_df = last_per_key(file_metadata_df, ["year"], ["landed_at", "file_id"])
    flagged_df = readable_df.join(
        latest_df.select("file_id", lit(True).alias("is_current")), "file_id", "left"
    )
    records_df = explode_parsed_records(flagged_df.fillna({"is_current": False}))
    return records_df.select(
        "file_id", "record_no", "is_current", *_extract_string_fields(INDICATOR_FIELDS)
    )


def indicator_snapshot_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    instance: str = SYNC_INSTANCE,
) -> DataFrame:
    """Convert the records of each year's current indicator snapshot to data values, as the sync does with pulled rows.

    This is a fallback for when the budget system is unreachable.
    """
    current_df = indicator_snapshot_scan(spark, data_dir, output_dir).filter(
        "is_current"
    )
    indicators_df = current_df.withColumnsRenamed(INDICATOR_FIGURES)
    mapped_df = map_indicators(
        indicators_df, read_validated_mappings(spark, data_dir), instance
    )
    return explode_indicator_values(mapped_df, carry=RECORD_POSITION_COLUMNS)


def outcome_snapshot_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read programme outcome snapshots into one row per indicator, with its target and half-year results."""
    snapshots_df = read_snapshots(spark, data_dir, ["outcomeProjections"])
    readable_df = quarantine_files(
        snapshots_df, resolve_output_folder(spark, output_dir)
    )
    return explode_parsed_records(readable_df).select(
        "file_id", "record_no", *_extract_string_fields(OUTCOME_FIELDS)
    )


def budget_code_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the `votes` and `budget_outputs` tables from their snapshots, with a budget line count per code."""
    is_vote = col("operation") == "votes"

    def extract_string(suffix: str) -> Column:
        vote_value, budget_output_value = (
            variants.get_path(col("record"), f"{prefix}_{suffix}")
            for prefix in ("Vote", "Budget_Output")
        )
        return variants.get_string(
            when(is_vote, vote_value).otherwise(budget_output_value)
        )

    key_cols = ["operation", "code"]
    order_cols = ["landed_at", "file_id", "record_no"]
    records_df = explode_parsed_records(
        read_snapshots(spark, data_dir, ["votes", "budgetOutputs"])
    )
    entries_df = records_df.select(
        "operation",
        *order_cols,
        extract_string("Code").alias("code"),
        extract_string("Name").alias("name"),
    )
    latest_df = last_per_key(
        entries_df.filter(col("code") != ""), key_cols, order_cols, n_records=count("*")
    ).drop(*order_cols)
    line_counts_df = (
        read_table(spark, data_dir, "budget_outturns")
        .select(
            col("vote_code").alias("votes"),
            col("budget_output_code").alias("budgetOutputs"),
        )
        .unpivot([], ["votes", "budgetOutputs"], *key_cols)
        .groupBy(*key_cols)
        .agg(count("*").alias("n_budget_lines"))
    )
    codes_df = checkpoint(
        latest_df.join(line_counts_df, key_cols, "left").fillna({"n_budget_lines": 0})
    )

    output = resolve_output_folder(spark, output_dir)
    Table(output / "votes").replace(codes_df.filter(is_vote).drop("operation"))
    Table(output / "budget_outputs").replace(
        codes_df.filter(~is_vote).drop("operation")
    )
    return codes_df


def outturn_pattern_values(
    spark: SparkSession,
    data_dir: str,
    *,
    instance: str = SYNC_INSTANCE,
    combos: Mapping[str, str] = MEASURE_OPTION_COMBOS,
    default_combo: str = DEFAULT_OPTION_COMBO,
) -> DataFrame:
    """Convert the quarter-prefixed numeric fields and approved budget of raw outturn records to data values.

    Fields are matched by name pattern, so new measures from the budget system are sent without a schema change.
    Unlike the outturn sync, this keeps zeros and uses the fiscal year that the file was fetched for.
    """
    snapshots_df = compute_once(
        read_snapshots(spark, data_dir, GOVERNMENTS), fiscal_year=extract_fiscal_year()
    )
    record, field = col("record"), col("field")
    lines_df = compute_once(
        explode_parsed_records(snapshots_df),
        vote_code=variants.get_string(record, "Vote_Code"),
        item_code=variants.get_string(record, "Item_Code"),
    )
    mapped_df = map_budget_lines(
        lines_df, read_table(spark, data_dir, "code_mappings"), instance
    )
    valid_df = mapped_df.filter(col("reason").isNull())
    fields_df = valid_df.select(
        "*", explode(variants.members(record)).alias("field", "raw")
    )

    is_annual = field.rlike(_ANNUAL_FIELD)
    amounts_df = compute_once(
        fields_df.filter(is_annual | field.rlike(_QUARTER_FIELD)),
        amount=variants.number(col("raw")),
        quarter=when(is_annual, WHOLE_YEAR).otherwise(
            substring(field, 2, 1).try_cast("int")
        ),
        measure=when(is_annual, "approved").otherwise(
            fold_key(regexp_extract(field, _QUARTER_FIELD, 2))
        ),
    )
    return amounts_df.filter(is_finite(col("amount"))).select(
        "file_id",
        "record_no",
        "field",
        "measure",
        "org_unit",
        "data_element",
        fiscal_periods(col("clean_year"))[col("quarter")].alias("period"),
        first_non_empty(map_lookup(combos, col("measure")), lit(default_combo)).alias(
            "option_combo"
        ),
        integer_text(col("amount")).alias("value"),
    )


def _extract_string_fields(fields: Mapping[str, str]) -> list[Column]:
    record = col("record")
    return [
        variants.get_string(record, field).alias(name) for name, field in fields.items()
    ]
