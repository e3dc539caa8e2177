"""Indicator sync: convert quarterly actuals, their explanations and the annual target to data values."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, transform, when

from tallybridge import settings
from tallybridge.functions.expressions import (
    equality_filter,
    element_at_index,
    true_indices,
)
from tallybridge.functions.json_text import make_struct, serialize
from tallybridge.functions.periods import WHOLE_YEAR, fiscal_periods
from tallybridge.functions.text import fold_key
from tallybridge.operators.expand import compute_once, explode_with_position
from tallybridge.operators.keyed import join_lookup
from tallybridge.plans.budget.outturns import (
    enqueue_batches,
    stage_mapped_rows,
    with_skip_reason,
)
from tallybridge.plans.mappings.lookups import (
    build_indicator_lookup,
    require_no_clash,
    build_unit_lookup,
)
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import resolve_output_folder
from tallybridge.storage.quarantine import update_quarantine

# A row's values in delivery order, as (slot, fiscal quarter, value column, reason column).
# The target system tracks cumulative totals; for Q1 that is the quarter's own value.
SLOTS = (
    ("q1", 1, "q1_actual_target", "q1_reason"),
    ("q2", 2, "q2_cum_performance", "q2_reason"),
    ("q3", 3, "q3_cum_performance", "q3_reason"),
    ("q4", 4, "q4_cum_performance", "q4_reason"),
    ("target", WHOLE_YEAR, "target_y1", None),
)


class IndicatorOutput(NamedTuple):
    """A value or comment read from the `text` column, emitted if both it and the `figure` column are non-empty."""

    slot: str
    quarter: int
    kind: str
    figure: str
    text: str


INDICATOR_OUTPUTS = tuple(
    IndicatorOutput(slot, quarter, kind, value_col, text_col)
    for slot, quarter, value_col, reason_col in SLOTS
    for kind, text_col in (("comment", reason_col), ("value", value_col))
    if text_col
)


@dataclass(frozen=True)
class IndicatorCombos:
    """The category combos and options under which the target system stores indicator values."""

    option_combo: str = settings.DEFAULT_OPTION_COMBO
    category_combo: str = settings.INDICATOR_CATEGORY_COMBO
    actual_option: str = settings.INDICATOR_ACTUAL_OPTION
    target_option: str = settings.INDICATOR_TARGET_OPTION


STANDARD_COMBOS = IndicatorCombos()


def map_indicators(
    indicators: DataFrame,
    mappings: DataFrame,
    instance: str = settings.SYNC_INSTANCE,
    source: str = settings.SYNC_SOURCE,
) -> DataFrame:
    """Add `org_unit`, `data_element`, `clean_year` and a skip `reason` for invalid rows.

    Indicator codes are entered manually, so matching ignores case and surrounding whitespace.
    The mappings must have passed `require_no_clash`.
    """
    with_join_key = indicators.withColumn("code_key", fold_key(col("indicator_code")))
    with_units = join_lookup(
        with_join_key, build_unit_lookup(mappings, instance), "vote_code"
    )
    return with_skip_reason(
        join_lookup(with_units, build_indicator_lookup(mappings, source), "code_key")
    )


def explode_indicator_values(
    mapped: DataFrame,
    combos: IndicatorCombos = STANDARD_COMBOS,
    carry: Sequence[str] = ("row_id", "pulled_at"),
) -> DataFrame:
    """Return one 'value' row per non-empty slot, preceded by a 'comment' row if the slot has a reason.

    `seq` numbers the output rows of each source row. `carry` lists the source columns to pass through.
    """
    fields = _output_columns_at(col("place"), combos)
    values = explode_with_position(
        _prepare_reporting_rows(mapped), col("places"), "seq", "place"
    )
    return values.withColumns(fields).select(*carry, "seq", *fields)


def build_batch_payload(combos: IndicatorCombos) -> Column:
    """Serialize the values and comments indexed by a reporting row's `places` to JSON."""

    def build_data_value(index: Column) -> Column:
        fields = _output_columns_at(index, combos)
        return make_struct(
            dataElement=fields["data_element"],
            period=fields["period"],
            orgUnit=fields["org_unit"],
            categoryOptionCombo=fields["option_combo"],
            categoryCombo=fields["category_combo"],
            categoryOption=fields["category_option"],
            **{
                kind: when(fields["kind"] == kind, fields["text"])
                for kind in ("value", "comment")
            },
        )

    return serialize(make_struct(dataValues=transform("places", build_data_value)))


def read_validated_mappings(
    spark: SparkSession, data_dir: str, source: str = settings.SYNC_SOURCE
) -> DataFrame:
    """Read the code mappings. Raises `ConfigurationError` if any of the source's element codes conflict."""
    mappings = read_table(spark, data_dir, "code_mappings")
    require_no_clash(mappings, source)
    return mappings


def indicator_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fiscal_year: str | None = None,
    instance: str = settings.SYNC_INSTANCE,
    source: str = settings.SYNC_SOURCE,
    combos: IndicatorCombos = STANDARD_COMBOS,
    batch_size: int = 50,
) -> DataFrame:
    """Convert indicator rows to data values and comments, and enqueue them in `outbox` in batches.

    Nothing is written if element mappings conflict. Skipped rows stay in the `quarantine` table until they pass
    validation in a later run. Returns the values.
    """
    indicators = read_table(spark, data_dir, "indicator_projections").filter(
        equality_filter(fiscal_year=fiscal_year)
    )
    mapped = map_indicators(
        indicators, read_validated_mappings(spark, data_dir, source), instance, source
    )
    mapped = stage_mapped_rows(
        mapped, indicators, (spec.text for spec in INDICATOR_OUTPUTS)
    )

    output = resolve_output_folder(spark, output_dir)
    required_columns = [
        "row_id",
        "pulled_at",
        "org_unit",
        "data_element",
        "texts",
        "periods",
        "places",
    ]
    enqueue_batches(
        _prepare_reporting_rows(mapped).select(required_columns),
        build_batch_payload(combos),
        batch_size,
        output,
    )
    update_quarantine(mapped, output, "row_id")
    return explode_indicator_values(mapped, combos).drop("pulled_at")


def _prepare_reporting_rows(mapped: DataFrame) -> DataFrame:
    """Return the valid rows with `texts` and `periods` arrays, and the indices of non-empty outputs in `places`."""
    return compute_once(
        mapped.filter(col("reason").isNull()),
        texts=array(*(spec.text for spec in INDICATOR_OUTPUTS)),
        periods=fiscal_periods(col("clean_year")),
        places=true_indices(
            (col(spec.figure) != "") & (col(spec.text) != "")
            for spec in INDICATOR_OUTPUTS
        ),
    )


def _output_columns_at(index: Column, combos: IndicatorCombos) -> dict[str, Column]:
    quarter = element_at_index([spec.quarter for spec in INDICATOR_OUTPUTS], index)
    return {
        "slot": element_at_index([spec.slot for spec in INDICATOR_OUTPUTS], index),
        "kind": element_at_index([spec.kind for spec in INDICATOR_OUTPUTS], index),
        "org_unit": col("org_unit"),
        "data_element": col("data_element"),
        "period": col("periods")[quarter],
        "option_combo": lit(combos.option_combo),
        "category_combo": lit(combos.category_combo).cast("string"),
        "category_option": when(quarter == WHOLE_YEAR, combos.target_option).otherwise(
            combos.actual_option
        ),
        "text": col("texts")[index],
    }
