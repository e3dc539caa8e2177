"""Outturn sync: unpivot wide budget lines into quarterly and annual data values."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallybridge.functions.dates import epoch_micros
from tallybridge.functions.expressions import (
    chunk_no,
    equality_filter,
    element_at_index,
    true_indices,
)
from tallybridge.functions.json_text import (
    make_struct,
    serialize,
    build_array,
    build_object,
)
from tallybridge.functions.numbers import integer_text, is_finite
from tallybridge.functions.periods import WHOLE_YEAR, clean_fiscal_year, fiscal_periods
from tallybridge.operators.expand import (
    compute_once,
    explode_with_position,
    explode_batches,
)
from tallybridge.operators.keyed import join_lookup
from tallybridge.operators.numbering import add_row_numbers
from tallybridge.plans.mappings.lookups import build_item_lookup, build_unit_lookup
from tallybridge.settings import (
    DEFAULT_OPTION_COMBO,
    MEASURE_OPTION_COMBOS,
    SYNC_INSTANCE,
)
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import Folder, checkpoint, resolve_output_folder, stage
from tallybridge.storage.outboxes import post_payloads, replace_payloads, route
from tallybridge.storage.quarantine import update_quarantine


class AmountColumn(NamedTuple):
    """An amount column of a budget line."""

    column: str
    measure: str
    quarter: int


# Listed in delivery order.
AMOUNT_COLUMNS = (
    *(
        AmountColumn(f"q{n}_{measure}", measure, n)
        for n in (1, 2, 3, 4)
        for measure in ("expenditure", "release")
    ),
    AmountColumn("approved_budget", "approved", WHOLE_YEAR),
)

# Composite key of a data value in the target system.
CELL_KEY = ["org_unit", "data_element", "period", "option_combo"]

VALUES_PER_BATCH = 5


def map_budget_lines(
    lines: DataFrame, mappings: DataFrame, instance: str = SYNC_INSTANCE
) -> DataFrame:
    """Add `org_unit`, `data_element` and `clean_year`, plus a skip `reason` if any of them is null."""
    with_units = join_lookup(lines, build_unit_lookup(mappings, instance), "vote_code")
    return with_skip_reason(
        join_lookup(with_units, build_item_lookup(mappings, instance), "item_code")
    )


def with_skip_reason(mapped: DataFrame) -> DataFrame:
    """Add `clean_year` and a skip `reason` to rows already joined to the org unit and data element lookups."""
    reason = (
        when(col("org_unit").isNull(), "unmapped_vote")
        .when(col("data_element").isNull(), "unmapped_element")
        .when(col("clean_year").isNull(), "bad_fiscal_year")
    )
    return mapped.withColumn(
        "clean_year", clean_fiscal_year(col("fiscal_year"))
    ).withColumn("reason", reason)


def stage_mapped_rows(
    mapped: DataFrame, source: DataFrame, value_columns: Iterable[str]
) -> DataFrame:
    """Materialize mapped rows so that a sync reads and joins `source` only once.

    Valid rows keep only their IDs and `value_columns`. Skipped rows keep all source columns in the `skipped` struct.
    """
    skipped = when(col("reason").isNotNull(), struct(*source.columns)).alias("skipped")
    metadata_columns = [
        "row_id",
        "pulled_at",
        "org_unit",
        "data_element",
        "clean_year",
        "reason",
    ]
    return stage(mapped.select(*metadata_columns, *value_columns, skipped))


def prepare_reporting_lines(mapped: DataFrame) -> DataFrame:
    """Return the valid lines with `amounts` and `periods` arrays.

    `places` holds the indices of the finite, non-zero amounts, each of which produces a data value.
    """
    amounts = [col(spec.column) for spec in AMOUNT_COLUMNS]
    return compute_once(
        mapped.filter(col("reason").isNull()),
        amounts=array(*amounts),
        periods=fiscal_periods(col("clean_year")),
        places=true_indices((amount != 0) & is_finite(amount) for amount in amounts),
    ).select(
        "row_id",
        "pulled_at",
        "org_unit",
        "data_element",
        "amounts",
        "periods",
        "places",
    )


def explode_outturn_values(
    lines: DataFrame, combos: Mapping[str, str] = MEASURE_OPTION_COMBOS
) -> DataFrame:
    """Explode each reporting line into one row per data value, numbered by `seq`. `combos` must cover every measure."""
    index = col("place")
    return (
        explode_with_position(lines, col("places"), "seq", "place")
        .withColumns(
            {
                "measure": element_at_index(
                    [spec.measure for spec in AMOUNT_COLUMNS], index
                ),
                **_value_columns_at(index, combos),
            }
        )
        .select("row_id", "seq", "pulled_at", "measure", *CELL_KEY, "value")
    )


def enqueue_batches(
    df: DataFrame, payload: Column, batch_size: int, output: Folder
) -> None:
    """Write one `payload` per batch of each row's `places` to `outbox`. A cell's snapshots are sent oldest first."""
    routing = route(
        lane=["org_unit", "data_element"],
        order=[epoch_micros(col("pulled_at")), "row_id", "batch_no"],
    )
    batches = explode_batches(df, "places", batch_size)
    post_payloads(
        batches, output / "outbox", ["row_id", "batch_no"], payload=payload, via=routing
    )


def enqueue_values(
    mapped: DataFrame, output: Folder, combos: Mapping[str, str], batch_size: int
) -> DataFrame:
    """Enqueue the data values of valid mapped lines and return them with their batch numbers."""
    lines = prepare_reporting_lines(mapped)
    enqueue_batches(
        lines,
        serialize(make_struct(dataValues=_build_payload_values(combos))),
        batch_size,
        output,
    )
    batch_no = chunk_no(col("seq"), batch_size).cast("int").alias("batch_no")
    return explode_outturn_values(lines, combos).select(
        "row_id", "seq", batch_no, "measure", *CELL_KEY, "value"
    )


def batch_by_org_unit(
    lines: DataFrame, combos: Mapping[str, str], batch_size: int
) -> DataFrame:
    """Batch each org unit's values, in source order, into JSON payloads of up to `batch_size` values.

    Numbering and shuffling operate on whole lines rather than values; a line that spans batches is split.
    Skewed org units are safe because no task processes more than one range partition of a unit's lines.
    """
    n_values = size("places")
    batch_no = col("batch_no")
    numbered = add_row_numbers(
        lines.filter(n_values > 0), ["row_id"], within=["org_unit"], n_items=n_values
    )
    first_item = col("item_no") - n_values + 1
    last_item = col("item_no")
    batch_numbers = sequence(
        chunk_no(first_item, batch_size), chunk_no(last_item, batch_size)
    )
    indices_in_batch = F.filter(
        "places",
        lambda _, offset: chunk_no(first_item + offset, batch_size) == batch_no,
    )
    json_fragment = struct(
        "row_id",
        btrim(serialize(_build_payload_values(combos)), lit("[]")).alias("text"),
    )
    return (
        numbered.withColumn("batch_no", explode(batch_numbers))
        .withColumn("places", indices_in_batch)
        # Shuffle before serializing, because the raw amounts are much smaller than their JSON.
        .repartition("org_unit", "batch_no")
        .groupBy("org_unit", "batch_no")
        .agg(
            F.sum(n_values).cast("int").alias("n_values"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            build_object(
                dataValues=build_array(sort_array(collect_list(json_fragment))["text"])
            ).alias("payload"),
        )
    )


def read_reporting_lines(
    spark: SparkSession, data_dir: str, instance: str = SYNC_INSTANCE
) -> DataFrame:
    """Read and map all budget lines in `data_dir`, and return the valid ones as reporting lines."""
    lines = read_table(spark, data_dir, "budget_outturns")
    return prepare_reporting_lines(
        map_budget_lines(lines, read_table(spark, data_dir, "code_mappings"), instance)
    )


def outturn_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fiscal_year: str | None = None,
    vote: str | None = None,
    instance: str = SYNC_INSTANCE,
    combos: Mapping[str, str] = MEASURE_OPTION_COMBOS,
    default_combo: str = DEFAULT_OPTION_COMBO,
    batch_size: int = VALUES_PER_BATCH,
) -> DataFrame:
    """Convert budget lines to data values, enqueue each line's values in `outbox` in small batches, and return them.

    Lines without an org unit, a data element or a parsable fiscal year stay in the `quarantine` table until they
    pass validation in a later run. Measures with a missing or empty entry in `combos` fall back to `default_combo`.
    """
    predicate = equality_filter(fiscal_year=fiscal_year, vote_code=vote)
    outturns = read_table(spark, data_dir, "budget_outturns").filter(predicate)
    mapped = map_budget_lines(
        outturns, read_table(spark, data_dir, "code_mappings"), instance
    )
    mapped = stage_mapped_rows(
        mapped, outturns, (spec.column for spec in AMOUNT_COLUMNS)
    )
    resolved_combos = {
        spec.measure: combos.get(spec.measure) or default_combo
        for spec in AMOUNT_COLUMNS
    }

    output = resolve_output_folder(spark, output_dir)
    values = enqueue_values(mapped, output, resolved_combos, batch_size)
    update_quarantine(mapped, output, "row_id")
    return values


def outturn_batch_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    instance: str = SYNC_INSTANCE,
    batch_size: int = 50,
) -> DataFrame:
    """Batch all outturn values into ordered payloads per org unit for bulk import.

    New lines shift the batch boundaries, so each run writes a complete new version to `bulk_outbox`.
    """
    lines = read_reporting_lines(spark, data_dir, instance)
    batches = checkpoint(batch_by_org_unit(lines, MEASURE_OPTION_COMBOS, batch_size))
    outbox = resolve_output_folder(spark, output_dir) / "bulk_outbox"
    replace_payloads(
        batches,
        outbox,
        ["org_unit", "batch_no"],
        route(lane=["org_unit"], order=["batch_no"]),
    )
    return batches


def _value_columns_at(index: Column, combos: Mapping[str, str]) -> dict[str, Column]:
    return {
        "period": col("periods")[
            element_at_index([spec.quarter for spec in AMOUNT_COLUMNS], index)
        ],
        "option_combo": element_at_index(
            [combos[spec.measure] for spec in AMOUNT_COLUMNS], index
        ),
        "value": integer_text(col("amounts")[index]),
    }


def _build_payload_values(combos: Mapping[str, str]) -> Column:
    """Build the array of data values indexed by a line's `places`, using the target's field names."""

    def build_data_value(index: Column) -> Column:
        fields = _value_columns_at(index, combos)
        return make_struct(
            dataElement=col("data_element"),
            attributeOptionCombo=fields["option_combo"],
            period=fields["period"],
            orgUnit=col("org_unit"),
            value=fields["value"],
        )

    return transform("places", build_data_value)
