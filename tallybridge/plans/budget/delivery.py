"""Send indicator values and comments to the target system, one per request."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallybridge.functions.dates import epoch_micros
from tallybridge.functions.expressions import is_true
from tallybridge.functions.json_text import quote, serialize, build_object
from tallybridge.plans.budget.indicators import (
    STANDARD_COMBOS,
    IndicatorCombos,
    explode_indicator_values,
    map_indicators,
    read_validated_mappings,
)
from tallybridge.sending.courier import N_SENDERS, Dispatcher, find_superseded_payloads
from tallybridge.sending.targets import DropFolderTarget, HttpTarget
from tallybridge.settings import SYNC_INSTANCE
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import Folder, checkpoint, resolve_output_folder
from tallybridge.storage.ledgers import append_new
from tallybridge.storage.outboxes import post_payloads, route

VALUE_KEY = ["row_id", "seq"]

# Maps the target's request parameter names to the columns that identify a cell.
CELL_PARAMS = {
    "de": "data_element",
    "pe": "period",
    "ou": "org_unit",
    "co": "option_combo",
    "cc": "category_combo",
    "cp": "category_option",
}

# A value and its comment are written separately, so neither supersedes the other.
CELL_KEY = [*CELL_PARAMS, "is_comment"]


def to_request_params(values: DataFrame) -> DataFrame:
    """Convert indicator values to the target's request parameters. The target expects comments as JSON documents."""
    text, kind = col("text"), col("kind")
    return values.select(
        *VALUE_KEY,
        *(col(column).alias(param) for param, column in CELL_PARAMS.items()),
        when(kind == "value", text).alias("value"),
        when(
            kind == "comment",
            build_object(explanation=quote(text), attachment=lit("[]")),
        ).alias("comment"),
        "pulled_at",
    )


def indicator_send_params(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    instance: str = SYNC_INSTANCE,
    combos: IndicatorCombos = STANDARD_COMBOS,
) -> DataFrame:
    """Write one parameter set per indicator value or comment to `param_sets`, and return them.

    The target requires a category combo, so rows without one go to `rejected_params` instead.
    """
    output = resolve_output_folder(spark, output_dir)
    params = prepare_request_params(spark, data_dir, output, instance, combos)
    routing = route(
        lane=list(CELL_PARAMS), order=[epoch_micros(col("pulled_at")), *VALUE_KEY]
    )
    post_payloads(params, output / "param_sets", VALUE_KEY, via=routing)
    return params.drop("pulled_at", "payload", "is_comment")


def value_push_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    url: str | None = None,
    headers: Mapping[str, str] | None = None,
    instance: str = SYNC_INSTANCE,
    combos: IndicatorCombos = STANDARD_COMBOS,
    n_senders: int = N_SENDERS,
    restore_order: bool = False,
) -> DataFrame:
    """Deliver indicator values concurrently, continuing on errors, and return each value's outcome.

    Values are posted to `url`, or written to `pushed_values` if it is not set, oldest first within each cell.
    Every attempt is recorded in `value_attempts`, so a rerun sends only failed or new values. If a newer value
    was already delivered to the same cell, the older one is skipped as 'superseded'. With `restore_order`, it is
    sent and the newer values are then resent. See `push_values` for retry limits and scheduling.
    """
    output = resolve_output_folder(spark, output_dir)
    if url:
        target = HttpTarget(url, headers or {}, as_query=True)
    else:
        target = DropFolderTarget(
            (output / "pushed_values").uri(), required=["de", "pe", "ou"]
        )
    dispatcher = Dispatcher(
        target, output / "value_attempts", VALUE_KEY, n_senders, expects_report=False
    )
    params = prepare_request_params(spark, data_dir, output, instance, combos)
    routing_options = {"lane": list(CELL_PARAMS), "order": ["pulled_at"]}
    if restore_order:
        dispatcher.deliver(params, **routing_options)
        return dispatcher.standing(dispatcher.restore_order(params, **routing_options))
    with_status = params.drop("payload").join(
        dispatcher.standing(dispatcher.attempts_at(params)), VALUE_KEY, "left"
    )
    superseded = find_superseded_payloads(
        with_status, CELL_KEY, ["pulled_at", "row_id"], col("outcome") == "delivered"
    )
    superseded = checkpoint(
        superseded.select(*VALUE_KEY, lit("superseded").alias("fate"))
    )
    attempts = dispatcher.deliver(
        params.join(superseded, VALUE_KEY, "left_anti"), **routing_options
    )
    outcomes = (
        dispatcher.standing(attempts)
        .join(superseded, VALUE_KEY, "full")
        .fillna({"n_attempts": 0})
    )
    return outcomes.withColumn("outcome", coalesce("fate", "outcome")).drop("fate")


def prepare_request_params(
    spark: SparkSession,
    data_dir: str,
    output: Folder,
    instance: str = SYNC_INSTANCE,
    combos: IndicatorCombos = STANDARD_COMBOS,
) -> DataFrame:
    """Build request parameters and a `payload` per indicator value. Rows with no combo go to `rejected_params`."""
    indicators = read_table(spark, data_dir, "indicator_projections")
    mapped = map_indicators(
        indicators, read_validated_mappings(spark, data_dir), instance
    )
    params = to_request_params(explode_indicator_values(mapped, combos))
    has_combo = is_true(col("cc") != "")
    append_new(params.filter(~has_combo), output / "rejected_params", VALUE_KEY)
    payload = serialize(struct(*CELL_PARAMS, "value", "comment"))
    return params.filter(has_combo).withColumns(
        {"payload": payload, "is_comment": col("comment").isNotNull()}
    )
