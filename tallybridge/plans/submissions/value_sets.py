"""Submission worker: convert the coded values of queued submissions to data value sets for the target system."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallybridge.functions import variants
from tallybridge.functions.dates import epoch_micros
from tallybridge.functions.json_text import make_struct, serialize
from tallybridge.functions.text import or_empty
from tallybridge.operators.keyed import join_lookup
from tallybridge.operators.membership import build_key_prefilter
from tallybridge.plans.mappings.lookups import Scheme, build_value_key_lookup
from tallybridge.plans.submissions.intake import SUBMISSION_KEY
from tallybridge.plans.submissions.requests import HEADER_FIELDS, get_valid_requests
from tallybridge.settings import RUN_TIME
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import Folder, checkpoint, resolve_output_folder
from tallybridge.storage.ledgers import appending, read_ledger
from tallybridge.storage.outboxes import post_payloads, route, filter_not_in_outbox

_VALUE_SET_COLUMNS = ["submission_id", "received_at", *HEADER_FIELDS]


def explode_submitted_values(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per request and key (`code`), with the `value` as a string and the key's mapping, if any.

    `keys` comes from `build_value_key_lookup`. A request without values yields one row with a null code.
    """
    entries = requests.select(
        *_VALUE_SET_COLUMNS, explode_outer("data_values").alias("code", "raw")
    )
    return join_lookup(
        entries.withColumn("value", or_empty(variants.scalar_text(col("raw")))).drop(
            "raw"
        ),
        keys,
        "code",
    )


def build_value_sets(
    requests: DataFrame, keys: DataFrame, complete_date: date
) -> DataFrame:
    """Return one row per request, with its mapped values in the `data_values` array. Unmapped keys are dropped."""
    value = when(
        col("mapping_id").isNotNull(),
        struct("code", "data_element", "category_option_combo", "value"),
    )
    return (
        explode_submitted_values(requests, keys)
        .groupBy(*_VALUE_SET_COLUMNS)
        .agg(sort_array(collect_list(value)).alias("data_values"))
        .withColumn("complete_date", lit(complete_date))
    )


def render_value_set_json() -> Column:
    """Serialize a value set to the target system's JSON import format."""

    def build_data_value(value: Column) -> Column:
        return make_struct(
            dataElement=value["data_element"],
            categoryOptionCombo=value["category_option_combo"],
            value=value["value"],
        )

    document = make_struct(
        dataSet=col("data_set"),
        completeDate=col("complete_date").cast("string"),
        period=col("period"),
        orgUnit=col("org_unit"),
        dataValues=transform("data_values", build_data_value),
    )
    return serialize(document)


def build_value_set_payloads(value_sets: DataFrame) -> DataFrame:
    """Build each value set's `payload`, its size `n_values` and a `route` that preserves ordering within a report."""
    route_col = route(
        lane=list(HEADER_FIELDS),
        order=[epoch_micros(col("received_at")), "submission_id"],
    )
    n_values = size("data_values").alias("n_values")
    return value_sets.select(
        "submission_id",
        n_values,
        route_col.alias("route"),
        render_value_set_json().alias("payload"),
    )


def submission_value_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
    scheme: Scheme = "code",
) -> DataFrame:
    """Convert each valid submission to a data value set, record it in `payload_log` and enqueue it in `outbox`.

    Returns one row per value. A value set without mapped keys yields one row with a null code.
    """
    requests = get_valid_requests(read_table(spark, data_dir, "submissions"))
    keys = build_value_key_lookup(read_table(spark, data_dir, "code_mappings"), scheme)
    value_sets = checkpoint(build_value_sets(requests, keys, run_time.date()))

    _log_and_enqueue(value_sets, resolve_output_folder(spark, output_dir))
    return value_sets.select("*", inline_outer("data_values")).select(
        "submission_id",
        "code",
        *HEADER_FIELDS,
        "complete_date",
        "data_element",
        "category_option_combo",
        "value",
    )


def submission_values_by_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert submissions whose values are keyed by the target system's data element UID."""
    requests = get_valid_requests(read_table(spark, data_dir, "submissions"))
    values = explode_submitted_values(
        requests,
        build_value_key_lookup(read_table(spark, data_dir, "code_mappings"), "uid"),
    )
    return values.filter(col("mapping_id").isNotNull()).select(
        "submission_id",
        "data_element",
        "org_unit",
        "period",
        "mapping_id",
        "category_option_combo",
        "value",
    )


def _log_and_enqueue(value_sets: DataFrame, output: Folder) -> None:
    """Serialize, log and enqueue the value sets not yet in the outbox. Log reads are prefiltered by their keys."""
    log = output / "payload_log"
    outbox = output / "outbox"
    value_sets = filter_not_in_outbox(value_sets, outbox, SUBMISSION_KEY)
    key_prefilter = (
        build_key_prefilter(value_sets, SUBMISSION_KEY) if log.exists() else lit(True)
    )
    unlogged = value_sets.join(
        read_ledger(log, "submission_id bigint").filter(key_prefilter),
        SUBMISSION_KEY,
        "left_anti",
    )
    appending(payloads := build_value_set_payloads(unlogged)).parquet(log.path)
    # Enqueue from the log so the outbox stays consistent with it even if mappings change between a crash and the restart.
    logged = read_ledger(log, payloads.schema).filter(key_prefilter)
    post_payloads(logged, outbox, SUBMISSION_KEY, via=col("route"))
