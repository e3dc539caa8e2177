"""Parse and validate relayed request bodies and their responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    when,
)

from tallybridge.functions import json_grammar, variants
from tallybridge.functions.expressions import size_or_zero
from tallybridge.functions.json_text import make_struct
from tallybridge.functions.shapes import format_path
from tallybridge.functions.text import first_non_empty, or_empty
from tallybridge.operators.expand import (
    compute_once,
    explode_with_position,
    explode_schema_violations,
    with_parsed_json,
)
from tallybridge.plans.relay import payload_shapes
from tallybridge.sources.tables import read_table


def request_json_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by source, declared content type and the body's actual JSON type, to find malformed JSON."""
    json_kind = coalesce(json_grammar.kind(col("body")), lit("invalid"))
    return (
        read_table(spark, data_dir, "relay_requests")
        .groupBy("source_server", "content_type", json_kind.alias("json_kind"))
        .agg(
            count("*").alias("n_requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def payload_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten relayed data-value payloads into one row per value, defaulting to the header's period and org unit."""
    document = col("document")
    element = col("element")
    requests = compute_once(
        _read_requests(spark, data_dir, "DATA_VALUES"),
        text=variants.tag_inexact_numbers(col("body")),
    )
    payloads = compute_once(
        with_parsed_json(requests, "text"),
        set_period=variants.get_string(document, "period"),
        set_unit=variants.get_string(document, "orgUnit"),
    )
    elements = explode_with_position(
        payloads, variants.elements(document, "dataValues"), "value_no", "element"
    )
    value = variants.get_path(element, "value")
    is_number = (
        variants.number(value).isNotNull()
        | variants.tagged_number_text(value).isNotNull()
    )
    value_type = when(variants.get_string(value).isNotNull(), "string").when(
        is_number, "number"
    )
    return compute_once(
        elements.filter(variants.is_object(element)),
        value_kind=value_type.otherwise("unsupported"),
    ).select(
        "request_id",
        "value_no",
        or_empty(variants.get_string(element, "dataElement")).alias("data_element"),
        or_empty(variants.get_string(element, "categoryOptionCombo")).alias(
            "category_option_combo"
        ),
        first_non_empty(
            variants.get_string(element, "period"), col("set_period")
        ).alias("period"),
        first_non_empty(variants.get_string(element, "orgUnit"), col("set_unit")).alias(
            "org_unit"
        ),
        when(col("value_kind") != "unsupported", variants.scalar_text(value)).alias(
            "value"
        ),
        "value_kind",
    )


def aggregate_payload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate relayed data-value payloads before sending. `value_no` is 0 for violations outside the data values."""
    requests = _read_requests(spark, data_dir, "DATA_VALUES")
    key, position, nested_key = (get("path", i) for i in range(3))
    return explode_schema_violations(
        requests, "request_id", "body", payload_shapes.DATA_VALUE_SET_SCHEMA
    ).select(
        "request_id",
        coalesce(position.cast("int") + 1, lit(0)).alias("value_no"),
        coalesce(nested_key, key, lit("body")).alias("field"),
        "problem",
    )


def tracker_payload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate required keys and allowed values in relayed tracker payloads, including events nested in enrollments."""
    requests = _read_requests(spark, data_dir, "TRACKER")
    violations = explode_schema_violations(
        requests, "request_id", "body", payload_shapes.MINIMAL_TRACKER_SCHEMA
    )
    return violations.select(
        "request_id", format_path(col("path"), "body").alias("location"), "problem"
    )


def tracker_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate tracker payloads and their import reports, where present, against the full schemas.

    Returns one row per violation; `document` indicates whether it is in the 'body' or the 'response'.
    """
    return find_tracker_violations(_read_requests(spark, data_dir, "TRACKER"))


def tracker_import_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate payloads posted directly to the target, and their import reports, against the full schemas."""
    return find_tracker_violations(read_table(spark, data_dir, "tracker_imports"))


def find_tracker_violations(requests: DataFrame) -> DataFrame:
    """Return one row per schema violation in a request's tracker `body` or, if present, its `response`."""
    response = col("response")
    validated = requests.select(
        "request_id",
        payload_shapes.TRACKER_IMPORT_SCHEMA.faults(variants.parse(col("body"))).alias(
            "body"
        ),
        when(
            response != "",
            payload_shapes.TRACKER_REPORT_SCHEMA.faults(variants.parse(response)),
        ).alias("response"),
    )
    violations = validated.unpivot(
        "request_id", ["body", "response"], "document", "faults"
    ).select("*", inline("faults"))
    location = format_path(col("path"), col("document"))
    return violations.select(
        "request_id", "document", location.alias("location"), "problem"
    )


def tracker_response_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten tracker import reports into one row per imported object, with its status and conflicts."""
    document = col("document")
    summary = col("summary")

    def build_domain_struct(name: str) -> Column:
        summaries = variants.elements(
            document, f"trackerImportSummaries.{name}.importSummaries"
        )
        return make_struct(domain=lit(name), summaries=summaries)

    reports = with_parsed_json(_read_requests(spark, data_dir, "TRACKER"), "response")
    domains = compute_once(
        reports, report_status=variants.get_string(document, "status")
    ).select(
        "request_id",
        "report_status",
        inline(array(*map(build_domain_struct, payload_shapes.TRACKER_DOMAINS))),
    )
    conflicts = variants.elements(summary, "conflicts")
    return explode_with_position(
        domains, col("summaries"), "summary_no", "summary"
    ).select(
        "request_id",
        "domain",
        "summary_no",
        "report_status",
        variants.get_string(summary, "status").alias("object_status"),
        variants.get_string(summary, "reference").alias("reference"),
        size_or_zero(conflicts).alias("n_conflicts"),
        variants.get_string(get(conflicts, 0), "value").alias("first_conflict"),
    )


def relay_import_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the reported import counts and count error responses per destination and object type.

    Data-value responses and tracker reports use different count field names. Unparseable counts are treated as 0.
    """
    document = col("document")
    is_tracker = col("object_type") == "TRACKER"

    def sum_import_count(name: str, data_value_field: str) -> Column:
        tracker_count = variants.get_path(document, f"stats.{name}")
        data_value_count = variants.get_path(
            document, f"importCount.{data_value_field}"
        )
        return F.sum(
            coalesce(
                variants.count(
                    when(is_tracker, tracker_count).otherwise(data_value_count)
                ),
                lit(0),
            )
        ).alias(name)

    imports = read_table(spark, data_dir, "relay_requests").filter(
        col("object_type").isin("DATA_VALUES", "TRACKER") & (col("response") != "")
    )
    return (
        with_parsed_json(imports, "response")
        .filter(variants.is_object(document))
        .groupBy("destination_server", "object_type")
        .agg(
            count("*").alias("n_replies"),
            count_if(variants.get_string(document, "status") == "ERROR").alias(
                "n_errors"
            ),
            sum_import_count("created", "imported"),
            *(
                sum_import_count(name, name)
                for name in ("updated", "ignored", "deleted")
            ),
        )
    )


def _read_requests(spark: SparkSession, data_dir: str, object_type: str) -> DataFrame:
    return read_table(spark, data_dir, "relay_requests").filter(
        col("object_type") == object_type
    )
