"""Reports on the target's responses: acceptance, import counts, conflicts, schema validation and reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
    when,
)

from tallybridge.functions import variants
from tallybridge.functions.dates import month_start
from tallybridge.functions.shapes import (
    NON_NEGATIVE_INT,
    STRING,
    EnumShape,
    ArrayShape,
    ObjectShape,
    IntegerShape,
    format_path,
    fields_with_shape,
)
from tallybridge.operators.expand import (
    compute_once,
    explode_schema_violations,
    with_parsed_json,
)
from tallybridge.operators.keyed import last_per_key, join_lookup
from tallybridge.plans.mappings.lookups import build_value_key_lookup
from tallybridge.plans.submissions.log import EVENT_ORDER
from tallybridge.plans.submissions.requests import get_valid_requests
from tallybridge.plans.submissions.value_sets import explode_submitted_values
from tallybridge.sending.courier import classify_response
from tallybridge.sources.tables import read_table

# Import response statuses, in ascending order of severity.
SEVERITIES = ("SUCCESS", "WARNING", "ERROR")
IMPORT_COUNTS = ("imported", "updated", "ignored", "deleted")

CONFLICTS_SCHEMA = ArrayShape(
    ObjectShape(required=fields_with_shape(STRING, "object", "value"))
)
IMPORT_RESPONSE_SCHEMA = ObjectShape(
    required={
        "status": EnumShape(SEVERITIES),
        "importCount": ObjectShape(
            required=fields_with_shape(NON_NEGATIVE_INT, *IMPORT_COUNTS)
        ),
    },
    optional={
        "conflicts": CONFLICTS_SCHEMA,
        **fields_with_shape(STRING, "description", "httpStatus", "responseType"),
        "httpStatusCode": IntegerShape(signed=True),
    },
    closed=True,
)


def read_result_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the push result events, including redelivered duplicates."""
    return read_table(spark, data_dir, "submission_events").filter(
        col("kind") == "result"
    )


def push_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether the target accepted each push, from the HTTP status and the status in the response body."""
    verdict = classify_response(col("http_status"), col("reply"))
    return (
        _read_parsed_responses(spark, data_dir)
        .select("event_id", "submission_id", verdict.alias("verdict"))
        .distinct()
    )


def import_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the import counts in the target's responses per sender and month, with the most severe status."""
    severities = lit(list(SEVERITIES))
    responses = (
        _read_parsed_responses(spark, data_dir)
        .filter(variants.is_object(col("reply")))
        .select(
            "event_id",
            "submission_id",
            month_start(col("event_at")).alias("month_start"),
            *(
                coalesce(_extract_import_count(name), lit(0)).alias(name)
                for name in IMPORT_COUNTS
            ),
            array_position(severities, variants.get_string(col("reply"), "status"))
            .cast("int")
            .alias("severity"),
        )
        .distinct()
    )
    senders = (
        read_table(spark, data_dir, "submissions")
        .select("submission_id", "sender")
        .distinct()
    )
    return (
        join_lookup(responses, senders, "submission_id")
        .groupBy("sender", "month_start")
        .agg(
            count("*").alias("n_replies"),
            *(F.sum(name).alias(name) for name in IMPORT_COUNTS),
            sum(map(F.sum, IMPORT_COUNTS)).alias("total"),
            get(severities, F.max("severity") - 1).alias("worst_status"),
        )
    )


def import_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the conflicts in the target's responses by object and message to identify recurring rejections."""
    conflicts = posexplode(variants.elements(col("reply"), "conflicts")).alias(
        "position", "conflict"
    )
    conflict_fields = {"conflict_object": "object", "message": "value"}
    return (
        _read_parsed_responses(spark, data_dir)
        .select("event_id", "submission_id", "event_at", conflicts)
        .withColumns(
            {
                name: variants.get_string(col("conflict"), key)
                for name, key in conflict_fields.items()
            }
        )
        .drop("conflict")
        .distinct()
        .groupBy(*conflict_fields)
        .agg(
            count("*").alias("n_conflicts"),
            count_distinct("submission_id").alias("n_submissions"),
            F.min("event_at").alias("first_seen"),
            F.max("event_at").alias("last_seen"),
        )
    )


def import_response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the target's import responses against their schema and return one row per violation."""
    responses = read_result_events(spark, data_dir).filter(col("response") != "")
    violations = explode_schema_violations(
        responses, "event_id", "response", IMPORT_RESPONSE_SCHEMA
    )
    return violations.select(
        "event_id", format_path(col("path"), "response").alias("location"), "problem"
    ).distinct()


def submission_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the number of values sent for each submission with the import counts in its latest response."""
    requests = get_valid_requests(read_table(spark, data_dir, "submissions"))
    n_mapped = count("mapping_id")
    sent_counts = (
        explode_submitted_values(
            requests,
            build_value_key_lookup(read_table(spark, data_dir, "code_mappings")),
        )
        .groupBy("submission_id")
        .agg(
            n_mapped.cast("int").alias("n_sent"),
            (count("code") - n_mapped).cast("int").alias("n_dropped"),
        )
    )
    state = (
        when(col("answered").isNull(), "no_result")
        .when(col("n_accounted").isNull(), "no_counts")
        .when(col("n_accounted") != col("n_sent"), "mismatch")
        .when(col("ignored") > 0, "some_ignored")
        .otherwise("complete")
    )
    return sent_counts.join(
        _get_latest_import_counts(read_result_events(spark, data_dir)),
        "submission_id",
        "left",
    ).select(
        "submission_id", "n_sent", "n_dropped", "n_accounted", state.alias("state")
    )


def _get_latest_import_counts(results: DataFrame) -> DataFrame:
    """Sum the imported, updated and ignored counts in each submission's latest response; null if any is missing."""
    latest = last_per_key(
        results.select("submission_id", *EVENT_ORDER, "response"),
        ["submission_id"],
        EVENT_ORDER,
    )
    counts = {
        name: _extract_import_count(name) for name in ("imported", "updated", "ignored")
    }
    return compute_once(with_parsed_json(latest, "response", "reply"), **counts).select(
        "submission_id",
        "ignored",
        sum(map(col, counts)).alias("n_accounted"),
        lit(True).alias("answered"),
    )


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read results with a parsed `reply`. Callers deduplicate after projection to avoid shuffling responses."""
    return with_parsed_json(read_result_events(spark, data_dir), "response", "reply")


def _extract_import_count(name: str) -> Column:
    return variants.count(col("reply"), f"importCount.{name}")
