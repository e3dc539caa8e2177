"""Parse and validate posted report requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from tallybridge.functions import json_grammar, variants
from tallybridge.functions.ids import NEW_UID_PATTERN
from tallybridge.functions.json_text import make_struct
from tallybridge.functions.periods import PERIOD_PATTERN
from tallybridge.functions.text import matches
from tallybridge.operators.expand import compute_once

QUEUED = "queued"

# Maps the header columns that identify a request's report to their source JSON keys.
HEADER_FIELDS = {"org_unit": "orgUnit", "period": "period", "data_set": "dataSet"}

_REQUIRED_PATTERNS = {
    "orgUnit": NEW_UID_PATTERN,
    "period": PERIOD_PATTERN,
    "dataSet": NEW_UID_PATTERN,
}


def deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Deduplicate redelivered submissions by `submission_id`."""
    return submissions.dropDuplicates(["submission_id"])


def validate_requests(submissions: DataFrame) -> DataFrame:
    """Parse and validate each row's `body`. Also supports streaming DataFrames.

    Adds `status` ('queued', 'invalid_json' or 'schema_error') and `errors`, an array of (`field`, `problem`)
    structs. Queued rows also get `org_unit`, `period`, `data_set` and `data_values`, a map of variants.
    A valid object that exceeds the parser's limits is rejected as 'too_large', so no sender can crash ingestion.
    """
    document = col("document")
    error_exprs = _build_field_errors(document)
    parsed = compute_once(submissions, text=variants.tag_inexact_numbers(col("body")))
    parsed = compute_once(parsed, document=variants.try_parse(col("text")))
    is_too_large = document.isNull() & (json_grammar.kind(col("text")) == "object")
    validated = compute_once(
        parsed, problems=make_struct(**error_exprs), is_too_large=is_too_large
    )
    field_errors = {field: col("problems")[field] for field in error_exprs}

    is_object = variants.is_object(document)
    is_valid = coalesce(*field_errors.values()).isNull()
    status = when(is_valid, QUEUED).when(is_object, "schema_error")
    too_large = when(col("is_too_large"), "too_large")
    error_structs = array(
        *(
            make_struct(field=lit(field), problem=error)
            for field, error in field_errors.items()
        )
    )
    errors = when(
        is_object, F.filter(error_structs, lambda error: error["problem"].isNotNull())
    ).otherwise(
        array(make_struct(field=lit("body"), problem=too_large.otherwise("not_object")))
    )
    return validated.select(
        *submissions.columns,
        coalesce(status, too_large, lit("invalid_json")).alias("status"),
        errors.alias("errors"),
        *(
            when(is_valid, variants.get_string(document, key)).alias(name)
            for name, key in HEADER_FIELDS.items()
        ),
        when(is_valid, variants.members(document, "dataValues")).alias("data_values"),
    )


def get_valid_requests(submissions: DataFrame) -> DataFrame:
    """Return deduplicated valid submissions with their header columns and `data_values`."""
    return filter_queued(validate_requests(deduplicate_submissions(submissions)))


def get_valid_headers(submissions: DataFrame) -> DataFrame:
    """Return deduplicated valid submissions without `data_values`. Bodies are parsed first to avoid shuffling them."""
    return filter_queued(validate_requests(submissions)).drop("data_values").distinct()


def filter_queued(validated: DataFrame) -> DataFrame:
    """Filter the output of `validate_requests` to valid (queued) requests."""
    return validated.filter(col("status") == QUEUED).drop("body", "status", "errors")


def _build_field_errors(document: Column) -> dict[str, Column]:
    """Build an error expression per field, null if valid. A non-object document is missing all required fields."""

    def missing_or_type_error(field: str, missing_error: str | None) -> Column:
        return when(
            variants.get_path(document, field).isNull(), missing_error
        ).otherwise("type")

    errors = {}
    for field, pattern in _REQUIRED_PATTERNS.items():
        is_match = matches(variants.get_string(document, field), pattern)
        errors[field] = (
            when(is_match, None)
            .when(~is_match, "pattern")
            .otherwise(missing_or_type_error(field, "missing"))
        )
    errors["dataValues"] = when(
        ~variants.is_object(document, "dataValues"),
        missing_or_type_error("dataValues", "missing"),
    )
    has_no_name = variants.get_string(document, "orgUnitName").isNull()
    errors["orgUnitName"] = when(
        has_no_name, missing_or_type_error("orgUnitName", None)
    )
    return errors
