"""Read project documents and extract their program field values and results framework."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, size, transform, when, zip_with
from pyspark.sql.types import StructType

from tallybridge.functions import field_paths, variants
from tallybridge.functions.expressions import typed_literal
from tallybridge.functions.json_text import make_struct
from tallybridge.operators.expand import (
    compute_once,
    explode_with_position,
    with_parsed_json,
)
from tallybridge.plans.tracker import options
from tallybridge.plans.tracker.program import Field, Program, load_program
from tallybridge.settings import PROJECT_PROGRAM
from tallybridge.sources.tables import read_table

_FIELD_SETTINGS_TYPE = f"""array<struct<
    is_attribute: boolean, stage_uid: string, rule_uid: string, default_value: string,
    spellings: {options.OPTION_LOOKUP_TYPE}>>"""


def read_project_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the projects, parsing the free-form `investment_stats` JSON so that it can be queried by field path."""
    projects = read_table(spark, data_dir, "projects")
    tagged = compute_once(
        projects, text=variants.tag_inexact_numbers(col("investment_stats"))
    )
    parsed = with_parsed_json(tagged, "text")
    return parsed.drop("investment_stats", "text").withColumnRenamed(
        "document", "investment_stats"
    )


def extract_field_values(
    schema: StructType, fields: Sequence[Field], *, normalise: bool
) -> Column:
    """Extract each field's `value` by path into an array, omitting fields that end up null.

    A missing value falls back to the field's default and is flagged as `defaulted`. An empty list
    counts as explicitly empty, so the default does not apply.
    """

    def resolve_value(path_result: Column, field: Column) -> Column:
        value = coalesce(
            path_result["text"],
            when(~path_result["is_empty_list"], field["default_value"]),
        )
        if normalise:
            option_lookup = when(field["is_attribute"], field["spellings"])
            value = when(option_lookup.isNull(), value).otherwise(
                options.normalise_option_value(value, option_lookup)
            )
        key_fields = {
            name: field[name] for name in ("is_attribute", "stage_uid", "rule_uid")
        }
        return make_struct(
            **key_fields, value=value, defaulted=path_result["text"].isNull()
        )

    path_results = field_paths.extract_paths(
        schema, [field.path or "" for field in fields]
    )
    settings = typed_literal([asdict(field) for field in fields], _FIELD_SETTINGS_TYPE)
    return F.filter(
        zip_with(path_results, settings, resolve_value),
        lambda entry: entry["value"].isNotNull(),
    )


def add_entity_columns(documents: DataFrame, program: Program) -> DataFrame:
    """Add `attributes` and `stage_events` to each document, structured like those of a stored entity.

    Attributes are normalised to option codes. A stage produces an event only if it has at least one value.
    """

    def get_section_entries(is_attribute: bool, stage_uid: Column | str) -> Column:
        entries = F.filter(
            "values",
            lambda v: (v["is_attribute"] == is_attribute)
            & (v["stage_uid"] == stage_uid),
        )
        return transform(
            entries,
            lambda entry: make_struct(uid=entry["rule_uid"], value=entry["value"]),
        )

    stage_uids = typed_literal(program.stage_uids, "array<string>")
    events = transform(
        stage_uids,
        lambda uid: make_struct(
            stage_uid=uid, data_values=get_section_entries(False, uid)
        ),
    )
    return compute_once(
        compute_once(
            documents,
            values=extract_field_values(
                documents.schema, program.payload_fields, normalise=True
            ),
        ),
        attributes=get_section_entries(True, ""),
        stage_events=F.filter(events, lambda event: size(event["data_values"]) > 0),
    )


def project_field_values(
    spark: SparkSession, data_dir: str, *, program_uid: str = PROJECT_PROGRAM
) -> DataFrame:
    """Extract attribute and event values from project documents using a program's paths and defaults."""
    program = load_program(read_table(spark, data_dir, "tracker_programs"), program_uid)
    documents = read_project_documents(spark, data_dir)
    values = extract_field_values(
        documents.schema,
        [field for field in program.fields if field.path],
        normalise=False,
    )
    return documents.select("project_id", inline(values)).drop("is_attribute")


def project_indicator_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the projects' outcomes, indicators and yearly targets into one long-format table."""
    outcomes = explode_with_position(
        read_table(spark, data_dir, "projects"),
        col("outcomes"),
        "outcome_no",
        "outcome",
    )
    indicators = explode_with_position(
        outcomes, col("outcome.indicators"), "indicator_no", "indicator"
    )
    return explode_with_position(
        indicators, col("indicator.targets"), "target_no", "entry", keep_empty=True
    ).select(
        "project_id",
        "outcome_no",
        "indicator_no",
        "target_no",
        col("organization.parent.code").alias("vote_code"),
        col("outcome.name").alias("outcome_name"),
        col("indicator.name").alias("indicator_name"),
        "indicator.baseline",
        "entry.target_year",
        "entry.target",
    )
