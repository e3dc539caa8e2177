"""Flatten nested program definitions and entities into rows that can be joined.

Both are split into sections: one for the attributes, whose `stage_uid` is '', and one per stage or event.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    inline,
    lit,
    transform,
    when,
)

from tallybridge.functions.expressions import is_true, size_or_zero, array_or_empty
from tallybridge.functions.json_text import make_struct
from tallybridge.functions.text import join_sorted_distinct
from tallybridge.plans.tracker.options import build_option_lookup
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import resolve_output_folder
from tallybridge.storage.tables import Table

SECTION_KEY = ["program_uid", "is_attribute", "stage_uid"]
RULE_KEY = [*SECTION_KEY, "rule_uid"]


def explode_program_sections(programs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per program and section, with its rules in `entries` and the program's `extra_cols`."""
    return programs.select(
        "program_uid", *extra_cols, _inline_sections("stages", "elements")
    )


def explode_entity_sections(entities: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row for an entity's attributes and one per event, with the values in `entries` plus `extra_cols`."""
    return entities.select(
        "program_uid", *extra_cols, _inline_sections("stage_events", "data_values")
    )


def explode_program_rules(programs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per rule, including its program's `extra_cols`.

    `accepted` lists the valid option values: IDs and codes for attributes, IDs and names for stage elements.
    """
    rule = col("rule")
    options = rule["options"]
    labels = when(col("is_attribute"), options["code"]).otherwise(options["name"])
    accepted = F.filter(concat(options["id"], labels), lambda text: text != "")
    return (
        explode_program_sections(programs, *extra_cols)
        .withColumn("rule", explode("entries"))
        .select(
            *SECTION_KEY,
            *extra_cols,
            rule["uid"].alias("rule_uid"),
            rule["name"].alias("rule_name"),
            "rule.value_type",
            is_true(rule["mandatory"]).alias("mandatory"),
            (size_or_zero(options) > 0).alias("has_options"),
            (size_or_zero(rule["aliases"]) > 0).alias("has_aliases"),
            array_or_empty(accepted).alias("accepted"),
            build_option_lookup(rule["aliases"], options).alias("spellings"),
            "rule.path",
            "rule.default_value",
        )
    )


def explode_entity_values(entities: DataFrame) -> DataFrame:
    """Return one row per attribute or event value, with the `RULE_KEY` columns for joining to its rule."""
    entries = explode_entity_sections(entities, "entity_uid").select(
        "entity_uid", *SECTION_KEY, inline("entries")
    )
    return entries.withColumnRenamed("uid", "rule_uid")


def program_rule_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the programs into the table `program_rules`, with the number of stored entities that use each rule."""
    usage = (
        explode_entity_values(read_table(spark, data_dir, "tracked_entities"))
        .groupBy(*RULE_KEY)
        .agg(count_distinct("entity_uid").alias("n_entities"))
    )
    rules = explode_program_rules(read_table(spark, data_dir, "tracker_programs")).join(
        usage, RULE_KEY, "left"
    )
    rule_summary = rules.select(
        "program_uid",
        "stage_uid",
        "rule_uid",
        "rule_name",
        "value_type",
        "mandatory",
        join_sorted_distinct(col("accepted"), "|").alias("accepted"),
        coalesce("n_entities", lit(0)).alias("n_entities"),
    )
    return Table(resolve_output_folder(spark, output_dir) / "program_rules").replace(
        rule_summary
    )


def _inline_sections(stages_col: str, entries_field: str) -> Column:
    attribute_section = make_struct(
        is_attribute=lit(True), stage_uid=lit(""), entries=col("attributes")
    )
    stage_sections = transform(
        stages_col,
        lambda stage: make_struct(
            is_attribute=lit(False),
            stage_uid=stage["stage_uid"],
            entries=stage[entries_field],
        ),
    )
    return inline(concat(array(attribute_section), array_or_empty(stage_sections)))
