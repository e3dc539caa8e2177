"""Validate tracked entities against their program's rules. Unknown programs, stages and UIDs are ignored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    format_string,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    transform,
    when,
)

from tallybridge.functions.expressions import is_true, array_or_empty
from tallybridge.functions.json_text import make_struct
from tallybridge.functions.text import or_empty, join_sorted_distinct
from tallybridge.functions.value_types import matches_value_type
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import join_lookup
from tallybridge.plans.tracker import options
from tallybridge.plans.tracker.rules import (
    RULE_KEY,
    SECTION_KEY,
    explode_entity_sections,
    explode_entity_values,
    explode_program_rules,
    explode_program_sections,
)
from tallybridge.sources.tables import read_table


def find_entity_errors(
    entities: DataFrame, programs: DataFrame, key: str = "entity_uid"
) -> DataFrame:
    """Return one row per entity and `error_key`, with a `message`.

    `entities` must have the `key` column, `program_uid`, `attributes` and `stage_events`. Attribute error keys
    are 'tea.U' (missing), 'tea.value.U' (invalid option) and 'tea.type.U'. Event error keys are 'de.missing.S.U',
    'de.value.S.U' and 'de.type.S.U', where S is the stage UID and U the rule UID.
    """
    mandatory_uids = explode_program_sections(programs).select(
        *SECTION_KEY, _get_mandatory_uids(col("entries")).alias("demanded")
    )
    sections = join_lookup(
        explode_entity_sections(entities, key), mandatory_uids, SECTION_KEY, "inner"
    )

    # Append null placeholders for missing mandatory fields, so that one pass over the values finds every error.
    entries = array_or_empty(col("entries"))
    missing_entries = transform(
        array_except("demanded", entries["uid"]),
        lambda uid: make_struct(uid=uid, value=lit(None).cast("string")),
    )
    values = sections.select(
        key,
        *SECTION_KEY,
        size(entries).alias("n_given"),
        posexplode(concat(entries, missing_entries)).alias("at", "entry")
    ).withColumns({"rule_uid": col("entry.uid"), "value": col("entry.value")})

    value = col("value")
    value_type = col("value_type")
    error_type = col("problem")
    validated = compute_once(
        join_lookup(values, _get_typed_rules(programs), RULE_KEY, "inner"),
        problem=when(col("at") >= col("n_given"), "missing")
        .when(col("has_options") & ~_is_valid_option(value), "value")
        .when((value_type != "") & ~matches_value_type(value, value_type), "type"),
    )
    error_key = when(
        col("is_attribute"),
        concat_ws(".", lit("tea"), nullif(error_type, lit("missing"))),
    )
    error_key = concat_ws(
        ".",
        error_key.otherwise(concat_ws(".", lit("de"), error_type, "stage_uid")),
        "rule_uid",
    )
    error_detail = (
        when(error_type == "missing", "a value is required")
        .when(
            error_type == "value",
            format_string("'%s' is not one of the options", or_empty(value)),
        )
        .otherwise(format_string("'%s' is not of type %s", or_empty(value), value_type))
    )
    message = concat_ws(": ", coalesce("rule_name", "rule_uid"), error_detail)
    return (
        validated.filter(error_type.isNotNull())
        .select(key, error_key.alias("error_key"), message.alias("message"))
        .groupBy(key, "error_key")
        .agg(F.min("message").alias("message"))
    )


def entity_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored entities against mandatory fields, option sets and value types."""
    entities = read_table(spark, data_dir, "tracked_entities")
    return find_entity_errors(entities, read_table(spark, data_dir, "tracker_programs"))


def entity_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each distinct attribute and event value against the value type that its rule declares."""
    entities, programs = _read(spark, data_dir)
    return (
        join_lookup(
            explode_entity_values(entities),
            _get_typed_rules(programs).filter(col("value_type") != ""),
            RULE_KEY,
            "inner",
        )
        .groupBy("value_type", "value")
        .agg(count("*").alias("n_values"))
        .select(
            "value_type",
            "value",
            matches_value_type(col("value"), col("value_type")).alias("valid"),
            "n_values",
        )
    )


def entity_option_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For rules with options, check each distinct value against them and count its occurrences and entities."""
    entities, programs = _read(spark, data_dir)
    return (
        join_lookup(
            explode_entity_values(entities),
            explode_program_rules(programs).filter("has_options"),
            RULE_KEY,
            "inner",
        )
        .groupBy(
            "program_uid",
            "stage_uid",
            "rule_uid",
            "value",
            _is_valid_option(col("value")).alias("valid"),
        )
        .agg(
            count("*").alias("n_values"),
            count_distinct("entity_uid").alias("n_entities"),
        )
    )


def entity_attribute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity's missing mandatory attributes and any attributes its program does not define."""
    entities, programs = _read(spark, data_dir)
    attributes = col("attributes")
    expected = programs.select(
        "program_uid",
        attributes["uid"].alias("known"),
        _get_mandatory_uids(attributes).alias("demanded"),
    )
    actual = entities.select(
        "entity_uid",
        "program_uid",
        array_remove(attributes["uid"], "").alias("present"),
    )
    present, known, mandatory = (
        array_or_empty(col(name)) for name in ("present", "known", "demanded")
    )
    missing = join_sorted_distinct(array_except(mandatory, present))
    return join_lookup(actual, expected, "program_uid").select(
        "entity_uid",
        missing.alias("missing"),
        join_sorted_distinct(array_except(present, known)).alias("extra"),
        (missing != "").alias("any_missing"),
    )


def option_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the normalised option code and match strategy for each distinct attribute value."""
    entities, programs = _read(spark, data_dir)
    value = col("value")
    option_lookup = col("spellings")
    value_counts = (
        entities.select("program_uid", inline("attributes"))
        .filter(value.isNotNull())
        .groupBy("program_uid", col("uid").alias("rule_uid"), "value")
        .agg(count("*").alias("n_values"))
    )
    rules = explode_program_rules(programs).filter(
        "is_attribute AND (has_options OR has_aliases)"
    )
    return join_lookup(
        value_counts, rules, ["program_uid", "rule_uid"], "inner"
    ).select(
        "program_uid",
        "rule_uid",
        "value",
        options.normalise_option_value(value, option_lookup).alias("normalised"),
        options.get_match_strategy(value, option_lookup).alias("matched_by"),
        "n_values",
    )


def _read(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tracked_entities"), read_table(
        spark, data_dir, "tracker_programs"
    )


def _get_typed_rules(programs: DataFrame) -> DataFrame:
    return explode_program_rules(programs).withColumn("value_type", lower("value_type"))


def _get_mandatory_uids(rules: Column) -> Column:
    return array_or_empty(F.filter(rules, lambda rule: rule["mandatory"])["uid"])


def _is_valid_option(value: Column) -> Column:
    return is_true(array_contains("accepted", value))
