"""Diff revisions of org unit definitions, and build and apply JSON patches.

A definition is represented as a map from its top-level keys to canonical JSON text, so that values
compare equal regardless of key order and whitespace.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    inline_outer,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_values,
    map_zip_with,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    substr,
    transform,
    transform_values,
    try_parse_json,
    when,
)

from tallybridge.functions import variants
from tallybridge.functions.expressions import is_true, size_or_zero
from tallybridge.functions.json_source import (
    canonical_members,
    canonical_members_of_each,
    extract_record_list,
)
from tallybridge.functions.json_text import (
    quote,
    make_struct,
    build_array,
    build_object_from_map,
    build_object,
)
from tallybridge.functions.numbers import to_plain_decimal
from tallybridge.functions.text import matches
from tallybridge.operators.expand import compute_once, explode_with_position
from tallybridge.operators.keyed import first_per_key, join_lookup
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import checkpoint, resolve_output_folder
from tallybridge.storage.outboxes import enqueue_changed_payloads

# Definition keys that are only meaningful on the local server.
LOCAL_KEYS = (
    "extras",
    "url",
    "uid",
    "mflId",
    "mflParent",
    "mflUID",
    "id",
    "organisationUnitGroups",
)


def sort_revisions(revisions: Column) -> Column:
    """Return the `revision` and `text` of each numbered revision, oldest first. On ties, the later entry is newer."""

    def to_sortable_struct(entry: Column, position: Column) -> Column:
        return make_struct(
            revision=entry["revision"], position=position, text=entry["definition"]
        )

    numbered = F.filter(revisions, lambda entry: entry["revision"].isNotNull())
    return sort_array(transform(numbered, to_sortable_struct))


def extract_definition_texts(revisions: Column) -> Column:
    """Return the definition texts in `sort_revisions` order."""
    return sort_revisions(revisions)["text"]


def diff_definitions(old: Column, new: Column) -> Column:
    """Return the `field`, `change` and `new_value` for each key that differs between two definitions."""

    def diff_field(field: Column, before: Column, after: Column) -> Column:
        change = (
            when(before.isNull(), "added")
            .when(after.isNull(), "removed")
            .otherwise("changed")
        )
        is_same = (before == after) | (
            _normalize_json_tokens(before) == _normalize_json_tokens(after)
        )
        return when(
            ~is_true(is_same),
            make_struct(
                field=field, change=change, new_value=coalesce(after, lit("null"))
            ),
        )

    return array_compact(map_values(map_zip_with(old, new, diff_field)))


def strip_local_keys(definition: Column) -> Column:
    """Remove local keys from a definition, along with any geometry that has no type."""

    def is_shared(key: Column, value: Column) -> Column:
        has_type = is_true(variants.get_string(variants.parse(value), "type") != "")
        return ~key.isin(*LOCAL_KEYS) & ((key != "geometry") | has_type)

    return map_filter(definition, is_shared)


def build_add_operations(fields: Column) -> Column:
    """Build the add operations (`path`, `op`, `value`) that set the given fields on another server."""

    def build_operation(key: Column, value: Column) -> Column:
        return make_struct(path=concat(lit("/"), key), op=lit("add"), value=value)

    return map_values(transform_values(fields, build_operation))


def to_json_patch(operations: Column) -> Column:
    """Serialize operations as a JSON patch."""

    def serialize_operation(operation: Column) -> Column:
        return build_object(
            op=quote(operation["op"]),
            path=quote(operation["path"]),
            value=operation["value"],
        )

    return build_array(transform(operations, serialize_operation))


def with_latest_definition(units: DataFrame) -> DataFrame:
    """Add the latest `definition` that is a JSON object. Older definitions are not parsed."""

    def keep_first_object(acc: Column, text: Column) -> Column:
        return coalesce(acc, when(variants.is_object(variants.parse(text)), text))

    latest_text = aggregate(
        reverse(extract_definition_texts(col("revisions"))),
        lit(None).cast("string"),
        keep_first_object,
    )
    return compute_once(
        compute_once(units, text=latest_text), definition=canonical_members(col("text"))
    ).drop("text")


def apply_patch(definition: Column, operations: Column) -> Column:
    """Apply add, replace and remove operations (each a map) to a definition's keys. Return null if any fails."""

    def parse_operation(operation: Column) -> Column:
        op, path = (
            variants.get_string(try_parse_json(operation[name]))
            for name in ("op", "path")
        )
        return make_struct(
            op=op,
            key=when(matches(path, "/[^/]*"), substr(path, lit(2))),
            value=operation["value"],
        )

    def apply_operation(current: Column, operation: Column) -> Column:
        op = operation["op"]
        key = operation["key"]
        value = operation["value"]
        key_exists = map_contains_key(current, key)
        sets_key = ((op == "add") & key.isNotNull()) | ((op == "replace") & key_exists)
        other_fields = map_filter(current, lambda field, _: field != key)
        return when(
            sets_key & value.isNotNull(),
            map_concat(other_fields, create_map(key, value)),
        ).when((op == "remove") & key_exists, other_fields)

    return aggregate(
        transform(operations, parse_operation), definition, apply_operation
    )


def unit_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each revision of a unit's definition with the previous one and list the changed fields."""
    revised_units = read_table(spark, data_dir, "org_units").filter(
        size("revisions") > 1
    )
    units = compute_once(
        revised_units, texts=extract_definition_texts(col("revisions"))
    )
    parsed = canonical_members_of_each(col("texts"))
    history = col("history")
    diffs = transform(
        F.slice(history, 2, size_or_zero(history)),
        lambda new, prev_index: diff_definitions(history[prev_index], new),
    )
    return (
        explode_with_position(
            compute_once(units, history=array_compact(parsed)),
            diffs,
            "step_no",
            "differences",
        )
        .select(
            "unit_id",
            (col("step_no") + 1).alias("revision_no"),
            inline_outer("differences"),
        )
        .fillna({"change": "same"})
    )


def unit_patch_operations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each unit's latest definition to the add operations that update it on another server.

    The operations are enqueued in `unit_patches` as one JSON patch per unit, and re-enqueued only when they change.
    """
    units = with_latest_definition(read_table(spark, data_dir, "org_units"))
    patches = checkpoint(
        compute_once(
            units, operations=build_add_operations(strip_local_keys(col("definition")))
        )
        .filter(col("operations").isNotNull())
        .select("unit_id", "operations")
    )
    payloads = patches.withColumn("payload", to_json_patch(col("operations")))
    enqueue_changed_payloads(
        payloads, resolve_output_folder(spark, output_dir) / "unit_patches", ["unit_id"]
    )
    return patches.select("unit_id", inline("operations"))


def unit_patch_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each queued patch independently to its unit's latest definition, left unchanged if any operation fails."""
    is_patch = col("object_type") == "UNIT_PATCH"
    target_uids = (
        read_table(spark, data_dir, "relay_requests")
        .filter(is_patch)
        .select("facility")
        .distinct()
    )
    units = read_table(spark, data_dir, "org_units").withColumnRenamed(
        "uid", "facility"
    )
    target_units = with_latest_definition(
        units.join(target_uids, "facility", "left_semi")
    )
    definitions = target_units.selectExpr("facility", "unit_id", "definition AS before")
    operations = canonical_members_of_each(extract_record_list(col("body"))["records"])
    requests = compute_once(
        read_table(spark, data_dir, "relay_requests").filter(is_patch),
        operations=operations,
    )
    joined = join_lookup(
        requests, first_per_key(definitions, ["facility"], ["unit_id"]), "facility"
    )

    before, after = col("before"), col("after")
    return compute_once(joined, after=apply_patch(before, col("operations"))).select(
        "request_id",
        when(before.isNull(), "no_definition")
        .when(after.isNull(), "failed")
        .otherwise("applied")
        .alias("outcome"),
        when(before.isNotNull(), build_object_from_map(coalesce(after, before))).alias(
            "definition"
        ),
    )


def _normalize_json_tokens(text: Column) -> Column:
    """Tokenize canonical JSON text and normalize its numbers, so that 1.50 equals 15e-1."""
    tokens = regexp_extract_all(
        text, lit(r'"(?:[^"\\]++|\\.)*+"|[-\d][-+.\deE]*+|[^"\d-]++'), 0
    )
    return transform(
        tokens,
        lambda token: when(token.rlike(r"\A[-\d]"), to_plain_decimal(token)).otherwise(
            token
        ),
    )
