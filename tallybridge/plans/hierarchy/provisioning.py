"""Provision a new server with the org unit hierarchy and all the metadata it references."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, when

from tallybridge.functions.expressions import collect_in_order
from tallybridge.functions.json_text import (
    make_struct,
    serialize,
    build_array,
    build_object_from_map,
)
from tallybridge.functions.text import non_empty
from tallybridge.operators.keyed import join_lookup
from tallybridge.plans.hierarchy.geometry import with_parsed_geometry
from tallybridge.plans.hierarchy.load import org_unit_load
from tallybridge.plans.hierarchy.metadata import (
    GROUP_STEP,
    has_facilities,
    metadata_object_to_json,
    build_metadata_objects,
)
from tallybridge.settings import FACILITY_LEVEL
from tallybridge.sources.tables import overlay_data_folders, read_table
from tallybridge.storage.folders import resolve_output_folder
from tallybridge.storage.outboxes import enqueue_changed_payloads

# Collection names on the target server, in send order. Every collection except units is sent as a single payload.
COLLECTIONS = LEVELS, GROUPS, ATTRIBUTES, UNITS = (
    "organisationUnitLevels",
    "organisationUnitGroups",
    "attributes",
    "organisationUnits",
)


def build_level_objects(levels: DataFrame) -> DataFrame:
    """Convert level definitions to metadata objects."""
    fields = make_struct(
        id=col("uid"), code=non_empty(col("code")), name=col("name"), level=col("level")
    )
    return _build_definition_objects(levels, LEVELS, "level", fields)


def build_attribute_objects(attributes: DataFrame) -> DataFrame:
    """Convert attribute definitions to metadata objects."""
    fields = make_struct(
        id=col("uid"),
        code=non_empty(col("code")),
        name=col("name"),
        shortName=col("short_name"),
        valueType=non_empty(col("value_type")),
        mandatory=col("mandatory"),
        unique=col("is_unique"),
        organisationUnitAttribute=when(col("for_units"), True),
    )
    return _build_definition_objects(attributes, ATTRIBUTES, "attribute_id", fields)


def build_hierarchy_objects(
    units: DataFrame, facility_level: int, chunk_size: int
) -> DataFrame:
    """Convert groups and the units above `facility_level` to metadata objects, with one step per level."""
    objects = build_metadata_objects(units, (), chunk_size, facility_level)
    is_group = col("step") == GROUP_STEP
    # There is only one row per level, so this unpartitioned window is small.
    cumulative_chunks = F.sum("n_chunks").over(Window.orderBy("step"))
    chunk_counts = (
        objects.filter(~is_group)
        .groupBy("step")
        .agg(F.max("chunk_no").alias("n_chunks"))
    )
    offsets = chunk_counts.select(
        "step", (cumulative_chunks - col("n_chunks")).alias("offset")
    )

    def to_global_position(unit_position: Column) -> Column:
        return when(is_group, _get_step_number(GROUPS)).otherwise(
            _get_step_number(ATTRIBUTES) + unit_position
        )

    return with_parsed_geometry(join_lookup(objects, offsets, "step")).select(
        when(is_group, GROUPS).otherwise(UNITS).alias("collection"),
        to_global_position(col("step")).alias("step"),
        to_global_position(col("offset") + col("chunk_no")).alias("payload_no"),
        "item_no",
        "uid",
        "parent_uid",
        metadata_object_to_json().alias("text"),
    )


def provision_server(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    facility_level: int = FACILITY_LEVEL,
    attributes_only: bool = False,
    target_dir: str | None = None,
    force: bool = False,
    chunk_size: int = 50,
) -> DataFrame:
    """Load the landed units, then enqueue levels, groups, attributes and upper-level units in `provisioning_outbox`.

    Each collection and each level is a step, which `send_outbox` completes before starting the next. `target_dir`
    holds the target server's own `org_units`; if it already has facilities, nothing is sent unless `force` is set.
    A rerun enqueues only new or changed payloads. Returns the objects in all payloads.
    """
    output = resolve_output_folder(spark, output_dir)
    object_dfs = [
        build_attribute_objects(read_table(spark, data_dir, "unit_attributes"))
    ]
    if not attributes_only:
        org_unit_load(spark, data_dir, output.path)
        units = read_table(spark, overlay_data_folders(output, data_dir), "org_units")
        object_dfs.append(
            build_level_objects(read_table(spark, data_dir, "unit_levels"))
        )
        object_dfs.append(build_hierarchy_objects(units, facility_level, chunk_size))
    objects = reduce(DataFrame.unionByName, object_dfs)
    if (
        target_dir
        and not force
        and has_facilities(read_table(spark, target_dir, "org_units"), facility_level)
    ):
        objects = objects.limit(0)

    payload_fields = create_map(
        "collection", build_array(collect_in_order(col("text"), "item_no"))
    )
    payloads = objects.groupBy("step", "payload_no", "collection").agg(
        build_object_from_map(payload_fields).alias("payload")
    )
    enqueue_changed_payloads(
        payloads, output / "provisioning_outbox", ["step", "payload_no"], step="step"
    )
    definition = when(col("collection").isin(LEVELS, ATTRIBUTES), col("text"))
    return objects.select(
        "collection", "uid", "payload_no", "parent_uid", definition.alias("definition")
    )


def hierarchy_provisioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision a new server down to the facility level, excluding only facility annexes."""
    return provision_server(spark, data_dir, facility_level=FACILITY_LEVEL + 1)


def _get_step_number(collection: str) -> int:
    return COLLECTIONS.index(collection) + 1


def _build_definition_objects(
    df: DataFrame, collection: str, order_column: str, fields: Column
) -> DataFrame:
    return df.select(
        lit(collection).alias("collection"),
        lit(_get_step_number(collection)).alias("step"),
        lit(_get_step_number(collection)).cast("long").alias("payload_no"),
        col(order_column).cast("long").alias("item_no"),
        "uid",
        lit(None).cast("string").alias("parent_uid"),
        serialize(fields).alias("text"),
    )
