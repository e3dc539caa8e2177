"""Sending org units to another server."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    inline,
    lit,
    nullif,
    transform,
    when,
)

from tallybridge.functions import variants
from tallybridge.functions.expressions import chunk_no, collect_in_order
from tallybridge.functions.ids import is_uid
from tallybridge.functions.json_text import (
    quote,
    make_struct,
    serialize,
    build_array,
    build_object,
)
from tallybridge.functions.text import non_empty, or_empty
from tallybridge.operators.numbering import add_row_numbers
from tallybridge.plans.hierarchy.geometry import (
    geometry_to_geojson,
    with_parsed_geometry,
)
from tallybridge.plans.hierarchy.tree import with_parent_uid
from tallybridge.settings import FACILITY_LEVEL
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import resolve_output_folder
from tallybridge.storage.outboxes import enqueue_changed_payloads

GROUP_STEP = 0


def unit_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each unit with a well-formed uid as the JSON that the target expects, without internal fields."""
    units = read_table(spark, data_dir, "org_units")
    geometry = col("geometry")
    groups = transform(
        array_compact("unit_groups.uid"), lambda uid: make_struct(id=uid)
    )
    payload = build_object(
        id=quote(col("uid")),
        code=_quote_if_non_empty("code"),
        name=quote(col("name")),
        shortName=_quote_if_non_empty("short_name"),
        address=_quote_if_non_empty("address"),
        openingDate=quote(or_empty(col("opening_date").cast("string"))),
        deleted=when(col("deleted"), "true"),
        geometry=when(variants.is_object(variants.parse(geometry)), geometry),
        organisationUnitGroups=nullif(serialize(groups), lit("[]")),
        parent=_build_parent_reference(),
    )
    parented = with_parent_uid(units, read_table(spark, data_dir, "org_units"))
    return parented.select(
        "unit_id", when(is_uid(col("uid")), payload).alias("payload")
    )


def build_metadata_objects(
    units: DataFrame,
    roots: Sequence[str],
    chunk_size: int,
    facility_level: int = FACILITY_LEVEL,
) -> DataFrame:
    """The groups (step 0) and the units above facilities (step = level), numbered and chunked within each step."""
    level = col("hierarchy_level")
    upper = units.filter(level.between(1, facility_level - 1))
    if roots:
        upper = upper.filter((level > 1) | col("uid").isin(list(roots)))
    members = with_parent_uid(upper, units).select(
        level.alias("step"),
        "unit_id",
        "uid",
        "name",
        "short_name",
        or_empty(col("code")).alias("code"),
        col("opening_date").cast("string"),
        "parent_uid",
        "geometry",
    )
    groups = (
        units.select(inline("unit_groups"))
        .filter(col("uid").isNotNull())
        .groupBy("uid")
        .agg(F.min("name").alias("name"))
        .withColumn("step", lit(GROUP_STEP))
    )
    numbered = add_row_numbers(
        members.unionByName(groups, allowMissingColumns=True),
        ["unit_id", "uid"],
        within=["step"],
    )
    chunk = when(col("step") == GROUP_STEP, 1).otherwise(
        chunk_no(col("item_no"), chunk_size)
    )
    return numbered.withColumn("chunk_no", chunk)


def metadata_object_to_json() -> Column:
    """The JSON of one of `objects_to_send`, to which `with_outlines` has been applied."""
    is_group = col("step") == GROUP_STEP
    return build_object(
        id=quote(col("uid")),
        level=when(~is_group, col("step").cast("string")),
        name=quote(col("name")),
        shortName=quote(col("short_name")),
        code=_quote_if_non_empty("code"),
        openingDate=quote(col("opening_date")),
        parent=_build_parent_reference(),
        geometry=geometry_to_geojson(),
    )


def build_chunk_payloads(objects: DataFrame) -> DataFrame:
    """One metadata `payload` per `step` and `chunk_no`."""
    is_group = col("step") == GROUP_STEP
    content = build_array(collect_in_order(metadata_object_to_json(), "item_no"))
    lists = {
        "organisationUnitGroups": when(is_group, content),
        "organisationUnits": when(~is_group, content),
    }
    return (
        with_parsed_geometry(objects)
        .groupBy("step", "chunk_no")
        .agg(build_object(**lists).alias("payload"))
    )


def hierarchy_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    roots: Sequence[str] = (),
    target_dir: str | None = None,
    force: bool = False,
    chunk_size: int = 50,
) -> DataFrame:
    """Post the hierarchy to `metadata_outbox`, one folder per step: groups first, then parents before children.

    `roots` limits level 1 to these uids. `target_dir` holds the receiving server's own `org_units`;
    if it has facilities already, nothing is sent unless `force` is set. A rerun posts only the chunks
    that are new or have changed. Returns the objects of all chunks.
    """
    units = read_table(spark, data_dir, "org_units")
    if (
        target_dir
        and not force
        and has_facilities(read_table(spark, target_dir, "org_units"))
    ):
        units = units.limit(0)
    objects = build_metadata_objects(units, roots, chunk_size)
    outbox = resolve_output_folder(spark, output_dir) / "metadata_outbox"
    enqueue_changed_payloads(
        build_chunk_payloads(objects), outbox, ["step", "chunk_no"], step="step"
    )
    return objects.select(
        "step",
        "item_no",
        "chunk_no",
        "uid",
        "name",
        "short_name",
        "code",
        "opening_date",
        "parent_uid",
    )


def has_facilities(units: DataFrame, facility_level: int = FACILITY_LEVEL) -> bool:
    """Whether a server's units reach down to the facilities."""
    return not units.filter(col("hierarchy_level") == facility_level).isEmpty()


def _quote_if_non_empty(column: str) -> Column:
    return quote(non_empty(col(column)))


def _build_parent_reference() -> Column:
    return when(
        col("parent_uid").isNotNull(), serialize(make_struct(id=col("parent_uid")))
    )
