"""Load new org units from landed unit list files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when

from tallybridge.functions import paths, variants
from tallybridge.functions.dates import parse_iso_date
from tallybridge.functions.expressions import is_true
from tallybridge.functions.text import or_empty
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import join_lookup
from tallybridge.operators.numbering import assign_ids
from tallybridge.sources.json_files import explode_parsed_records, parse_array_files
from tallybridge.sources.tables import (
    RECORD_POSITION_COLUMNS,
    read_landed_files,
    read_table,
    align_to_schema,
)
from tallybridge.storage.folders import checkpoint, resolve_output_folder
from tallybridge.storage.ledgers import append_new
from tallybridge.storage.quarantine import quarantine_files
from tallybridge.storage.tables import Table


def parse_unit_lists(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed unit lists into one row per record, with its fields, `position` and original JSON `object`."""
    record = col("record")
    return compute_once(
        explode_parsed_records(parsed_files).select(
            *RECORD_POSITION_COLUMNS, record, col("record_text").alias("object")
        ),
        position=struct(*RECORD_POSITION_COLUMNS),
        uid=variants.get_string(record, "id"),
        name=or_empty(variants.get_string(record, "name")),
        level=variants.get_integer(record, "level"),
        path=variants.get_string(record, "path"),
        opening_date=parse_iso_date(variants.get_string(record, "openingDate")),
    ).drop("record")


def validate_units(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add an `outcome` column: 'inserted', or the first reason the record is rejected."""
    for key in ("uid", "path"):
        incoming = join_lookup(
            incoming,
            existing.select(key, lit(True).alias(f"{key}_exists")).distinct(),
            key,
        )
    rejection_reason = (
        when(
            ~is_true((col("uid") != "") & (col("path") != "") & (col("level") > 0)),
            "incomplete",
        )
        .when(col("opening_date").isNull(), "bad_date")
        .when(col("uid_exists"), "uid_exists")
        .when(col("path_exists"), "path_exists")
    )
    validated = checkpoint(
        incoming.withColumn("fault", rejection_reason).drop("uid_exists", "path_exists")
    )

    valid_units = validated.filter(col("fault").isNull())
    for key in ("uid", "path"):
        validated = join_lookup(
            validated,
            valid_units.groupBy(key).agg(F.min("position").alias(f"first_with_{key}")),
            key,
        )
    is_duplicate = least("first_with_uid", "first_with_path") < col("position")
    outcome = coalesce("fault", when(is_duplicate, "repeated").otherwise("inserted"))
    return checkpoint(
        validated.withColumn("outcome", outcome).drop(
            "fault", "first_with_uid", "first_with_path"
        )
    )


def assign_unit_ids_and_parents(new_units: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign each new unit a `unit_id`, and the parent in its path if that parent exists or was inserted earlier."""
    # Never reuse the id of a missing parent, or its orphaned children would be attached to the new unit.
    with_ids = assign_ids(
        new_units,
        RECORD_POSITION_COLUMNS,
        existing.selectExpr("greatest(unit_id, parent_id) AS unit_id"),
        "unit_id",
    )
    parents = (
        existing.groupBy("uid")
        .agg(F.min("unit_id").alias("unit_id"))
        .unionByName(
            with_ids.select("uid", "unit_id", "position"), allowMissingColumns=True
        )
        .toDF("parent_uid", "parent_id", "parent_position")
    )
    children = with_ids.withColumn(
        "parent_uid", paths.parent_segment(col("path"), col("level"))
    )
    with_parents = join_lookup(children, parents, "parent_uid")
    parent_exists = col("parent_id").isNotNull() & ~is_true(
        col("parent_position") >= col("position")
    )
    return with_parents.withColumns(
        {name: when(parent_exists, col(name)) for name in ("parent_uid", "parent_id")}
    )


def org_unit_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the landed units into the `org_units` table and return the outcome of each record.

    The table is seeded from the data folder. Rejected records are written to `unit_failures` and
    unreadable files to `quarantine`. The load is idempotent: reloading the same files inserts nothing.
    """
    output = resolve_output_folder(spark, output_dir)
    table = Table(output / "org_units", ["unit_id"])
    existing = table.read(read_table(spark, data_dir, "org_units"))
    parsed_files = quarantine_files(
        parse_array_files(read_landed_files(spark, data_dir, "units")), output
    )
    validated = validate_units(parse_unit_lists(parsed_files), existing)

    is_inserted = col("outcome") == "inserted"
    new_units = checkpoint(
        assign_unit_ids_and_parents(
            validated.filter(is_inserted).drop("object"), existing
        )
    )
    rejected = validated.filter(~is_inserted)
    failures = rejected.selectExpr(
        *RECORD_POSITION_COLUMNS,
        "uid",
        "outcome AS reason",
        "'create' AS action",
        "object",
    )
    append_new(failures, output / "unit_failures", RECORD_POSITION_COLUMNS)
    defaults = {
        "hierarchy_level": col("level").try_cast("int"),
        "short_name": col("name"),
        "address": lit(""),
        "deleted": lit(False),
    }
    table.insert(align_to_schema(new_units.withColumns(defaults), existing), existing)
    return new_units.unionByName(rejected, allowMissingColumns=True).select(
        *RECORD_POSITION_COLUMNS, "uid", "outcome", "parent_uid"
    )
