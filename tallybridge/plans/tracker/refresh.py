"""Keep the target system in sync across repeated project fetches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_add,
    transform,
    when,
)

from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.operators.keyed import join_lookup
from tallybridge.operators.numbering import assign_uids, add_row_numbers
from tallybridge.plans.tracker.sync import format_entries, sync_projects
from tallybridge.settings import PROJECT_PROGRAM, RUN_TIME, SYNC_INSTANCE
from tallybridge.sources.landing import land_projects
from tallybridge.sources.tables import overlay_data_folders, read_table
from tallybridge.storage.folders import Folder, stage
from tallybridge.storage.tables import Table


def build_created_entities(
    creates: DataFrame, stored: DataFrame, run_time: datetime
) -> DataFrame:
    """Convert draft entities to entity table rows with new UIDs.

    Their `created_at` timestamps follow `project_id` order and are later than those of all stored entities.
    """
    base_timestamp = greatest(
        stored.agg(F.max("created_at")).scalar(), timestamp_ntz_literal(run_time)
    )
    numbered = add_row_numbers(creates.drop("entity_uid"), ["project_id"])
    created_at = timestamp_add("MICROSECOND", col("item_no"), base_timestamp)
    # Event UIDs are assigned by the target system.
    events = transform(
        "stage_events",
        lambda event: event.withField("event_uid", lit(None).cast("string")),
    )
    timestamped = numbered.withColumns(
        {
            "created_at": created_at,
            "created_by": col("project_id"),
            "stage_events": events,
        }
    )
    with_uids = assign_uids(
        timestamped, "project_id", stored.select("entity_uid"), "entity_uid"
    )
    return stored.limit(0).unionByName(with_uids.select(stored.columns))


def refresh_projects(
    spark: SparkSession,
    files_dir: str,
    data_dir: str,
    output_dir: str,
    *,
    program_uid: str = PROJECT_PROGRAM,
    instance: str = SYNC_INSTANCE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest fetched project documents, sync the stored projects, and persist the newly created entities.

    `projects` and a copy of `tracked_entities` are kept in `output_dir`, so that the next refresh updates a project
    instead of creating it again. Returns for each project whether the fetch has `changed` it, its `outcome`, its
    attributes as `entries`, and for an update either the matched `entity_uid` or, if a refresh created the entity,
    the originating project in `created_by`.
    """
    output = Folder(spark, output_dir)
    landed = land_projects(spark, files_dir, output_dir)
    sync_results = sync_projects(
        overlay_data_folders(output, data_dir),
        output,
        program_uid,
        instance,
        None,
        run_time,
    )

    table = Table(output / "tracked_entities", ["entity_uid"])
    seed_entities = read_table(spark, data_dir, "tracked_entities").withColumn(
        "created_by", lit(None).cast("long")
    )
    stored = table.read(seed_entities)
    creators = stored.select("entity_uid", "created_by").dropna()
    creates = sync_results.filter(col("outcome") == "create")
    if table.exists():
        # Materialize so that the emptiness check, sampling and row numbering do not each rescan the entity table.
        creates = stage(
            creates.join(
                creators.selectExpr("created_by AS project_id"),
                "project_id",
                "left_anti",
            )
        )
    if not creates.isEmpty():
        table.insert(build_created_entities(creates, stored, run_time), stored)

    changes = landed.select("project_id", (col("action") == "updated").alias("changed"))
    has_payload = col("outcome").isin("create", "update", "invalid")
    return join_lookup(
        sync_results.join(changes, "project_id", "left"), creators, "entity_uid"
    ).select(
        "project_id",
        coalesce("changed", lit(False)).alias("changed"),
        "outcome",
        when(col("created_by").isNull(), col("entity_uid")).alias("entity_uid"),
        "created_by",
        when(has_payload, format_entries(col("attributes"))).alias("entries"),
    )
