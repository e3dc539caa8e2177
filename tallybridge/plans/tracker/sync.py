"""Project sync: upsert a tracked entity for each project document."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    inline,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallybridge.functions import field_paths
from tallybridge.functions.json_text import make_struct, serialize
from tallybridge.functions.text import non_empty
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import first_per_key, join_lookup
from tallybridge.plans.mappings.lookups import build_unit_lookup
from tallybridge.plans.tracker.documents import (
    add_entity_columns,
    read_project_documents,
)
from tallybridge.plans.tracker.program import Program, load_program
from tallybridge.plans.tracker.rules import explode_entity_sections
from tallybridge.plans.tracker.validation import find_entity_errors
from tallybridge.settings import PROJECT_PROGRAM, RUN_TIME, SYNC_INSTANCE
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import Folder, checkpoint, resolve_output_folder
from tallybridge.storage.outboxes import enqueue_changed_payloads, post_payloads
from tallybridge.storage.quarantine import quarantine_rows

ENTITY_MATCH_KEY = ["org_unit", "search_value"]


def add_match_keys(
    documents: DataFrame, mappings: DataFrame, program: Program, instance: str
) -> DataFrame:
    """Add each project's entity match keys, `org_unit` and `search_value`, and its skip `reason`, if any."""
    keyed = compute_once(
        documents,
        vote_code=non_empty(col("organization.parent.code")),
        search_value=non_empty(
            field_paths.extract_paths(documents.schema, [program.search_path or ""])[0][
                "text"
            ]
        ),
    )
    reason = (
        when(col("vote_code").isNull(), "no_org_code")
        .when(col("org_unit").isNull(), "unmapped_org")
        .when(col("search_value").isNull(), "no_search_value")
    )
    return join_lookup(
        keyed, build_unit_lookup(mappings, instance), "vote_code"
    ).withColumn("reason", reason)


def build_draft_entities(
    documents: DataFrame, mappings: DataFrame, program: Program, instance: str
) -> DataFrame:
    """Build a draft entity for each project, with its match keys and skip `reason`, if any."""
    return add_match_keys(
        add_entity_columns(documents, program), mappings, program, instance
    ).select(
        "project_id",
        lit(program.uid).alias("program_uid"),
        *ENTITY_MATCH_KEY,
        "reason",
        "attributes",
        "stage_events",
    )


def match_entities(
    keyed_projects: DataFrame, entities: DataFrame, program: Program
) -> DataFrame:
    """Join each project to the oldest stored entity with the same match keys, adding `n_matches` and `outcome`."""
    search_entries = F.filter(
        "attributes", lambda entry: entry["uid"] == lit(program.search_attribute)
    )
    candidates = entities.filter(col("program_uid") == program.uid).select(
        "org_unit",
        explode(array_distinct(search_entries["value"])).alias("search_value"),
        "created_at",
        "entity_uid",
    )
    oldest = first_per_key(
        candidates,
        ENTITY_MATCH_KEY,
        ["created_at", "entity_uid"],
        n_matches=count("*").cast("int"),
    )
    outcome = coalesce(
        "reason", when(col("entity_uid").isNull(), "create").otherwise("update")
    )
    matched = join_lookup(keyed_projects, oldest.drop("created_at"), ENTITY_MATCH_KEY)
    return matched.fillna({"n_matches": 0}).withColumn("outcome", outcome)


def build_create_payload(program: Program, run_time: datetime) -> Column:
    """Serialize a draft entity, with one active enrollment and its events, to the target system's JSON import format."""
    common_fields = {
        "program": lit(program.uid),
        "orgUnit": col("org_unit"),
        "status": lit("ACTIVE"),
    }
    now = lit(run_time.isoformat(timespec="milliseconds"))

    def build_event(stage: Column) -> Column:
        values = _rename_entry_key("dataElement", stage["data_values"])
        return make_struct(
            **common_fields,
            programStage=stage["stage_uid"],
            occurredAt=now,
            dataValues=values,
        )

    enrollment = make_struct(
        **common_fields,
        enrolledAt=now,
        occurredAt=now,
        events=transform("stage_events", build_event),
    )
    entity = make_struct(**_build_entity_fields(program), enrollments=array(enrollment))
    return serialize(make_struct(trackedEntities=array(entity)))


def build_update_payload(program: Program) -> Column:
    """Serialize a matched entity's new attributes to JSON. Its events are not updated."""
    return serialize(
        make_struct(trackedEntity=col("entity_uid"), **_build_entity_fields(program))
    )


def format_entries(entries: Column) -> Column:
    """Format attributes or event values as 'uid=value' pairs separated by ';'."""
    return array_join(
        transform(entries, lambda entry: concat_ws("=", entry["uid"], entry["value"])),
        ";",
    )


def sync_projects(
    data_dir: str,
    output: Folder,
    program_uid: str,
    instance: str,
    limit: int | None,
    run_time: datetime,
) -> DataFrame:
    """Run the sync described in `project_sync` and return each project's draft entity, `outcome` and `errors`."""
    spark, outcome = output.spark, col("outcome")
    program, drafts = _read_drafts(spark, data_dir, program_uid, instance, limit)
    program.require_fillable()
    matched = checkpoint(
        match_entities(drafts, read_table(spark, data_dir, "tracked_entities"), program)
    )
    validated = checkpoint(
        _add_validation_errors(matched, read_table(spark, data_dir, "tracker_programs"))
    )

    creates = validated.filter(outcome == "create")
    updates = validated.filter(outcome == "update")
    post_payloads(
        creates,
        output / "creates",
        ["project_id"],
        payload=build_create_payload(program, run_time),
    )
    enqueue_changed_payloads(
        updates.withColumn("payload", build_update_payload(program)),
        output / "updates",
        ["project_id"],
    )
    quarantine_rows(
        validated, output, "project_id", ["project_id", *ENTITY_MATCH_KEY, "errors"]
    )
    return validated


def project_entity_match(
    spark: SparkSession,
    data_dir: str,
    *,
    program_uid: str = PROJECT_PROGRAM,
    instance: str = SYNC_INSTANCE,
) -> DataFrame:
    """Match projects to stored entities by org unit and search attribute, splitting them into updates and creates."""
    program = load_program(read_table(spark, data_dir, "tracker_programs"), program_uid)
    mappings = read_table(spark, data_dir, "code_mappings")
    keyed_projects = add_match_keys(
        read_project_documents(spark, data_dir), mappings, program, instance
    )
    matched = match_entities(
        keyed_projects, read_table(spark, data_dir, "tracked_entities"), program
    )
    return matched.select(
        "project_id", "outcome", "org_unit", "entity_uid", "n_matches"
    )


def project_tracker_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    program_uid: str = PROJECT_PROGRAM,
    instance: str = SYNC_INSTANCE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write each eligible project's nested payload to `tracker_payloads`, and return its values by section."""
    program, drafts = _read_drafts(spark, data_dir, program_uid, instance)
    program.require_fillable()
    eligible = checkpoint(drafts.filter(col("reason").isNull()))
    payloads = eligible.withColumn("payload", build_create_payload(program, run_time))
    post_payloads(
        payloads,
        resolve_output_folder(spark, output_dir) / "tracker_payloads",
        ["project_id"],
    )

    return explode_entity_sections(eligible, "project_id", "org_unit").select(
        "project_id",
        "stage_uid",
        "org_unit",
        size("entries").alias("n_values"),
        format_entries(col("entries")).alias("entries"),
    )


def project_attribute_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    program_uid: str = PROJECT_PROGRAM,
    instance: str = SYNC_INSTANCE,
) -> DataFrame:
    """Preview a sync by listing the attributes whose new value differs from the matched entity's."""
    program, drafts = _read_drafts(spark, data_dir, program_uid, instance)
    entities = read_table(spark, data_dir, "tracked_entities").filter(
        col("program_uid") == program_uid
    )
    updates = match_entities(drafts, entities, program).filter(
        col("outcome") == "update"
    )
    # Reverse the array so that `array_position` finds the last entry for a duplicated UID.
    stored_attributes = entities.select(
        "entity_uid", reverse("attributes").alias("held")
    )
    old_value = get(
        "held.value", array_position("held.uid", col("rule_uid")).cast("int") - 1
    )
    change = when(col("old_value").isNull(), "added").when(
        col("old_value") != col("new_value"), "changed"
    )
    return (
        join_lookup(updates, stored_attributes, "entity_uid", "inner")
        .select(
            "project_id",
            "entity_uid",
            "held",
            inline("attributes").alias("rule_uid", "new_value"),
        )
        .withColumn("old_value", old_value)
        .select(
            "project_id",
            "rule_uid",
            "entity_uid",
            change.alias("change"),
            "old_value",
            "new_value",
        )
        .filter(col("change").isNotNull())
    )


def project_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    program_uid: str = PROJECT_PROGRAM,
    instance: str = SYNC_INSTANCE,
    limit: int | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the projects to tracked entities, writing payloads to `creates` and `updates`, and return each outcome.

    New entities are validated first; invalid and skipped projects go to `quarantine`. A project is
    created once, and updated whenever its attributes change. For trial runs, `limit` restricts the
    sync to the first projects by `project_id`.
    """
    sync_results = sync_projects(
        data_dir,
        resolve_output_folder(spark, output_dir),
        program_uid,
        instance,
        limit,
        run_time,
    )
    outcome = col("outcome")
    has_payload = outcome.isin("create", "update", "invalid")
    return sync_results.select(
        "project_id",
        "outcome",
        "org_unit",
        "entity_uid",
        when(has_payload, size("attributes")).alias("n_attributes"),
        when(outcome == "update", 0)
        .when(has_payload, size("stage_events"))
        .alias("n_events"),
        array_join("errors.error_key", ",").alias("error_keys"),
    )


def _read_drafts(
    spark: SparkSession,
    data_dir: str,
    program_uid: str,
    instance: str,
    limit: int | None = None,
) -> tuple[Program, DataFrame]:
    program = load_program(read_table(spark, data_dir, "tracker_programs"), program_uid)
    documents = read_project_documents(spark, data_dir)
    if limit is not None:
        documents = documents.orderBy("project_id").limit(limit)
    return program, build_draft_entities(
        documents, read_table(spark, data_dir, "code_mappings"), program, instance
    )


def _add_validation_errors(matched: DataFrame, programs: DataFrame) -> DataFrame:
    """Validate the entities to be created and mark those with `errors` (at most three per rule) as 'invalid'."""
    errors = (
        find_entity_errors(
            matched.filter(col("outcome") == "create"), programs, "project_id"
        )
        .groupBy("project_id")
        .agg(sort_array(collect_list(struct("error_key", "message"))).alias("errors"))
    )
    invalid = when(col("errors").isNotNull(), "invalid")
    validated = matched.join(errors, "project_id", "left")
    return validated.withColumns(
        {name: coalesce(invalid, name) for name in ("outcome", "reason")}
    )


def _build_entity_fields(program: Program) -> dict[str, Column]:
    return {
        "trackedEntityType": lit(program.entity_type).cast("string"),
        "orgUnit": col("org_unit"),
        "attributes": _rename_entry_key("attribute", col("attributes")),
    }


def _rename_entry_key(key: str, entries: Column) -> Column:
    return entries.cast(f"array<struct<{key}: string, value: string>>")
