"""Sync facility lists to other servers by converting org unit revisions into relay queue requests."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    lag,
    lit,
    map_concat,
    rank,
    replace,
    row_number,
    size,
    struct,
    transform,
    url_encode,
    when,
)

from tallybridge.functions import variants
from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.functions.expressions import typed_literal, map_lookup, array_or_empty
from tallybridge.functions.ids import hashed_uid, synthetic_event_id
from tallybridge.functions.json_source import canonical_members
from tallybridge.functions.json_text import (
    quote,
    make_struct,
    serialize,
    build_object_from_map,
)
from tallybridge.operators.expand import compute_once, explode_with_position
from tallybridge.operators.membership import build_key_prefilter
from tallybridge.plans.hierarchy.definitions import (
    build_add_operations,
    diff_definitions,
    sort_revisions,
    to_json_patch,
    strip_local_keys,
)
from tallybridge.plans.relay.dispatch import READY
from tallybridge.plans.relay.enqueue import get_reporting_period_defaults
from tallybridge.settings import RUN_TIME
from tallybridge.sources.schemas import RELAY_QUEUE_SCHEMA
from tallybridge.sources.tables import read_table, align_to_schema
from tallybridge.storage.folders import resolve_output_folder, stage
from tallybridge.storage.ledgers import append_new, create_empty_df

CREATE = "create"
UPDATE = "update"
GROUP_ADD = "group_add"

HTTP_METHODS = {CREATE: "POST", UPDATE: "PATCH", GROUP_ADD: "PATCH"}
OBJECT_TYPES = {CREATE: "UNIT", UPDATE: "UNIT_PATCH", GROUP_ADD: "GROUP_PATCH"}


class Recipients(NamedTuple):
    """The destination and CC servers for one action's requests."""

    destination_server: str
    cc_servers: Sequence[str] = ()


def build_revision_history(units: DataFrame) -> DataFrame:
    """Return each unit's JSON object definitions, numbered by `revision_no`, with the previous one in `before`.

    `tie_no` distinguishes entries with the same `revision`. A unit's revisions come from a single row, so the window
    partitions are small.
    """
    entries = explode_with_position(
        units, sort_revisions(col("revisions")), "entry_no", "entry"
    )
    parsed = compute_once(
        entries, definition=canonical_members(col("entry.text"))
    ).dropna(subset="definition")
    groups = variants.elements(
        variants.parse(col("definition")["organisationUnitGroups"])
    )
    group_uids = array_compact(
        transform(groups, lambda group: variants.get_string(group, "id"))
    )
    revisions = compute_once(
        parsed, groups=array_or_empty(group_uids), revision=col("entry.revision")
    )
    unit_window = Window.partitionBy("unit_id")
    revision_window = unit_window.orderBy("revision", "entry_no")
    return revisions.select(
        "unit_id",
        col("uid").alias("unit_uid"),
        "revision",
        "definition",
        row_number().over(revision_window).alias("revision_no"),
        (
            row_number().over(revision_window)
            - rank().over(unit_window.orderBy("revision"))
        ).alias("tie_no"),
        lag("definition").over(revision_window).alias("before"),
        array_except(
            "groups", array_or_empty(lag("groups").over(revision_window))
        ).alias("joined_groups"),
    )


def build_change_requests(units: DataFrame) -> DataFrame:
    """Build the requests that replay each unit's revisions on another server, numbered by `seq`.

    The first revision produces a 'create', and each later one an 'update' unless nothing changed. A 'group_add'
    follows for each group the unit joins. Each request depends on the unit's most recent preceding create or update.
    Request ids are derived from the source revision number, and are negative to avoid colliding with the ids of
    posted requests.
    """
    definition = col("definition")
    before = col("before")
    action = col("action")
    unit_action = when(before.isNull(), CREATE).when(
        size(diff_definitions(before, definition)) > 0, UPDATE
    )
    unit_change = make_struct(action=unit_action, group_uid=lit(None).cast("string"))
    group_adds = transform(
        "joined_groups", lambda uid: make_struct(action=lit(GROUP_ADD), group_uid=uid)
    )
    requests = (
        build_revision_history(units)
        .select("*", inline(concat(array(unit_change), group_adds)))
        .dropna(subset="action")
    )
    id_parts = (
        lit("unit_change"),
        *map(col, ("unit_id", "revision", "tie_no")),
        quote(col("group_uid")),
    )
    requests = compute_once(
        requests,
        request_id=synthetic_event_id(*id_parts),
        shared=when(action != GROUP_ADD, strip_local_keys(definition)),
    )

    request_window = Window.partitionBy("unit_id").orderBy(
        "revision_no", asc_nulls_first("group_uid")
    )
    last_change = F.max(when(action != GROUP_ADD, struct("seq", "request_id")))
    return (
        requests.withColumns(
            {"seq": row_number().over(request_window), "body": _build_request_body()}
        )
        .withColumn(
            "parent",
            last_change.over(request_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(
            "unit_id",
            "seq",
            "revision_no",
            "action",
            "group_uid",
            when(action == UPDATE, size("shared")).alias("n_ops"),
            col("parent.seq").alias("depends_on_seq"),
            "request_id",
            col("parent.request_id").alias("depends_on"),
            "unit_uid",
            "body",
        )
    )


def to_queue_rows(
    requests: DataFrame,
    source: str,
    routes: Mapping[str, Recipients],
    run_time: datetime,
) -> DataFrame:
    """Convert change requests to relay queue rows in ready status. A patch's URL path is its unit or group uid."""
    action = col("action")
    routes_by_action = {
        name: recipients._asdict() for name, recipients in routes.items()
    }
    route = typed_literal(
        routes_by_action,
        "map<string, struct<destination_server: string, cc_servers: array<string>>>",
    )[action]
    encoded_uid = replace(
        url_encode(coalesce("group_uid", "unit_uid")), lit("+"), lit("%20")
    )
    columns = {
        "uid": hashed_uid(col("request_id")),
        "created_at": timestamp_ntz_literal(run_time),
        "source_server": lit(source),
        **{name: route[name] for name in Recipients._fields},
        "object_type": map_lookup(OBJECT_TYPES, action),
        "content_type": when(action == CREATE, "application/json").otherwise(
            "application/json-patch+json"
        ),
        "http_method": map_lookup(HTTP_METHODS, action),
        "url_path": when(action != CREATE, concat(lit("/"), encoded_uid)),
        "facility": col("unit_uid"),
        "status": lit(READY),
        "retries": lit(0),
        "suspended": lit(False),
        **dict.fromkeys(
            ["batch_id", "response", "async_job_id", "msisdn", "district"], lit("")
        ),
    }
    queue_rows = align_to_schema(
        requests.withColumns(columns),
        create_empty_df(requests.sparkSession, RELAY_QUEUE_SCHEMA),
    )
    return queue_rows.withColumns(get_reporting_period_defaults())


def unit_change_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    source: str = "gateway",
    create_server: str = "units",
    update_server: str = "units",
    group_server: str = "unit_groups",
    create_copies: Sequence[str] = (),
    update_copies: Sequence[str] = (),
    group_copies: Sequence[str] = (),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Convert unit revisions to create, update and add-to-group requests, and append them to `queue` as ready.

    Creates use POST and the other actions use PATCH. Each action has its own destination and CC servers, and
    `deliver_queue` sends the requests. Unchanged definitions produce no update, and group removals produce no request.
    A rerun enqueues requests only for new revisions. Returns all requests with their order and dependencies.
    """
    routes = {
        CREATE: Recipients(create_server, create_copies),
        UPDATE: Recipients(update_server, update_copies),
        GROUP_ADD: Recipients(group_server, group_copies),
    }
    requests = stage(build_change_requests(read_table(spark, data_dir, "org_units")))
    queue = resolve_output_folder(spark, output_dir) / "queue"
    key_prefilter = (
        build_key_prefilter(requests, ["request_id"]) if queue.exists() else None
    )
    append_new(
        to_queue_rows(requests, source, routes, run_time),
        queue,
        ["request_id"],
        within=key_prefilter,
    )
    return requests.drop("request_id", "depends_on", "unit_uid", "body")


def _build_request_body() -> Column:
    """Build the JSON body: the unit with its uid for a create, a field patch for an update, or a group patch."""
    action = col("action")
    uid = col("unit_uid")
    shared_fields = col("shared")
    add_member_op = make_struct(
        op=lit("add"), path=lit("/organisationUnits/-"), value=make_struct(id=uid)
    )
    return (
        when(
            action == CREATE,
            build_object_from_map(
                map_concat(shared_fields, create_map(lit("id"), quote(uid)))
            ),
        )
        .when(action == UPDATE, to_json_patch(build_add_operations(shared_fields)))
        .otherwise(serialize(array(add_member_op)))
    )
