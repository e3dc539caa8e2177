"""Validate and enqueue incoming requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    extract,
    lit,
    month,
    posexplode,
    sort_array,
    split,
    transform,
    weekofyear,
    when,
)

from tallybridge.functions.expressions import collect_in_order, array_or_empty
from tallybridge.functions.ids import is_uid
from tallybridge.functions.text import non_empty
from tallybridge.operators.keyed import join_lookup
from tallybridge.operators.numbering import assign_uids
from tallybridge.plans.relay.servers import build_server_lookup
from tallybridge.sources.tables import read_landed_files, read_table
from tallybridge.storage.folders import checkpoint, resolve_output_folder
from tallybridge.storage.ledgers import append_new
from tallybridge.storage.quarantine import quarantine_rows

# Initial delivery status for each copy of a request.
INITIAL_COPY_STATUS = (
    '{"status":"","errors":"","retries":0,"statusCode":"","response":""}'
)


def resolve_servers(requests: DataFrame, servers: DataFrame) -> DataFrame:
    """Add `source_id`, `destination_id`, the `copy_ids` of known copy servers, and any rejection `reason`."""
    copy_servers = requests.select(
        "request_id", posexplode("cc_servers").alias("position", "name")
    )
    copy_ids = (
        join_lookup(
            copy_servers,
            build_server_lookup(servers, "name", server_id="server_id"),
            "name",
            "inner",
        )
        .groupBy("request_id")
        .agg(collect_in_order(col("server_id"), "position").alias("copy_ids"))
    )
    resolved = requests.join(copy_ids, "request_id", "left")
    roles = ("source", "destination")
    for role in roles:
        id_lookup = build_server_lookup(
            servers, f"{role}_server", **{f"{role}_id": "server_id"}
        )
        resolved = join_lookup(resolved, id_lookup, f"{role}_server")
    reason = coalesce(
        *(when(col(f"{role}_id").isNull(), f"unknown_{role}") for role in roles)
    )
    return resolved.withColumns(
        {"copy_ids": array_or_empty(col("copy_ids")), "reason": reason}
    )


def build_initial_copy_statuses(server_ids: Column) -> Column:
    """Build a JSON object mapping each distinct server ID, in ascending order, to the initial copy status."""
    entries = transform(
        sort_array(array_distinct(server_ids)),
        lambda server_id: concat(
            lit('"'), server_id.cast("string"), lit(f'":{INITIAL_COPY_STATUS}')
        ),
    )
    return concat(lit("{"), array_join(entries, ","), lit("}"))


def get_reporting_period_defaults() -> dict[str, Column]:
    """Return expressions that fill in a missing reporting year, month or week from the creation date."""
    created_date = col("created_at").cast("date")
    return {
        "report_year": coalesce(
            "report_year", extract(lit("yearofweek"), created_date)
        ),
        "report_month": coalesce(
            non_empty(col("report_month")), month(created_date).cast("string")
        ),
        "report_week": coalesce(
            non_empty(col("report_week")), weekofyear(created_date).cast("string")
        ),
    }


def request_enqueue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming requests to `queue` as ready, or to `quarantine` if their source or destination is unknown.

    Returns each request's outcome with its resolved IDs and defaults. Reruns do not enqueue duplicates.
    """
    requests = read_table(spark, data_dir, "relay_requests")
    resolved = checkpoint(
        resolve_servers(requests, read_table(spark, data_dir, "relay_servers"))
    )
    defaults = get_reporting_period_defaults()
    prepared = resolved.withColumns(
        {**defaults, "cc_status": build_initial_copy_statuses(col("copy_ids"))}
    )

    output = resolve_output_folder(spark, output_dir)
    ready = (
        prepared.filter(col("reason").isNull())
        .withColumn("status", lit("ready"))
        .drop("reason")
    )
    append_new(ready, output / "queue", ["request_id"])
    quarantine_rows(resolved, output, "request_id", requests.columns)
    return prepared.select(
        "request_id",
        coalesce("reason", lit("ready")).alias("outcome"),
        "source_id",
        "destination_id",
        array_join(col("copy_ids").cast("array<string>"), ",").alias("cc_ids"),
        col("cc_status").alias("cc_initial"),
        *defaults,
    )


def request_blacklist_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write requests from blacklisted phone numbers to `quarantine` and return the rest."""
    requests = read_table(spark, data_dir, "relay_requests")
    blacklist = (
        read_landed_files(spark, data_dir, "blacklist")
        .select(explode(split("content", "\n")).alias("line"))
        .select(
            btrim("line", lit(" \t\r")).alias("msisdn"),
            lit("blacklisted").alias("reason"),
        )
        .filter(col("msisdn") != "")
        .distinct()
    )
    flagged = join_lookup(requests, blacklist, "msisdn")
    quarantine_rows(
        flagged,
        resolve_output_folder(spark, output_dir),
        "request_id",
        requests.columns,
    )
    return flagged.filter(col("reason").isNull()).select(
        "request_id", "msisdn", "object_type", "status"
    )


def request_uid_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace malformed and duplicate UIDs. When requests share a valid UID, the oldest one keeps it."""
    requests = read_table(spark, data_dir, "relay_requests").select(
        "request_id", col("uid").alias("old_uid")
    )
    uid_owners = (
        requests.filter(is_uid(col("old_uid")))
        .groupBy("old_uid")
        .agg(F.min("request_id").alias("holder"))
    )
    owner_id = col("holder")
    action = (
        when(owner_id.isNull(), "malformed")
        .when(owner_id < col("request_id"), "repeated")
        .otherwise("kept")
    )
    classified = join_lookup(requests, uid_owners, "old_uid").select(
        "request_id", "old_uid", action.alias("action")
    )

    keeps_uid = col("action") == "kept"
    reassigned = assign_uids(
        classified.filter(~keeps_uid),
        "request_id",
        requests.select("old_uid"),
        "new_uid",
    )
    return (
        classified.filter(keeps_uid)
        .withColumn("new_uid", col("old_uid"))
        .unionByName(reassigned)
    )
