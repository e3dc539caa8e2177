"""Dispatch eligibility checks, dependency resolution and failure handling for relay requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    struct,
    substring,
    to_json,
    transform_values,
    try_element_at,
    when,
)

from tallybridge.functions import variants
from tallybridge.functions.expressions import is_true, size_or_zero
from tallybridge.functions.json_source import (
    canonical_members,
    canonical_members_of_each,
)
from tallybridge.functions.json_text import build_object_from_map
from tallybridge.functions.text import or_empty
from tallybridge.operators.ancestry import aggregate_ancestors
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import join_lookup
from tallybridge.plans.relay.servers import build_server_lookup
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import resolve_output_folder
from tallybridge.storage.tables import Table

READY, COMPLETED = "ready", "completed"
FAILED_STATUSES = ("failed", "error")


def check_ready_requests(
    requests: DataFrame, servers: DataFrame, hour: int
) -> DataFrame:
    """Return the ready requests with the `with_dispatch_checks` columns and their `dependency_status`."""
    dependencies = requests.selectExpr(
        "request_id AS depends_on", "status AS its_status"
    )
    ready = with_dispatch_checks(requests.filter(col("status") == READY), servers, hour)
    status = when(col("depends_on").isNull(), "").otherwise(col("its_status"))
    return join_lookup(ready, dependencies, "depends_on").withColumn(
        "dependency_status", status
    )


def with_dispatch_checks(
    requests: DataFrame, servers: DataFrame, hour: int
) -> DataFrame:
    """Add the destination's settings and the `source_allowed` and `in_window` flags.

    `obstacle` is the first reason a request cannot be sent at `hour`, ignoring its dependency.
    """
    destinations = build_server_lookup(
        servers,
        "destination_server",
        server_id="server_id",
        url="url",
        http_method="http_method",
        sources="allowed_sources",
        opens="start_hour",
        closes="end_hour",
        paused="suspended",
    )
    checks = {
        "source_allowed": array_contains(
            array_compact("sources"), col("source_server")
        ),
        "in_window": lit(hour).between(col("opens"), col("closes")),
    }
    blocked_reason = (
        when(col("server_id").isNull(), "unknown_destination")
        .when(~is_true(~col("suspended") & ~col("paused")), "suspended")
        .when(~is_true(col("source_allowed")), "not_allowed")
        .when(~is_true(col("in_window")), "outside_hours")
    )
    return (
        join_lookup(requests, destinations, "destination_server")
        .withColumns(checks)
        .withColumn("obstacle", blocked_reason)
    )


def request_dispatch_check(
    spark: SparkSession, data_dir: str, *, hour: int = 18
) -> DataFrame:
    """Determine which ready requests can be sent at the given hour.

    The destination must allow the source and accept requests at that hour, neither the destination nor the
    request may be suspended, and the request's dependency, if any, must be completed.
    """
    requests, servers = (
        read_table(spark, data_dir, name)
        for name in ("relay_requests", "relay_servers")
    )
    is_dispatchable = is_true(
        col("obstacle").isNull() & col("dependency_status").isin("", COMPLETED)
    )
    return check_ready_requests(requests, servers, hour).select(
        "request_id",
        "source_allowed",
        "in_window",
        "dependency_status",
        is_dispatchable.alias("dispatchable"),
    )


def request_dependency_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve transitive dependencies to find each request's root and its earliest blocking ancestor."""
    nodes = read_table(spark, data_dir, "relay_requests").select(
        col("request_id").alias("node"),
        col("depends_on").alias("parent"),
        (col("status") != COMPLETED).cast("long").alias("own"),
    )
    unfinished_flag = col("own")
    chains = aggregate_ancestors(
        nodes.withColumns(
            {
                "unfinished": unfinished_flag,
                "blocker": when(unfinished_flag == 1, col("node")),
            }
        ),
        {
            "own": lambda descendant, _: descendant,
            "unfinished": lambda descendant, ancestor: descendant + ancestor,
            "blocker": lambda descendant, ancestor: coalesce(ancestor, descendant),
        },
    )
    # Each path includes the request itself, which must not be counted as an ancestor.
    return chains.filter(~col("length").eqNullSafe(1)).selectExpr(
        "node AS request_id",
        "state",
        "root AS root_id",
        "int(length - 1) AS depth",
        "int(unfinished - own) AS n_unfinished",
        "nullif(blocker, node) AS blocker_id",
    )


def batch_first_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's failed request count, its first error and that error's position.

    The position is computed by counting earlier requests, which avoids sorting each batch.
    """
    is_failed = col("status").isin(*FAILED_STATUSES)
    requests = (
        read_table(spark, data_dir, "relay_requests")
        .filter(col("batch_id") != "")
        .withColumn(
            "place",
            struct("created_at", "request_id", or_empty(col("errors")).alias("errors")),
        )
    )
    first_failures = (
        requests.filter(is_failed)
        .groupBy("batch_id")
        .agg(F.min("place").alias("first"))
    )
    first_error = col("first")
    return (
        join_lookup(requests, first_failures, "batch_id")
        .groupBy("batch_id", first_error)
        .agg(
            count("*").alias("n_requests"),
            count_if(is_failed).alias("n_failed"),
            F.sum((col("place") < first_error).cast("long")).alias("error_index"),
        )
        .withColumns(
            {
                "error_request_id": first_error["request_id"],
                "error_text": first_error["errors"],
            }
        )
        .drop("first")
    )


def is_copy_failed(entry: Column) -> Column:
    """Return whether a copy's status entry has a 4xx or 5xx code, or shows that the copy was never sent."""
    status_class = substring(
        variants.scalar_text(variants.get_path(entry, "statusCode")), 1, 1
    )
    return is_true(
        status_class.isin("4", "5") | (variants.get_string(entry, "status") == "")
    )


def reset_failed_copies(requests: DataFrame) -> DataFrame:
    """Reset the retry counters of failed copies to 0, flagging the affected requests with `was_reset`.

    Their `cc_status` is rewritten as canonical JSON, preserving the original formatting of all other numbers.
    """

    def needs_reset(name: Column, entry: Column) -> Column:
        has_retries = to_json(variants.get_path(entry, "retries")) != "0"
        return is_true(
            array_contains("cc_servers", name) & has_retries
        ) & is_copy_failed(entry)

    def reset_retries_field(key: Column, text: Column) -> Column:
        return when(key == "retries", "0").otherwise(text)

    def rewrite_entry(name: Column, text: Column) -> Column:
        reset_entry = build_object_from_map(
            transform_values(col("fields")[name], reset_retries_field)
        )
        return when(array_contains("due", name), reset_entry).otherwise(text)

    flagged = compute_once(
        _with_copy_entries(requests), due=map_keys(map_filter("entries", needs_reset))
    )
    was_reset = size_or_zero(col("due")) > 0
    parsed = compute_once(
        flagged, texts=canonical_members(when(was_reset, col("cc_status")))
    )
    fields = map_from_arrays(
        map_keys("texts"), canonical_members_of_each(map_values("texts"))
    )
    parsed = compute_once(parsed, fields=fields)
    status = when(
        was_reset, build_object_from_map(transform_values("texts", rewrite_entry))
    ).otherwise(col("cc_status"))
    return parsed.withColumn("cc_status", status).select(
        *requests.columns, was_reset.alias("was_reset")
    )


def copy_retry_reset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset the retry counters of failed copies in the `relay_requests` table so that they are retried.

    The table is initialized from `data_dir`. Returns every copy with its retry count before and after the reset.
    """
    table = Table(
        resolve_output_folder(spark, output_dir) / "relay_requests", ["request_id"]
    )
    requests = table.read(read_table(spark, data_dir, "relay_requests"))
    updated = reset_failed_copies(requests)
    table.upsert(
        (updated.filter("was_reset") if table.exists() else updated).drop("was_reset")
    )

    entry = try_element_at("entries", col("server"))
    is_failed = is_copy_failed(entry)
    retries_before = variants.get_integer(entry, "retries").try_cast("int")
    server_names = array_distinct(array_compact("cc_servers"))
    copies = _with_copy_entries(requests).withColumn("server", explode(server_names))
    return copies.select(
        "request_id",
        "server",
        is_failed.alias("failed"),
        retries_before.alias("retries_before"),
        when(is_failed & variants.get_path(entry, "retries").isNotNull(), 0)
        .otherwise(retries_before)
        .alias("retries_after"),
    )


def _with_copy_entries(requests: DataFrame) -> DataFrame:
    return compute_once(
        requests, entries=variants.members(variants.parse(col("cc_status")))
    )
