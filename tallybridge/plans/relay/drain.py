"""Drain the queue by dispatching all eligible ready requests in dependency order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallybridge.functions.expressions import is_true
from tallybridge.functions.json_text import serialize
from tallybridge.operators.ancestry import aggregate_ancestors
from tallybridge.plans.relay.admin import request_clear
from tallybridge.plans.relay.dispatch import COMPLETED, READY, check_ready_requests
from tallybridge.plans.relay.servers import server_registry_upsert
from tallybridge.sending.targets import ENVELOPE_FIELDS
from tallybridge.sources.tables import overlay_data_folders, read_table
from tallybridge.storage.folders import checkpoint, resolve_output_folder, stage
from tallybridge.storage.outboxes import post_payloads, route
from tallybridge.storage.tables import Table


def plan_waves(requests: DataFrame, servers: DataFrame, hour: int) -> DataFrame:
    """Return each ready request's `outcome`, `wave_no` (if 'sent'), and destination `url` and `http_method`.

    Each wave unblocks the next, so a request's wave is its depth in a chain of ready requests, unless it or an
    ancestor is blocked. All waves are computed together, in passes that each multiply the depth covered.
    """
    checked = check_ready_requests(requests, servers, hour)
    ready = stage(
        checked.select(
            "request_id",
            "depends_on",
            "dependency_status",
            "obstacle",
            "url",
            "http_method",
        )
    )
    is_eligible = (
        is_true(col("dependency_status").isin("", COMPLETED, READY))
        & col("obstacle").isNull()
    )
    nodes = ready.select(
        col("request_id").alias("node"),
        when(
            is_eligible & (col("dependency_status") == READY), col("depends_on")
        ).alias("parent"),
        is_eligible.alias("is_free"),
    )
    chains = aggregate_ancestors(
        nodes, {"is_free": lambda descendant, ancestor: descendant & ancestor}
    )
    waves = chains.filter("is_free").selectExpr(
        "node AS request_id", "int(length) AS wave_no"
    )
    outcome = when(col("wave_no").isNotNull(), "sent").otherwise(
        coalesce("obstacle", lit("waiting"))
    )
    planned = ready.join(waves, "request_id", "left")
    return planned.select(
        "request_id", outcome.alias("outcome"), "wave_no", "url", "http_method"
    )


def drain_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, hour: int = 18
) -> DataFrame:
    """Write the ready requests eligible at `hour` to `relay_outbox` in waves, and mark them completed.

    Reads the registry and queue from `output_dir`, falling back to `data_dir`. Each wave is one step of the
    outbox, which `send_relay_outbox` delivers. Returns the outcome of each ready request; a rerun
    sends nothing.
    """
    output = resolve_output_folder(spark, output_dir)
    requests, servers = (
        read_table(spark, overlay_data_folders(output, data_dir), t)
        for t in ("relay_requests", "relay_servers")
    )
    planned = checkpoint(plan_waves(requests, servers, hour))
    sent = checkpoint(
        requests.join(planned.dropna(subset="wave_no"), "request_id").orderBy(
            "wave_no", "request_id"
        )
    )

    # Write the outbox first: after a crash before the status update, a rerun plans the same waves and skips them.
    envelope = serialize(struct("uid", "depends_on", *ENVELOPE_FIELDS))
    routing = route(step=col("wave_no"))
    outgoing = sent.withColumn("server", col("destination_server"))
    post_payloads(
        outgoing, output / "relay_outbox", ["request_id"], payload=envelope, via=routing
    )
    completed = sent.withColumn("status", lit(COMPLETED)).select(requests.columns)
    Table(output / "relay_requests", ["request_id"]).update(completed, requests)
    return planned


def relay_queue_drain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert server definitions and run the default `request_clear` on a copy of the registry and queue, then drain it."""
    output = resolve_output_folder(spark, output_dir).path
    server_registry_upsert(spark, data_dir, output)
    request_clear(spark, data_dir, output)
    return drain_queue(spark, data_dir, output)
