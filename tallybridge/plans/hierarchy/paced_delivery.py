"""Deliver a provisioned hierarchy to mirror servers, pausing after each chunk so that its units can be created."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    from_json,
    lit,
    map_entries,
    size,
    struct,
    when,
)

from tallybridge.errors import ConfigurationError
from tallybridge.functions.expressions import typed_literal
from tallybridge.functions.json_text import serialize
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import last_per_key, join_lookup
from tallybridge.plans.hierarchy.provisioning import UNITS, provision_server
from tallybridge.plans.relay.servers import build_server_lookup
from tallybridge.sending.courier import (
    Dispatcher,
    split_into_batches,
    build_send_constraints,
)
from tallybridge.sending.senders import simulated_clock
from tallybridge.sending.targets import ENVELOPE_FIELDS, DryRunTarget, EnvelopeTarget
from tallybridge.settings import FACILITY_LEVEL
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import Folder, resolve_output_folder, stage
from tallybridge.storage.outboxes import read_payloads
from tallybridge.storage.tables import Table

logger = logging.getLogger(__name__)

# The per-server payload order, the key that identifies a send, and the extra columns logged with it.
SEND_ORDER = ["step", "payload_no"]
SEND_KEY = ["server", *SEND_ORDER, "version"]
LOG_METADATA_COLUMNS = ["url", "collection", "level", "n_objects"]

# Responses are persisted after each batch of this size, so a crash repeats at most this many sends.
SENDS_PER_WAVE = 500


@dataclass(frozen=True)
class ChunkDelays:
    """Delays that give a server time to create a chunk of units. No child units wait on those at `last_level`."""

    usual: timedelta = timedelta(seconds=5)
    last: timedelta = timedelta(seconds=3)
    last_level: int = FACILITY_LEVEL - 1

    def __post_init__(self) -> None:
        if min(self.usual, self.last) < timedelta(0):
            raise ConfigurationError("a pause cannot be negative")

    def after(self, level: Column) -> Column:
        """Return the delay in seconds after a payload of units at `level`, or 0 if `level` is null."""
        seconds = when(level < self.last_level, self.usual.total_seconds())
        return seconds.when(level.isNotNull(), self.last.total_seconds()).otherwise(0.0)


def read_chunks(outbox: Folder) -> DataFrame:
    """Read the latest version of each provisioning outbox payload as `body`, with its metadata and `uids`."""
    parsed = compute_once(
        read_payloads(outbox).drop("step"),
        labels=from_json("key", "step int, payload_no bigint, version int"),
        held=map_entries(
            from_json("payload", "map<string, array<struct<id: string, level: int>>>")
        )[0],
    )
    collection = col("held.key")
    objects = col("held.value")
    chunks = parsed.select(
        "labels.*",
        collection.alias("collection"),
        when(collection == UNITS, objects[0]["level"]).alias("level"),
        size(objects).cast("long").alias("n_objects"),
        objects["id"].alias("uids"),
        col("payload").alias("body"),
    )
    return last_per_key(chunks, SEND_ORDER, ["version"])


def send_chunks_throttled(
    chunks: DataFrame,
    urls: Mapping[str, str],
    dispatcher: Dispatcher,
    delays: ChunkDelays = ChunkDelays(),
) -> DataFrame:
    """POST each server's undelivered chunks to its URL, and return the latest attempt per server and chunk.

    Each server receives its chunks one at a time and in order, even if the previous one failed. Servers are
    throttled independently. If a run stops during a delay, the remainder is observed before the next send.
    The dispatcher must be keyed by `SEND_KEY`.
    """
    dispatcher = replace(
        dispatcher, notes=LOG_METADATA_COLUMNS, n_senders=max(len(urls), 1)
    )
    server_chunks = chunks.select(
        "*",
        explode(typed_literal(dict(urls), "map<string,string>")).alias("server", "url"),
    )
    requests = server_chunks.withColumns(
        {"http_method": lit("POST"), "content_type": lit("application/json")}
    )
    payloads = requests.select(
        *SEND_KEY,
        *LOG_METADATA_COLUMNS,
        serialize(struct(*ENVELOPE_FIELDS)).alias("payload"),
    )

    constraints = build_send_constraints(
        pause=delays.after(col("level")), not_before=col("free_at")
    )
    for batch in split_into_batches(
        dispatcher.undelivered(payloads), [*SEND_ORDER, "server"], dispatcher.wave_size
    ):
        next_send_times = (
            dispatcher.attempts_at(payloads)
            .groupBy("server")
            .agg(F.max("free_at").alias("free_at"))
        )
        dispatcher.attempt(
            join_lookup(batch, next_send_times, "server").withColumn(
                "terms", constraints
            ),
            lane=["server"],
            order=SEND_ORDER,
        )
    attempts = dispatcher.attempts_at(payloads).join(payloads, SEND_KEY, "left_semi")
    return last_per_key(attempts, SEND_KEY, ["attempt_no"])


def deliver_hierarchy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    servers: Sequence[str],
    facility_level: int = FACILITY_LEVEL,
    pause: timedelta = ChunkDelays.usual,
    last_pause: timedelta = ChunkDelays.last,
    authorization: Mapping[str, str] | None = None,
    rehearse: bool = False,
) -> DataFrame:
    """Send the `provisioning_outbox` in `output_dir` to each named server, pausing after every chunk of units.

    `last_pause` applies to the level directly above the facilities. Every send is logged in `hierarchy_sends` with its
    time and response, and a rerun sends only undelivered chunks. Units in chunks whose latest attempt failed are
    written to the `failed_units` table, and server names missing from the registry to `unknown_servers`.

    `rehearse` enables a dry run: nothing is sent, and a simulated clock starts at 0 for each server. This produces the
    schedule without waiting, and writes to the `rehearsal` subfolder. Returns the log entry per server and payload.
    """
    output = Folder(spark, output_dir)
    delays = ChunkDelays(pause, last_pause, facility_level - 1)
    log_folder = output / "rehearsal" if rehearse else output
    if rehearse:
        dispatcher = Dispatcher(
            DryRunTarget(),
            log_folder / "hierarchy_sends",
            SEND_KEY,
            clock=simulated_clock,
        )
    else:
        target = EnvelopeTarget(authorization or {})
        dispatcher = Dispatcher(
            target, log_folder / "hierarchy_sends", SEND_KEY, wave_size=SENDS_PER_WAVE
        )
    urls = _resolve_server_urls(
        read_table(spark, data_dir, "relay_servers"), servers, log_folder
    )
    chunks = stage(read_chunks(output / "provisioning_outbox"))
    latest_attempts = send_chunks_throttled(chunks, urls, dispatcher, delays)

    failed_attempts = latest_attempts.filter(
        col("error").isNotNull() & (col("collection") == UNITS)
    )
    failed_units = failed_attempts.join(
        chunks.select(*SEND_ORDER, "uids"), SEND_ORDER
    ).withColumn("uid", explode("uids"))
    Table(log_folder / "failed_units").replace(
        failed_units.select("server", "payload_no", "uid", "error")
    )
    return latest_attempts.select(
        "server",
        "payload_no",
        *LOG_METADATA_COLUMNS,
        floor("sent_at").alias("send_second"),
        "error",
    )


def hierarchy_paced_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Provision the hierarchy down to the facility level, and dry-run its delivery to a fixed set of mirror servers."""
    output_path = resolve_output_folder(spark, output_dir).path
    facility_level = FACILITY_LEVEL + 1
    provision_server(spark, data_dir, output_path, facility_level=facility_level)
    servers = ["mirror_01", "mirror_03", "retired_01"]
    schedule = deliver_hierarchy(
        spark,
        data_dir,
        output_path,
        servers=servers,
        facility_level=facility_level,
        rehearse=True,
    )
    return schedule.drop("error")


def _resolve_server_urls(
    registry: DataFrame, names: Sequence[str], records: Folder
) -> dict[str, str]:
    """Look up each named server's URL. Unknown names are logged and written to `unknown_servers`."""
    urls = dict(
        build_server_lookup(
            registry.filter(col("name").isin(list(names))), "server", url="url"
        ).collect()
    )
    if unknown_names := sorted(set(names) - urls.keys()):
        logger.warning("the registry has no server named %s", ", ".join(unknown_names))
    server_column = explode(typed_literal(unknown_names, "array<string>")).alias(
        "server"
    )
    Table(records / "unknown_servers").replace(
        records.spark.range(1, numPartitions=1).select(server_column)
    )
    return urls
