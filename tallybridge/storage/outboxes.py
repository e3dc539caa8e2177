"""Outboxes: ledgers of JSON lines `{<keys>, "route": <route>, "payload": <document>}` queued for delivery.

Keys are also indexed as Parquet in `<outbox>_keys`, so enqueuing does not have to scan old payloads. The JSON lines
are the source of truth: if a job fails between the two writes, the key index is rebuilt from them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    length,
    lit,
    md5,
    replace,
    rtrim,
    struct,
    substring,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallybridge.functions.json_text import make_struct, serialize
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import last_per_key
from tallybridge.operators.membership import filter_new_rows
from tallybridge.storage.folders import Folder, checkpoint
from tallybridge.storage.ledgers import (
    appending,
    build_bloom_filter_options,
    create_empty_df,
)
from tallybridge.storage.tables import (
    MAX_PENDING_UPSERTS,
    is_interrupted,
    list_live_versions,
    publish,
)

_ROUTE_MEMBER = ',"route":'
_PAYLOAD_MEMBER = ',"payload":'
_ROUTE_SCHEMA = "step int, lane bigint, order array<bigint>"


def route(
    *,
    step: Column | None = None,
    lane: Sequence[str] = (),
    order: Sequence[Column | str] = (),
) -> Column:
    """Build the routing struct that controls a payload's delivery order.

    A `step` starts only after all earlier steps have been delivered. Payloads with equal values in the `lane` columns
    are sent sequentially, sorted by the integers in `order`. Payloads that write the same cell must share a lane.
    """
    fields = {
        "step": step,
        "lane": xxhash64(*lane) if lane else None,
        "order": array(*order).cast("array<bigint>") if order else None,
    }
    return make_struct(
        **{name: value for name, value in fields.items() if value is not None}
    )


def post_payloads(
    rows: DataFrame,
    outbox: Folder,
    keys: Sequence[str],
    *,
    payload: Column | str = "payload",
    via: Column | None = None,
) -> None:
    """Enqueue the JSON `payload` of each row whose keys are not yet in the outbox, with `via` as its `route`.

    If `payload` is an expression, it is evaluated for the new rows only.
    """
    if outbox.exists():
        rows = checkpoint(filter_not_in_outbox(rows, outbox, keys))
        if rows.isEmpty():
            return
    _append_to_outbox(rows, outbox, keys, payload, via)


def filter_not_in_outbox(
    rows: DataFrame, outbox: Folder, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in the outbox. Only outbox keys that pass a Bloom filter are shuffled."""
    return (
        filter_new_rows(
            rows, _read_outbox_labels(outbox, rows.select(*keys).schema), keys
        )
        if outbox.exists()
        else rows
    )


def enqueue_changed_payloads(
    payloads: DataFrame, outbox: Folder, keys: Sequence[str], *, step: str | None = None
) -> None:
    """Enqueue payloads like `post_payloads`, but re-enqueue a key with the next `version` when its payload changes.

    A key's versions are sent oldest first. `step` names the key column used as the route's step and partition column.
    """
    labels = [*keys, "version", "digest"]
    versioned_df = compute_once(payloads, text=col("payload")).selectExpr(
        *keys, "1 AS version", "md5(text) AS digest", "text AS payload"
    )
    if outbox.exists():
        existing_df = _read_outbox_labels(
            outbox, versioned_df.select(labels).schema
        ).toDF(*keys, "last_version", "last_digest")
        versioned_df = (
            versioned_df.join(
                last_per_key(existing_df, keys, ["last_version"]), list(keys), "left"
            )
            .filter(~col("digest").eqNullSafe(col("last_digest")))
            .withColumn("version", coalesce(col("last_version") + 1, "version"))
        )
    changed_df = checkpoint(versioned_df)
    if not (outbox.exists() and changed_df.isEmpty()):
        via = route(step=col(step) if step else None, lane=keys, order=["version"])
        _append_to_outbox(
            changed_df, outbox, labels, "payload", via, [step] if step else []
        )


def replace_payloads(
    payloads: DataFrame, outbox: Folder, keys: Sequence[str], via: Column | None = None
) -> None:
    """Publish the payloads as a new full snapshot of the outbox. Unchanged payloads are not resent."""
    lines_df = _render_json_lines(
        payloads.withColumn("digest", md5("payload")), [*keys, "digest"], "payload", via
    )
    publish(outbox, lambda version: appending(lines_df).text(version.path))


def read_payloads(outbox: Folder) -> DataFrame:
    """Read an outbox's current lines as JSON strings `key` and `payload`, plus `step`, `lane` and `order`."""
    paths = [version.path for version in list_live_versions(outbox)]
    if paths or not is_interrupted(outbox):
        lines_df = outbox.spark.read.text(
            paths or outbox.path, recursiveFileLookup=True
        )
    else:
        lines_df = create_empty_df(outbox.spark, "value string")
    line, header = col("value"), col("head")
    payload_start = length(header) + len(_PAYLOAD_MEMBER) + 1
    parsed_route = from_json(
        concat(header, lit("}")), f"route struct<{_ROUTE_SCHEMA}>"
    )["route"]
    return compute_once(
        lines_df.withColumn("head", substring_index(line, _PAYLOAD_MEMBER, 1)),
        route=parsed_route,
    ).select(
        concat(substring_index(header, _ROUTE_MEMBER, 1), lit("}")).alias("key"),
        substring(line, payload_start, length(line) - payload_start).alias("payload"),
        "route.*",
    )


def read_payload_ledger(folder: Folder) -> DataFrame:
    """Like `read_payloads`, but read Parquet with the key as its first column, a `payload` and an optional `route`."""
    ledger_df = folder.spark.read.parquet(folder.path)
    route_cols = ["route.*"] if "route" in ledger_df.columns else []
    payloads = ledger_df.select(
        serialize(struct(ledger_df.columns[0])).alias("key"), "payload", *route_cols
    )
    return payloads.unionByName(
        create_empty_df(folder.spark, _ROUTE_SCHEMA), allowMissingColumns=True
    )


def _render_json_lines(
    rows: DataFrame,
    labels: Sequence[str],
    payload: Column | str,
    via: Column | None,
    *extra_cols: str,
) -> DataFrame:
    header_fields = [*labels] if via is None else [*labels, via.alias("route")]
    header = rtrim(
        serialize(struct(*header_fields, lit(0).alias("payload"))), lit("0}")
    )
    # Valid JSON only has raw line breaks as whitespace between tokens, so they are safe to strip.
    document = replace(replace(payload, lit("\n")), lit("\r"))
    return rows.select(*extra_cols, concat(header, document, lit("}")).alias("line"))


def _append_to_outbox(
    rows: DataFrame,
    outbox: Folder,
    labels: Sequence[str],
    payload: Column | str,
    via: Column | None,
    partition_cols: Sequence[str] = (),
) -> None:
    def write_lines_and_keys(version: Folder) -> None:
        appending(
            _render_json_lines(rows, labels, payload, via, *partition_cols)
        ).partitionBy(*partition_cols).text(outbox.path)
        _write_keys(rows.select(*labels), version)

    publish(
        _get_key_folder(outbox),
        write_lines_and_keys,
        "added" if outbox.exists() else "whole",
    )


def _read_outbox_labels(outbox: Folder, schema: StructType) -> DataFrame:
    """Read the identifying columns of all lines from the key index, rebuilding or compacting it if needed."""
    key_folder = _get_key_folder(outbox)
    reader = outbox.spark.read.schema(schema)
    versions = list_live_versions(key_folder)
    if not versions or is_interrupted(key_folder):
        labels = outbox.spark.read.schema(schema).json(
            outbox.path, recursiveFileLookup=True
        )
    else:
        labels = reader.parquet(*(version.path for version in versions))
        if len(versions) <= MAX_PENDING_UPSERTS:
            return labels
    return reader.parquet(
        publish(key_folder, lambda version: _write_keys(labels, version)).path
    )


def _write_keys(labels: DataFrame, version: Folder) -> None:
    appending(labels).options(**build_bloom_filter_options(labels.columns[0])).parquet(
        version.path
    )


def _get_key_folder(outbox: Folder) -> Folder:
    return Folder(outbox.spark, f"{outbox.path.rstrip('/')}_keys")
