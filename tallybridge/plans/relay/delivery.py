"""Relay queued requests to their destination and copy servers, using each recipient's URL and HTTP method."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get_json_object,
    inline,
    lit,
    sha2,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.functions.expressions import collect_in_order, array_or_empty
from tallybridge.functions.json_text import quote, make_struct, serialize
from tallybridge.functions.text import or_empty
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import join_lookup
from tallybridge.operators.membership import build_key_prefilter
from tallybridge.plans.relay.dispatch import COMPLETED, READY, with_dispatch_checks
from tallybridge.plans.relay.enqueue import request_enqueue
from tallybridge.plans.relay.retries import (
    RECIPIENT_KEY,
    get_due_retries,
    get_latest_attempts,
)
from tallybridge.sending.courier import N_SENDERS, Dispatcher
from tallybridge.sending.dependencies import deliver_after_parents
from tallybridge.sending.retry_queue import RetryPolicy
from tallybridge.sending.targets import ENVELOPE_FIELDS, EnvelopeTarget
from tallybridge.session import configure_session
from tallybridge.settings import RUN_TIME
from tallybridge.sources.schemas import RELAY_QUEUE_SCHEMA
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import Folder, checkpoint, stage
from tallybridge.storage.ledgers import read_ledger
from tallybridge.storage.outboxes import read_payloads
from tallybridge.storage.tables import Table

DESTINATION, COPY = "destination", "copy"

# Columns logged for each send in addition to the recipient, run and response.
SEND_LOG_COLUMNS = ["url", "http_method", "content_type", "body_sha256"]

# Log columns required by `get_latest_attempts`, which shuffles every input column, even those dropped later.
_ATTEMPT_COLUMNS = ["key", "attempt_no", "run_at", "error"]


def explode_recipients(queue: DataFrame, servers: DataFrame, hour: int) -> DataFrame:
    """Return one row for each request's destination and each distinct registered copy server, with any `obstacle`.

    `key` identifies the send and `parent` the send that must succeed first. A copy's parent is its own request; a
    request's parent is its dependency. A request may append a path to the server's URL and override the HTTP method.
    """
    role, server = col("role"), col("server")
    copies = transform(
        array_distinct("cc_servers"),
        lambda name: make_struct(role=lit(COPY), server=name),
    )
    destination = make_struct(role=lit(DESTINATION), server=col("destination_server"))
    recipients = concat(array(destination), array_or_empty(copies))
    exploded = queue.withColumnRenamed("http_method", "own_method").select(
        "*", inline(recipients)
    )
    checked = with_dispatch_checks(
        exploded.withColumn("destination_server", server), servers, hour
    )
    return checked.filter((role == DESTINATION) | col("server_id").isNotNull()).select(
        concat_ws("/", "request_id", when(role == COPY, server)).alias("key"),
        when(role == COPY, col("request_id"))
        .otherwise(col("depends_on"))
        .cast("string")
        .alias("parent"),
        *RECIPIENT_KEY,
        "server_id",
        "obstacle",
        concat("url", or_empty(col("url_path"))).alias("url"),
        coalesce("own_method", "http_method").alias("http_method"),
    )


def process_queue(
    output: Folder,
    servers: DataFrame,
    dispatcher: Dispatcher,
    hour: int = 18,
    policy: RetryPolicy = RetryPolicy(max_retries=0),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Send the eligible requests and due retries in a folder's `queue`, using a dispatcher keyed by `key`.

    Publishes the statuses and returns each recipient's `status` and `n_attempts`, the logged details and `run_at` of
    its latest attempt, and the next retry time (`due_at`) for failures.
    """
    queue = read_ledger(output / "queue", RELAY_QUEUE_SCHEMA)
    recipients = stage(explode_recipients(queue, servers, hour))
    eligible = recipients.filter(col("obstacle").isNull()).drop("server_id", "obstacle")

    def attach_payloads(due: DataFrame) -> DataFrame:
        return _with_payloads(
            due, queue.filter(build_key_prefilter(due, ["request_id"])), run_time
        )

    dispatcher = replace(
        dispatcher, notes=[*RECIPIENT_KEY, *SEND_LOG_COLUMNS, "run_at"]
    )
    prior_attempts = dispatcher.attempts_at(_with_payloads(eligible, queue, run_time))
    retries = get_due_retries(
        get_latest_attempts(prior_attempts.select(_ATTEMPT_COLUMNS), output, policy),
        run_time,
    )
    sends = deliver_after_parents(eligible, dispatcher, retries, attach_payloads)
    status = (
        when(col("attempt_no").isNull(), READY)
        .when(col("error").isNull(), COMPLETED)
        .otherwise("failed")
    )

    def get_statuses(*log_columns: str) -> DataFrame:
        latest_attempts = get_latest_attempts(
            sends.select(*_ATTEMPT_COLUMNS, *log_columns), output, policy
        )
        joined = recipients.select("key", *RECIPIENT_KEY, "server_id").join(
            latest_attempts, "key", "left"
        )
        return joined.withColumns(
            {"status": status, "n_attempts": zeroifnull("attempt_no")}
        )

    _publish(
        Table(output / "relay_requests", ["request_id"]),
        queue,
        get_statuses("http_status", "response"),
    )
    return get_statuses(*SEND_LOG_COLUMNS).select(
        *RECIPIENT_KEY, "status", *SEND_LOG_COLUMNS, "n_attempts", "run_at", "due_at"
    )


def deliver_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    hour: int = 18,
    authorization: Mapping[str, str] | None = None,
    n_senders: int = N_SENDERS,
    max_rate: float | None = None,
    max_retries: int = 0,
    backoff: timedelta = timedelta(0),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Send each request in the `queue` under `output_dir` that is eligible at `hour`, followed by its copies.

    Each recipient receives the raw body at its own URL, with the header stored under its name in `authorization`.
    A request is sent only after its dependency has completed, so a failure blocks only its descendants and its own
    copies. Sends and their responses are logged in `sends`, and a logged attempt is never repeated.
    The queue is published as the `relay_requests` table, with the status of each request and each copy.

    With `max_retries`, a failed request or copy is retried once per run with a later `run_time`, after `backoff` has
    elapsed. The backoff doubles with each failure. When a retry succeeds, the sends it blocked follow in the same run.
    """
    output = Folder(spark, output_dir)
    dispatcher = Dispatcher(
        EnvelopeTarget(authorization or {}),
        output / "sends",
        ["key"],
        n_senders,
        max_rate=max_rate,
    )
    servers = read_table(spark, data_dir, "relay_servers")
    return process_queue(
        output, servers, dispatcher, hour, RetryPolicy(max_retries, backoff), run_time
    )


def relay_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    hour: int = 18,
    authorization: Mapping[str, str] | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Enqueue incoming requests, quarantining those with unknown servers, and then deliver the queue."""
    request_enqueue(spark, data_dir, output_dir)
    return deliver_queue(
        spark,
        data_dir,
        output_dir,
        hour=hour,
        authorization=authorization,
        run_time=run_time,
    )


def send_relay_outbox(
    spark: SparkSession,
    outbox_dir: str,
    attempts_dir: str,
    *,
    authorization: Mapping[str, str] | None = None,
    n_senders: int = N_SENDERS,
) -> DataFrame:
    """Send each request that `drain_queue` wrote to the outbox once, using its own URL and HTTP method.

    Returns each request's outcome. Requests that depend on a failed request are left 'waiting'.
    """
    outbox = read_payloads(Folder(configure_session(spark), outbox_dir))
    requests = compute_once(
        outbox.select(get_json_object("key", "$.request_id").alias("key"), "payload"),
        depends_on=get_json_object("payload", "$.depends_on"),
    )
    # A dependency missing from the outbox was already completed when the request was written.
    payloads = join_lookup(
        requests,
        requests.selectExpr("key AS depends_on", "key AS parent"),
        "depends_on",
    )
    dispatcher = Dispatcher(
        EnvelopeTarget(authorization or {}),
        Folder(spark, attempts_dir),
        ["key"],
        n_senders,
    )
    outcomes = requests.select("key").join(
        dispatcher.standing(deliver_after_parents(payloads, dispatcher)), "key", "left"
    )
    with_defaults = outcomes.fillna({"outcome": "waiting", "n_attempts": 0})
    return with_defaults.selectExpr(
        "bigint(key) AS request_id", "outcome", "n_attempts", "error"
    )


def _with_payloads(
    recipients: DataFrame, queue: DataFrame, run_time: datetime
) -> DataFrame:
    """Add each recipient's serialized envelope, which contains the request body, and its send log columns."""
    with_bodies = recipients.join(
        queue.select("request_id", "content_type", "body"), "request_id"
    )
    payloads = with_bodies.withColumns(
        {
            "body_sha256": sha2("body", 256),
            "payload": serialize(struct(*ENVELOPE_FIELDS)),
        }
    )
    return payloads.drop("body").withColumn("run_at", timestamp_ntz_literal(run_time))


def _publish(table: Table, queue: DataFrame, statuses: DataFrame) -> None:
    """Upsert requests that are new or whose status or retry count changed, for the destination or any copy."""
    is_copy = col("role") == COPY
    status = col("status")
    retries = zeroifnull("retries")
    code, errors, response = (
        or_empty(col(name).cast("string"))
        for name in ("http_status", "error", "response")
    )
    copy_status = make_struct(
        status=when(status == READY, "").otherwise(status),
        errors=errors,
        retries=retries,
        statusCode=code,
        response=response,
    )
    member = when(
        is_copy,
        concat(
            quote(col("server_id").cast("string")), lit(":"), serialize(copy_status)
        ),
    )
    destination_status = when(
        ~is_copy,
        make_struct(
            status=status,
            status_code=code,
            retries=retries,
            errors=errors,
            response=response,
        ),
    )
    aggregated = statuses.groupBy("request_id").agg(
        F.max(destination_status).alias("own"),
        _aggregate_json_object(member).alias("cc_status"),
    )
    updates = aggregated.select("request_id", "own.*", "cc_status")
    if table.exists():
        updates = checkpoint(updates.join(table.read(), updates.columns, "left_anti"))
        if updates.isEmpty():
            return
        queue = queue.filter(build_key_prefilter(updates, ["request_id"]))
    request_details = queue.drop(
        *(name for name in updates.columns if name != "request_id")
    )
    table.upsert(request_details.join(updates, "request_id").select(queue.columns))


def _aggregate_json_object(member: Column) -> Column:
    return concat(
        lit("{"), array_join(collect_in_order(member, "server_id"), ","), lit("}")
    )
