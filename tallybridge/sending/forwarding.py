"""Forward the payloads that the sync jobs have written to their outboxes."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64

from tallybridge.sending.courier import N_SENDERS, Dispatcher
from tallybridge.sending.targets import HttpTarget
from tallybridge.session import configure_session
from tallybridge.storage.folders import Folder, stage
from tallybridge.storage.outboxes import read_payload_ledger, read_payloads


def forward_payloads(payloads: DataFrame, dispatcher: Dispatcher) -> DataFrame:
    """Deliver rows from `read_payloads` by their step, lane and order, and return their delivery status.

    If a payload fails, all later steps stay 'waiting'. If one is delivered out of order, the later payloads in its
    lane are replayed. Payloads without a lane are sent in any order.
    """
    routed_df = payloads.fillna({"step": 0}).withColumn(
        "subject", coalesce("lane", xxhash64("key"))
    )
    keys_df = stage(routed_df.select("key", "step"))
    has_prior_attempts = dispatcher.attempts.exists()

    def get_delivery_status(attempts_df: DataFrame) -> DataFrame:
        return keys_df.join(dispatcher.standing(attempts_df), "key", "left").fillna(
            {"outcome": "waiting", "n_attempts": 0}
        )

    def find_first_incomplete_step(attempts_df: DataFrame) -> int | None:
        return (
            get_delivery_status(attempts_df)
            .filter(col("outcome") != "delivered")
            .agg(F.min("step"))
            .first()[0]
        )

    attempts_df, previous_step = dispatcher.attempts_at(routed_df), None
    while (step := find_first_incomplete_step(attempts_df)) not in (
        None,
        previous_step,
    ):
        attempts_df, previous_step = (
            dispatcher.deliver(
                routed_df.filter(col("step") == step), lane=["subject"], order=["order"]
            ),
            step,
        )
    if has_prior_attempts:
        attempts_df = dispatcher.restore_order(
            routed_df, lane=["subject"], order=["order"]
        )
    return get_delivery_status(attempts_df).drop("step")


def send_outbox(
    spark: SparkSession,
    outbox_dir: str,
    attempts_dir: str,
    *,
    url: str,
    method: Literal["POST", "PUT", "PATCH"] = "POST",
    headers: Mapping[str, str] | None = None,
    layout: Literal["json", "parquet"] = "json",
    n_senders: int = N_SENDERS,
    max_rate: float | None = None,
) -> DataFrame:
    """Send the payloads in any job's outbox to `url` in their required order, and return each one's outcome.

    `url` may contain a placeholder for a payload field, as in .../entities/{trackedEntity}. Use the 'parquet' layout
    for the intake stream's `payloads`. Responses are logged in `attempts_dir`, so a rerun sends only
    failed or new payloads. `max_rate` limits the total payloads per second across all senders.
    For a relay outbox, where each request has its own URL, use `send_relay_outbox`.
    """
    if layout == "json":
        payloads = read_payloads(Folder(spark, outbox_dir))
    else:
        payloads = read_payload_ledger(Folder(spark, outbox_dir))
    target = HttpTarget(url, headers or {}, method=method)
    attempts_folder = Folder(configure_session(spark), attempts_dir)
    return forward_payloads(
        payloads,
        Dispatcher(target, attempts_folder, ["key"], n_senders, max_rate=max_rate),
    )
