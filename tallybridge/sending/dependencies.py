"""Send payloads in dependency order, so that a failure blocks only its descendants."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallybridge.operators.ancestry import aggregate_ancestors
from tallybridge.operators.keyed import join_lookup
from tallybridge.operators.membership import build_key_prefilter
from tallybridge.sending.courier import (
    Dispatcher,
    PayloadBuilder,
    split_into_batches,
    build_send_constraints,
)
from tallybridge.storage.folders import stage
from tallybridge.storage.ledgers import create_empty_df


def deliver_after_parents(
    payloads: DataFrame,
    dispatcher: Dispatcher,
    retries_df: DataFrame | None = None,
    build_payloads: PayloadBuilder | None = None,
) -> DataFrame:
    """Send each payload once, after its `parent` has been delivered, and return the full attempt log.

    The dispatcher's only key must be the string column `key`; `parent` is another payload's key, or null. A payload
    is not sent if its parent has failed, is unknown or is part of a cycle. Success is determined by HTTP status.
    `retries_df` holds the `key` and current `n_attempts` of failed payloads to retry once. Payloads blocked by one of
    them are sent as soon as it is delivered.

    Each dependency tree goes through one sender, parents first, and the sender skips the descendants of a failure as
    it goes. A chain of any length therefore takes one Spark job rather than one per level. A tree larger than a batch
    spans several batches, each of which reads earlier deliveries from the attempt log.

    Scheduling uses only the keys; a payload's body is not shuffled until it is due. With `build_payloads`, the input
    rows have no `payload` column, and the function adds it and any missing note columns to the rows that are due.
    """
    dispatcher = replace(dispatcher, by_status=True)
    edges_df = payloads if build_payloads else payloads.select("key", "parent")
    build_payloads = build_payloads or (
        lambda df: df.join(payloads.drop("parent"), "key")
    )
    empty_df = build_payloads(edges_df.limit(0))

    def read_delivered_keys() -> DataFrame:
        return (
            dispatcher.attempts_at(empty_df)
            .filter(col("error").isNull())
            .selectExpr("key AS parent")
        )

    if retries_df is None:
        retries_df = create_empty_df(
            payloads.sparkSession, "key string, n_attempts int"
        )
    completed_df = dispatcher.attempts_at(empty_df).join(retries_df, "key", "left_anti")
    due_df = (
        edges_df.join(completed_df, "key", "left_anti")
        .join(retries_df, "key", "left")
        .fillna({"n_attempts": 0})
    )
    pending_df = stage(_clear_delivered_parents(due_df, read_delivered_keys()))
    trees_df = aggregate_ancestors(
        pending_df.selectExpr("key AS node", "parent"), {}
    ).filter(col("state") == "rooted")
    rooted_df = pending_df.join(
        trees_df.selectExpr("node AS key", "root", "length AS depth"), "key"
    )
    constraints = build_send_constraints(name=col("key"), after=col("parent"))
    batch_dispatcher = replace(dispatcher, wave_size=None)
    for batch_no, batch_df in enumerate(
        split_into_batches(
            rooted_df, ["depth", "key"], dispatcher.wave_size, build_payloads
        )
    ):
        if batch_no:
            # The attempt log grows with every batch, so prefilter it to this batch's parent keys.
            batch_df = _clear_delivered_parents(
                batch_df,
                stage(
                    read_delivered_keys().filter(
                        build_key_prefilter(batch_df, ["parent"])
                    )
                ),
            )
        batch_dispatcher.attempt(
            batch_df.withColumn("terms", constraints), lane=["root"], order=["depth"]
        )
    return dispatcher.attempts_at(empty_df)


def _clear_delivered_parents(df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Set `parent` to null where the parent has already been delivered."""
    joined_df = join_lookup(
        df, delivered_df.withColumn("has_arrived", lit(True)), "parent"
    )
    return joined_df.withColumn(
        "parent", when(col("has_arrived").isNull(), col("parent"))
    ).drop("has_arrived")
