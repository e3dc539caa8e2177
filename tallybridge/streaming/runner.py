"""Run a streaming query with a `foreachBatch` handler."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallybridge.storage.folders import Folder, staging

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def run_stream(
    stream: DataFrame,
    handle: Callable[[DataFrame], None],
    progress: Folder,
    interval: timedelta | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQueryProgress]:
    """Pass each micro-batch's new or updated rows to `handle`, checkpointing offsets and state in `progress`.

    Without an `interval`, returns once the available input is processed; otherwise blocks until the query is stopped.
    The last micro-batch is replayed after a crash, so `handle` must be idempotent.
    `state_partitions` applies only on the first start and defaults to the session's shuffle partition count.
    Staged data is cleaned up after each micro-batch. Returns the query's recent progress updates.
    """

    def handle_batch(batch_df: DataFrame, _: int) -> None:
        with staging():
            handle(batch_df)

    trigger = (
        {"processingTime": f"{interval.total_seconds()} seconds"}
        if interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", progress.path)
        .trigger(**trigger)
        .foreachBatch(handle_batch)
    )
    conf = stream.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_SETTING)
    # The query copies the session config at startup, so the override can be reverted right after.
    conf.set(_SHUFFLE_PARTITIONS_SETTING, str(state_partitions or original_partitions))
    try:
        query = writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
    query.awaitTermination()
    return query.recentProgress
