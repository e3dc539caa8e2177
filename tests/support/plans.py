"""Helpers for inspecting physical plans and simulating large-table execution on small inputs."""

import io
from contextlib import contextmanager, redirect_stdout

# Disable automatic broadcast joins and partition coalescing, and lower the skew threshold for small partitions.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@contextmanager
def session_settings(spark, settings):
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def explain_plan(df, mode="formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_executed_plan(df) -> str:
    df.collect()
    return explain_plan(df, "simple")


def count_shuffled_rows(df) -> int:
    """Run a query and return the number of shuffle records written, excluding subqueries."""

    def count_records_written(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_records_written(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return n_records + sum(
            count_records_written(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())
