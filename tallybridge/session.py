"""Spark session settings."""

import warnings
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SKEW_FACTOR_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

# Runtime settings that the jobs rely on.
REQUIRED_SETTINGS = {
    # Allow duplicate keys in JSON objects; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Defaults for sessions created by this package.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide skew.
    _SKEW_FACTOR_SETTING: "5",
    # JSON parsing and serialization are CPU-intensive, so even a 256 KB partition is worth its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming state is retained indefinitely, so it must stay off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job's stages exceed the default codegen cache of 100 classes, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up checkpoints that no plan references, which matters for streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a running session. The table readers call this automatically."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if not _is_skew_join_enabled(spark):
        warnings.warn(
            "this session cannot split hot join keys: enable adaptive skew joins and, beyond 2,000 shuffle"
            f" partitions, set {_SKEW_FACTOR_SETTING}",
            stacklevel=2,
        )
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tallybridge").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    get_conf = spark.conf.get
    is_adaptive = (
        get_conf("spark.sql.adaptive.enabled")
        == get_conf("spark.sql.adaptive.skewJoin.enabled")
        == "true"
    )
    can_detect_skew = (
        int(get_conf("spark.sql.shuffle.partitions")) <= 2000
        or float(get_conf(_SKEW_FACTOR_SETTING, "-1")) > 0
    )
    return is_adaptive and can_detect_skew
