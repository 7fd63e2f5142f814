"""Recommended Spark configuration. Results do not depend on these settings, ANSI mode or the time zone."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even when the next stage could reuse the join's partitioning. This adds a shuffle only
# when a join key is actually skewed.
JOIN_CONFIG = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Streaming state never expires in these jobs, so store it on disk in RocksDB instead of on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These take effect only when a session starts.
STARTUP_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study exceeds the default codegen cache size of 100 classes, which would repeatedly recompile its joins.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "salescast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this module's defaults, overridden by ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    set_defaults(spark, JOIN_CONFIG | STATE_STORE_CONFIG)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any ``settings`` not already set on the session and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session for the duration of a ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
