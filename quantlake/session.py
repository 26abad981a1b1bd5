"""Session settings suited to the engine's jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore"
# Streaming aggregations keep one state entry per bar or symbol. RocksDB keeps
# that state on local disk instead of the executor heap, within a fixed amount
# of memory per executor, and a micro-batch saves only what it changed.
STATE_ON_DISK_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "1000",
}

# Settings every job relies on: UTC rendering of timestamps, adaptive query
# execution (coalesces small shuffle partitions, splits skewed ones, turns
# joins into broadcasts only after measuring the real size).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **STATE_ON_DISK_CONF,
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Render timestamps in UTC, the time zone of every lake table."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started in this block keep their state on local disk; the session's settings stay.

    A query that resumes from a checkpoint goes on with the state store it was begun with.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK_CONF}
    try:
        for key, value in STATE_ON_DISK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "quantlake", warehouse: str | None = None,
) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
