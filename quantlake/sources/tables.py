"""Readers for the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantlake import schemas
from quantlake.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; with a schema, no footer inference is needed.

    All lake times are UTC, so the session renders timestamps in UTC.
    """
    use_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tick records, every batch file's rows as delivered."""
    return read_table(spark, data_dir, "ticks", schemas.TICKS)


def read_bar_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar files written by earlier bar runs, one ``snapshot_file`` per run."""
    return read_table(spark, data_dir, "bar_snapshots")


def read_ticker_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved versions of the watchlist configuration."""
    return read_table(spark, data_dir, "ticker_config")


def read_ticker_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist form submissions made after the newest configuration."""
    return read_table(spark, data_dir, "ticker_edits")


def read_price_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol price changes with their sequence numbers."""
    return read_table(spark, data_dir, "price_steps")


def read_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed symbols with their reference start price."""
    return read_table(spark, data_dir, "instruments")
