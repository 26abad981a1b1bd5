"""Named queries that run lake jobs over a data folder and return what they wrote.

Each call writes a fresh lake under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and reads the resulting table back, so the
returned DataFrame is exactly what a reader of the lake sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quantlake import schemas
from quantlake.operators import signals, watchlist
from quantlake.operators.bars import ohlcv_bars
from quantlake.operators.normalize import valid_trades
from quantlake.operators.suspects import without_suspect_prices
from quantlake.plans import jobs, raw_zone, stored_bars, withdrawals
from quantlake.sources import catalog, tables
from quantlake.sources.lake import Lake, new_run_lake, read_partitioned, write_partitioned

TRADE_COLUMNS = schemas.TRADES.fieldNames()


def build_bars_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated 5-minute bars table from every raw tick batch and read it back."""
    lake = new_run_lake(spark, "bars")
    jobs.build_bars(spark, tables.read_ticks(spark, data_dir), lake)
    return jobs.read_bars(spark, lake)


def build_ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features from the newest copy of every stored bar snapshot and read them back."""
    lake = new_run_lake(spark, "features")
    jobs.build_features_from_snapshots(spark, tables.read_bar_snapshots(spark, data_dir), lake)
    return jobs.read_features(spark, lake)


def build_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every stored bar with the time it was valid, and read the history back."""
    lake = new_run_lake(spark, "history")
    stored_bars.extend_bar_history(spark, tables.read_bar_snapshots(spark, data_dir), lake)
    return stored_bars.read_bar_history(spark, lake)


def refreshed_lake(spark: SparkSession, data_dir: str, name: str = "lake") -> Lake:
    """A lake with landed trades, bars and features built from a data folder."""
    lake = new_run_lake(spark, name)
    ticks = tables.read_ticks(spark, data_dir)
    jobs.land_trades(spark, ticks, tables.read_ticker_config(spark, data_dir), lake)
    jobs.refresh_lake(spark, ticks, lake)
    return lake


def refresh_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bars and then features from all raw ticks; return the features table."""
    lake = new_run_lake(spark, "refresh")
    jobs.refresh_lake(spark, tables.read_ticks(spark, data_dir), lake)
    return jobs.read_features(spark, lake)


def ingest_trade_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw ticks of tracked symbols in the raw zone and read the zone back."""
    lake = new_run_lake(spark, "landing")
    jobs.land_trades(spark, tables.read_ticks(spark, data_dir), tables.read_ticker_config(spark, data_dir), lake)
    return jobs.read_landed_trades(spark, lake).select(*TRADE_COLUMNS)


def quarantine_bad_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unusable tick records to the quarantine folder and read them back."""
    lake = new_run_lake(spark, "quarantine")
    jobs.write_quarantine(spark, tables.read_ticks(spark, data_dir), lake)
    return jobs.read_quarantine(spark, lake)


def apply_watchlist_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the form edits, save the new watchlist version, and return its symbols as saved."""
    lake = new_run_lake(spark, "watchlist")
    config = tables.read_ticker_config(spark, data_dir)
    jobs.save_watchlist_version(spark, config, tables.read_ticker_edits(spark, data_dir), lake)
    saved = spark.read.schema(schemas.TICKER_CONFIG).parquet(lake.watchlist)
    return watchlist.tracked_symbols(saved)


def register_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, register its three tables in the catalog and count them by name.

    Each call builds a lake of its own, to which tables registered earlier are re-pointed.
    """
    return catalog.register_lake_tables(spark, refreshed_lake(spark, data_dir, "catalog"), replace=True)


def discover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, crawl its folders into catalog tables and report rows per day partition."""
    lake = refreshed_lake(spark, data_dir, "crawl")
    folders = {"trades": lake.raw_trades, "bars_5m": lake.bars, "ml_features_5m": lake.features}
    return catalog.discover_partitions(spark, folders, "market_discovered", lake)


def write_partitioned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars under ``day=.../symbol=...`` folders and read them back with their types."""
    lake = new_run_lake(spark, "layout")
    bars = ohlcv_bars(valid_trades(tables.read_ticks(spark, data_dir)))
    path = lake.path("curated", "bars_by_day_symbol")
    write_partitioned(bars, path, ("day", "symbol"), sort_by=("bar_start_time",), cluster=True)
    return read_partitioned(spark, path, schemas.BARS)


def land_stamped_batch(spark: SparkSession, data_dir: str, run_time: str = "2024-03-08T09:05:00+01:00") -> DataFrame:
    """Land all raw ticks of tracked symbols as the one batch of a run at ``run_time``, and read the zone back."""
    lake = new_run_lake(spark, "stamped")
    raw_zone.land_stamped_batch(spark, tables.read_ticks(spark, data_dir), tables.read_ticker_config(spark, data_dir), lake, run_time)
    return jobs.read_landed_trades(spark, lake)


def backfill_added_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw ticks under the saved watchlist, apply the form edits to it, and add the history of new symbols."""
    lake = new_run_lake(spark, "backfill")
    ticks, config = tables.read_ticks(spark, data_dir), tables.read_ticker_config(spark, data_dir)
    jobs.land_trades(spark, ticks, config, lake)
    edited = watchlist.apply_watchlist_edits(config, tables.read_ticker_edits(spark, data_dir))
    raw_zone.backfill_added_symbols(spark, ticks, watchlist.tracked_symbols(config), edited, lake)
    return jobs.read_landed_trades(spark, lake)


def withdraw_trade_batches(
    spark: SparkSession, data_dir: str, first: str = "2024-02-10T00:00:00Z", last: str = "2024-02-12T23:59:59Z",
) -> DataFrame:
    """Build a lake, withdraw the batches stamped from ``first`` to ``last``, and return its features table."""
    lake = refreshed_lake(spark, data_dir, "withdrawal")
    withdrawals.withdraw_batches(spark, lake, dt.datetime.fromisoformat(first), dt.datetime.fromisoformat(last))
    return jobs.read_features(spark, lake)


def build_trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the signals of crossing averages over bars from all raw ticks, and read them back."""
    lake = new_run_lake(spark, "signals")
    jobs.build_signals(spark, ohlcv_bars(valid_trades(tables.read_ticks(spark, data_dir))), lake)
    return jobs.read_signals(spark, lake)


def backtest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What following the signals would have returned per symbol, at prices without suspect trades.

    The positions themselves are written to the lake too.
    """
    lake = new_run_lake(spark, "backtest")
    trades = valid_trades(tables.read_ticks(spark, data_dir))
    jobs.build_signals(spark, ohlcv_bars(trades), lake)
    jobs.build_positions(spark, ohlcv_bars(without_suspect_prices(trades)), lake)
    return signals.backtest(spark.read.parquet(lake.positions))
