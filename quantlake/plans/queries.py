"""Named queries over a data folder holding the input tables as ``<name>.parquet``.

Every function takes ``(spark, data_dir)`` plus optional parameters and
returns a lazy DataFrame; nothing is collected. Functions that write a lake
live in :mod:`quantlake.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators import activity, bar_history, correlations, features as feat
from quantlake.operators import quality, reports, signal_revisions as revisions, sketches, snapshots, watchlist
from quantlake.operators.bars import ohlcv_bars
from quantlake.operators.normalize import normalized_trades, quarantined_ticks, valid_trades
from quantlake.operators.pricepath import floored_price_path as _floored_price_path
from quantlake.operators.reconcile import reconcile_bars
from quantlake.operators.suspects import FACTOR, suspect_prices as _suspect_prices, without_suspect_prices
from quantlake.sources import tables
from quantlake.sources.lake import scratch_root

# Shared building blocks --------------------------------------------------------

def bars_from_ticks(spark: SparkSession, data_dir: str, interval: str = "5 minutes") -> DataFrame:
    """Bars over every valid raw tick, repeats included, whatever the watchlist."""
    return ohlcv_bars(valid_trades(tables.read_ticks(spark, data_dir)), interval)


def materialized_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars over all raw ticks, computed once and checkpointed to the shared folder.

    Reports that use bars more than once (directly and through features)
    read this instead of aggregating the raw ticks again for every use.
    """
    scratch_root(spark)
    return bars_from_ticks(spark, data_dir).checkpoint(eager=True)


def features_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-column feature table computed from bars over all raw ticks."""
    return feat.ml_features(bars_from_ticks(spark, data_dir))


def landed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks of tracked symbols (current config), in the raw trade zone's shape."""
    tracked = watchlist.require_nonempty(watchlist.tracked_symbols(tables.read_ticker_config(spark, data_dir)))
    valid = valid_trades(tables.read_ticks(spark, data_dir), keep_raw_columns=True)
    return watchlist.keep_tracked(valid, tracked)


def _latest_snapshot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_bars_from_snapshots(tables.read_bar_snapshots(spark, data_dir))


# Normalisation and quality ----------------------------------------------------

def trades_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick with UTC time, tidy symbol, NaN-free price and double size."""
    return normalized_trades(tables.read_ticks(spark, data_dir))


def quarantine_bad_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with an unusable time or symbol, with the raw text and the reason."""
    return quarantined_ticks(tables.read_ticks(spark, data_dir))


def suspect_prices(spark: SparkSession, data_dir: str, factor: float = FACTOR) -> DataFrame:
    """Valid trades whose price is impossible or more than ``factor`` times off the symbol's typical price that day."""
    return _suspect_prices(valid_trades(tables.read_ticks(spark, data_dir)), factor)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw batch file: rows, bad times, bad symbols, missing prices/sizes, full repeats."""
    return quality.data_quality_report(tables.read_ticks(spark, data_dir))


def late_trades_report(spark: SparkSession, data_dir: str, threshold_seconds: int = 7200) -> DataFrame:
    """Per trade day: rows, rows landing later than the threshold, and the worst delay."""
    return quality.late_trades_report(valid_trades(tables.read_ticks(spark, data_dir)), threshold_seconds)


def redelivered_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade records delivered, unchanged, in two or more batch files."""
    return quality.redelivered_trades(tables.read_ticks(spark, data_dir))


# Bars and reports ---------------------------------------------------------------

def build_bars_5m_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute bars over all valid ticks (the curated bars table, not written)."""
    return bars_from_ticks(spark, data_dir)


def ohlcv_bars_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars with the same rules as the 5-minute bars."""
    return bars_from_ticks(spark, data_dir, "1 hour")


def vwap_bars(spark: SparkSession, data_dir: str, interval: str = "5 minutes") -> DataFrame:
    """Bars with the volume-weighted average price of their trades beside the usual columns."""
    return ohlcv_bars(valid_trades(tables.read_ticks(spark, data_dir)), interval, with_vwap=True)


def bar_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing 5-minute session buckets per symbol and day, to tell quiet markets from feed outages."""
    return quality.bar_gaps(bars_from_ticks(spark, data_dir))


def daily_rollup(spark: SparkSession, data_dir: str, from_day=None, to_day=None) -> DataFrame:
    """Mean close, high, low and volume per symbol and day, over a day range (both ends
    included; an open end means no limit on that side)."""
    return reports.daily_rollup(bars_from_ticks(spark, data_dir), from_day, to_day)


def daily_rollup_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticks to bars to the daily rollup over the whole history, in one job (unordered)."""
    return reports.daily_rollup(bars_from_ticks(spark, data_dir), ordered=False)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded volume per symbol and day."""
    return reports.daily_volume(bars_from_ticks(spark, data_dir))


def latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bar start and close per symbol."""
    return reports.latest_close(bars_from_ticks(spark, data_dir))


def latest_bars(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most recent bars of every symbol."""
    return reports.latest_bars(bars_from_ticks(spark, data_dir), n)


def bars_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars per symbol, most first."""
    return reports.bars_per_symbol(bars_from_ticks(spark, data_dir))


def most_traded_symbol(spark: SparkSession, data_dir: str) -> str | None:
    """The normalised symbol with the most valid ticks (ties by symbol)."""
    top = (
        valid_trades(tables.read_ticks(spark, data_dir))
        .groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("symbol").asc())
        .limit(1)
        .first()
    )
    return top["symbol"] if top is not None else None


def order_flow_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bought against sold volume in every 5-minute bar."""
    return activity.order_flow_bars(valid_trades(tables.read_ticks(spark, data_dir), keep_raw_columns=True))


def volume_surges(spark: SparkSession, data_dir: str, factor: float = 3.0, min_days: int = 5, gap: str = "15 minutes") -> DataFrame:
    """Spells of trading far above a symbol's usual volume for the time of day."""
    return activity.volume_surges(bars_from_ticks(spark, data_dir), factor, min_days, gap)


def trading_bursts(spark: SparkSession, data_dir: str, gap: str = "30 seconds", min_trades: int = 10) -> DataFrame:
    """Series of a symbol's trades in quick succession, with their volume and price range."""
    return activity.trading_bursts(valid_trades(tables.read_ticks(spark, data_dir)), gap, min_trades)


def return_correlations(spark: SparkSession, data_dir: str, min_days: int = 10) -> DataFrame:
    """Correlation of daily returns for every pair of symbols, at prices without suspect trades."""
    trades = without_suspect_prices(valid_trades(tables.read_ticks(spark, data_dir)))
    scratch_root(spark)
    returns = correlations.weekday_returns(ohlcv_bars(trades)).checkpoint(eager=True)
    return correlations.return_correlations(returns, min_days)


def symbol_drilldown(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    start: str = "2024-02-05T00:00:00Z",
    end: str = "2024-03-04T00:00:00Z",
) -> DataFrame:
    """One symbol's bars over ``[start, end)``; by default the most traded symbol."""
    if symbol is None:
        symbol = most_traded_symbol(spark, data_dir) or ""
    return reports.symbol_drilldown(bars_from_ticks(spark, data_dir), symbol, start, end)


def top_symbols_by_volume(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per day the k symbols with the largest volume."""
    return reports.top_symbols_by_volume(reports.daily_volume(bars_from_ticks(spark, data_dir)), k)


def bars_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar with its one-bar return (all bar columns kept)."""
    return feat.with_bar_returns(bars_from_ticks(spark, data_dir))


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-bar simple return of every bar."""
    return bars_with_returns(spark, data_dir).select("symbol", "bar_start_time", "return_1")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-bar and 20-bar rolling volatility of one-bar returns for every bar."""
    return feat.with_rolling_volatility(bars_with_returns(spark, data_dir)).select(
        "symbol", "bar_start_time", "rolling_vol_5", "rolling_vol_20"
    )


def rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-bar rolling volume for every bar."""
    return feat.with_rolling_volume(bars_from_ticks(spark, data_dir)).select(
        "symbol", "bar_start_time", "rolling_volume_5"
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-bar and 20-bar moving averages of the close for every bar."""
    return feat.with_moving_averages(bars_from_ticks(spark, data_dir)).select(
        "symbol", "bar_start_time", "ma_5", "ma_20"
    )


def next_bar_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bar return and up/down label for every bar."""
    return feat.with_next_bar_targets(bars_from_ticks(spark, data_dir)).select(
        "symbol", "bar_start_time", "target_return_1_ahead", "target_direction_1_ahead"
    )


def time_window_features(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Return, average, volume and volatility over the last minutes of time before every bar."""
    return feat.time_window_features(bars_from_ticks(spark, data_dir), minutes)


def ml_features_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-column feature table from bars over all raw ticks (not written)."""
    return features_from_ticks(spark, data_dir)


def features_for_days(spark: SparkSession, data_dir: str, from_day="2024-02-12", to_day="2024-02-16") -> DataFrame:
    """Feature rows of a day range (by default one trading week), computed over the full
    history first so frames and targets at the range edges stay correct."""
    return reports.rows_in_day_range(features_from_ticks(spark, data_dir), from_day, to_day)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per symbol and next-bar direction."""
    return reports.label_distribution(features_from_ticks(spark, data_dir))


def intraday_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and max 5-bar rolling volatility per symbol and day."""
    return reports.intraday_volatility(features_from_ticks(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest close, its day's volume and mean rolling volatility, per symbol."""
    bars = materialized_bars(spark, data_dir)
    return reports.market_overview(bars, feat.ml_features(bars))


def ml_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16-column feature table with 1/3/6-bar returns, 6-bar volatility and up label."""
    return feat.ml_features_wide(bars_from_ticks(spark, data_dir))


def target_up_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per up label of the 16-column feature table."""
    return reports.target_up_distribution(ml_features_wide(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5/50/95% quantiles of one-bar returns per symbol."""
    return sketches.approx_return_quantiles(bar_returns(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of trade price per symbol and day."""
    return sketches.approx_price_quantiles(valid_trades(tables.read_ticks(spark, data_dir)))


def approx_distinct_symbols_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct symbols traded per day."""
    return sketches.approx_distinct_symbols_per_day(valid_trades(tables.read_ticks(spark, data_dir)))


# Lake-wide summaries -------------------------------------------------------------

def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct symbols of loaded ticks, bars and features."""
    ticks = tables.read_ticks(spark, data_dir)
    bars = materialized_bars(spark, data_dir)
    return quality.stage_summary({
        "trades": quality.ticks_for_summary(ticks),
        "bars": bars,
        "features": feat.ml_features(bars),
    })


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the trades, bars and features tables."""
    bars = materialized_bars(spark, data_dir)
    return quality.table_row_counts({
        "trades": landed_trades(spark, data_dir),
        "bars_5m": bars,
        "ml_features_5m": feat.ml_features(bars),
    })


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table, day and symbol of the trades, bars and features tables."""
    bars = materialized_bars(spark, data_dir)
    return quality.partition_row_counts({
        "trades": landed_trades(spark, data_dir),
        "bars_5m": bars,
        "ml_features_5m": feat.ml_features(bars),
    })


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of raw ticks, bars and features."""
    bars = materialized_bars(spark, data_dir)
    return quality.missing_values({
        "ticks": tables.read_ticks(spark, data_dir),
        "bars_5m": bars,
        "ml_features_5m": feat.ml_features(bars),
    })


def trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of landed trades (valid ticks of tracked symbols), repeats included."""
    return landed_trades(spark, data_dir).agg(F.count(F.lit(1)).alias("n_trades"))


def raw_trades_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trades in the catalog's declared shape: symbol, trade_time, price, size as double."""
    return landed_trades(spark, data_dir).select(
        "symbol", F.col("event_time").alias("trade_time"), "price", F.col("size").cast("double").alias("size")
    )


# Snapshots -------------------------------------------------------------------------

def bar_snapshots_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored bar once, from the newest snapshot file."""
    return snapshots.latest_snapshot_bars(tables.read_bar_snapshots(spark, data_dir))


def ml_features_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-column feature table over the newest copy of every stored bar (not written)."""
    return feat.ml_features(_latest_snapshot_bars(spark, data_dir))


def bar_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars breaking OHLC laws, with the rules they break."""
    return snapshots.bar_rule_violations(_latest_snapshot_bars(spark, data_dir))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars revised between snapshot runs, with first/last close and volume change."""
    return snapshots.snapshot_revisions(tables.read_bar_snapshots(spark, data_dir))


def late_trades_vs_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that arrived after their bar had been stored, beside the bar that reports showed then."""
    trades = valid_trades(tables.read_ticks(spark, data_dir))
    return bar_history.stored_bars_at_arrival(trades, tables.read_bar_snapshots(spark, data_dir))


def signal_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade signal a nightly run has shown, when it was first seen, and whether late trades left it standing."""
    return revisions.signal_revisions(valid_trades(tables.read_ticks(spark, data_dir)))


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot file: rows, symbols, covered days and rows unchanged since the previous copy."""
    return snapshots.snapshot_inventory(tables.read_bar_snapshots(spark, data_dir))


def bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars rebuilt from ticks against the newest stored snapshot bars."""
    return reconcile_bars(bars_from_ticks(spark, data_dir), _latest_snapshot_bars(spark, data_dir))


# Watchlist ---------------------------------------------------------------------------

def tracked_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked symbols of the current config; an empty set is an error."""
    return watchlist.require_nonempty(watchlist.tracked_symbols(tables.read_ticker_config(spark, data_dir)))


def parse_ticker_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean symbols of every watchlist form submission."""
    return watchlist.parse_ticker_text(tables.read_ticker_edits(spark, data_dir))


def apply_watchlist_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist after applying every form submission in order."""
    return watchlist.apply_watchlist_edits(
        tables.read_ticker_config(spark, data_dir), tables.read_ticker_edits(spark, data_dir)
    )


def tracked_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised trades of symbols on the edited watchlist."""
    return watchlist.keep_tracked(trades_normalized(spark, data_dir), apply_watchlist_edits(spark, data_dir))


def untracked_symbol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols arriving in ticks that the current config does not track."""
    return quality.untracked_symbol_activity(
        valid_trades(tables.read_ticks(spark, data_dir)),
        watchlist.tracked_symbols(tables.read_ticker_config(spark, data_dir)),
    )


# Price paths ---------------------------------------------------------------------

def floored_price_path(spark: SparkSession, data_dir: str, default_start: float = 100.0, floor: float = 1.0) -> DataFrame:
    """Price levels from per-symbol changes, never below the floor."""
    return _floored_price_path(
        tables.read_price_steps(spark, data_dir),
        tables.read_instruments(spark, data_dir),
        default_start=default_start,
        floor=floor,
    )

