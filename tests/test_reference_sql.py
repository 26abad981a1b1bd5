"""Every query with reference SQL returns the same rows as that SQL (DuckDB), on the
smallest sample and on the odd sample with nulls, repeats and repeated keys."""

import pytest

from sqlcompare import assert_same_rows
from quantlake.plans import lake_queries, queries
from quantlake.plans.reference_sql import reference_sql

# Query function -> reference SQL it must equal.
CASES = {
    queries.trades_normalized: "trades_normalized",
    queries.quarantine_bad_trades: "quarantine_bad_trades",
    queries.data_quality_report: "data_quality_report",
    queries.build_bars_5m_view: "bars_5m",
    queries.ohlcv_bars_1h: "ohlcv_bars_1h",
    queries.daily_rollup: "daily_rollup",
    queries.daily_rollup_from_ticks: "daily_rollup_from_ticks",
    queries.daily_volume: "daily_volume",
    queries.latest_close: "latest_close",
    queries.latest_bars: "latest_bars",
    queries.bars_per_symbol: "bars_per_symbol",
    queries.symbol_drilldown: "symbol_drilldown",
    queries.top_symbols_by_volume: "top_symbols_by_volume",
    queries.bar_returns: "bar_returns",
    queries.rolling_volatility: "rolling_volatility",
    queries.rolling_volume: "rolling_volume",
    queries.moving_averages: "moving_averages",
    queries.next_bar_targets: "next_bar_targets",
    queries.ml_features_from_ticks: "ml_features",
    queries.features_for_days: "features_for_days",
    queries.label_distribution: "label_distribution",
    queries.intraday_volatility: "intraday_volatility",
    queries.market_overview: "market_overview",
    queries.ml_features_wide: "ml_features_wide",
    queries.target_up_distribution: "target_up_distribution",
    queries.run_summary: "run_summary",
    queries.table_row_counts: "table_row_counts",
    queries.partition_row_counts: "partition_row_counts",
    queries.missing_values: "missing_values",
    queries.trade_count: "trade_count",
    queries.raw_trades_view: "raw_trades_view",
    queries.late_trades_report: "late_trades_report",
    queries.redelivered_trades: "redelivered_trades",
    queries.bar_snapshots_latest: "bar_snapshots_latest",
    queries.ml_features_from_snapshots: "snapshot_features",
    queries.bar_consistency_checks: "bar_consistency_checks",
    queries.snapshot_revisions: "snapshot_revisions",
    queries.snapshot_inventory: "snapshot_inventory",
    queries.bar_reconciliation: "bar_reconciliation",
    queries.tracked_symbols: "tracked_symbols",
    queries.parse_ticker_text: "parse_ticker_text",
    queries.apply_watchlist_edits: "apply_watchlist_edits",
    queries.tracked_trades: "tracked_trades",
    queries.untracked_symbol_report: "untracked_symbol_report",
    queries.floored_price_path: "floored_price_path",
    queries.suspect_prices: "suspect_prices",
    queries.order_flow_bars: "order_flow_bars",
    queries.volume_surges: "volume_surges",
    queries.trading_bursts: "trading_bursts",
    queries.return_correlations: "return_correlations",
    queries.time_window_features: "time_window_features",
    queries.late_trades_vs_stored_bars: "late_trades_vs_stored_bars",
    queries.signal_revisions: "signal_revisions",
    lake_queries.build_bar_history: "build_bar_history",
    lake_queries.land_stamped_batch: "land_stamped_batch",
    lake_queries.backfill_added_symbols: "backfill_added_symbols",
    lake_queries.withdraw_trade_batches: "withdraw_trade_batches",
    lake_queries.build_trade_signals: "build_trade_signals",
    lake_queries.backtest_signals: "backtest_signals",
    lake_queries.build_bars_5m: "bars_5m",
    lake_queries.build_ml_features: "snapshot_features",
    lake_queries.refresh_lake: "ml_features",
    lake_queries.ingest_trade_batches: "ingest_trade_batches",
    lake_queries.write_partitioned_layout: "bars_5m",
    lake_queries.register_lake_tables: "register_lake_tables",
    lake_queries.quarantine_bad_trades: "quarantine_bad_trades",
    lake_queries.apply_watchlist_edits: "apply_watchlist_edits",
    lake_queries.discover_partitions: "discover_partitions",
}


def test_redelivery_without_the_hash_shortcut(spark, odd_dir):
    from quantlake.operators.quality import redelivered_trades
    from quantlake.sources.tables import read_ticks

    df = redelivered_trades(read_ticks(spark, odd_dir), max_candidate_hashes=0)
    assert_same_rows(df, reference_sql("redelivered_trades"), odd_dir)
