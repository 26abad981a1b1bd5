"""Physical plans: no Python evaluation, one exchange for all feature windows,
partition and column pruning on the curated tables."""

import contextlib
import io

from quantlake.operators.bars import ohlcv_bars
from quantlake.operators.features import ml_features
from quantlake.operators.normalize import valid_trades
from quantlake.operators.reports import daily_rollup
from quantlake.plans import jobs, queries
from quantlake.sources.lake import new_run_lake
from quantlake.sources.tables import read_ticks


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


def test_no_python_evaluation(spark, small_dir):
    for fn in (queries.ml_features_from_ticks, queries.market_overview, queries.bar_reconciliation,
               queries.apply_watchlist_edits, queries.floored_price_path, queries.approx_price_quantiles):
        plan = _plan(fn(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_features_need_one_exchange_over_bars(spark, small_dir):
    lake = new_run_lake(spark, "t-plan")
    jobs.build_bars(spark, read_ticks(spark, small_dir), lake)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ml_features(jobs.read_bars(spark, lake)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Window [") >= 2


def test_day_range_prunes_partitions_and_columns(spark, small_dir):
    lake = new_run_lake(spark, "t-prune")
    jobs.build_bars(spark, read_ticks(spark, small_dir), lake)
    df = daily_rollup(jobs.read_bars(spark, lake), "2024-02-12", "2024-02-16")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "open_price" not in _plan(df).split("ReadSchema:")[-1].split("\n")[0]


def test_tick_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(ohlcv_bars(valid_trades(read_ticks(spark, small_dir))))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("side", "venue", "source"):
        assert unused not in read_schema


def test_top_k_queries_limit_before_the_shuffle(spark, small_dir):
    for fn in (queries.latest_bars, queries.top_symbols_by_volume):
        plan = _plan(fn(spark, small_dir))
        assert "WindowGroupLimit" in plan and "Partial" in plan, fn.__name__


def test_small_sides_are_broadcast_after_a_size_check(spark, small_dir):
    assert "BroadcastExchange" in _plan(queries.tracked_trades(spark, small_dir))
    assert "BroadcastExchange" in _plan(queries.redelivered_trades(spark, small_dir))


def test_reconciliation_reuses_the_bar_partitioning(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(queries.bar_reconciliation(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    # One exchange per aggregation side, none added for the join itself.
    assert plan.count("Exchange hashpartitioning") == 2
