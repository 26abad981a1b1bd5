"""Approximate aggregates against exact brute-force answers on the sample tables."""

import math

from pyspark.sql import functions as F

from quantlake.functions import utc_day
from quantlake.operators.normalize import valid_trades
from quantlake.operators.sketches import approx_distinct_symbols_per_day, approx_price_quantiles
from quantlake.sources.tables import read_ticks


def _rank_ok(values, got, q, tol=0.01):
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(abs(r - target) <= max(tol * n, 1) for r in ranks)


def test_price_quantiles_within_rank_tolerance(spark, odd_dir):
    valid = valid_trades(read_ticks(spark, odd_dir))
    got = {(r.symbol, r.day): r for r in approx_price_quantiles(valid).collect()}
    exact = (
        valid.where(F.col("price").isNotNull())
        .groupBy("symbol", utc_day("event_time").alias("day"))
        .agg(F.collect_list("price").alias("prices"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r.symbol, r.day)]
        assert g.n_prices == len(r.prices)
        assert _rank_ok(r.prices, g.p50, 0.5) and _rank_ok(r.prices, g.p95, 0.95)


def test_distinct_symbols_within_five_percent(spark, odd_dir):
    valid = valid_trades(read_ticks(spark, odd_dir))
    exact = {r.day: r.n for r in valid.groupBy(utc_day("event_time").alias("day"))
             .agg(F.count_distinct("symbol").alias("n")).collect()}
    got = {r.day: r.n_symbols_approx for r in approx_distinct_symbols_per_day(valid).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_return_quantiles_within_rank_tolerance(spark, odd_dir):
    from quantlake.operators.bars import ohlcv_bars
    from quantlake.operators.features import with_bar_returns
    from quantlake.operators.sketches import approx_return_quantiles

    returns = with_bar_returns(ohlcv_bars(valid_trades(read_ticks(spark, odd_dir))))
    got = {r.symbol: r for r in approx_return_quantiles(returns).collect()}
    exact = (
        returns.where(F.col("return_1").isNotNull())
        .groupBy("symbol").agg(F.collect_list("return_1").alias("values"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        g = got[r.symbol]
        assert g.n_returns == len(r.values)
        for q, value in ((0.05, g.q05), (0.5, g.q50), (0.95, g.q95)):
            assert _rank_ok(r.values, value, q)
