"""Bars: golden cases for bucket edges, open/close order, missing prices and sizes; properties."""

import datetime as dt

from pyspark.sql import functions as F

from quantlake.operators.bars import bar_state, bars_from_state, merge_bar_state, ohlcv_bars
from quantlake.operators.normalize import valid_trades

TICK_SCHEMA = "batch_file string, row_index bigint, event_time string, symbol string, price double, size bigint"

# Hand-made trades: the first row is not the open, two trades tie on time, a
# priced trade sits on a bucket edge, one bucket has no price, one has no size,
# and an offset moves a trade into the next day.
GOLDEN_TICKS = [
    ("b1", 1, "2025-12-15T14:31:00+00:00", "AAA", 102.0, 25),
    ("b1", 2, "2025-12-15T14:30:00+00:00", "AAA", 100.0, 10),
    ("b1", 3, "2025-12-15T14:34:59+00:00", "AAA", 99.0, 50),
    ("b1", 4, "2025-12-15T14:34:59+00:00", "AAA", 101.0, 100),
    ("b1", 5, "2025-12-15T14:35:00+00:00", "AAA", None, 10),
    ("b1", 6, "2025-12-15T14:36:00+00:00", "AAA", 103.0, 250),
    ("b1", 7, "2025-12-15T14:41:00+00:00", "AAA", None, 25),
    ("b1", 8, "2025-12-15T14:50:00+00:00", "AAA", 104.0, None),
    ("b1", 9, "2025-12-15T23:59:59+00:00", "BBB", 50.0, 10),
    ("b1", 10, "2025-12-15T19:00:00-05:00", "BBB", 51.0, 500),
]

EXPECTED = [
    ("AAA", dt.datetime(2025, 12, 15, 14, 30), dt.date(2025, 12, 15), 100.0, 102.0, 99.0, 101.0, 185.0, 4),
    ("AAA", dt.datetime(2025, 12, 15, 14, 35), dt.date(2025, 12, 15), 103.0, 103.0, 103.0, 103.0, 260.0, 1),
    ("AAA", dt.datetime(2025, 12, 15, 14, 50), dt.date(2025, 12, 15), 104.0, 104.0, 104.0, 104.0, 0.0, 1),
    ("BBB", dt.datetime(2025, 12, 15, 23, 55), dt.date(2025, 12, 15), 50.0, 50.0, 50.0, 50.0, 10.0, 1),
    ("BBB", dt.datetime(2025, 12, 16, 0, 0), dt.date(2025, 12, 16), 51.0, 51.0, 51.0, 51.0, 500.0, 1),
]


def _bars(spark, rows, **kw):
    return ohlcv_bars(valid_trades(spark.createDataFrame(rows, TICK_SCHEMA)), **kw)


def test_golden_bars(spark):
    got = sorted(tuple(r) for r in _bars(spark, GOLDEN_TICKS).collect())
    assert got == EXPECTED


def test_row_order_and_partitioning_do_not_matter(spark):
    df = spark.createDataFrame(list(reversed(GOLDEN_TICKS)), TICK_SCHEMA).repartition(7)
    got = sorted(tuple(r) for r in ohlcv_bars(valid_trades(df)).collect())
    assert got == EXPECTED


def test_tie_break_follows_batch_then_row(spark):
    rows = [
        ("b2", 0, "2025-12-15T14:30:00Z", "AAA", 5.0, 1),
        ("b1", 9, "2025-12-15T14:30:00Z", "AAA", 7.0, 1),
        ("b1", 3, "2025-12-15T14:30:00Z", "AAA", 6.0, 1),
    ]
    bar = _bars(spark, rows).first()
    assert (bar.open_price, bar.close_price) == (6.0, 5.0)


def test_repeats_count_and_bad_rows_are_ignored(spark):
    rows = [
        ("b1", 0, "2025-12-15T14:30:00Z", "aaa", 5.0, 1),
        ("b1", 0, "2025-12-15T14:30:00Z", "aaa", 5.0, 1),
        ("b1", 1, "not a time", "AAA", 9.0, 100),
        ("b1", 2, "2025-12-15T14:31:00Z", " \t", 9.0, 100),
        ("b1", 3, "2025-12-15T14:32:00Z", "AAA", float("nan"), 4),
    ]
    bar = _bars(spark, rows).first()
    assert (bar.symbol, bar.num_trades, bar.volume, bar.high_price) == ("AAA", 2, 6.0, 5.0)


def test_hourly_interval(spark):
    got = _bars(spark, GOLDEN_TICKS, interval="1 hour").where("symbol = 'AAA'").first()
    assert (got.open_price, got.close_price, got.num_trades, got.volume) == (100.0, 104.0, 6, 470.0)


def test_state_merge_equals_single_pass(spark, small_dir):
    from quantlake.sources.tables import read_ticks

    ticks = valid_trades(read_ticks(spark, small_dir))
    left, right = ticks.where("row_index % 2 = 0"), ticks.where("row_index % 2 = 1")
    merged = bars_from_state(merge_bar_state(bar_state(left).unionByName(bar_state(right))))
    direct = ohlcv_bars(ticks)
    assert merged.exceptAll(direct).count() == 0 and direct.exceptAll(merged).count() == 0


def test_ohlc_laws_on_sample(spark, small_dir):
    from quantlake.sources.tables import read_ticks

    bars = ohlcv_bars(valid_trades(read_ticks(spark, small_dir)))
    broken = bars.where(
        (F.col("low_price") > F.least("open_price", "close_price"))
        | (F.col("high_price") < F.greatest("open_price", "close_price"))
        | (F.col("num_trades") < 1)
    )
    assert broken.count() == 0
