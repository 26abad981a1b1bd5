"""Rolling features and labels: warm-up, flat label, last bar, zero close, causality."""

import datetime as dt

import pytest

from quantlake.operators.features import all_bar_features, ml_features, ml_features_wide

BAR_SCHEMA = ("symbol string, bar_start_time timestamp, day date, open_price double, high_price double, "
              "low_price double, close_price double, volume double, num_trades bigint")


def _bars(spark, closes, volumes=None, symbol="AAA"):
    # Bars with a gap and a midnight in between; neither may change any result.
    t0 = dt.datetime(2025, 12, 15, 23, 40)
    rows = []
    for i, c in enumerate(closes):
        t = t0 + dt.timedelta(minutes=5 * i + (60 if i >= 3 else 0))
        v = float(volumes[i]) if volumes else 1.0
        rows.append((symbol, t, t.date(), c, c, c, c, v, 1))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_golden_warmup_flat_label_and_last_bar(spark):
    closes = [100.0, 102.0, 101.0, 103.0, 103.0, 105.0, 104.0, 106.0]
    got = ml_features(_bars(spark, closes, [10 * (i + 1) for i in range(8)])).orderBy("bar_start_time").collect()
    assert len(got) == 4
    expected = [
        (0.019802, 0.017150, None, 100.0, 101.5, None, 0.0, 0),
        (0.0, 0.014869, None, 150.0, 101.8, 101.8, 0.019417, 1),
        (0.019417, 0.013936, 0.013936, 200.0, 102.8, 102.333333, -0.009524, 0),
        (-0.009524, 0.014806, 0.014770, 250.0, 103.2, 102.571429, 0.019231, 1),
    ]
    cols = ["return_1", "rolling_vol_5", "rolling_vol_20", "rolling_volume_5", "ma_5", "ma_20",
            "target_return_1_ahead", "target_direction_1_ahead"]
    for row, exp in zip(got, expected):
        for c, e in zip(cols, exp):
            if e is None:
                assert row[c] is None, c
            else:
                assert row[c] == pytest.approx(e, abs=5e-7), c


def test_zero_close_drops_its_rows_but_feeds_frames(spark):
    closes = [10.0, 11.0, 12.0, 13.0, 0.0, 10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 16.0]
    got = ml_features(_bars(spark, closes)).orderBy("bar_start_time").collect()
    assert len(got) == 6
    assert got[0].close_price == 13.0 and got[0].target_return_1_ahead == pytest.approx(-1.0)
    bar7 = got[1]
    assert bar7.close_price == 11.0
    assert bar7.rolling_vol_5 == pytest.approx(0.545750, abs=5e-7)
    assert bar7.rolling_vol_20 == pytest.approx(0.489105, abs=5e-7)
    assert bar7.ma_5 == pytest.approx(9.2)


def test_short_symbol_has_no_features(spark):
    assert ml_features(_bars(spark, [1.0, 2.0, 3.0, 4.0])).count() == 0


def test_every_bar_keeps_a_row_before_filtering(spark):
    df = all_bar_features(_bars(spark, [1.0, 2.0, 3.0]))
    rows = df.orderBy("bar_start_time").collect()
    assert len(rows) == 3 and rows[0].return_1 is None and rows[-1].target_return_1_ahead is None
    assert rows[-1].target_direction_1_ahead == 0 and rows[0].rolling_volume_5 == 1.0


def test_changing_a_later_bar_changes_no_earlier_feature(spark):
    closes = [100.0 + (i % 7) - (i % 3) for i in range(40)]
    base = all_bar_features(_bars(spark, closes)).orderBy("bar_start_time").collect()
    closes2 = closes[:30] + [500.0] + closes[31:]
    changed = all_bar_features(_bars(spark, closes2)).orderBy("bar_start_time").collect()
    backward = ["return_1", "rolling_vol_5", "rolling_vol_20", "rolling_volume_5", "ma_5", "ma_20"]
    for a, b in zip(base[:30], changed[:30]):
        assert [a[c] for c in backward] == [b[c] for c in backward]
    assert base[29].target_return_1_ahead != changed[29].target_return_1_ahead


def test_wide_table_full_frames(spark):
    closes = [float(100 + i) for i in range(14)]
    rows = ml_features_wide(_bars(spark, closes)).orderBy("bar_start_time").collect()
    assert len(rows) == 13
    assert rows[0].return_1 is None and rows[1].return_1 == pytest.approx(1 / 100)
    assert rows[2].return_3 is None and rows[3].return_3 == pytest.approx(103 / 100 - 1)
    assert rows[5].vol_6 is None and rows[6].vol_6 is not None
    assert rows[4].sma_6 is None and rows[5].sma_6 == pytest.approx(102.5)
    assert rows[10].sma_12 is None and rows[11].sma_12 == pytest.approx(105.5)
    assert all(r.target_up == 1 for r in rows)


@pytest.mark.parametrize("chunk_days", [1, 2, 7])
def test_chunked_features_equal_whole_series(spark, odd_dir, chunk_days):
    from quantlake.operators.bars import ohlcv_bars
    from quantlake.operators.normalize import valid_trades
    from quantlake.sources.tables import read_ticks

    bars = ohlcv_bars(valid_trades(read_ticks(spark, odd_dir))).cache()
    for build in (ml_features, ml_features_wide):
        whole, chunked = build(bars), build(bars, chunk_days=chunk_days)
        assert chunked.count() == whole.count()
        assert chunked.exceptAll(whole).count() == 0 and whole.exceptAll(chunked).count() == 0
    bars.unpersist()


def test_chunked_features_on_sparse_series(spark):
    # One bar every few days: a chunk's 20 earlier bars lie many chunks back.
    rows = []
    t = dt.datetime(2024, 1, 1, 14, 30)
    for i in range(60):
        t += dt.timedelta(days=1 + (i % 4), minutes=5 * (i % 3))
        c = 100.0 + (i % 9) - (i % 4)
        rows.append(("SPRS", t, t.date(), c, c, c, c, float(i), 1))
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    whole, chunked = ml_features(bars), ml_features(bars, chunk_days=1)
    assert chunked.exceptAll(whole).count() == 0 and whole.exceptAll(chunked).count() == 0
    assert whole.count() == 56
