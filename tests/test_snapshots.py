"""Stored snapshots: newest wins, repeated runs, revisions, inventory and OHLC checks."""

import datetime as dt

from quantlake.operators.features import ml_features
from quantlake.operators.snapshots import (
    bar_rule_violations,
    latest_bars_from_snapshots,
    latest_snapshot_bars,
    snapshot_inventory,
    snapshot_revisions,
)

SNAP_SCHEMA = ("snapshot_file string, symbol string, bar_start_time timestamp, day date, open_price double, "
               "high_price double, low_price double, close_price double, volume double, num_trades bigint")

T0 = dt.datetime(2024, 2, 5, 14, 30)


def _snap(file, i, close, volume=100.0, n=3, o=None, h=None, low=None):
    t = T0 + dt.timedelta(minutes=5 * i)
    o = close if o is None else o
    return (file, "AAA", t, t.date(), o, h if h is not None else max(o, close), low if low is not None else min(o, close),
            close, volume, n)


def test_repeated_snapshots_collapse_to_one_copy(spark):
    closes = [100.0, 102.0, 101.0, 103.0, 103.0, 105.0, 104.0, 106.0]
    once = [_snap("bars_5m_20240206T003000Z.parquet", i, c, 10.0 * (i + 1)) for i, c in enumerate(closes)]
    twice = once + [("bars_5m_20240207T003000Z.parquet",) + r[1:] for r in once]
    snaps = spark.createDataFrame(twice, SNAP_SCHEMA)
    latest = latest_snapshot_bars(snaps)
    assert latest.count() == 8
    assert {r.snapshot_file for r in latest.collect()} == {"bars_5m_20240207T003000Z.parquet"}
    feats = ml_features(latest_bars_from_snapshots(snaps)).collect()
    assert len(feats) == 4 and sum(r.target_direction_1_ahead for r in feats) == 2
    naive = ml_features(snaps.drop("snapshot_file")).collect()
    assert len(naive) == 12


def test_newest_copy_wins_with_revision(spark):
    rows = [
        _snap("bars_5m_20240206T003000Z.parquet", 0, 10.0, 100.0),
        _snap("bars_5m_20240207T003000Z.parquet", 0, 11.0, 150.0, n=4),
        _snap("bars_5m_20240208T003000Z.parquet", 0, 11.0, 150.0, n=4),
        _snap("bars_5m_20240206T003000Z.parquet", 1, 20.0),
    ]
    snaps = spark.createDataFrame(rows, SNAP_SCHEMA)
    latest = {r.bar_start_time: r for r in latest_snapshot_bars(snaps).collect()}
    assert latest[T0].close_price == 11.0 and latest[T0].snapshot_file.startswith("bars_5m_20240208")
    rev = snapshot_revisions(snaps).collect()
    assert len(rev) == 1
    r = rev[0]
    assert (r.n_snapshots, r.n_versions, r.first_close, r.last_close, r.volume_change) == (3, 2, 10.0, 11.0, 50.0)
    inv = {r.snapshot_file: r for r in snapshot_inventory(snaps).collect()}
    assert inv["bars_5m_20240206T003000Z.parquet"].n_same_as_previous == 0
    assert inv["bars_5m_20240207T003000Z.parquet"].n_same_as_previous == 0
    assert inv["bars_5m_20240208T003000Z.parquet"].n_same_as_previous == 1
    assert inv["bars_5m_20240206T003000Z.parquet"].n_rows == 2


def test_ohlc_rule_violations(spark):
    rows = [
        _snap("s", 0, 10.0),
        _snap("s", 1, 10.0, o=9.0, low=9.5),
        _snap("s", 2, 10.0, o=11.0, h=10.5),
        _snap("s", 3, 0.0, o=1.0, low=0.0, h=1.0),
        _snap("s", 4, 10.0, volume=-1.0, n=0),
    ]
    got = {r.bar_start_time: r.rules for r in bar_rule_violations(spark.createDataFrame(rows, SNAP_SCHEMA)).collect()}
    def m(i):
        return T0 + dt.timedelta(minutes=5 * i)

    assert m(0) not in got
    assert got[m(1)] == "low_above_open_close"
    assert got[m(2)] == "high_below_open_close"
    assert got[m(3)] == "nonpositive_price"
    assert got[m(4)] == "negative_volume,no_trades"
