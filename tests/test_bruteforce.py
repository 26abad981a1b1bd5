"""Bars and features against straightforward Python and pandas versions on random rows,
including tied times, missing prices and sizes, repeats, zero closes and bad rows."""

import datetime as dt
import math
import random

import pandas as pd
import pytest

from quantlake.operators.bars import ohlcv_bars
from quantlake.operators.features import all_bar_features
from quantlake.operators.normalize import valid_trades

TICK_SCHEMA = "batch_file string, row_index bigint, event_time string, symbol string, price double, size bigint"
BAR_SCHEMA = ("symbol string, bar_start_time timestamp, day date, open_price double, high_price double, "
              "low_price double, close_price double, volume double, num_trades bigint")


def _random_ticks(seed, n=400):
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 2, 5, 23, 40, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        t = t0 + dt.timedelta(seconds=rng.choice([0, 0, 30, 61, 299, 300, 901]) * rng.randint(0, 6))
        text = t.strftime("%Y-%m-%dT%H:%M:%S") + rng.choice(["+00:00", "Z", "", ".5"])
        if rng.random() < 0.05:
            text = "junk"
        price = rng.choice([None, float("nan"), 0.0, round(rng.uniform(1, 20), 2), round(rng.uniform(1, 20), 2)])
        size = rng.choice([None, 1, 10, 100])
        sym = rng.choice(["aaa", " AAA", "BBB\t", "", None, "ccc"])
        rows.append((f"b{rng.randint(0, 3)}", i, text, sym, price, size))
    # Whole-row copies, as a re-delivered batch would hold.
    rows += rows[:20]
    return rows


def _python_bars(rows):
    groups = {}
    for batch, idx, text, sym, price, size in rows:
        s = sym.strip().upper() if sym is not None else ""
        if not s or text == "junk":
            continue
        body = text[:-6] if text.endswith("+00:00") else text.rstrip("Z")
        t = dt.datetime.fromisoformat(body)
        start = t.replace(second=0, microsecond=0, minute=t.minute - t.minute % 5)
        price = None if price is None or math.isnan(price) else price
        groups.setdefault((s, start), []).append((t, batch, idx, price, size))
    out = []
    for (s, start), trades in groups.items():
        priced = sorted((t, b, i, p) for t, b, i, p, _ in trades if p is not None)
        if not priced:
            continue
        prices = [p for *_, p in priced]
        volume = float(sum(z for *_, z in trades if z is not None))
        out.append((s, start, start.date(), priced[0][3], max(prices), min(prices), priced[-1][3], volume, len(priced)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bars_match_python(spark, seed):
    rows = _random_ticks(seed)
    got = sorted(tuple(r) for r in ohlcv_bars(valid_trades(spark.createDataFrame(rows, TICK_SCHEMA))).collect())
    assert got == _python_bars(rows)


def _pandas_features(bars: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in bars.sort_values(["symbol", "bar_start_time"]).groupby("symbol"):
        g = g.copy()
        prev = g["close_price"].shift(1)
        g["return_1"] = (g["close_price"] / prev.where(prev != 0)) - 1
        g["rolling_vol_5"] = g["return_1"].rolling(5, min_periods=3).std()
        g["rolling_vol_20"] = g["return_1"].rolling(20, min_periods=5).std()
        g["rolling_volume_5"] = g["volume"].rolling(5, min_periods=1).sum()
        g["ma_5"] = g["close_price"].rolling(5, min_periods=3).mean()
        g["ma_20"] = g["close_price"].rolling(20, min_periods=5).mean()
        close = g["close_price"]
        g["target_return_1_ahead"] = g["close_price"].shift(-1) / close.where(close != 0) - 1
        out.append(g)
    return pd.concat(out)


@pytest.mark.parametrize("seed", [4, 5])
def test_features_match_pandas_rolling(spark, seed):
    rng = random.Random(seed)
    rows = []
    for sym in ["AAA", "BBB", "CCC"]:
        t = dt.datetime(2024, 2, 5, 14, 30)
        for _ in range(rng.randint(1, 60)):
            t += dt.timedelta(minutes=5 * rng.choice([1, 1, 2, 300]))
            c = rng.choice([0.0, round(rng.uniform(5, 15), 2), round(rng.uniform(5, 15), 2)])
            rows.append((sym, t, t.date(), c, c, c, c, float(rng.randint(0, 50)), 1))
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    got = {(r.symbol, r.bar_start_time): r for r in all_bar_features(bars).collect()}
    expected = _pandas_features(pd.DataFrame(rows, columns=[f.split()[0] for f in BAR_SCHEMA.split(", ")]))
    assert len(got) == len(expected)
    cols = ["return_1", "rolling_vol_5", "rolling_vol_20", "rolling_volume_5", "ma_5", "ma_20", "target_return_1_ahead"]
    for _, e in expected.iterrows():
        g = got[(e["symbol"], e["bar_start_time"].to_pydatetime())]
        for c in cols:
            if pd.isna(e[c]):
                assert g[c] is None, (c, e["bar_start_time"])
            else:
                assert g[c] == pytest.approx(e[c], rel=1e-9, abs=1e-12), c
        assert g["target_direction_1_ahead"] == (1 if (not pd.isna(e["target_return_1_ahead"]) and e["target_return_1_ahead"] > 0) else 0)
