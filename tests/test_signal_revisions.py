"""Signals of nightly runs equal those of computing every run in full, also where few earlier bars leave the side open."""

import datetime as dt

import pytest

from quantlake import schemas
from quantlake.operators import signal_revisions as revisions
from quantlake.operators.bars import ohlcv_bars
from quantlake.operators.normalize import valid_trades
from quantlake.operators.signals import trade_signals

START = dt.datetime(2024, 2, 1)


def made_up_trades(spark):
    """BUSY swings with late trades; FLAT swings once, then keeps one price for weeks; RARE trades a few times a day."""
    def tick(symbol, time, price, arrival):
        name = f"trades_batch_{arrival:%Y%m%dT%H%M%SZ}.parquet"
        return (name, len(rows), time.isoformat(), symbol, price, 1, "BUY", "X", "made-up")

    rows = []
    for day in range(24):
        morning, midnight = START + dt.timedelta(days=day, hours=9), START + dt.timedelta(days=day + 1)
        for i in range(30):
            time = morning + dt.timedelta(minutes=5 * i)
            late = dt.timedelta(days=i % 3 if i % 11 == 0 else 0)
            rows.append(tick("BUSY", time, 50.0 + (i * (day + 3)) % 17, midnight + late))
            price = 20.0 + i if day == 0 else 30.0 if day < 22 else 30.0 - i
            rows.append(tick("FLAT", time, price, midnight))
            if i % 15 == 0:
                rows.append(tick("RARE", time, 10.0 + (day * 7 + i) % 13, midnight + dt.timedelta(seconds=i)))
    return valid_trades(spark.createDataFrame(rows, schemas.TICKS))


def computed_in_full(trades):
    """First and last run of every signal, from the signals of each run over all trades that had arrived."""
    arrived = trades.withColumn("run", revisions.next_midnight(revisions.batch_arrival_time("batch_file"))).checkpoint()
    runs = sorted(r[0] for r in arrived.select("run").distinct().collect())
    first, final = {}, set()
    for run in runs:
        final = {(r.symbol, r.bar_start_time, r.signal) for r in trade_signals(ohlcv_bars(arrived.where(arrived.run <= run))).collect()}
        for signal in final:
            first.setdefault(signal, run)
    return {(*signal, run, signal in final) for signal, run in first.items()}


@pytest.mark.parametrize("first_days", [1, 4])
def test_equals_computing_every_run_in_full(spark, monkeypatch, first_days):
    monkeypatch.setattr(revisions, "FIRST_DAYS", first_days)
    trades = made_up_trades(spark)
    rows = revisions.signal_revisions(trades).collect()
    expected = computed_in_full(trades)
    assert {tuple(row) for row in rows} == expected and len(rows) == len(expected)
    assert {row.symbol for row in rows} == {"BUSY", "FLAT", "RARE"}
    assert {row.is_final for row in rows} == {True, False}


def test_no_trades_give_no_signals(spark):
    assert revisions.signal_revisions(made_up_trades(spark).limit(0)).count() == 0
