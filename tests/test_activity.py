"""Histories, bursts and correlations on small made-up rows, against plain Python."""

import datetime as dt
import itertools
import random
import statistics

from quantlake import schemas
from quantlake.operators.activity import trading_bursts
from quantlake.operators.correlations import return_correlations
from quantlake.plans import stored_bars
from quantlake.sources.lake import new_run_lake


def stored(spark, rows):
    """Snapshot rows from (day of the file, day of the bar, close), made up for these tests."""
    data = [
        (f"bars_5m_202402{written:02d}T003000Z.parquet", "AA", dt.datetime(2024, 2, day, 15), dt.date(2024, 2, day), 1.0, 9.0, 1.0, close, 5.0, 2)
        for written, day, close in rows
    ]
    return spark.createDataFrame(data, schemas.BAR_SNAPSHOTS)


def history(spark, lake):
    return sorted((r.day.day, r.valid_from.day, r.valid_to and r.valid_to.day, r.close_price) for r in stored_bars.read_bar_history(spark, lake).collect())


def test_history_follows_files_in_any_order(spark):
    rows = [(6, 5, 2.0), (7, 5, 3.0), (7, 6, 4.0), (8, 5, 3.0), (8, 6, 4.0), (9, 5, 2.0), (9, 5, 2.0)]
    expected = [(5, 6, 7, 2.0), (5, 7, 9, 3.0), (5, 9, None, 2.0), (6, 7, None, 4.0)]
    whole = new_run_lake(spark, "t-history")
    stored_bars.extend_bar_history(spark, stored(spark, rows), whole)
    assert history(spark, whole) == expected
    lake, seen = new_run_lake(spark, "t-history"), []
    for written in (7, 9, 6, 8, 8):
        seen += [row for row in rows if row[0] == written and row not in seen]
        stored_bars.extend_bar_history(spark, stored(spark, seen), lake, [f"bars_5m_202402{written:02d}T003000Z.parquet"])
    assert history(spark, lake) == expected


def test_bursts_end_only_at_whole_gaps(spark):
    start = dt.datetime(2024, 2, 5, 15)
    seconds = [0, 29, 58, 87, 117, 118, 200, 229.5, 259.5]
    trades = spark.createDataFrame(
        [("AA", start + dt.timedelta(seconds=s), 10.0, 1) for s in seconds], "symbol string, event_time timestamp, price double, size long")
    found = trading_bursts(trades, "30 seconds", min_trades=2).orderBy("start_time").collect()
    assert [((r.start_time - start).total_seconds(), (r.end_time - start).total_seconds(), r.n_trades) for r in found] == [
        (0, 87, 4), (117, 118, 2), (200, 229.5, 2)]


def test_correlations_do_not_depend_on_blocks(spark):
    rng = random.Random(5)
    days = [dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(20)]
    series = {f"S{i}": {day: rng.gauss(0, 0.02) for day in days if rng.random() < 0.8} for i in range(7)}
    series["FLAT"] = dict.fromkeys(days, 0.01)
    expected = {}
    for a, b in itertools.combinations(sorted(series), 2):
        common = sorted(series[a].keys() & series[b].keys())
        if len(common) >= 12:
            x, y = [series[a][day] for day in common], [series[b][day] for day in common]
            expected[a, b] = (len(common), None if "FLAT" in (a, b) else round(statistics.correlation(x, y), 9))
    returns = spark.createDataFrame([(s, day, r) for s, values in series.items() for day, r in values.items()], "symbol string, day date, return double")
    for size in (2, 500):
        found = return_correlations(returns, 12, size).collect()
        assert len(found) == len(expected)
        assert {(r.symbol_a, r.symbol_b): (r.n_days, r.correlation if r.correlation is None else round(r.correlation, 9)) for r in found} == expected
    assert return_correlations(returns.limit(0)).count() == 0
