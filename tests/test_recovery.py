"""Stopped and repeated lake runs end in the same tables as one full rebuild."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.operators.bars import ohlcv_bars
from quantlake.operators.quality import bar_gaps
from quantlake.plans import jobs
from quantlake.sources import lake as lake_module
from quantlake.sources.lake import new_run_lake, replace_partitions, finish_pending_write


def ticks_of(spark, rows):
    """Raw ticks from (batch, minute of 5 February 2024, symbol, price) rows, made up for these tests."""
    start = dt.datetime(2024, 2, 5, 14, 30)
    data = [
        (f"trades_batch_{batch}.parquet", i, (start + dt.timedelta(minutes=minute)).isoformat() + "+00:00", symbol, price, 10, "BUY", "X", "simulator")
        for i, (batch, minute, symbol, price) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.TICKS)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def rebuilt(spark, ticks):
    lake = new_run_lake(spark, "t-rebuilt")
    jobs.refresh_lake(spark, ticks, lake)
    return rows_of(jobs.read_bars(spark, lake)), rows_of(jobs.read_features(spark, lake))


OLD = [("a", m, s, 10.0 + m % 7) for m in range(0, 60, 5) for s in ("AA", "BB")]
NEW = [("b", 60, "AA", 12.0), ("b", 62, "BB", 11.0), ("b", 12, "AA", 30.0)]


def test_new_batch_after_a_full_build(spark):
    lake = new_run_lake(spark, "t-after-full")
    jobs.refresh_lake(spark, ticks_of(spark, OLD), lake)
    jobs.refresh_incremental(spark, ticks_of(spark, OLD + NEW).where("batch_file like '%_b.%'"), lake)
    assert (rows_of(jobs.read_bars(spark, lake)), rows_of(jobs.read_features(spark, lake))) == rebuilt(spark, ticks_of(spark, OLD + NEW))


def test_build_without_state_refuses_new_batches(spark):
    lake = new_run_lake(spark, "t-stateless")
    jobs.refresh_lake(spark, ticks_of(spark, OLD), lake)
    jobs.refresh_lake(spark, ticks_of(spark, OLD), lake, keep_state=False)
    with pytest.raises(RuntimeError, match="keep_state"):
        jobs.refresh_incremental(spark, ticks_of(spark, NEW), lake)


@pytest.mark.parametrize("stop_at", ["bar_state", "bars", "features"])
def test_stopped_scheduled_run_is_completed(spark, tmp_path, monkeypatch, stop_at):
    folder, lake = tmp_path / "raw", new_run_lake(spark, "t-stopped")
    ticks = ticks_of(spark, OLD + NEW)

    def batch_files(letter):
        own = ticks.where(F.col("batch_file").contains(f"_{letter}."))
        frame = own.drop("batch_file", "row_index").toPandas()
        folder.mkdir(exist_ok=True)
        frame.to_parquet(folder / f"trades_batch_{letter}.parquet", coerce_timestamps="us", index=False)

    batch_files("a")
    jobs.apply_new_raw_batches(spark, str(folder), lake)
    batch_files("b")
    write = lake_module.write_partitioned

    def stopped(df, path, *args, **settings):
        if path == {"bar_state": lake.path("curated", "bar_state"), "bars": lake.bars, "features": lake.features}[stop_at]:
            raise KeyboardInterrupt
        return write(df, path, *args, **settings)

    monkeypatch.setattr(lake_module, "write_partitioned", stopped)
    with pytest.raises(KeyboardInterrupt):
        jobs.apply_new_raw_batches(spark, str(folder), lake)
    monkeypatch.undo()
    jobs.apply_new_raw_batches(spark, str(folder), lake)
    bars, features = rebuilt(spark, jobs_ticks(spark, folder))
    assert rows_of(jobs.read_bars(spark, lake)) == bars
    assert rows_of(jobs.read_features(spark, lake)) == features


def jobs_ticks(spark, folder):
    from quantlake.sources.raw_batches import read_raw_batches

    return read_raw_batches(spark, str(folder))


def test_stopped_replacement_is_finished_and_empty_partitions_cleared(spark, monkeypatch, tmp_path):
    path = str(tmp_path / "table")
    table = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "k string, day int")
    table.write.partitionBy("day").parquet(path)
    write = lake_module.write_partitioned
    monkeypatch.setattr(lake_module, "write_partitioned", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        replace_partitions(spark.createDataFrame([("d", 1), ("b", 1)], "k string, day int"), path, "day", [1])
    monkeypatch.setattr(lake_module, "write_partitioned", write)
    finish_pending_write(spark, path, ("day",))
    assert rows_of(spark.read.parquet(path)) == [("b", 1), ("c", 2), ("d", 1)]
    replace_partitions(spark.createDataFrame([("e", 2)], "k string, day int"), path, "day", [1, 2])
    assert rows_of(spark.read.parquet(path)) == [("e", 2)]


def test_clean_feed_and_short_series_give_empty_tables(spark):
    lake, ticks = new_run_lake(spark, "t-empty"), ticks_of(spark, OLD[:4])
    jobs.write_quarantine(spark, ticks, lake)
    assert jobs.read_quarantine(spark, lake).count() == 0
    jobs.refresh_lake(spark, ticks, lake)
    assert jobs.read_features(spark, lake).count() == 0


def test_two_watchlist_saves_keep_both_edits(spark):
    lake = new_run_lake(spark, "t-watchlist")
    config = spark.createDataFrame([(4, dt.datetime(2024, 1, 1), ["AA"], [])], schemas.TICKER_CONFIG)
    for number, symbol in enumerate(("BB", "CC")):
        edits = spark.createDataFrame([(number, dt.datetime(2024, 1, 2), "add", symbol)], "edit_id long, edited_at timestamp, action string, tickers_text string")
        saved = jobs.save_watchlist_version(spark, config, edits, lake).first()
    assert (saved.config_version, saved.default_tickers, saved.extra_tickers) == (6, ["AA"], ["BB", "CC"])


def test_vwap_weights_priced_trades_by_size(spark):
    trades = spark.createDataFrame(
        [("AA", 0, 10.0, 1.0), ("AA", 1, 20.0, 3.0), ("AA", 2, None, 50.0), ("AA", 3, 40.0, None), ("BB", 0, 5.0, 0.0), ("CC", 0, 5.0, None)],
        "symbol string, row_index long, price double, size double",
    ).withColumn("event_time", F.timestamp_seconds("row_index")).withColumn("batch_file", F.lit("a"))
    bars = {r.symbol: (r.close_price, r.volume, r.num_trades, r.vwap) for r in ohlcv_bars(trades, with_vwap=True).collect()}
    assert bars == {"AA": (40.0, 54.0, 3, 17.5), "BB": (5.0, 0.0, 1, None), "CC": (5.0, 0.0, 1, None)}


def test_bar_gaps_of_a_small_session(spark):
    monday = dt.datetime(2024, 2, 5, 14, 30)
    rows = [("AA", 0), ("AA", 5), ("AA", 25), ("BB", 5), ("BB", 24 * 60), ("AA", -5), ("AA", 30), ("AA", 5 * 24 * 60)]
    bars = spark.createDataFrame([(s, monday + dt.timedelta(minutes=m)) for s, m in rows], "symbol string, bar_start_time timestamp")
    found = bar_gaps(bars.withColumn("day", F.to_date("bar_start_time")), session_end=15 * 60)
    day = monday.date()
    assert rows_of(found) == sorted([
        ("AA", day, 3, 3, 3), ("BB", day, 5, 4, 3), ("AA", day + dt.timedelta(1), 6, 6, 5), ("BB", day + dt.timedelta(1), 5, 5, 5)], key=str)
