"""Landing, backfills, stamped runs and compaction keep every trade of the raw zone exactly once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.operators.numbering import with_row_numbers
from quantlake.plans import jobs, raw_zone
from quantlake.sources import lake as lake_module
from quantlake.sources.lake import new_run_lake


def feed(spark, rows):
    """Raw ticks from (batch, day of February 2024, symbol) rows, made up for these tests."""
    data = [
        (f"trades_batch_{batch}.parquet", i, f"2024-02-{day:02d}T15:00:00Z", symbol, 10.0 + i, 5, "BUY", "X", "simulator")
        for i, (batch, day, symbol) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.TICKS)


def watched(spark, *symbols):
    return spark.createDataFrame([(1, dt.datetime(2024, 1, 1), list(symbols), None)], schemas.TICKER_CONFIG)


def landed(spark, lake):
    return sorted((r.batch_file[13], r.row_index, r.symbol) for r in jobs.read_landed_trades(spark, lake).collect())


ROWS = [("a", 5, "AA"), ("a", 5, "BB"), ("a", 6, "AA"), ("b", 5, "BB"), ("b", 6, "CC"), ("b", 6, "AA")]
ALL = sorted((batch, i, symbol) for i, (batch, _, symbol) in enumerate(ROWS))


def test_landing_again_keeps_the_history_of_removed_symbols(spark):
    lake, ticks = new_run_lake(spark, "t-removed"), feed(spark, ROWS)
    jobs.land_trades(spark, ticks, watched(spark, "AA", "BB"), lake)
    before = landed(spark, lake)
    assert before == [row for row in ALL if row[2] != "CC"]
    for _ in range(2):
        jobs.land_trades(spark, ticks, watched(spark, "AA"), lake)
        assert landed(spark, lake) == before


def test_stopped_landing_is_completed_without_touching_removed_symbols(spark):
    lake, ticks = new_run_lake(spark, "t-partial"), feed(spark, ROWS + ROWS[:1])
    jobs.land_trades(spark, ticks.where("row_index <> 6"), watched(spark, "AA", "BB"), lake)
    jobs.land_trades(spark, ticks, watched(spark, "AA"), lake)
    assert landed(spark, lake) == sorted([row for row in ALL if row[2] != "CC"] + [("a", 6, "AA")])


def test_backfill_adds_new_symbols_once(spark):
    lake, ticks = new_run_lake(spark, "t-backfill"), feed(spark, ROWS)
    jobs.land_trades(spark, ticks, watched(spark, "AA"), lake)
    before, after = (spark.createDataFrame([(s,) for s in symbols], "symbol string") for symbols in (["AA"], ["BB", "CC"]))
    for _ in range(2):
        raw_zone.backfill_added_symbols(spark, ticks, before, after, lake)
        assert landed(spark, lake) == ALL


def test_stamped_run_lands_once(spark):
    lake, config = new_run_lake(spark, "t-stamped"), watched(spark, "AA", "BB")
    for rows in (ROWS, ROWS + ROWS):
        raw_zone.land_stamped_batch(spark, feed(spark, rows), config, lake, "2024-03-08T09:05:00+01:00")
    trades = jobs.read_landed_trades(spark, lake).orderBy("row_index").collect()
    assert {r.batch_file for r in trades} == {"trades_batch_20240308T080500Z.parquet"}
    assert [(r.row_index, r.price) for r in trades] == [(0, 10.0), (1, 11.0), (2, 12.0), (3, 13.0), (4, 15.0)]


def test_row_numbers_have_no_gaps(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 501).alias("k"), F.lit("x").alias("row_index")).repartition(5)
    rows = sorted(with_row_numbers(df, ["k"]).collect(), key=lambda r: r.row_index)
    assert [r.row_index for r in rows] == list(range(1000)) and [r.k for r in rows] == sorted(r.k for r in rows)
    assert with_row_numbers(df.limit(0), ["k"]).count() == 0


def small_files_lake(spark):
    lake = new_run_lake(spark, "t-compact")
    for batch in "ab":
        jobs.land_trades(spark, feed(spark, ROWS).where(F.col("batch_file").contains(f"_{batch}.")), watched(spark, "AA", "BB", "CC"), lake)
    return lake


def test_compaction_merges_files_and_keeps_rows(spark):
    lake = small_files_lake(spark)
    files = lambda: raw_zone.file_sizes(spark, lake).groupBy("day").count().orderBy("day").collect()
    assert [r["count"] for r in files()] == [2, 2]
    assert sorted(d.day for d in raw_zone.compact_raw_zone(spark, lake)) == [5, 6]
    assert [r["count"] for r in files()] == [1, 1]
    assert raw_zone.compact_raw_zone(spark, lake) == []
    jobs.land_trades(spark, feed(spark, ROWS), watched(spark, "AA", "BB", "CC"), lake)
    assert landed(spark, lake) == ALL


def test_stopped_compaction_loses_nothing(spark, monkeypatch):
    lake = small_files_lake(spark)
    monkeypatch.setattr(lake_module, "write_partitioned", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        raw_zone.compact_raw_zone(spark, lake)
    monkeypatch.undo()
    raw_zone.compact_raw_zone(spark, lake)
    assert landed(spark, lake) == ALL


def test_a_large_day_gets_as_many_files_as_its_size_needs(spark):
    lake = new_run_lake(spark, "large-day")
    rows = spark.range(4000).selectExpr(
        "'a' AS batch_file", "id AS row_index", "timestamp'2024-02-05 10:00:00' AS event_time", "date'2024-02-05' AS day", "'ABC' AS symbol",
        "rand(1) AS price", "id AS size", "'BUY' AS side", "'X' AS venue", "'made up' AS source",
    )
    lake_module.write_partitioned(rows.repartition(40), lake.raw_trades, ("day",))
    needed = -(-sum(r.bytes for r in raw_zone.file_sizes(spark, lake).collect()) // 10_000)
    raw_zone.compact_raw_zone(spark, lake, file_bytes=10_000)
    assert raw_zone.file_sizes(spark, lake).count() == needed > 5
