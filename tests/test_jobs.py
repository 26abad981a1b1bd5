"""Lake jobs: failures on missing input, repeatable runs, incremental refresh equal to full."""

import os

import pytest
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.operators.bars import ohlcv_bars
from quantlake.operators.features import ml_features
from quantlake.operators.normalize import valid_trades
from quantlake.operators.watchlist import EmptyWatchlistError
from quantlake.plans import jobs
from quantlake.sources.lake import MissingInputError, new_run_lake, read_partitioned
from quantlake.sources.tables import read_bar_snapshots, read_ticker_config, read_ticks


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_inputs_fail(spark, tmp_path):
    lake = new_run_lake(spark, "t-missing")
    empty_ticks = spark.createDataFrame([], schemas.TICKS)
    with pytest.raises(MissingInputError):
        jobs.build_bars(spark, empty_ticks, lake)
    with pytest.raises(MissingInputError):
        jobs.build_features_from_snapshots(spark, spark.createDataFrame([], schemas.BAR_SNAPSHOTS), lake)
    with pytest.raises(MissingInputError):
        read_partitioned(spark, str(tmp_path / "nothing-here"), schemas.BARS)


def test_empty_watchlist_fails_landing(spark, small_dir):
    lake = new_run_lake(spark, "t-empty-wl")
    cfg = spark.createDataFrame([(1, None, [], None)], schemas.TICKER_CONFIG)
    with pytest.raises(EmptyWatchlistError):
        jobs.land_trades(spark, read_ticks(spark, small_dir), cfg, lake)


def test_refresh_twice_equals_once(spark, small_dir):
    lake = new_run_lake(spark, "t-refresh")
    ticks = read_ticks(spark, small_dir)
    jobs.refresh_lake(spark, ticks, lake)
    bars1 = jobs.read_bars(spark, lake).collect()
    feats1 = jobs.read_features(spark, lake).collect()
    jobs.refresh_lake(spark, ticks, lake)
    assert sorted(map(tuple, jobs.read_bars(spark, lake).collect())) == sorted(map(tuple, bars1))
    assert sorted(map(tuple, jobs.read_features(spark, lake).collect()), key=str) == sorted(map(tuple, feats1), key=str)


def test_landing_twice_lands_each_batch_once(spark, small_dir):
    lake = new_run_lake(spark, "t-landing")
    ticks, cfg = read_ticks(spark, small_dir), read_ticker_config(spark, small_dir)
    jobs.land_trades(spark, ticks, cfg, lake)
    first = jobs.read_landed_trades(spark, lake).count()
    jobs.land_trades(spark, ticks.where(F.col("batch_file") < "trades_batch_20240215"), cfg, lake)
    assert jobs.read_landed_trades(spark, lake).count() == first
    assert jobs.read_quarantine(spark, lake).count() == ticks.count() - valid_trades(ticks).count()


def test_features_from_snapshots_job(spark, small_dir):
    lake = new_run_lake(spark, "t-snap")
    report = jobs.build_features_from_snapshots(spark, read_bar_snapshots(spark, small_dir), lake)
    assert report.rows_out == jobs.read_features(spark, lake).count()


def test_incremental_refresh_equals_full_rebuild(spark, odd_dir):
    ticks = read_ticks(spark, odd_dir)
    names = sorted(r[0] for r in ticks.select("batch_file").distinct().collect())
    cut1, cut2 = names[len(names) // 3], names[2 * len(names) // 3]
    lake = new_run_lake(spark, "t-incremental")
    jobs.apply_tick_batches(spark, ticks.where(F.col("batch_file") <= cut1), lake)
    jobs.build_features(spark, jobs.read_bars(spark, lake), lake)
    middle = ticks.where((F.col("batch_file") > cut1) & (F.col("batch_file") <= cut2))
    jobs.refresh_incremental(spark, middle, lake)
    # Re-applying the same batches must change nothing.
    jobs.refresh_incremental(spark, middle, lake)
    bar_days, _ = jobs.refresh_incremental(spark, ticks.where(F.col("batch_file") > cut2), lake)
    full_bars = ohlcv_bars(valid_trades(ticks))
    assert _same(jobs.read_bars(spark, lake), full_bars)
    assert _same(jobs.read_features(spark, lake), ml_features(full_bars))
    assert 0 < len(bar_days) < full_bars.select("day").distinct().count() + 1


def test_full_build_with_state_then_incremental(spark, small_dir):
    ticks = read_ticks(spark, small_dir)
    names = sorted(r[0] for r in ticks.select("batch_file").distinct().collect())
    cut = names[len(names) // 2]
    lake = new_run_lake(spark, "t-full-then-incremental")
    jobs.refresh_lake(spark, ticks.where(F.col("batch_file") <= cut), lake, keep_state=True)
    jobs.refresh_incremental(spark, ticks.where(F.col("batch_file") > cut), lake)
    full_bars = ohlcv_bars(valid_trades(ticks))
    assert _same(jobs.read_bars(spark, lake), full_bars)
    assert _same(jobs.read_features(spark, lake), ml_features(full_bars))


def test_incremental_without_state_is_refused(spark, small_dir):
    lake = new_run_lake(spark, "t-no-state")
    ticks = read_ticks(spark, small_dir)
    jobs.build_bars(spark, ticks, lake, keep_state=False)
    with pytest.raises(RuntimeError):
        jobs.apply_tick_batches(spark, ticks, lake)


def _files_by_day(path):
    out = {}
    for d in os.listdir(path):
        if d.startswith("day="):
            out[d] = sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
    return out


def test_incremental_leaves_untouched_days_alone(spark, small_dir):
    ticks = read_ticks(spark, small_dir)
    names = sorted(r[0] for r in ticks.select("batch_file").distinct().collect())
    lake = new_run_lake(spark, "t-untouched")
    jobs.build_bars(spark, ticks.where(F.col("batch_file") < names[-1]), lake, keep_state=True)
    bars_dir = lake.bars.replace("file:", "")
    before = _files_by_day(bars_dir)
    touched = {f"day={d.isoformat()}" for d in jobs.apply_tick_batches(spark, ticks.where(F.col("batch_file") == names[-1]), lake)}
    after = _files_by_day(bars_dir)
    assert touched and touched != set(after)
    for day, files in before.items():
        if day not in touched:
            assert after[day] == files
        else:
            assert after[day] != files


def test_day_symbol_layout_keeps_types_and_replaces(spark, tmp_path):
    import datetime as dt

    from quantlake.sources.lake import write_partitioned

    rows = [("0731", dt.datetime(2024, 2, 5, 14, 30), dt.date(2024, 2, 5), 1.0, 1.0, 1.0, 1.0, 5.0, 1),
            ("ABC.A", dt.datetime(2024, 2, 6, 14, 30), dt.date(2024, 2, 6), 2.0, 2.0, 2.0, 2.0, 6.0, 2)]
    bars = spark.createDataFrame(rows, schemas.BARS)
    path = str(tmp_path / "layout")
    write_partitioned(bars, path, ("day", "symbol"), cluster=True)
    assert sorted(os.listdir(os.path.join(path, "day=2024-02-05"))) == ["symbol=0731"]
    back = read_partitioned(spark, path, schemas.BARS)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    write_partitioned(bars.where("symbol = 'ABC.A'"), path, ("day", "symbol"), cluster=True)
    assert [r.symbol for r in read_partitioned(spark, path, schemas.BARS).collect()] == ["ABC.A"]
    assert not os.path.exists(os.path.join(path, "day=2024-02-05"))


def test_refresh_after_a_stopped_run_yields_the_same_tables(spark, small_dir):
    from quantlake.sources.lake import write_partitioned

    ticks = read_ticks(spark, small_dir)
    full_bars = ohlcv_bars(valid_trades(ticks))
    lake = new_run_lake(spark, "t-stopped")
    # A run stopped half-way: bars of some days only, a features table from stale bars.
    partial = full_bars.where(F.col("day") < "2024-02-10")
    write_partitioned(partial, lake.bars, ("day",), cluster=True)
    write_partitioned(ml_features(partial.where(F.col("day") < "2024-02-07")), lake.features, ("day",), cluster=True)
    jobs.refresh_lake(spark, ticks, lake)
    assert _same(jobs.read_bars(spark, lake), full_bars)
    assert _same(jobs.read_features(spark, lake), ml_features(full_bars))


def test_landing_after_a_stopped_run_lands_each_row_once(spark, small_dir):
    from quantlake.operators.watchlist import keep_tracked, tracked_symbols
    from quantlake.sources.lake import write_partitioned

    ticks, cfg = read_ticks(spark, small_dir), read_ticker_config(spark, small_dir)
    expected = keep_tracked(valid_trades(ticks, keep_raw_columns=True), tracked_symbols(cfg))
    lake = new_run_lake(spark, "t-stopped-landing")
    # A run stopped half-way: half of the rows of an early slice of batch files.
    early = expected.where(F.col("batch_file") < "trades_batch_20240210").where(F.col("row_index") % 2 == 0)
    write_partitioned(early, lake.raw_trades, ("day",))
    jobs.land_trades(spark, ticks, cfg, lake)
    assert _same(jobs.read_landed_trades(spark, lake), expected.select(*schemas.TRADES.fieldNames()))


def test_landing_file_counts_follow_days_not_batches(spark, small_dir):
    ticks, cfg = read_ticks(spark, small_dir), read_ticker_config(spark, small_dir)
    lake = new_run_lake(spark, "t-landing-files")
    jobs.land_trades(spark, ticks.repartition(4), cfg, lake)
    files = _files_by_day(lake.raw_trades.replace("file:", ""))
    assert files and max(map(len, files.values())) <= 2
    assert ticks.select("batch_file").distinct().count() > 2 * len(files)


def test_first_landing_computes_rows_once(spark):
    lake, computed = new_run_lake(spark, "once"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = spark.sql("SELECT 'a' AS batch_file, id, date'2024-02-05' AS day FROM range(10)").mapInPandas(counted, "batch_file string, id long, day date")
    counts = jobs.land_counted(rows, lake.path("rows"), "day")
    assert [r["count"] for r in counts.collect()] == [10] and computed.value == 10


def test_feature_refresh_computes_rows_once(spark, small_dir, monkeypatch):
    lake = new_run_lake(spark, "t-refresh-once")
    bars = ohlcv_bars(valid_trades(read_ticks(spark, small_dir)))
    last = bars.agg(F.max("day")).first()[0]
    jobs.write_partitioned(bars, lake.bars)
    jobs.build_features(spark, bars.where(F.col("day") < last), lake)
    computed, asked = spark.sparkContext.accumulator(0), []

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    def counted(rows, **options):
        asked.append(ml_features(rows, **options))
        return asked[-1].mapInArrow(count, asked[-1].schema)

    monkeypatch.setattr(jobs.feat, "ml_features", counted)
    assert last in jobs.refresh_features_incremental(spark, lake, bars.where(F.col("day") == last))
    assert computed.value == sum(rows.count() for rows in asked) > 0
    assert _same(jobs.read_features(spark, lake), ml_features(bars))
