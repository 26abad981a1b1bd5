"""Flat folders of raw batch and snapshot files: provenance from file metadata, errors on empty input."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quantlake.operators.bars import ohlcv_bars
from quantlake.operators.normalize import valid_trades
from quantlake.sources.lake import MissingInputError
from quantlake.sources.raw_batches import raw_batch_stream, read_raw_batches, read_snapshot_files, stamp_batch


def _batch(path, times, prices):
    n = len(times)
    pq.write_table(pa.table({
        "event_time": times, "symbol": ["aaa"] * n, "price": prices, "size": [10] * n,
        "side": ["BUY"] * n, "venue": ["X"] * n, "source": ["simulator"] * n,
    }), path)


def test_read_raw_batches_with_provenance(spark, tmp_path):
    _batch(tmp_path / "trades_batch_20240206T190500Z_w000.parquet", ["2024-02-06T18:56:50Z", "2024-02-06T18:56:50Z"], [1.0, 2.0])
    _batch(tmp_path / "trades_batch_20240206T200500Z_w000.parquet", ["2024-02-06T18:56:50Z"], [3.0])
    (tmp_path / "readme.txt").write_text("not a batch")
    df = read_raw_batches(spark, str(tmp_path))
    rows = sorted((r.batch_file, r.row_index, r.price) for r in df.collect())
    assert rows == [
        ("trades_batch_20240206T190500Z_w000.parquet", 0, 1.0),
        ("trades_batch_20240206T190500Z_w000.parquet", 1, 2.0),
        ("trades_batch_20240206T200500Z_w000.parquet", 0, 3.0),
    ]
    bar = ohlcv_bars(valid_trades(df)).first()
    assert (bar.open_price, bar.close_price) == (1.0, 3.0)


def test_raw_batch_stream(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    _batch(src / "trades_batch_20240206T190500Z_w000.parquet", ["2024-02-06T18:56:50Z"], [1.0])
    q = (raw_batch_stream(spark, str(src)).writeStream.format("memory").queryName("raw_stream_rows")
         .trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "ck")).start())
    q.awaitTermination()
    got = spark.sql("SELECT batch_file, row_index FROM raw_stream_rows").collect()
    assert [(r.batch_file, r.row_index) for r in got] == [("trades_batch_20240206T190500Z_w000.parquet", 0)]


def test_empty_folders_are_errors(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_raw_batches(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        read_snapshot_files(spark, str(tmp_path / "absent"))


def test_snapshot_files_with_nanosecond_times(spark, tmp_path):
    t = pa.array([dt.datetime(2024, 2, 5, 14, 30)], type=pa.timestamp("ns", tz="UTC"))
    pq.write_table(pa.table({
        "symbol": ["AAA"], "bar_start_time": t, "day": [dt.date(2024, 2, 5)], "open_price": [1.0],
        "high_price": [2.0], "low_price": [0.5], "close_price": [1.5], "volume": [10.0], "num_trades": [3],
    }), tmp_path / "bars_5m_20240206T003000Z.parquet")
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    try:
        row = read_snapshot_files(spark, str(tmp_path)).first()
    finally:
        spark.conf.unset("spark.sql.legacy.parquet.nanosAsLong")
    assert row.bar_start_time == dt.datetime(2024, 2, 5, 14, 30) and row.snapshot_file == "bars_5m_20240206T003000Z.parquet"


def test_stamp_batch(spark):
    df = stamp_batch(spark.range(1), "2024-02-06 19:05:00")
    assert df.select(F.col("batch_file")).first()[0] == "trades_batch_20240206T190500Z_w000.parquet"


def test_apply_new_raw_batches(spark, tmp_path):
    from quantlake.operators.features import ml_features
    from quantlake.plans import jobs
    from quantlake.sources.lake import Lake

    raw = tmp_path / "raw"
    raw.mkdir()
    closes = [10.0, 11.0, 10.5, 12.0, 12.5, 12.0, 13.0, 12.5, 14.0, 13.5]
    times = [f"2024-02-06T14:{30 + 5 * i:02d}:00Z" if 30 + 5 * i < 60 else f"2024-02-06T15:{5 * i - 30:02d}:00Z"
             for i in range(len(closes))]
    _batch(raw / "trades_batch_20240206T150000Z_w000.parquet", times[:6], closes[:6])
    lake = Lake(str(tmp_path / "lake"))
    jobs.apply_new_raw_batches(spark, str(raw), lake)
    # A late file with later bars and one trade for an earlier bucket.
    _batch(raw / "trades_batch_20240206T160000Z_w000.parquet", times[6:] + [times[2]], closes[6:] + [9.0])
    days, _ = jobs.apply_new_raw_batches(spark, str(raw), lake)
    assert days
    assert jobs.apply_new_raw_batches(spark, str(raw), lake) == ([], [])
    full = ohlcv_bars(valid_trades(read_raw_batches(spark, str(raw))))
    got = jobs.read_bars(spark, lake)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    feats = jobs.read_features(spark, lake)
    assert feats.exceptAll(ml_features(full)).count() == 0 and ml_features(full).exceptAll(feats).count() == 0


def test_bars_stream_over_arriving_batch_files(spark, tmp_path):
    from quantlake.plans import jobs
    from quantlake.sources.lake import Lake
    from quantlake.streaming.jobs import start_bars_stream

    raw = tmp_path / "raw"
    raw.mkdir()
    lake = Lake(str(tmp_path / "lake"))
    waves = [
        [("trades_batch_20240206T150000Z_w000.parquet", ["2024-02-06T14:31:00Z", "2024-02-06T14:31:00Z"], [5.0, 6.0])],
        [("trades_batch_20240206T160000Z_w000.parquet", ["2024-02-06T14:31:00Z", "2024-02-06T15:40:00Z"], [7.0, 8.0]),
         ("trades_batch_20240209T160000Z_w000.parquet", ["2024-02-06T14:33:00Z"], [4.0])],
    ]
    for wave in waves:
        for name, times, prices in wave:
            _batch(raw / name, times, prices)
        query = start_bars_stream(spark, raw_batch_stream(spark, str(raw), max_files_per_trigger=1), lake,
                                  str(tmp_path / "ck"))
        query.awaitTermination()
    expected = ohlcv_bars(valid_trades(read_raw_batches(spark, str(raw))))
    got = jobs.read_bars(spark, lake)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    first = got.orderBy("bar_start_time").first()
    assert (first.open_price, first.close_price, first.num_trades) == (5.0, 4.0, 4)
