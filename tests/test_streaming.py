"""Streaming jobs: after a stop and a restart from the checkpoint, the tables equal the batch results."""

import pytest
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.operators.bars import ohlcv_bars
from quantlake.operators.features import ml_features
from quantlake.operators.normalize import quarantined_ticks, valid_trades
from quantlake.operators.reports import latest_close
from quantlake.operators.watchlist import keep_tracked, tracked_symbols
from quantlake.plans import jobs
from quantlake.sources.lake import new_run_lake
from quantlake.sources.tables import read_ticker_config, read_ticks
from quantlake.streaming import jobs as stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def waves(spark, small_dir):
    ticks = read_ticks(spark, small_dir)
    names = sorted(r[0] for r in ticks.select("batch_file").distinct().collect())
    cut = names[len(names) // 2]
    return ticks, [ticks.where(F.col("batch_file") <= cut), ticks.where(F.col("batch_file") > cut)]


def _run(spark, waves, name, start):
    _, parts = waves
    lake = new_run_lake(spark, name)
    incoming = lake.path("incoming")
    for part in parts:
        part.repartitionByRange(4, "batch_file").write.mode("append").parquet(incoming)
        source = spark.readStream.schema(schemas.TICKS).option("maxFilesPerTrigger", 2).parquet(incoming)
        for q in start(source, lake):
            q.awaitTermination()
    return lake


def test_landing_stream(spark, small_dir, waves):
    cfg = read_ticker_config(spark, small_dir)
    lake = _run(spark, waves, "t-stream-landing",
                lambda src, lake: stream.start_trade_landing(spark, src, cfg, lake, lake.path("_ck")))
    ticks = waves[0]
    expected = keep_tracked(valid_trades(ticks, keep_raw_columns=True), tracked_symbols(cfg))
    assert _same(stream.read_streamed_trades(spark, lake), expected.select(*schemas.TRADES.fieldNames()))
    assert _same(stream.read_streamed_quarantine(spark, lake), quarantined_ticks(ticks))


def test_bars_and_features_stream(spark, waves):
    lake = _run(spark, waves, "t-stream-bars",
                lambda src, lake: [stream.start_bars_stream(spark, src, lake, lake.path("_ck"), with_features=True)])
    bars = ohlcv_bars(valid_trades(waves[0]))
    assert _same(jobs.read_bars(spark, lake), bars)
    assert _same(jobs.read_features(spark, lake), ml_features(bars))


def test_latest_close_and_counts_streams(spark, waves):
    def start(src, lake):
        return [
            stream.start_latest_close_stream(spark, src, lake.path("live", "close"), lake.path("_ck", "close")),
            stream.start_trade_counts_stream(spark, src, lake.path("live", "counts"), lake.path("_ck", "counts")),
        ]

    lake = _run(spark, waves, "t-stream-live", start)
    ticks = waves[0]
    got_close = spark.read.schema(schemas.LATEST_CLOSE).parquet(lake.path("live", "close"))
    assert _same(got_close, latest_close(ohlcv_bars(valid_trades(ticks))))
    counts = valid_trades(ticks).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_trades"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_size"))
    assert _same(spark.read.schema(schemas.TRADE_COUNTS).parquet(lake.path("live", "counts")), counts)


def test_bars_stream_folds_each_batch_once_with_its_state_on_disk(spark, waves, monkeypatch):
    computed, queries = spark.sparkContext.accumulator(0), []
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    finished = stream.bars_from_state
    monkeypatch.setattr(stream, "bars_from_state", lambda state: finished(state.mapInArrow(count, state.schema)))

    def start(src, lake):
        queries.append(stream.start_bars_stream(spark, src, lake, lake.path("_ck")))
        return queries[-1:]

    lake = _run(spark, waves, "t-stream-once", start)
    states = [state for query in queries for progress in query.recentProgress for state in progress.stateOperators]
    assert computed.value == sum(state.numRowsUpdated for state in states) > 0
    assert all(any(name.startswith("rocksdb") for name in state.customMetrics) for state in states)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider
    assert _same(jobs.read_bars(spark, lake), ohlcv_bars(valid_trades(waves[0])))
