"""Structured Streaming jobs over a stream of raw tick records.

Sources are streaming DataFrames with the raw tick columns (for example a
Parquet file stream over a landing folder where every raw batch file
arrives whole). Progress lives in each query's checkpoint location, so a
stopped job resumes where it left off:

* landing uses Spark's file sink, whose commit log makes output exactly-once;
* aggregations (bars, latest close, counts) keep their state in Spark's
  state store and write ``update``-mode results through idempotent upserts.

No watermark is set, because a trade may arrive arbitrarily late and must
still count; aggregation state therefore holds one entry per bar (or per
symbol), the same size as the table it maintains. The state of all bars can
outgrow the executor heap, so it is kept on local disk (see :mod:`quantlake.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quantlake import schemas
from quantlake.functions import bucket_start
from quantlake.operators import watchlist
from quantlake.operators.bars import bar_state, bars_from_state
from quantlake.operators.normalize import quarantined_ticks, valid_trades, with_arrival_day
from quantlake.plans.jobs import refresh_features_incremental
from quantlake.session import state_on_disk
from quantlake.sources.lake import Lake, read_partitioned, stage
from quantlake.streaming.sinks import upsert_by_key


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_trade_landing(
    spark: SparkSession,
    ticks: DataFrame,
    config: DataFrame,
    lake: Lake,
    checkpoint_root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Land a tick stream with the batch landing rules: valid ticks of tracked symbols to
    the raw zone, unusable ticks to the quarantine, in the same folder layout
    as batch landing (by day, and by day of arrival).

    Returns the two running queries (trades and quarantine), each with its
    own checkpoint under ``checkpoint_root``. The file sink's commit log makes
    the output exactly-once; readers of the folder see committed files only,
    so a lake's raw zone is fed either by this job or by batch landing.
    """
    tracked = watchlist.require_nonempty(watchlist.tracked_symbols(config))
    trades = watchlist.keep_tracked(valid_trades(ticks, keep_raw_columns=True), tracked)
    trades_writer = (
        trades.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/trades")
        .partitionBy("day")
        .outputMode("append")
    )
    quarantine_writer = (
        with_arrival_day(quarantined_ticks(ticks)).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .partitionBy("arrival_day")
        .outputMode("append")
    )
    q1 = _trigger(trades_writer, available_now, processing_time).start(lake.raw_trades)
    q2 = _trigger(quarantine_writer, available_now, processing_time).start(lake.quarantine)
    return [q1, q2]


def read_streamed_trades(spark: SparkSession, lake: Lake) -> DataFrame:
    """Trades landed by the streaming job (read through the sink's commit log)."""
    return read_partitioned(spark, lake.raw_trades, schemas.TRADES)


def read_streamed_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Quarantined rows written by the streaming job."""
    return read_partitioned(spark, lake.quarantine, schemas.QUARANTINE)


def streaming_bar_state(ticks: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """Running bar state per symbol and bucket of a tick stream (the batch bar fold, unchanged)."""
    return bar_state(valid_trades(ticks), interval)


def start_bars_stream(
    spark: SparkSession,
    ticks: DataFrame,
    lake: Lake,
    checkpoint: str,
    with_features: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the curated bars table current from a tick stream.

    Each micro-batch carries the new value of every bar a trade touched (late
    trades included); those bars replace their old rows in their day
    partitions. With ``with_features`` the feature rows those bars can reach
    (the bar before each change and everything after it) are recomputed, so
    targets and frames around changed bars follow; a replayed micro-batch
    writes the same tables again.
    """
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        # Written down first: each further use of the micro-batch would fold its trades into the state anew.
        folder = stage(bars_from_state(batch).select(*schemas.BARS.fieldNames()))
        bars = spark.read.schema(schemas.BARS).parquet(folder)
        days = upsert_by_key(spark, bars, lake.bars, ["symbol", "bar_start_time"], schemas.BARS, ("day",))
        if with_features and days:
            refresh_features_incremental(spark, lake, bars.select("symbol", "bar_start_time"))

    writer = (
        streaming_bar_state(ticks).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    with state_on_disk(spark):
        return _trigger(writer, available_now, processing_time).start()


def start_latest_close_stream(
    spark: SparkSession,
    ticks: DataFrame,
    path: str,
    checkpoint: str,
    interval: str = "5 minutes",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the latest close per symbol current.

    The latest bar of a symbol is the bucket of its last priced trade (by
    time, then batch file and row), and that trade is the bar's close, so the
    state is one struct per symbol.
    """
    valid = valid_trades(ticks)
    price = F.col("price")
    last = valid.where(price.isNotNull()).groupBy("symbol").agg(
        F.max(F.struct("event_time", "batch_file", "row_index", price.alias("price"))).alias("last_trade")
    )
    out_schema = schemas.LATEST_CLOSE

    def replace(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(
            "symbol",
            bucket_start(F.col("last_trade.event_time"), interval).alias("last_bar_time"),
            F.col("last_trade.price").alias("last_close"),
        )
        rows.select(*out_schema.fieldNames()).write.mode("overwrite").parquet(path)

    # Every micro-batch holds all symbols, so one that is repeated after a stop restores the whole table.
    writer = last.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    return _trigger(writer, available_now, processing_time).start()


def start_trade_counts_stream(
    spark: SparkSession,
    ticks: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running per-symbol count of valid trades and their total size."""
    counts = valid_trades(ticks).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_size"),
    )
    out_schema = schemas.TRADE_COUNTS

    def replace(batch: DataFrame, epoch_id: int) -> None:
        batch.select(*out_schema.fieldNames()).write.mode("overwrite").parquet(path)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    return _trigger(writer, available_now, processing_time).start()
