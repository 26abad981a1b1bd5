"""Jobs on the raw trade zone beside regular landing: stamped runs, backfills and compaction."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.operators import watchlist
from quantlake.operators.normalize import valid_trades
from quantlake.operators.numbering import with_row_numbers
from quantlake.plans.jobs import RAW_ORDER, RunReport, land_batches, land_tracked, read_landed_trades, require_rows, row_counts
from quantlake.sources.lake import Lake, finish_pending_write, replace_partitions, table_exists
from quantlake.sources.raw_batches import stamp_batch
from quantlake.sources.withdrawn import without_withdrawn

#: Size that files of the raw zone should have, in bytes.
FILE_BYTES = 128 << 20
_RUNS = "batch_file string"


def _finished_runs(spark: SparkSession, lake: Lake) -> set[str]:
    """Batch names of the stamped runs that are wholly landed."""
    path = lake.path("raw", "finished_runs")
    return {r[0] for r in spark.read.schema(_RUNS).parquet(path).collect()} if table_exists(spark, path) else set()


def land_stamped_batch(spark: SparkSession, feed: DataFrame, config: DataFrame, lake: Lake, run_time) -> RunReport:
    """Land the valid trades of tracked symbols in ``feed`` as one batch, named after ``run_time`` in UTC.

    Rows are numbered from 0 in the order of the feed's batch files and rows, so
    opening and closing prices come out as if the feed had been landed itself.
    A run whose batch is finished lands nothing again; one that was stopped is
    completed by running it again with the same feed. A withdrawn batch is not landed
    again. An empty watchlist is an error.
    """
    tracked = watchlist.require_nonempty(watchlist.tracked_symbols(config))
    require_rows(feed, "raw ticks")
    name = stamp_batch(spark.range(1), run_time, writer=None).first()["batch_file"]
    if name in _finished_runs(spark, lake):
        return RunReport("land_stamped_batch", feed.count(), 0, 0).log()
    trades = watchlist.keep_tracked(valid_trades(feed, keep_raw_columns=True), tracked)
    batch = with_row_numbers(trades, ["batch_file", "row_index"]).withColumn("batch_file", F.lit(name))
    batch = without_withdrawn(batch.select(*schemas.TRADES.fieldNames()), lake)
    counts = row_counts(batch, "day", "batch_file", "symbol")
    land_batches(batch, counts, lake.raw_trades, "day", sort_by=RAW_ORDER)
    spark.createDataFrame([(name,)], _RUNS).coalesce(1).write.mode("append").parquet(lake.path("raw", "finished_runs"))
    n_rows, n_symbols = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_distinct("symbol")).first()
    return RunReport("land_stamped_batch", feed.count(), n_rows, n_symbols).log()


def backfill_added_symbols(spark: SparkSession, ticks: DataFrame, before: DataFrame, after: DataFrame, lake: Lake) -> RunReport:
    """Land the trades in ``ticks`` of symbols that are on the watchlist ``after`` but were not on ``before``.

    Earlier runs have skipped these trades. What the zone holds stays as it is,
    and running the job again adds nothing. Unusable records went to the
    quarantine when their batch was landed and are left out here.
    """
    added = after.select("symbol").distinct().join(before.select("symbol"), "symbol", "left_anti")
    trades = watchlist.keep_tracked(valid_trades(ticks, keep_raw_columns=True), added)
    return RunReport("backfill_added_symbols", ticks.count(), *land_tracked(trades, lake)).log()


def file_sizes(spark: SparkSession, lake: Lake) -> DataFrame:
    """(day, path, bytes) of every data file in the raw trade zone; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(lake.raw_trades)
    return files.select(F.regexp_extract("path", r"/day=([^/]+)/", 1).cast("date").alias("day"), "path", F.col("length").alias("bytes"))


def compact_raw_zone(spark: SparkSession, lake: Lake, file_bytes: int = FILE_BYTES) -> list:
    """Merge the files of each day that lies in more files than its size needs; returns the days rewritten.

    Afterwards a day with less than ``file_bytes`` lies in one file, a larger one
    in files of about that size. Rows do not change. New files are staged before old
    ones go, and a run stopped between the two is completed by the next job on the zone.
    """
    finish_pending_write(spark, lake.raw_trades, ("day",), RAW_ORDER)
    per_day = file_sizes(spark, lake).groupBy("day").agg(F.count(F.lit(1)).alias("files"), F.ceil(F.sum("bytes") / file_bytes).alias("needed"))
    crowded = {r.day: r.needed for r in per_day.where("files > greatest(needed, 1)").collect()}
    if not crowded:
        return []
    files = [max(n, 1) for n in crowded.values()]
    firsts = accumulate(files, initial=0)
    needed = spark.createDataFrame(list(zip(crowded, files, firsts)), "day date, _files long, _first long")

    def into_files(rows: DataFrame) -> DataFrame:
        # Each file has a task of its own, so a task never sorts more than one file's rows.
        file = F.col("_first") + F.pmod(F.xxhash64("batch_file", "row_index"), F.col("_files"))
        dealt = rows.join(F.broadcast(needed), "day").withColumn("_file", file.cast("int"))
        return dealt.repartitionById(sum(files), "_file").select(*rows.columns)

    days = list(crowded)
    rows = read_landed_trades(spark, lake).where(F.col("day").isin(days))
    replace_partitions(rows, lake.raw_trades, "day", days, RAW_ORDER, into_files)
    return days
