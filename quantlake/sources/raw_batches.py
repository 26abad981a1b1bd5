"""Readers for flat folders of raw batch files, as a trade feed or a bar job writes them.

A raw trade batch is one Parquet file per run, ``trades_batch_<UTC stamp>...parquet``,
holding ``event_time`` as ISO-8601 text plus symbol, price, size, side,
venue and source. Provenance comes from the file itself: ``batch_file`` is the
file name (name order is arrival order) and ``row_index`` the row's position
in the file, both from Spark's hidden ``_metadata`` column, so no row order
has to survive a shuffle. Bar snapshot files (``bars_5m_<stamp>.parquet``)
are read the same way, with the file name as ``snapshot_file``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake import schemas
from quantlake.functions import run_stamp
from quantlake.sources.lake import MissingInputError, require_files

RAW_TRADE_FILE = T.StructType([f for f in schemas.TICKS.fields if f.name not in ("batch_file", "row_index")])
RAW_TRADE_PATTERN = "trades_batch_*.parquet"
SNAPSHOT_PATTERN = "bars_5m_*.parquet"


def _with_provenance(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_name").alias("batch_file"),
        F.col("_metadata.row_index").alias("row_index"),
        *RAW_TRADE_FILE.fieldNames(),
    )


def read_raw_batches(spark: SparkSession, folder: str, pattern: str = RAW_TRADE_PATTERN) -> DataFrame:
    """Every raw trade batch file of ``folder`` in the tick shape; an empty folder is an error.

    Files are unioned by column name, so batches written with fewer columns
    read as NULL in the missing ones; duplicate rows across batches all stay.
    """
    try:
        df = spark.read.schema(RAW_TRADE_FILE).option("pathGlobFilter", pattern).parquet(folder)
    except AnalysisException as err:
        raise MissingInputError(f"no raw trade batches under {folder}") from err
    require_files(df, folder)
    return _with_provenance(df)


def raw_batch_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = RAW_TRADE_PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of tick rows from batch files as they arrive in ``folder`` (one file each)."""
    reader = spark.readStream.schema(RAW_TRADE_FILE).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_provenance(reader.parquet(folder))


def read_snapshot_files(spark: SparkSession, folder: str, pattern: str = SNAPSHOT_PATTERN) -> DataFrame:
    """Every bar snapshot file of ``folder``, with the file name as ``snapshot_file``.

    Files written with nanosecond timestamps can be read when the session
    sets ``spark.sql.legacy.parquet.nanosAsLong``; the long values are then
    turned back into microsecond timestamps here.
    """
    try:
        df = spark.read.option("pathGlobFilter", pattern).parquet(folder)
    except AnalysisException as err:
        raise MissingInputError(f"no bar snapshots under {folder}") from err
    require_files(df, folder)
    start = F.col("bar_start_time")
    if isinstance(df.schema["bar_start_time"].dataType, T.LongType):
        start = F.timestamp_micros(F.floor(start / 1000))
    day = F.col("day")
    if not isinstance(df.schema["day"].dataType, T.DateType):
        day = day.cast("date")
    return df.select(
        F.col("_metadata.file_name").alias("snapshot_file"),
        F.col("symbol").cast("string").alias("symbol"),
        start.cast("timestamp").alias("bar_start_time"),
        day.alias("day"),
        *[F.col(c).cast("double").alias(c) for c in ("open_price", "high_price", "low_price", "close_price", "volume")],
        F.col("num_trades").cast("long").alias("num_trades"),
    )


def stamp_batch(trades: DataFrame, run_time, writer: str | None = "w000") -> DataFrame:
    """Give rows produced by one run the batch name its raw file would carry; ``writer`` None for a run's only file."""
    end = f"_{writer}.parquet" if writer else ".parquet"
    name = F.concat(F.lit("trades_batch_"), run_stamp(F.lit(run_time).cast("timestamp")), F.lit(end))
    return trades.withColumn("batch_file", name)
