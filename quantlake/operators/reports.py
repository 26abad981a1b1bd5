"""Reporting queries over bars and features: rollups, latest values, drilldowns, top-k.

Each report aggregates before it joins, so joins only ever see one row per
symbol or per symbol and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import normalize_symbol
from quantlake.schemas import BAR_COLUMNS


def _as_date(value) -> F.Column:
    return F.lit(value).cast("date") if not isinstance(value, F.Column) else value.cast("date")


def daily_rollup(bars: DataFrame, from_day=None, to_day=None, ordered: bool = True) -> DataFrame:
    """Per symbol and day with a bar: mean close (unweighted over bars), day high, day low, volume.

    ``from_day`` and ``to_day`` are both included; on a day-partitioned table
    the range becomes a partition filter. Ordered by day, then symbol, unless
    ``ordered`` is false (which saves the sampling pass a global sort needs).
    """
    if from_day is not None:
        bars = bars.where(F.col("day") >= _as_date(from_day))
    if to_day is not None:
        bars = bars.where(F.col("day") <= _as_date(to_day))
    rollup = (
        bars.groupBy("symbol", "day")
        .agg(
            F.avg("close_price").alias("avg_close"),
            F.max("high_price").alias("daily_high"),
            F.min("low_price").alias("daily_low"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return rollup.orderBy("day", "symbol") if ordered else rollup


def daily_volume(bars: DataFrame) -> DataFrame:
    """Traded volume per symbol and day, summed over the day's bars."""
    return bars.groupBy("symbol", "day").agg(F.sum("volume").alias("volume"))


def latest_close(bars: DataFrame) -> DataFrame:
    """Per symbol: start of its latest bar and that bar's close."""
    return bars.groupBy("symbol").agg(
        F.max("bar_start_time").alias("last_bar_time"),
        F.max_by("close_price", "bar_start_time").alias("last_close"),
    )


def latest_bars(bars: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` most recent bars of every symbol; ``bar_rank`` 1 is the latest.

    ``row_number() <= n`` lets Spark insert a partial per-symbol limit before
    the shuffle, so only ``n`` rows per symbol and map task are exchanged.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("bar_start_time").desc())
    return (
        bars.withColumn("bar_rank", F.row_number().over(w))
        .where(F.col("bar_rank") <= n)
        .select(*BAR_COLUMNS, "bar_rank")
    )


def bars_per_symbol(bars: DataFrame) -> DataFrame:
    """Number of bars per symbol, most bars first, ties by symbol."""
    return (
        bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))
        .orderBy(F.col("n_bars").desc(), F.col("symbol").asc())
    )


def symbol_drilldown(bars: DataFrame, symbol: str, start, end) -> DataFrame:
    """One symbol's bars with ``start <= bar_start_time < end``, in time order.

    The symbol is matched after trimming and upper-casing, so case does not matter.
    """
    wanted = normalize_symbol(F.lit(symbol))
    return (
        bars.where(
            (F.col("symbol") == wanted)
            & (F.col("bar_start_time") >= F.lit(start).cast("timestamp"))
            & (F.col("bar_start_time") < F.lit(end).cast("timestamp"))
        )
        .select("bar_start_time", "open_price", "high_price", "low_price", "close_price", "volume", "num_trades")
        .orderBy("bar_start_time")
    )


def intraday_volatility(features: DataFrame) -> DataFrame:
    """Mean and maximum 5-bar rolling volatility per symbol and day of feature rows."""
    return features.groupBy("symbol", "day").agg(
        F.avg("rolling_vol_5").alias("avg_rolling_vol_5"),
        F.max("rolling_vol_5").alias("max_rolling_vol_5"),
    )


def market_overview(bars: DataFrame, features: DataFrame) -> DataFrame:
    """Per symbol with a bar: latest close and bar time, that bar's day, the day's volume
    and the day's mean 5-bar rolling volatility (NULL with no feature row that day)."""
    latest = bars.groupBy("symbol").agg(
        F.max_by(F.struct("bar_start_time", "close_price", "day"), "bar_start_time").alias("_last")
    ).select(
        "symbol",
        F.col("_last.bar_start_time").alias("last_bar_time"),
        F.col("_last.close_price").alias("last_close"),
        F.col("_last.day").alias("last_day"),
    )
    day_volume = daily_volume(bars).withColumnRenamed("day", "last_day").withColumnRenamed("volume", "last_day_volume")
    day_vol5 = (
        features.groupBy("symbol", "day").agg(F.avg("rolling_vol_5").alias("last_day_avg_vol_5"))
        .withColumnRenamed("day", "last_day")
    )
    return (
        latest.join(day_volume, ["symbol", "last_day"], "left")
        .join(day_vol5, ["symbol", "last_day"], "left")
        .select("symbol", "last_bar_time", "last_close", "last_day", "last_day_volume", "last_day_avg_vol_5")
    )


def top_symbols_by_volume(daily: DataFrame, k: int = 5) -> DataFrame:
    """Per day the ``k`` symbols with the largest volume; ties by symbol; ``rank`` 1..k."""
    w = Window.partitionBy("day").orderBy(F.col("volume").desc(), F.col("symbol").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "symbol", "volume")
    )


def label_distribution(features: DataFrame) -> DataFrame:
    """Feature rows per symbol and next-bar direction, ordered by symbol then direction."""
    return (
        features.groupBy("symbol", F.col("target_direction_1_ahead").alias("direction"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("symbol", "direction")
    )


def target_up_distribution(wide: DataFrame) -> DataFrame:
    """Rows per up label of the 16-column feature table, ordered by label."""
    return wide.groupBy("target_up").agg(F.count(F.lit(1)).alias("n_rows")).orderBy("target_up")


def rows_in_day_range(df: DataFrame, from_day, to_day) -> DataFrame:
    """Rows whose ``day`` lies in ``[from_day, to_day]``; apply after full-history windows."""
    if isinstance(from_day, dt.date):
        from_day = from_day.isoformat()
    if isinstance(to_day, dt.date):
        to_day = to_day.isoformat()
    return df.where(F.col("day").between(_as_date(from_day), _as_date(to_day)))
