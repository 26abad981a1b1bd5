"""Trading activity: who pushes the price, when volume is unusual, and when trades come in bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import bucket_start, interval_micros, simple_return, unicode_trim
from quantlake.functions.timeparse import MICROS_PER_DAY
from quantlake.operators.windows import series_window


def order_flow_bars(trades: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """Bought and sold volume of every bar, and their difference as a share of both (-1 to 1).

    Trades without a known side count in neither. ``imbalance`` is null where both sum to zero.
    """
    side = F.upper(unicode_trim("side"))

    def volume(name: str) -> Column:
        return F.coalesce(F.sum(F.when(side == name, F.col("size").cast("double"))), F.lit(0.0))

    bars = trades.groupBy("symbol", bucket_start("event_time", interval).alias("bar_start_time")).agg(
        volume("BUY").alias("buy_volume"), volume("SELL").alias("sell_volume"), F.count("price").alias("_priced"))
    imbalance = F.try_divide(F.col("buy_volume") - F.col("sell_volume"), F.col("buy_volume") + F.col("sell_volume"))
    return bars.where("_priced > 0").drop("_priced").withColumn("imbalance", imbalance)


def _series_number(time: Column, previous: Column, gap: Column) -> Column:
    """Number of the series a row belongs to, where ``gap`` says that it is too far from the row before."""
    breaks = F.when(previous.isNull() | gap, 1).otherwise(0)
    return F.sum(breaks).over(Window.partitionBy("symbol").orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def volume_surges(
    bars: DataFrame, factor: float = 3.0, min_days: int = 5, gap: str = "15 minutes", interval: str = "5 minutes",
) -> DataFrame:
    """Spells in which a symbol trades more than ``factor`` times its usual volume for the time of day.

    A bar is compared with the symbol's bars at the same UTC time on earlier
    days, of which there must be ``min_days``. High bars that start at most
    ``gap`` apart make one spell, also across midnight and whatever lies between.
    """
    start = F.unix_micros("bar_start_time")
    earlier = Window.partitionBy("symbol", "_time_of_day").orderBy("bar_start_time").rowsBetween(Window.unboundedPreceding, -1)
    high = (
        bars.withColumn("_time_of_day", F.pmod(start, F.lit(MICROS_PER_DAY)))
        .withColumn("_days", F.count("volume").over(earlier)).withColumn("_total", F.sum("volume").over(earlier))
        .where((F.col("_days") >= min_days) & (F.col("_days") * F.col("volume") > factor * F.col("_total")))
        .withColumn("_previous", F.lag(start).over(series_window()))
    )
    far = start - F.col("_previous") > interval_micros(gap)
    spells = high.withColumn("_series", _series_number(F.col("bar_start_time"), F.col("_previous"), far))
    last_start = F.unix_micros(F.max("bar_start_time"))
    return spells.groupBy("symbol", "_series").agg(
        F.min("bar_start_time").alias("start_time"), F.timestamp_micros(last_start + interval_micros(interval)).alias("end_time"),
        F.count(F.lit(1)).alias("n_bars"), F.sum("volume").alias("volume"), F.sum(F.col("_total") / F.col("_days")).alias("usual_volume"),
        simple_return(F.max_by("close_price", "bar_start_time"), F.min_by("open_price", "bar_start_time")).alias("price_change"),
    ).drop("_series")


def trading_bursts(trades: DataFrame, gap: str = "30 seconds", min_trades: int = 10) -> DataFrame:
    """Longest series of a symbol's trades that follow each other by less than ``gap``, of ``min_trades`` or more.

    Trades are first summed up per time bucket as long as the gap, within
    which no burst can end. Only these sums are put in order, so a symbol with
    most of the trades costs its ordering task no more rows than its time has buckets.
    """
    time = F.unix_micros("event_time")
    pieces = trades.groupBy("symbol", bucket_start("event_time", gap).alias("_bucket")).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("size").cast("double")).alias("_volume"), F.min("price").alias("_low"), F.max("price").alias("_high"),
    ).withColumn("_previous", F.lag("_last").over(series_window(order="_bucket")))
    far = F.col("_first") - F.col("_previous") >= interval_micros(gap)
    joined = pieces.withColumn("_series", _series_number(F.col("_bucket"), F.col("_previous"), far))
    return joined.groupBy("symbol", "_series").agg(
        F.timestamp_micros(F.min("_first")).alias("start_time"), F.timestamp_micros(F.max("_last")).alias("end_time"),
        F.sum("_n").alias("n_trades"), F.coalesce(F.sum("_volume"), F.lit(0.0)).alias("volume"),
        F.min("_low").alias("low_price"), F.max("_high").alias("high_price"),
    ).where(F.col("n_trades") >= min_trades).drop("_series")
