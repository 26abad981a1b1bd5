"""Trades whose price cannot be right or is far from the symbol's usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import utc_day
from quantlake.operators.joins import broadcast_if_small

#: How many times above or below the day's typical price a price may be.
FACTOR = 10.0


def typical_prices(trades: DataFrame) -> DataFrame:
    """(symbol, day, typical_price): the exact lower median of each symbol's positive prices on a UTC day.

    Equal prices are counted before the shuffle, so a symbol with very many
    trades sends its different prices only, which a running count then halves.
    """
    by_price = trades.where("price > 0").groupBy("symbol", utc_day("event_time").alias("day"), "price").count()
    group = Window.partitionBy("symbol", "day")
    so_far = group.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = by_price.select("symbol", "day", "price", F.sum("count").over(so_far).alias("reached"), F.sum("count").over(group).alias("n"))
    return counted.where("2 * reached >= n").groupBy("symbol", "day").agg(F.min("price").alias("typical_price"))


def _judged(trades: DataFrame, factor: float) -> DataFrame:
    """``trades`` with typical_price and reason; the reason is null for a missing or unsuspicious price."""
    typical = typical_prices(trades).select(F.col("symbol").alias("_symbol"), F.col("day").alias("_day"), "typical_price")
    same = (F.col("symbol") == F.col("_symbol")) & (utc_day("event_time") == F.col("_day"))
    reason = (
        F.when(F.col("price") <= 0, "nonpositive")
        .when(F.col("price") > factor * F.col("typical_price"), "too_high")
        .when(F.col("price") * factor < F.col("typical_price"), "too_low")
    )
    return trades.join(broadcast_if_small(typical), same, "left").drop("_symbol", "_day").withColumn("reason", reason)


def suspect_prices(trades: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Valid trades with a price that is not positive, or above ``factor`` times or below one ``factor``-th of the
    symbol's typical price that day; with that price and the reason."""
    return _judged(trades, factor).where("reason IS NOT NULL").select(
        "batch_file", "row_index", "event_time", "symbol", "price", "typical_price", "reason")


def without_suspect_prices(trades: DataFrame, factor: float = FACTOR) -> DataFrame:
    """``trades`` without those that :func:`suspect_prices` lists; trades without a price stay."""
    return _judged(trades, factor).where("reason IS NULL").select(*trades.columns)
