"""Stored bars through time: each version with its validity, and the bar that reports showed at a moment.

A bar is stored again by every run that covers its day. A stored copy holds
from the time stamped in its file's name until the next file with that bar.
All windows run over the copies of one bar, whose number is bounded by the
runs that rewrote its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import batch_arrival_time, bucket_start
from quantlake.operators.snapshots import BAR_KEY, BAR_VALUES


def bar_versions(snapshots: DataFrame) -> DataFrame:
    """Every version of every bar with the time it was valid; ``valid_to`` is null for the current one.

    Copies that repeat the values before them start no version. A bar that
    returns to earlier values does.
    """
    copies = Window.partitionBy(*BAR_KEY).orderBy("snapshot_file")
    values = F.struct(*BAR_VALUES)
    changed = snapshots.withColumn("_before", F.lag(values).over(copies)).where(~F.col("_before").eqNullSafe(values))
    written = batch_arrival_time("snapshot_file")
    return changed.select(
        *BAR_KEY, "day", written.alias("valid_from"), F.lead(written).over(copies).alias("valid_to"), *BAR_VALUES)


def stored_bars_at_arrival(trades: DataFrame, snapshots: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """Trades that arrived after their bar had been stored, beside the copy that was then the newest.

    ``outside_range`` tells whether the price would have changed the stored
    high or low; it is null for a trade without a price.
    """
    copies = Window.partitionBy(*BAR_KEY).orderBy("snapshot_file")
    written = batch_arrival_time("snapshot_file")
    stored = snapshots.select(
        *BAR_KEY, F.col("snapshot_file").alias("stored_file"), F.col("close_price").alias("stored_close"), "high_price", "low_price",
        written.alias("_from"), F.lead(written).over(copies).alias("_to"),
    )
    arrived = trades.select(
        "batch_file", "row_index", "event_time", "symbol", bucket_start("event_time", interval).alias("bar_start_time"), "price",
        batch_arrival_time("batch_file").alias("_arrival"),
    )
    in_force = (F.col("_from") <= F.col("_arrival")) & (F.col("_to").isNull() | (F.col("_arrival") < F.col("_to")))
    return arrived.join(stored, BAR_KEY).where(in_force).select(
        "batch_file", "row_index", "event_time", "symbol", "bar_start_time", "price", "stored_file", "stored_close",
        ((F.col("price") > F.col("high_price")) | (F.col("price") < F.col("low_price"))).alias("outside_range"),
    )
