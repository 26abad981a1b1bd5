"""Trade signals from crossing averages, and what following them would have returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quantlake.functions import simple_return
from quantlake.operators.features import with_moving_averages
from quantlake.operators.windows import series_window

#: Averages that differ by less than this share of the longer one count as equal.
TOLERANCE = 1e-9


def with_sides(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add both averages and ``side``: ``buy`` with the shorter one above, ``sell`` with it below, else NULL."""
    apart = F.col("ma_5") - F.col("ma_20")
    side = F.when(F.abs(apart) > TOLERANCE * F.abs("ma_20"), F.when(apart > 0, "buy").otherwise("sell"))
    return with_moving_averages(bars, window).withColumn("side", side)


def side_changes(sided: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``side_before``, the last side taken before each bar; a bar on another side is a signal."""
    before = F.last("side", ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return sided.withColumn("side_before", before)


def trade_signals(bars: DataFrame) -> DataFrame:
    """A row for each bar at which a symbol's 5-bar average close crosses its 20-bar average.

    ``signal`` is ``buy`` when the shorter average moves above the longer one
    and ``sell`` when it moves below. Bars whose averages are equal or missing
    keep the side before them, and the first side a symbol takes is no signal.
    """
    w = series_window()
    return side_changes(with_sides(bars, w), w).where("side <> side_before").select(
        "symbol", "bar_start_time", "day", F.col("side").alias("signal"), "close_price", "ma_5", "ma_20")


def positions(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Positions that following ``signals`` would have opened, at the prices of ``bars``.

    A signal fills at the open of the symbol's first bar after the signal's own
    bar, and is ignored without one. A ``buy`` opens a position, the next
    ``sell`` closes it, and one still open in the end closes at the symbol's
    last close (``exit_time`` is then that bar's start).
    """
    bar = F.struct(F.col("bar_start_time").alias("time"), F.col("open_price").alias("open"), F.col("close_price").alias("close"))
    events = signals.select("symbol", "bar_start_time", F.lit(1).alias("kind"), "signal", F.lit(None).cast("struct<time:timestamp,open:double,close:double>").alias("bar"))
    events = events.unionByName(bars.select("symbol", "bar_start_time", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("signal"), bar.alias("bar")))
    # From the latest event back, the bar seen last is the next one in time, and the one seen first is the symbol's last.
    back = Window.partitionBy("symbol").orderBy(F.desc("bar_start_time"), F.desc("kind"))
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = events.select(
        "symbol", "bar_start_time", "signal",
        F.last("bar", ignorenulls=True).over(seen).alias("fill"), F.first("bar", ignorenulls=True).over(seen).alias("final"),
    ).where("signal IS NOT NULL AND fill IS NOT NULL")
    following = F.lead("fill").over(Window.partitionBy("symbol").orderBy("bar_start_time"))
    paired = filled.withColumn("exit", following).where("signal = 'buy'")
    return paired.select(
        "symbol", F.col("bar_start_time").alias("signal_time"),
        F.col("fill.time").alias("entry_time"), F.col("fill.open").alias("entry_price"),
        F.coalesce("exit.time", "final.time").alias("exit_time"), F.coalesce("exit.open", "final.close").alias("exit_price"),
        F.col("exit").isNull().alias("still_open"),
    )


def backtest(held: DataFrame) -> DataFrame:
    """Per symbol with positions: their number, those that won, the compound return and the worst single one."""
    gain = simple_return(F.col("exit_price"), F.col("entry_price"))
    return held.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_trades"), F.count_if(F.col("exit_price") > F.col("entry_price")).alias("n_wins"),
        (F.product(1 + gain) - 1).alias("total_return"), F.min(gain).alias("worst_return"),
    )
