"""When each trade signal could first be seen, for a lake refreshed at every midnight UTC.

Late trades change the closes of earlier bars, and with them the signals. A run
can change a symbol's signals only from the first bar whose close it changed,
so each run is computed from there on, with just enough earlier bars to know
the averages and the side the symbol was on. The work therefore grows with
the bars and with how late trades come, not with the number of runs times
the whole history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import batch_arrival_time, utc_day
from quantlake.functions.timeparse import MICROS_PER_DAY
from quantlake.operators.bars import bar_state
from quantlake.operators.features import ROWS_BEFORE
from quantlake.operators.signals import side_changes, trade_signals, with_sides
from quantlake.sources.lake import scratch_root

#: Days of earlier bars that a run reads at first; where they leave the side open, it reads ``WIDER`` times as many.
FIRST_DAYS = 4
WIDER = 8


def next_midnight(time: Column) -> Column:
    """The first midnight UTC at or after a moment."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(MICROS_PER_DAY)))


def close_versions(trades: DataFrame) -> DataFrame:
    """Every close a bar has had: the run ``seen`` that first had it, and the run ``until`` that replaced it or NULL.

    A batch arrives at the UTC time in its name; trades of a batch without one count from their own time on.
    """
    run = next_midnight(F.coalesce(batch_arrival_time("batch_file"), F.col("event_time")))
    state = bar_state(trades.withColumn("seen", run), extra_keys=("seen",)).where("num_trades > 0")
    by_run = Window.partitionBy("symbol", "bar_start_time").orderBy("seen")
    so_far = F.max("last_trade").over(by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closes = state.select("symbol", "bar_start_time", "day", "seen", so_far["price"].alias("close_price"))
    changed = closes.withColumn("_old", F.lag("close_price").over(by_run)).where("_old IS NULL OR _old <> close_price")
    return changed.drop("_old").withColumn("until", F.lead("seen").over(by_run))


def _changed_series(versions: DataFrame) -> DataFrame:
    """Per symbol and run that changed a close: the first such bar, and the symbol's first and last day by then."""
    by_run = Window.partitionBy("symbol").orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = versions.groupBy("symbol", F.col("seen").alias("run")).agg(
        F.min("bar_start_time").alias("changed_from"), F.min("day").alias("_first"), F.max("day").alias("_last"))
    return changes.select("symbol", "run", "changed_from",
                          F.min("_first").over(by_run).alias("first_day"), F.max("_last").over(by_run).alias("last_day"))


def _signals_of_runs(series: DataFrame, versions: DataFrame, days: int) -> DataFrame:
    """Signals of each run from its first changed bar on, and that bar itself.

    ``known`` tells whether ``days`` of earlier bars settle the side before the changed bar.
    """
    since = F.greatest("first_day", F.date_sub(utc_day("changed_from"), days))
    wanted = series.withColumn("_since", since).withColumn("day", F.explode(F.sequence("_since", "last_day")))
    bars = wanted.join(versions, ["symbol", "day"]).where("seen <= run AND (until IS NULL OR until > run)")
    w = Window.partitionBy("symbol", "run").orderBy("bar_start_time")
    sided = side_changes(with_sides(bars, w).withColumn("_row", F.row_number().over(w)), w)
    # Averages are whole from the 20th bar read on, or from the start of the symbol's history.
    settles = (F.col("_since") == F.col("first_day")) | (
        (F.col("_row") >= ROWS_BEFORE) & F.col("side").isNotNull() & (F.col("bar_start_time") < F.col("changed_from")))
    known = F.max(settles).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_signal = F.coalesce(F.col("side") != F.col("side_before"), F.lit(False))
    return (
        sided.select(*series.columns, "bar_start_time", "side", is_signal.alias("is_signal"), known.alias("known"))
        .where("bar_start_time = changed_from OR (is_signal AND bar_start_time > changed_from)")
    )


def signal_revisions(trades: DataFrame) -> DataFrame:
    """Every signal that some run had: the time of the first such run, and whether the last run still has it.

    The rows with ``is_final`` are the signals of all ``trades``. Runs whose
    earlier bars leave the side open, as after a long spell of equal prices or
    for a symbol that hardly trades, are computed again with more of them.
    """
    scratch_root(trades.sparkSession)
    versions = close_versions(trades).checkpoint(eager=True)
    series, days, found = _changed_series(versions).checkpoint(eager=True), FIRST_DAYS, []
    columns = series.columns
    while not found or not series.isEmpty():
        rows = _signals_of_runs(series, versions, days).checkpoint(eager=True)
        found.append(rows.where("known AND is_signal").select("symbol", "bar_start_time", F.col("side").alias("signal"), "run"))
        series, days = rows.where("NOT known AND bar_start_time = changed_from").select(*columns), days * WIDER
    key = ["symbol", "bar_start_time", "signal"]
    first_seen = reduce(DataFrame.unionByName, found).groupBy(*key).agg(F.min("run").alias("first_seen"))
    final = trade_signals(versions.where("until IS NULL")).select(*key, F.lit(True).alias("_final"))
    return first_seen.join(final, key, "left").select(*key, "first_seen", F.coalesce("_final", F.lit(False)).alias("is_final"))
