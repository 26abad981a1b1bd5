"""Stored bar snapshots: newest-wins collapse, revision audit, inventory and OHLC checks.

Bar runs rewrite recent days, so one bar is stored in several snapshot files.
Snapshot file names sort by write time, so "newest" is the greatest name.
Per-bar groups are bounded by the number of runs that rewrote the bar, and
every aggregate below is partial-aggregated before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.schemas import BAR_COLUMNS

BAR_KEY = ["symbol", "bar_start_time"]
BAR_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume", "num_trades"]


def latest_snapshot_bars(snapshots: DataFrame) -> DataFrame:
    """One row per ``(symbol, bar_start_time)``: the copy from the greatest ``snapshot_file``.

    Identical copies from repeated runs collapse too; no bar is dropped or invented.
    Implemented as a ``max`` over a struct led by the file name, which Spark
    partially aggregates on the map side.
    """
    carried = [c for c in BAR_COLUMNS if c not in BAR_KEY]
    newest = F.max(F.struct("snapshot_file", *carried)).alias("_newest")
    return (
        snapshots.groupBy(*BAR_KEY)
        .agg(newest)
        .select(*BAR_KEY, *[F.col(f"_newest.{c}").alias(c) for c in carried], F.col("_newest.snapshot_file").alias("snapshot_file"))
    )


def latest_bars_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """The bar table implied by the snapshots: newest copy of each bar, bar columns only."""
    return latest_snapshot_bars(snapshots).select(*BAR_COLUMNS)


def snapshot_revisions(snapshots: DataFrame) -> DataFrame:
    """Bars stored with two or more distinct value versions, with first/last close and volume change.

    ``first_*`` come from the least snapshot file holding the bar, ``last_*`` from the greatest.
    """
    copy = F.struct("snapshot_file", "close_price", "volume")
    per_version = snapshots.groupBy(*BAR_KEY, *BAR_VALUES).agg(
        F.count(F.lit(1)).alias("_n"), F.min(copy).alias("_first"), F.max(copy).alias("_last"),
    )
    return (
        per_version.groupBy(*BAR_KEY)
        .agg(
            F.sum("_n").alias("n_snapshots"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
        )
        .where(F.col("n_versions") >= 2)
        .select(
            *BAR_KEY,
            "n_snapshots",
            "n_versions",
            F.col("_first.close_price").alias("first_close"),
            F.col("_last.close_price").alias("last_close"),
            (F.col("_last.volume") - F.col("_first.volume")).alias("volume_change"),
        )
    )


def snapshot_inventory(snapshots: DataFrame) -> DataFrame:
    """Per snapshot file: rows, distinct symbols, first/last day, and rows unchanged since
    the nearest earlier file holding the same bar.

    The comparison with the previous copy is a ``lag`` over each bar's own
    copies, so it partitions by bar, never by file.
    """
    per_bar = Window.partitionBy(*BAR_KEY).orderBy("snapshot_file")
    values = F.struct(*BAR_VALUES, "day")
    compared = snapshots.select(
        "snapshot_file", "symbol", "day",
        F.coalesce(values == F.lag(values).over(per_bar), F.lit(False)).alias("_same"),
    )
    return (
        compared.groupBy("snapshot_file")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum(F.col("_same").cast("long")).alias("n_same_as_previous"),
        )
    )


# OHLC rules in report order, each with the condition that breaks it.
def _ohlc_rules():
    o, h, l, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    return [
        ("low_above_open_close", l > F.least(o, c)),
        ("high_below_open_close", h < F.greatest(o, c)),
        ("nonpositive_price", (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0)),
        ("negative_volume", F.col("volume") < 0),
        ("no_trades", F.col("num_trades") < 1),
    ]


def bar_rule_violations(bars: DataFrame) -> DataFrame:
    """Bars breaking at least one OHLC law, with the broken rule names comma-joined in rule order."""
    flags = [F.when(cond, F.lit(name)) for name, cond in _ohlc_rules()]
    return (
        bars.select(*BAR_KEY, F.concat_ws(",", *flags).alias("rules"))
        .where(F.col("rules") != "")
    )
