"""Take the batches of a faulty feed out of a lake again."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.operators.bars import bars_from_state, merge_bar_state
from quantlake.operators.joins import semi_join_small
from quantlake.plans import jobs
from quantlake.sources.lake import Lake, finish_pending_write, replace_partitions, stage, table_exists
from quantlake.sources.withdrawn import is_withdrawn, record_withdrawal, without_withdrawn

_BAR_ORDER = ("symbol", "bar_start_time")


@dataclass(frozen=True)
class Withdrawal:
    """Days whose partitions a withdrawal has rewritten, per table."""

    trade_days: list
    bar_days: list
    feature_days: list


def _days(rows: DataFrame) -> list:
    return sorted(row["day"] for row in rows.select("day").distinct().collect())


def withdraw_batches(spark: SparkSession, lake: Lake, first: dt.datetime, last: dt.datetime) -> Withdrawal:
    """Remove the batches stamped from ``first`` to ``last`` from trades, bars and features.

    Afterwards the three tables are as if these batches had never arrived, and
    later runs on the lake leave them out. Only days whose rows change are
    rewritten; a day that loses all its rows stays as an empty partition.
    The batches are noted first and leave the bar state and the raw zone last,
    so after a stop the same call completes the withdrawal. Quarantined
    records stay, as evidence of what the feed delivered. Bars built without
    bar state are an error, raised before anything changes.
    """
    if table_exists(spark, lake.bars) and not jobs.has_bar_state(spark, lake) and not jobs.read_bars(spark, lake).isEmpty():
        raise RuntimeError("the bars table has no bar state; rebuild it with build_bars(..., keep_state=True)")
    record_withdrawal(spark, lake, first, last)
    bar_days, feature_days = _withdraw_from_bars(spark, lake) if jobs.has_bar_state(spark, lake) else ([], [])
    trade_days = _withdraw_from_trades(spark, lake) if table_exists(spark, lake.raw_trades) else []
    return Withdrawal(trade_days, bar_days, feature_days)


def _withdraw_from_bars(spark: SparkSession, lake: Lake) -> tuple[list, list]:
    state_path = jobs.bar_state_path(lake)
    for path in (state_path, lake.bars):
        finish_pending_write(spark, path, ("day",), _BAR_ORDER)
    state = spark.read.parquet(state_path).withColumn("day", F.col("day").cast("date"))
    files = jobs.row_counts(state, "day", "batch_file")
    withdrawn = files.where(is_withdrawn(spark, lake))
    days = _days(withdrawn)
    if not days:
        return [], []
    state = state.where(F.col("day").isin(days))
    touched = semi_join_small(state, withdrawn, "batch_file").select(*_BAR_ORDER)
    remaining = without_withdrawn(state, lake, files).checkpoint(eager=True)
    bars = bars_from_state(merge_bar_state(remaining.drop("batch_file")))
    # Read for the comparison and for the new content of the days, but computed once.
    bars = spark.read.schema(bars.schema).parquet(stage(bars))
    bar_days = jobs.changed_days(bars, jobs.read_bars(spark, lake).where(F.col("day").isin(days)))
    if bar_days:
        replace_partitions(bars.where(F.col("day").isin(bar_days)), lake.bars, "day", bar_days, _BAR_ORDER)
    feature_days = jobs.refresh_features_incremental(spark, lake, touched) if table_exists(spark, lake.features) else []
    replace_partitions(remaining, state_path, "day", days, _BAR_ORDER)
    return bar_days, sorted(feature_days)


def _withdraw_from_trades(spark: SparkSession, lake: Lake) -> list:
    finish_pending_write(spark, lake.raw_trades, ("day",), jobs.RAW_ORDER)
    trades = jobs.read_landed_trades(spark, lake)
    files = jobs.row_counts(trades, "day", "batch_file")
    days = _days(files.where(is_withdrawn(spark, lake)))
    if days:
        remaining = without_withdrawn(trades.where(F.col("day").isin(days)), lake, files)
        replace_partitions(remaining.hint("rebalance", F.col("day")), lake.raw_trades, "day", days, jobs.RAW_ORDER)
    return days
