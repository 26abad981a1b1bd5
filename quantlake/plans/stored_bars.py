"""The history of stored bars as a table of the lake, kept up to date as snapshot files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.operators.bar_history import bar_versions
from quantlake.operators.joins import semi_join_small
from quantlake.sources.lake import Lake, finish_pending_write, read_partitioned, replace_partitions

_ORDER = ("symbol", "bar_start_time", "valid_from")


def extend_bar_history(spark: SparkSession, snapshots: DataFrame, lake: Lake, new_files: list[str] | None = None) -> list:
    """Bring the bar history up to date with ``new_files`` among the stored ``snapshots``; by default with all.

    The days that these files cover are derived again from all their copies,
    so the table equals a full rebuild whatever order files arrive in, and
    applying a file twice changes nothing. A stopped run is completed by the
    next one. Returns the days rewritten.
    """
    finish_pending_write(spark, lake.bar_history, ("day",), _ORDER)
    new = snapshots if new_files is None else snapshots.where(F.col("snapshot_file").isin(new_files))
    days = new.select("day").distinct()
    listed = sorted(row["day"] for row in days.collect())
    covered = snapshots if new_files is None else semi_join_small(snapshots, days, "day")
    replace_partitions(bar_versions(covered), lake.bar_history, "day", listed, sort_by=_ORDER, arrange=lambda rows: rows.repartition("day"))
    return listed


def read_bar_history(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_partitioned(spark, lake.bar_history, schemas.BAR_HISTORY)
