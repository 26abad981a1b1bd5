"""The record of withdrawn raw batches: whatever a lake lands or builds later leaves them out.

A withdrawal names batches by the UTC time in their file names, from a first to
a last moment, both included. Batches without such a time are never withdrawn.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions import batch_arrival_time
from quantlake.operators.joins import anti_join_small
from quantlake.sources.lake import Lake, table_exists

_RANGES = "first_second long, last_second long"


def _path(lake: Lake) -> str:
    return lake.path("raw", "withdrawn_batches")


def _ranges(spark: SparkSession, lake: Lake) -> set[tuple[int, int]]:
    if not table_exists(spark, _path(lake)):
        return set()
    return {tuple(row) for row in spark.read.schema(_RANGES).parquet(_path(lake)).collect()}


def record_withdrawal(spark: SparkSession, lake: Lake, first: dt.datetime, last: dt.datetime) -> None:
    """Note the batches from ``first`` to ``last`` as withdrawn; noting them again changes nothing."""
    if first.tzinfo is None or last.tzinfo is None:
        raise ValueError("first and last need a time zone")
    if first > last:
        raise ValueError("first is later than last")
    # Names carry whole seconds, so a first moment within a second starts with the next one.
    span = (-int(-first.timestamp() // 1), int(last.timestamp() // 1))
    if span not in _ranges(spark, lake):
        spark.createDataFrame([span], _RANGES).coalesce(1).write.mode("append").parquet(_path(lake))


def is_withdrawn(spark: SparkSession, lake: Lake) -> Column | None:
    """Whether a row's ``batch_file`` is withdrawn from the lake; None if nothing ever was."""
    arrival = F.unix_seconds(batch_arrival_time("batch_file"))
    spans = [arrival.between(first, last) for first, last in sorted(_ranges(spark, lake))]
    return F.coalesce(reduce(lambda a, b: a | b, spans), F.lit(False)) if spans else None


def without_withdrawn(rows: DataFrame, lake: Lake, files: DataFrame | None = None) -> DataFrame:
    """The ``rows`` whose ``batch_file`` is not withdrawn from the lake.

    ``files`` may list the batch files of ``rows``, computed before; then each of
    them is tested once, and not its name in every row.
    """
    gone = is_withdrawn(rows.sparkSession, lake)
    if gone is None:
        return rows
    if files is None:
        return rows.where(~gone)
    return anti_join_small(rows, files.where(gone), "batch_file").select(*rows.columns)
