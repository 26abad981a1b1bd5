"""Chunked series with halo rows: row-count windows without one task per series.

Windows over a whole series (``partitionBy(symbol)``) run each symbol in one
task. Bars bound that by the time grid, but fine intervals or very long
histories can make one symbol's partition large. Cutting each series into
time chunks and giving every chunk copies of the rows its frames reach into
("halo" rows) keeps the results exact while each task only sees one chunk:

* every row gets its exact position in its series from per-chunk counts
  (a small table with one row per chunk) plus its rank inside the chunk;
* a chunk needs the ``before`` rows preceding its first row and the
  ``after`` rows following its last one. Such rows are always among the last
  ``before`` (or first ``after``) rows of their own chunk, so only those are
  copied, each to the few chunks that need it, by equi-joins on position.

Frames of up to ``before`` rows back and ``after`` rows ahead, evaluated
over ``Window.partitionBy(key, "_chunk")``, then equal the whole-series frames
for every row whose ``_halo`` flag is false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.timeparse import MICROS_PER_DAY
from quantlake.operators.joins import broadcast_if_small
from quantlake.sources.lake import scratch_root

CHUNK = "_chunk"
HALO = "_halo"


def with_halo(
    rows: DataFrame,
    chunk_days: int,
    before: int,
    after: int,
    key: str = "symbol",
    order: str = "bar_start_time",
) -> DataFrame:
    """``rows`` with a ``_chunk`` column, plus halo copies flagged ``_halo``.

    Chunks are ``chunk_days``-day spans of ``order`` (a timestamp). Each
    chunk's partition holds its own rows, the ``before`` rows of the series
    just before it and the ``after`` rows just after it.
    """
    width = chunk_days * MICROS_PER_DAY
    cols = rows.columns
    chunked = rows.withColumn(CHUNK, F.floor(F.unix_micros(order) / F.lit(width)))

    earlier = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        chunked.groupBy(key, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .withColumn("_last", F.col("_first") + F.col("_n") - 1)
        .drop("_n")
    )
    # One row per chunk, read by three joins: materialise it once, broadcast it when small.
    scratch_root(rows.sparkSession)
    counts = broadcast_if_small(counts.checkpoint(eager=True))

    in_chunk = Window.partitionBy(key, CHUNK).orderBy(order)
    placed = chunked.join(counts, [key, CHUNK]).withColumn(
        "_pos", F.col("_first") + F.row_number().over(in_chunk) - 1
    )
    own = placed.select(*cols, CHUNK, F.lit(False).alias(HALO))

    starts = counts.select(key, F.col(CHUNK).alias("_to"), F.col("_first").alias("_target"))
    tails = placed.where(F.col("_pos") > F.col("_last") - before).select(
        *cols, "_pos",
        F.explode(F.sequence(F.col("_last") - F.col("_pos") + 1, F.lit(before))).alias("_d"),
    )
    preceding = (
        tails.withColumn("_target", F.col("_pos") + F.col("_d"))
        .join(starts, [key, "_target"])
        .select(*cols, F.col("_to").alias(CHUNK), F.lit(True).alias(HALO))
    )

    ends = counts.select(key, F.col(CHUNK).alias("_to"), F.col("_last").alias("_target"))
    heads = placed.where(F.col("_pos") < F.col("_first") + after).select(
        *cols, "_pos",
        F.explode(F.sequence(F.col("_pos") - F.col("_first") + 1, F.lit(after))).alias("_d"),
    )
    following = (
        heads.withColumn("_target", F.col("_pos") - F.col("_d"))
        .join(ends, [key, "_target"])
        .select(*cols, F.col("_to").alias(CHUNK), F.lit(True).alias(HALO))
    )
    return own.unionByName(preceding).unionByName(following)


def chunk_window(key: str = "symbol", order: str = "bar_start_time"):
    """The window over one chunk of a series, halo rows included."""
    return Window.partitionBy(key, CHUNK).orderBy(order)
