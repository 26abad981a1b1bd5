"""Floored price paths: turn per-symbol price changes into levels that never fall below a floor.

The recurrence ``p_i = max(floor, p_(i-1) + delta_i)`` has the closed form
``p_i = S_i + max(start, max_{j<=i}(floor - S_j))`` with ``S_i`` the running sum of
deltas. Running sums and running maxima are associative scans, so they are
computed as a two-level parallel scan: each symbol's steps are cut into
chunks of ``step_seq`` ranges, every chunk is scanned in its own task, and a
small per-chunk summary table carries each chunk's offset. A symbol with a
very long sequence is therefore spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import nan_to_null
from quantlake.operators.joins import broadcast_if_small
from quantlake.sources.lake import scratch_root

DEFAULT_START = 100.0
DEFAULT_FLOOR = 1.0
# Width of a chunk in step_seq values; bounds the rows any one task scans.
DEFAULT_CHUNK_WIDTH = 1 << 20


def floored_price_path(
    steps: DataFrame,
    starts: DataFrame | None = None,
    default_start: float = DEFAULT_START,
    floor: float = DEFAULT_FLOOR,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Levels after each step of ``steps`` (``symbol``, ``step_seq``, ``delta``).

    ``starts`` (``symbol``, ``base_price``) gives each symbol's start level;
    symbols absent from it, or with a NULL (or NaN) base price, start at ``default_start``.
    """
    chunked = steps.select("symbol", "step_seq", "delta", F.floor(F.col("step_seq") / chunk_width).alias("chunk"))

    # Level 1: scan inside each chunk.
    in_chunk = Window.partitionBy("symbol", "chunk").orderBy("step_seq").rowsBetween(Window.unboundedPreceding, 0)
    local = chunked.select(
        "symbol", "step_seq", "chunk", "delta",
        F.sum("delta").over(in_chunk).alias("s_local"),
    ).withColumn("neg_local_max", F.max(-F.col("s_local")).over(in_chunk))

    # Level 2: per-chunk totals (one row per chunk), then an exclusive scan over a symbol's chunks.
    summary = local.groupBy("symbol", "chunk").agg(
        F.sum("delta").alias("chunk_sum"), F.max("neg_local_max").alias("chunk_neg_max")
    )
    before = Window.partitionBy("symbol").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("s_before", F.coalesce(F.sum("chunk_sum").over(before), F.lit(0.0)))
    # Best lift reached inside each earlier chunk: floor - (s_before + s_local) at its lowest point.
    summary = summary.withColumn("chunk_lift", F.lit(floor) - F.col("s_before") + F.col("chunk_neg_max"))
    summary = summary.withColumn("lift_before", F.max("chunk_lift").over(before))

    if starts is not None:
        start_levels = starts.select("symbol", F.coalesce(nan_to_null("base_price"), F.lit(default_start)).alias("start"))
        summary = summary.join(start_levels, "symbol", "left")
        start_col = F.coalesce(F.col("start"), F.lit(default_start))
    else:
        start_col = F.lit(default_start)
    summary = summary.select(
        "symbol", "chunk", "s_before",
        F.greatest(start_col, F.coalesce(F.col("lift_before"), start_col)).alias("lift_before"),
    )

    # The summary has one row per chunk: materialise it once and broadcast it when small.
    scratch_root(steps.sparkSession)
    summary = broadcast_if_small(summary.checkpoint(eager=True))
    joined = local.join(summary, ["symbol", "chunk"])
    s_total = F.col("s_before") + F.col("s_local")
    lift = F.greatest(F.col("lift_before"), F.lit(floor) - F.col("s_before") + F.col("neg_local_max"))
    return joined.select("symbol", "step_seq", F.greatest(s_total + lift, F.lit(floor)).alias("level"))
