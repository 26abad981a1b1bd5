"""Reconciliation of bars rebuilt from raw ticks against stored snapshot bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.operators.snapshots import BAR_KEY, BAR_VALUES


def reconcile_bars(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify every bar present on either side as ``same``, ``differs``,
    ``only_ticks`` or ``only_snapshots``, with the close difference when both exist.

    Both inputs are keyed by ``(symbol, bar_start_time)``; the full outer join
    is a shuffle join on that key.
    """
    left = rebuilt.select(*BAR_KEY, *[F.col(c).alias(f"l_{c}") for c in BAR_VALUES], F.lit(True).alias("_l"))
    right = stored.select(*BAR_KEY, *[F.col(c).alias(f"r_{c}") for c in BAR_VALUES], F.lit(True).alias("_r"))
    joined = left.join(right, BAR_KEY, "full_outer")
    all_equal = F.lit(True)
    for c in BAR_VALUES:
        all_equal = all_equal & F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))
    status = (
        F.when(F.col("_r").isNull(), F.lit("only_ticks"))
        .when(F.col("_l").isNull(), F.lit("only_snapshots"))
        .when(all_equal, F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        *BAR_KEY,
        status.alias("status"),
        (F.col("l_close_price") - F.col("r_close_price")).alias("close_diff"),
    )
