"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows; beyond it the
# join falls back to a shuffle (sort-merge) join.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def semi_join_small(left: DataFrame, keys: DataFrame, on: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``left`` whose ``on`` value occurs in ``keys``.

    ``keys`` is de-duplicated and broadcast when its size is checked to be under
    ``max_rows``; otherwise a shuffle semi join is used.
    """
    distinct_keys = keys.select(on).where(F.col(on).isNotNull()).distinct()
    if is_small(distinct_keys, max_rows):
        distinct_keys = F.broadcast(distinct_keys)
    return left.join(distinct_keys, on, "left_semi")


def anti_join_small(left: DataFrame, keys: DataFrame, on: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``left`` whose ``on`` value does not occur in ``keys`` (size-checked broadcast)."""
    distinct_keys = keys.select(on).where(F.col(on).isNotNull()).distinct()
    if is_small(distinct_keys, max_rows):
        distinct_keys = F.broadcast(distinct_keys)
    return left.join(distinct_keys, on, "left_anti")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df
