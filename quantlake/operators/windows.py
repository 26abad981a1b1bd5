"""Row-count window building blocks over per-symbol bar sequences.

All frames share one partitioning (``symbol``) and one order
(``bar_start_time``), so Spark plans a single exchange and a single sort and
then evaluates every frame in adjacent ``Window`` nodes. Frames count rows,
not time: they run across gaps and midnights and end at the current row.

Rows per symbol are bounded by the time grid (a 5-minute bar sequence has at
most 288 rows per day), not by trade volume, so one symbol's partition stays
small even when that symbol carries a large share of all trades.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from quantlake.functions import simple_return
from quantlake.functions._cols import as_col


def series_window(key: str = "symbol", order: str = "bar_start_time") -> WindowSpec:
    """Window over one series in time order."""
    return Window.partitionBy(key).orderBy(order)


def trailing(window: WindowSpec, n: int) -> WindowSpec:
    """Frame of the current row and up to ``n - 1`` rows before it."""
    return window.rowsBetween(-(n - 1), Window.currentRow)


def guarded(agg, col, window: WindowSpec, n: int, min_periods: int) -> Column:
    """``agg(col)`` over the last ``n`` rows, NULL unless ``min_periods`` of them are non-null."""
    frame = trailing(window, n)
    c = as_col(col)
    return F.when(F.count(c).over(frame) >= min_periods, agg(c).over(frame))


def full_frame(agg, col, window: WindowSpec, n: int) -> Column:
    """``agg(col)`` over the last ``n`` rows, only when all ``n`` exist and are non-null."""
    return guarded(agg, col, window, n, n)


def lag_return(col, window: WindowSpec, k: int = 1) -> Column:
    """``col / col k rows earlier - 1``; NULL with no earlier row or a zero denominator."""
    c = as_col(col)
    return simple_return(c, F.lag(c, k).over(window))


def lead_return(col, window: WindowSpec, k: int = 1) -> Column:
    """``col k rows later / col - 1``; NULL with no later row or when ``col`` is zero."""
    c = as_col(col)
    return simple_return(F.lead(c, k).over(window), c)


def up_label(ret) -> Column:
    """1 when a return is strictly positive, else 0 (flat and NULL returns give 0)."""
    return F.when(as_col(ret) > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def floored_running_level(delta, window: WindowSpec, start, floor: float = 1.0) -> Column:
    """Levels of ``p_i = max(floor, p_(i-1) + delta_i)`` with ``p_0 = start``, with no loop.

    With ``S_i`` the running sum of deltas, the floored recurrence has the closed
    form ``p_i = S_i + max(start, max_{j<=i}(floor - S_j))``: each time the floor
    binds it lifts every later level by the same amount. The last comparison with
    the floor takes back what rounding may have lost.
    """
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = F.sum(as_col(delta)).over(running)
    lift = F.max(F.lit(floor) - s).over(running)
    return F.greatest(s + F.greatest(as_col(start), lift), F.lit(floor))
