"""Numeric columns: NaN and infinity handling, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quantlake.functions._cols import as_col


def nan_to_null(col) -> Column:
    """Cast to double and turn NaN into NULL (Spark orders NaN above every number)."""
    c = as_col(col).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(col) -> Column:
    """NULL for NaN and for plus or minus infinity, the value otherwise."""
    c = as_col(col).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def simple_return(current, previous) -> Column:
    """``current / previous - 1``; NULL when either side is missing or ``previous`` is 0."""
    return F.try_divide(as_col(current), as_col(previous)) - F.lit(1.0)
