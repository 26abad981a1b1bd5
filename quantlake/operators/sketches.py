"""Approximate aggregates for overview pages: distinct counts and quantiles.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna), so they are
built per map task and merged after the shuffle; no group's raw values are
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions import utc_day

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is at most n / QUANTILE_ACCURACY, ten
# times tighter than a 1 % rank tolerance while keeping per-group sketches small.
QUANTILE_ACCURACY = 1_000


def approx_distinct_symbols_per_day(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct symbols traded per UTC day of event time."""
    return valid.groupBy(utc_day("event_time").alias("day")).agg(
        F.approx_count_distinct("symbol", rsd).cast("long").alias("n_symbols_approx")
    )


def approx_price_quantiles(valid: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per symbol and UTC day: exact number of prices, approximate median and 95th percentile."""
    priced = valid.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (
        priced.groupBy("symbol", utc_day("event_time").alias("day"))
        .agg(F.count("price").alias("n_prices"), q.alias("_q"))
        .select("symbol", "day", "n_prices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def approx_return_quantiles(returns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per symbol: number of one-bar returns and approximate 5%, 50% and 95% quantiles."""
    q = F.percentile_approx("return_1", [0.05, 0.5, 0.95], accuracy)
    return (
        returns.where(F.col("return_1").isNotNull())
        .groupBy("symbol")
        .agg(F.count("return_1").alias("n_returns"), q.alias("_q"))
        .select("symbol", "n_returns", F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q95"))
    )
