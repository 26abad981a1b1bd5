"""Correlation of daily returns between all pairs of symbols.

The result has a row per pair, so the work grows with the square of the
number of symbols whatever the plan. Symbols are dealt to blocks, and each
pair of blocks is one group whose correlations come from a few matrix
products: rows are copied once per block, never once per pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions import simple_return
from quantlake.operators.windows import series_window

#: Symbols in a block, about. A group holds two blocks of one number per symbol and day.
BLOCK_SYMBOLS = 500

PAIRS = "symbol_a string, symbol_b string, n_days long, correlation double"


def weekday_returns(bars: DataFrame) -> DataFrame:
    """(symbol, day, return): last close of a weekday over the last close of the weekday before it, minus one."""
    closes = bars.where("weekday(day) < 5").groupBy("symbol", "day").agg(F.max_by("close_price", "bar_start_time").alias("close"))
    by_day = series_window(order="day")
    before = F.date_sub("day", F.when(F.weekday("day") == 0, 3).otherwise(1))
    previous = F.when(F.lag("day").over(by_day) == before, F.lag("close").over(by_day))
    return closes.select("symbol", "day", simple_return(F.col("close"), previous).alias("return")).where("return IS NOT NULL")


def return_correlations(returns: DataFrame, min_days: int = 10, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """Pearson correlation of every two symbols with returns on ``min_days`` common days.

    ``symbol_a`` comes first in code-point order. The correlation is null
    where one of the two returns never changes on the common days.
    """
    blocks = returns.agg(F.approx_count_distinct("symbol")).first()[0] // block_symbols + 1
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda other: F.struct(
        F.least(other, F.col("_block")).alias("_one"), F.greatest(other, F.col("_block")).alias("_two")))
    dealt = returns.withColumn("_block", block).select("symbol", "day", "return", "_block", F.inline(others))
    return dealt.groupBy("_one", "_two").applyInPandas(lambda key, rows: _correlations(key, rows, min_days), PAIRS)


def _correlations(key: tuple, rows: pd.DataFrame, min_days: int) -> pd.DataFrame:
    table = rows.pivot(index="symbol", columns="day", values="return")
    block = rows.drop_duplicates("symbol").set_index("symbol")["_block"].reindex(table.index).to_numpy()
    names, values = table.index.to_numpy(), table.to_numpy(float)
    one, two = np.flatnonzero(block == key[0]), np.flatnonzero(block == key[1])
    there = ~np.isnan(values)
    centred = np.where(there, values - np.nanmean(values, axis=1, keepdims=True), 0.0)
    x, y, in_x, in_y = centred[one], centred[two], there[one].astype(float), there[two].astype(float)
    n = in_x @ in_y.T
    a, b = np.nonzero((n >= max(min_days, 1)) & ((names[one][:, None] < names[two]) | (key[0] != key[1])))
    n, sum_x, sum_y = n[a, b], (x @ in_y.T)[a, b], (in_x @ y.T)[a, b]
    spread_x = ((x * x) @ in_y.T)[a, b] - sum_x**2 / n
    spread_y = (in_x @ (y * y).T)[a, b] - sum_y**2 / n
    together = (x @ y.T)[a, b] - sum_x * sum_y / n
    # Rounding may leave a little spread where there is none, so small ones are looked at again.
    little = np.minimum(spread_x / (x * x).sum(1)[a].clip(1e-300), spread_y / (y * y).sum(1)[b].clip(1e-300)) < 1e-9
    with np.errstate(invalid="ignore", divide="ignore"):
        result = together / np.sqrt(spread_x * spread_y)
    for i in np.flatnonzero(little):
        common = there[one[a[i]]] & there[two[b[i]]]
        p, q = values[one[a[i]], common], values[two[b[i]], common]
        constant = np.ptp(p) == 0 or np.ptp(q) == 0
        result[i] = np.nan if constant else np.corrcoef(p, q)[0, 1]
    left, right = names[one[a]], names[two[b]]
    swapped = left > right
    return pd.DataFrame({
        "symbol_a": np.where(swapped, right, left), "symbol_b": np.where(swapped, left, right), "n_days": n.astype(int),
        "correlation": pd.array([None if np.isnan(value) else value for value in result], dtype="Float64"),
    })
