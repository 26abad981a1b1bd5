"""OHLCV bars: one row per symbol and non-empty fixed-size time bucket.

The plan is scan -> partial aggregate -> shuffle on (symbol, bucket) -> final
aggregate. Partial aggregation collapses a hot symbol's trades into one row per
bucket and map task before the shuffle, so a symbol holding a large share of
all trades never lands whole on one reducer; buckets of one symbol spread over
all reducers by hash of (symbol, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions import bucket_start, utc_day
from quantlake.schemas import BAR_COLUMNS

DEFAULT_TIEBREAK = ("batch_file", "row_index")


def ohlcv_bars(
    trades: DataFrame,
    interval: str = "5 minutes",
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
    with_vwap: bool = False,
) -> DataFrame:
    """Aggregate trades (``symbol``, UTC ``event_time``, ``price``, ``size``) into bars.

    * buckets are ``[start, start + interval)``, epoch aligned, labelled by start;
    * open/close are the prices of the earliest/latest priced trade by
      ``(event_time, *tiebreak)``, so equal times follow input order;
    * high/low are max/min price, ``num_trades`` counts non-null prices;
    * ``volume`` sums every non-null size in the bucket, priced or not (0.0 if none);
    * buckets without any price are dropped; rows with no symbol or time are ignored;
    * ``vwap``, if asked for, weights prices by size over trades that have both, and is
      NULL if there is none or their sizes sum to zero.
    """
    price = F.col("price")
    order_key = F.when(price.isNotNull(), F.struct("event_time", *tiebreak))
    size = F.when(price.isNotNull(), F.col("size").cast("double"))
    vwap = [F.try_divide(F.sum(price * size), F.sum(size)).alias("vwap")] if with_vwap else []
    bars = (
        trades.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("symbol", bucket_start("event_time", interval).alias("bar_start_time"))
        .agg(
            F.min_by(price, order_key).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            F.max_by(price, order_key).alias("close_price"),
            F.coalesce(F.sum(F.col("size").cast("double")), F.lit(0.0)).alias("volume"),
            F.count(price).alias("num_trades"),
            *vwap,
        )
        .where(F.col("num_trades") > 0)
        .withColumn("day", utc_day("bar_start_time"))
    )
    return bars.select(*BAR_COLUMNS, *(["vwap"] if with_vwap else []))


# Mergeable bar state -------------------------------------------------------
#
# A bar is a fold of its trades that can be computed in pieces and merged:
# first/last priced trade (ordered by time, then tie-break), max, min, sums
# and counts. The state keeps buckets that have volume but no price yet,
# because a later priced trade turns them into a bar whose volume counts
# the earlier sizes too. Incremental refreshes and the streaming bar job
# merge new trades into stored state without rereading old trades.

STATE_COLUMNS = [
    "symbol", "bar_start_time", "day", "first_trade", "last_trade",
    "high_price", "low_price", "volume", "num_trades",
]


def bar_state(
    trades: DataFrame,
    interval: str = "5 minutes",
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Per symbol and bucket: the mergeable state of its bar (see :func:`merge_bar_state`).

    ``extra_keys`` split the state further, e.g. by the batch file the trades
    came from, so one source's contribution can be replaced on its own.
    """
    price = F.col("price")
    trade = F.when(price.isNotNull(), F.struct("event_time", *tiebreak, price.alias("price")))
    return (
        trades.where(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("symbol", bucket_start("event_time", interval).alias("bar_start_time"), *extra_keys)
        .agg(
            F.min(trade).alias("first_trade"),
            F.max(trade).alias("last_trade"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            F.coalesce(F.sum(F.col("size").cast("double")), F.lit(0.0)).alias("volume"),
            F.count(price).alias("num_trades"),
        )
        .withColumn("day", utc_day("bar_start_time"))
        .select(*STATE_COLUMNS, *extra_keys)
    )


def merge_bar_state(states: DataFrame) -> DataFrame:
    """Combine several states of the same bars (e.g. stored state and new trades) into one."""
    return (
        states.groupBy("symbol", "bar_start_time", "day")
        .agg(
            F.min("first_trade").alias("first_trade"),
            F.max("last_trade").alias("last_trade"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.sum("volume").alias("volume"),
            F.sum("num_trades").alias("num_trades"),
        )
        .select(*STATE_COLUMNS)
    )


def bars_from_state(state: DataFrame) -> DataFrame:
    """Finished bars from bar state: buckets with at least one price."""
    return state.where(F.col("num_trades") > 0).select(
        "symbol", "bar_start_time", "day",
        F.col("first_trade.price").alias("open_price"),
        "high_price", "low_price",
        F.col("last_trade.price").alias("close_price"),
        "volume",
        F.col("num_trades").cast("long").alias("num_trades"),
    )
