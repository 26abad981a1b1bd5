"""Rolling features and next-bar labels over bar sequences, for model training.

Both feature tables are built from one window specification (partition by
symbol, order by bar start), so the plan holds one exchange and one sort. Row
filters come last: bars that are dropped from the output still feed the
frames of their neighbours. With ``chunk_days`` the same expressions run over
time chunks of each series with halo rows, so no series is one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quantlake.functions import finite_or_null, simple_return
from quantlake.operators.halo import HALO, chunk_window, with_halo
from quantlake.operators.windows import full_frame, guarded, lag_return, lead_return, series_window, trailing, up_label
from quantlake.schemas import FEATURE_COLUMNS, WIDE_FEATURE_COLUMNS

# Columns a training row must have; the two 20-bar columns may stay NULL.
REQUIRED_FEATURES = ["return_1", "rolling_vol_5", "rolling_volume_5", "ma_5", "target_return_1_ahead"]


def with_bar_returns(bars: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add ``return_1``: close over the previous close of the same symbol, minus one."""
    w = window or series_window()
    return bars.withColumn("return_1", finite_or_null(lag_return("close_price", w)))


def with_next_bar_targets(bars: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add ``target_return_1_ahead`` (next close over close, minus one) and its up/down label."""
    w = window or series_window()
    return (
        bars.withColumn("target_return_1_ahead", finite_or_null(lead_return("close_price", w)))
        .withColumn("target_direction_1_ahead", up_label("target_return_1_ahead"))
    )


def with_rolling_volatility(bars_with_returns: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add sample standard deviations of ``return_1`` over 5 rows (3 needed) and 20 rows (5 needed)."""
    w = window or series_window()
    return (
        bars_with_returns
        .withColumn("rolling_vol_5", guarded(F.stddev_samp, "return_1", w, 5, 3))
        .withColumn("rolling_vol_20", guarded(F.stddev_samp, "return_1", w, 20, 5))
    )


def with_rolling_volume(bars: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add ``rolling_volume_5``: volume summed over the current and up to 4 earlier bars."""
    w = window or series_window()
    return bars.withColumn("rolling_volume_5", F.sum("volume").over(trailing(w, 5)))


def with_moving_averages(bars: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add mean close over 5 rows (3 needed) and over 20 rows (5 needed)."""
    w = window or series_window()
    return (
        bars.withColumn("ma_5", guarded(F.avg, "close_price", w, 5, 3))
        .withColumn("ma_20", guarded(F.avg, "close_price", w, 20, 5))
    )


# Furthest rows any feature frame reaches: 20-bar frames over one-bar returns
# need 20 earlier closes; targets need the next bar.
ROWS_BEFORE = 20
ROWS_AFTER = 1


def all_bar_features(bars: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Every bar with all feature and target columns, nothing dropped."""
    w = window
    return with_moving_averages(
        with_rolling_volume(with_rolling_volatility(with_next_bar_targets(with_bar_returns(bars, w), w), w), w), w
    )


def _over_chunks(bars: DataFrame, chunk_days: int | None, build):
    """Run ``build(df, window)`` per symbol, or per time chunk with halo rows when
    ``chunk_days`` is set (see :mod:`quantlake.operators.halo`)."""
    if not chunk_days:
        return build(bars, None)
    work = with_halo(bars, chunk_days, ROWS_BEFORE, ROWS_AFTER)
    return build(work, chunk_window()).where(~F.col(HALO))


def ml_features(bars: DataFrame, chunk_days: int | None = None) -> DataFrame:
    """The 14-column training table: bars with full features and a defined next-bar target.

    By default each symbol's series is one window partition, whose size the
    bar grid bounds. ``chunk_days`` splits series into time chunks with halo
    rows instead, for very long or fine-grained series; results are the same.
    """
    feats = _over_chunks(bars, chunk_days, all_bar_features)
    return feats.dropna(subset=REQUIRED_FEATURES).select(*FEATURE_COLUMNS)


def ml_features_wide(bars: DataFrame, chunk_days: int | None = None) -> DataFrame:
    """The 16-column feature table: bar columns, 1/3/6-bar returns, 6-bar volatility,
    6 and 12-bar mean close, and the up label of the next bar.

    Frames must be full, so warm-up rows keep NULLs; only rows whose next-bar
    return is defined are kept. ``chunk_days`` works as in :func:`ml_features`.
    """
    wide = _over_chunks(bars, chunk_days, _wide_columns)
    return wide.where(F.col("_next_return").isNotNull()).select(*WIDE_FEATURE_COLUMNS)


def _wide_columns(bars: DataFrame, window: WindowSpec | None) -> DataFrame:
    w = window or series_window()
    return (
        bars.withColumn("return_1", finite_or_null(lag_return("close_price", w, 1)))
        .withColumn("return_3", finite_or_null(lag_return("close_price", w, 3)))
        .withColumn("return_6", finite_or_null(lag_return("close_price", w, 6)))
        .withColumn("_next_return", finite_or_null(lead_return("close_price", w)))
        .withColumn("vol_6", full_frame(F.stddev_samp, "return_1", w, 6))
        .withColumn("sma_6", full_frame(F.avg, "close_price", w, 6))
        .withColumn("sma_12", full_frame(F.avg, "close_price", w, 12))
        .withColumn("target_up", up_label("_next_return"))
    )


def time_window_features(bars: DataFrame, minutes: int = 30) -> DataFrame:
    """Features over the last ``minutes`` of time instead of a number of bars, so quiet hours do not stretch them.

    * ``past_return``: close over the newest close at least ``minutes`` and at most twice as old, minus one;
    * ``mean_close``, ``volume`` and ``n_bars`` of the bars that start within the last ``minutes``;
    * ``volatility``: standard deviation of their one-bar returns, null with fewer than two.
    """
    seconds = 60 * minutes
    by_time = Window.partitionBy("symbol").orderBy(F.unix_seconds("bar_start_time"))
    recent, past = by_time.rangeBetween(1 - seconds, 0), by_time.rangeBetween(-2 * seconds, -seconds)
    return with_bar_returns(bars).select(
        "symbol", "bar_start_time",
        simple_return(F.col("close_price"), F.last("close_price").over(past)).alias("past_return"),
        F.avg("close_price").over(recent).alias("mean_close"), F.sum("volume").over(recent).alias("volume"),
        F.count(F.lit(1)).over(recent).alias("n_bars"),
        F.stddev_samp("return_1").over(recent).alias("volatility"),
    )
