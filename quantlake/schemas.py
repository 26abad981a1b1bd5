"""Fixed schemas of the lake tables; readers, writers and catalog DDL all use these."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw tick records exactly as a feed lands them.
TICKS = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("source", T.StringType()),
])

# Landed trades in the raw zone (partitioned by day).
TRADES = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("day", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("source", T.StringType()),
])

BAR_COLUMNS = [
    "symbol", "bar_start_time", "day", "open_price", "high_price",
    "low_price", "close_price", "volume", "num_trades",
]

BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_start_time", T.TimestampType()),
    T.StructField("day", T.DateType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("num_trades", T.LongType()),
])

BAR_SNAPSHOTS = T.StructType([T.StructField("snapshot_file", T.StringType())] + list(BARS.fields))

# Every version of every stored bar (partitioned by day).
BAR_HISTORY = T.StructType([
    *[BARS[c] for c in BAR_COLUMNS[:3]],
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    *[BARS[c] for c in BAR_COLUMNS[3:]],
])

FEATURE_COLUMNS = [
    "symbol", "bar_start_time", "day", "close_price", "volume", "num_trades",
    "return_1", "rolling_vol_5", "rolling_vol_20", "rolling_volume_5", "ma_5", "ma_20",
    "target_return_1_ahead", "target_direction_1_ahead",
]

FEATURES = T.StructType(
    [BARS[c] for c in ("symbol", "bar_start_time", "day", "close_price", "volume", "num_trades")]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS[6:13]]
    + [T.StructField("target_direction_1_ahead", T.LongType())]
)

WIDE_FEATURE_COLUMNS = BAR_COLUMNS + [
    "return_1", "return_3", "return_6", "vol_6", "sma_6", "sma_12", "target_up",
]

WIDE_FEATURES = T.StructType(
    list(BARS.fields)
    + [T.StructField(c, T.DoubleType()) for c in ("return_1", "return_3", "return_6", "vol_6", "sma_6", "sma_12")]
    + [T.StructField("target_up", T.LongType())]
)

TICKER_CONFIG = T.StructType([
    T.StructField("config_version", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("default_tickers", T.ArrayType(T.StringType())),
    T.StructField("extra_tickers", T.ArrayType(T.StringType())),
])

QUARANTINE = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("event_time_text", T.StringType()),
    T.StructField("symbol_text", T.StringType()),
    T.StructField("reason", T.StringType()),
])

LATEST_CLOSE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("last_bar_time", T.TimestampType()),
    T.StructField("last_close", T.DoubleType()),
])

TRADE_COUNTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("n_trades", T.LongType()),
    T.StructField("total_size", T.LongType()),
])

# Trade signals (partitioned by day).
SIGNALS = T.StructType([
    *[BARS[c] for c in ("symbol", "bar_start_time", "day")],
    T.StructField("signal", T.StringType()),
    BARS["close_price"],
    T.StructField("ma_5", T.DoubleType()),
    T.StructField("ma_20", T.DoubleType()),
])
