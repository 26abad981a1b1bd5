"""Column expressions built only from Spark's built-in functions (no Python UDFs)."""

from quantlake.functions.numeric import finite_or_null, nan_to_null, simple_return
from quantlake.functions.text import normalize_symbol, normalize_symbol_list, ticker_items, unicode_trim
from quantlake.functions.timeparse import (
    ISO_INSTANT_PATTERN,
    batch_arrival_time,
    bucket_start,
    interval_micros,
    parse_iso_utc,
    run_stamp,
    stamp_to_timestamp,
    utc_day,
)

__all__ = [
    "ISO_INSTANT_PATTERN",
    "batch_arrival_time",
    "bucket_start",
    "finite_or_null",
    "interval_micros",
    "nan_to_null",
    "normalize_symbol",
    "normalize_symbol_list",
    "parse_iso_utc",
    "run_stamp",
    "simple_return",
    "stamp_to_timestamp",
    "ticker_items",
    "unicode_trim",
    "utc_day",
]
