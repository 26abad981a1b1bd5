"""Time columns: strict ISO-8601 parsing to UTC, UTC days and fixed-size buckets.

Every function here is a pure Column expression, so it runs inside whole-stage
codegen and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quantlake.functions._cols import as_col

# Accepted ISO-8601 shape: date, 'T' or one space, time, optional fraction,
# optional 'Z' or +hh:mm / -hh:mm offset. Anything else is not a time.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

MICROS_PER_DAY = 86_400_000_000

_INTERVAL_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": MICROS_PER_DAY,
}


def interval_micros(interval: str) -> int:
    """Length of a fixed interval such as ``"5 minutes"`` or ``"1 hour"`` in microseconds."""
    parts = interval.strip().lower().split()
    if len(parts) != 2:
        raise ValueError(f"interval must look like '5 minutes', got {interval!r}")
    count, unit = int(parts[0]), parts[1].rstrip("s")
    if unit not in _INTERVAL_UNITS_US or count <= 0:
        raise ValueError(f"unsupported interval {interval!r}")
    return count * _INTERVAL_UNITS_US[unit]


def parse_iso_utc(col) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; NULL when null, malformed or impossible.

    Text without an offset is read as UTC, whatever the session time zone.
    Impossible dates and times (Feb 30, hour 25) come back as NULL.
    """
    c = as_col(col)
    # A valid text ends in 'Z', in a +hh:mm / -hh:mm offset, or in a digit (no offset).
    has_offset = c.endswith(F.lit("Z")) | F.substring(c, -6, 1).isin("+", "-")
    with_zone = F.when(has_offset, c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_INSTANT_PATTERN), with_zone.try_cast("timestamp"))


def utc_day(col) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(as_col(col))
    # Subtracting the remainder first makes the quotient an exact whole number of days.
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def bucket_start(col, interval: str = "5 minutes") -> Column:
    """Start of the epoch-aligned bucket ``[start, start + interval)`` holding a timestamp."""
    step = interval_micros(interval)
    micros = F.unix_micros(as_col(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def stamp_to_timestamp(col) -> Column:
    """Parse a compact UTC run stamp ``YYYYMMDDTHHMMSSZ`` to a timestamp."""
    c = as_col(col)
    iso = F.regexp_replace(c, r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z$", "$1-$2-$3T$4:$5:$6Z")
    return F.when(c.rlike(r"^\d{8}T\d{6}Z$"), iso.try_cast("timestamp"))


def batch_arrival_time(batch_file_col) -> Column:
    """Arrival time of a raw batch, from the UTC run stamp in its file name."""
    stamp = F.regexp_extract(as_col(batch_file_col), r"(\d{8}T\d{6}Z)", 1)
    return stamp_to_timestamp(stamp)


def run_stamp(ts_col) -> Column:
    """Format a timestamp as the compact UTC run stamp used in batch file names."""
    c = as_col(ts_col)
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz")),
                         "yyyyMMdd'T'HHmmss'Z'")
