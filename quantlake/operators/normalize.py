"""Normalisation of raw tick records: typed UTC times, tidy symbols, clean numbers.

A tick is *valid* when its time parses as ISO-8601 and its symbol is non-empty
after Unicode trimming. Valid rows feed bars and trades; invalid rows go to a
quarantine with a reason, so no row is silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions import batch_arrival_time, nan_to_null, normalize_symbol, parse_iso_utc, utc_day

BAD_TIME = "bad_time"
BAD_SYMBOL = "bad_symbol"
UNKNOWN_ARRIVAL_DAY = "1970-01-01"


def normalized_trades(ticks: DataFrame) -> DataFrame:
    """One row per tick, none dropped: UTC ``event_time``, normalised ``symbol``,
    ``price`` with NaN as NULL and ``size`` as double."""
    return ticks.select(
        "batch_file",
        "row_index",
        parse_iso_utc("event_time").alias("event_time"),
        normalize_symbol("symbol").alias("symbol"),
        nan_to_null("price").alias("price"),
        F.col("size").cast("double").alias("size"),
    )


def _parse_once(ticks: DataFrame, carried: list[str]) -> DataFrame:
    """Parsed ``event_time`` and normalised ``symbol`` plus the ``carried`` raw columns.

    The two parsed values come out of a one-element ``inline`` generator. A
    filter on generator output is never rewritten into the generator's input,
    so the parse runs once per row instead of once in the filter and again in
    the projection that follows it.
    """
    parsed = F.struct(
        parse_iso_utc("event_time").alias("event_time"),
        normalize_symbol("symbol").alias("symbol"),
    )
    return ticks.select(*carried, F.inline(F.array(parsed)))


def valid_trades(ticks: DataFrame, keep_raw_columns: bool = False) -> DataFrame:
    """Valid ticks with parsed time, normalised symbol and NaN-free price.

    ``size`` keeps its stored type. With ``keep_raw_columns`` the side, venue
    and source columns are carried along and ``day`` is added.
    """
    carried = ["batch_file", "row_index", "price", "size"] + (["side", "venue", "source"] if keep_raw_columns else [])
    out = (
        _parse_once(ticks, carried)
        .where(F.col("event_time").isNotNull() & F.col("symbol").isNotNull())
        .select(
            "batch_file", "row_index", "event_time", "symbol", nan_to_null("price").alias("price"), "size",
            *(["side", "venue", "source"] if keep_raw_columns else []),
        )
    )
    if keep_raw_columns:
        out = out.select(
            "batch_file", "row_index", "event_time", utc_day("event_time").alias("day"),
            "symbol", "price", "size", "side", "venue", "source",
        )
    return out


def rejection_reason(event_time_text, symbol_text):
    """``bad_time`` if the time does not parse, else ``bad_symbol`` if the symbol is empty, else NULL."""
    return (
        F.when(parse_iso_utc(event_time_text).isNull(), F.lit(BAD_TIME))
        .when(normalize_symbol(symbol_text).isNull(), F.lit(BAD_SYMBOL))
    )


def quarantined_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks whose time or symbol cannot be used, with raw text and the reason."""
    reason = F.struct(rejection_reason(F.col("event_time"), F.col("symbol")).alias("reason"))
    return (
        ticks.select(
            "batch_file",
            "row_index",
            F.col("event_time").alias("event_time_text"),
            F.col("symbol").alias("symbol_text"),
            F.inline(F.array(reason)),
        )
        .where(F.col("reason").isNotNull())
    )


def with_arrival_day(rows: DataFrame) -> DataFrame:
    """Add ``arrival_day``, the UTC day stamped in the batch file's name; 1970-01-01 if it has no stamp."""
    arrival = utc_day(batch_arrival_time("batch_file"))
    return rows.withColumn("arrival_day", F.coalesce(arrival, F.lit(UNKNOWN_ARRIVAL_DAY).cast("date")))
