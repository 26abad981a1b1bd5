"""Data-quality and run-summary queries over raw ticks and the lake tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantlake.functions import batch_arrival_time, nan_to_null, normalize_symbol, parse_iso_utc, utc_day
from quantlake.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from quantlake.sources.lake import scratch_root


def counts_by_run(ticks: DataFrame) -> DataFrame:
    """Row and fault counts per batch file and run of 64 row numbers; ``seen`` has a bit for each number that occurs."""
    bad_time = parse_iso_utc("event_time").isNull()
    bad_symbol = ~bad_time & normalize_symbol("symbol").isNull()
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("row_index").bitwiseAND(F.lit(63)).cast("int"))
    return ticks.groupBy("batch_file", F.shiftright("row_index", 6).alias("run")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(bad_time).alias("bt"),
        F.count_if(bad_symbol).alias("bs"),
        F.count_if(nan_to_null("price").isNull()).alias("np"),
        F.count_if(F.col("size").isNull()).alias("ns"),
        F.bit_or(bit).alias("seen"),
    )


def data_quality_report(ticks: DataFrame) -> DataFrame:
    """Per raw batch file: rows, unusable times, empty symbols, missing prices and sizes,
    and full repeats (rows beyond the first for one ``row_index``).

    Rows are first reduced per batch file and run of 64 row numbers, whose distinct
    ones are kept as the bits of one number, and then per file. Both steps aggregate
    before the shuffle, and memory holds one entry per run instead of one per row.
    """
    # Rows without a number count as repeats of one another.
    distinct = F.coalesce(F.bit_count("seen"), F.lit(1))
    return counts_by_run(ticks).groupBy("batch_file").agg(
        F.sum("n").alias("n_rows"),
        F.sum("bt").alias("n_bad_time"),
        F.sum("bs").alias("n_bad_symbol"),
        F.sum("np").alias("n_null_price"),
        F.sum("ns").alias("n_null_size"),
        F.sum(F.col("n") - distinct).alias("n_repeated"),
    )


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: the table's row count and how many values are NULL (or NaN for doubles).

    One aggregate pass per table computes every column's count; the wide row is
    then unpivoted to one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        names = []
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            missing = c.isNull()
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                missing = missing | F.isnan(c)
            aggs.append(F.count_if(missing).alias(f"_m{i}"))
            names.append(field.name)
        wide = df.agg(*aggs).select("n_rows", *[F.col(f"_m{i}").alias(n) for i, n in enumerate(names)])
        long = wide.unpivot(["n_rows"], names, "column_name", "n_missing")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "n_rows", "n_missing"))
    return _union_all(parts)


def partition_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, day and symbol, repeats counted each time."""
    parts = [
        df.groupBy("day", "symbol").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "day", "symbol", "n_rows")
        for name, df in tables.items()
    ]
    return _union_all(parts)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    return _union_all(parts)


def stage_summary(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Per stage: rows and distinct non-null symbols (``symbol`` must already be normalised)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("symbol").alias("n_symbols"))
        .select(F.lit(name).alias("stage"), "n_rows", "n_symbols")
        for name, df in stages.items()
    ]
    return _union_all(parts)


def ticks_for_summary(ticks: DataFrame) -> DataFrame:
    """All raw ticks with the normalised symbol, for run summaries."""
    return ticks.select(normalize_symbol("symbol").alias("symbol"))


def late_trades_report(valid: DataFrame, threshold_seconds: int = 7200) -> DataFrame:
    """Per UTC trade day: rows, rows landing more than ``threshold_seconds`` after their
    event time, and the worst delay in whole seconds (rounded down).

    Arrival is the UTC run stamp in the batch file name.
    """
    lateness_us = F.unix_micros(batch_arrival_time("batch_file")) - F.unix_micros("event_time")
    return (
        valid.select(utc_day("event_time").alias("day"), lateness_us.alias("_late_us"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_late_us") > F.lit(threshold_seconds * 1_000_000)).alias("n_late"),
            F.floor(F.max("_late_us") / F.lit(1_000_000)).cast("long").alias("max_lateness_seconds"),
        )
    )


REDELIVERY_COLUMNS = ["event_time", "symbol", "price", "size", "side", "venue", "source"]


def redelivered_trades(ticks: DataFrame, max_candidate_hashes: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Trade records whose raw content appears in two or more batch files.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. To keep the
    wide shuffle small, a first pass groups only a 64-bit hash of the content
    with its batch file and keeps hashes seen in two or more files. Only rows
    with such a hash are grouped by their full content, which also makes hash
    collisions harmless. The hashes are broadcast if a check finds them few
    enough, else joined by a shuffle. Counts are reduced per (content, file)
    first, so a heavily repeated record is pre-aggregated on the map side.
    """
    # 0.0 and -0.0 group together, so they must hash together too.
    price = F.when(F.col("price") == 0, F.lit(0.0)).otherwise(F.col("price"))
    content_hash = F.xxhash64(*[price if c == "price" else F.col(c) for c in REDELIVERY_COLUMNS])
    spread = (
        ticks.groupBy(content_hash.alias("_h"))
        .agg(F.min("batch_file").alias("_lo"), F.max("batch_file").alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select("_h")
    )
    scratch_root(ticks.sparkSession)
    spread = spread.checkpoint(eager=True)
    candidates = ticks.withColumn("_h", content_hash).join(broadcast_if_small(spread, max_candidate_hashes), "_h", "left_semi")
    per_file = candidates.groupBy(*REDELIVERY_COLUMNS, "batch_file").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_file.groupBy(*REDELIVERY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("_n").alias("n_rows"))
        .where(F.col("n_files") >= 2)
    )


def untracked_symbol_activity(valid: DataFrame, tracked: DataFrame) -> DataFrame:
    """Symbols seen in valid ticks but absent from the tracked set, with row count and
    first/last trade time. Ticks are aggregated per symbol before the anti join."""
    per_symbol = valid.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return per_symbol.join(tracked.select("symbol"), "symbol", "left_anti")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bar_gaps(bars: DataFrame, session_start: int = 14 * 60 + 30, session_end: int = 21 * 60, minutes: int = 5) -> DataFrame:
    """Missing session buckets per symbol and day, and their longest run.

    The session runs Monday to Friday between two minutes of the UTC day. Every
    symbol that has a session bar on any day is paired with every day on which
    some symbol has one. ``n_missing_everywhere`` counts the day's buckets
    without any bar at all, the mark of a feed outage.
    """
    buckets = (session_end - session_start) // minutes
    minute = F.pmod(F.unix_seconds("bar_start_time"), F.lit(86_400)) / 60
    slot = F.floor((minute - session_start) / minutes).cast("int").alias("slot")
    inside = bars.where((F.weekday("day") < 5) & (minute >= session_start) & (minute < session_end)).select("symbol", "day", slot)
    held = inside.groupBy("symbol", "day").agg(F.array_sort(F.collect_set("slot")).alias("slots"))
    missing = (F.lit(buckets) - F.count_distinct("slot")).alias("n_missing_everywhere")
    # One row holds all days, which the calendar bounds.
    days = inside.groupBy("day").agg(missing).agg(F.collect_list(F.struct("day", "n_missing_everywhere")).alias("days"))
    grid = held.select("symbol").distinct().crossJoin(F.broadcast(days)).select("symbol", F.inline("days"))
    slots = F.coalesce("slots", F.array().cast("array<int>"))
    runs = F.zip_with(F.concat(slots, F.array(F.lit(buckets))), F.concat(F.array(F.lit(-1)), slots), lambda here, before: here - before - 1)
    return grid.join(held, ["symbol", "day"], "left").select(
        "symbol", "day", (F.lit(buckets) - F.size(slots)).cast("long").alias("n_missing"),
        F.array_max(runs).cast("long").alias("longest_run"), F.col("n_missing_everywhere").cast("long").alias("n_missing_everywhere"),
    )
