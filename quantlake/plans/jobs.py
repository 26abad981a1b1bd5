"""Lake jobs: land raw ticks, build bars and features, refresh incrementally.

Every job is safe to repeat. Curated tables are rewritten whole or by day
partition (dynamic overwrite), and partial state is keyed by the raw batch
file it came from, so applying a batch twice replaces rather than adds.
Counts for run reports come from Parquet metadata (row counts of the input
files) and from cheap aggregate reads of the written tables, never from a
second pass over the raw data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.functions import utc_day
from quantlake.operators import features as feat
from quantlake.operators import signals, watchlist
from quantlake.operators.bars import bar_state, bars_from_state, merge_bar_state, ohlcv_bars
from quantlake.operators.joins import anti_join_small, broadcast_if_small
from quantlake.operators.normalize import quarantined_ticks, valid_trades, with_arrival_day
from quantlake.operators.snapshots import latest_bars_from_snapshots
from quantlake.sources.lake import (
    Lake,
    MissingInputError,
    finish_pending_write,
    read_partitioned,
    read_partitions,
    replace_partitions,
    scratch_root,
    stage,
    table_exists,
    write_partitioned,
)
from quantlake.sources.withdrawn import without_withdrawn

log = logging.getLogger(__name__)

#: Order of rows in the files of the raw trade zone.
RAW_ORDER = ("symbol", "event_time")


@dataclass(frozen=True)
class RunReport:
    """Rows read (raw input rows) and written (rows and symbols of the output table) by one run."""

    job: str
    rows_in: int
    rows_out: int
    symbols_out: int

    def log(self) -> RunReport:
        log.info("%s: %d rows in, %d rows out, %d symbols", self.job, self.rows_in, self.rows_out, self.symbols_out)
        return self


def _summary(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("symbol").alias("s")).first()
    return int(row["n"]), int(row["s"])


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise :class:`MissingInputError` when ``df`` has no row at all."""
    if df.limit(1).count() == 0:
        raise MissingInputError(f"no {what} to read")
    return df


# Landing --------------------------------------------------------------------------

def row_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows per combination of ``keys``, computed once."""
    scratch_root(rows.sparkSession)
    return rows.groupBy(*keys).count().checkpoint(eager=True)


def land_batches(
    rows: DataFrame, counts: DataFrame, path: str, day: str, unit: tuple[str, ...] = ("batch_file",), sort_by: tuple[str, ...] = (),
) -> None:
    """Add ``rows`` to the table at ``path``, partitioned by ``day``, each ``unit`` of them once.

    ``counts`` holds the row counts of ``rows`` by day and unit. Units that the
    table lacks on a day are appended. A day on which one is there with another
    number of rows, as after a stopped run, is replaced; all its rows of other
    units stay, also if they are not among ``rows`` any more.
    """
    spark = rows.sparkSession
    finish_pending_write(spark, path, (day,), sort_by)
    if table_exists(spark, path):
        def matches(names: dict[str, str]) -> Column:
            same = [F.col(name).eqNullSafe(F.col(other)) for name, other in names.items()]
            return reduce(lambda a, b: a & b, same)

        keys = {name: f"_{name}" for name in (day, *unit)}
        renamed = [F.col(name).alias(other) for name, other in keys.items()]
        days = [r[0] for r in counts.select(day).distinct().collect()]
        stored = spark.read.schema(rows.schema).parquet(path).select(*rows.columns).where(F.col(day).isin(days))
        there = stored.groupBy(*renamed).agg(F.count(F.lit(1)).alias("_there"))
        expected = counts.groupBy(*keys).agg(F.sum("count").alias("_expected"))
        state = expected.join(there, matches(keys), "left").select(*keys, "_expected", "_there").checkpoint(eager=True)
        partial = [r[0] for r in state.where("_there <> _expected").select(day).distinct().collect()]
        if partial:
            incoming = broadcast_if_small(state.where(F.col(day).isin(partial)).select(*renamed))
            others = stored.where(F.col(day).isin(partial)).join(incoming, matches(keys), "left_anti")
            whole = others.unionByName(rows.where(F.col(day).isin(partial)))
            replace_partitions(whole.hint("rebalance", F.col(day)), path, day, partial, sort_by)
        missing = state.where(F.col("_there").isNull() & ~F.col(day).isin(partial))
        if missing.isEmpty():
            return
        rows = rows.join(broadcast_if_small(missing.select(*renamed)), matches(keys), "left_semi")
    # Rebalancing gathers a day's rows in few files and splits large days.
    write_partitioned(rows.hint("rebalance", F.col(day)), path, (day,), sort_by=sort_by, mode="append")


def land_counted(
    rows: DataFrame, path: str, day: str, unit: tuple[str, ...] = ("batch_file",), sort_by: tuple[str, ...] = (),
) -> DataFrame:
    """:func:`land_batches`, returning the row counts of ``rows`` by day and unit.

    Rows for a new table are written first and counted there, so that raw records are parsed once.
    """
    spark = rows.sparkSession
    if table_exists(spark, path):
        counts = row_counts(rows, day, *unit)
        land_batches(rows, counts, path, day, unit, sort_by)
        return counts
    write_partitioned(rows.hint("rebalance", F.col(day)), path, (day,), sort_by=sort_by, mode="append")
    return row_counts(spark.read.schema(rows.schema).parquet(path), day, *unit)


def land_tracked(trades: DataFrame, lake: Lake) -> tuple[int, int]:
    """Add trades to the raw zone, those of each batch file and symbol once; returns their rows and symbols.

    Landing a batch again after the watchlist has changed therefore adds what
    new symbols lack and leaves the history of removed ones alone. Withdrawn
    batches are left out.
    """
    trades = without_withdrawn(trades, lake)
    counts = land_counted(trades, lake.raw_trades, "day", ("batch_file", "symbol"), sort_by=RAW_ORDER)
    return tuple(counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_distinct("symbol")).first())


def land_trades(spark: SparkSession, ticks: DataFrame, config: DataFrame, lake: Lake) -> RunReport:
    """Land raw ticks in the raw zone: valid ticks of tracked symbols partitioned by day,
    invalid ticks in the quarantine partitioned by day of arrival.

    A repeated or restarted run lands every batch file exactly once. Symbols
    taken off the watchlist keep what was landed of them. An empty watchlist is
    an error.
    """
    tracked = watchlist.require_nonempty(watchlist.tracked_symbols(config))
    require_rows(ticks, "raw ticks")
    trades = watchlist.keep_tracked(valid_trades(ticks, keep_raw_columns=True), tracked)
    n_rows, n_symbols = land_tracked(trades, lake)
    _land_quarantine(ticks, lake)
    return RunReport("land_trades", ticks.count(), n_rows, n_symbols).log()


def _land_quarantine(ticks: DataFrame, lake: Lake) -> int:
    rejected = with_arrival_day(quarantined_ticks(ticks))
    counts = land_counted(rejected, lake.quarantine, "arrival_day")
    return counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]


def write_quarantine(spark: SparkSession, ticks: DataFrame, lake: Lake) -> RunReport:
    """Write unusable tick records, with their reasons, to the quarantine folder, partitioned
    by day of arrival; a repeated run writes every batch file once."""
    return RunReport("write_quarantine", ticks.count(), _land_quarantine(ticks, lake), -1).log()


def save_watchlist_version(spark: SparkSession, config: DataFrame, edits: DataFrame, lake: Lake) -> DataFrame:
    """Apply the form edits to the newest version, given or saved, and append the result as the
    next config version in the lake's watchlist folder; returns the saved row."""
    if table_exists(spark, lake.watchlist):
        config = config.unionByName(spark.read.schema(schemas.TICKER_CONFIG).parquet(lake.watchlist))
    edited = watchlist.apply_watchlist_edits(config, edits)
    version = watchlist.new_config_version(config, watchlist.require_nonempty(edited))
    version.write.mode("append").parquet(lake.watchlist)
    newest = spark.read.schema(schemas.TICKER_CONFIG).parquet(lake.watchlist)
    return watchlist.current_config(newest)


def read_landed_trades(spark: SparkSession, lake: Lake) -> DataFrame:
    """The raw trade zone with its declared types."""
    return read_partitioned(spark, lake.raw_trades, schemas.TRADES)


def read_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Quarantined tick records with their reasons."""
    return read_partitioned(spark, lake.quarantine, schemas.QUARANTINE)


# Bars ---------------------------------------------------------------------------------

def build_bars(
    spark: SparkSession, ticks: DataFrame, lake: Lake, interval: str = "5 minutes", keep_state: bool = True,
) -> RunReport:
    """Build bars from every raw tick batch and replace the curated bars table.

    Fails when there is no raw tick. Bars are written partitioned by day,
    one file a day, sorted for pruning. With ``keep_state`` the mergeable bar
    state per batch file is written too and the bars are derived from it, which
    later lets :func:`apply_tick_batches` refresh single days. Without it, an
    older state is emptied, so that no later run merges new batches into it.
    Batches withdrawn from the lake are left out.
    """
    require_rows(ticks, "raw trade batches")
    ticks = without_withdrawn(ticks, lake)
    _record_applied(spark, lake, spark.createDataFrame([], APPLIED), "overwrite")
    if keep_state:
        state_path = bar_state_path(lake)
        write_partitioned(bar_state_by_batch(valid_trades(ticks), interval), state_path, ("day",),
                          sort_by=("symbol", "bar_start_time"), cluster=True)
        stored = spark.read.parquet(state_path).withColumn("day", F.col("day").cast("date"))
        bars = bars_from_state(merge_bar_state(stored.drop("batch_file")))
    else:
        bars = ohlcv_bars(valid_trades(ticks), interval)
        if table_exists(spark, bar_state_path(lake)):
            empty = spark.createDataFrame([], spark.read.parquet(bar_state_path(lake)).schema)
            empty.write.mode("overwrite").parquet(bar_state_path(lake))
    write_partitioned(bars, lake.bars, ("day",), sort_by=("symbol", "bar_start_time"), cluster=True)
    n_bars, n_symbols = _summary(read_bars(spark, lake))
    return RunReport("build_bars", ticks.count(), n_bars, n_symbols).log()


def read_bars(spark: SparkSession, lake: Lake) -> DataFrame:
    """The curated bars table."""
    return read_partitioned(spark, lake.bars, schemas.BARS)


def bar_state_path(lake: Lake) -> str:
    return lake.path("curated", "bar_state")


def has_bar_state(spark: SparkSession, lake: Lake) -> bool:
    """True when the lake holds the state from which single bar days can be derived again."""
    return table_exists(spark, bar_state_path(lake)) and not spark.read.parquet(bar_state_path(lake)).isEmpty()


def apply_tick_batches(spark: SparkSession, ticks: DataFrame, lake: Lake, interval: str = "5 minutes") -> list:
    """Merge raw tick batches into the bar state and rewrite only the bar days they touch.

    State is kept per (symbol, bucket, batch file) and partitioned by day. For
    every touched day the stored state of the incoming batch files is
    replaced by their new state, so re-applying a batch is harmless. The
    bars of a touched day are then re-derived from all state of that day,
    which makes the table equal to a full rebuild. Returns the touched days.
    """
    return _apply_tick_batches(spark, ticks, lake, interval)[0]


def _apply_tick_batches(spark: SparkSession, ticks: DataFrame, lake: Lake, interval: str):
    """Touched days and the keys of the bars the incoming batches contribute to."""
    state_path = bar_state_path(lake)
    finish_pending_write(spark, state_path, ("day",), ("symbol", "bar_start_time"))
    finish_pending_write(spark, lake.bars, ("day",), ("symbol", "bar_start_time"))
    if not has_bar_state(spark, lake) and table_exists(spark, lake.bars) and not read_bars(spark, lake).isEmpty():
        raise RuntimeError("the bars table has no bar state; rebuild it with build_bars(..., keep_state=True)")
    ticks = without_withdrawn(ticks, lake)
    new_state = bar_state_by_batch(valid_trades(ticks), interval)
    days = [r["day"] for r in new_state.select("day").distinct().collect()]
    if not days:
        return [], None
    combined = new_state.withColumn("_incoming", F.lit(True))
    stored = read_partitions(spark, state_path, "day", days)
    if stored is not None:
        stored = stored.withColumn("day", F.col("day").cast("date")).select(*new_state.columns)
        kept = anti_join_small(stored, ticks.select("batch_file"), "batch_file")
        combined = kept.withColumn("_incoming", F.lit(False)).unionByName(combined)
    scratch_root(spark)
    combined = combined.checkpoint(eager=True)
    state = replace_partitions(combined.drop("_incoming"), state_path, "day", days, sort_by=("symbol", "bar_start_time"))
    merged = bars_from_state(merge_bar_state(state.drop("batch_file")))
    replace_partitions(merged, lake.bars, "day", days, sort_by=("symbol", "bar_start_time"))
    changed = combined.where("_incoming").select("symbol", "bar_start_time").distinct()
    return days, changed


def bar_state_by_batch(valid: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """Bar state per symbol, bucket and raw batch file, so each batch's share is replaceable."""
    return bar_state(valid, interval, extra_keys=("batch_file",))


# Features ----------------------------------------------------------------------------------

def build_features(spark: SparkSession, bars: DataFrame, lake: Lake, chunk_days: int | None = None) -> RunReport:
    """Compute the feature table from bars and replace the curated features table.

    ``chunk_days`` computes the windows per time chunk with halo rows instead
    of per whole series (same result), for very long or fine-grained series.
    """
    features = feat.ml_features(bars, chunk_days=chunk_days)
    write_partitioned(features, lake.features, ("day",), sort_by=("symbol", "bar_start_time"), cluster=True)
    n_rows, n_symbols = _summary(read_features(spark, lake))
    return RunReport("build_features", bars.count(), n_rows, n_symbols).log()


def read_features(spark: SparkSession, lake: Lake) -> DataFrame:
    """The curated features table."""
    return read_partitioned(spark, lake.features, schemas.FEATURES)


def build_features_from_snapshots(spark: SparkSession, snapshots: DataFrame, lake: Lake) -> RunReport:
    """Collapse stored bar snapshots (newest wins) and write the features table.

    Fails when no snapshot exists.
    """
    require_rows(snapshots, "bar snapshots")
    features = feat.ml_features(latest_bars_from_snapshots(snapshots))
    write_partitioned(features, lake.features, ("day",), sort_by=("symbol", "bar_start_time"), cluster=True)
    n_rows, n_symbols = _summary(read_features(spark, lake))
    return RunReport("build_features_from_snapshots", snapshots.count(), n_rows, n_symbols).log()


def refresh_lake(
    spark: SparkSession, ticks: DataFrame, lake: Lake, keep_state: bool = True, chunk_days: int | None = None,
) -> tuple[RunReport, RunReport]:
    """Scheduled end-to-end run: rebuild bars from all raw ticks, then features from the
    written bars. Both tables are replaced whole, so repeating the run, or rerunning
    after a stop, yields the same tables. ``keep_state`` prepares later incremental runs."""
    bars_report = build_bars(spark, ticks, lake, keep_state=keep_state)
    features_report = build_features(spark, read_bars(spark, lake), lake, chunk_days=chunk_days)
    if keep_state:
        _record_applied(spark, lake, ticks.select("batch_file").distinct(), "overwrite")
    return bars_report, features_report


# Rows before a changed bar whose features it can alter: its own target needs
# the bar before it, and 20-bar frames over one-bar returns reach 21 bars back.
FEATURE_LOOKBACK_BARS = 21


def changed_days(rows: DataFrame, stored: DataFrame) -> list:
    """Days on which two tables with the same columns and no repeated row differ; each table is read once."""
    return sorted({day for day, *_ in _day_contents(rows) ^ _day_contents(stored.select(*rows.columns))})


def _day_contents(rows: DataFrame) -> set[tuple]:
    """Per day the number of rows and two combined hashes of them, which together stand for its content."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *rows.columns)) for seed in (0, 1)]
    return {tuple(row) for row in rows.groupBy("day").agg(F.count(F.lit(1)), *hashes).collect()}


def refresh_features_incremental(spark: SparkSession, lake: Lake, changed_bars: DataFrame | None) -> list:
    """Recompute only the feature rows that can change after the bars ``changed_bars``
    (``symbol``, ``bar_start_time``) were added or revised.

    Per symbol, with ``t`` its earliest changed bar, rows from the bar before
    ``t`` onward may change, and computing them needs 21 more bars of history.
    Those bounds come from a per-symbol top-21 (partially limited before the
    shuffle), so only that region is recomputed. The fresh rows are compared
    with the stored ones; only day partitions whose rows differ are rewritten
    (rows that no longer qualify vanish). Returns the rewritten days.
    """
    key = ["symbol", "bar_start_time"]
    finish_pending_write(spark, lake.features, ("day",), tuple(key))
    if changed_bars is None:
        return []
    bars = read_bars(spark, lake)
    if not table_exists(spark, lake.features):
        fresh = feat.ml_features(bars)
        write_partitioned(fresh, lake.features, ("day",), sort_by=key, cluster=True)
        return [r["day"] for r in fresh.select("day").distinct().collect()]
    scratch_root(spark)
    first_change = changed_bars.groupBy("symbol").agg(F.min("bar_start_time").alias("_t")).checkpoint(eager=True)
    if first_change.limit(1).count() == 0:
        return []
    earlier = bars.select(*key).join(broadcast_if_small(first_change), "symbol").where(F.col("bar_start_time") < F.col("_t"))
    recent_first = Window.partitionBy("symbol").orderBy(F.col("bar_start_time").desc())
    history = (
        earlier.withColumn("_n", F.row_number().over(recent_first))
        .where(F.col("_n") <= FEATURE_LOOKBACK_BARS)
        .groupBy("symbol")
        .agg(F.min("bar_start_time").alias("_from"), F.max("bar_start_time").alias("_out"))
    )
    bounds = (
        first_change.join(history, "symbol", "left")
        .select("symbol", F.coalesce("_from", "_t").alias("_from"), F.coalesce("_out", "_t").alias("_out"))
        .checkpoint(eager=True)
    )
    bounds_b = broadcast_if_small(bounds)
    # The earliest bound over all symbols becomes a day partition filter on both tables.
    first_day = bounds.agg(utc_day(F.min("_from")).alias("d")).first()["d"]
    bars = bars.where(F.col("day") >= F.lit(first_day))
    region = bars.join(bounds_b, "symbol").where(F.col("bar_start_time") >= F.col("_from")).select(*schemas.BAR_COLUMNS)
    fresh = (
        feat.ml_features(region).join(bounds_b, "symbol")
        .where(F.col("bar_start_time") >= F.col("_out")).select(*schemas.FEATURE_COLUMNS)
    )
    # Read for the comparison and for the new content of the days, but computed once.
    fresh = spark.read.schema(fresh.schema).parquet(stage(fresh))
    stored = read_features(spark, lake)
    stored_region = (
        stored.where(F.col("day") >= F.lit(first_day)).join(bounds_b, "symbol").where(F.col("bar_start_time") >= F.col("_out")).select(*schemas.FEATURE_COLUMNS)
    )
    days = changed_days(fresh, stored_region)
    if not days:
        return []
    # New content of a rewritten day: stored rows outside the recomputed region plus fresh rows.
    outside = (
        stored.where(F.col("day").isin(days)).join(bounds_b, "symbol", "left")
        .where(F.col("_out").isNull() | (F.col("bar_start_time") < F.col("_out")))
        .select(*schemas.FEATURE_COLUMNS)
    )
    replace_partitions(fresh.where(F.col("day").isin(days)).unionByName(outside), lake.features, "day", days, sort_by=tuple(key))
    return days


# Signals ------------------------------------------------------------------------------------

def build_signals(spark: SparkSession, bars: DataFrame, lake: Lake) -> None:
    """Replace the signals table by the signals of ``bars``."""
    write_partitioned(signals.trade_signals(bars), lake.signals, ("day",), sort_by=("symbol", "bar_start_time"), cluster=True)


def read_signals(spark: SparkSession, lake: Lake) -> DataFrame:
    """The curated trade signals."""
    return read_partitioned(spark, lake.signals, schemas.SIGNALS)


def build_positions(spark: SparkSession, bars: DataFrame, lake: Lake) -> None:
    """Replace the list of positions that the stored signals open at the prices of ``bars``."""
    write_partitioned(signals.positions(read_signals(spark, lake), bars), lake.positions, (), sort_by=("symbol", "entry_time"))


APPLIED = "batch_file string"


def _applied_path(lake: Lake) -> str:
    return lake.path("curated", "applied_batches")


def _record_applied(spark: SparkSession, lake: Lake, names: DataFrame, mode: str) -> None:
    """Note batch files whose trades are in the bars and the features."""
    names.write.mode(mode).parquet(_applied_path(lake))


def applied_batch_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """Names of the raw batch files that reached both the bars and the features."""
    if not table_exists(spark, _applied_path(lake)):
        return spark.createDataFrame([], APPLIED)
    return spark.read.schema(APPLIED).parquet(_applied_path(lake)).distinct()


def apply_new_raw_batches(spark: SparkSession, folder: str, lake: Lake) -> tuple[list, list]:
    """Scheduled incremental run over a folder of raw batch files: merge only the files
    not yet applied, then refresh the affected features.

    Re-running with no new file changes nothing; a file applied twice replaces
    its own state. Files count as applied only when bars and features are
    done, so a run stopped half-way is completed by the next one.
    """
    from quantlake.sources.raw_batches import read_raw_batches

    raw = read_raw_batches(spark, folder)
    new = anti_join_small(raw, applied_batch_files(spark, lake), "batch_file")
    if new.limit(1).count() == 0:
        return [], []
    changed = refresh_incremental(spark, new, lake)
    _record_applied(spark, lake, new.select("batch_file").distinct(), "append")
    return changed


def refresh_incremental(spark: SparkSession, new_ticks: DataFrame, lake: Lake) -> tuple[list, list]:
    """After new raw batches arrive: rewrite the bar days they touch, then only the
    feature days whose rows changed. Returns (bar days, feature days) rewritten."""
    bar_days, changed = _apply_tick_batches(spark, new_ticks, lake, "5 minutes")
    feature_days = refresh_features_incremental(spark, lake, changed)
    return bar_days, feature_days
