"""Watchlist: tracked symbols from the saved config, edits typed into a form, and trade filtering.

Sequential edits are applied without a loop: a symbol's final membership in
the extras is decided by the last edit that names it (by ``edit_id``), or by
the config when no edit names it. Defaults always stay tracked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions import normalize_symbol_list, ticker_items
from quantlake.operators.joins import semi_join_small


class EmptyWatchlistError(ValueError):
    """Raised when no symbol is tracked."""


def current_config(config: DataFrame) -> DataFrame:
    """The config version with the highest ``config_version``, lists cleaned (NULL list = empty)."""
    newest = config.agg(
        F.max_by(F.struct("config_version", "default_tickers", "extra_tickers"), "config_version").alias("c")
    )
    return newest.select(
        F.col("c.config_version").alias("config_version"),
        normalize_symbol_list("c.default_tickers").alias("default_tickers"),
        normalize_symbol_list("c.extra_tickers").alias("extra_tickers"),
    ).where(F.col("config_version").isNotNull())


def _config_members(cfg: DataFrame) -> DataFrame:
    defaults = cfg.select(F.explode("default_tickers").alias("symbol"), F.lit(True).alias("is_default"))
    extras = cfg.select(F.explode("extra_tickers").alias("symbol"), F.lit(False).alias("is_default"))
    return defaults.unionByName(extras)


def tracked_symbols(config: DataFrame) -> DataFrame:
    """Distinct symbols of the current config's defaults and extras; ``is_default`` for defaults."""
    return (
        _config_members(current_config(config))
        .groupBy("symbol").agg(F.max("is_default").alias("is_default"))
    )


def parse_ticker_text(edits: DataFrame) -> DataFrame:
    """One row per edit and distinct clean symbol typed in it, with the edit's action."""
    return edits.select(
        "edit_id", "action", F.explode(ticker_items("tickers_text")).alias("symbol")
    )


def apply_watchlist_edits(config: DataFrame, edits: DataFrame) -> DataFrame:
    """Watchlist after applying every edit in ``edit_id`` order to the current config.

    ``add`` puts symbols into the extras, ``remove`` takes them out of the
    extras only, so removing a default changes nothing.
    """
    cfg = current_config(config)
    defaults = cfg.select(F.explode("default_tickers").alias("symbol")).distinct()
    start = cfg.select(
        F.explode("extra_tickers").alias("symbol"),
        F.lit(None).cast("long").alias("edit_id"),
        F.lit("add").alias("action"),
    )
    parsed = parse_ticker_text(edits).select("symbol", "edit_id", F.lower(F.trim("action")).alias("action"))
    # Config extras sort before every edit (NULL edit_id is replaced by the smallest key).
    order = F.struct(F.coalesce(F.col("edit_id"), F.lit(-(2**63))).alias("k"))
    final_extras = (
        start.unionByName(parsed)
        .where(F.col("action").isin("add", "remove"))
        .groupBy("symbol")
        .agg(F.max_by("action", order).alias("last_action"))
        .where(F.col("last_action") == "add")
        .select("symbol")
    )
    return (
        defaults.select("symbol", F.lit(True).alias("is_default"))
        .unionByName(final_extras.select("symbol", F.lit(False).alias("is_default")))
        .groupBy("symbol").agg(F.max("is_default").alias("is_default"))
    )


def require_nonempty(watchlist: DataFrame) -> DataFrame:
    """Raise :class:`EmptyWatchlistError` when the watchlist has no symbol; return it otherwise."""
    if watchlist.limit(1).count() == 0:
        raise EmptyWatchlistError("no symbol is tracked: the watchlist is empty")
    return watchlist


def keep_tracked(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Trades whose symbol is on the watchlist; rows with NULL symbol never match."""
    return semi_join_small(trades, watchlist.select("symbol"), "symbol").select(*trades.columns)


def new_config_version(config: DataFrame, watchlist: DataFrame, saved_at=None) -> DataFrame:
    """The next config row for a watchlist: version one above the newest, sorted lists.

    A config version is one row by design, so the watchlist is gathered into
    two arrays by a single global aggregate.
    """
    newest = current_config(config).select("config_version").first()
    version = (newest[0] if newest is not None else 0) + 1
    ts = F.current_timestamp() if saved_at is None else F.lit(saved_at).cast("timestamp")
    return watchlist.agg(
        F.sort_array(F.collect_list(F.when(F.col("is_default"), F.col("symbol")))).alias("default_tickers"),
        F.sort_array(F.collect_list(F.when(~F.col("is_default"), F.col("symbol")))).alias("extra_tickers"),
    ).select(
        F.lit(version).cast("long").alias("config_version"),
        ts.alias("saved_at"),
        "default_tickers",
        "extra_tickers",
    )
