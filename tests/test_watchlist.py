"""Watchlist: current config, typed edits applied in order, tracked-trade filtering."""

import datetime as dt

import pytest

from quantlake.operators.watchlist import (
    EmptyWatchlistError,
    apply_watchlist_edits,
    keep_tracked,
    new_config_version,
    parse_ticker_text,
    require_nonempty,
    tracked_symbols,
)

CONFIG_SCHEMA = "config_version bigint, saved_at timestamp, default_tickers array<string>, extra_tickers array<string>"
EDIT_SCHEMA = "edit_id bigint, edited_at timestamp, action string, tickers_text string"
T = dt.datetime(2024, 1, 1)


def _config(spark, rows):
    return spark.createDataFrame(rows, CONFIG_SCHEMA)


def _edits(spark, rows):
    return spark.createDataFrame([(i, T, a, t) for i, a, t in rows], EDIT_SCHEMA)


def test_current_config_wins_and_lists_are_cleaned(spark):
    cfg = _config(spark, [
        (1, T, ["OLD"], ["X"]),
        (3, T, [" aaa", "BBB", "AAA"], None),
        (2, T, ["MID"], ["Y"]),
    ])
    got = {r.symbol: r.is_default for r in tracked_symbols(cfg).collect()}
    assert got == {"AAA": True, "BBB": True}


def test_default_listed_as_extra_stays_default(spark):
    cfg = _config(spark, [(1, T, ["AAA"], ["aaa", "CCC", "CCC"])])
    got = {r.symbol: r.is_default for r in tracked_symbols(cfg).collect()}
    assert got == {"AAA": True, "CCC": False}


def test_empty_watchlist_is_an_error(spark):
    cfg = _config(spark, [(1, T, [], None)])
    with pytest.raises(EmptyWatchlistError):
        require_nonempty(tracked_symbols(cfg))


def test_parse_ticker_text(spark):
    # Typed form text: tabs, a no-break space, full-width letters and empty items.
    edits = _edits(spark, [(1, "add", " ddd, eee ,,\tDDD,aaa"), (2, "add", ",  ,\t"), (3, "add", " ｑｘｍ ")])
    got = sorted((r.edit_id, r.symbol) for r in parse_ticker_text(edits).collect())
    assert got == [(1, "AAA"), (1, "DDD"), (1, "EEE"), (3, "ＱＸＭ")]


def _sequential(defaults, extras, edits):
    extras = set(extras)
    for _, action, text in sorted(edits):
        items = {x.strip().upper() for x in text.split(",") if x.strip()}
        if action == "add":
            extras |= items
        elif action == "remove":
            extras -= items
    return {s: True for s in defaults} | {s: False for s in extras if s not in defaults}


def test_edits_match_sequential_application(spark):
    defaults, extras = ["AAA", "BBB"], ["CCC", "DDD"]
    edits = [
        (5, "remove", "ccc, AAA"),
        (2, "add", "eee,fff"),
        (9, "add", "ccc"),
        (7, "remove", "fff, ggg"),
        (8, "add", " "),
        (11, "remove", "ddd"),
        (12, "add", "ddd"),
        (13, "remove", "eee"),
    ]
    cfg = _config(spark, [(4, T, defaults, extras)])
    got = {r.symbol: r.is_default for r in apply_watchlist_edits(cfg, _edits(spark, edits)).collect()}
    assert got == _sequential(defaults, extras, edits)
    assert got["AAA"] is True


def test_new_version_and_tracked_filter(spark):
    cfg = _config(spark, [(4, T, ["AAA"], ["BBB"])])
    wl = apply_watchlist_edits(cfg, _edits(spark, [(1, "add", "ccc")]))
    row = new_config_version(cfg, wl, saved_at="2024-02-01 00:00:00").first()
    assert (row.config_version, row.default_tickers, row.extra_tickers) == (5, ["AAA"], ["BBB", "CCC"])
    trades = spark.createDataFrame([("AAA", 1), ("ZZZ", 2), (None, 3), ("CCC", 4)], "symbol string, n int")
    assert sorted(r.n for r in keep_tracked(trades, wl).collect()) == [1, 4]


def test_watchlist_json_file_round_trip(spark, tmp_path):
    from quantlake.sources.watchlist_file import read_watchlist_json, write_watchlist_json

    # A made-up watchlist file spread over several lines, without an extras list.
    (tmp_path / "tickers.json").write_text('{\n  "default_tickers": [" aapl", "MSFT", "AAPL"]\n}\n')
    cfg = read_watchlist_json(spark, str(tmp_path / "tickers.json"))
    got = {r.symbol: r.is_default for r in tracked_symbols(cfg).collect()}
    assert got == {"AAPL": True, "MSFT": True}
    edited = apply_watchlist_edits(cfg, _edits(spark, [(1, "add", "tsla, pltr"), (2, "remove", "pltr, msft")]))
    out = str(tmp_path / "saved")
    write_watchlist_json(edited, out)
    again = {r.symbol: r.is_default for r in tracked_symbols(read_watchlist_json(spark, out)).collect()}
    assert again == {"AAPL": True, "MSFT": True, "TSLA": False}
