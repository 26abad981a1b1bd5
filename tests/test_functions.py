"""Column functions: ISO-8601 parsing, UTC days, buckets, symbol and ticker-text cleaning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quantlake.functions import (
    batch_arrival_time,
    bucket_start,
    interval_micros,
    nan_to_null,
    normalize_symbol,
    parse_iso_utc,
    ticker_items,
    utc_day,
)

UTC = dt.timezone.utc


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-02-06T12:48:33-05:00", dt.datetime(2024, 2, 6, 17, 48, 33)),
        ("2024-02-05T15:12:01.564256Z", dt.datetime(2024, 2, 5, 15, 12, 1, 564256)),
        ("2024-02-05 15:12:01.5", dt.datetime(2024, 2, 5, 15, 12, 1, 500000)),
        ("2024-02-05 15:12:01", dt.datetime(2024, 2, 5, 15, 12, 1)),
        ("2024-02-16T03:46:04.076562+09:00", dt.datetime(2024, 2, 15, 18, 46, 4, 76562)),
        ("2025-12-15T19:00:00-05:00", dt.datetime(2025, 12, 16, 0, 0, 0)),
        ("2024-02-30T25:61:00+00:00", None),
        ("2024-02-29T24:00:00+00:00", None),
        ("05/02/2024 15:01", None),
        ("1707145260", None),
        ("N/A", None),
        ("", None),
        ("2024-02-05", None),
        ("2024-02-05T15:12", None),
        (" 2024-02-05T15:12:01Z", None),
        (None, None),
    ],
)
def test_parse_iso_utc(spark, text, expected):
    assert _one(spark, parse_iso_utc("s"), text) == expected


def test_parse_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = _one(spark, F.unix_micros(parse_iso_utc("s")), "2024-02-05 15:12:01")
        day = _one(spark, utc_day(parse_iso_utc("s")), "2024-02-05T23:30:00-05:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 2, 5, 15, 12, 1, tzinfo=UTC).timestamp() * 1_000_000)
    assert day == dt.date(2024, 2, 6)


def test_buckets_are_half_open(spark):
    rows = ["2025-12-15T14:30:00Z", "2025-12-15T14:34:59.999999Z", "2025-12-15T14:35:00Z"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(bucket_start(parse_iso_utc("s"), "5 minutes")).collect()]
    assert got == [dt.datetime(2025, 12, 15, 14, 30)] * 2 + [dt.datetime(2025, 12, 15, 14, 35)]
    hour = _one(spark, bucket_start(parse_iso_utc("s"), "1 hour"), "2025-12-15T14:59:59Z")
    assert hour == dt.datetime(2025, 12, 15, 14, 0)


def test_interval_parsing():
    assert interval_micros("5 minutes") == 300_000_000
    assert interval_micros("1 hour") == 3_600_000_000
    with pytest.raises(ValueError):
        interval_micros("fortnight")


@pytest.mark.parametrize(
    "raw, expected",
    [(" thm\t", "THM"), (" abc　", "ABC"), ("ｑｘｍ", "ＱＸＭ"), ("  ", None), ("", None), (None, None),
     ("0731", "0731"), ("abc.a", "ABC.A")],
)
def test_normalize_symbol(spark, raw, expected):
    assert _one(spark, normalize_symbol("s"), raw) == expected


def test_ticker_items(spark):
    # Typed text with blanks, tabs, a repeat in another case and an empty item.
    assert sorted(_one(spark, ticker_items("s"), " ddd, eee ,,\tDDD,aaa")) == ["AAA", "DDD", "EEE"]
    assert _one(spark, ticker_items("s"), ",  ,\t") == []


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, 1.5, None]


def test_batch_arrival_time(spark):
    got = _one(spark, batch_arrival_time("s"), "trades_batch_20240206T190500Z_w000.parquet")
    assert got == dt.datetime(2024, 2, 6, 19, 5, 0)
    assert _one(spark, batch_arrival_time("s"), "no stamp here") is None


def _python_parse(text):
    import re

    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", text or "")
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:7].ljust(6, "0")
    zone = m.group(4) or "Z"
    zone = "+00:00" if zone == "Z" else zone
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}{zone}")
    except ValueError:
        return None
    return t.astimezone(UTC).replace(tzinfo=None)


def test_parse_matches_python_on_random_texts(spark):
    import random

    rng = random.Random(11)
    texts = []
    for _ in range(400):
        y, mo, d = rng.choice([2024, 1999]), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        sep = rng.choice(["T", " ", "t", "_"])
        frac = rng.choice(["", ".5", ".123456", ".1234567", "."])
        zone = rng.choice(["", "Z", "+00:00", "-05:00", "+09:00", "+0100", " UTC", "z"])
        texts.append(f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}")
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_utc("s")).collect()]
    assert got == [_python_parse(t) for t in texts]
