"""Comparison of a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math

TABLES = ["ticks", "bar_snapshots", "price_steps", "instruments", "ticker_config", "ticker_edits"]


def duckdb_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Spark result equals the reference SQL result as a multiset, floats within tolerance."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        for a, b, c in zip(g, e, cols):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (c, g, e)
            else:
                assert a == b, (c, g, e)
