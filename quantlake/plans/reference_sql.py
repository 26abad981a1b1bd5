"""Reference SQL for the named queries, as DuckDB-dialect text over the input tables.

Each query's SQL lives in ``sql/<name>.sql`` beside this module. A file may
start with ``-- needs: a b c``, naming other files it uses as common table
expressions; :func:`reference_sql` inlines them in that order. ``a=b`` gives the
file ``b`` the name ``a``, which may be that of an input table. The SQL states
what a query returns in a second, independent form, and the tests compare
the Spark result with it on small inputs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared building blocks that are not queries of their own.
_BUILDING_BLOCKS = {
    "valid_ticks", "bar_features", "current_config", "snapshots_utc",
    "latest_snapshot_bars", "snapshot_features", "bars_5m", "ml_features", "clean_bars", "daily_returns",
    "standing_ticks",
}


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = text.splitlines()
    needs: list[str] = []
    if lines and lines[0].startswith("-- needs:"):
        needs = lines[0].split(":", 1)[1].split()
        lines = lines[1:]
    return needs, "\n".join(lines).strip()


def reference_sql(name: str) -> str:
    """Self-contained SQL text for ``name`` with its building blocks inlined."""
    needs, body = _read(name)
    if not needs:
        return body
    ctes = []
    for dep in needs:
        alias, _, file = dep.partition("=")
        _, dep_body = _read(file or alias)
        ctes.append(f"{alias} AS (\n{dep_body}\n)")
    return "WITH " + ",\n".join(ctes) + "\n" + body


def reference_sql_names() -> list[str]:
    """Names of every query that has reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _BUILDING_BLOCKS)
