"""Helpers comparing a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(df, con, sql: str) -> int:
    """Assert the DataFrame equals the SQL result (columns and rows); return the row count."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = rows_of(cur.fetchall())
    actual = rows_of(df.collect())
    assert df.columns == cols
    assert actual == expected
    return len(actual)
