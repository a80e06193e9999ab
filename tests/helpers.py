"""Comparison helpers for test results."""

from __future__ import annotations

import math

import duckdb

TABLES = ("businesses", "reviews", "reviewers", "tips", "sentiment_words", "raw_lines")


def norm(v):
    """A hashable, rounding-tolerant form of a result value."""
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 7)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    """Rows of ``sql`` over the tables of ``data_dir`` (as views), in ``columns`` order."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)
