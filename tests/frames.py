"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = (
    "patients", "encounters", "conditions", "observations", "scoring_requests", "model_terms",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def _key(x):
    if isinstance(x, float):
        x = round(x, 4)
    return (x is None, str(x))


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_cell(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple(_key(x) for x in t))


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def spark_rows(df, columns=None) -> tuple[list[str], list[tuple]]:
    columns = columns or df.columns
    return columns, rows_of([r.asDict() for r in df.collect()], columns)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns)


def assert_same(actual: list[tuple], expected: list[tuple], columns) -> None:
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        if not _same(a, e):
            diffs = [(c, x, y) for c, x, y in zip(columns, a, e) if not _same(x, y)]
            raise AssertionError(f"row {i} differs: {diffs[:5]}")
