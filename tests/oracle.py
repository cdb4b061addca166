"""Comparing a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("ratings", "movies", "links", "tags", "genome_tags", "genome_scores")


def duck(folder: str):
    """A DuckDB connection with the exports registered as views by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def run_sql(folder: str, sql: str):
    con = duck(folder)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):+.6f}".rjust(30)))
        elif isinstance(v, (int, bool)) and not isinstance(v, bool):
            key.append((1, f"{v:+d}".rjust(30)))
        else:
            key.append((2, str(v)))
    return key


def same_value(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False, tol: float = 1e-9):
    """Assert the DataFrame holds the rows the SQL returns (names and values).

    Rows compare as multisets unless ``ordered``; doubles within ``tol``.
    """
    cols, expected = run_sql(folder, sql)
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(same_value(a, b, tol) for a, b in zip(g, w)), f"row {g} != {w}"
