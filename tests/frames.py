"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("fuel_survey", "deliveries", "state_codes", "economic_indicators", "station_quotes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with views named after the delivered tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        # Spark gives naive datetimes in the process's local time zone; DuckDB
        # gives aware ones.  Both are compared as UTC instants.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.5e}" if v else "0"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    return a == b


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-6,
                     ignore: tuple[str, ...] = ()) -> int:
    """Spark rows equal the statement's rows as multisets; returns the row count."""
    rel = con.sql(sql)
    keep = [c for c in spark_df.columns if c not in ignore]
    assert keep == [c for c in rel.columns if c not in ignore], (spark_df.columns, rel.columns)
    got = sorted(([canon(r[c]) for c in keep] for r in spark_df.collect()), key=_sort_key)
    idx = [rel.columns.index(c) for c in keep]
    want = sorted(([canon(r[i]) for i in idx] for r in rel.fetchall()), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"row differs:\n  spark {g}\n  sql   {w}"
    return len(got)
