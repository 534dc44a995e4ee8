"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif isinstance(v, (int, Decimal)):
            out.append((1, f"{float(v):.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def duck_rows(source_dir: str, sql: str, tables=("sale_records", "sale_csv_records", "published_customers")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def diff_rows(spark_df, expected_columns, expected_rows, rel: float = 1e-9, limit: int = 5):
    """Return a list of human-readable differences (empty when equal)."""
    problems = []
    if list(spark_df.columns) != list(expected_columns):
        problems.append(f"columns {spark_df.columns} != {expected_columns}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
        return problems
    for g, w in zip(got, want):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"got {g}\n  want {w}")
            if len(problems) >= limit:
                break
    return problems
