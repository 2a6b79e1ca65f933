"""Comparing a Spark result with a DuckDB result of the same query.

Used by the test suite to check each query against its reference SQL:
both sides are reduced to sorted lists of plain Python values (decimals
as exact ``Decimal``, timestamps as naive UTC, structs as tuples), with a
relative tolerance on floating-point columns.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

PARQUET_TABLES = ["contribution_filings", "voter_registrations", "election_calendar",
                  "zip_county", "career_rules"]


def duckdb_connection(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in PARQUET_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value.normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, int) and not isinstance(value, bool):
        return decimal.Decimal(value).normalize()
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_sort_key)


def duckdb_rows(con, sql: str):
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()),
                  key=_sort_key)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        return a == b
    return a == b


def diff(left, right, limit: int = 5):
    """Describe the first differences between two sorted row lists, or '' if equal."""
    if len(left) != len(right):
        return f"row count {len(left)} != {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    if not bad:
        return ""
    return "\n".join(f"spark : {a}\nduckdb: {b}" for a, b in bad[:limit]) + f"\n({len(bad)} rows differ)"
