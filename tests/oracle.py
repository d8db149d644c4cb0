"""Compare a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("branches", "customers", "accounts", "bank_transactions", "compliance_flags",
          "transaction_feed", "case_history")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    lower = {n.lower(): i for i, n in enumerate(names)}
    idx = [lower[c.lower()] for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def diff(spark_df, con, sql, ordered=False, tol=1e-9):
    """Return a list of differences (empty when equal as multisets of rows)."""
    cols, left = rows_of_spark(spark_df)
    right = rows_of_duck(con, sql, cols)
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    out = []
    if len(left) != len(right):
        out.append(f"row count {len(left)} != {len(right)}")
    for i, (x, y) in enumerate(zip(left, right)):
        if not all(same(p, q, tol) for p, q in zip(x, y)):
            out.append(f"row {i}: spark={x} duck={y}")
            if len(out) > 5:
                break
    return out
