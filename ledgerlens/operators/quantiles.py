"""Exact order statistics without gathering a column in one place.

``percentile_approx`` (a mergeable sketch, rank error at most n/accuracy)
brackets the wanted rank; only the rows inside the bracket, a small
fraction of n, are ranked exactly with a distributed top-k.  A bracket that
misses (which the sketch's bound rules out) falls back to the full column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, col: str, k: int, n: int, accuracy: int = 100000):
    """The k-th smallest non-NULL value of ``col`` (1-based) among ``n`` values."""
    if n <= 0 or k < 1 or k > n:
        return None
    c = F.col(col)
    vals = df.select(c).filter(c.isNotNull())
    q = k / n
    margin = 3.0 / accuracy
    lo_q, hi_q = max(0.0, q - margin), min(1.0, q + margin)
    lo, hi = vals.agg(F.percentile_approx(c, [lo_q, hi_q], accuracy).alias("b")).first()["b"]
    if q - margin <= 0:
        lo = None
    if q + margin >= 1:
        hi = None
    below = vals.filter(c < lo).count() if lo is not None else 0
    inside = vals
    if lo is not None:
        inside = inside.filter(c >= lo)
    if hi is not None:
        inside = inside.filter(c <= hi)
    m = k - below
    if lo is not None or hi is not None:
        size = inside.count()
        if not 1 <= m <= size:
            inside, m = vals, k
    row = inside.orderBy(c).offset(m - 1).limit(1).first()
    return row[0] if row is not None else None


def lower_median(df: DataFrame, col: str, accuracy: int = 100000) -> Column:
    """The lower median (the ceil(n/2)-th smallest non-NULL value) as a literal."""
    n = df.select(F.count(F.col(col))).first()[0]
    if not n:
        return F.lit(None)
    value = kth_smallest(df, col, math.ceil(n / 2), n, accuracy)
    return F.lit(value)
