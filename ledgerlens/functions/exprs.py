"""Exact arithmetic helpers.

Reports round ratios half up (away from zero) to a fixed number of places.
Dividing in doubles and then rounding can be off by one unit in the last
place, and Spark's default decimal division keeps only six fractional digits,
which can double-round.  ``ratio`` divides as DECIMAL(38,18) first, far more
digits than any count or cent sum needs to decide a tie, then rounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den, places: int | None = None, factor: int = 1, zero=None) -> Column:
    """``num * factor / den`` as a double.

    ``places`` rounds half up on the exact decimal quotient; ``None`` leaves it
    unrounded.  A zero or NULL denominator gives ``zero`` (NULL by default).
    """
    n, d = _col(num), _col(den)
    if places is None:
        q = F.try_divide(n.cast("double") * F.lit(float(factor)), d.cast("double"))
    else:
        q = F.try_divide((n * F.lit(factor)).cast("decimal(38,18)"), d.cast("decimal(20,0)"))
        q = F.round(q, places).cast("double")
    safe = F.when(d.isNull() | (d == 0), F.lit(zero).cast("double")).otherwise(q)
    return safe


def pct(num, den, places: int | None = 2, zero=None) -> Column:
    """Percentage ``num / den * 100``, half up to ``places`` (see ``ratio``)."""
    return ratio(num, den, places, factor=100, zero=zero)


def money_sum(c) -> Column:
    """Sum of an amount column as DECIMAL(28,2)."""
    return F.sum(_col(c)).cast("decimal(28,2)")


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false), as BIGINT."""
    return F.count_if(cond).cast("long")


def sum_if(value, cond: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 when none."""
    return F.coalesce(F.sum(F.when(cond, _col(value))), F.lit(0)).cast("decimal(28,2)")


def month_start(date_col) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(date_col)), "month")


def weekday_number(c) -> Column:
    """ISO weekday, 1 Monday to 7 Sunday."""
    return ((F.dayofweek(_col(c)) + 5) % 7 + 1).cast("int")
