"""Helpers that compose the DuckDB statements kept beside each query.

Each statement says independently what its query returns, and tests run
it on DuckDB over the same Parquet tables.  DuckDB divides decimals in
doubles, so exact half-up rounding is written in integer arithmetic here.
"""

from __future__ import annotations

# Current ledger: one row per transaction_id, latest created_at, ties to the
# higher amount, then to a known account.
CURRENT_LEDGER_SQL = """ledger AS (
  SELECT * FROM bank_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY created_at DESC NULLS LAST, amount DESC NULLS LAST,
                                      account_id ASC NULLS LAST) = 1)"""

# Accounts and alerts: rows with equal keys are copies, so DISTINCT keeps one per key.
DISTINCT_ACCOUNTS_SQL = "accts AS (SELECT DISTINCT * FROM accounts)"
DISTINCT_ALERTS_SQL = "alerts AS (SELECT DISTINCT * FROM compliance_flags)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def round_ratio(num: str, den: str, places: int, factor: int = 1, num_scale: int = 0,
                zero: str = "NULL") -> str:
    """SQL for ``num * factor / den`` rounded half away from zero to ``places``.

    ``num`` is an exact number scaled by ``10**num_scale`` into an integer
    (cents use 2); ``den`` is an integer count.
    """
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {factor * 10 ** places})"
    d = f"(CAST(({den}) AS HUGEINT) * {10 ** num_scale})"
    body = f"sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d}))"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN {zero} "
            f"ELSE CAST({body} AS DOUBLE) / {10 ** places} END)")


def pct_sql(num: str, den: str, places: int = 2, zero: str = "NULL") -> str:
    return round_ratio(num, den, places, factor=100, zero=zero)


def avg_money_sql(total: str, count: str, places: int = 2, zero: str = "NULL") -> str:
    return round_ratio(total, count, places, num_scale=2, zero=zero)
