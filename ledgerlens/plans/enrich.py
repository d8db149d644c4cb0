"""Ledger enrichment: derived fields, account context, pre-flags and notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rules import (HIGH_RISK_CATEGORIES, HIGH_RISK_COUNTRIES, LARGE_AMOUNT,
                                        NON_ACTIVE_SNAPSHOT, SUSPICIOUS_TYPES)
from ledgerlens.functions.sqltext import (CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL,
                                          DISTINCT_ALERTS_SQL, with_ctes)
from ledgerlens.plans.facts import alert_counts
from ledgerlens.sources.tables import Ledger


def _sql_list(values):
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def derive_transaction_fields(ledger: Ledger) -> DataFrame:
    """Date, time, direction and status derived from timestamp and type, for
    every stored row (stored values are ignored)."""
    ts, typ = F.col("transaction_timestamp"), F.col("transaction_type")
    return ledger.transactions_raw.select(
        "transaction_id", F.to_date(ts).alias("derived_date"),
        F.date_format(ts, "HH:mm:ss").alias("derived_time"),
        F.when(typ == "Deposit", "Credit").otherwise("Debit").alias("derived_direction"),
        F.when(typ == "Failed Payment", "Failed").when(typ == "Suspicious", "Under Review")
        .otherwise("Completed").alias("derived_status"))


DERIVE_TRANSACTION_FIELDS_SQL = """
SELECT transaction_id, CAST(transaction_timestamp AS DATE) AS derived_date,
       strftime(transaction_timestamp, '%H:%M:%S') AS derived_time,
       CASE WHEN transaction_type = 'Deposit' THEN 'Credit' ELSE 'Debit' END AS derived_direction,
       CASE WHEN transaction_type = 'Failed Payment' THEN 'Failed'
            WHEN transaction_type = 'Suspicious' THEN 'Under Review' ELSE 'Completed' END AS derived_status
FROM bank_transactions
"""


def attach_account_context(ledger: Ledger, default_segment: str = "Retail",
                           default_status: str = "Active") -> DataFrame:
    """Segment from the owning customer and status snapshot from the account,
    with defaults when the account, customer or value is missing."""
    acc = ledger.accounts.select("account_id", "customer_id", F.col("account_status").alias("_st"))
    cust = ledger.customers.select("customer_id", F.col("customer_segment").alias("_seg"))
    return (ledger.tx.select("transaction_id", "account_id")
            .join(acc, "account_id", "left").join(cust, "customer_id", "left")
            .select("transaction_id", "account_id",
                    F.coalesce("_seg", F.lit(default_segment)).alias("segment"),
                    F.coalesce("_st", F.lit(default_status)).alias("status_snapshot")))


ATTACH_ACCOUNT_CONTEXT_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL) + """
SELECT t.transaction_id, t.account_id, coalesce(c.customer_segment, 'Retail') AS segment,
       coalesce(a.account_status, 'Active') AS status_snapshot
FROM ledger t LEFT JOIN accts a ON a.account_id = t.account_id
LEFT JOIN customers c ON c.customer_id = a.customer_id
"""


def preflag_transactions(ledger: Ledger) -> DataFrame:
    """``preflag``: the transaction needs review before the rules run."""
    cond = (F.coalesce(F.col("transaction_type").isin(SUSPICIOUS_TYPES), F.lit(False))
            | F.coalesce(F.col("amount") > LARGE_AMOUNT, F.lit(False))
            | F.coalesce(F.col("destination_country").isin(HIGH_RISK_COUNTRIES), F.lit(False))
            | F.coalesce(F.col("account_status_at_tx").isin(NON_ACTIVE_SNAPSHOT), F.lit(False))
            | F.coalesce(F.col("merchant_category").isin(HIGH_RISK_CATEGORIES), F.lit(False)))
    return ledger.tx.select("transaction_id", cond.alias("preflag"))


PREFLAG_TRANSACTIONS_SQL = with_ctes(CURRENT_LEDGER_SQL) + f"""
SELECT transaction_id,
       coalesce(transaction_type IN ({_sql_list(SUSPICIOUS_TYPES)}), false)
       OR coalesce(amount > 10000, false)
       OR coalesce(destination_country IN ({_sql_list(HIGH_RISK_COUNTRIES)}), false)
       OR coalesce(account_status_at_tx IN ({_sql_list(NON_ACTIVE_SNAPSHOT)}), false)
       OR coalesce(merchant_category IN ({_sql_list(HIGH_RISK_CATEGORIES)}), false) AS preflag
FROM ledger
"""

# Review notes, first matching condition wins.
NOTE_BURST = "Rapid transfer burst"
NOTE_NON_ACTIVE = "Transaction on non-active account - requires immediate review."
NOTE_SUSPICIOUS = "High-value transaction - AML review required."
NOTE_COUNTRY_PREFIX = "International transfer to high-risk jurisdiction: "


def annotate_transactions(ledger: Ledger) -> DataFrame:
    """One review note per transaction by the first matching condition, else NULL."""
    note = (F.when(F.col("transaction_type") == "Rapid Transfer Burst", NOTE_BURST)
            .when(F.col("account_status_at_tx").isin(NON_ACTIVE_SNAPSHOT), NOTE_NON_ACTIVE)
            .when(F.col("transaction_type") == "Suspicious", NOTE_SUSPICIOUS)
            .when(F.col("destination_country").isin(HIGH_RISK_COUNTRIES),
                  F.concat(F.lit(NOTE_COUNTRY_PREFIX), F.col("destination_country"), F.lit("."))))
    return ledger.tx.select("transaction_id", note.alias("note"))


ANNOTATE_TRANSACTIONS_SQL = with_ctes(CURRENT_LEDGER_SQL) + f"""
SELECT transaction_id,
       CASE WHEN transaction_type = 'Rapid Transfer Burst' THEN '{NOTE_BURST}'
            WHEN account_status_at_tx IN ({_sql_list(NON_ACTIVE_SNAPSHOT)}) THEN '{NOTE_NON_ACTIVE}'
            WHEN transaction_type = 'Suspicious' THEN '{NOTE_SUSPICIOUS}'
            WHEN destination_country IN ({_sql_list(HIGH_RISK_COUNTRIES)})
                 THEN '{NOTE_COUNTRY_PREFIX}' || destination_country || '.'
       END AS note
FROM ledger
"""


def mark_flagged_transactions(ledger: Ledger) -> DataFrame:
    """``is_suspicious`` and distinct alert count for every current transaction."""
    k = alert_counts(ledger.alerts)
    return (ledger.tx.select("transaction_id").join(k, "transaction_id", "left")
            .select("transaction_id", F.coalesce(F.col("alerts") > 0, F.lit(False)).alias("is_suspicious"),
                    F.coalesce("alerts", F.lit(0)).cast("long").alias("alert_count")))


MARK_FLAGGED_TRANSACTIONS_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ALERTS_SQL) + """
, k AS (SELECT transaction_id, count(DISTINCT flag_id) AS n FROM alerts GROUP BY 1)
SELECT t.transaction_id, coalesce(k.n, 0) > 0 AS is_suspicious, coalesce(k.n, 0) AS alert_count
FROM ledger t LEFT JOIN k ON k.transaction_id = t.transaction_id
"""
