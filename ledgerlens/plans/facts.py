"""Per-transaction and per-account facts shared by the reports.

Several reports join customers or branches to accounts, transactions and
alerts and then aggregate; joining first would repeat every transaction once
per alert ("fan-out") and shuffle the whole fact table through each join.
Here alerts are first counted per transaction and transactions are then
reduced per account, with the fan-out weight ``greatest(alerts, 1)`` applied
during the reduction.  The dimension joins then touch one row per account.
Both reductions combine map-side, so a very busy account costs no more than
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.tables import Ledger


def alert_counts(alerts: DataFrame) -> DataFrame:
    """(transaction_id, alerts): alert rows naming each transaction."""
    return (alerts.filter(F.col("transaction_id").isNotNull())
                  .groupBy("transaction_id").agg(F.count("*").alias("alerts")))


def transactions_with_alerts(ledger: Ledger) -> DataFrame:
    """Current ledger with ``alerts`` (0 when none) and fan-out ``weight``."""
    k = F.coalesce(F.col("alerts"), F.lit(0)).cast("long")
    return (ledger.tx.join(alert_counts(ledger.alerts), "transaction_id", "left")
                  .withColumn("alerts", k)
                  .withColumn("weight", F.greatest(k, F.lit(1)).cast("long")))


def account_facts(ledger: Ledger) -> DataFrame:
    """One row per account_id that has transactions.

    Plain figures count each transaction once; ``*_fan`` figures count a
    transaction once per alert on it (at least once).
    """
    t = transactions_with_alerts(ledger)
    w, amt = F.col("weight"), F.col("amount")
    completed = F.col("status") == "Completed"
    failed = F.col("status") == "Failed"
    return (t.filter(F.col("account_id").isNotNull())
             .groupBy("account_id")
             .agg(F.count("*").alias("tx_rows"),
                  F.sum(amt).alias("amount_sum"),
                  F.sum(F.when(completed, amt)).alias("completed_sum"),
                  F.sum(F.when(failed, amt)).alias("failed_sum"),
                  F.sum(w).alias("tx_rows_fan"),
                  F.sum(amt * w).alias("amount_fan"),
                  F.sum("alerts").alias("alerts"),
                  F.sum(F.when(failed, w).otherwise(0)).alias("failed_fan"),
                  F.sum(F.when(failed, 1).otherwise(0)).alias("failed_rows"),
                  F.max("transaction_timestamp").alias("last_ts")))


def fan(fanout: bool) -> dict[str, str]:
    """Names of the per-account figures to use: with ``fanout`` a transaction
    counts once per alert on it (at least once), without it exactly once."""
    if fanout:
        return {"rows": "tx_rows_fan", "amount": "amount_fan", "failed": "failed_fan"}
    return {"rows": "tx_rows", "amount": "amount_sum", "failed": "failed_rows"}
