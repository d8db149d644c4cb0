"""Monthly account statements, rolled forward from the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import count_if, month_start, sum_if
from ledgerlens.functions.sqltext import CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL, with_ctes
from ledgerlens.schema import ACCOUNTS, TRANSACTIONS
from ledgerlens.session import stored_once
from ledgerlens.sources.snapshots import commit, new_version, version_path
from ledgerlens.sources.tables import Ledger


def statements(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account's balance in every month of the ledger.

    Completed deposits are credits and all other completed rows debits, posted in the month of
    ``transaction_date``.  A missing opening balance counts as 0.  Rows are first summed up
    per account and month, so that a busy account is one row a month before any join.
    """
    done, deposit = F.col("status") == "Completed", F.col("transaction_type").eqNullSafe("Deposit")
    monthly = stored_once(tx.groupBy("account_id", month_start("transaction_date").alias("month")).agg(
        sum_if("amount", done & deposit).alias("credits"), sum_if("amount", done & ~deposit).alias("debits"),
        count_if(done).alias("postings")), "monthly_postings")
    first, last = (monthly.agg(f("month")).scalar() for f in (F.min, F.max))
    months = accounts.select("account_id", F.coalesce("opening_balance", F.lit(0)).alias("start"),
                             F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    credits, debits = (F.coalesce(c, F.lit(0)).cast("decimal(28,2)") for c in ("credits", "debits"))
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.col("start") + F.sum(F.col("credits") - F.col("debits")).over(so_far)
    return (months.join(monthly, ["account_id", "month"], "left")
            .select("account_id", "month", "start", credits.alias("credits"), debits.alias("debits"),
                    F.coalesce("postings", F.lit(0)).alias("postings"))
            .withColumn("closing_balance", closing.cast("decimal(28,2)"))
            .select("account_id", "month",
                    (F.col("closing_balance") - F.col("credits") + F.col("debits")).cast("decimal(28,2)").alias("opening_balance"),
                    "credits", "debits", "postings", "closing_balance"))


def account_statements(ledger: Ledger, target_root: str) -> DataFrame:
    """Publish the statements and what follows from them, and return the statements read back.

    Three tables are published together: ``account_statements``; ``accounts`` with
    ``current_balance`` as the last statement closed (as it was, if the ledger is empty);
    and ``unposted_transactions``, the completed rows whose account is missing or unknown.
    """
    spark = ledger.accounts.sparkSession
    tx = stored_once(ledger.tx.select(*TRANSACTIONS.fieldNames()), "settled_ledger") if ledger.current is None else ledger.tx
    version = new_version()
    path = version_path(target_root, version, "account_statements")
    rows = statements(tx, ledger.accounts)
    rows.write.parquet(path)
    published = spark.read.schema(rows.schema).parquet(path)

    last = published.groupBy("account_id").agg(F.max_by("closing_balance", "month").alias("last_balance"))
    balance = F.coalesce("last_balance", "current_balance").cast(ACCOUNTS["current_balance"].dataType)
    (ledger.accounts.join(last, "account_id", "left")
     .select(*[balance.alias(c) if c == "current_balance" else c for c in ACCOUNTS.fieldNames()])
     .write.parquet(version_path(target_root, version, "accounts")))
    (tx.where("status = 'Completed'").join(ledger.accounts, "account_id", "left_anti").select(*TRANSACTIONS.fieldNames())
     .write.parquet(version_path(target_root, version, "unposted_transactions")))
    commit(spark, target_root, version, ["account_statements", "accounts", "unposted_transactions"])
    return published


# Every balance is summed up from the opening balance anew.
ACCOUNT_STATEMENTS_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL, """months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(transaction_date)), max(transaction_date), INTERVAL 1 MONTH))
              AS DATE) AS month FROM ledger)""", """posted AS (
  SELECT account_id, transaction_date, amount, CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END AS change
  FROM ledger WHERE status = 'Completed')""") + """
SELECT a.account_id, m.month,
       coalesce(any_value(a.opening_balance), 0) + coalesce(sum(change) FILTER (WHERE transaction_date < m.month), 0)
         AS opening_balance,
       coalesce(sum(amount) FILTER (WHERE transaction_date >= m.month AND change = amount AND amount <> 0), 0) AS credits,
       coalesce(sum(amount) FILTER (WHERE transaction_date >= m.month AND change <> amount), 0) AS debits,
       count(change) FILTER (WHERE transaction_date >= m.month) AS postings,
       coalesce(any_value(a.opening_balance), 0) + coalesce(sum(change), 0) AS closing_balance
FROM accts a CROSS JOIN months m
LEFT JOIN posted p ON p.account_id = a.account_id AND p.transaction_date < m.month + INTERVAL 1 MONTH
GROUP BY a.account_id, m.month
"""
