"""Monthly measures under the dashboards' region and segment filters.

A dashboard that filters by state and customer segment needs growth and
year-to-date figures for each combination, also in months without any activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.sqltext import CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL, with_ctes
from ledgerlens.sources.tables import Ledger, one_per_key


def _account_slices(ledger: Ledger) -> DataFrame:
    """The state of each account's branch and the segment of its customer."""
    branches = one_per_key(ledger.branches, "branch_id").select("branch_id", "state")
    customers = one_per_key(ledger.customers, "customer_id").select("customer_id", "customer_segment")
    accounts = ledger.accounts.select("account_id", "branch_id", "customer_id")
    return (accounts.join(branches, "branch_id", "left").join(customers, "customer_id", "left")
            .select("account_id", "state", "customer_segment"))


def monthly_measures_by_slice(ledger: Ledger, critical_above: int = 80) -> DataFrame:
    """Alerts, their growth, and volume with its year-to-date total, per slice and month.

    A slice is a state with a customer segment; both are NULL where a transaction's
    account, branch or customer is unknown, so the slices add up to the bank's totals.
    Every slice has every month from the first to the last of the ledger and its
    alerts.  Growth is 0 where the month before has no alerts.

    Transactions are added up per account before they meet the accounts, so a busy
    account costs one row per month there.
    """
    tx = ledger.tx.select("transaction_id", "account_id", "transaction_date", "amount")
    alerts = ledger.alerts.select("transaction_id", "flagged_at", "risk_score")
    zero = F.lit(0).cast("long")
    volume = (tx.groupBy("account_id", F.trunc("transaction_date", "month").alias("month"))
              .agg(F.sum("amount").cast("decimal(28,2)").alias("volume"))
              .select("account_id", "month", zero.alias("alert_count"), zero.alias("critical_alerts"), "volume"))
    raised = (alerts.join(tx.select("transaction_id", "account_id"), "transaction_id", "left")
              .groupBy("account_id", F.trunc("flagged_at", "month").alias("month"))
              .agg(F.count("*").alias("alert_count"), F.count_if(F.col("risk_score") > critical_above).alias("critical_alerts"))
              .withColumn("volume", F.lit(0).cast("decimal(28,2)")))
    sums = ["alert_count", "critical_alerts", "volume"]
    by_month = (volume.unionByName(raised).join(_account_slices(ledger), "account_id", "left")
                .groupBy("state", "customer_segment", "month").agg(*[F.sum(c).alias(c) for c in sums]))

    # From here on there is one row for each slice and month.
    everywhere = Window.partitionBy()
    filled = (by_month.withColumns({"lo": F.min("month").over(everywhere), "hi": F.max("month").over(everywhere)})
              .groupBy("state", "customer_segment", "lo", "hi")
              .agg(F.map_from_entries(F.collect_list(F.struct("month", F.struct(*sums)))).alias("found"))
              .withColumn("month", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))))
              .withColumn("here", F.try_element_at("found", "month"))
              .select("state", "customer_segment", "month", *[
                  F.coalesce(f"here.{c}", zero).cast(kind).alias(c) for c, kind in zip(sums, ("long", "long", "decimal(28,2)"))]))
    slice_ = Window.partitionBy("state", "customer_segment")
    before = F.lag("alert_count").over(slice_.orderBy("month"))
    growth = F.when(before > 0, (F.col("alert_count") - before) / before).otherwise(0.0)
    year = Window.partitionBy("state", "customer_segment", F.year("month")).orderBy("month")
    return filled.select("state", "customer_segment", "month", "alert_count", "critical_alerts",
                         growth.alias("alert_mom_growth"), "volume",
                         F.sum("volume").over(year).cast("decimal(28,2)").alias("volume_ytd"))


MONTHLY_MEASURES_BY_SLICE_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL, """
flags AS (SELECT DISTINCT flag_id, transaction_id, flagged_at, risk_score FROM compliance_flags),
placed AS (SELECT t.*, b.state, c.customer_segment AS segment
  FROM ledger t LEFT JOIN accts a ON a.account_id = t.account_id LEFT JOIN branches b ON b.branch_id = a.branch_id
  LEFT JOIN customers c ON c.customer_id = a.customer_id)""", """
facts AS (
  SELECT state, segment, date_trunc('month', transaction_date) AS month, 0 AS alerts, 0 AS critical, amount FROM placed
  UNION ALL
  SELECT p.state, p.segment, date_trunc('month', f.flagged_at), 1, CASE WHEN risk_score > 80 THEN 1 ELSE 0 END, 0
  FROM flags f LEFT JOIN placed p ON p.transaction_id = f.transaction_id)""", """
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM facts)""", """
grid AS (
  SELECT s.state, s.segment, m.month, coalesce(sum(f.alerts), 0) AS alerts, coalesce(sum(f.critical), 0) AS critical,
         coalesce(sum(f.amount), 0) AS volume
  FROM (SELECT DISTINCT state, segment FROM facts) s CROSS JOIN months m
  LEFT JOIN facts f ON f.state IS NOT DISTINCT FROM s.state AND f.segment IS NOT DISTINCT FROM s.segment
                   AND f.month = m.month
  GROUP BY ALL)""") + """
SELECT state, segment AS customer_segment, CAST(month AS DATE) AS month, alerts AS alert_count, critical AS critical_alerts,
       coalesce((alerts - lag(alerts) OVER w)::DOUBLE / nullif(lag(alerts) OVER w, 0), 0) AS alert_mom_growth, volume,
       sum(volume) OVER (PARTITION BY state, segment, year(month) ORDER BY month) AS volume_ytd
FROM grid WINDOW w AS (PARTITION BY state, segment ORDER BY month)
"""
