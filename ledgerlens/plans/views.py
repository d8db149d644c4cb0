"""Reporting views: the named datasets analysts query.

Each function returns a lazy DataFrame over a ``Ledger``.  Reports that
join transactions to alerts before aggregating keep that "fan-out" on
purpose (a transaction with k alerts counts k times) because the published
figures are defined that way; ``facts.account_facts`` carries the weights.
Each view has a DuckDB statement of the same result next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.exprs import count_if, money_sum, pct, ratio, sum_if
from ledgerlens.functions.sqltext import (CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL,
                                          DISTINCT_ALERTS_SQL, avg_money_sql, pct_sql, round_ratio,
                                          with_ctes)
from ledgerlens.plans.facts import account_facts, alert_counts, fan
from ledgerlens.sources.tables import Ledger

L_CTE = with_ctes(CURRENT_LEDGER_SQL)
LA_CTE = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL, DISTINCT_ALERTS_SQL)
A_CTE = with_ctes(DISTINCT_ALERTS_SQL)


def _dec(c):
    return F.col(c).cast("decimal(28,2)") if isinstance(c, str) else c.cast("decimal(28,2)")


def full_name(first="first_name", last="last_name"):
    """first + ' ' + last as stored; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


# --------------------------------------------------------------------------- customer_profile
def customer_profile(ledger: Ledger) -> DataFrame:
    """Every customer with identity, segment, KYC state, account count and balance."""
    per_customer = (ledger.accounts.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count("*").alias("total_accounts"),
                         F.sum("current_balance").alias("total_balance")))
    return (ledger.customers.join(per_customer, "customer_id", "left")
            .select("customer_id", full_name().alias("full_name"), "customer_segment",
                    "kyc_status", F.col("is_active").alias("customer_active"),
                    F.coalesce("total_accounts", F.lit(0)).cast("long").alias("total_accounts"),
                    _dec("total_balance").alias("total_balance")))


CUSTOMER_PROFILE_SQL = with_ctes(DISTINCT_ACCOUNTS_SQL) + """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.customer_segment,
       c.kyc_status, c.is_active AS customer_active, count(a.account_id) AS total_accounts,
       CAST(sum(a.current_balance) AS DECIMAL(28,2)) AS total_balance
FROM customers c LEFT JOIN accts a ON a.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.customer_segment, c.kyc_status, c.is_active
"""


# --------------------------------------------------------------------------- risk_alerts
def risk_alerts(ledger: Ledger) -> DataFrame:
    """Alerts with their transaction, the alert's account and the owner's segment."""
    a = ledger.alerts.select("flag_id", "transaction_id", "account_id", "rule_id", "risk_level",
                             "risk_score", F.col("status").alias("flag_status"))
    t = ledger.tx.select("transaction_id", "transaction_timestamp", "amount", "direction",
                         "destination_country")
    acc = ledger.accounts.select("account_id", "customer_id")
    cust = ledger.customers.select("customer_id", "customer_segment")
    return (a.join(t, "transaction_id").join(acc, "account_id").join(cust, "customer_id")
            .select("flag_id", "rule_id", "risk_level", "risk_score", "flag_status",
                    "transaction_timestamp", "amount", "direction", "destination_country",
                    "account_id", "customer_segment"))


RISK_ALERTS_SQL = LA_CTE + """
SELECT f.flag_id, f.rule_id, f.risk_level, f.risk_score, f.status AS flag_status,
       t.transaction_timestamp, t.amount, t.direction, t.destination_country, f.account_id,
       c.customer_segment
FROM alerts f JOIN ledger t ON t.transaction_id = f.transaction_id
JOIN accts a ON a.account_id = f.account_id JOIN customers c ON c.customer_id = a.customer_id
"""


# --------------------------------------------------------------------------- daily_stats
def daily_stats(ledger: Ledger) -> DataFrame:
    """Per transaction_date: count, completed volume, failures, failure rate."""
    return (ledger.tx.groupBy("transaction_date")
            .agg(F.count("*").alias("total_transactions"),
                 sum_if("amount", F.col("status") == "Completed").alias("successful_volume"),
                 count_if(F.col("status") == "Failed").alias("failed_count"))
            .withColumn("failure_rate_pct", pct("failed_count", "total_transactions")))


DAILY_STATS_SQL = L_CTE + f"""
SELECT transaction_date, count(*) AS total_transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'Completed'), 0) AS DECIMAL(28,2)) AS successful_volume,
       count(*) FILTER (WHERE status = 'Failed') AS failed_count,
       {pct_sql("count(*) FILTER (WHERE status = 'Failed')", "count(*)")} AS failure_rate_pct
FROM ledger GROUP BY transaction_date
"""


# --------------------------------------------------------------------------- segment reports
def _segment_fanout(ledger: Ledger) -> DataFrame:
    """customers ⟕ accounts ⟕ account facts, one row per (customer, account)."""
    facts = account_facts(ledger)
    acc = ledger.accounts.select("account_id", "customer_id")
    return (ledger.customers.select("customer_id", "customer_segment")
            .join(acc, "customer_id", "left")
            .join(facts, "account_id", "left"))


def segment_profitability(ledger: Ledger, fanout: bool = True) -> DataFrame:
    """Per customer segment with alert fan-out: customers, transactions, volume,
    mean value, alerts and alert rate (3 places; NULL without transactions)."""
    f = fan(fanout)
    g = (_segment_fanout(ledger).groupBy("customer_segment")
         .agg(F.countDistinct("customer_id").alias("customer_count"),
              F.coalesce(F.sum(f["rows"]), F.lit(0)).cast("long").alias("tx_count"),
              _dec(F.sum(f["amount"])).alias("total_volume"),
              F.coalesce(F.sum("alerts"), F.lit(0)).cast("long").alias("risk_flags_count")))
    return g.select("customer_segment", "customer_count", "tx_count", "total_volume",
                    ratio("total_volume", "tx_count", 2).alias("avg_tx_value"),
                    "risk_flags_count", pct("risk_flags_count", "tx_count", 3).alias("flag_rate_pct"))


_SEGMENT_JOIN_SQL = """
FROM customers c LEFT JOIN accts a ON a.customer_id = c.customer_id
LEFT JOIN ledger t ON t.account_id = a.account_id
LEFT JOIN alerts f ON f.transaction_id = t.transaction_id
GROUP BY c.customer_segment"""

SEGMENT_PROFITABILITY_SQL = LA_CTE + f"""
SELECT c.customer_segment, count(DISTINCT c.customer_id) AS customer_count,
       count(t.transaction_id) AS tx_count, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_volume,
       {avg_money_sql("sum(t.amount)", "count(t.transaction_id)")} AS avg_tx_value,
       count(f.flag_id) AS risk_flags_count,
       {pct_sql("count(f.flag_id)", "count(t.transaction_id)", 3)} AS flag_rate_pct
""" + _SEGMENT_JOIN_SQL


def segment_figures(ledger: Ledger, fanout: bool = True) -> DataFrame:
    """Per customer segment (alert fan-out): customers, transactions, volume,
    alerts and alert rate; shared by the segment report and the insights."""
    f = fan(fanout)
    return (_segment_fanout(ledger).groupBy("customer_segment")
            .agg(F.countDistinct("customer_id").alias("total_customers"),
                 F.coalesce(F.sum(f["rows"]), F.lit(0)).cast("long").alias("transaction_count"),
                 _dec(F.coalesce(F.sum(f["amount"]), F.lit(0))).alias("total_volume"),
                 F.coalesce(F.sum("alerts"), F.lit(0)).cast("long").alias("risk_flags_count"))
            .withColumn("flag_rate_pct",
                        pct("risk_flags_count", "transaction_count", 2, zero=0.0)))


def segment_analysis(ledger: Ledger, fanout: bool = True) -> DataFrame:
    """Per customer segment with alert fan-out: customers, transactions, volume,
    alerts and alert rate (2 places; 0 without transactions).  ``fanout=False``
    counts each transaction once (true totals)."""
    return segment_figures(ledger, fanout).select(
        "customer_segment", "total_customers", "transaction_count", "total_volume",
        "risk_flags_count", "flag_rate_pct")


SEGMENT_ANALYSIS_SQL = LA_CTE + f"""
SELECT c.customer_segment, count(DISTINCT c.customer_id) AS total_customers,
       count(t.transaction_id) AS transaction_count,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28,2)) AS total_volume,
       count(f.flag_id) AS risk_flags_count,
       {pct_sql("count(f.flag_id)", "count(t.transaction_id)", 2, zero="0.0")} AS flag_rate_pct
""" + _SEGMENT_JOIN_SQL


# --------------------------------------------------------------------------- branch reports
def _branch_accounts(ledger: Ledger) -> DataFrame:
    acc = ledger.accounts.select("account_id", "branch_id", "customer_id")
    return ledger.branches.join(acc, "branch_id")


def branch_ranking(ledger: Ledger, fanout: bool = True) -> DataFrame:
    """Per branch with transactions (alert fan-out): count, amount, active accounts, alerts."""
    f = fan(fanout)
    j = _branch_accounts(ledger).join(account_facts(ledger), "account_id")
    return (j.groupBy("branch_id", "branch_name", "city")
            .agg(F.sum(f["rows"]).cast("long").alias("tx_volume"),
                 _dec(F.sum(f["amount"])).alias("total_amount"),
                 F.countDistinct("account_id").alias("active_accounts"),
                 F.sum("alerts").cast("long").alias("alert_count"))
            .select("branch_name", "city", "tx_volume", "total_amount", "active_accounts",
                    "alert_count"))


BRANCH_RANKING_SQL = LA_CTE + """
SELECT b.branch_name, b.city, count(*) AS tx_volume, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount,
       count(DISTINCT a.account_id) AS active_accounts, count(f.flag_id) AS alert_count
FROM branches b JOIN accts a ON a.branch_id = b.branch_id
JOIN ledger t ON t.account_id = a.account_id
LEFT JOIN alerts f ON f.transaction_id = t.transaction_id
GROUP BY b.branch_id, b.branch_name, b.city
"""


def branch_compliance_kpis(ledger: Ledger, fanout: bool = True) -> DataFrame:
    """Per branch with an account (alert fan-out): transactions, alerts, alert rate,
    failures and volume; zeros without transactions."""
    f = fan(fanout)
    j = _branch_accounts(ledger).join(account_facts(ledger), "account_id", "left")
    g = (j.groupBy("branch_id", "branch_name", "city", "state")
         .agg(F.coalesce(F.sum(f["rows"]), F.lit(0)).cast("long").alias("tx_volume"),
              F.coalesce(F.sum("alerts"), F.lit(0)).cast("long").alias("alert_volume"),
              F.coalesce(F.sum(f["failed"]), F.lit(0)).cast("long").alias("failed_tx"),
              _dec(F.coalesce(F.sum(f["amount"]), F.lit(0))).alias("total_volume_usd")))
    return g.select("branch_name", "city", "state", "tx_volume", "alert_volume",
                    pct("alert_volume", "tx_volume", 3, zero=0.0).alias("flag_rate_pct"),
                    "failed_tx", "total_volume_usd")


BRANCH_COMPLIANCE_KPIS_SQL = LA_CTE + f"""
SELECT b.branch_name, b.city, b.state, count(t.transaction_id) AS tx_volume,
       count(f.flag_id) AS alert_volume,
       {pct_sql("count(f.flag_id)", "count(t.transaction_id)", 3, zero="0.0")} AS flag_rate_pct,
       count(*) FILTER (WHERE t.status = 'Failed') AS failed_tx,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28,2)) AS total_volume_usd
FROM branches b JOIN accts a ON a.branch_id = b.branch_id
LEFT JOIN ledger t ON t.account_id = a.account_id
LEFT JOIN alerts f ON f.transaction_id = t.transaction_id
GROUP BY b.branch_id, b.branch_name, b.city, b.state
"""


def branch_performance(ledger: Ledger) -> DataFrame:
    """Per branch with transactions: count, volume, mean size, customers served,
    completed and failed volume (each transaction once)."""
    j = _branch_accounts(ledger).join(account_facts(ledger), "account_id")
    g = (j.groupBy("branch_id", "branch_name", "city", "state")
         .agg(F.sum("tx_rows").cast("long").alias("Total_Transactions"),
              _dec(F.sum("amount_sum")).alias("Total_Volume_USD"),
              F.countDistinct("customer_id").alias("Unique_Customers_Served"),
              _dec(F.coalesce(F.sum("completed_sum"), F.lit(0))).alias("Successful_Volume"),
              _dec(F.coalesce(F.sum("failed_sum"), F.lit(0))).alias("Failed_Volume")))
    return g.select(F.col("branch_name").alias("Branch_Name"), F.col("city").alias("City"),
                    F.col("state").alias("State"), "Total_Transactions", "Total_Volume_USD",
                    ratio("Total_Volume_USD", "Total_Transactions", 2).alias("Average_Transaction_Size"),
                    "Unique_Customers_Served", "Successful_Volume", "Failed_Volume")


BRANCH_PERFORMANCE_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL) + f"""
SELECT b.branch_name AS Branch_Name, b.city AS City, b.state AS State,
       count(*) AS Total_Transactions, CAST(sum(t.amount) AS DECIMAL(28,2)) AS Total_Volume_USD,
       {avg_money_sql("sum(t.amount)", "count(*)")} AS Average_Transaction_Size,
       count(DISTINCT a.customer_id) AS Unique_Customers_Served,
       CAST(coalesce(sum(t.amount) FILTER (WHERE t.status = 'Completed'), 0) AS DECIMAL(28,2)) AS Successful_Volume,
       CAST(coalesce(sum(t.amount) FILTER (WHERE t.status = 'Failed'), 0) AS DECIMAL(28,2)) AS Failed_Volume
FROM branches b JOIN accts a ON a.branch_id = b.branch_id JOIN ledger t ON t.account_id = a.account_id
GROUP BY b.branch_id, b.branch_name, b.city, b.state
"""


# --------------------------------------------------------------------------- peak_hours
def peak_hours(ledger: Ledger) -> DataFrame:
    """Per hour of day and transaction type: row count and mean amount."""
    return (ledger.tx.groupBy(F.hour("transaction_timestamp").alias("tx_hour"), "transaction_type")
            .agg(F.count("*").alias("volume"), F.sum("amount").alias("_s"))
            .select("tx_hour", "transaction_type", "volume",
                    ratio("_s", "volume", 2).alias("avg_amount")))


PEAK_HOURS_SQL = L_CTE + f"""
SELECT CAST(hour(transaction_timestamp) AS INTEGER) AS tx_hour, transaction_type, count(*) AS volume,
       {avg_money_sql("sum(amount)", "count(*)")} AS avg_amount
FROM ledger GROUP BY ALL
"""


# --------------------------------------------------------------------------- alert_summary
def alert_summary(ledger: Ledger) -> DataFrame:
    """Per rule, risk level and case status: alerts, mean score, exposure."""
    return (ledger.alerts.groupBy("rule_id", "risk_level", "status")
            .agg(F.count("*").alias("alert_count"),
                 F.sum("risk_score").alias("_s"), F.count("risk_score").alias("_n"),
                 money_sum("amount").alias("exposure_amount"))
            .select("rule_id", "risk_level", "status", "alert_count",
                    ratio("_s", "_n", 2).alias("avg_risk_score"), "exposure_amount"))


ALERT_SUMMARY_SQL = A_CTE + f"""
SELECT rule_id, risk_level, status, count(*) AS alert_count,
       {round_ratio("sum(risk_score)", "count(risk_score)", 2)} AS avg_risk_score,
       CAST(sum(amount) AS DECIMAL(28,2)) AS exposure_amount
FROM alerts GROUP BY ALL
"""


# --------------------------------------------------------------------------- channel_usage
def channel_usage(ledger: Ledger) -> DataFrame:
    """Per transaction segment and channel: count and share within the segment."""
    g = ledger.tx.groupBy("customer_segment", "channel").agg(F.count("*").alias("usage_count"))
    seg_total = F.sum("usage_count").over(Window.partitionBy("customer_segment"))
    return g.withColumn("channel_share_pct", pct(F.col("usage_count"), seg_total))


CHANNEL_USAGE_SQL = L_CTE + f"""
SELECT customer_segment, channel, count(*) AS usage_count,
       {pct_sql("count(*)", "sum(count(*)) OVER (PARTITION BY customer_segment)")} AS channel_share_pct
FROM ledger GROUP BY customer_segment, channel
"""


# --------------------------------------------------------------------------- merchant categories
def category_spend(ledger: Ledger) -> DataFrame:
    """Per non-NULL merchant category: count, spend and mean ticket."""
    return (ledger.tx.filter(F.col("merchant_category").isNotNull())
            .groupBy("merchant_category")
            .agg(F.count("*").alias("tx_count"), money_sum("amount").alias("total_spent"))
            .withColumn("avg_ticket_size", ratio("total_spent", "tx_count", 2)))


def top_merchant_categories(ledger: Ledger, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest spend (ties by category)."""
    return (category_spend(ledger)
            .orderBy(F.col("total_spent").desc(), F.col("merchant_category").asc())
            .limit(k))


CATEGORY_SPEND_SQL = L_CTE + f"""
SELECT merchant_category, count(*) AS tx_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_spent,
       {avg_money_sql("sum(amount)", "count(*)")} AS avg_ticket_size
FROM ledger WHERE merchant_category IS NOT NULL GROUP BY merchant_category
"""

TOP_MERCHANT_CATEGORIES_SQL = CATEGORY_SPEND_SQL + """ORDER BY total_spent DESC, merchant_category
LIMIT 10
"""


# --------------------------------------------------------------------------- alert trends
def daily_alert_trends(ledger: Ledger) -> DataFrame:
    """Alerts per day of alerting, rule and risk level."""
    return (ledger.alerts.groupBy(F.to_date("flagged_at").alias("alert_date"), "rule_id",
                                  "risk_level")
            .agg(F.count("*").alias("alert_count")))


DAILY_ALERT_TRENDS_SQL = A_CTE + """
SELECT CAST(flagged_at AS DATE) AS alert_date, rule_id, risk_level, count(*) AS alert_count
FROM alerts GROUP BY ALL
"""


def monthly_alert_trends(ledger: Ledger) -> DataFrame:
    """Alerts and flagged volume per calendar month, rule and risk level."""
    month = F.trunc(F.to_date("flagged_at"), "month").cast("timestamp_ntz")
    return (ledger.alerts.groupBy(month.alias("Month"), F.col("rule_id").alias("Detection_Rule"),
                                  F.col("risk_level").alias("Risk_Level"))
            .agg(F.count("*").alias("Monthly_Alert_Count"),
                 money_sum("amount").alias("Monthly_Flagged_Volume")))


MONTHLY_ALERT_TRENDS_SQL = A_CTE + """
SELECT CAST(date_trunc('month', flagged_at) AS TIMESTAMP) AS Month, rule_id AS Detection_Rule,
       risk_level AS Risk_Level, count(*) AS Monthly_Alert_Count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS Monthly_Flagged_Volume
FROM alerts GROUP BY ALL
"""


# --------------------------------------------------------------------------- global_kpis
def global_kpis(ledger: Ledger) -> DataFrame:
    """One headline row; no row for an empty ledger.

    One pass over the ledger aggregates per hour of ``transaction_time`` (at
    most 24 groups); the headline row and the peak hour come from those.
    """
    flagged_ids = alert_counts(ledger.alerts).select("transaction_id", F.lit(True).alias("_flag"))
    t = ledger.tx.join(flagged_ids, "transaction_id", "left")
    hourly = (t.groupBy(F.substring("transaction_time", 1, 2).cast("int").alias("_h"))
              .agg(F.count("*").alias("_n"), F.sum("amount").alias("_v"),
                   count_if(F.col("status") == "Completed").alias("_ok"),
                   count_if(F.col("status") == "Failed").alias("_bad"),
                   count_if(F.col("_flag")).alias("_fl")))
    g = hourly.agg(F.sum("_n").cast("long").alias("total_tx"),
                   money_sum("_v").alias("total_volume"),
                   F.sum("_ok").alias("_ok"), F.sum("_bad").alias("_bad"),
                   F.sum("_fl").alias("_fl"),
                   F.max_by("_h", F.struct(F.col("_n"), -F.col("_h"))).alias("peak_hour"))
    return (g.filter(F.col("total_tx") > 0)
            .select("total_tx", "total_volume",
                    pct("_ok", "total_tx").alias("success_rate_pct"),
                    pct("_bad", "total_tx").alias("failure_rate_pct"),
                    pct("_fl", "total_tx", 4).alias("suspicious_rate_pct"),
                    ratio("total_volume", "total_tx", 2).alias("avg_tx_amount"),
                    F.col("peak_hour").cast("int").alias("peak_hour")))


GLOBAL_KPIS_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ALERTS_SQL) + f"""
, hours AS (SELECT CAST(substr(transaction_time, 1, 2) AS INTEGER) AS h, count(*) AS n
            FROM ledger GROUP BY 1),
peak AS (SELECT h FROM hours ORDER BY n DESC, h LIMIT 1),
flagged AS (SELECT count(DISTINCT t.transaction_id) AS fl FROM ledger t
            WHERE t.transaction_id IN (SELECT transaction_id FROM alerts))
SELECT count(*) AS total_tx, CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume,
       {pct_sql("count(*) FILTER (WHERE status = 'Completed')", "count(*)")} AS success_rate_pct,
       {pct_sql("count(*) FILTER (WHERE status = 'Failed')", "count(*)")} AS failure_rate_pct,
       {pct_sql("max(flagged.fl)", "count(*)", 4)} AS suspicious_rate_pct,
       {avg_money_sql("sum(amount)", "count(*)")} AS avg_tx_amount,
       max(peak.h) AS peak_hour
FROM ledger, flagged, peak
HAVING count(*) > 0
"""


# --------------------------------------------------------------------------- customer_risk_kpis
def customer_risk_kpis(ledger: Ledger) -> DataFrame:
    """Per customer segment: customers, alerts on their accounts (by the alert's
    account), alerts per customer and High/Critical alerts."""
    per_acct = (ledger.alerts.filter(F.col("account_id").isNotNull()).groupBy("account_id")
                .agg(F.count("*").alias("_alerts"),
                     count_if(F.col("risk_level").isin("High", "Critical")).alias("_high")))
    acc = ledger.accounts.select("account_id", "customer_id")
    j = (ledger.customers.select("customer_id", "customer_segment")
         .join(acc, "customer_id", "left").join(per_acct, "account_id", "left"))
    g = (j.groupBy("customer_segment")
         .agg(F.countDistinct("customer_id").alias("total_customers"),
              F.coalesce(F.sum("_alerts"), F.lit(0)).cast("long").alias("total_alerts"),
              F.coalesce(F.sum("_high"), F.lit(0)).cast("long").alias("high_risk_alerts")))
    return g.select("customer_segment", "total_customers", "total_alerts",
                    ratio("total_alerts", "total_customers", 2).alias("alerts_per_customer"),
                    "high_risk_alerts")


CUSTOMER_RISK_KPIS_SQL = with_ctes(DISTINCT_ACCOUNTS_SQL, DISTINCT_ALERTS_SQL) + f"""
SELECT c.customer_segment, count(DISTINCT c.customer_id) AS total_customers,
       count(f.flag_id) AS total_alerts,
       {round_ratio("count(f.flag_id)", "count(DISTINCT c.customer_id)", 2)} AS alerts_per_customer,
       count(*) FILTER (WHERE f.risk_level IN ('High', 'Critical')) AS high_risk_alerts
FROM customers c LEFT JOIN accts a ON a.customer_id = c.customer_id
LEFT JOIN alerts f ON f.account_id = a.account_id
GROUP BY c.customer_segment
"""


# --------------------------------------------------------------------------- suspicious_activity
def suspicious_activity(ledger: Ledger) -> DataFrame:
    """Per rule, level, case status and analyst: alerts, mean score (1 place),
    flagged amount and distinct accounts."""
    g = (ledger.alerts.groupBy(F.col("rule_id").alias("Detection_Rule"),
                               F.col("risk_level").alias("Risk_Level"),
                               F.col("status").alias("Alert_Status"),
                               F.col("analyst_assigned").alias("Assigned_Analyst"))
         .agg(F.count("*").alias("Total_Alerts"), F.sum("risk_score").alias("_s"),
              F.count("risk_score").alias("_n"), money_sum("amount").alias("Total_Flagged_Amount"),
              F.countDistinct("account_id").alias("Unique_Accounts_Flagged")))
    return g.select("Detection_Rule", "Risk_Level", "Alert_Status", "Total_Alerts",
                    ratio("_s", "_n", 1).alias("Average_Risk_Score"), "Total_Flagged_Amount",
                    "Unique_Accounts_Flagged", "Assigned_Analyst")


SUSPICIOUS_ACTIVITY_SQL = A_CTE + f"""
SELECT rule_id AS Detection_Rule, risk_level AS Risk_Level, status AS Alert_Status,
       count(*) AS Total_Alerts,
       {round_ratio("sum(risk_score)", "count(risk_score)", 1)} AS Average_Risk_Score,
       CAST(sum(amount) AS DECIMAL(28,2)) AS Total_Flagged_Amount,
       count(DISTINCT account_id) AS Unique_Accounts_Flagged, analyst_assigned AS Assigned_Analyst
FROM alerts GROUP BY rule_id, risk_level, status, analyst_assigned
"""


# --------------------------------------------------------------------------- customer_transaction_summary
def customer_transaction_summary(ledger: Ledger, fanout: bool = True) -> DataFrame:
    """Per customer with alert fan-out: transactions, lifetime volume, mean spend,
    last transaction time and alerts raised."""
    f = fan(fanout)
    g = (_segment_fanout(ledger)
         .groupBy("customer_id")
         .agg(F.coalesce(F.sum(f["rows"]), F.lit(0)).cast("long").alias("Transaction_Count"),
              _dec(F.sum(f["amount"])).alias("Life_Time_Volume"),
              F.max("last_ts").alias("Last_Transaction_Date"),
              F.coalesce(F.sum("alerts"), F.lit(0)).cast("long").alias("Compliance_Flags_Raised")))
    c = ledger.customers.select("customer_id", full_name().alias("Customer_Name"),
                                F.col("customer_segment").alias("Segment"),
                                F.col("kyc_status").alias("KYC_Status"))
    return (c.join(g, "customer_id")
            .select(F.col("customer_id").alias("Customer_ID"), "Customer_Name", "Segment",
                    "KYC_Status", "Transaction_Count", "Life_Time_Volume",
                    ratio("Life_Time_Volume", "Transaction_Count", 2).alias("Average_Spend"),
                    "Last_Transaction_Date", "Compliance_Flags_Raised"))


CUSTOMER_TRANSACTION_SUMMARY_SQL = LA_CTE + f"""
SELECT c.customer_id AS Customer_ID, c.first_name || ' ' || c.last_name AS Customer_Name,
       c.customer_segment AS Segment, c.kyc_status AS KYC_Status,
       count(t.transaction_id) AS Transaction_Count,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS Life_Time_Volume,
       {avg_money_sql("sum(t.amount)", "count(t.transaction_id)")} AS Average_Spend,
       max(t.transaction_timestamp) AS Last_Transaction_Date,
       count(f.flag_id) AS Compliance_Flags_Raised
FROM customers c LEFT JOIN accts a ON a.customer_id = c.customer_id
LEFT JOIN ledger t ON t.account_id = a.account_id
LEFT JOIN alerts f ON f.transaction_id = t.transaction_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.customer_segment, c.kyc_status
"""


# --------------------------------------------------------------------------- failure_analysis
def failure_analysis(ledger: Ledger) -> DataFrame:
    """Failed transactions per reason, type and payment method."""
    return (ledger.tx.filter(F.col("status") == "Failed")
            .groupBy(F.col("failure_reason").alias("Failure_Reason"),
                     F.col("transaction_type").alias("Transaction_Type"),
                     F.col("payment_method").alias("Payment_Method"))
            .agg(F.count("*").alias("Failure_Count"), money_sum("amount").alias("Lost_Volume_USD"))
            .withColumn("Average_Failed_Amount", ratio("Lost_Volume_USD", "Failure_Count", 2)))


FAILURE_ANALYSIS_SQL = L_CTE + f"""
SELECT failure_reason AS Failure_Reason, transaction_type AS Transaction_Type,
       payment_method AS Payment_Method, count(*) AS Failure_Count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS Lost_Volume_USD,
       {avg_money_sql("sum(amount)", "count(*)")} AS Average_Failed_Amount
FROM ledger WHERE status = 'Failed' GROUP BY ALL
"""


# --------------------------------------------------------------------------- daily_operations
def daily_operations(ledger: Ledger) -> DataFrame:
    """Per transaction_date: count, volume, successes, failures, error rate and
    distinct active accounts."""
    return (ledger.tx.groupBy(F.col("transaction_date").alias("Operation_Date"))
            .agg(F.count("*").alias("Daily_Tx_Count"), money_sum("amount").alias("Daily_Volume_USD"),
                 count_if(F.col("status") == "Completed").alias("Successful_Tx"),
                 count_if(F.col("status") == "Failed").alias("Failed_Tx"),
                 F.countDistinct("account_id").alias("Active_Accounts_Today"))
            .select("Operation_Date", "Daily_Tx_Count", "Daily_Volume_USD", "Successful_Tx",
                    "Failed_Tx", pct("Failed_Tx", "Daily_Tx_Count").alias("Error_Rate_Pct"),
                    "Active_Accounts_Today"))


DAILY_OPERATIONS_SQL = L_CTE + f"""
SELECT transaction_date AS Operation_Date, count(*) AS Daily_Tx_Count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS Daily_Volume_USD,
       count(*) FILTER (WHERE status = 'Completed') AS Successful_Tx,
       count(*) FILTER (WHERE status = 'Failed') AS Failed_Tx,
       {pct_sql("count(*) FILTER (WHERE status = 'Failed')", "count(*)")} AS Error_Rate_Pct,
       count(DISTINCT account_id) AS Active_Accounts_Today
FROM ledger GROUP BY transaction_date
"""


# Published view names and the function behind each.  One name has two
# definitions in the published SQL; the later one (segment_analysis) owns it.
VIEW_NAMES = {
    "view_customer_profile": customer_profile,
    "view_risk_alerts": risk_alerts,
    "dashboard_daily_stats": daily_stats,
    "dashboard_segment_analysis": segment_analysis,
    "dashboard_branch_ranking": branch_ranking,
    "dashboard_peak_hours": peak_hours,
    "dashboard_compliance_alerts": alert_summary,
    "dashboard_channel_usage": channel_usage,
    "dashboard_merchant_insights": top_merchant_categories,
    "dashboard_compliance_trends": daily_alert_trends,
    "dashboard_global_kpis": global_kpis,
    "dashboard_customer_risk_kpis": customer_risk_kpis,
    "dashboard_branch_compliance_kpis": branch_compliance_kpis,
    "branch_performance_summary": branch_performance,
    "suspicious_activity_summary": suspicious_activity,
    "customer_transaction_summary": customer_transaction_summary,
    "transaction_failure_analysis": failure_analysis,
    "compliance_alert_trends": monthly_alert_trends,
    "daily_operations_summary": daily_operations,
}


def register_views(ledger: Ledger) -> list[str]:
    """Publish every reporting view as a temporary view of the session."""
    for name, fn in VIEW_NAMES.items():
        fn(ledger).createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def deploy_reporting_views(ledger: Ledger) -> DataFrame:
    """Publish the view names and report (view_name, row_count, status) for
    each; a view that cannot be read is FAILED and the rest still run."""
    spark = ledger.transactions_raw.sparkSession
    rows = []
    for name, fn in VIEW_NAMES.items():
        try:
            fn(ledger).createOrReplaceTempView(name)
            rows.append((name, spark.table(name).count(), "OK"))
        except Exception:
            rows.append((name, None, "FAILED"))
    return spark.createDataFrame(rows, "view_name string, row_count bigint, status string")
