"""Executive insights: one-row comparisons of the latest day with history.

Each insight reduces a daily series (one row per day, so it grows with the
time span only) with a single global aggregate; ``max_by`` picks the latest
day's figures without relying on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import count_if, pct
from ledgerlens.functions.sqltext import (CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL,
                                          DISTINCT_ALERTS_SQL, pct_sql, with_ctes)
from ledgerlens.plans.views import segment_figures
from ledgerlens.sources.tables import Ledger


def _latest_vs_mean(daily: DataFrame, day: str, count: str) -> DataFrame:
    return daily.agg(F.max(day).alias("latest_day"),
                     F.max_by(count, day).cast("long").alias("latest_count"),
                     F.sum(count).alias("_total"), F.count("*").alias("_days"))


def alert_status_insight(ledger: Ledger, tolerance_pct: int = 5) -> DataFrame:
    """Latest alerting day's count against the mean over days with alerts:
    Elevated above (1 + tolerance) x mean, otherwise Stable; signed gap (1 place)."""
    daily = (ledger.alerts.groupBy(F.to_date("flagged_at").alias("d"))
             .agg(F.count("*").alias("n")))
    g = _latest_vs_mean(daily, "d", "n").filter(F.col("_days") > 0)
    lhs = F.col("latest_count") * F.col("_days") * 100
    rhs = F.col("_total") * (100 + tolerance_pct)
    return g.select("latest_day", "latest_count",
                    (F.col("_total") / F.col("_days")).alias("mean_count"),
                    F.when(lhs > rhs, "Elevated").otherwise("Stable").alias("status"),
                    pct(F.col("latest_count") * F.col("_days") - F.col("_total"), F.col("_total"), 1)
                    .alias("gap_pct"))


ALERT_STATUS_INSIGHT_SQL = with_ctes(DISTINCT_ALERTS_SQL) + f"""
, d AS (SELECT CAST(flagged_at AS DATE) AS d, count(*) AS n FROM alerts GROUP BY 1),
g AS (SELECT max(d) AS latest_day, arg_max(n, d) AS latest_count, sum(n) AS total, count(*) AS days FROM d)
SELECT latest_day, latest_count, total::DOUBLE / days AS mean_count,
       CASE WHEN latest_count * days * 100 > total * 105 THEN 'Elevated' ELSE 'Stable' END AS status,
       {pct_sql("latest_count * days - total", "total", 1)} AS gap_pct
FROM g WHERE days > 0
"""


def throughput_insight(ledger: Ledger) -> DataFrame:
    """Latest day's transaction count and its percent gap to the daily mean (1 place)."""
    daily = ledger.tx.groupBy("transaction_date").agg(F.count("*").alias("n"))
    g = _latest_vs_mean(daily, "transaction_date", "n").filter(F.col("_days") > 0)
    return g.select("latest_day", "latest_count",
                    (F.col("_total") / F.col("_days")).alias("mean_count"),
                    pct(F.col("latest_count") * F.col("_days") - F.col("_total"), F.col("_total"), 1)
                    .alias("gap_pct"))


THROUGHPUT_INSIGHT_SQL = with_ctes(CURRENT_LEDGER_SQL) + f"""
, d AS (SELECT transaction_date AS d, count(*) AS n FROM ledger GROUP BY 1),
g AS (SELECT max(d) AS latest_day, arg_max(n, d) AS latest_count, sum(n) AS total, count(*) AS days FROM d)
SELECT latest_day, latest_count, total::DOUBLE / days AS mean_count,
       {pct_sql("latest_count * days - total", "total", 1)} AS gap_pct
FROM g WHERE days > 0
"""


def service_health_insight(ledger: Ledger) -> DataFrame:
    """Latest day's rounded error rate against the plain mean of rounded daily rates."""
    daily = (ledger.tx.groupBy("transaction_date")
             .agg(count_if(F.col("status") == "Failed").alias("f"), F.count("*").alias("n"))
             .withColumn("rate", pct("f", "n")))
    g = daily.agg(F.max("transaction_date").alias("latest_day"),
                  F.max_by("rate", "transaction_date").alias("latest_error_rate"),
                  F.avg("rate").alias("baseline_error_rate"), F.count("*").alias("_days"),
                  # rates have two decimals, so sums of decimals compare exactly
                  F.sum(F.col("rate").cast("decimal(12,4)")).alias("_sum"))
    return (g.filter(F.col("_days") > 0)
            .select("latest_day", "latest_error_rate", "baseline_error_rate",
                    F.when(F.col("latest_error_rate").cast("decimal(12,4)") * F.col("_days") <= F.col("_sum"), "Nominal")
                    .otherwise("Attention Required").alias("status")))


SERVICE_HEALTH_INSIGHT_SQL = with_ctes(CURRENT_LEDGER_SQL) + f"""
, d AS (SELECT transaction_date AS d,
               {pct_sql("count(*) FILTER (WHERE status = 'Failed')", "count(*)")} AS rate
        FROM ledger GROUP BY 1),
g AS (SELECT max(d) AS latest_day, arg_max(rate, d) AS latest_error_rate, avg(rate) AS baseline_error_rate,
             count(*) AS days, sum(rate::DECIMAL(12,4)) AS total FROM d)
SELECT latest_day, latest_error_rate, baseline_error_rate,
       CASE WHEN latest_error_rate::DECIMAL(12,4) * days <= total THEN 'Nominal' ELSE 'Attention Required' END AS status
FROM g WHERE days > 0
"""


def riskiest_segment_insight(ledger: Ledger) -> DataFrame:
    """The customer segment with the highest fan-out alert rate (ties: smallest
    name, NULL last), with its alert count."""
    s = segment_figures(ledger)
    best = s.agg(F.min_by(F.struct("customer_segment", "flag_rate_pct", "risk_flags_count"),
                          F.struct((-F.col("flag_rate_pct")).alias("r"),
                                   F.col("customer_segment").isNull().alias("n"),
                                   F.col("customer_segment").alias("s"))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select("b.customer_segment", "b.flag_rate_pct",
                                                      "b.risk_flags_count")


RISKIEST_SEGMENT_INSIGHT_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL,
                                         DISTINCT_ALERTS_SQL) + f"""
, s AS (SELECT c.customer_segment, count(f.flag_id) AS risk_flags_count,
               {pct_sql("count(f.flag_id)", "count(t.transaction_id)", 2, zero="0.0")} AS flag_rate_pct
        FROM customers c LEFT JOIN accts a ON a.customer_id = c.customer_id
        LEFT JOIN ledger t ON t.account_id = a.account_id
        LEFT JOIN alerts f ON f.transaction_id = t.transaction_id
        GROUP BY c.customer_segment)
SELECT customer_segment, flag_rate_pct, risk_flags_count FROM s
ORDER BY flag_rate_pct DESC, customer_segment ASC NULLS LAST LIMIT 1
"""


def _fmt1(c):
    """A number with one decimal place (half up) and an explicit sign."""
    v = F.col(c).cast("decimal(20,1)")
    return F.concat(F.when(v >= 0, F.lit("+")).otherwise(F.lit("")), v.cast("string"))


def executive_insights(ledger: Ledger) -> DataFrame:
    """The four insights, in order, as (position, category, headline, summary)."""
    a = alert_status_insight(ledger).select(
        F.lit(1).alias("position"), F.lit("Compliance alert trend").alias("category"),
        F.concat(F.lit("Alert volume is "), F.col("status")).alias("headline"),
        F.format_string("%s alerts on %s, %s%% against the mean of %.2f alerts per alerting day.",
                        F.col("latest_count"), F.col("latest_day").cast("string"),
                        _fmt1("gap_pct"), F.col("mean_count")).alias("summary"))
    t = throughput_insight(ledger).select(
        F.lit(2).alias("position"), F.lit("Transaction throughput").alias("category"),
        F.format_string("%s transactions on the latest day", F.col("latest_count")).alias("headline"),
        F.format_string("%s transactions on %s, %s%% against the daily mean of %.2f.",
                        F.col("latest_count"), F.col("latest_day").cast("string"),
                        _fmt1("gap_pct"), F.col("mean_count")).alias("summary"))
    h = service_health_insight(ledger).select(
        F.lit(3).alias("position"), F.lit("Service health").alias("category"),
        F.concat(F.lit("Service status: "), F.col("status")).alias("headline"),
        F.format_string("Error rate %.2f%% on %s against a baseline of %.2f%%.",
                        F.col("latest_error_rate"), F.col("latest_day").cast("string"),
                        F.col("baseline_error_rate")).alias("summary"))
    r = riskiest_segment_insight(ledger).select(
        F.lit(4).alias("position"), F.lit("Customer segment risk").alias("category"),
        F.concat(F.lit("Highest alert rate: "),
                 F.coalesce(F.col("customer_segment"), F.lit("(no segment)"))).alias("headline"),
        F.format_string("%s alerts, %.2f%% of its transactions (counted once per alert).",
                        F.col("risk_flags_count"), F.col("flag_rate_pct")).alias("summary"))
    return a.unionByName(t).unionByName(h).unionByName(r)
