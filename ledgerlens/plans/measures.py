"""Dashboard measures and time intelligence.

A measure is an aggregate evaluated under a grouping; each fact table is
aggregated on its own, so measures never repeat a transaction per alert.
Where a dashboard tool would show BLANK for an empty count or rate, these
return 0.  Date spines (calendar, month series) are generated from the
data's own bounds with ``sequence``; they grow with the time span, not with
the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.exprs import count_if, money_sum, ratio, weekday_number
from ledgerlens.functions.sqltext import (CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL,
                                          DISTINCT_ALERTS_SQL, avg_money_sql, with_ctes)
from ledgerlens.plans.facts import alert_counts
from ledgerlens.sources.tables import Ledger

L_CTE = with_ctes(CURRENT_LEDGER_SQL)


def _filtered(tx: DataFrame, where) -> DataFrame:
    """Apply a measure's filter context (a Column or SQL text over ledger columns)."""
    if where is None:
        return tx
    return tx.filter(F.expr(where) if isinstance(where, str) else where)
A_CTE = with_ctes(DISTINCT_ALERTS_SQL)


def volume_measures(ledger: Ledger, where=None, by: str = "transaction_type") -> DataFrame:
    """Transaction count, volume and mean amount per ``by`` value plus a total row."""
    tx = _filtered(ledger.tx, where)
    g = (tx.rollup(by).agg(F.grouping(by).cast("int").alias("_g"), F.count("*").alias("total_transactions"),
                           money_sum("amount").alias("total_volume")))
    # an empty ledger has a total too
    nothing = tx.sparkSession.range(1).select(
        F.lit(None).cast(tx.schema[by].dataType).alias(by), F.lit(1).alias("_g"), F.lit(0).cast("long"),
        F.lit(0).cast("decimal(28,2)"))
    g = g.union(nothing).groupBy(by, "_g").agg(F.sum("total_transactions").alias("total_transactions"),
                                               money_sum("total_volume").alias("total_volume"))
    return g.select(
        F.col(by), (F.col("_g") == 1).alias("is_total"), "total_transactions",
        F.coalesce(F.col("total_volume"), F.lit(0).cast("decimal(28,2)")).alias("total_volume"),
        ratio("total_volume", "total_transactions", 2, zero=0.0).alias("average_amount"))


VOLUME_MEASURES_SQL = L_CTE + f"""
SELECT transaction_type, false AS is_total, count(*) AS total_transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume,
       {avg_money_sql("sum(amount)", "count(*)", zero="0.0")} AS average_amount
FROM ledger GROUP BY transaction_type
UNION ALL
SELECT NULL, true, count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)),
       {avg_money_sql("sum(amount)", "count(*)", zero="0.0")}
FROM ledger
"""


def active_accounts_measure(ledger: Ledger, where=None, by: str = "channel") -> DataFrame:
    """Distinct accounts that transacted, per ``by`` (the "active customers" card)."""
    return _filtered(ledger.tx, where).groupBy(by).agg(F.countDistinct("account_id").alias("active_accounts"))


ACTIVE_ACCOUNTS_MEASURE_SQL = L_CTE + """
SELECT channel, count(DISTINCT account_id) AS active_accounts FROM ledger GROUP BY channel
"""


def success_measures(ledger: Ledger, where=None, by: str = "channel") -> DataFrame:
    """Completed count and success share (fraction and percent) per ``by``."""
    g = _filtered(ledger.tx, where).groupBy(by).agg(count_if(F.col("status") == "Completed").alias("completed_transactions"),
                                  F.count("*").alias("_n"))
    return g.select(by, "completed_transactions",
                    ratio("completed_transactions", "_n", zero=0.0).alias("success_rate"),
                    ratio("completed_transactions", "_n", factor=100, zero=0.0).alias("success_rate_pct"))


SUCCESS_MEASURES_SQL = L_CTE + """
SELECT channel, count(*) FILTER (WHERE status = 'Completed') AS completed_transactions,
       (count(*) FILTER (WHERE status = 'Completed'))::DOUBLE / count(*) AS success_rate,
       (count(*) FILTER (WHERE status = 'Completed'))::DOUBLE / count(*) * 100 AS success_rate_pct
FROM ledger GROUP BY channel
"""


def failure_measures(ledger: Ledger, where=None, by: str = "channel") -> DataFrame:
    """Failed count and failure share per ``by``."""
    g = _filtered(ledger.tx, where).groupBy(by).agg(count_if(F.col("status") == "Failed").alias("failed_transactions"),
                                  F.count("*").alias("_n"))
    return g.select(by, "failed_transactions",
                    ratio("failed_transactions", "_n", zero=0.0).alias("failure_rate"))


FAILURE_MEASURES_SQL = L_CTE + """
SELECT channel, count(*) FILTER (WHERE status = 'Failed') AS failed_transactions,
       (count(*) FILTER (WHERE status = 'Failed'))::DOUBLE / count(*) AS failure_rate
FROM ledger GROUP BY channel
"""


def alert_measures(ledger: Ledger, where=None, by: str = "transaction_type") -> DataFrame:
    """Alerts and alerts per transaction per ``by`` of the alerted transaction.

    Alerts are counted per transaction first, so each transaction counts once
    in the denominator."""
    t = _filtered(ledger.tx, where).join(alert_counts(ledger.alerts), "transaction_id", "left")
    g = t.groupBy(by).agg(F.coalesce(F.sum("alerts"), F.lit(0)).cast("long").alias("total_alerts"),
                          F.count("*").alias("transactions"))
    return g.select(by, "total_alerts", "transactions",
                    ratio("total_alerts", "transactions", zero=0.0).alias("alerts_per_transaction"),
                    ratio("total_alerts", "transactions", factor=100, zero=0.0)
                    .alias("alerts_per_transaction_pct"))


ALERT_MEASURES_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ALERTS_SQL) + """
, k AS (SELECT transaction_id, count(*) AS n FROM alerts GROUP BY transaction_id)
SELECT t.transaction_type, CAST(coalesce(sum(k.n), 0) AS BIGINT) AS total_alerts, count(*) AS transactions,
       coalesce(sum(k.n), 0)::DOUBLE / count(*) AS alerts_per_transaction,
       coalesce(sum(k.n), 0)::DOUBLE / count(*) * 100 AS alerts_per_transaction_pct
FROM ledger t LEFT JOIN k ON k.transaction_id = t.transaction_id GROUP BY t.transaction_type
"""


def critical_alerts_measure(ledger: Ledger, threshold: int = 80) -> DataFrame:
    """Alerts scoring above ``threshold`` per stored risk level."""
    return ledger.alerts.groupBy("risk_level").agg(
        count_if(F.col("risk_score") > threshold).alias("critical_alerts"))


CRITICAL_ALERTS_MEASURE_SQL = A_CTE + """
SELECT risk_level, count(*) FILTER (WHERE risk_score > 80) AS critical_alerts FROM alerts GROUP BY risk_level
"""


def branch_activity_rank(ledger: Ledger, where=None) -> DataFrame:
    """Dense rank of branch names by volume, plus an unranked total row.

    ``where`` (a Column or SQL text over branch columns) selects the branches
    that take part.  Volume is reduced per account, then per branch name; the
    rank runs over the branch-name dimension only."""
    per_acct = (ledger.tx.filter(F.col("account_id").isNotNull())
                .groupBy("account_id").agg(F.sum("amount").alias("_v")))
    acc = ledger.accounts.select("account_id", "branch_id")
    per_branch = acc.join(per_acct, "account_id").groupBy("branch_id").agg(F.sum("_v").alias("_v"))
    branches = ledger.branches if where is None else ledger.branches.filter(
        F.expr(where) if isinstance(where, str) else where)
    names = (branches.select("branch_id", "branch_name")
             .join(per_branch, "branch_id", "left")
             .groupBy("branch_name")
             .agg(F.coalesce(F.sum("_v"), F.lit(0)).cast("decimal(28,2)").alias("volume")))
    ranked = names.withColumn("activity_rank",
                              F.dense_rank().over(Window.orderBy(F.col("volume").desc())).cast("int"))
    total = names.agg(F.lit(None).cast("string").alias("branch_name"),
                      F.coalesce(F.sum("volume"), F.lit(0)).cast("decimal(28,2)").alias("volume"),
                      F.lit(None).cast("int").alias("activity_rank"))
    return ranked.unionByName(total)


BRANCH_ACTIVITY_RANK_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL) + """
, v AS (SELECT b.branch_name, CAST(coalesce(sum(t.amount), 0) AS DECIMAL(28,2)) AS volume
        FROM branches b LEFT JOIN accts a ON a.branch_id = b.branch_id
        LEFT JOIN ledger t ON t.account_id = a.account_id
        GROUP BY b.branch_name)
SELECT branch_name, volume, CAST(dense_rank() OVER (ORDER BY volume DESC) AS INTEGER) AS activity_rank FROM v
UNION ALL
SELECT NULL, CAST(coalesce(sum(volume), 0) AS DECIMAL(28,2)), NULL FROM v
"""


def _month_spine(bounds: DataFrame, lo: str, hi: str) -> DataFrame:
    return bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi),
                                              F.expr("INTERVAL 1 MONTH"))).alias("month"))


def alert_mom_growth(ledger: Ledger) -> DataFrame:
    """Alert count per month over a gapless month series and its growth over the
    previous month (0 when the previous month has none or is the first)."""
    a = ledger.alerts.select(F.trunc(F.to_date("flagged_at"), "month").alias("month"))
    counts = a.groupBy("month").agg(F.count("*").alias("alert_count"))
    spine = _month_spine(counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi")),
                         "lo", "hi")
    s = spine.join(counts, "month", "left").withColumn(
        "alert_count", F.coalesce("alert_count", F.lit(0)).cast("long"))
    prev = F.lag("alert_count").over(Window.orderBy("month"))
    return s.select("month", "alert_count",
                    F.when(prev.isNull() | (prev == 0), F.lit(0.0))
                    .otherwise((F.col("alert_count") - prev) / prev).alias("mom_growth"))


ALERT_MOM_GROWTH_SQL = A_CTE + """
, c AS (SELECT CAST(date_trunc('month', flagged_at) AS DATE) AS month, count(*) AS n FROM alerts GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
j AS (SELECT s.month, coalesce(c.n, 0) AS alert_count FROM s LEFT JOIN c ON c.month = s.month)
SELECT month, alert_count,
       CASE WHEN coalesce(lag(alert_count) OVER (ORDER BY month), 0) = 0 THEN 0.0
            ELSE (alert_count - lag(alert_count) OVER (ORDER BY month))::DOUBLE
                 / lag(alert_count) OVER (ORDER BY month) END AS mom_growth
FROM j
"""


def _year_days(tx: DataFrame) -> DataFrame:
    b = tx.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    return b.select(F.explode(F.sequence(F.trunc("lo", "year"),
                                         F.date_add(F.add_months(F.trunc("hi", "year"), 12), -1)))
                    .alias("day"))


def ledger_calendar(ledger: Ledger) -> DataFrame:
    """Gapless date dimension from 1 January of the first ledger year to
    31 December of the last."""
    d = F.col("date")
    return (_year_days(ledger.transactions_raw).select(F.col("day").alias("date"))
            .select("date", F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                    F.month(d).alias("month"), F.dayofmonth(d).alias("day_of_month"),
                    weekday_number(d).alias("weekday_number"),
                    F.date_format(d, "EEEE").alias("weekday_name")))


LEDGER_CALENDAR_SQL = """
WITH s AS (SELECT CAST(unnest(generate_series(
              CAST(date_trunc('year', min(transaction_date)) AS DATE),
              CAST(date_trunc('year', max(transaction_date)) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE),
              INTERVAL 1 DAY)) AS DATE) AS date FROM bank_transactions)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(isodow(date) AS INTEGER) AS weekday_number, dayname(date) AS weekday_name
FROM s
"""


def volume_ytd(ledger: Ledger) -> DataFrame:
    """Daily volume and its running year-to-date total, restarting each 1 January."""
    daily = ledger.tx.groupBy(F.col("transaction_date").alias("day")).agg(F.sum("amount").alias("v"))
    s = (_year_days(ledger.tx).join(daily, "day", "left")
         .withColumn("day_volume", F.coalesce("v", F.lit(0)).cast("decimal(28,2)")))
    w = (Window.partitionBy(F.year("day")).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return s.select("day", "day_volume",
                    F.sum("day_volume").over(w).cast("decimal(28,2)").alias("volume_ytd"))


VOLUME_YTD_SQL = L_CTE + """
, s AS (SELECT CAST(unnest(generate_series(
              CAST(date_trunc('year', min(transaction_date)) AS DATE),
              CAST(date_trunc('year', max(transaction_date)) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE),
              INTERVAL 1 DAY)) AS DATE) AS day FROM ledger),
d AS (SELECT transaction_date AS day, sum(amount) AS v FROM ledger GROUP BY 1),
j AS (SELECT s.day, CAST(coalesce(d.v, 0) AS DECIMAL(28,2)) AS day_volume FROM s LEFT JOIN d ON d.day = s.day)
SELECT day, day_volume,
       CAST(sum(day_volume) OVER (PARTITION BY year(day) ORDER BY day) AS DECIMAL(28,2)) AS volume_ytd
FROM j
"""


def approx_daily_active_accounts(ledger: Ledger, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per stored transaction_date (HyperLogLog++).

    Repeats and corrections do not change a distinct count, so the stored
    rows are read directly, with no de-duplication shuffle; the sketches
    merge map-side.
    """
    return (ledger.transactions_raw.groupBy("transaction_date")
            .agg(F.approx_count_distinct("account_id", rsd).cast("long").alias("active_accounts_approx")))


def approx_amount_quantiles(ledger: Ledger, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per transaction type
    (mergeable quantile sketches; every value returned occurs in the data)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (ledger.tx.groupBy("transaction_type").agg(q.alias("_q"))
            .select("transaction_type", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                          for i, n in enumerate(["p50", "p90", "p99"])]))
