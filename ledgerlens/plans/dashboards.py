"""Dashboard datasets: card figures, trend series and callouts.

Scalars a dataset depends on (the latest date, bank totals) are scalar
subqueries (``DataFrame.scalar()``), evaluated once and shipped as a value,
so no dataset needs a cartesian product.  Day, month and weekday spines are
built with ``sequence``; their size follows the time span, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.exprs import count_if, money_sum, month_start, pct, ratio, weekday_number
from ledgerlens.functions.sqltext import (CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL,
                                          DISTINCT_ALERTS_SQL, pct_sql, with_ctes)
from ledgerlens.operators.quantiles import lower_median
from ledgerlens.plans.facts import alert_counts
from ledgerlens.session import stored_once
from ledgerlens.sources.tables import Ledger

L_CTE = with_ctes(CURRENT_LEDGER_SQL)
A_CTE = with_ctes(DISTINCT_ALERTS_SQL)
LA_CTE = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL, DISTINCT_ALERTS_SQL)


def _flagged(ledger: Ledger) -> DataFrame:
    """Current ledger with ``flagged``: at least one alert names the transaction."""
    ids = alert_counts(ledger.alerts).select("transaction_id", F.lit(True).alias("flagged"))
    return (ledger.tx.join(ids, "transaction_id", "left")
            .withColumn("flagged", F.coalesce("flagged", F.lit(False))))


def _one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row
    (a union and a max, instead of a cross join)."""
    cols = [c for p in parts for c in p.columns]
    rows = None
    for p in parts:
        filled = p.select(*[F.col(c) if c in p.columns else F.lit(None).alias(c) for c in cols])
        rows = filled if rows is None else rows.unionByName(filled)
    return rows.agg(*[F.max(c).alias(c) for c in cols])


# --------------------------------------------------------------------------- executive cards
def executive_kpis(ledger: Ledger) -> DataFrame:
    """Total volume, success rate, flagged share and distinct transacting customers."""
    t = _flagged(ledger)
    acc = ledger.accounts.select("account_id", "customer_id")
    per_acct = (t.groupBy("account_id")
                .agg(F.count("*").alias("n"), F.sum("amount").alias("v"),
                     count_if(F.col("status") == "Completed").alias("ok"),
                     count_if(F.col("flagged")).alias("fl")))
    j = per_acct.join(acc, "account_id", "left")
    g = j.agg(money_sum("v").alias("total_volume"), F.sum("n").alias("_n"),
              F.sum("ok").alias("_ok"), F.sum("fl").alias("_fl"),
              F.countDistinct("customer_id").alias("active_customers"))
    return g.select("total_volume",
                    pct("_ok", "_n", 2, zero=0.0).alias("success_rate_pct"),
                    pct("_fl", "_n", 2, zero=0.0).alias("flagged_share_pct"),
                    "active_customers")


EXECUTIVE_KPIS_SQL = LA_CTE + f"""
, t AS (SELECT l.*, l.transaction_id IN (SELECT transaction_id FROM alerts) AS flagged FROM ledger l)
SELECT CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_volume,
       {pct_sql("count(*) FILTER (WHERE t.status = 'Completed')", "count(*)", zero="0.0")} AS success_rate_pct,
       {pct_sql("count(*) FILTER (WHERE t.flagged)", "count(*)", zero="0.0")} AS flagged_share_pct,
       count(DISTINCT a.customer_id) AS active_customers
FROM t LEFT JOIN accts a ON a.account_id = t.account_id
"""


def monthly_volume_success(ledger: Ledger) -> DataFrame:
    """Count, volume and success rate per month of the stored transaction_date."""
    return (ledger.tx.groupBy(month_start("transaction_date").alias("month"))
            .agg(F.count("*").alias("tx_count"), money_sum("amount").alias("total_volume"),
                 count_if(F.col("status") == "Completed").alias("_ok"))
            .select("month", "tx_count", "total_volume",
                    pct("_ok", "tx_count").alias("success_rate_pct")))


MONTHLY_VOLUME_SUCCESS_SQL = L_CTE + f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS tx_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume,
       {pct_sql("count(*) FILTER (WHERE status = 'Completed')", "count(*)")} AS success_rate_pct
FROM ledger GROUP BY 1
"""


def geo_volume_risk(ledger: Ledger) -> DataFrame:
    """Volume and flagged share per branch state and city, with state subtotals
    and a grand total, which an empty ledger has too."""
    t = _flagged(ledger).filter(F.col("account_id").isNotNull())
    per_acct = (t.groupBy("account_id")
                .agg(F.count("*").alias("n"), F.sum("amount").alias("v"),
                     count_if(F.col("flagged")).alias("fl")))
    acc = ledger.accounts.select("account_id", "branch_id")
    j = per_acct.join(acc, "account_id").join(ledger.branches.select("branch_id", "state", "city"),
                                              "branch_id")
    figures = [F.sum("n").cast("long").alias("tx_count"), money_sum("v").alias("total_volume"), F.sum("fl").alias("_fl")]
    g = j.rollup("state", "city").agg(F.grouping_id().alias("_gid"), *figures)
    nothing = j.sparkSession.range(1).selectExpr("string(null) AS state", "string(null) AS city", "3L AS _gid", "0L AS n",
                                                 "0BD AS v", "0L AS fl")
    g = (g.toDF("state", "city", "_gid", "n", "v", "fl").union(nothing)
         .groupBy("state", "city", "_gid").agg(*figures))
    level = (F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state")
             .otherwise("total"))
    return g.select("state", "city", level.alias("level"), "tx_count", "total_volume",
                    pct("_fl", "tx_count").alias("flag_rate_pct"))


GEO_VOLUME_RISK_SQL = LA_CTE + f"""
, t AS (SELECT l.*, l.transaction_id IN (SELECT transaction_id FROM alerts) AS flagged,
               b.state, b.city
        FROM ledger l JOIN accts a ON a.account_id = l.account_id
        JOIN branches b ON b.branch_id = a.branch_id)
SELECT state, city, CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       count(*) AS tx_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume,
       {pct_sql("count(*) FILTER (WHERE flagged)", "count(*)")} AS flag_rate_pct
FROM t GROUP BY ROLLUP (state, city)
"""


def alert_sparkline(ledger: Ledger, days: int = 30) -> DataFrame:
    """Daily alert counts for the ``days`` days ending at the latest alert date."""
    a = ledger.alerts.select(F.to_date("flagged_at").alias("day"))
    as_of = a.agg(F.max("day")).scalar()
    spine = (a.agg(F.max("day").alias("hi")).filter(F.col("hi").isNotNull())
             .select(F.explode(F.sequence(F.date_sub("hi", days - 1), F.col("hi"))).alias("day")))
    counts = (a.filter(F.col("day") >= F.date_sub(as_of, days - 1))
              .groupBy("day").agg(F.count("*").alias("alert_count")))
    return (spine.join(counts, "day", "left")
            .select("day", F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count")))


ALERT_SPARKLINE_SQL = A_CTE + """
, d AS (SELECT CAST(flagged_at AS DATE) AS day FROM alerts),
s AS (SELECT CAST(unnest(generate_series(max(day) - INTERVAL 29 DAY, max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM d HAVING max(day) IS NOT NULL)
SELECT s.day, count(d.day) AS alert_count FROM s LEFT JOIN d ON d.day = s.day GROUP BY s.day
"""


def kpi_yoy(ledger: Ledger) -> DataFrame:
    """Yearly count, volume, success rate and flagged share with year-over-year change."""
    y = (_flagged(ledger).groupBy(F.year("transaction_date").alias("year"))
         .agg(F.count("*").alias("tx_count"), money_sum("amount").alias("total_volume"),
              count_if(F.col("status") == "Completed").alias("_ok"),
              count_if(F.col("flagged")).alias("_fl"))
         .select("year", "tx_count", "total_volume",
                 ratio("_ok", "tx_count", factor=100).alias("success_rate_pct"),
                 ratio("_fl", "tx_count", factor=100).alias("flagged_share_pct")))
    figures = ["tx_count", "total_volume", "success_rate_pct", "flagged_share_pct"]
    prev = y.select((F.col("year") + 1).alias("year"), *[F.col(c).alias(f"_p_{c}") for c in figures])
    j = y.join(prev, "year", "left")

    def change(c):
        p = F.col(f"_p_{c}").cast("double")
        return F.when(p.isNull() | (p == 0), F.lit(None).cast("double")) \
                .otherwise((F.col(c).cast("double") - p) / p * 100)

    names = {"tx_count": "tx_count_yoy_pct", "total_volume": "total_volume_yoy_pct",
             "success_rate_pct": "success_rate_yoy_pct", "flagged_share_pct": "flagged_share_yoy_pct"}
    return j.select(F.col("year").cast("int").alias("year"), *figures,
                    *[change(c).alias(names[c]) for c in figures])


KPI_YOY_SQL = LA_CTE + """
, y AS (SELECT CAST(year(transaction_date) AS INTEGER) AS year, count(*) AS tx_count,
               CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume,
               (count(*) FILTER (WHERE status = 'Completed'))::DOUBLE / count(*) * 100 AS success_rate_pct,
               (count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM alerts)))::DOUBLE
                 / count(*) * 100 AS flagged_share_pct
        FROM ledger GROUP BY 1)
SELECT y.*,
  CASE WHEN p.tx_count IS NULL OR p.tx_count = 0 THEN NULL ELSE (y.tx_count - p.tx_count)::DOUBLE / p.tx_count * 100 END AS tx_count_yoy_pct,
  CASE WHEN p.total_volume IS NULL OR p.total_volume = 0 THEN NULL ELSE (y.total_volume::DOUBLE - p.total_volume::DOUBLE) / p.total_volume::DOUBLE * 100 END AS total_volume_yoy_pct,
  CASE WHEN p.success_rate_pct IS NULL OR p.success_rate_pct = 0 THEN NULL ELSE (y.success_rate_pct - p.success_rate_pct) / p.success_rate_pct * 100 END AS success_rate_yoy_pct,
  CASE WHEN p.flagged_share_pct IS NULL OR p.flagged_share_pct = 0 THEN NULL ELSE (y.flagged_share_pct - p.flagged_share_pct) / p.flagged_share_pct * 100 END AS flagged_share_yoy_pct
FROM y LEFT JOIN y p ON p.year = y.year - 1
"""


# --------------------------------------------------------------------------- operations
def operations_kpis(ledger: Ledger) -> DataFrame:
    """Count, error rate, failed volume and busiest hour of transaction_timestamp."""
    hourly = (ledger.tx.groupBy(F.hour("transaction_timestamp").alias("_h"))
              .agg(F.count("*").alias("_n"), count_if(F.col("status") == "Failed").alias("_f"),
                   F.sum(F.when(F.col("status") == "Failed", F.col("amount"))).alias("_fv")))
    g = hourly.agg(F.sum("_n").cast("long").alias("tx_count"), F.sum("_f").alias("_f"),
                   F.coalesce(F.sum("_fv"), F.lit(0)).cast("decimal(28,2)").alias("failed_volume"),
                   F.max_by("_h", F.struct(F.col("_n"), -F.col("_h"))).cast("int").alias("busiest_hour"))
    return (g.filter(F.col("tx_count") > 0)
            .select("tx_count", pct("_f", "tx_count").alias("error_rate_pct"), "failed_volume",
                    "busiest_hour"))


OPERATIONS_KPIS_SQL = L_CTE + f"""
, h AS (SELECT hour(transaction_timestamp) AS h, count(*) AS n FROM ledger GROUP BY 1),
p AS (SELECT CAST(h AS INTEGER) AS h FROM h ORDER BY n DESC, h LIMIT 1)
SELECT count(*) AS tx_count,
       {pct_sql("count(*) FILTER (WHERE status = 'Failed')", "count(*)")} AS error_rate_pct,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'Failed'), 0) AS DECIMAL(28,2)) AS failed_volume,
       max(p.h) AS busiest_hour
FROM ledger, p HAVING count(*) > 0
"""


def weekday_hour_heatmap(ledger: Ledger) -> DataFrame:
    """Transaction count for all 7 x 24 weekday-hour cells (0 when empty)."""
    ts = F.col("transaction_timestamp")
    counts = (ledger.tx.groupBy(weekday_number(ts).alias("weekday_number"),
                                F.hour(ts).alias("tx_hour"))
              .agg(F.count("*").alias("tx_count")))
    spark = ledger.transactions_raw.sparkSession
    cells = (spark.range(1, 8).select(F.col("id").cast("int").alias("weekday_number"))
             .withColumn("tx_hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    return (cells.join(counts, ["weekday_number", "tx_hour"], "left")
            .select("weekday_number", "tx_hour",
                    F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count")))


WEEKDAY_HOUR_HEATMAP_SQL = L_CTE + """
, c AS (SELECT CAST(isodow(transaction_timestamp) AS INTEGER) AS w, CAST(hour(transaction_timestamp) AS INTEGER) AS h,
               count(*) AS n FROM ledger GROUP BY 1, 2),
s AS (SELECT CAST(w AS INTEGER) AS w, CAST(h AS INTEGER) AS h FROM range(1, 8) t(w), range(0, 24) u(h))
SELECT s.w AS weekday_number, s.h AS tx_hour, coalesce(c.n, 0) AS tx_count
FROM s LEFT JOIN c ON c.w = s.w AND c.h = s.h
"""


def failure_reason_mix(ledger: Ledger) -> DataFrame:
    """Count and share of failed transactions per failure reason."""
    g = (ledger.tx.filter(F.col("status") == "Failed").groupBy("failure_reason")
         .agg(F.count("*").alias("failure_count")))
    return g.withColumn("share_pct", pct(F.col("failure_count"),
                                         F.sum("failure_count").over(Window.partitionBy())))


FAILURE_REASON_MIX_SQL = L_CTE + f"""
SELECT failure_reason, count(*) AS failure_count,
       {pct_sql("count(*)", "sum(count(*)) OVER ()")} AS share_pct
FROM ledger WHERE status = 'Failed' GROUP BY failure_reason
"""


def channel_daily_volume(ledger: Ledger) -> DataFrame:
    """Transaction count and amount per date and channel."""
    return (ledger.tx.groupBy("transaction_date", "channel")
            .agg(F.count("*").alias("tx_count"), money_sum("amount").alias("total_amount")))


CHANNEL_DAILY_VOLUME_SQL = L_CTE + """
SELECT transaction_date, channel, count(*) AS tx_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM ledger GROUP BY ALL
"""


# --------------------------------------------------------------------------- compliance
def compliance_kpis(ledger: Ledger) -> DataFrame:
    """Pending alerts, alerts scoring above 80, mean score and unverified customer share."""
    a = ledger.alerts.agg(count_if(F.col("status") == "Pending Review").alias("pending_alerts"),
                          count_if(F.col("risk_score") > 80).alias("critical_alerts"),
                          F.avg("risk_score").alias("avg_risk_score"))
    c = ledger.customers.agg(
        count_if(~F.coalesce(F.col("kyc_status") == "Verified", F.lit(False))).alias("_unv"),
        F.count("*").alias("_n"))
    one = _one_row(a, c)
    return one.select("pending_alerts", "critical_alerts", "avg_risk_score",
                      pct("_unv", "_n").alias("unverified_pct"))


COMPLIANCE_KPIS_SQL = A_CTE + f"""
, a AS (SELECT count(*) FILTER (WHERE status = 'Pending Review') AS pending_alerts,
               count(*) FILTER (WHERE risk_score > 80) AS critical_alerts,
               avg(risk_score) AS avg_risk_score FROM alerts),
c AS (SELECT count(*) FILTER (WHERE kyc_status IS DISTINCT FROM 'Verified') AS u, count(*) AS n FROM customers)
SELECT pending_alerts, critical_alerts, avg_risk_score, {pct_sql("u", "n")} AS unverified_pct FROM a, c
"""


def rule_breakdown(ledger: Ledger) -> DataFrame:
    """Alert count per rule and risk level."""
    return ledger.alerts.groupBy("rule_id", "risk_level").agg(F.count("*").alias("alert_count"))


RULE_BREAKDOWN_SQL = A_CTE + """
SELECT rule_id, risk_level, count(*) AS alert_count FROM alerts GROUP BY ALL
"""


def segment_risk_exposure(ledger: Ledger) -> DataFrame:
    """Flagged transaction amount per owner segment and alert risk level."""
    a = ledger.alerts.select("transaction_id", "account_id", "risk_level")
    t = ledger.tx.select("transaction_id", "amount")
    acc = ledger.accounts.select("account_id", "customer_id")
    c = ledger.customers.select("customer_id", "customer_segment")
    return (a.join(t, "transaction_id").join(acc, "account_id").join(c, "customer_id")
            .groupBy("customer_segment", "risk_level")
            .agg(F.count("*").alias("alert_count"), money_sum("amount").alias("flagged_volume")))


SEGMENT_RISK_EXPOSURE_SQL = LA_CTE + """
SELECT c.customer_segment, f.risk_level, count(*) AS alert_count,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS flagged_volume
FROM alerts f JOIN ledger t ON t.transaction_id = f.transaction_id
JOIN accts a ON a.account_id = f.account_id JOIN customers c ON c.customer_id = a.customer_id
GROUP BY ALL
"""


def investigation_queue(ledger: Ledger, limit: int | None = None) -> DataFrame:
    """Pending-review alerts in working order with the customer's name.

    The queue position is a global row number.  Rows are numbered inside
    (risk_score, flagged date) groups, and each group is offset by the rows of
    all groups before it; the offsets come from a per-group count whose size
    is bounded by scores x days, never by the number of alerts.
    """
    a = ledger.alerts.filter(F.col("status") == "Pending Review")
    acc = ledger.accounts.select("account_id", "customer_id")
    c = ledger.customers.select("customer_id", F.concat("first_name", F.lit(" "), "last_name")
                                .alias("customer_name"))
    q = a.join(acc, "account_id", "left").join(c, "customer_id", "left")
    q = q.withColumn("_g_score", F.coalesce(-F.col("risk_score").cast("long"), F.lit(1 << 40))) \
         .withColumn("_g_day", F.to_date("flagged_at"))
    sizes = q.groupBy("_g_score", "_g_day").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_g_score", "_g_day",
        (F.sum("_size").over(Window.orderBy("_g_score", "_g_day")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_size")).alias("_offset"))
    inner = Window.partitionBy("_g_score", "_g_day").orderBy("flagged_at", "flag_id")
    out = (q.join(offsets, ["_g_score", "_g_day"])
           .withColumn("queue_position", (F.col("_offset") + F.row_number().over(inner)).cast("long"))
           .select("flag_id", "customer_name", "risk_level", "risk_score", "flag_reason",
                   "flagged_at", "status", "queue_position"))
    # An analyst's work list: the first ``limit`` positions only.
    return out if limit is None else out.filter(F.col("queue_position") <= limit)


INVESTIGATION_QUEUE_SQL = with_ctes(DISTINCT_ACCOUNTS_SQL, DISTINCT_ALERTS_SQL) + """
SELECT f.flag_id, c.first_name || ' ' || c.last_name AS customer_name, f.risk_level, f.risk_score,
       f.flag_reason, f.flagged_at, f.status,
       row_number() OVER (ORDER BY f.risk_score DESC NULLS LAST, f.flagged_at, f.flag_id) AS queue_position
FROM alerts f LEFT JOIN accts a ON a.account_id = f.account_id
LEFT JOIN customers c ON c.customer_id = a.customer_id
WHERE f.status = 'Pending Review'
"""


# --------------------------------------------------------------------------- customers
def _customer_volume(ledger: Ledger) -> DataFrame:
    """(customer_id, volume, tx_count) over transactions on the customer's accounts."""
    per_acct = (ledger.tx.filter(F.col("account_id").isNotNull()).groupBy("account_id")
                .agg(F.sum("amount").alias("_v"), F.count("*").alias("_n")))
    acc = ledger.accounts.select("account_id", "customer_id").filter(F.col("customer_id").isNotNull())
    return (acc.join(per_acct, "account_id").groupBy("customer_id")
            .agg(F.sum("_v").alias("volume"), F.sum("_n").alias("tx_count")))


def customer_kpis(ledger: Ledger) -> DataFrame:
    """Customer count, mean account balance and mean lifetime volume per customer."""
    c = ledger.customers.agg(F.count("*").alias("customer_count"))
    b = ledger.accounts.agg(F.avg(F.col("current_balance").cast("double")).alias("avg_account_balance"))
    known = ledger.customers.select("customer_id").distinct()
    v = (_customer_volume(ledger).join(known, "customer_id", "left_semi")
         .agg(F.sum("volume").alias("_v")))
    one = _one_row(c, b, v)
    return one.select("customer_count", "avg_account_balance",
                      F.try_divide(F.coalesce(F.col("_v"), F.lit(0)).cast("double"),
                                   F.col("customer_count").cast("double")).alias("avg_lifetime_volume"))


CUSTOMER_KPIS_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL) + """
, v AS (SELECT sum(t.amount) AS v FROM ledger t JOIN accts a ON a.account_id = t.account_id
        WHERE a.customer_id IN (SELECT customer_id FROM customers))
SELECT (SELECT count(*) FROM customers) AS customer_count,
       (SELECT avg(current_balance::DOUBLE) FROM accts) AS avg_account_balance,
       coalesce((SELECT v FROM v), 0)::DOUBLE / (SELECT count(*) FROM customers) AS avg_lifetime_volume
"""


def segment_growth(ledger: Ledger) -> DataFrame:
    """Cumulative registered customers per segment and year, and yearly growth."""
    c = (ledger.customers.filter(F.col("registration_date").isNotNull())
         .groupBy("customer_segment", F.year("registration_date").alias("year"))
         .agg(F.count("*").alias("n")))
    everything = Window.partitionBy()
    segs = (c.withColumn("_lo", F.min("year").over(everything))
            .withColumn("_hi", F.max("year").over(everything))
            .groupBy("customer_segment").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
            .select("customer_segment", F.explode(F.sequence("_lo", "_hi")).alias("year")))
    s_, c_ = segs.alias("s"), c.alias("c")
    cond = [F.col("s.customer_segment").eqNullSafe(F.col("c.customer_segment")),
            F.col("s.year") == F.col("c.year")]
    j = s_.join(c_, cond, "left").select("s.customer_segment", "s.year", "c.n")
    w = Window.partitionBy("customer_segment").orderBy("year")
    cum = F.sum(F.coalesce("n", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    j = j.withColumn("customers_to_date", cum.cast("long"))
    prev = F.lag("customers_to_date").over(w)
    return j.select("customer_segment", F.col("year").cast("int").alias("year"), "customers_to_date",
                    F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double"))
                    .otherwise((F.col("customers_to_date") - prev) / prev * 100).alias("growth_pct"))


SEGMENT_GROWTH_SQL = """
WITH c AS (SELECT customer_segment, year(registration_date) AS year, count(*) AS n FROM customers
           WHERE registration_date IS NOT NULL GROUP BY ALL),
y AS (SELECT unnest(generate_series(min(year), max(year))) AS year FROM c),
s AS (SELECT DISTINCT customer_segment FROM c),
g AS (SELECT s.customer_segment, y.year,
             sum(coalesce(c.n, 0)) OVER (PARTITION BY s.customer_segment ORDER BY y.year) AS cum
      FROM s CROSS JOIN y LEFT JOIN c ON c.customer_segment IS NOT DISTINCT FROM s.customer_segment AND c.year = y.year)
SELECT customer_segment, CAST(year AS INTEGER) AS year, CAST(cum AS BIGINT) AS customers_to_date,
       CASE WHEN coalesce(lag(cum) OVER (PARTITION BY customer_segment ORDER BY year), 0) = 0 THEN NULL
            ELSE (cum - lag(cum) OVER (PARTITION BY customer_segment ORDER BY year))::DOUBLE
                 / lag(cum) OVER (PARTITION BY customer_segment ORDER BY year) * 100 END AS growth_pct
FROM g
"""


def customer_value_map(ledger: Ledger) -> DataFrame:
    """Transacting customers classed High/Low by mean ticket and Frequent/Dormant
    by transaction count, each against the lower median."""
    vol = _customer_volume(ledger)
    bal = (ledger.accounts.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.sum("current_balance").cast("decimal(28,2)").alias("total_balance")))
    seg = ledger.customers.select("customer_id", "customer_segment")
    base = (seg.join(vol, "customer_id").join(bal, "customer_id", "left")
            .select("customer_id", "customer_segment",
                    (F.col("volume").cast("double") / F.col("tx_count")).alias("avg_ticket"),
                    F.col("tx_count").cast("long").alias("tx_count"), "total_balance"))
    base = stored_once(base, "customer_value")  # the medians pass over it several times
    med_ticket = lower_median(base, "avg_ticket")
    med_count = lower_median(base, "tx_count")
    return base.select("customer_id", "customer_segment", "avg_ticket", "tx_count", "total_balance",
                       F.when(F.col("avg_ticket") >= med_ticket, "High").otherwise("Low").alias("value_class"),
                       F.when(F.col("tx_count") >= med_count, "Frequent").otherwise("Dormant")
                       .alias("activity_class"))


CUSTOMER_VALUE_MAP_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL) + """
, v AS (SELECT a.customer_id, sum(t.amount)::DOUBLE / count(*) AS avg_ticket, count(*) AS tx_count
        FROM ledger t JOIN accts a ON a.account_id = t.account_id GROUP BY a.customer_id),
b AS (SELECT customer_id, CAST(sum(current_balance) AS DECIMAL(28,2)) AS total_balance FROM accts GROUP BY 1),
base AS (SELECT c.customer_id, c.customer_segment, v.avg_ticket, v.tx_count, b.total_balance
         FROM customers c JOIN v ON v.customer_id = c.customer_id LEFT JOIN b ON b.customer_id = c.customer_id),
m AS (SELECT quantile_disc(avg_ticket, 0.5) AS mt, quantile_disc(tx_count, 0.5) AS mc FROM base)
SELECT customer_id, customer_segment, avg_ticket, tx_count, total_balance,
       CASE WHEN avg_ticket >= mt THEN 'High' ELSE 'Low' END AS value_class,
       CASE WHEN tx_count >= mc THEN 'Frequent' ELSE 'Dormant' END AS activity_class
FROM base, m
"""


def demographic_slices(ledger: Ledger) -> DataFrame:
    """Customers and volume by age bracket, state and income range with every
    subtotal combination (``cube``; ``grouping_level`` bits 4 age, 2 state, 1 income)."""
    as_of = ledger.tx.agg(F.max("transaction_date")).scalar()
    dob = F.col("date_of_birth")
    years = F.year(as_of) - F.year(dob)
    before_birthday = (F.month(as_of) < F.month(dob)) | (
        (F.month(as_of) == F.month(dob)) & (F.dayofmonth(as_of) < F.dayofmonth(dob)))
    age = years - F.when(before_birthday, 1).otherwise(0)
    bracket = (F.when(dob.isNull(), "Unknown").when(age < 18, "Under 18")
               .when(age <= 25, "18-25").when(age <= 35, "26-35").when(age <= 50, "36-50")
               .when(age <= 65, "51-65").otherwise("66+"))
    inc = F.col("annual_income")
    income = (F.when(inc.isNull(), "Unknown").when(inc < 50000, "<50k").when(inc < 100000, "50k-100k")
              .when(inc < 250000, "100k-250k").otherwise("250k+"))
    vol = _customer_volume(ledger).select("customer_id", "volume")
    c = (ledger.customers.join(vol, "customer_id", "left")
         .select(bracket.alias("age_bracket"), "state", income.alias("income_range"), "volume"))
    return (c.cube("age_bracket", "state", "income_range")
            .agg(F.grouping_id().cast("int").alias("grouping_level"), F.count("*").alias("customers"),
                 F.coalesce(F.sum("volume"), F.lit(0)).cast("decimal(28,2)").alias("volume")))


DEMOGRAPHIC_SLICES_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL) + """
, bound AS (SELECT max(transaction_date) AS d FROM ledger),
v AS (SELECT a.customer_id, sum(t.amount) AS volume FROM ledger t JOIN accts a ON a.account_id = t.account_id
      GROUP BY 1),
c AS (SELECT CASE WHEN c.date_of_birth IS NULL THEN 'Unknown'
                  WHEN date_sub('year', c.date_of_birth, bound.d) < 18 THEN 'Under 18'
                  WHEN date_sub('year', c.date_of_birth, bound.d) <= 25 THEN '18-25'
                  WHEN date_sub('year', c.date_of_birth, bound.d) <= 35 THEN '26-35'
                  WHEN date_sub('year', c.date_of_birth, bound.d) <= 50 THEN '36-50'
                  WHEN date_sub('year', c.date_of_birth, bound.d) <= 65 THEN '51-65' ELSE '66+' END AS age_bracket,
             c.state,
             CASE WHEN c.annual_income IS NULL THEN 'Unknown' WHEN c.annual_income < 50000 THEN '<50k'
                  WHEN c.annual_income < 100000 THEN '50k-100k' WHEN c.annual_income < 250000 THEN '100k-250k'
                  ELSE '250k+' END AS income_range,
             v.volume
      FROM customers c LEFT JOIN v ON v.customer_id = c.customer_id, bound)
SELECT age_bracket, state, income_range, CAST(grouping(age_bracket, state, income_range) AS INTEGER) AS grouping_level,
       count(*) AS customers, CAST(coalesce(sum(volume), 0) AS DECIMAL(28,2)) AS volume
FROM c GROUP BY CUBE (age_bracket, state, income_range)
"""


# --------------------------------------------------------------------------- callouts
def volume_surge(ledger: Ledger, lookback_days: int = 30) -> DataFrame:
    """Daily volume against the mean of the preceding ``lookback_days`` days."""
    daily = ledger.tx.groupBy(F.col("transaction_date").alias("day")).agg(F.sum("amount").alias("v"))
    spine = (daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
             .filter(F.col("lo").isNotNull())
             .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    s = spine.join(daily, "day", "left").withColumn(
        "day_volume", F.coalesce("v", F.lit(0)).cast("decimal(28,2)"))
    prior = F.avg(F.col("day_volume").cast("double")).over(
        Window.orderBy("day").rowsBetween(-lookback_days, -1))
    s = s.withColumn("prior_30_avg", prior)
    return s.select("day", "day_volume", "prior_30_avg",
                    F.when(F.col("prior_30_avg").isNull() | (F.col("prior_30_avg") == 0),
                           F.lit(None).cast("double"))
                    .otherwise((F.col("day_volume").cast("double") / F.col("prior_30_avg") - 1) * 100)
                    .alias("change_pct"))


VOLUME_SURGE_SQL = L_CTE + """
, d AS (SELECT transaction_date AS day, sum(amount) AS v FROM ledger GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
j AS (SELECT s.day, CAST(coalesce(d.v, 0) AS DECIMAL(28,2)) AS day_volume FROM s LEFT JOIN d ON d.day = s.day),
w AS (SELECT day, day_volume,
             avg(day_volume::DOUBLE) OVER (ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS prior_30_avg
      FROM j)
SELECT day, day_volume, prior_30_avg,
       CASE WHEN prior_30_avg IS NULL OR prior_30_avg = 0 THEN NULL
            ELSE (day_volume::DOUBLE / prior_30_avg - 1) * 100 END AS change_pct
FROM w
"""


def weekend_channel_shift(ledger: Ledger) -> DataFrame:
    """Mobile App share of Retail volume per weekend and its change from the weekend before."""
    ts = F.col("transaction_timestamp")
    wd = weekday_number(ts)
    r = (ledger.tx.filter((F.col("customer_segment") == "Retail") & wd.isin(6, 7))
         .withColumn("weekend", F.date_sub(F.to_date(ts), (wd - 6).cast("int"))))
    g = (r.groupBy("weekend")
         .agg(money_sum("amount").alias("retail_volume"),
              F.coalesce(F.sum(F.when(F.col("channel") == "Mobile App", F.col("amount"))), F.lit(0))
              .cast("decimal(28,2)").alias("mobile_volume")))
    g = g.withColumn("mobile_share_pct",
                     F.when(F.col("retail_volume") == 0, F.lit(None).cast("double"))
                     .otherwise(F.col("mobile_volume").cast("double")
                                / F.col("retail_volume").cast("double") * 100))
    prev = g.select(F.date_add("weekend", 7).alias("weekend"), F.col("mobile_share_pct").alias("_prev"))
    return (g.join(prev, "weekend", "left")
            .select("weekend", "retail_volume", "mobile_volume", "mobile_share_pct",
                    (F.col("mobile_share_pct") - F.col("_prev")).alias("change_pts")))


WEEKEND_CHANNEL_SHIFT_SQL = L_CTE + """
, r AS (SELECT CAST(transaction_timestamp AS DATE) - CAST(isodow(transaction_timestamp) - 6 AS INTEGER) AS weekend,
               amount, channel
        FROM ledger WHERE customer_segment = 'Retail' AND isodow(transaction_timestamp) IN (6, 7)),
g AS (SELECT weekend, CAST(sum(amount) AS DECIMAL(28,2)) AS retail_volume,
             CAST(coalesce(sum(amount) FILTER (WHERE channel = 'Mobile App'), 0) AS DECIMAL(28,2)) AS mobile_volume
      FROM r GROUP BY 1),
s AS (SELECT *, CASE WHEN retail_volume = 0 THEN NULL
                     ELSE mobile_volume::DOUBLE / retail_volume::DOUBLE * 100 END AS mobile_share_pct FROM g)
SELECT s.weekend, s.retail_volume, s.mobile_volume, s.mobile_share_pct,
       s.mobile_share_pct - p.mobile_share_pct AS change_pts
FROM s LEFT JOIN s p ON p.weekend = s.weekend - 7
"""


def recent_alert_spike(ledger: Ledger, hours: int = 4) -> DataFrame:
    """Alerts and flagged amount in the ``hours`` before the latest alert, with the
    leading rule and branch."""
    a = ledger.alerts
    as_of = a.agg(F.max("flagged_at")).scalar()
    recent = a.filter((F.col("flagged_at") > as_of - F.expr(f"INTERVAL {hours} HOURS"))
                      & (F.col("flagged_at") <= as_of))
    acc = ledger.accounts.select("account_id", "branch_id")
    br = ledger.branches.select("branch_id", "branch_name")
    totals = recent.agg(F.max("flagged_at").alias("as_of"), F.count("*").alias("alert_count"),
                        money_sum("amount").alias("flagged_amount"))
    rules = (recent.groupBy("rule_id").agg(F.count("*").alias("n"))
             .agg(F.min_by("rule_id", F.struct(-F.col("n"), F.col("rule_id"))).alias("top_rule")))
    branches = (recent.join(acc, "account_id").join(br, "branch_id")
                .groupBy("branch_id", "branch_name").agg(F.count("*").alias("n"))
                .agg(F.min_by("branch_name", F.struct(-F.col("n"), F.col("branch_id"))).alias("top_branch")))
    one = _one_row(totals, rules, branches)
    return (one.filter(F.col("alert_count") > 0)
            .select("as_of", F.col("alert_count").cast("long").alias("alert_count"), "flagged_amount",
                    "top_rule", "top_branch"))


RECENT_ALERT_SPIKE_SQL = with_ctes(DISTINCT_ACCOUNTS_SQL, DISTINCT_ALERTS_SQL) + """
, m AS (SELECT max(flagged_at) AS as_of FROM alerts),
r AS (SELECT f.* FROM alerts f, m WHERE f.flagged_at > m.as_of - INTERVAL 4 HOUR AND f.flagged_at <= m.as_of),
tr AS (SELECT rule_id FROM r GROUP BY rule_id ORDER BY count(*) DESC, rule_id LIMIT 1),
tb AS (SELECT b.branch_name FROM r JOIN accts a ON a.account_id = r.account_id
       JOIN branches b ON b.branch_id = a.branch_id
       GROUP BY b.branch_id, b.branch_name ORDER BY count(*) DESC, b.branch_id LIMIT 1)
SELECT (SELECT as_of FROM m) AS as_of, count(*) AS alert_count, CAST(sum(amount) AS DECIMAL(28,2)) AS flagged_amount,
       (SELECT rule_id FROM tr) AS top_rule, (SELECT branch_name FROM tb) AS top_branch
FROM r HAVING count(*) > 0
"""


def branch_share(ledger: Ledger) -> DataFrame:
    """Each transacting branch's share of bank volume, its rank and the leader."""
    per_acct = (ledger.tx.filter(F.col("account_id").isNotNull()).groupBy("account_id")
                .agg(F.sum("amount").alias("_v")))
    acc = ledger.accounts.select("account_id", "branch_id")
    v = (acc.join(per_acct, "account_id").join(ledger.branches.select("branch_id", "branch_name"),
                                                "branch_id")
         .groupBy("branch_id", "branch_name").agg(money_sum("_v").alias("volume")))
    total = F.sum("volume").over(Window.partitionBy())
    rank = F.rank().over(Window.orderBy(F.col("volume").desc())).cast("int")
    return (v.withColumn("share_pct", F.col("volume").cast("double") / total.cast("double") * 100)
            .withColumn("volume_rank", rank)
            .withColumn("is_leader", F.col("volume_rank") == 1))


BRANCH_SHARE_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL) + """
, v AS (SELECT b.branch_id, b.branch_name, CAST(sum(t.amount) AS DECIMAL(28,2)) AS volume
        FROM ledger t JOIN accts a ON a.account_id = t.account_id JOIN branches b ON b.branch_id = a.branch_id
        GROUP BY 1, 2)
SELECT branch_id, branch_name, volume, volume::DOUBLE / (sum(volume) OVER ())::DOUBLE * 100 AS share_pct,
       CAST(rank() OVER (ORDER BY volume DESC) AS INTEGER) AS volume_rank,
       rank() OVER (ORDER BY volume DESC) = 1 AS is_leader
FROM v
"""


def peak_deposit_change(ledger: Ledger, start: str = "11:00:00", end: str = "13:00:00") -> DataFrame:
    """Midday branch-channel deposits per branch and month, with the change in
    count from the same branch's previous calendar month."""
    ts = F.col("transaction_timestamp")
    tod = F.date_format(ts, "HH:mm:ss")
    d = (ledger.tx.filter((F.col("transaction_type") == "Deposit") & (F.col("channel") == "Branch")
                          & (tod >= start) & (tod < end))
         .select("account_id", "amount", month_start(ts).alias("month")))
    acc = ledger.accounts.select("account_id", "branch_id")
    g = (d.join(acc, "account_id").join(ledger.branches.select("branch_id", "branch_name"), "branch_id")
         .groupBy("branch_id", "month", "branch_name")
         .agg(F.count("*").alias("deposit_count"), money_sum("amount").alias("deposit_volume")))
    prev = g.select("branch_id", F.add_months("month", 1).alias("month"),
                    F.col("deposit_count").alias("_prev"))
    return (g.join(prev, ["branch_id", "month"], "left")
            .select("branch_id", "month", "branch_name", "deposit_count", "deposit_volume",
                    F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), F.lit(None).cast("double"))
                    .otherwise((F.col("deposit_count") - F.col("_prev")) / F.col("_prev") * 100)
                    .alias("change_pct")))


PEAK_DEPOSIT_CHANGE_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL) + """
, g AS (SELECT b.branch_id, CAST(date_trunc('month', t.transaction_timestamp) AS DATE) AS month, b.branch_name,
               count(*) AS deposit_count, CAST(sum(t.amount) AS DECIMAL(28,2)) AS deposit_volume
        FROM ledger t JOIN accts a ON a.account_id = t.account_id JOIN branches b ON b.branch_id = a.branch_id
        WHERE t.transaction_type = 'Deposit' AND t.channel = 'Branch'
          AND CAST(t.transaction_timestamp AS TIME) >= TIME '11:00:00'
          AND CAST(t.transaction_timestamp AS TIME) < TIME '13:00:00'
        GROUP BY 1, 2, 3)
SELECT g.*, CASE WHEN p.deposit_count IS NULL THEN NULL
                 ELSE (g.deposit_count - p.deposit_count)::DOUBLE / p.deposit_count * 100 END AS change_pct
FROM g LEFT JOIN g p ON p.branch_id = g.branch_id AND p.month = g.month - INTERVAL 1 MONTH
"""


def channel_sla_breach(ledger: Ledger, limit_pct: float = 2.0) -> DataFrame:
    """Channel-days whose failure rate exceeds ``limit_pct``, with the leading
    failure reason and its share."""
    t = ledger.tx
    days = (t.groupBy("transaction_date", "channel")
            .agg(F.count("*").alias("tx_count"), count_if(F.col("status") == "Failed").alias("failed_count"))
            .withColumn("failure_rate_pct", F.col("failed_count") / F.col("tx_count") * 100)
            .filter(F.col("failure_rate_pct") > limit_pct))
    reasons = (t.filter(F.col("status") == "Failed")
               .groupBy("transaction_date", "channel", "failure_reason").agg(F.count("*").alias("n"))
               .groupBy("transaction_date", "channel")
               .agg(F.min_by(F.struct("failure_reason", "n"),
                             F.struct(-F.col("n"), F.col("failure_reason").isNull(),
                                      F.col("failure_reason"))).alias("top")))
    cond = [days["transaction_date"] == reasons["transaction_date"],
            days["channel"].eqNullSafe(reasons["channel"])]
    return (days.join(reasons, cond, "left")
            .select(days["transaction_date"], days["channel"], "tx_count", "failed_count",
                    "failure_rate_pct", F.col("top.failure_reason").alias("top_reason"),
                    (F.col("top.n") / F.col("failed_count") * 100).alias("top_reason_share_pct")))


CHANNEL_SLA_BREACH_SQL = L_CTE + """
, d AS (SELECT transaction_date, channel, count(*) AS tx_count,
               count(*) FILTER (WHERE status = 'Failed') AS failed_count,
               (count(*) FILTER (WHERE status = 'Failed'))::DOUBLE / count(*) * 100 AS failure_rate_pct
        FROM ledger GROUP BY 1, 2),
r AS (SELECT transaction_date, channel, failure_reason, count(*) AS n FROM ledger WHERE status = 'Failed'
      GROUP BY 1, 2, 3
      QUALIFY row_number() OVER (PARTITION BY transaction_date, channel
                                 ORDER BY count(*) DESC, failure_reason ASC NULLS LAST) = 1)
SELECT d.*, r.failure_reason AS top_reason, r.n::DOUBLE / d.failed_count * 100 AS top_reason_share_pct
FROM d LEFT JOIN r ON r.transaction_date = d.transaction_date AND r.channel IS NOT DISTINCT FROM d.channel
WHERE d.failure_rate_pct > 2
"""


def insufficient_funds_trend(ledger: Ledger) -> DataFrame:
    """Retail failed transactions per day of month and the Insufficient Funds share."""
    f = ledger.tx.filter((F.col("customer_segment") == "Retail") & (F.col("status") == "Failed"))
    return (f.groupBy(F.dayofmonth("transaction_timestamp").alias("day_of_month"))
            .agg(F.count("*").alias("failed_count"),
                 count_if(F.col("failure_reason") == "Insufficient Funds").alias("insufficient_funds_count"))
            .withColumn("insufficient_share_pct", pct("insufficient_funds_count", "failed_count")))


INSUFFICIENT_FUNDS_TREND_SQL = L_CTE + f"""
SELECT CAST(day(transaction_timestamp) AS INTEGER) AS day_of_month, count(*) AS failed_count,
       count(*) FILTER (WHERE failure_reason = 'Insufficient Funds') AS insufficient_funds_count,
       {pct_sql("count(*) FILTER (WHERE failure_reason = 'Insufficient Funds')", "count(*)")} AS insufficient_share_pct
FROM ledger WHERE customer_segment = 'Retail' AND status = 'Failed' GROUP BY 1
"""


def _previous_timestamp(rows: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Add ``prev_ts``: the timestamp of the row before each row on its account,
    in (timestamp, id) order.

    Rows are windowed per (account, time bucket) so a busy account is split
    across tasks; the first row of a bucket takes the latest timestamp of the
    account's nearest earlier bucket, found on a one-row-per-bucket table.
    """
    ts = F.col("transaction_timestamp")
    b = rows.withColumn("_b", F.floor(F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))
                                      / bucket_days).cast("long"))
    local = F.lag("transaction_timestamp").over(
        Window.partitionBy("account_id", "_b").orderBy("transaction_timestamp", "transaction_id"))
    b = b.withColumn("_local_prev", local)
    last = b.groupBy("account_id", "_b").agg(F.max("transaction_timestamp").alias("_last"))
    carried = last.select("account_id", "_b", F.lag("_last").over(
        Window.partitionBy("account_id").orderBy("_b")).alias("_carry"))
    return (b.join(carried, ["account_id", "_b"])
            .withColumn("prev_ts", F.coalesce("_local_prev", "_carry"))
            .drop("_b", "_local_prev", "_carry"))


def dormant_reactivation(ledger: Ledger, silent_days: int = 180, follow_hours: int = 24,
                         wake_type: str = "International Transfer", bucket_days: int = 7) -> DataFrame:
    """Accounts silent for more than ``silent_days`` that wake with an
    international transfer, with the international total in the following
    ``follow_hours`` (inclusive).  ``bucket_days`` sets the time slices an
    account is windowed in; any width gives the same result."""
    cols = ["account_id", "transaction_id", "transaction_timestamp", "transaction_type", "amount"]
    rows = ledger.tx.select(*cols).filter(F.col("account_id").isNotNull())
    ts = F.col("transaction_timestamp")
    p = _previous_timestamp(rows, bucket_days)
    wakes = (p.filter((F.col("transaction_type") == wake_type) & F.col("prev_ts").isNotNull()
                      & (F.col("prev_ts") < ts - F.expr(f"INTERVAL {silent_days} DAYS")))
             .select("account_id", "transaction_id", ts.alias("wake_ts"),
                     F.timestamp_diff("DAY", F.col("prev_ts"), ts).cast("int").alias("silent_days")))
    follow_days = follow_hours // 24 + 1
    probes = wakes.withColumn("_d", F.explode(F.sequence(
        F.to_date("wake_ts"), F.date_add(F.to_date("wake_ts"), follow_days))))
    intl = (rows.filter(F.col("transaction_type") == wake_type)
            .select(F.col("account_id").alias("_acct"), F.to_date(ts).alias("_d"),
                    ts.alias("_ts"), F.col("amount").alias("_amt")))
    j = probes.join(intl, (probes["account_id"] == intl["_acct"]) & (probes["_d"] == intl["_d"]))
    j = j.filter((F.col("_ts") >= F.col("wake_ts"))
                 & (F.col("_ts") <= F.col("wake_ts") + F.expr(f"INTERVAL {follow_hours} HOURS")))
    totals = j.groupBy("transaction_id").agg(money_sum("_amt").alias("intl_total_24h"))
    return (wakes.join(totals, "transaction_id", "left")
            .select("account_id", "transaction_id", "wake_ts", "silent_days",
                    F.coalesce("intl_total_24h", F.lit(0)).cast("decimal(28,2)").alias("intl_total_24h")))


DORMANT_REACTIVATION_SQL = L_CTE + """
, o AS (SELECT account_id, transaction_id, transaction_timestamp, transaction_type, amount,
               lag(transaction_timestamp) OVER (PARTITION BY account_id
                                                ORDER BY transaction_timestamp, transaction_id) AS prev_ts
        FROM ledger WHERE account_id IS NOT NULL),
w AS (SELECT * FROM o WHERE transaction_type = 'International Transfer' AND prev_ts IS NOT NULL
        AND prev_ts < transaction_timestamp - INTERVAL 180 DAY)
SELECT w.account_id, w.transaction_id, w.transaction_timestamp AS wake_ts,
       CAST(floor(epoch(w.transaction_timestamp - w.prev_ts) / 86400) AS INTEGER) AS silent_days,
       CAST((SELECT coalesce(sum(x.amount), 0) FROM o x
             WHERE x.account_id = w.account_id AND x.transaction_type = 'International Transfer'
               AND x.transaction_timestamp BETWEEN w.transaction_timestamp
                                               AND w.transaction_timestamp + INTERVAL 24 HOUR)
            AS DECIMAL(28,2)) AS intl_total_24h
FROM w
"""


def alert_resolution_times(ledger: Ledger) -> DataFrame:
    """Case handling speed: per rule, risk level and analyst, resolved alerts and
    the mean and longest hours from flag to resolution (resolved alerts only)."""
    a = ledger.alerts.filter(F.col("resolved_at").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("flagged_at"), F.col("resolved_at")) / 3.6e9
    return (a.groupBy("rule_id", "risk_level", "analyst_assigned")
            .agg(F.count("*").alias("resolved_alerts"), F.avg(hours).alias("mean_hours"),
                 F.max(hours).alias("max_hours")))


ALERT_RESOLUTION_TIMES_SQL = A_CTE + """
SELECT rule_id, risk_level, analyst_assigned, count(*) AS resolved_alerts,
       avg(epoch_us(resolved_at) - epoch_us(flagged_at)) / 3.6e9 AS mean_hours,
       max(epoch_us(resolved_at) - epoch_us(flagged_at)) / 3.6e9 AS max_hours
FROM alerts WHERE resolved_at IS NOT NULL GROUP BY ALL
"""


def alert_rule_combinations(ledger: Ledger) -> DataFrame:
    """How often each exact set of rules fires together on one transaction
    (stored alerts of both packs), to see how the two rule packs overlap."""
    per_tx = (ledger.alerts.filter(F.col("transaction_id").isNotNull())
              .groupBy("transaction_id")
              .agg(F.array_sort(F.collect_set("rule_id")).alias("rule_ids")))
    return (per_tx.groupBy("rule_ids")
            .agg(F.count("*").alias("transactions"))
            .withColumn("rules", F.size("rule_ids")))


ALERT_RULE_COMBINATIONS_SQL = A_CTE + """
, t AS (SELECT transaction_id, list_sort(list_distinct(list(rule_id))) AS rule_ids
        FROM alerts WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT rule_ids, count(*) AS transactions, len(rule_ids) AS rules FROM t GROUP BY rule_ids
"""


# Age bands of open alerts, in days since flagged (lower edges inclusive).
BACKLOG_BANDS = [(0, "0-1 days"), (2, "2-7 days"), (8, "8-30 days"), (31, "31-90 days"), (91, "over 90 days")]


def alert_backlog_aging(ledger: Ledger) -> DataFrame:
    """Open alerts (Pending Review, Under Investigation) per age band and risk
    level, age being whole days from flagging to the latest flag time."""
    a = ledger.alerts
    as_of = a.agg(F.max("flagged_at")).scalar()
    open_ = a.filter(F.col("status").isin("Pending Review", "Under Investigation"))
    age = F.timestamp_diff("DAY", F.col("flagged_at"), as_of)
    band = F.lit(BACKLOG_BANDS[0][1])
    for lo, name in BACKLOG_BANDS[1:]:
        band = F.when(age >= lo, F.lit(name)).otherwise(band)
    return (open_.groupBy(band.alias("age_band"), "risk_level")
            .agg(F.count("*").alias("open_alerts"), money_sum("amount").alias("open_amount")))


ALERT_BACKLOG_AGING_SQL = A_CTE + """
, m AS (SELECT max(flagged_at) AS as_of FROM alerts),
o AS (SELECT f.*, date_diff('day', f.flagged_at, m.as_of)
                  - CASE WHEN f.flagged_at + INTERVAL (date_diff('day', f.flagged_at, m.as_of)) DAY > m.as_of
                         THEN 1 ELSE 0 END AS age
      FROM alerts f, m WHERE f.status IN ('Pending Review', 'Under Investigation'))
SELECT CASE WHEN age >= 91 THEN 'over 90 days' WHEN age >= 31 THEN '31-90 days' WHEN age >= 8 THEN '8-30 days'
            WHEN age >= 2 THEN '2-7 days' ELSE '0-1 days' END AS age_band,
       risk_level, count(*) AS open_alerts, CAST(sum(amount) AS DECIMAL(28,2)) AS open_amount
FROM o GROUP BY ALL
"""


def analyst_workload(ledger: Ledger) -> DataFrame:
    """Open alerts per assigned analyst and risk level, with the whole days from the
    oldest one to the latest flag time; alerts without an analyst are a group too."""
    a = ledger.alerts
    as_of = a.agg(F.max("flagged_at")).scalar()
    closed = F.coalesce(F.col("status").isin("Cleared", "Reported to FinCEN"), F.lit(False))
    return (a.filter(~closed).groupBy("analyst_assigned", "risk_level")
            .agg(F.count("*").alias("open_alerts"), F.min("flagged_at").alias("_oldest"))
            .select("analyst_assigned", "risk_level", "open_alerts",
                    F.timestamp_diff("DAY", F.col("_oldest"), as_of).cast("int").alias("oldest_age_days")))


ANALYST_WORKLOAD_SQL = A_CTE + """
, m AS (SELECT max(flagged_at) AS as_of FROM alerts)
SELECT analyst_assigned, risk_level, count(*) AS open_alerts,
       CAST(floor((epoch_us(any_value(m.as_of)) - epoch_us(min(flagged_at))) / 86400000000) AS INTEGER) AS oldest_age_days
FROM alerts, m WHERE status IS NULL OR status NOT IN ('Cleared', 'Reported to FinCEN')
GROUP BY analyst_assigned, risk_level
"""


#: Cash of one day above this amount has to be reported.
CASH_REPORT_LIMIT = 10000


def currency_transaction_reports(ledger: Ledger) -> DataFrame:
    """Customers and days whose cash in or cash out exceeds the reporting limit, added
    up over all accounts of a customer so that splitting does not hide it."""
    cash = ledger.tx.filter(((F.col("payment_method") == "Cash") | (F.col("transaction_type") == "ATM Withdrawal"))
                            & ~F.coalesce(F.col("status") == "Failed", F.lit(False)))
    owners = ledger.accounts.select("account_id", "customer_id").filter(F.col("customer_id").isNotNull())
    deposit = F.coalesce(F.col("transaction_type") == "Deposit", F.lit(False))
    # one row for each account and day first, so that a busy account is combined before the join
    daily = cash.groupBy("account_id", "transaction_date").agg(
        money_sum(F.when(deposit, F.col("amount")).otherwise(0)).alias("cash_in"),
        money_sum(F.when(~deposit, F.col("amount")).otherwise(0)).alias("cash_out"), F.count("*").alias("n"))
    return (daily.join(owners, "account_id").groupBy("customer_id", "transaction_date")
            .agg(money_sum("cash_in").alias("cash_in"), money_sum("cash_out").alias("cash_out"),
                 F.sum("n").alias("cash_transactions"), F.count("*").alias("accounts_used"))
            .filter((F.col("cash_in") > CASH_REPORT_LIMIT) | (F.col("cash_out") > CASH_REPORT_LIMIT)))


CURRENCY_TRANSACTION_REPORTS_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL) + """
SELECT a.customer_id, l.transaction_date,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.transaction_type = 'Deposit'), 0) AS DECIMAL(28,2)) AS cash_in,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.transaction_type IS DISTINCT FROM 'Deposit'), 0) AS DECIMAL(28,2))
         AS cash_out,
       count(*) AS cash_transactions, count(DISTINCT l.account_id) AS accounts_used
FROM ledger l JOIN accts a USING (account_id)
WHERE (l.payment_method = 'Cash' OR l.transaction_type = 'ATM Withdrawal')
  AND l.status IS DISTINCT FROM 'Failed' AND a.customer_id IS NOT NULL
GROUP BY 1, 2 HAVING cash_in > 10000 OR cash_out > 10000
"""
