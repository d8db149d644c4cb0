"""Screening rule pack: eight rules (RULE-001 .. RULE-008) with scored alerts.

Row rules are evaluated together in one projection; the structuring and
failure-burst rules use the ``burst_members`` kernel and the daily-frequency
rule a per-(account, date) count.  Hits are scored, de-duplicated per
(transaction, rule) and numbered ``FLG`` + 8 digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.rules import (HIGH_RISK_CATEGORIES, HIGH_RISK_COUNTRIES, LARGE_AMOUNT,
                                        NON_ACTIVE_SNAPSHOT, SUSPICIOUS_TYPES, risk_score)
from ledgerlens.functions.sqltext import CURRENT_LEDGER_SQL, with_ctes
from ledgerlens.operators.windows import burst_members, default_bucket_seconds, interval, with_buckets
from ledgerlens.session import stored_once
from ledgerlens.sources.tables import Ledger

# Rule id, risk level and alert reason of each screening rule.
SCREENING_RULES = {
    "RULE-001": ("High", "Large cash transaction above 10,000"),
    "RULE-002": ("Critical", "Possible structuring: repeated deposits just under 10,000 within 24 hours"),
    "RULE-003": ("Medium", "Unusual frequency: 10 or more transactions on one day"),
    "RULE-004": ("High", "Suspicious transaction type"),
    "RULE-005": ("Medium", "High-risk merchant category"),
    "RULE-006": ("Low", "Failed payment burst: 3 or more failures within 1 hour"),
    "RULE-007": ("Critical", "International transfer to high-risk jurisdiction"),
    "RULE-008": ("High", "Transaction on non-active account"),
}


def _lvl(rule):
    return SCREENING_RULES[rule][0]


def row_rule_hits(tx: DataFrame) -> DataFrame:
    """Hits of the five row-level rules: (transaction columns..., rule_id, risk_level)."""
    typ = F.col("transaction_type")
    rules = [
        ("RULE-001", F.col("amount") > LARGE_AMOUNT),
        ("RULE-004", typ.isin(SUSPICIOUS_TYPES)),
        ("RULE-005", F.col("merchant_category").isin(HIGH_RISK_CATEGORIES)),
        ("RULE-007", typ.isin("International Transfer", "Suspicious")
         & F.col("destination_country").isin(HIGH_RISK_COUNTRIES)),
    ]
    if "account_status_at_tx" in tx.columns:
        rules.append(("RULE-008", F.col("account_status_at_tx").isin(NON_ACTIVE_SNAPSHOT)))
    hits = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(r).alias("rule_id"), F.lit(_lvl(r)).alias("risk_level")))
        for r, cond in rules]))
    return tx.withColumn("_h", F.explode(hits)).select("*", "_h.rule_id", "_h.risk_level").drop("_h")


def screening_row_rule_hits(ledger: Ledger) -> DataFrame:
    """Row-rule hits with their level and risk score."""
    h = row_rule_hits(ledger.tx)
    return h.select("transaction_id", "account_id", "rule_id", "risk_level",
                    risk_score(F.col("risk_level"), F.col("amount"), F.col("customer_segment"))
                    .alias("risk_score"))


SCREENING_ROW_RULE_HITS_SQL = with_ctes(CURRENT_LEDGER_SQL) + """
, h AS (
  SELECT transaction_id, account_id, 'RULE-001' AS rule_id, 'High' AS risk_level, amount, customer_segment
  FROM ledger WHERE amount > 10000
  UNION ALL SELECT transaction_id, account_id, 'RULE-004', 'High', amount, customer_segment FROM ledger
  WHERE transaction_type IN ('Suspicious', 'Rapid Transfer Burst')
  UNION ALL SELECT transaction_id, account_id, 'RULE-005', 'Medium', amount, customer_segment FROM ledger
  WHERE merchant_category IN ('Gambling', 'Crypto Exchange', 'Money Services Business', 'Pawn Shop')
  UNION ALL SELECT transaction_id, account_id, 'RULE-007', 'Critical', amount, customer_segment FROM ledger
  WHERE transaction_type IN ('International Transfer', 'Suspicious')
    AND destination_country IN ('Cuba', 'Iran', 'Libya', 'Myanmar', 'Nigeria', 'North Korea', 'Pakistan',
                                'Russia', 'Syria', 'Venezuela')
  UNION ALL SELECT transaction_id, account_id, 'RULE-008', 'High', amount, customer_segment FROM ledger
  WHERE account_status_at_tx IN ('Frozen', 'Closed', 'Inactive')),
s AS (SELECT *, least(CASE risk_level WHEN 'Low' THEN 20 WHEN 'Medium' THEN 45 WHEN 'High' THEN 70 ELSE 88 END
                      + CASE WHEN amount > 50000 THEN 8 ELSE 0 END + CASE WHEN amount > 100000 THEN 5 ELSE 0 END
                      + CASE WHEN amount > 250000 THEN 5 ELSE 0 END, 100) AS capped FROM h)
SELECT transaction_id, account_id, rule_id, risk_level,
       CAST(CASE WHEN customer_segment = 'Business' THEN greatest(capped - 5, 10) ELSE capped END AS INTEGER) AS risk_score
FROM s
"""


def structuring_members(tx: DataFrame, low=8000, high=9999, n: int = 3,
                        span_seconds: int = 24 * 3600) -> DataFrame:
    """RULE-002 candidates (Deposits within [low, high]) inside a run of ``n`` within span."""
    cand = tx.filter((F.col("transaction_type") == "Deposit")
                     & F.col("amount").between(low, high) & F.col("account_id").isNotNull())
    return burst_members(cand, n, span_seconds)


def screen_structuring(ledger: Ledger) -> DataFrame:
    """Near-threshold deposits in a run of three or more on one account within
    24 hours (RULE-002, possible structuring), each once."""
    m = structuring_members(ledger.tx.select("transaction_id", "account_id", "transaction_type",
                                             "transaction_timestamp", "amount"))
    return m.select("transaction_id", "account_id", "transaction_timestamp", "amount")


def failure_burst_members(tx: DataFrame, n: int = 3, span_seconds: int = 3600) -> DataFrame:
    """RULE-006: Failed Payment rows inside a run of ``n`` within span."""
    cand = tx.filter((F.col("transaction_type") == "Failed Payment") & F.col("account_id").isNotNull())
    return burst_members(cand, n, span_seconds)


def screen_failure_burst(ledger: Ledger) -> DataFrame:
    """Failed payments in a run of three or more on one account within one hour
    (RULE-006), each once."""
    m = failure_burst_members(ledger.tx.select("transaction_id", "account_id", "transaction_type",
                                               "transaction_timestamp"))
    return m.select("transaction_id", "account_id", "transaction_timestamp")


def daily_frequency_hits(tx: DataFrame, min_rows: int = 10) -> DataFrame:
    """RULE-003: rows of (account, stored date) groups holding at least ``min_rows``."""
    w = Window.partitionBy("account_id", "transaction_date")
    return (tx.filter(F.col("account_id").isNotNull())
            .withColumn("day_count", F.count("*").over(w))
            .filter(F.col("day_count") >= min_rows))


def screen_daily_frequency(ledger: Ledger) -> DataFrame:
    """All transactions of account-days with ten or more transactions on one
    stored date (RULE-003), with the day's count."""
    h = daily_frequency_hits(ledger.tx.select("transaction_id", "account_id", "transaction_date"))
    return h.select("transaction_id", "account_id", "transaction_date", "day_count")


def _burst_sql(filt: str, span: str, need: int) -> str:
    return with_ctes(CURRENT_LEDGER_SQL, f"""c AS (SELECT * FROM ledger WHERE account_id IS NOT NULL AND {filt})""") + f"""
SELECT DISTINCT r.transaction_id, r.account_id, r.transaction_timestamp{{extra}}
FROM c s JOIN c r ON r.account_id = s.account_id
 AND r.transaction_timestamp BETWEEN s.transaction_timestamp AND s.transaction_timestamp + INTERVAL {span}
WHERE (SELECT count(*) FROM c x WHERE x.account_id = s.account_id
         AND x.transaction_timestamp BETWEEN s.transaction_timestamp
                                         AND s.transaction_timestamp + INTERVAL {span}) >= {need}
"""


# Brute force: a window starting at some candidate s that holds >= 3 candidates
# flags every candidate inside it.
SCREEN_STRUCTURING_SQL = _burst_sql(
    "transaction_type = 'Deposit' AND amount BETWEEN 8000 AND 9999", "24 HOUR", 3).format(extra=", r.amount")
SCREEN_FAILURE_BURST_SQL = _burst_sql("transaction_type = 'Failed Payment'", "1 HOUR", 3).format(extra="")

SCREEN_DAILY_FREQUENCY_SQL = with_ctes(CURRENT_LEDGER_SQL) + """
SELECT transaction_id, account_id, transaction_date,
       count(*) OVER (PARTITION BY account_id, transaction_date) AS day_count
FROM ledger WHERE account_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY account_id, transaction_date) >= 10
"""


def screening_hits(ledger: Ledger, structuring=(8000, 9999, 3, 24 * 3600),
                   failure_burst=(3, 3600), daily_min_rows: int = 10,
                   bucket_seconds: int | None = None) -> DataFrame:
    """All eight rules' hits with the transaction columns an alert needs.

    One pass over the current ledger: rows are split into (account, time
    bucket) groups with edge copies; the structuring and failure-burst
    windows sub-partition those groups by candidate type (extra sorts, no
    extra shuffle); row rules are evaluated on the home copy of each row; the
    daily-frequency count is a second window keyed by (account, stored date).
    Each row emits an array of hits, which is exploded once.
    """
    low, high, n_s, span_s = structuring
    n_f, span_f = failure_burst
    span = max(span_s, span_f)
    ts, typ = "transaction_timestamp", F.col("transaction_type")
    cols = ["transaction_id", "account_id", "transaction_type", "transaction_date", ts, "amount",
            "customer_segment", "destination_country", "merchant_category"]
    snapshot = "account_status_at_tx" in ledger.transactions_raw.columns
    if snapshot:
        cols.append("account_status_at_tx")
    known = F.col("account_id").isNotNull()
    rows = (ledger.tx.select(*cols)
            .withColumn("_s", known & (typ == "Deposit") & F.col("amount").between(low, high))
            .withColumn("_f", known & (typ == "Failed Payment")))
    rows = with_buckets(rows, ts, span, bucket_seconds or default_bucket_seconds(span),
                       backward=True, forward=True)

    def members(flag, n, span_seconds):
        w = Window.partitionBy("account_id", "_bucket", flag).orderBy(ts, "transaction_id")
        anchor = F.coalesce(F.lead(ts, n - 1).over(w) <= F.col(ts) + interval(span_seconds), F.lit(False))
        return anchor, F.max(F.col(f"{flag}_anchor").cast("int")).over(w.rowsBetween(-(n - 1), 0)) == 1

    a_s, m_s = members("_s", n_s, span_s)
    a_f, m_f = members("_f", n_f, span_f)
    rows = (rows.withColumn("_s_anchor", a_s).withColumn("_s_member", F.col("_s") & m_s)
                .withColumn("_f_anchor", a_f).withColumn("_f_member", F.col("_f") & m_f)
                .filter(F.col("_bucket") == F.col("_home")))
    daily = Window.partitionBy("account_id", "transaction_date")
    rows = rows.withColumn("_day_count", F.when(known, F.count("*").over(daily)))

    def hit(rule, cond):
        return F.when(cond, F.struct(F.lit(rule).alias("rule_id"), F.lit(_lvl(rule)).alias("risk_level")))

    rules = [
        hit("RULE-001", F.col("amount") > LARGE_AMOUNT),
        hit("RULE-002", F.col("_s_member")),
        hit("RULE-003", F.col("_day_count") >= daily_min_rows),
        hit("RULE-004", typ.isin(SUSPICIOUS_TYPES)),
        hit("RULE-005", F.col("merchant_category").isin(HIGH_RISK_CATEGORIES)),
        hit("RULE-006", F.col("_f_member")),
        hit("RULE-007", typ.isin("International Transfer", "Suspicious")
            & F.col("destination_country").isin(HIGH_RISK_COUNTRIES)),
    ]
    if snapshot:
        rules.append(hit("RULE-008", F.col("account_status_at_tx").isin(NON_ACTIVE_SNAPSHOT)))
    keep = ["transaction_id", "account_id", ts, "amount", "customer_segment", "destination_country"]
    return (rows.select(*keep, F.explode(F.array_compact(F.array(*rules))).alias("_h"))
            .select(*keep, "_h.rule_id", "_h.risk_level"))


def dedupe_alerts(hits: DataFrame) -> DataFrame:
    """Keep the first row per (transaction_id, rule_id) by flag time, then the other columns."""
    w = Window.partitionBy("transaction_id", "rule_id").orderBy(
        "flagged_at", F.col("amount").desc_nulls_last(), "account_id")
    return hits.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") == 1).drop("_k")


def number_alerts(alerts: DataFrame, start: int | F.Column = 0) -> DataFrame:
    """Gapless ``FLG`` + 8-digit ids in rule order, then (flagged_at, transaction_id).

    Rows are numbered inside (rule, day) groups and each group is shifted by
    the size of all groups before it.  The offsets come from a table with one
    row per (rule, day), bounded by eight rules times the days in the ledger,
    so no single task ever sees every alert.
    """
    day = F.to_date("flagged_at")
    a = alerts.withColumn("_day", day)
    sizes = a.groupBy("rule_id", "_day").agg(F.count("*").alias("_size"))
    offsets = sizes.select("rule_id", "_day", (
        F.sum("_size").over(Window.orderBy("rule_id", "_day")
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.col("_size")).alias("_offset"))
    inner = Window.partitionBy("rule_id", "_day").orderBy("flagged_at", "transaction_id")
    base = start if isinstance(start, F.Column) else F.lit(start)
    seq = base + F.col("_offset") + F.row_number().over(inner)
    return (a.join(offsets, ["rule_id", "_day"])
            .withColumn("flag_id", F.format_string("FLG%08d", seq))
            .drop("_day", "_offset"))


def screening_alerts(ledger: Ledger, start: int | F.Column = 0, created_at=None) -> DataFrame:
    """Scored, de-duplicated and numbered screening alerts in the alert table's columns."""
    return screening_alerts_from_hits(screening_hits(ledger), start, created_at)


def screening_alerts_from_hits(hits: DataFrame, start: int | F.Column = 0, created_at=None) -> DataFrame:
    hits = hits.withColumn("flagged_at", F.col("transaction_timestamp"))
    reasons = F.create_map(*[x for r, (_, why) in SCREENING_RULES.items() for x in (F.lit(r), F.lit(why))])
    scored = dedupe_alerts(hits).select(
        "transaction_id", "account_id", "rule_id", reasons[F.col("rule_id")].alias("flag_reason"),
        "risk_level", risk_score(F.col("risk_level"), F.col("amount"), F.col("customer_segment"))
        .alias("risk_score"), "customer_segment", F.lit("Pending Review").alias("status"),
        F.lit(None).cast("string").alias("analyst_assigned"), "amount", "destination_country",
        "flagged_at", F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
        reasons[F.col("rule_id")].alias("notes"),
        (F.lit(created_at) if created_at is not None else F.localtimestamp()).cast("timestamp_ntz")
        .alias("created_at"))
    numbered = number_alerts(scored, start)
    return numbered.select("flag_id", *[c for c in scored.columns])


def last_alert_number(alerts: DataFrame) -> F.Column:
    """Highest number among ``FLG`` + 8-digit alert ids, 0 when none (a scalar)."""
    n = F.regexp_extract("flag_id", r"^FLG([0-9]+)$", 1)
    return alerts.agg(F.coalesce(F.max(F.when(n != "", n.cast("long"))), F.lit(0))).scalar()


def store_screening_alerts(ledger: Ledger, store_path: str) -> DataFrame:
    """Screen the ledger and append alerts for (transaction, rule) pairs the
    alert table does not hold, numbered after its highest ``FLG`` number;
    returns the appended rows."""
    from ledgerlens.plans.loading import append_alerts, stored_alerts

    held = stored_alerts(ledger.flags_raw, store_path)
    pairs = held.select("transaction_id", "rule_id").distinct()
    hits = screening_hits(ledger).join(pairs, ["transaction_id", "rule_id"], "left_anti")
    # Numbering counts the hits first and then ranks them: both must see the same rows.
    hits = stored_once(hits, "screening_hits")
    alerts = screening_alerts_from_hits(hits, start=last_alert_number(held))
    return append_alerts(alerts, ledger.flags_raw, store_path, key=("transaction_id", "rule_id"))
