"""Cases reported to the regulator: their files, the money behind them, and the rules that would find them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StringType, StructField, StructType, TimestampNTZType

from ledgerlens.functions.exprs import money_sum
from ledgerlens.functions.sqltext import CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL, DISTINCT_ALERTS_SQL, with_ctes
from ledgerlens.operators.trails import follow
from ledgerlens.operators.windows import burst_sizes
from ledgerlens.plans.cases import named_status
from ledgerlens.schema import CUSTOMERS, FLAGS, TRANSACTIONS
from ledgerlens.session import stored_once
from ledgerlens.sources.snapshots import commit, new_version, version_path
from ledgerlens.sources.tables import Ledger

def _many(table: StructType, names: list[str], *more: StructField) -> ArrayType:
    return ArrayType(StructType([table[c] for c in names] + list(more)))


#: One document per customer.
CASE_FILE = StructType([
    CUSTOMERS["customer_id"], StructField("customer_name", StringType()), CUSTOMERS["kyc_status"],
    StructField("alerts", _many(FLAGS, ["flag_id", "rule_id", "account_id", "flagged_at"],
                                StructField("reported_at", TimestampNTZType()))),
    StructField("transactions", _many(TRANSACTIONS, ["transaction_id", "transaction_timestamp", "transaction_type", "amount",
                                                     "destination_country"])),
    StructField("reported_amount", DecimalType(28, 2))])
TO_THE_MICROSECOND = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def reported_alerts(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """The alerts that were reported to the regulator at any time, with ``reported_at``, the first time.

    A case that was opened again after its report still counts.
    """
    reports = (history.where(named_status() == "Reported to FinCEN")
               .groupBy("flag_id").agg(F.min("changed_at").alias("reported_at")))
    return alerts.join(reports, "flag_id")


def _sorted_by(time: str, key: str, fields: list[str]):
    """All rows of a group as an array of structs of ``fields``, by time, then key."""
    rows = F.sort_array(F.collect_list(F.struct(time, key, *[c for c in fields if c not in (time, key)])))
    return F.transform(rows, lambda r: F.struct(*[r[c].alias(c) for c in fields]))


def regulator_case_files(ledger: Ledger, history: DataFrame, target_root: str) -> DataFrame:
    """Publish one JSON document per customer with reported alerts, and return the documents read back.

    An alert belongs to the customer of its own account.  Reported alerts without a known
    customer are published beside the documents as the table ``alerts_without_customer``.
    """
    spark = history.sparkSession
    owners = ledger.accounts.select("account_id", "customer_id")
    names = ledger.customers.select("customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
                                    "kyc_status", F.lit(True).alias("known"))
    found = stored_once(reported_alerts(ledger.alerts, history)
                        .join(owners, "account_id", "left").join(names, "customer_id", "left"), "reported_alerts")
    known = found.where("known")
    alert_fields, tx_fields = (CASE_FILE[c].dataType.elementType.fieldNames() for c in ("alerts", "transactions"))
    alerts = known.groupBy("customer_id", "customer_name", "kyc_status").agg(
        _sorted_by("flagged_at", "flag_id", alert_fields).alias("alerts"))
    named = known.select("customer_id", "transaction_id").distinct()
    # The semi-join reaches the stored ledger, so only versions of these transactions are compared.
    behind = (ledger.tx.join(named, "transaction_id", "left_semi").join(named, "transaction_id").groupBy("customer_id")
              .agg(_sorted_by("transaction_timestamp", "transaction_id", tx_fields).alias("transactions"),
                   money_sum("amount").alias("reported_amount")))
    empty = {"transactions": F.array(), "reported_amount": F.lit(0)}
    files = alerts.join(behind, "customer_id", "left").select(
        *[F.coalesce(f.name, empty[f.name].cast(f.dataType)).alias(f.name) if f.name in empty else f.name for f in CASE_FILE])

    version = new_version()
    path = version_path(target_root, version, "case_files")
    files.write.option("timestampNTZFormat", TO_THE_MICROSECOND).json(path, ignoreNullFields=False)
    (found.where("known is null").select(*ledger.alerts.columns, "reported_at", "customer_id")
     .write.parquet(version_path(target_root, version, "alerts_without_customer")))
    commit(spark, target_root, version, ["case_files", "alerts_without_customer"])
    return spark.read.schema(CASE_FILE).option("timestampNTZFormat", TO_THE_MICROSECOND).json(path)


def trace_reported_funds(ledger: Ledger, history: DataFrame, days: int = 30) -> DataFrame:
    """Transfers between the bank's accounts that pass on money of reported transfers.

    Reported transfers have 0 ``hops``.  A later transfer is on the trail if its sender
    received one on the trail in the ``days`` before it, however long the trail is by then.
    """
    known = ledger.accounts_raw.select("account_id").distinct()
    transfers = (ledger.tx.where("status = 'Completed' and account_id <> counterparty_account")
                 .select(F.col("transaction_id").alias("id"), F.col("account_id").alias("sender"),
                         F.col("counterparty_account").alias("receiver"), F.col("transaction_timestamp").alias("at"))
                 .join(known.withColumnRenamed("account_id", "sender"), "sender", "left_semi")
                 .join(known.withColumnRenamed("account_id", "receiver"), "receiver", "left_semi"))
    reported = reported_alerts(ledger.flags_raw, history).select(F.col("transaction_id").alias("id"))
    return follow(transfers, reported, days * 24 * 3600).select(
        F.col("id").alias("transaction_id"), "sender", "receiver", F.col("at").alias("transaction_timestamp"), "hops")


def backtest_monitoring_rules(ledger: Ledger, history: DataFrame, amounts=(5000, 10000, 20000, 50000),
                              velocity=(2, 3, 4, 5), failures=(3, 4, 5, 6)) -> DataFrame:
    """What three monitoring rules would find with other limits: one row per rule and limit.

    The rules are those for high amounts (``amounts`` exceeded), for so many transactions within an hour
    (``velocity``) and for so many failed ones within a day (``failures``); the last two raise
    one alert per account.  ``reported_accounts`` are those hit accounts that have a reported alert.
    All limits of a rule are tried in one pass that leaves one row per account.
    """
    tx = stored_once(ledger.tx.select("account_id", "transaction_id", "transaction_timestamp", "amount", "status"), "backtest")
    large = tx.groupBy("account_id").agg(*[F.count_if(F.col("amount") > n).alias(f"size_{n}") for n in amounts])
    passes = [("RULE_001", amounts, large), ("RULE_002", velocity, burst_sizes(tx, velocity, 3600)),
              ("RULE_005", failures, burst_sizes(tx.where("status = 'Failed'"), failures, 24 * 3600))]
    columns = "rule_id string, setting int, account_id string, alerts bigint"
    # A row without alerts for each limit, so that one that finds nothing is listed too.
    hits = ledger.tx.sparkSession.createDataFrame([(rule, n, None, 0) for rule, limits, _ in passes for n in limits], columns)
    for rule, limits, found in passes:
        each = F.explode(F.array(*[F.struct(F.lit(n).alias("setting"), F.col(f"size_{n}").cast("long").alias("alerts"))
                                   for n in limits])).alias("hit")
        hits = hits.unionByName(found.select(F.lit(rule).alias("rule_id"), "account_id", each)
                                .select("rule_id", "account_id", "hit.*").where("alerts > 0"))
    reported = reported_alerts(ledger.flags_raw, history).select("account_id", F.lit(1).alias("reported")).distinct()
    return (hits.join(reported, "account_id", "left").groupBy("rule_id", "setting")
            .agg(F.sum("alerts").alias("alerts"), F.count("account_id").alias("accounts"),
                 F.count("reported").alias("reported_accounts")))


_REPORTS = """reports AS (
  SELECT flag_id, min(changed_at) AS reported_at FROM case_history
  WHERE lower(trim(new_status, ' ')) = 'reported to fincen' GROUP BY flag_id)"""

REGULATOR_CASE_FILES_SQL = with_ctes(CURRENT_LEDGER_SQL, DISTINCT_ACCOUNTS_SQL, DISTINCT_ALERTS_SQL, _REPORTS, """found AS (
  SELECT c.customer_id, f.*, r.reported_at FROM alerts f JOIN reports r USING (flag_id)
  JOIN accts a ON a.account_id = f.account_id JOIN customers c ON c.customer_id = a.customer_id)""", """behind AS (
  SELECT n.customer_id, sum(amount) AS reported_amount,
         list((l.transaction_id, transaction_timestamp, transaction_type, amount, destination_country)
              ORDER BY transaction_timestamp, l.transaction_id) AS transactions
  FROM (SELECT DISTINCT customer_id, transaction_id FROM found) n JOIN ledger l USING (transaction_id) GROUP BY ALL)""") + """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.kyc_status,
       (SELECT list((flag_id, rule_id, account_id, flagged_at, reported_at) ORDER BY flagged_at, flag_id)
        FROM found f WHERE f.customer_id = c.customer_id) AS alerts,
       coalesce(b.transactions, []) AS transactions, coalesce(b.reported_amount, 0) AS reported_amount
FROM customers c LEFT JOIN behind b USING (customer_id) WHERE c.customer_id IN (SELECT customer_id FROM found)
"""

# Every path is walked; the shortest one counts.
TRACE_REPORTED_FUNDS_SQL = with_ctes(CURRENT_LEDGER_SQL, _REPORTS, """transfers AS (
  SELECT transaction_id, account_id AS sender, counterparty_account AS receiver, transaction_timestamp,
         transaction_id IN (SELECT transaction_id FROM compliance_flags JOIN reports USING (flag_id)
                            WHERE transaction_id IS NOT NULL) AS reported
  FROM ledger WHERE status = 'Completed' AND account_id <> counterparty_account
    AND account_id IN (SELECT account_id FROM accounts) AND counterparty_account IN (SELECT account_id FROM accounts))""",
                                     """trail AS (
  SELECT *, 0 AS hops FROM transfers WHERE reported
  UNION
  SELECT n.*, p.hops + 1 FROM trail p JOIN transfers n ON n.sender = p.receiver AND NOT n.reported
    AND n.transaction_timestamp > p.transaction_timestamp
    AND n.transaction_timestamp <= p.transaction_timestamp + INTERVAL 720 HOUR)""").replace("WITH", "WITH RECURSIVE", 1) + """
SELECT transaction_id, sender, receiver, transaction_timestamp, min(hops) AS hops FROM trail GROUP BY ALL
"""


def _replayed(rule: str, setting: int, condition: str, hours: int) -> str:
    """One limit of a burst rule, by looking back in each account's whole history."""
    return f"""SELECT '{rule}' AS rule_id, {setting} AS setting, account_id FROM (
  SELECT account_id, transaction_timestamp - lag(transaction_timestamp, {setting - 1})
         OVER (PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id) AS gap
  FROM ledger WHERE account_id IS NOT NULL AND {condition}) WHERE gap <= INTERVAL {hours} HOUR GROUP BY account_id"""


BACKTEST_MONITORING_RULES_SQL = with_ctes(CURRENT_LEDGER_SQL, _REPORTS, "hits AS (" + "\nUNION ALL ".join(
    [f"SELECT 'RULE_001' AS rule_id, {n} AS setting, account_id FROM ledger WHERE amount > {n}" for n in (5000, 10000, 20000, 50000)]
    + [_replayed("RULE_002", n, "true", 1) for n in (2, 3, 4, 5)]
    + [_replayed("RULE_005", n, "status = 'Failed'", 24) for n in (3, 4, 5, 6)]) + ")", """settings AS (
  SELECT 'RULE_001' AS rule_id, unnest([5000, 10000, 20000, 50000]) AS setting
  UNION ALL SELECT 'RULE_002', unnest([2, 3, 4, 5]) UNION ALL SELECT 'RULE_005', unnest([3, 4, 5, 6]))""") + """
SELECT s.rule_id, s.setting, count(h.rule_id) AS alerts, count(DISTINCT h.account_id) AS accounts,
       count(DISTINCT h.account_id) FILTER (WHERE h.account_id IN (
         SELECT account_id FROM compliance_flags JOIN reports USING (flag_id) WHERE account_id IS NOT NULL)) AS reported_accounts
FROM settings s LEFT JOIN hits h ON h.rule_id = s.rule_id AND h.setting = s.setting GROUP BY ALL
"""
