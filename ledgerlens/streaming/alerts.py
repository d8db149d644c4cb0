"""Streaming monitoring: row-rule alerts and first velocity bursts.

Row rules (high value, offshore destination) run on the first-arriving
version of each transaction.  A streaming ``min`` aggregate keyed by
transaction_id keeps that version in the state store (partitioned by id,
so no key is hot); each micro-batch's updated keys are turned into alerts
and appended to the alert folder unless their flag_id is already there.

Velocity bursts need neighbouring rows, which may arrive late, and a correction
may move a row to another time or account.  Every version of a transaction is
therefore stored.  A micro-batch judges anew all accounts that any version of its
transactions names, and its verdict replaces their earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.functions.rules import LARGE_AMOUNT, OFFSHORE_COUNTRIES
from ledgerlens.operators.windows import first_burst
from ledgerlens.plans.monitoring import JOIN_SHARES
from ledgerlens.sources.tables import current_transactions
from ledgerlens.streaming.common import is_missing, latest_results, read_batches, write_batch

VELOCITY_COLUMNS = ["transaction_id", "account_id", "transaction_timestamp", "created_at", "amount"]
ROW_ALERT_COLUMNS = ["flag_id", "transaction_id", "account_id", "rule_id", "amount", "flagged_at"]


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Streaming first version per transaction_id (earliest created_at, ties to
    the lower amount), emitted in update mode whenever an id is seen."""
    first = F.min(F.struct("created_at", "amount", "account_id", "transaction_timestamp",
                           "destination_country"))
    return (stream.groupBy("transaction_id").agg(first.alias("v"))
            .select("transaction_id", "v.*"))


def row_rule_alerts(rows: DataFrame, large_amount=LARGE_AMOUNT, offshore=OFFSHORE_COUNTRIES) -> DataFrame:
    hits = F.array_compact(F.array(
        F.when(F.col("amount") > large_amount, F.lit("RULE_001")),
        F.when(F.col("destination_country").isin(offshore), F.lit("RULE_003"))))
    return (rows.select("transaction_id", "account_id", "amount", "transaction_timestamp",
                        F.explode(hits).alias("rule_id"))
            .select(F.concat(F.lit("FLG-"), "transaction_id", F.lit("-"), "rule_id").alias("flag_id"),
                    "transaction_id", "account_id", "rule_id", "amount",
                    F.col("transaction_timestamp").alias("flagged_at")))


def start_row_rule_alerts(stream: DataFrame, alert_store: str, checkpoint: str):
    """Start the row-rule alert stream; returns the running query."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        alerts = row_rule_alerts(batch)
        try:
            held = spark.read.schema(alerts.schema).parquet(alert_store).filter(F.col("batch_id") < batch_id).select("flag_id")
            alerts = alerts.join(held, "flag_id", "left_anti")
        except AnalysisException as error:
            if not is_missing(error):
                raise
        write_batch(alerts.dropDuplicates(["flag_id"]), alert_store, batch_id)

    return (first_arrivals(stream).writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint))


def read_row_rule_alerts(spark: SparkSession, alert_store: str) -> DataFrame:
    return spark.read.parquet(alert_store).select(*ROW_ALERT_COLUMNS)


# --------------------------------------------------------------------------- velocity
def judged_accounts(stored: DataFrame, batch_id: int, n: int = 3, span_seconds: int = 3600) -> DataFrame:
    """The first burst, or nulls, of each account that any version of a batch's transactions names.

    Transactions meet these accounts in ``JOIN_SHARES`` shares per account, as one
    account may hold a tenth of the ledger.
    """
    ids = stored.filter(F.col("batch_id") == batch_id).select("transaction_id").distinct()
    accounts = (stored.join(ids, "transaction_id", "left_semi").select("account_id")
                .filter(F.col("account_id").isNotNull()).distinct())
    shares = accounts.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SHARES - 1))))
    current = (current_transactions(stored)
               .withColumn("_share", F.pmod(F.hash("transaction_id"), F.lit(JOIN_SHARES)))
               .join(shares, ["account_id", "_share"], "left_semi"))
    return accounts.join(first_burst(current, n, span_seconds), "account_id", "left")


def start_velocity_alerts(stream: DataFrame, store: str, checkpoint: str, n: int = 3,
                          span_seconds: int = 3600):
    """Start the velocity stream.  ``store`` holds ``versions`` (all rows) and
    ``hits`` (the first burst of each account that a batch judged)."""
    versions, hits = f"{store}/versions", f"{store}/hits"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*VELOCITY_COLUMNS)
        write_batch(rows, versions, batch_id)
        stored = read_batches(batch.sparkSession, versions, rows.schema, batch_id)
        write_batch(judged_accounts(stored, batch_id, n, span_seconds), hits, batch_id)

    return stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)


def read_velocity_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Each account's first burst after all batches."""
    hits = spark.read.parquet(f"{store}/hits").select("account_id", "transaction_id", "transaction_timestamp", "batch_id")
    return latest_results(hits, "account_id").withColumnRenamed("transaction_timestamp", "alert_ts")
