"""Streaming daily operations figures and feed quarantine.

Daily figures: every version of a transaction is stored.  A micro-batch
recomputes the days that any version of its transactions names, from the
current version of each id, and replaces those days' figures.  A late correction,
also one that moves a row to another day, so replaces its earlier version everywhere.

Feed quarantine is stateless: each landed line is checked once as it
arrives and lines whose timestamp or amount cell does not parse go to a
file sink, whose commit log gives exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.functions.exprs import count_if, money_sum
from ledgerlens.plans.loading import parse_amount, parse_timestamp
from ledgerlens.sources.tables import current_transactions
from ledgerlens.streaming.common import is_missing, latest_results, read_batches, write_batch

DAILY_COLUMNS = ["transaction_id", "account_id", "transaction_date", "amount", "status", "created_at"]


def daily_figures(rows: DataFrame) -> DataFrame:
    cur = current_transactions(rows)
    return (cur.groupBy(F.col("transaction_date").alias("operation_date"))
            .agg(F.count("*").alias("daily_tx_count"), money_sum("amount").alias("daily_volume"),
                 count_if(F.col("status") == "Completed").alias("successful_tx"),
                 count_if(F.col("status") == "Failed").alias("failed_tx"),
                 F.countDistinct("account_id").alias("active_accounts")))


def start_daily_operations(stream: DataFrame, store: str, checkpoint: str):
    """Start the daily operations stream; results land in ``store/daily``."""
    versions, daily = f"{store}/versions", f"{store}/daily"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*DAILY_COLUMNS)
        write_batch(rows, versions, batch_id)
        stored = read_batches(batch.sparkSession, versions, rows.schema, batch_id)
        ids = stored.filter(F.col("batch_id") == batch_id).select("transaction_id").distinct()
        days = (stored.join(ids, "transaction_id", "left_semi")
                .select(F.col("transaction_date").alias("operation_date")).distinct())
        write_batch(days.join(daily_figures(stored), "operation_date", "left"), daily, batch_id)

    return stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)


def read_daily_operations(spark: SparkSession, store: str) -> DataFrame:
    figures = spark.read.parquet(f"{store}/daily")
    return latest_results(figures, "operation_date").select(
        "operation_date", "daily_tx_count", "daily_volume", "successful_tx", "failed_tx", "active_accounts")


def quarantine_lines(feed: DataFrame) -> DataFrame:
    """Lines whose trimmed timestamp or amount cell does not parse."""
    ts = parse_timestamp(F.trim("transaction_timestamp"))
    amount = parse_amount(F.trim("amount"))
    checked = feed.select("source_file", "line_no", ts.isNull().alias("bad_timestamp"),
                          (amount.isNull() | (amount <= 0)).alias("bad_amount"))
    return checked.filter(F.col("bad_timestamp") | F.col("bad_amount"))


def start_feed_quarantine(stream: DataFrame, out: str, checkpoint: str):
    return (quarantine_lines(stream).writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).outputMode("append"))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.parquet(out)
    except AnalysisException as error:
        if not is_missing(error) and error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], "source_file string, line_no bigint, bad_timestamp boolean, "
                                         "bad_amount boolean")


STREAM_FEED_QUARANTINE_SQL = """
WITH cells AS (SELECT source_file, line_no, trim(transaction_timestamp) AS ts, trim(amount) AS amt FROM transaction_feed),
checked AS (
  SELECT source_file, line_no,
         NOT coalesce(regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                      AND try_cast(replace(ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false) AS bad_timestamp,
         NOT coalesce(regexp_full_match(amt, '[0-9]+([.][0-9]{1,2})?') AND try_cast(amt AS DECIMAL(18,2)) > 0, false)
           AS bad_amount
  FROM cells)
SELECT * FROM checked WHERE bad_timestamp OR bad_amount
"""
