"""The current version of every transaction, settled once and stored by month.

The ledger is append-only: transactions are sent again with corrections, and
some rows repeat.  Every report needs the current versions, and finding them
shuffles the whole ledger.  This job does it once after each load.  Reports read its
store instead of the raw table, and reports on one month read that month alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerlens.schema import TRANSACTIONS
from ledgerlens.sources.snapshots import commit, current_version, new_version, version_path

TABLE = "current_ledger"
STORED = StructType([*TRANSACTIONS.fields, StructField("ledger_month", DateType())])


def settled(transactions: DataFrame) -> DataFrame:
    """One whole row per transaction_id: the latest ``created_at``, then the higher ``amount``,
    then the row whose other values are greatest, compared in the table's column order.

    Only equal rows are left tied, so repeats and the order of the input change nothing.
    """
    names = TRANSACTIONS.fieldNames()
    first = ["created_at", "amount"]
    order = [F.desc_nulls_last(c) for c in first + [c for c in names if c not in first]]
    rank = F.row_number().over(Window.partitionBy("transaction_id").orderBy(*order))
    return transactions.select(*names, rank.alias("version")).where("version - 1 = 0").drop("version")


def store_current_ledger(transactions: DataFrame, store: str) -> DataFrame:
    """Publish the settled ledger as the newest version of ``store`` and return it read back.

    ``ledger_month`` is the first day of the month of ``transaction_date``.  Rows are dealt
    to tasks by month, busy months to several, so that files are few and large; within
    them an account's rows lie together.  Readers see the version before until all is written.
    """
    spark = transactions.sparkSession
    version = new_version()
    (settled(transactions).withColumn("ledger_month", F.trunc("transaction_date", "month"))
     .hint("rebalance", "ledger_month").sortWithinPartitions("ledger_month", "account_id", "transaction_timestamp")
     .write.partitionBy("ledger_month").parquet(version_path(store, version, TABLE)))
    commit(spark, store, version, [TABLE])
    return read_current_ledger(spark, store)


def read_current_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The newest stored ledger; a filter on ``ledger_month`` reads only those months."""
    version = current_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"no current ledger is stored under {store}")
    return spark.read.schema(STORED).parquet(version_path(store, version, TABLE))


# The same choice of rows, by the same order.
STORE_CURRENT_LEDGER_SQL = f"""
SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS ledger_month
FROM bank_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC NULLS LAST, amount DESC NULLS LAST,
  {", ".join(f"{c} DESC NULLS LAST" for c in TRANSACTIONS.fieldNames() if c not in ("created_at", "amount"))}) = 1
"""
