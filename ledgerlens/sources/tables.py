"""Reading the ledger tables and the current view of each one.

The stored tables are append-only and dirty: a transaction can be re-sent
with another amount and a later ``created_at``, alert and account rows can
repeat verbatim.  ``Ledger`` gathers the tables as lazy DataFrames and exposes
the de-duplicated current state that every report is defined on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.schema import SCHEMAS
from ledgerlens.sources.current_ledger import read_current_ledger

#: Session setting: the folder of a stored current ledger.
CURRENT_LEDGER = "spark.ledgerlens.currentLedger"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read one stored table (a Parquet folder or file named ``<name>.parquet``).

    Known tables are read with their declared schema, which skips footer
    inference on the driver; ``declared=False`` reads the schema the files
    carry, for structural checks.
    """
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


# Order that picks the current version of a transaction: latest arrival, then
# the higher amount, then a known account over a missing one.  The order
# names few columns on purpose: every column in it must be read by every
# report, so a longer order would defeat column pruning.
VERSION_TIEBREAK = ["account_id"]


def current_transactions(tx: DataFrame) -> DataFrame:
    """One row per transaction_id: the latest ``created_at``, ties to the higher amount.

    Planned as one hash shuffle on transaction_id with a per-key top-1
    (``WindowGroupLimit``); ids are high-cardinality, so no task is hot.
    Column pruning passes through the window, so a report that needs three
    columns reads three columns plus the ordering keys.
    """
    w = Window.partitionBy("transaction_id").orderBy(
        F.col("created_at").desc_nulls_last(), F.col("amount").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in VERSION_TIEBREAK if c in tx.columns])
    return (tx.withColumn("_version", F.row_number().over(w))
              .filter(_is_first("_version")).drop("_version"))


def _is_first(c: str):
    """``c == 1`` written so the optimizer plans no map-side top-1.

    A map-side per-key limit needs a full sort of every input split before
    the shuffle; re-sent transactions are rare, so that sort costs far more
    than the few rows it would drop."""
    return (F.col(c) - 1) == 0


def first_versions(tx: DataFrame) -> DataFrame:
    """One row per transaction_id: the earliest ``created_at``, ties to the lower amount."""
    w = Window.partitionBy("transaction_id").orderBy(
        F.col("created_at").asc_nulls_last(), F.col("amount").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in VERSION_TIEBREAK if c in tx.columns])
    return (tx.withColumn("_version", F.row_number().over(w))
              .filter(_is_first("_version")).drop("_version"))


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key for tables whose rows with equal keys are verbatim copies."""
    return df.dropDuplicates([key])


@dataclass
class Ledger:
    """The five ledger tables as stored (lazy DataFrames)."""

    branches: DataFrame
    customers: DataFrame
    accounts_raw: DataFrame
    transactions_raw: DataFrame
    flags_raw: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Ledger":
        """The tables of a folder.

        Where the session's ``spark.ledgerlens.currentLedger`` names a stored current
        ledger, reports read that instead of settling the raw table again.
        """
        ledger = cls(read_table(spark, root, "branches"),
                     read_table(spark, root, "customers"),
                     read_table(spark, root, "accounts"),
                     read_table(spark, root, "bank_transactions"),
                     read_table(spark, root, "compliance_flags"))
        store = spark.conf.get(CURRENT_LEDGER, None)
        return ledger if store is None else ledger.with_current(read_current_ledger(spark, store))

    current: DataFrame | None = None

    @cached_property
    def tx(self) -> DataFrame:
        """Current ledger: one row per transaction_id (a stored copy when given)."""
        if self.current is not None:
            return self.current
        return current_transactions(self.transactions_raw)

    def with_current(self, current: DataFrame) -> "Ledger":
        """The same tables, with the current ledger read from a stored copy
        (see ``sources.current_ledger``) instead of recomputed."""
        return Ledger(self.branches, self.customers, self.accounts_raw, self.transactions_raw,
                      self.flags_raw, current)

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per account_id (repeats are verbatim copies)."""
        return one_per_key(self.accounts_raw, "account_id")

    @cached_property
    def alerts(self) -> DataFrame:
        """One row per flag_id (repeats are verbatim copies)."""
        return one_per_key(self.flags_raw, "flag_id")
