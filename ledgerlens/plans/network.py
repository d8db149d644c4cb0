"""Transfer networks: accounts linked by internal transfers.

Rings of accounts that move money among themselves show up as connected
components of the graph whose edges are (account, counterparty) pairs of
ledger rows where both ends are known accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.sources.tables import Ledger


def transfer_edges(ledger: Ledger) -> DataFrame:
    """Distinct undirected links between two different known accounts."""
    known = ledger.accounts_raw.select("account_id").distinct()
    rows = (ledger.transactions_raw.select("account_id", "counterparty_account")
            .filter(F.col("account_id").isNotNull() & F.col("counterparty_account").isNotNull()
                    & (F.col("account_id") != F.col("counterparty_account"))))
    pairs = rows.select(F.least("account_id", "counterparty_account").alias("src"),
                        F.greatest("account_id", "counterparty_account").alias("dst")).distinct()
    return (pairs.join(known.withColumnRenamed("account_id", "src"), "src", "left_semi")
                 .join(known.withColumnRenamed("account_id", "dst"), "dst", "left_semi"))


def transfer_network_components(ledger: Ledger) -> DataFrame:
    """(account_id, component_id, component_size) for every linked account."""
    cc = connected_components(transfer_edges(ledger))
    sizes = cc.groupBy("component").agg(F.count("*").alias("component_size"))
    return (cc.join(sizes, "component")
            .select(F.col("vertex").alias("account_id"), F.col("component").alias("component_id"),
                    "component_size"))
