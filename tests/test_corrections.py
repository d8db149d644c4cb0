"""Corrections, long chains and empty ledgers: cases built row by row."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.components import connected_components
from ledgerlens.plans import insights, measures
from ledgerlens.schema import SCHEMAS
from ledgerlens.streaming import alerts, operations


@pytest.mark.parametrize("length", [2, 300])
def test_long_chain_is_one_component(spark, length):
    """The smallest id lies at the far end from the second smallest."""
    ids = [0, *range(2, length), 1]
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(1000, 1001), (7000, 7000)], "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(ids, 0), 1000: 1000, 1001: 1000}


def ledger_rows(spark, rows):
    """Made-up transactions: (id, account, timestamp, created_at, amount, status)."""
    fields = {"transaction_id": 0, "account_id": 1, "transaction_timestamp": 2, "created_at": 3, "amount": 4, "status": 5}
    data = [tuple(r[fields[f.name]] if f.name in fields else r[2].date() if f.name == "transaction_date" else None
                  for f in SCHEMAS["bank_transactions"].fields) for r in rows]
    return spark.createDataFrame(data, SCHEMAS["bank_transactions"])


def at(day, minute):
    return dt.datetime(2024, 1, day, 12, minute)


def test_streams_follow_corrections_and_repeats(spark, scratch):
    ten = Decimal("10.00")
    burst = [(f"T{i}", "A", at(31, i), at(31, 10 + i), ten, "Completed") for i in range(3)]
    batches = [burst, burst,  # a batch that only repeats
               [("T2", "B", dt.datetime(2024, 2, 1, 9), at(31, 50), ten, "Failed")]]  # another day and account
    landing = f"{scratch}/landing"
    for i, rows in enumerate(batches):
        ledger_rows(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/b{i}")
        spark.read.parquet(f"{scratch}/b{i}").coalesce(1).write.mode("append").parquet(landing)
        for start, name in ((alerts.start_velocity_alerts, "v"), (operations.start_daily_operations, "d")):
            stream = spark.readStream.schema(SCHEMAS["bank_transactions"]).parquet(landing)
            start(stream, f"{scratch}/{name}", f"{scratch}/{name}-check").trigger(availableNow=True).start().awaitTermination()
        found = alerts.read_velocity_alerts(spark, f"{scratch}/v").collect()
        assert [r.transaction_id for r in found] == (["T2"] if i < 2 else [])
        days = {str(r.operation_date): (r.daily_tx_count, r.failed_tx)
                for r in operations.read_daily_operations(spark, f"{scratch}/d").collect()}
        assert days == ({"2024-01-31": (3, 0)} if i < 2 else {"2024-01-31": (2, 0), "2024-02-01": (1, 1)})


class OneTable:
    def __init__(self, tx):
        self.tx = tx


def test_equal_error_rates_are_nominal(spark):
    """Three days with 7 failures in 1000 each."""
    days = spark.range(3000).select(
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 3).cast("int")).alias("transaction_date"),
        F.when(F.col("id") < 21, "Failed").otherwise("Completed").alias("status"))
    assert insights.service_health_insight(OneTable(days)).first().status == "Nominal"


def test_empty_ledger_has_a_total(spark):
    rows = measures.volume_measures(OneTable(spark.createDataFrame([], SCHEMAS["bank_transactions"]))).collect()
    assert [(r.transaction_type, r.is_total, r.total_transactions, r.total_volume) for r in rows] == [
        (None, True, 0, Decimal("0.00"))]
