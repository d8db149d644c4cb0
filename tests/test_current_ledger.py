"""The stored current ledger: any input order, pruned reads, and equal reports."""

import pytest
from pyspark.sql import functions as F

import oracle
from conftest import data_dir
from ledgerlens import jobs
from ledgerlens.schema import TRANSACTIONS
from ledgerlens.sources import current_ledger
from ledgerlens.sources.tables import CURRENT_LEDGER, read_table

REPORTS = ("daily_stats", "segment_analysis", "branch_ranking", "customer_value_map", "dormant_reactivation",
           "monthly_measures_by_slice", "monitor_rapid_velocity")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_rows_and_months(spark, scratch, folder):
    raw = read_table(spark, data_dir(folder), "bank_transactions")
    # repeats and another order change nothing
    stored = current_ledger.store_current_ledger(raw.union(raw.limit(500)).orderBy(F.rand(5)), scratch)
    assert not oracle.diff(stored, oracle.duck(data_dir(folder)), current_ledger.STORE_CURRENT_LEDGER_SQL)
    again = current_ledger.store_current_ledger(stored, scratch)
    assert again.exceptAll(stored).count() == stored.exceptAll(again).count() == 0


def test_one_month_reads_its_own_files(spark, scratch):
    stored = current_ledger.store_current_ledger(read_table(spark, data_dir("sf0.001"), "bank_transactions"), scratch)
    month = stored.where("ledger_month = date'2024-03-01'")
    files = [r[0] for r in month.select("_metadata.file_path").distinct().collect()]
    assert files and all("ledger_month=2024-03-01" in f for f in files)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ledger_month" in plan
    with pytest.raises(FileNotFoundError):
        current_ledger.read_current_ledger(spark, f"{scratch}/nothing")


def test_reports_from_the_store(spark, scratch):
    root = data_dir("sf0.001")
    before = {name: sorted(getattr(jobs, name)(spark, root).collect(), key=str) for name in REPORTS}
    current_ledger.store_current_ledger(read_table(spark, root, "bank_transactions"), scratch)
    spark.conf.set(CURRENT_LEDGER, scratch)
    try:
        for name, rows in before.items():
            report = getattr(jobs, name)(spark, root)
            assert name == "customer_value_map" or any(scratch in f for f in report.inputFiles())
            assert sorted(report.collect(), key=str) == rows, name
    finally:
        spark.conf.unset(CURRENT_LEDGER)


def test_ties_go_by_the_other_columns(spark, scratch):
    # made-up versions that differ in late columns only; NULL is lowest
    base = {f.name: None for f in TRANSACTIONS.fields} | {"transaction_id": "T1"}
    rows = [base | {"notes": "a"}, base | {"channel": "x", "notes": None}, base | {"channel": "x", "notes": "é"},
            base | {"channel": "x", "notes": "z"}]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], TRANSACTIONS)
    assert [(r.channel, r.notes, r.ledger_month) for r in
            current_ledger.store_current_ledger(df, scratch).collect()] == [("x", "é", None)]
