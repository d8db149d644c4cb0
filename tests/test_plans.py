"""Plan shape: no Python UDFs and no cartesian products in any batch job."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens import jobs
from ledgerlens.streaming import alerts

WRITING = {"load_ledger_snapshot", "ingest_transaction_feed", "monitor_alerts", "screening_alerts",
           "export_global_kpis_json", "export_ledger_csv", "export_alerts_to_database",
           "stream_row_rule_alerts", "stream_velocity_alerts", "stream_daily_operations",
           "stream_feed_quarantine", "dataset_health", "deploy_reporting_views",
           "alert_triage_model", "transfer_network_components", "customer_value_map"}
BATCH = sorted(n for n, f in vars(jobs).items()
               if callable(f) and getattr(f, "__module__", "") == "ledgerlens.jobs" and n not in WRITING)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH)
def test_plan_has_no_udf_or_cartesian_product(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name}: {bad}"


def test_ledger_scan_prunes_columns(spark):
    text = plan_text(jobs.daily_stats(spark, data_dir("sf0.001")))
    read = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "notes" not in read and "merchant_name" not in read


@pytest.mark.parametrize("name", ["monitor_alerts_report", "reconcile_monitor_alerts"])
def test_one_account_meets_its_status_in_several_tasks(spark, name):
    """One account may hold a tenth of the ledger, so account_id alone must not deal out transactions."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # the accounts themselves are made distinct that way
    assert len(re.findall(r"hashpartitioning\(account_id#\d+, \d+\)", text)) == 1


@pytest.mark.parametrize("name", ["monitor_alerts_report", "reconcile_monitor_alerts"])
def test_both_window_rules_share_one_sort(spark, name):
    """Each sort holds all rows of its task in memory."""
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Arguments: \[account_id#\d+ ASC NULLS FIRST, _bucket#", text)) == 1


def test_velocity_stream_spreads_one_account(spark):
    """One account may hold a tenth of the ledger, so its bursts are sought in groups of account and days."""
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/bank_transactions.parquet").withColumn("batch_id", F.lit(0))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(alerts.judged_accounts(stored, 0))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"hashpartitioning\(account_id#\d+, _bucket#", text)


def test_rejected_rows_shuffles_few_columns(spark):
    """Whether a row is rejected on its own is settled before it meets other tables."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.rejected_rows(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\nInput \[(\d+)\]", text)
    assert shuffled and max(map(int, shuffled)) <= 5



def test_triage_scores_stored_features(spark):
    """Ordering the review queue must not join alerts to the ledger again."""
    assert "bank_transactions" not in plan_text(jobs.alert_triage_model(spark, data_dir("sf0.001")))
