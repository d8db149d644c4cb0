"""Runnable jobs: each function takes a session and the folder holding the
ledger tables (``<name>.parquet``) and returns the job's DataFrame.

These are the entry points a scheduler or a notebook calls; the DataFrame
logic lives in ``ledgerlens.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import uuid

from ledgerlens.plans import (alert_history, cases, dashboards, enrich, exports, insights, loading, measures, monitoring,
                             network, quality, reported, screening, slices, statements, triage, views)
from ledgerlens.session import new_run_dir
from ledgerlens.sources import current_ledger
from ledgerlens.sources.tables import Ledger, read_table
from ledgerlens.streaming import alerts as stream_alerts
from ledgerlens.streaming import operations as stream_ops
from ledgerlens.streaming.common import table_stream


# ---------------------------------------------------------------------- monitoring


def monitor_rapid_velocity(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.monitor_rapid_velocity(Ledger.load(spark, root))


def monitor_excessive_failures(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.monitor_excessive_failures(Ledger.load(spark, root))


# ---------------------------------------------------------------------- screening


def screening_row_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    return screening.screening_row_rule_hits(Ledger.load(spark, root))


def screen_structuring(spark: SparkSession, root: str) -> DataFrame:
    return screening.screen_structuring(Ledger.load(spark, root))


def screen_daily_frequency(spark: SparkSession, root: str) -> DataFrame:
    return screening.screen_daily_frequency(Ledger.load(spark, root))


def screen_failure_burst(spark: SparkSession, root: str) -> DataFrame:
    return screening.screen_failure_burst(Ledger.load(spark, root))


# ---------------------------------------------------------------------- enrich


def derive_transaction_fields(spark: SparkSession, root: str) -> DataFrame:
    return enrich.derive_transaction_fields(Ledger.load(spark, root))


def attach_account_context(spark: SparkSession, root: str) -> DataFrame:
    return enrich.attach_account_context(Ledger.load(spark, root))


def preflag_transactions(spark: SparkSession, root: str) -> DataFrame:
    return enrich.preflag_transactions(Ledger.load(spark, root))


def annotate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return enrich.annotate_transactions(Ledger.load(spark, root))


def mark_flagged_transactions(spark: SparkSession, root: str) -> DataFrame:
    return enrich.mark_flagged_transactions(Ledger.load(spark, root))


# ---------------------------------------------------------------------- quality


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_counts(Ledger.load(spark, root))


def duplicate_key_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_counts(Ledger.load(spark, root))


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_counts(Ledger.load(spark, root))


def business_rule_warnings(spark: SparkSession, root: str) -> DataFrame:
    return quality.business_rule_warnings(Ledger.load(spark, root))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_violations(Ledger.load(spark, root))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_gate(Ledger.load(spark, root))


# ---------------------------------------------------------------------- views


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return views.customer_profile(Ledger.load(spark, root))


def risk_alerts(spark: SparkSession, root: str) -> DataFrame:
    return views.risk_alerts(Ledger.load(spark, root))


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return views.daily_stats(Ledger.load(spark, root))


def segment_profitability(spark: SparkSession, root: str) -> DataFrame:
    return views.segment_profitability(Ledger.load(spark, root))


def branch_ranking(spark: SparkSession, root: str) -> DataFrame:
    return views.branch_ranking(Ledger.load(spark, root))


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return views.peak_hours(Ledger.load(spark, root))


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.alert_summary(Ledger.load(spark, root))


def channel_usage(spark: SparkSession, root: str) -> DataFrame:
    return views.channel_usage(Ledger.load(spark, root))


def top_merchant_categories(spark: SparkSession, root: str) -> DataFrame:
    return views.top_merchant_categories(Ledger.load(spark, root))


def daily_alert_trends(spark: SparkSession, root: str) -> DataFrame:
    return views.daily_alert_trends(Ledger.load(spark, root))


def global_kpis(spark: SparkSession, root: str) -> DataFrame:
    return views.global_kpis(Ledger.load(spark, root))


def customer_risk_kpis(spark: SparkSession, root: str) -> DataFrame:
    return views.customer_risk_kpis(Ledger.load(spark, root))


def branch_compliance_kpis(spark: SparkSession, root: str) -> DataFrame:
    return views.branch_compliance_kpis(Ledger.load(spark, root))


def segment_analysis(spark: SparkSession, root: str) -> DataFrame:
    return views.segment_analysis(Ledger.load(spark, root))


def branch_performance(spark: SparkSession, root: str) -> DataFrame:
    return views.branch_performance(Ledger.load(spark, root))


def suspicious_activity(spark: SparkSession, root: str) -> DataFrame:
    return views.suspicious_activity(Ledger.load(spark, root))


def customer_transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.customer_transaction_summary(Ledger.load(spark, root))


def failure_analysis(spark: SparkSession, root: str) -> DataFrame:
    return views.failure_analysis(Ledger.load(spark, root))


def monthly_alert_trends(spark: SparkSession, root: str) -> DataFrame:
    return views.monthly_alert_trends(Ledger.load(spark, root))


def daily_operations(spark: SparkSession, root: str) -> DataFrame:
    return views.daily_operations(Ledger.load(spark, root))


# ---------------------------------------------------------------------- measures


def volume_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.volume_measures(Ledger.load(spark, root))


def active_accounts_measure(spark: SparkSession, root: str) -> DataFrame:
    return measures.active_accounts_measure(Ledger.load(spark, root))


def success_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.success_measures(Ledger.load(spark, root))


def failure_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.failure_measures(Ledger.load(spark, root))


def alert_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.alert_measures(Ledger.load(spark, root))


def critical_alerts_measure(spark: SparkSession, root: str) -> DataFrame:
    return measures.critical_alerts_measure(Ledger.load(spark, root))


def branch_activity_rank(spark: SparkSession, root: str) -> DataFrame:
    return measures.branch_activity_rank(Ledger.load(spark, root))


def alert_mom_growth(spark: SparkSession, root: str) -> DataFrame:
    return measures.alert_mom_growth(Ledger.load(spark, root))


def volume_ytd(spark: SparkSession, root: str) -> DataFrame:
    return measures.volume_ytd(Ledger.load(spark, root))


def monthly_measures_by_slice(spark: SparkSession, root: str) -> DataFrame:
    return slices.monthly_measures_by_slice(Ledger.load(spark, root))


def ledger_calendar(spark: SparkSession, root: str) -> DataFrame:
    return measures.ledger_calendar(Ledger.load(spark, root))


# ---------------------------------------------------------------------- insights


def alert_status_insight(spark: SparkSession, root: str) -> DataFrame:
    return insights.alert_status_insight(Ledger.load(spark, root))


def throughput_insight(spark: SparkSession, root: str) -> DataFrame:
    return insights.throughput_insight(Ledger.load(spark, root))


def service_health_insight(spark: SparkSession, root: str) -> DataFrame:
    return insights.service_health_insight(Ledger.load(spark, root))


def riskiest_segment_insight(spark: SparkSession, root: str) -> DataFrame:
    return insights.riskiest_segment_insight(Ledger.load(spark, root))


def executive_insights(spark: SparkSession, root: str) -> DataFrame:
    return insights.executive_insights(Ledger.load(spark, root))


# ---------------------------------------------------------------------- dashboards


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.executive_kpis(Ledger.load(spark, root))


def monthly_volume_success(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.monthly_volume_success(Ledger.load(spark, root))


def geo_volume_risk(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.geo_volume_risk(Ledger.load(spark, root))


def alert_sparkline(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.alert_sparkline(Ledger.load(spark, root))


def kpi_yoy(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.kpi_yoy(Ledger.load(spark, root))


def operations_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.operations_kpis(Ledger.load(spark, root))


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.weekday_hour_heatmap(Ledger.load(spark, root))


def failure_reason_mix(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.failure_reason_mix(Ledger.load(spark, root))


def channel_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.channel_daily_volume(Ledger.load(spark, root))


def compliance_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.compliance_kpis(Ledger.load(spark, root))


def rule_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.rule_breakdown(Ledger.load(spark, root))


def segment_risk_exposure(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.segment_risk_exposure(Ledger.load(spark, root))


def investigation_queue(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.investigation_queue(Ledger.load(spark, root))


def customer_kpis(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.customer_kpis(Ledger.load(spark, root))


def segment_growth(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.segment_growth(Ledger.load(spark, root))


def customer_value_map(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.customer_value_map(Ledger.load(spark, root))


def category_spend(spark: SparkSession, root: str) -> DataFrame:
    return views.category_spend(Ledger.load(spark, root))


def demographic_slices(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.demographic_slices(Ledger.load(spark, root))


def volume_surge(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.volume_surge(Ledger.load(spark, root))


def weekend_channel_shift(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.weekend_channel_shift(Ledger.load(spark, root))


def recent_alert_spike(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.recent_alert_spike(Ledger.load(spark, root))


def dormant_reactivation(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.dormant_reactivation(Ledger.load(spark, root))


def branch_share(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.branch_share(Ledger.load(spark, root))


def peak_deposit_change(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.peak_deposit_change(Ledger.load(spark, root))


def channel_sla_breach(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.channel_sla_breach(Ledger.load(spark, root))


def insufficient_funds_trend(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.insufficient_funds_trend(Ledger.load(spark, root))


def dataset_health(spark: SparkSession, root: str) -> DataFrame:
    return quality.dataset_health(spark, root)


def monitor_alerts_report(spark: SparkSession, root: str) -> DataFrame:
    """Every monitoring hit as an alert row, without storing it."""
    return monitoring.monitor_alerts(Ledger.load(spark, root))


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return measures.approx_daily_active_accounts(Ledger.load(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return measures.approx_amount_quantiles(Ledger.load(spark, root))


def transfer_network_components(spark: SparkSession, root: str) -> DataFrame:
    return network.transfer_network_components(Ledger.load(spark, root))


# ---------------------------------------------------------------------- loads, stores and exports
# Jobs that write put their output in a fresh folder below the session's
# shared checkpoint folder (spark.checkpoint.dir).


def load_ledger_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Reload the five tables as a new warehouse version and reconcile row counts."""
    return loading.load_ledger_snapshot(spark, root, new_run_dir(spark, "warehouse"))


def store_current_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Settle the ledger once and store it by month."""
    return current_ledger.store_current_ledger(read_table(spark, root, "bank_transactions"),
                                               new_run_dir(spark, "current_ledger"))


def ingest_transaction_feed(spark: SparkSession, root: str) -> DataFrame:
    """Parse the landed feed, quarantine bad lines and append new transactions."""
    run = new_run_dir(spark, "feed_ingest")
    return loading.ingest_transaction_feed(
        read_table(spark, root, "transaction_feed"), read_table(spark, root, "accounts"),
        read_table(spark, root, "bank_transactions"), f"{run}/work", f"{run}/bank_transactions_appended")


def monitor_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Store new monitoring alerts and return every hit (stored before or not)."""
    ledger = Ledger.load(spark, root)
    rows = monitoring.monitor_alert_rows(monitoring.monitor_hits(ledger))
    # The rules run once: their hits are stored, then compared with the alert table.
    found = new_run_dir(spark, "monitor_hits")
    rows.write.parquet(found)
    hits = spark.read.schema(rows.schema).parquet(found)
    loading.append_alerts(hits, ledger.flags_raw, new_run_dir(spark, "alert_store"))
    return hits.select(*monitoring.ALERT_COLUMNS)


def monitor_monthly_runs(spark: SparkSession, root: str) -> DataFrame:
    """Monitor the ledger month by month as it arrived, with one alert store for all runs."""
    return alert_history.monitor_monthly_runs(Ledger.load(spark, root), new_run_dir(spark, "alert_store"))


def reconcile_monitor_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alert_history.reconcile_monitor_alerts(Ledger.load(spark, root))


def screening_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Store new screening alerts and return the rows appended."""
    return screening.store_screening_alerts(Ledger.load(spark, root), new_run_dir(spark, "alert_store"))


def export_global_kpis_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the headline KPI row as a JSON document."""
    return exports.export_global_kpis_json(Ledger.load(spark, root),
                                           new_run_dir(spark, "exports") + "/global_kpis")


def export_ledger_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export ledger and alerts as headed CSV; returns the ledger file as text."""
    return exports.export_ledger_csv(Ledger.load(spark, root), new_run_dir(spark, "exports"))


def export_alerts_to_database(spark: SparkSession, root: str) -> DataFrame:
    """Alerts to an embedded in-memory Derby database (visible to this JVM only)."""
    url = f"jdbc:derby:memory:ledgerlens_{uuid.uuid4().hex};create=true"
    return exports.export_alerts_to_database(Ledger.load(spark, root).alerts, url)


# ---------------------------------------------------------------------- streaming
# Each job streams the table's files from the folder, processes everything
# available (trigger availableNow), and returns the final result table.


def stream_row_rule_alerts(spark: SparkSession, root: str) -> DataFrame:
    """High-value and offshore alerts raised continuously from the arriving
    ledger, each flag_id once across restarts."""
    run = new_run_dir(spark, "stream_row_rules")
    q = stream_alerts.start_row_rule_alerts(table_stream(spark, root, "bank_transactions"),
                                            f"{run}/alerts", f"{run}/checkpoint")
    q.trigger(availableNow=True).start().awaitTermination()
    return stream_alerts.read_row_rule_alerts(spark, f"{run}/alerts")


def stream_velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each account's first three-in-an-hour burst, kept current as rows arrive late."""
    run = new_run_dir(spark, "stream_velocity")
    q = stream_alerts.start_velocity_alerts(table_stream(spark, root, "bank_transactions"),
                                            f"{run}/state", f"{run}/checkpoint")
    q.trigger(availableNow=True).start().awaitTermination()
    return stream_alerts.read_velocity_alerts(spark, f"{run}/state")


def stream_daily_operations(spark: SparkSession, root: str) -> DataFrame:
    """Per-day transaction figures maintained from the arriving ledger; late
    corrections replace earlier versions."""
    run = new_run_dir(spark, "stream_daily_operations")
    q = stream_ops.start_daily_operations(table_stream(spark, root, "bank_transactions"),
                                          f"{run}/state", f"{run}/checkpoint")
    q.trigger(availableNow=True).start().awaitTermination()
    return stream_ops.read_daily_operations(spark, f"{run}/state")


def stream_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed lines whose timestamp or amount does not parse, routed to
    quarantine as they arrive."""
    run = new_run_dir(spark, "stream_feed_quarantine")
    q = stream_ops.start_feed_quarantine(table_stream(spark, root, "transaction_feed"),
                                         f"{run}/quarantine", f"{run}/checkpoint")
    q.trigger(availableNow=True).start().awaitTermination()
    return stream_ops.read_quarantine(spark, f"{run}/quarantine")


def alert_triage_model(spark: SparkSession, root: str) -> DataFrame:
    return triage.alert_triage_model(Ledger.load(spark, root))


def deploy_reporting_views(spark: SparkSession, root: str) -> DataFrame:
    return views.deploy_reporting_views(Ledger.load(spark, root))


def alert_resolution_times(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.alert_resolution_times(Ledger.load(spark, root))


def alert_rule_combinations(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.alert_rule_combinations(Ledger.load(spark, root))


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.rejected_rows(Ledger.load(spark, root))


def alert_backlog_aging(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.alert_backlog_aging(Ledger.load(spark, root))


def analyst_workload(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.analyst_workload(Ledger.load(spark, root))


def currency_transaction_reports(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.currency_transaction_reports(Ledger.load(spark, root))


def case_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    return cases.case_status_timeline(read_table(spark, root, "case_history"))


def analyst_throughput(spark: SparkSession, root: str) -> DataFrame:
    return cases.analyst_throughput(read_table(spark, root, "case_history"))


def sync_case_status(spark: SparkSession, root: str) -> DataFrame:
    """Bring the alert table up to date from the log of case changes."""
    return cases.sync_case_status(read_table(spark, root, "compliance_flags"), read_table(spark, root, "case_history"),
                                  new_run_dir(spark, "warehouse"))


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    """Roll all balances forward month by month and store them."""
    return statements.account_statements(Ledger.load(spark, root), new_run_dir(spark, "warehouse"))


def regulator_case_files(spark: SparkSession, root: str) -> DataFrame:
    """Write a JSON document for each customer with reported alerts."""
    return reported.regulator_case_files(Ledger.load(spark, root), read_table(spark, root, "case_history"),
                                         new_run_dir(spark, "exports"))


def trace_reported_funds(spark: SparkSession, root: str) -> DataFrame:
    return reported.trace_reported_funds(Ledger.load(spark, root), read_table(spark, root, "case_history"))


def backtest_monitoring_rules(spark: SparkSession, root: str) -> DataFrame:
    return reported.backtest_monitoring_rules(Ledger.load(spark, root), read_table(spark, root, "case_history"))
