"""Case handling from the log of changes, and all reasons for rejected rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import oracle
from conftest import data_dir
from ledgerlens.plans import cases, quality
from ledgerlens.schema import CASE_HISTORY, FLAGS
from ledgerlens.sources.snapshots import read_current
from ledgerlens.sources.tables import Ledger, read_table


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


# made-up events: id, alert, time, status, analyst, arrival
EVENTS = [
    (1, "F1", day(1), "Pending Review", None, day(9)), (2, "F1", day(2), " under investigation", "Ann", day(2)),
    (3, "F1", day(3), "Under Investigation", "Bob", day(3)), (4, "F1", day(3), "CLEARED", "Bob", day(3)),
    (5, "F1", day(5), "Escalated", None, day(5)), (6, "F1", day(6, 12), "Reported to FinCEN ", None, day(1)),
    (6, "F1", day(6, 12), "Reported to FinCEN ", None, day(1)), (7, "F1", day(8), "Closed?", "Eve", day(8)),
    (8, "F9", day(7), "Cleared", "Ann", day(7)),
]


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(EVENTS, CASE_HISTORY)


def test_timeline(history):
    got = [tuple(r) for r in cases.case_status_timeline(history).orderBy("flag_id", "spell_no").collect()]
    assert got == [
        ("F1", 1, "Pending Review", day(1), day(2), 24.0), ("F1", 2, "Under Investigation", day(2), day(3), 24.0),
        ("F1", 3, "Cleared", day(3), day(5), 48.0), ("F1", 4, "Escalated", day(5), day(6, 12), 36.0),
        ("F1", 5, "Reported to FinCEN", day(6, 12), None, 12.0), ("F9", 1, "Cleared", day(7), None, 0.0)]


def test_throughput(history):
    got = sorted((tuple(r) for r in cases.analyst_throughput(history).collect()), key=str)
    assert got == [("Bob", dt.date(2024, 1, 1), 1, 0, 1, 48.0), (None, dt.date(2024, 1, 1), 0, 1, 0, 36.0)]


def test_synced_alerts(spark, history, scratch):
    rows = [tuple({"flag_id": f, "status": "Pending Review", "analyst_assigned": "Old"}.get(c) for c in FLAGS.fieldNames())
            for f in ("F1", "F1", "F2")]
    synced = cases.sync_case_status(spark.createDataFrame(rows, FLAGS), history, scratch)
    want = [("F1", "Reported to FinCEN", "Bob", day(6, 12)), ("F2", "Pending Review", "Old", None)]
    columns = ["flag_id", "status", "analyst_assigned", "resolved_at"]
    assert sorted(map(tuple, synced.select(columns).collect())) == want
    apart = read_current(spark, scratch, "rejected_case_events").collect()
    assert sorted((r.event_id, r.reason) for r in apart) == [(7, "unknown_status"), (8, "unknown_alert")]
    again = cases.sync_case_status(synced, history, scratch)
    assert sorted(map(tuple, again.select(columns).collect())) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_duckdb(spark, scratch, folder):
    root = data_dir(folder)
    con, log = oracle.duck(root), read_table(spark, root, "case_history")
    assert not oracle.diff(cases.case_status_timeline(log), con, cases.CASE_STATUS_TIMELINE_SQL)
    assert not oracle.diff(cases.analyst_throughput(log), con, cases.ANALYST_THROUGHPUT_SQL)
    synced = cases.sync_case_status(read_table(spark, root, "compliance_flags"), log, scratch)
    assert not oracle.diff(synced, con, cases.SYNC_CASE_STATUS_SQL)


def test_empty_log(spark, history):
    assert cases.case_status_timeline(history.limit(0)).count() == cases.analyst_throughput(history.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_rows_add_up_to_the_violations(spark, folder):
    ledger = Ledger.load(spark, data_dir(folder))
    kinds = {"null": "not_null", "too_long": "max_length"}
    found = Counter()
    for r in quality.rejected_rows(ledger).select("table_name", F.explode("reasons").alias("reason")).collect():
        kind, column = r.reason.split(":")
        found[r.table_name, kinds.get(kind, kind), column] += 1
    counted = {(r.table_name, r.check_name, r.column_name): r.violations
               for r in quality.constraint_violations(ledger).where("violations > 0").collect()}
    assert counted and dict(found) == counted
