"""Hand-worked cases on tiny ledgers built here (ids, names and amounts are
made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlens.plans import dashboards, insights, measures, quality, views
from ledgerlens.schema import ACCOUNTS, BRANCHES, CUSTOMERS, FLAGS, TRANSACTIONS
from ledgerlens.sources.tables import Ledger

T = dt.datetime(2024, 1, 15, 10, 0, 0)


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tx(i, acct, amount, ts=T, **kw):
    r = {"transaction_id": f"TX{i}", "account_id": acct, "transaction_type": "Transfer",
         "transaction_date": ts.date(), "transaction_time": ts.strftime("%H:%M:%S"),
         "transaction_timestamp": ts, "amount": Decimal(str(amount)), "status": "Completed",
         "created_at": ts}
    r.update(kw)
    return r


def flag(i, tid, acct="A1", **kw):
    r = {"flag_id": f"F{i}", "transaction_id": tid, "account_id": acct, "rule_id": "RULE-001",
         "risk_level": "High", "risk_score": 70, "status": "Pending Review", "flagged_at": T,
         "created_at": T}
    r.update(kw)
    return r


def ledger(spark, branches=(), customers=(), accounts=(), txs=(), flags=()):
    return Ledger(frame(spark, BRANCHES, branches), frame(spark, CUSTOMERS, customers),
                  frame(spark, ACCOUNTS, accounts), frame(spark, TRANSACTIONS, txs),
                  frame(spark, FLAGS, flags))


def base(spark, flags_n=3):
    cust = [{"customer_id": "C1", "first_name": "Ana", "last_name": "Lee", "customer_segment": "Retail",
             "created_at": T}]
    acc = [{"account_id": "A1", "customer_id": "C1", "branch_id": "B1", "account_type": "Checking",
            "created_at": T}]
    txs = [tx(1, "A1", 100), tx(2, "A1", 50)]
    fl = [flag(k, "TX1") for k in range(flags_n)]
    return ledger(spark, customers=cust, accounts=acc, txs=txs, flags=fl)


def test_segment_analysis_fan_out(spark):
    r = views.segment_analysis(base(spark)).first()
    assert (r.transaction_count, r.total_volume, r.risk_flags_count, r.flag_rate_pct) == \
        (4, Decimal("350.00"), 3, 75.0)


def test_global_kpis_rates_and_empty_ledger(spark):
    r = views.global_kpis(base(spark)).first()
    assert r.suspicious_rate_pct == 50.0
    m = measures.alert_measures(base(spark)).first()
    assert m.alerts_per_transaction == 1.5
    empty = ledger(spark)
    assert views.global_kpis(empty).count() == 0


def test_branch_rank_ties_and_total(spark):
    br = [{"branch_id": f"B{i}", "branch_name": n, "created_at": T} for i, n in enumerate(["X", "Y", "Z"])]
    acc = [{"account_id": f"A{i}", "branch_id": f"B{i}", "account_type": "Checking", "created_at": T}
           for i in range(3)]
    txs = [tx(0, "A0", 300), tx(1, "A1", 300), tx(2, "A2", 100)]
    rows = {r.branch_name: (r.volume, r.activity_rank)
            for r in measures.branch_activity_rank(ledger(spark, branches=br, accounts=acc, txs=txs)).collect()}
    assert rows == {"X": (Decimal("300.00"), 1), "Y": (Decimal("300.00"), 1), "Z": (Decimal("100.00"), 2),
                    None: (Decimal("700.00"), None)}


def test_alert_growth_over_empty_month(spark):
    fl = ([flag(i, f"T{i}", flagged_at=dt.datetime(2024, 1, 5)) for i in range(10)]
          + [flag(100 + i, f"U{i}", flagged_at=dt.datetime(2024, 3, 5)) for i in range(5)])
    rows = measures.alert_mom_growth(ledger(spark, flags=fl)).orderBy("month").collect()
    assert [(r.alert_count, r.mom_growth) for r in rows] == [(10, 0.0), (0, -1.0), (5, 0.0)]


def test_ytd_restarts_on_new_year(spark):
    txs = [tx(1, "A1", 10, dt.datetime(2023, 12, 31, 9)), tx(2, "A1", 5, dt.datetime(2024, 1, 1, 9))]
    rows = {r.day: r.volume_ytd for r in measures.volume_ytd(ledger(spark, txs=txs)).collect()}
    assert rows[dt.date(2023, 12, 31)] == Decimal("10.00") and rows[dt.date(2024, 1, 1)] == Decimal("5.00")
    assert len(rows) == 365 + 366


def test_alert_status_thresholds(spark):
    def status(counts):
        fl, k = [], 0
        for d, n in enumerate(counts):
            for _ in range(n):
                fl.append(flag(k, f"T{k}", flagged_at=dt.datetime(2024, 1, 1 + d, 12)))
                k += 1
        return insights.alert_status_insight(ledger(spark, flags=fl)).first().status

    assert status([19, 21]) == "Stable"
    assert status([19, 22]) == "Elevated"


def test_duplicate_keys_and_null_orphans(spark):
    br = [{"branch_id": k, "branch_name": "N", "created_at": T} for k in ["a", "a", "a", None, None]]
    txs = [tx(1, None, 5)]
    led = ledger(spark, branches=br, txs=txs)
    dup = {r.table_name: r.violations for r in quality.duplicate_key_counts(led).collect()}
    assert dup["branches"] == 3
    orphans = {r.child_table: r.orphans for r in quality.orphan_counts(led).collect()}
    assert orphans["bank_transactions"] == 1
    fk = {(r.table_name, r.check_name, r.column_name): r.violations
          for r in quality.constraint_violations(led).collect()}
    assert fk[("bank_transactions", "foreign_key", "account_id")] == 0


def test_customer_without_account_and_idle_branch(spark):
    cust = [{"customer_id": "C9", "first_name": "Bo", "last_name": "Ng", "created_at": T}]
    prof = views.customer_profile(ledger(spark, customers=cust)).first()
    assert prof.total_accounts == 0 and prof.total_balance is None
    br = [{"branch_id": "B1", "branch_name": "Idle", "created_at": T}]
    acc = [{"account_id": "A1", "branch_id": "B1", "account_type": "Checking", "created_at": T}]
    led = ledger(spark, branches=br, accounts=acc)
    assert views.branch_ranking(led).count() == 0
    k = views.branch_compliance_kpis(led).first()
    assert (k.tx_volume, k.alert_volume, k.flag_rate_pct, k.total_volume_usd) == (0, 0, 0.0, Decimal("0.00"))


def test_weekday_heatmap_has_every_cell(spark):
    rows = dashboards.weekday_hour_heatmap(ledger(spark, txs=[tx(1, "A1", 5)])).collect()
    assert len(rows) == 168 and sum(r.tx_count for r in rows) == 1
    hit = [r for r in rows if r.tx_count == 1][0]
    assert (hit.weekday_number, hit.tx_hour) == (1, 10)   # 15 January 2024 was a Monday


def test_branch_rank_among_selected_branches(spark):
    br = [{"branch_id": f"B{i}", "branch_name": n, "state": s, "created_at": T}
          for i, (n, s) in enumerate([("X", "NY"), ("Y", "CA"), ("Z", "NY")])]
    acc = [{"account_id": f"A{i}", "branch_id": f"B{i}", "account_type": "Checking", "created_at": T}
           for i in range(3)]
    txs = [tx(0, "A0", 100), tx(1, "A1", 900), tx(2, "A2", 300)]
    led = ledger(spark, branches=br, accounts=acc, txs=txs)
    rows = {r.branch_name: r.activity_rank for r in measures.branch_activity_rank(led, "state = 'NY'").collect()}
    assert rows == {"Z": 1, "X": 2, None: None}


def test_queue_limit_keeps_first_positions(spark):
    fl = [flag(i, f"T{i}", risk_score=s) for i, s in enumerate([50, 90, None, 70])]
    q = dashboards.investigation_queue(ledger(spark, flags=fl), limit=2).orderBy("queue_position").collect()
    assert [(r.risk_score, r.queue_position) for r in q] == [(90, 1), (70, 2)]


def test_fan_out_can_be_switched_off(spark):
    led = base(spark)
    r = views.segment_analysis(led, fanout=False).first()
    assert (r.transaction_count, r.total_volume, r.risk_flags_count, r.flag_rate_pct) == \
        (2, Decimal("150.00"), 3, 150.0)
    total = led.tx.agg(F.sum("amount")).first()[0]
    assert views.segment_profitability(led, fanout=False).first().total_volume == total
    assert views.customer_transaction_summary(led, fanout=False).first().Transaction_Count == 2
