"""Queries without a single SQL statement: approximate answers against the
exact ones, connected components against union-find, the quality catalogue
on planted defects, insights and the triage model."""

import os
import shutil
from collections import Counter

import duckdb
from pyspark.sql import functions as F

import oracle
from conftest import data_dir
from ledgerlens.plans import insights, measures, network, quality, triage
from ledgerlens.sources.tables import Ledger


def test_approx_daily_active_accounts_within_bounds(spark):
    root = data_dir("sf0.01")
    got = {r.transaction_date: r.active_accounts_approx
           for r in measures.approx_daily_active_accounts(Ledger.load(spark, root)).collect()}
    exact = dict(duckdb.sql(f"SELECT transaction_date, count(DISTINCT account_id) FROM "
                            f"read_parquet('{root}/bank_transactions.parquet') GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[d] - n) / n if n else got[d] for d, n in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15
    assert all(got[d] == 1 for d, n in exact.items() if n == 1)


def test_approx_quantiles_within_rank_bounds(spark):
    root = data_dir("sf0.01")
    con = oracle.duck(root)
    got = measures.approx_amount_quantiles(Ledger.load(spark, root)).collect()
    from ledgerlens.functions.sqltext import CURRENT_LEDGER_SQL, with_ctes
    values = {}
    for t, a in con.sql(with_ctes(CURRENT_LEDGER_SQL) + "SELECT transaction_type, amount FROM ledger").fetchall():
        values.setdefault(t, []).append(float(a))
    for r in got:
        v = sorted(values[r.transaction_type])
        n = len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(int((q - 0.01) * n), 1), n)
            hi = min(max(-int(-(q + 0.01) * n // 1), 1), n)
            assert v[lo - 1] <= float(x) <= v[hi - 1]
            assert float(x) in v


def test_transfer_components_match_union_find(spark):
    root = data_dir("sf0.01")
    got = {r.account_id: (r.component_id, r.component_size)
           for r in network.transfer_network_components(Ledger.load(spark, root)).collect()}
    edges = duckdb.sql(f"""
        SELECT account_id, counterparty_account FROM read_parquet('{root}/bank_transactions.parquet')
        WHERE account_id IS NOT NULL AND counterparty_account IS NOT NULL AND account_id <> counterparty_account
          AND account_id IN (SELECT account_id FROM read_parquet('{root}/accounts.parquet'))
          AND counterparty_account IN (SELECT account_id FROM read_parquet('{root}/accounts.parquet'))""").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in list(parent)}
    size = Counter(comp.values())
    assert got == {v: (c, size[c]) for v, c in comp.items()}
    assert len(got) > 0


def test_quality_catalogue_finds_planted_defects(spark, scratch):
    """A small ledger built here with one defect of each kind (made-up rows)."""
    src = data_dir("sf0.001")
    con = duckdb.connect()
    out = scratch
    con.sql(f"COPY (SELECT * FROM read_parquet('{src}/branches.parquet')) TO '{out}/branches.parquet'")
    con.sql(f"""COPY (SELECT * FROM read_parquet('{src}/customers.parquet')
                UNION ALL SELECT * REPLACE ('C-PLANTED' AS customer_id, 'Pending-ish' AS kyc_status)
                FROM (SELECT * FROM read_parquet('{src}/customers.parquet') LIMIT 1))
                TO '{out}/customers.parquet'""")
    con.sql(f"COPY (SELECT * FROM read_parquet('{src}/accounts.parquet')) TO '{out}/accounts.parquet'")
    con.sql(f"""COPY (SELECT * FROM read_parquet('{src}/bank_transactions.parquet')
                UNION ALL SELECT * REPLACE ('NO-SUCH-ACCOUNT' AS account_id, CAST(-5 AS DECIMAL(18,2)) AS amount,
                                            'Sideways' AS direction)
                FROM (SELECT * FROM read_parquet('{src}/bank_transactions.parquet') LIMIT 1))
                TO '{out}/bank_transactions.parquet'""")
    con.sql(f"""COPY (SELECT * FROM read_parquet('{src}/compliance_flags.parquet')
                UNION ALL SELECT * REPLACE ('FLG-PLANTED' AS flag_id, 150 AS risk_score)
                FROM (SELECT * FROM read_parquet('{src}/compliance_flags.parquet') LIMIT 1))
                TO '{out}/compliance_flags.parquet'""")
    ledger = Ledger.load(spark, out)
    cv = {(r.table_name, r.check_name, r.column_name): r.violations
          for r in quality.constraint_violations(ledger).collect()}
    base = {(r.table_name, r.check_name, r.column_name): r.violations
            for r in quality.constraint_violations(Ledger.load(spark, src)).collect()}
    assert cv[("customers", "domain", "kyc_status")] == base[("customers", "domain", "kyc_status")] + 1
    assert cv[("customers", "unique", "email")] == base[("customers", "unique", "email")] + 1
    assert cv[("bank_transactions", "domain", "direction")] == base[("bank_transactions", "domain", "direction")] + 1
    assert cv[("bank_transactions", "foreign_key", "account_id")] == \
        base[("bank_transactions", "foreign_key", "account_id")] + 1
    assert cv[("compliance_flags", "range", "risk_score")] == base[("compliance_flags", "range", "risk_score")] + 1
    warn = {r.check_name: r.violations for r in quality.business_rule_warnings(ledger).collect()}
    assert warn["nonpositive_amount"] >= 1
    gate = quality.quality_gate(ledger).first()
    assert gate.errors > 0 and gate.passed is False and gate.checks > 0


def test_dataset_health_continues_past_missing_table(spark, scratch):
    src = data_dir("sf0.001")
    for t in ("branches", "customers"):
        shutil.copyfile(os.path.join(src, f"{t}.parquet"), os.path.join(scratch, f"{t}.parquet"))
    rows = {r.dataset_name: r for r in quality.dataset_health(spark, scratch).collect()}
    assert rows["branches"].status == "OK" and rows["branches"].row_count > 0
    assert rows["accounts"].status == "FAILED" and rows["accounts"].row_count is None
    assert len(rows) == 6


def test_executive_insights_are_four_ordered_rows(spark):
    rows = insights.executive_insights(Ledger.load(spark, data_dir("sf0.01"))).orderBy("position").collect()
    assert [r.position for r in rows] == [1, 2, 3, 4]
    assert all(r.headline and r.summary for r in rows)


def test_triage_model_scores_open_alerts(spark):
    ledger = Ledger.load(spark, data_dir("sf0.01"))
    scored = triage.alert_triage_model(ledger)
    opened = ledger.alerts.filter(F.col("status").isin(triage.OPEN)).count()
    assert scored.count() == opened
    probs = [r.escalation_probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs) and probs == sorted(probs, reverse=True)
    auc = triage.holdout_auc(ledger)
    assert 0.0 <= auc <= 1.0


def test_findings_agree_with_separate_checks(spark):
    ledger = Ledger.load(spark, data_dir("odd"))
    got = {(r.table_name, r.check_name, r.column_name): (r.severity, r.violations)
           for r in quality.findings(ledger).collect()}
    want = {}
    for r in quality.null_counts(ledger).collect():
        want[(r.table_name, "null", r.column_name)] = ("error", r.violations)
    for r in quality.duplicate_key_counts(ledger).collect():
        want[(r.table_name, "duplicate_key", r.key_column)] = ("error", r.violations)
    for r in quality.orphan_counts(ledger).collect():
        want[(r.child_table, "orphan", r.child_column)] = ("error", r.orphans)
    for r in quality.business_rule_warnings(ledger).collect():
        want[("bank_transactions", r.check_name, None)] = (r.severity, r.violations)
    assert got == want


def test_constraint_violation_counts_match_duckdb(spark):
    """Each reported count, recounted in DuckDB one check at a time."""
    from ledgerlens.schema import DOMAINS, FOREIGN_KEYS, MAX_LENGTHS, RANGES

    root = data_dir("odd")
    con = oracle.duck(root)
    got = quality.constraint_violations(Ledger.load(spark, root)).collect()
    assert got
    fks = {(c, cc): (p, pc) for c, cc, p, pc, _ in FOREIGN_KEYS}
    for r in got:
        t, c = r.table_name, r.column_name
        if r.check_name == "not_null":
            sql = f"SELECT count(*) FROM {t} WHERE {c} IS NULL"
        elif r.check_name == "domain":
            values = ", ".join(f"'{v}'" for v in DOMAINS[(t, c)])
            sql = f"SELECT count(*) FROM {t} WHERE {c} NOT IN ({values})"
        elif r.check_name == "range":
            lo, hi = RANGES[(t, c)]
            sql = f"SELECT count(*) FROM {t} WHERE {c} NOT BETWEEN {lo} AND {hi}"
        elif r.check_name == "max_length":
            sql = f"SELECT count(*) FROM {t} WHERE length({c}) > {MAX_LENGTHS[t][c]}"
        elif r.check_name == "unique":
            sql = f"SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})"
        else:
            p, pc = fks[(t, c)]
            sql = (f"SELECT count(*) FROM {t} x WHERE x.{c} IS NOT NULL AND x.{c} NOT IN "
                   f"(SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)")
        assert r.violations == con.sql(sql).fetchall()[0][0], (t, r.check_name, c)
