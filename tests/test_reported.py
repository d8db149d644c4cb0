"""Account statements, case files, the trail of reported money and replayed rules."""

import datetime as dt
import glob
import json
import random
from decimal import Decimal

import pytest

import oracle
from conftest import data_dir, resolved_odd_dir
from ledgerlens.operators.trails import follow
from ledgerlens.plans import reported, statements
from ledgerlens.schema import ACCOUNTS, CASE_HISTORY, CUSTOMERS, FLAGS, TRANSACTIONS
from ledgerlens.sources.snapshots import current_version, read_current
from ledgerlens.sources.tables import Ledger, read_table

START = dt.datetime(2024, 1, 1)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return resolved_odd_dir() if request.param == "odd" else data_dir(request.param)


@pytest.mark.parametrize("job", ["regulator_case_files", "trace_reported_funds", "backtest_monitoring_rules"])
def test_reported_cases_against_duckdb(spark, scratch, folder, job):
    where = [scratch] if job == "regulator_case_files" else []
    got = getattr(reported, job)(Ledger.load(spark, folder), read_table(spark, folder, "case_history"), *where)
    cols, rows = oracle.rows_of_spark(got)
    # Structs come as dictionaries or tuples; only their values are compared.
    values = [tuple(plain(v) for v in r) for r in oracle.rows_of_duck(oracle.duck(folder), getattr(reported, job.upper() + "_SQL"), cols)]
    assert rows and sorted(map(repr, (tuple(map(plain, r)) for r in rows))) == sorted(map(repr, values))


def plain(v):
    if isinstance(v, dict):
        v = tuple(v.values())
    return tuple(map(plain, v)) if isinstance(v, (list, tuple)) else oracle._norm(v)


def test_statements_against_duckdb(spark, scratch, folder):
    ledger = Ledger.load(spark, folder)
    got = statements.account_statements(ledger, scratch)
    con = oracle.duck(folder)
    assert not oracle.diff(got, con, statements.ACCOUNT_STATEMENTS_SQL)
    last = got.groupBy("account_id").agg({"month": "max"}).count()
    stored = read_current(spark, scratch, "accounts")
    assert stored.schema == ACCOUNTS and stored.count() == last == ledger.accounts.count()
    apart = read_current(spark, scratch, "unposted_transactions").count()
    done = ledger.tx.where("status = 'Completed'").count()
    assert apart and got.agg({"postings": "sum"}).first()[0] + apart == done


def test_balances_roll_forward(spark, scratch):
    rows = [("T1", "A", "Deposit", "50.00", "Completed", 5), ("T2", "A", "Withdrawal", "70.25", "Completed", 6),
            ("T3", "A", "Deposit", "9.00", "Failed", 7), ("T4", "A", "Deposit", "-1.00", "Completed", 70),
            ("T5", None, "Deposit", "3.00", "Completed", 8), ("T6", "X", "Deposit", "4.00", "Completed", 8)]
    tx = table(spark, TRANSACTIONS, [
        {"transaction_id": i, "account_id": a, "transaction_type": kind, "amount": Decimal(m), "status": s,
         "transaction_date": (START + dt.timedelta(days=d)).date(), "created_at": START} for i, a, kind, m, s, d in rows])
    accounts = table(spark, ACCOUNTS, [{"account_id": "A"}, {"account_id": "B", "opening_balance": Decimal(7)}, {"account_id": "A"}])
    ledger = Ledger(None, None, accounts, tx, None)
    got = [tuple(map(str, r)) for r in statements.account_statements(ledger, scratch).orderBy("account_id", "month").collect()]
    assert got[:3] == [("A", "2024-01-01", "0.00", "50.00", "70.25", "2", "-20.25"),
                       ("A", "2024-02-01", "-20.25", "0.00", "0.00", "0", "-20.25"),
                       ("A", "2024-03-01", "-20.25", "-1.00", "0.00", "1", "-21.25")]
    assert [r[-1] for r in got[3:]] == ["7.00"] * 3
    assert {r.account_id: str(r.current_balance) for r in read_current(spark, scratch, "accounts").collect()} == {"A": "-21.25", "B": "7.00"}
    assert {r.transaction_id for r in read_current(spark, scratch, "unposted_transactions").collect()} == {"T5", "T6"}
    empty = statements.account_statements(Ledger(None, None, accounts, tx.limit(0), None), scratch)
    assert empty.count() == 0 and read_current(spark, scratch, "accounts").count() == 2


def test_case_files_are_json_documents(spark, scratch):
    # made-up customers and cases
    flags = table(spark, FLAGS, [{"flag_id": f, "rule_id": "RULE_001", "account_id": a, "transaction_id": t, "flagged_at": START}
                                 for f, a, t in (("F2", "A", "T1"), ("F1", "A", "T1"), ("F1", "A", "T1"), ("F3", "B", "T9"),
                                                 ("F4", "X", "T1"), ("F5", "C", "T1"))])
    at = START.replace(microsecond=123456)
    history = table(spark, CASE_HISTORY, [
        {"event_id": n, "flag_id": f, "changed_at": at + dt.timedelta(days=n), "new_status": s} for n, (f, s) in enumerate(
            [("F1", " reported to FINCEN "), ("F1", "Cleared"), ("F1", "Reported to FinCEN"), ("F2", "Reported to FinCEN"),
             ("F3", "Reported to FinCEN"), ("F4", "Reported to FinCEN"), ("F5", "Cleared")])])
    customers = table(spark, CUSTOMERS, [{"customer_id": c, "first_name": "Zoë \"Z\"", "last_name": c} for c in "123"])
    accounts = table(spark, ACCOUNTS, [{"account_id": a, "customer_id": c} for a, c in zip("ABC", "123")])
    tx = table(spark, TRANSACTIONS, [{"transaction_id": "T1", "transaction_timestamp": at, "amount": Decimal("12.30"), "created_at": at}])
    got = reported.regulator_case_files(Ledger(None, customers, accounts, tx, flags), history, scratch).orderBy("customer_id").collect()
    assert [(r.customer_id, r.customer_name, str(r.reported_amount)) for r in got] == [
        ("1", 'Zoë "Z" 1', "12.30"), ("2", 'Zoë "Z" 2', "0.00")]
    assert [(a.flag_id, a.reported_at) for a in got[0].alerts] == [("F1", at), ("F2", at + dt.timedelta(days=3))]
    assert [t.transaction_timestamp for t in got[0].transactions] == [at] and got[1].transactions == []
    files = glob.glob(f"{scratch}/versions/{current_version(spark, scratch)}/case_files/*.json")
    documents = [json.loads(line) for f in files for line in open(f, encoding="utf-8")]
    assert {d["customer_id"]: len(d["alerts"]) for d in documents} == {"1": 2, "2": 1}
    assert [r.flag_id for r in read_current(spark, scratch, "alerts_without_customer").collect()] == ["F4"]


@pytest.mark.parametrize("seed", [1, 2])
def test_trail_against_a_plain_search(spark, seed):
    draw = random.Random(seed)
    moves = [(f"M{n}", draw.choice("ABCDEFG"), draw.choice("ABCDEFG"), START + dt.timedelta(minutes=20 * draw.randrange(600)))
             for n in range(140)]
    # a chain of moves that surely leads on, among the drawn ones
    moves += [(f"C{n}", "ABCDEFG"[n % 7], "ABCDEFG"[(n + 1) % 7], START + dt.timedelta(hours=4 * n + 1)) for n in range(5)]
    span, hops = dt.timedelta(hours=5), {"M0": 0, "C0": 0}
    by_id, edge = {m[0]: m for m in moves}, ["M0", "C0"]
    while edge:
        last = [by_id[i] for i in edge]
        edge = [i for i, s, _, at in moves if i not in hops and any(r == s and t < at <= t + span for _, _, r, t in last)]
        hops |= {i: hops[by_id[last[0][0]][0]] + 1 for i in edge}
    got = follow(spark.createDataFrame(moves, "id string, sender string, receiver string, at timestamp_ntz"),
                 spark.createDataFrame([("M0",), ("C0",), ("C0",), ("elsewhere",), (None,)], "id string"), 5 * 3600)
    assert {r.id: r.hops for r in got.collect()} == hops and max(hops.values()) > 2


def test_long_trail_has_no_limit(spark):
    moves = [(n, n, n + 1, START + dt.timedelta(days=n)) for n in range(25)]
    got = follow(spark.createDataFrame(moves, "id int, sender int, receiver int, at timestamp_ntz"),
                 spark.createDataFrame([(0,)], "id int"), 24 * 3600)
    assert {r.id: r.hops for r in got.collect()} == {n: n for n in range(25)}
