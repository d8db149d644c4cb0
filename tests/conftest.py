import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    from ledgerlens.session import build_session

    s = build_session("local[*]", "ledgerlens-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    # Use the session's checkpoint folder; make a scratch one only when unset.
    if not s.sparkContext.getCheckpointDir():
        configured = s.conf.get("spark.checkpoint.dir", None)
        s.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


_RESOLVED = {}


def resolved_odd_dir() -> str:
    """The dirty test tables, except that transaction copies tied on arrival
    time, amount and account (an order the ledger leaves open) are cut down to
    one, so that any valid choice of current version gives the same rows.
    Exact repeats, NULLs and every other defect are kept."""
    if "dir" in _RESOLVED:
        return _RESOLVED["dir"]
    import duckdb

    src = data_dir("odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duckdb.connect()
    for t in ("branches", "customers", "accounts", "compliance_flags", "transaction_feed", "case_history"):
        con.sql(f"COPY (SELECT * FROM read_parquet('{src}/{t}.parquet')) TO '{out}/{t}.parquet' (FORMAT parquet)")
    con.sql(f"""COPY (
        SELECT * EXCLUDE (k, n) FROM (
          SELECT *, row_number() OVER (PARTITION BY transaction_id, created_at, amount, account_id
                                       ORDER BY CAST(t AS VARCHAR)) AS k,
                 count(*) OVER (PARTITION BY transaction_id, created_at, amount, account_id, CAST(t AS VARCHAR)) AS n
          FROM read_parquet('{src}/bank_transactions.parquet') t)
        WHERE k = 1 OR n > 1
      ) TO '{out}/bank_transactions.parquet' (FORMAT parquet)""")
    _RESOLVED["dir"] = out
    return out
