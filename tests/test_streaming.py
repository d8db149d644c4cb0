"""Streaming jobs end equal to their batch definitions, across restarts.

The ledger is landed as four arrival files in created_at order; the first
run sees two of them, a restarted query (same checkpoint) the rest.
"""

import os
import time

import duckdb
import pytest

import oracle
from conftest import data_dir
from ledgerlens import jobs
from ledgerlens.streaming import alerts, operations
from ledgerlens.streaming.common import table_stream

SRC = "sf0.01"


def land(src_root, landing, table, parts, order_by):
    """Write ``table`` as ``parts`` files in ``order_by`` order, oldest first."""
    con = duckdb.connect()
    con.sql(f"CREATE VIEW t AS SELECT *, ntile({parts}) OVER (ORDER BY {order_by}) AS _part "
            f"FROM read_parquet('{src_root}/{table}.parquet')")
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(landing, f"{table}_{i:03d}.parquet")
        con.sql(f"COPY (SELECT * EXCLUDE (_part) FROM t WHERE _part = {i}) TO '{p}' (FORMAT parquet)")
        paths.append(p)
    return paths


def run_in_two_steps(spark, src_root, scratch, table, order_by, start):
    """Land half of the files, run; land the rest, restart on the same checkpoint."""
    landing = os.path.join(scratch, "landing")
    staged = os.path.join(scratch, "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    files = land(src_root, staged, table, 4, order_by)
    for f in files[:2]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    builder = start(table_stream(spark, landing, table, max_files_per_trigger=1))
    builder.trigger(availableNow=True).start().awaitTermination()
    time.sleep(1)
    for f in files[2:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    builder = start(table_stream(spark, landing, table, max_files_per_trigger=1))
    builder.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture(scope="module")
def con():
    return oracle.duck(data_dir(SRC))


ROW_RULES_SQL = """
WITH f AS (SELECT * FROM bank_transactions
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at, amount) = 1)
SELECT 'FLG-' || transaction_id || '-RULE_001' AS flag_id, transaction_id, account_id, 'RULE_001' AS rule_id,
       amount, transaction_timestamp AS flagged_at FROM f WHERE amount > 10000
UNION ALL
SELECT 'FLG-' || transaction_id || '-RULE_003', transaction_id, account_id, 'RULE_003', amount,
       transaction_timestamp FROM f
WHERE destination_country IN ('Cayman Islands', 'Cyprus', 'Malta', 'Panama', 'Seychelles')
"""


def test_row_rule_alerts_survive_restart(spark, scratch, con):
    store, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")
    run_in_two_steps(spark, data_dir(SRC), scratch, "bank_transactions", "created_at",
                     lambda s: alerts.start_row_rule_alerts(s, store, ckpt))
    got = alerts.read_row_rule_alerts(spark, store)
    assert got.count() == got.select("flag_id").distinct().count()
    assert not oracle.diff(got, con, ROW_RULES_SQL)


DAILY_SQL = """
WITH l AS (SELECT * FROM bank_transactions
           QUALIFY row_number() OVER (PARTITION BY transaction_id
                                      ORDER BY created_at DESC, amount DESC, account_id NULLS LAST) = 1)
SELECT transaction_date AS operation_date, count(*) AS daily_tx_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS daily_volume,
       count(*) FILTER (WHERE status = 'Completed') AS successful_tx,
       count(*) FILTER (WHERE status = 'Failed') AS failed_tx,
       count(DISTINCT account_id) AS active_accounts
FROM l GROUP BY 1
"""


def test_daily_operations_stream_equals_batch(spark, scratch, con):
    store, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    run_in_two_steps(spark, data_dir(SRC), scratch, "bank_transactions", "created_at",
                     lambda s: operations.start_daily_operations(s, store, ckpt))
    assert not oracle.diff(operations.read_daily_operations(spark, store), con, DAILY_SQL)


QUARANTINE_SQL = r"""
WITH c AS (SELECT source_file, line_no, trim(transaction_timestamp) AS ts, trim(amount) AS amt
           FROM transaction_feed)
SELECT source_file, line_no,
       NOT coalesce(regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                    AND TRY_CAST(replace(ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false) AS bad_timestamp,
       NOT coalesce(regexp_full_match(amt, '[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(amt AS DECIMAL(18,2)) > 0, false)
         AS bad_amount
FROM c
WHERE NOT coalesce(regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                   AND TRY_CAST(replace(ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
   OR NOT coalesce(regexp_full_match(amt, '[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(amt AS DECIMAL(18,2)) > 0, false)
"""


def test_feed_quarantine_each_line_once(spark, scratch, con):
    out, ckpt = os.path.join(scratch, "q"), os.path.join(scratch, "ckpt")
    run_in_two_steps(spark, data_dir(SRC), scratch, "transaction_feed", "source_file, line_no",
                     lambda s: operations.start_feed_quarantine(s, out, ckpt))
    got = operations.read_quarantine(spark, out)
    assert got.count() > 0
    assert not oracle.diff(got, con, QUARANTINE_SQL)


def test_row_rule_alerts_on_dirty_tables(spark, scratch):
    from conftest import resolved_odd_dir
    root = resolved_odd_dir()
    store, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")
    run_in_two_steps(spark, root, scratch, "bank_transactions", "created_at",
                     lambda s: alerts.start_row_rule_alerts(s, store, ckpt))
    got = alerts.read_row_rule_alerts(spark, store)
    assert not oracle.diff(got, oracle.duck(root), ROW_RULES_SQL)


def test_daily_operations_stream_on_dirty_tables(spark, scratch):
    from conftest import resolved_odd_dir
    root = resolved_odd_dir()
    store, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    run_in_two_steps(spark, root, scratch, "bank_transactions", "created_at",
                     lambda s: operations.start_daily_operations(s, store, ckpt))
    assert not oracle.diff(operations.read_daily_operations(spark, store), oracle.duck(root), DAILY_SQL)


@pytest.mark.parametrize("job", ["stream_row_rule_alerts", "stream_velocity_alerts", "stream_daily_operations",
                                 "stream_feed_quarantine"])
def test_streams_read_tables_stored_as_folders(spark, scratch, job):
    """Spark stores a table as a folder whose files don't bear its name."""
    for table in ("bank_transactions", "transaction_feed"):
        spark.read.parquet(f"{data_dir(SRC)}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    got = getattr(jobs, job)(spark, scratch)
    expected = getattr(jobs, job)(spark, data_dir(SRC))
    assert expected.count() > 0
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
