"""Loads, stores and exports: round trips, idempotence and refusals."""

import os

import duckdb
import pytest

import oracle
from conftest import data_dir
from ledgerlens.plans import  screening
from ledgerlens.sources.tables import Ledger

SRC = "sf0.001"


FEED_SQL = r"""
WITH c AS (SELECT source_file, line_no,
             CASE WHEN trim(transaction_id) IN ('', 'N/A') THEN NULL ELSE trim(transaction_id) END AS id,
             CASE WHEN trim(account_id) IN ('', 'N/A') THEN NULL ELSE trim(account_id) END AS acct,
             trim(transaction_timestamp) AS ts, trim(amount) AS amt, trim(transaction_type) AS typ,
             trim(direction) AS dir, trim(status) AS st,
             CASE WHEN trim(merchant_name) IN ('', 'N/A') THEN NULL ELSE trim(merchant_name) END AS merchant
           FROM transaction_feed),
r AS (SELECT c.*, list_sort(list_filter([
        CASE WHEN id IS NULL THEN 'missing_id' END,
        CASE WHEN acct IS NULL OR acct NOT IN (SELECT account_id FROM accounts) THEN 'bad_account' END,
        CASE WHEN NOT coalesce(regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                      AND TRY_CAST(replace(ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_timestamp' END,
        CASE WHEN NOT coalesce(regexp_full_match(amt, '[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(amt AS DECIMAL(18,2)) > 0, false)
             THEN 'bad_amount' END,
        CASE WHEN typ IS NULL OR typ NOT IN ('Deposit', 'Withdrawal', 'Transfer', 'International Transfer', 'Card Payment',
             'Failed Payment', 'ATM Withdrawal', 'Rapid Transfer Burst', 'Suspicious') THEN 'bad_type' END,
        CASE WHEN dir IS NULL OR dir NOT IN ('Credit', 'Debit') THEN 'bad_direction' END,
        CASE WHEN st IS NULL OR st NOT IN ('Completed', 'Failed', 'Under Review') THEN 'bad_status' END,
        CASE WHEN length(merchant) > 150 THEN 'too_long' END], lambda x: x IS NOT NULL)) AS reasons
      FROM c),
a AS (SELECT *, len(reasons) = 0 AS accepted FROM r)
SELECT source_file, line_no, id AS transaction_id, accepted, reasons,
       accepted AND id NOT IN (SELECT transaction_id FROM bank_transactions)
       AND row_number() OVER (PARTITION BY id, accepted ORDER BY source_file, line_no) = 1 AS is_new
FROM a
"""


def test_screening_store_numbers_gaplessly_and_once(spark, scratch):
    ledger = Ledger.load(spark, data_dir(SRC))
    store = os.path.join(scratch, "alerts")
    added = screening.store_screening_alerts(ledger, store)
    n = added.count()
    nums = sorted(int(r.flag_id[3:]) for r in added.select("flag_id").collect())
    assert nums == list(range(nums[0], nums[0] + n)) if n else True
    assert added.select("transaction_id", "rule_id").distinct().count() == n
    assert screening.store_screening_alerts(ledger, store).count() == 0
