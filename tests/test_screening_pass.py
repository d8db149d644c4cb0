"""The single-pass screening plan finds exactly the hits of the separate rule kernels."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, resolved_odd_dir
from ledgerlens.plans import screening as s
from ledgerlens.sources.tables import Ledger


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_single_pass_equals_separate_kernels(spark, folder):
    root = resolved_odd_dir() if folder == "odd" else data_dir(folder)
    ledger = Ledger.load(spark, root)
    tx = ledger.tx
    keep = ["transaction_id", "rule_id"]
    separate = (s.row_rule_hits(tx).select(*keep)
                .unionByName(s.structuring_members(tx).select("transaction_id", F.lit("RULE-002").alias("rule_id")))
                .unionByName(s.daily_frequency_hits(tx).select("transaction_id", F.lit("RULE-003").alias("rule_id")))
                .unionByName(s.failure_burst_members(tx).select("transaction_id", F.lit("RULE-006").alias("rule_id"))))
    single = s.screening_hits(ledger).select(*keep)
    assert single.exceptAll(separate).count() == 0
    assert separate.exceptAll(single).count() == 0
