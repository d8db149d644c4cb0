"""Parallel reads from a database: balanced ranges and the same values."""

from ledgerlens.plans import dashboards
from ledgerlens.sources.tables import Ledger
from conftest import data_dir


def test_empty_ledger_has_a_total(spark):
    ledger = Ledger.load(spark, data_dir("sf0.001"))
    ledger.transactions_raw = ledger.transactions_raw.limit(0)
    rows = dashboards.geo_volume_risk(ledger).collect()
    assert [(r.level, r.tx_count, float(r.total_volume)) for r in rows] == [("total", 0, 0.0)]
