"""Results do not depend on the number of shuffle partitions or on input order."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.plans import screening, views
from ledgerlens.sources.tables import Ledger


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("fn", [screening.screening_row_rule_hits,
                                screening.screen_structuring, views.segment_analysis,
                                views.customer_transaction_summary])
def test_partition_count_and_order_do_not_matter(spark, fn):
    root = data_dir("sf0.01")
    base = rows(fn(Ledger.load(spark, root)))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = Ledger.load(spark, root)
        shuffled.transactions_raw = shuffled.transactions_raw.orderBy(F.rand(7)).repartition(5)
        assert rows(fn(shuffled)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("module,fn", [("monitoring", "monitor_alerts"), ("dashboards", "dormant_reactivation"),
                                       ("dashboards", "weekday_hour_heatmap"),
                                       ("dashboards", "alert_resolution_times"),
                                       ("views", "monthly_alert_trends"), ("dashboards", "peak_deposit_change"),
                                       ("screening", "screen_structuring")])
def test_session_time_zone_does_not_matter(spark, module, fn):
    import importlib

    import oracle
    mod = importlib.import_module(f"ledgerlens.plans.{module}")
    root = data_dir("sf0.01")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        problems = oracle.diff(getattr(mod, fn)(Ledger.load(spark, root)), oracle.duck(root),
                               getattr(mod, fn.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert not problems, "\n".join(problems)


def test_dormancy_slices_do_not_matter(spark):
    from ledgerlens.plans import dashboards
    ledger = Ledger.load(spark, data_dir("sf0.01"))
    assert rows(dashboards.dormant_reactivation(ledger, bucket_days=1)) == \
        rows(dashboards.dormant_reactivation(ledger, bucket_days=90))
