"""CSV tables: any column order, several layouts in a folder, and lines that don't parse."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ledgerlens.schema import TRANSACTIONS
from ledgerlens.sources import csv as csvsrc

NOON = dt.datetime(2024, 5, 1, 12)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_layouts_defaults_and_odd_cells(spark, scratch):
    # made-up branch rows for the test
    write(f"{scratch}/in/a.csv", 'zip_code,branch_id,branch_name,city\n00501,B1," Main, ""old""\nhall ",N/A\n02134,B2,,Boston\n')
    write(f"{scratch}/in/b.csv", "is_active,,opened_date,extra,branch_id\r\nFALSE,x, 2024-02-29 ,y,B3\r\nno,x,2023-02-29,y,B4\r\n,x,,,B5\r\n")
    df = csvsrc.load_csv_table(spark, f"{scratch}/in", "branches", f"{scratch}/copy", load_time=NOON)
    rows = {r.branch_id: r for r in df.collect()}
    assert len(rows) == 5
    assert (rows["B1"].zip_code, rows["B1"].branch_name, rows["B1"].city) == ("00501", ' Main, "old"\nhall ', None)
    assert rows["B1"].is_active is True and rows["B1"].created_at == NOON and rows["B2"].branch_name is None
    assert rows["B3"].is_active is False and rows["B3"].opened_date == dt.date(2024, 2, 29)
    assert rows["B4"].bad_columns == ["is_active", "opened_date"] and rows["B4"].opened_date is None
    assert rows["B4"].cells.opened_date == "2023-02-29"
    assert rows["B5"].is_active is None and rows["B5"].bad_columns == []


@pytest.mark.parametrize("text,value", [
    (" -12.5 ", -12.5), ("0012", 12), ("9" * 16 + ".99", None), ("1.234", "bad"), ("1,250.00", "bad"), ("$5", "bad"),
    ("1e3", "bad"), ("+4", "bad"), (".5", "bad"), ("5.", "bad"), ("1" * 17, "bad"), ("", None), (" N/A", None)])
def test_amounts(spark, text, value):
    cell, bad = csvsrc.parse_cell(F.lit(text), TRANSACTIONS["amount"].dataType)
    got, wrong = spark.range(1).select(cell, F.coalesce(bad, F.lit(False))).first()
    assert wrong == (value == "bad")
    if value not in ("bad", None):
        assert float(got) == value


def test_headers_that_cannot_be_used(spark, scratch):
    write(f"{scratch}/twice.csv", "branch_id,city,CITY\nB1,a,b\n")
    write(f"{scratch}/none.csv", "B1,a\nB2,b\n")
    for name in ("twice", "none"):
        with pytest.raises(ValueError, match="header"):
            csvsrc.read_csv_table(spark, f"{scratch}/{name}.csv", "branches", f"{scratch}/copy_{name}")
