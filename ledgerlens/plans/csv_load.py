"""Reload the warehouse from headed CSV files.

The five tables are replaced together or not at all.  Lines with a cell that
cannot be read are set apart with their original text, so that nobody takes a
lost amount for an empty one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import LEDGER_TABLES, SCHEMAS
from ledgerlens.sources.csv import load_csv_table
from ledgerlens.sources.snapshots import commit, new_version, version_path


def _count_rows(spark: SparkSession, at: Callable[[str], str]) -> DataFrame:
    """Rows read from the files, loaded and rejected, per table."""
    found = [spark.read.parquet(at(prefix + t)).select(F.lit(t).alias("table_name"), F.lit(kind).alias("kind"))
             for t in LEDGER_TABLES
             for prefix, kind in (("typed_", "file_rows"), ("", "loaded_rows"), ("rejected_", "rejected_rows"))]
    tables = spark.createDataFrame([(t,) for t in LEDGER_TABLES], "table_name string")
    counts = (reduce(DataFrame.union, found).groupBy("table_name")
              .pivot("kind", ["file_rows", "loaded_rows", "rejected_rows"]).count())
    return tables.join(counts, "table_name", "left").na.fill(0).coalesce(1)


def load_ledger_from_csv(spark: SparkSession, files: dict[str, str], target_root: str,
                         line_columns: tuple[str, ...] = (), load_time: dt.datetime | None = None) -> DataFrame:
    """Replace the five tables with the lines of their CSV files, parents first.

    ``files`` maps each table to a file or folder.  ``line_columns`` are columns of the ledger's
    files that tell where a line comes from; they are kept in the reports only.
    All files are read before anything is published: a missing one, or one without a
    usable header, fails the load and leaves the current version in place.

    The new version also holds ``rejected_<table>``, the lines not loaded with their
    original ``cells`` and ``bad_columns``, and ``load_counts`` (table_name, file_rows,
    loaded_rows, rejected_rows).  A load whose counts don't add up fails.  The copied and the typed
    lines stay beside them as ``lines_<table>`` and ``typed_<table>``.

    Returns one row per ledger line: ``line_columns``, ``bad_columns`` (empty if it was loaded) and its values.
    """
    missing = [t for t in LEDGER_TABLES if t not in files]
    if missing:
        raise ValueError(f"no file given for {', '.join(missing)}")
    version = new_version()

    def at(name: str) -> str:
        return version_path(target_root, version, name)

    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    lines = {t: load_csv_table(spark, files[t], t, at(f"lines_{t}"),
                               line_columns if t == "bank_transactions" else (), load_time) for t in LEDGER_TABLES}
    for table, rows in lines.items():
        # Typed once; loaded and rejected lines are both taken from there.
        rows.drop("lacking").write.parquet(at(f"typed_{table}"))
        typed = lines[table] = spark.read.schema(rows.drop("lacking").schema).parquet(at(f"typed_{table}"))
        good = F.size("bad_columns") == 0
        typed.where(good).select(*SCHEMAS[table].fieldNames()).write.parquet(at(table))
        typed.where(~good).select("cells", "bad_columns").write.parquet(at(f"rejected_{table}"))
    _count_rows(spark, at).write.parquet(at("load_counts"))
    wrong = spark.read.parquet(at("load_counts")).where("file_rows <> loaded_rows + rejected_rows").collect()
    if wrong:
        raise RuntimeError(f"rows were lost between files and tables: {wrong}")
    commit(spark, target_root, version, list(LEDGER_TABLES))
    return lines["bank_transactions"].select(
        *[F.col(f"cells.{c}").alias(c) for c in line_columns], "bad_columns", *SCHEMAS["bank_transactions"].fieldNames())
