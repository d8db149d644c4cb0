"""Headed CSV files in and out of the ledger schemas.

A table may come as many files, and each may have its own column order or lack
some columns.  Every file's first line therefore says where its columns are.  The
lines are copied once, as text, into the caller's folder; all later steps read that copy, so
files that change during a load cannot give it two different contents.

Cells may hold commas, quotes and line breaks, so a file is read by one task:
deliver large tables as many files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from ledgerlens.schema import PRIMARY_KEYS, SCHEMAS

NULL_TOKENS = ("", "N/A")

#: Unknown columns that a file may have beside the table's own.
SPARE_COLUMNS = 50

# Defaults the warehouse applies to columns missing from an input file.
DEFAULTS = {
    "branches": {"is_active": "true"},
    "customers": {"country": "USA", "is_active": "true"},
    "accounts": {"currency": "USD", "opening_balance": "0", "current_balance": "0"},
    "bank_transactions": {"currency": "USD", "is_flagged": "false"},
}

_PATTERNS = {
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
    "boolean": "(?i:true|false)",
    "int": "-?[0-9]{1,10}",
    "bigint": "-?[0-9]{1,19}",
}


def read_csv_table(spark: SparkSession, path: str, table: str, copy_to: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The lines of one table's CSV file or folder of files, with the original cells.

    Returns a struct ``cells`` with one text per column of the table and of
    ``extra``, whatever their order in the file, and ``lacking``, the columns that
    the line's file does not have.  Columns that the table lacks are left out.  A path that does not exist, and a
    file that names a column twice or lacks the table's key, fail the read.
    """
    names = [*extra, *SCHEMAS[table].fieldNames()]
    width = len(names) + SPARE_COLUMNS
    lines = (spark.read.options(multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False)
             .schema(", ".join(f"_c{i} string" for i in range(width))).csv(path))
    # One task reads a file from top to bottom, so numbers rise with its lines.
    (lines.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"),
                  F.array(*[f"_c{i}" for i in range(width)]).alias("texts"))
     .write.mode("errorifexists").parquet(copy_to))
    lines = spark.read.schema("file string, line long, texts array<string>").parquet(copy_to)

    headers = (lines.groupBy("file").agg(F.min("line").alias("first"), F.min_by("texts", "line").alias("header"))
               .withColumn("header", F.transform("header", lambda c: F.lower(F.trim(F.coalesce(c, F.lit("")))))))
    key = PRIMARY_KEYS[table]
    named = F.filter("header", lambda c: c != "")
    wrong = headers.where(~F.array_contains("header", key) | (F.size(F.array_distinct(named)) < F.size(named)))
    for row in wrong.limit(1).collect():
        raise ValueError(f"{row.file}: a header names every column once and has {key}; found {[c for c in row.header if c]}")
    places = headers.select("file", "first", F.struct(
        *[F.array_position("header", c).cast("int").alias(c) for c in names]).alias("place"))
    rows = lines.join(places, "file").where("line > first")
    return rows.select(
        F.struct(*[F.get("texts", F.col(f"place.{c}") - 1).alias(c) for c in names]).alias("cells"),
        F.array_compact(F.array(*[F.when(F.col(f"place.{c}") == 0, F.lit(c)) for c in names])).alias("lacking"))


def parse_cell(cell: Column, kind: DataType) -> tuple[Column, Column]:
    """The value of a text cell and whether it is wrong: neither empty nor readable as ``kind``.

    Text stays as written, spaces included.  Around other values spaces are dropped.
    Dates are ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd'T'HH:mm:ss`` with up to six
    decimals, and numbers must fit the type without rounding.
    """
    if isinstance(kind, StringType):
        return F.when(~cell.isin(*NULL_TOKENS), cell), F.lit(False)
    cell = F.trim(cell)
    cell = F.when(~cell.isin(*NULL_TOKENS), cell)
    if isinstance(kind, DecimalType):
        pattern = rf"-?[0-9]{{1,{kind.precision - kind.scale}}}(\.[0-9]{{1,{kind.scale}}})?"
    else:
        pattern = _PATTERNS[kind.simpleString()]
    value = F.when(cell.rlike(rf"\A(?:{pattern})\z"), cell.try_cast(kind))
    return value, cell.isNotNull() & value.isNull()


def coerce_types(lines: DataFrame, table: str) -> DataFrame:
    """``lines`` with a typed column for each of the table's, and ``bad_columns``.

    A cell that cannot be read gives NULL, and ``bad_columns`` names its column; the names are sorted.
    """
    parsed = {f.name: parse_cell(F.col(f"cells.{f.name}"), f.dataType) for f in SCHEMAS[table].fields}
    bad = F.array_compact(F.array(*[F.when(wrong, F.lit(c)) for c, (_, wrong) in sorted(parsed.items())]))
    return lines.select("*", bad.alias("bad_columns"), *[value.alias(c) for c, (value, _) in parsed.items()])


def apply_defaults(rows: DataFrame, table: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Give columns that a row's file lacks their default: ``created_at`` the load
    time, others the warehouse's or NULL.  An empty cell stays NULL."""
    created = F.lit(load_time) if load_time is not None else F.localtimestamp()
    defaults = {f.name: F.lit(DEFAULTS.get(table, {}).get(f.name)).cast(f.dataType) for f in SCHEMAS[table].fields}
    if "created_at" in defaults:
        defaults["created_at"] = created.cast("timestamp_ntz")
    return rows.withColumns({c: F.when(F.array_contains("lacking", c), value).otherwise(F.col(c))
                             for c, value in defaults.items()})


def load_csv_table(spark: SparkSession, path: str, table: str, copy_to: str, extra: tuple[str, ...] = (),
                   load_time: dt.datetime | None = None) -> DataFrame:
    """Read, type and complete one table: its columns, with ``cells``, ``lacking`` and ``bad_columns``."""
    return apply_defaults(coerce_types(read_csv_table(spark, path, table, copy_to, extra), table), table, load_time)
