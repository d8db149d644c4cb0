"""Versioned table folders with an atomic switch.

Parquet has no transactions, so a multi-table replacement is written as a new
version folder and published by a commit record written last.  Readers take
the newest committed version, so they see either the whole previous set of
tables or the whole new one.  A job that stops before its commit leaves an
unpublished folder that no reader ever looks at.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def new_version() -> str:
    """A sortable, unique version name."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}/{table}"


def commit(spark: SparkSession, root: str, version: str, tables: list[str]) -> None:
    """Publish ``version``: one small record, written after every table."""
    rec = spark.createDataFrame([(version, ",".join(tables))], "version string, tables string")
    rec.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/commits/{version}")


def current_version(spark: SparkSession, root: str) -> str | None:
    try:
        rows = (spark.read.schema("version string, tables string").option("recursiveFileLookup", True)
                .json(f"{root.rstrip('/')}/commits"))
        return rows.agg(F.max("version")).first()[0]
    except AnalysisException:
        return None


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table as of the newest committed version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(version_path(root, version, table))
