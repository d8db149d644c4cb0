"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    It is computed once however often it is used, and no lost executor can
    force its inputs to be computed again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """All columns of a row as one struct ``doc``, beside columns of our own.

    Whatever the input calls its columns then cannot clash with ours.
    """
    return docs.select(F.struct("*").alias("doc"), *[c.alias(k) for k, c in columns.items()])


def unpacked(df: DataFrame, columns: list[str], **added: Column | str) -> DataFrame:
    """The columns of ``doc`` again, with ``added`` ones that replace their namesakes."""
    new = {k: F.col(v) if isinstance(v, str) else v for k, v in added.items()}
    old = [new.pop(c).alias(c) if c in new else F.col("doc").getField(c).alias(c) for c in columns]
    return df.select(*old, *[c.alias(k) for k, c in new.items()])
