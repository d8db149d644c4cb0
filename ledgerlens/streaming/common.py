"""Helpers shared by the streaming jobs.

Every job runs ``foreachBatch`` (or a file sink) with a checkpoint folder,
so Spark records which input files each micro-batch covered.  A restart
replays an unfinished batch with the same id and the same rows; the batch
writers below overwrite the batch's own folder, so a replay leaves exactly
one copy of its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ledgerlens.schema import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Stream the Parquet files of one table as they land in ``folder``.

    Paths are matched by ``<table>*.parquet`` so a landing folder can hold
    many arrivals of the table next to other tables.  An arrival is a file, or a
    folder of files with any names, as Spark writes them.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def write_batch(df: DataFrame, store: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``store/batch_id=<id>``, replacing a
    partial or earlier copy of the same batch."""
    df.write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch_id={batch_id}")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_batches(spark: SparkSession, store: str, schema: StructType, upto: int) -> DataFrame:
    """Rows of the stored batches up to one, with their ``batch_id``."""
    return spark.read.schema(schema).parquet(store).filter(F.col("batch_id") <= upto)


def latest_results(results: DataFrame, key: str) -> DataFrame:
    """Each key's result from the last batch that judged it.

    A batch that finds no result any more writes nulls, which drop out.
    """
    values = [c for c in results.columns if c not in (key, "batch_id")]
    last = F.max_by(F.struct(*values), "batch_id").alias("r")
    return (results.groupBy(key).agg(last).select(key, *[F.col(f"r.{c}").alias(c) for c in values])
            .filter(F.col(values[0]).isNotNull()))


def run_available(query_builder, checkpoint: str, trigger_once: bool = True):
    """Start a query on everything available, wait for it and return it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
