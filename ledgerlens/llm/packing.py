"""Packing of tokenised documents into training sequences: concatenate and cut.

All documents form one long stream of ids.  A first pass tokenises each input
partition, numbers its ids from 0 and stores them.  Prefix sums over the
partitions' totals give every partition its place in the stream.  A second
pass cuts the stream into windows of equal length; only the last one is short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, stored
from ledgerlens.llm.tokenizing import REMEMBERED, id_bytes, reader, texts_of, tokenizer_file
from ledgerlens.llm.words import release_memory, small_batches

#: A longer document is stored in several rows of so many windows.
_WINDOWS_A_ROW = 32


def _tokenise(path: str, end_id: int, longest: int,
              remembered: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        units, before, end = reader(path, id_bytes, remembered), 0, id_bytes([end_id])
        part = TaskContext.get().partitionId()
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                ids = b"".join(units.units(text)) + end
                for at in range(0, len(ids), 4 * longest):
                    piece = ids[at:at + 4 * longest]
                    rows.append((doc_id, at // 4, len(ids) // 4, before, piece))
                    before += len(piece) // 4
            columns = list(zip(*rows))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), part, dtype=np.int32))] + [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["part", "doc_id", "start", "doc_tokens", "before", "ids"])
    return run


def pack(docs: DataFrame, path: str, end_id: int = 1, length: int = 2048,
         remembered: int = REMEMBERED) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` ids.

    ``path`` is a file of the ``tokenizers`` library.  Each document, a null or
    empty text too, ends with ``end_id``; special tokens are not added.  Every
    id lies in one piece: ``start`` counts the document's ids before it,
    ``offset`` those of its sequence.  ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit integers.  Only the last sequence is short.
    Rows that repeat are packed as often as they occur.  A worker remembers the ids of
    twice ``remembered`` words: fewer take less memory and more time.
    """
    ids = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_tokenise(path, end_id, length * _WINDOWS_A_ROW, remembered),
                    "part int, doc_id long, start long, doc_tokens long, before long, ids binary"), "packed_ids")
    # one row for each input partition, so small enough for every task at any size
    totals = ids.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("total"))
    base = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    placed = ids.join(F.broadcast(base), "part").withColumns(
        {"at": F.col("base") + F.col("before"), "n": (F.octet_length("ids") / 4).cast("long")})
    first, last = F.expr(f"at div {length}"), F.expr(f"(at + n - 1) div {length}")
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    skip = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("at"))
    pieces = pieces.withColumn("skip", skip).withColumn(
        "length", F.least(F.col("n"), (F.col("sequence_id") + 1) * length - F.col("at")) - F.col("skip"))
    return pieces.select(
        "doc_id", (F.col("start") + F.col("skip")).alias("start"), "length", "doc_tokens", "sequence_id",
        (F.col("at") + F.col("skip") - F.col("sequence_id") * length).alias("offset"),
        F.substring("ids", (F.col("skip") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = pack(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
