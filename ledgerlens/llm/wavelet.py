"""Token ids in wavelet matrices: one compressed file for each shard.

A wavelet matrix keeps one plane of bits for every bit of an id, the highest
first.  Before each next plane the ids are sorted, stably, by the bit just
written, so a number of ones up to a place leads from plane to plane.  Reading an id,
counting one and finding its n-th occurrence need a step for each plane
and never the ids themselves.

A shard holds a range of ascending ``doc_id``.  It is one file of the stored table;
its rows are blocks of whole documents, each with its own matrix.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents
from ledgerlens.llm.tokenizing import id_bytes, reader, texts_of, tokenizer_file
from ledgerlens.llm.words import small_batches
from ledgerlens.session import new_run_dir

_HEAD = struct.Struct("<4sQB")
_MAGIC = b"WVM1"
#: Ids after which a block is closed.
BLOCK = 1 << 20


class WaveletMatrix:
    """Ids with random access, counts and occurrences straight from the bit planes."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self.ones = [np.append(0, np.cumsum(np.bitwise_count(p), dtype=np.int64)) for p in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = int(ids.max(initial=0)).bit_length()
        rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for shift in reversed(range(width)):
            bits = (rest & rest.dtype.type(1 << shift)) != 0
            planes.append(np.packbits(bits))
            # places are much faster than masks where bits change often
            rest = np.concatenate([rest.take(np.flatnonzero(~bits)), rest.take(np.flatnonzero(bits))])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        body = b"".join(p.tobytes() for p in self.planes)
        return _HEAD.pack(_MAGIC, self.size, len(self.planes)) + zstandard.ZstdCompressor(3).compress(body)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, size, width = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        body = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[_HEAD.size:]), dtype=np.uint8)
        return cls(size, list(body.reshape(width, -1)) if width else [])

    def _rank(self, plane: int, place: int) -> int:
        """Ones of a plane before a place."""
        byte, bit = divmod(place, 8)
        rest = int(self.planes[plane][byte]) >> (8 - bit) if bit else 0
        return int(self.ones[plane][byte]) + rest.bit_count()

    def _zeros(self, plane: int) -> int:
        return self.size - int(self.ones[plane][-1])

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.size:
            raise IndexError(place)
        value = 0
        for plane in range(len(self.planes)):
            ones = self._rank(plane, place)
            bit = self._rank(plane, place + 1) - ones
            value = value << 1 | bit
            place = self._zeros(plane) + ones if bit else place - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie below the last plane."""
        low = 0
        if value >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            a, b = self._rank(plane, low), self._rank(plane, end)
            if value >> (len(self.planes) - 1 - plane) & 1:
                low, end = self._zeros(plane) + a, self._zeros(plane) + b
            else:
                low, end = low - a, end - b
        return low, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of an id before a place, or all."""
        low, high = self._range(value, self.size if end is None else end)
        return high - low

    def find(self, value: int, n: int) -> int:
        """Place of the n-th occurrence of an id, from 0."""
        low, high = self._range(value, self.size)
        if not 0 <= n < high - low:
            raise IndexError(n)
        place = low + n
        for plane in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - plane) & 1
            nth = place - self._zeros(plane) if one else place
            low, high = 0, self.size
            while high - low > 1:  # the last place with at most nth such bits before it
                middle = (low + high) // 2
                ones = self._rank(plane, middle)
                low, high = (middle, high) if (ones if one else middle - ones) <= nth else (low, middle)
            place = low
        return place

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[plane], count=self.size).astype(bool)
            zeros = self._zeros(plane)
            above = np.empty_like(values)
            above[np.flatnonzero(~bits)] = values[:zeros]
            above[np.flatnonzero(bits)] = values[zeros:] | values.dtype.type(1 << (len(self.planes) - 1 - plane))
            values = above
        return values


def _write(path: str, end_id: int, block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, end, shard, number = reader(path, id_bytes), id_bytes([end_id]), TaskContext.get().partitionId(), 0
        doc_ids, parts = [], []

        def closed() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), dtype="<u4"))
            lengths = [len(p) // 4 for p in parts]
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "block": number, "doc_ids": doc_ids, "lengths": lengths, "matrix": matrix.to_bytes()}],
                pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                           ("lengths", pa.list_(pa.int64())), ("matrix", pa.binary())]))

        size = 0
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                doc_ids.append(doc_id)
                parts.append(b"".join(units.units(text)) + end)
                size += len(parts[-1]) // 4
                if size >= block:
                    yield closed()
                    doc_ids, parts, size, number = [], [], 0, number + 1
        if parts:
            yield closed()
    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            before, doc_ids, lengths, data = (batch.column(c)[row].as_py() for c in ("before", "doc_ids", "lengths", "matrix"))
            ids = WaveletMatrix.from_bytes(data).ids().astype("<u4").tobytes()
            at = np.append(0, np.cumsum(lengths))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(at[:-1] + before), pa.array(lengths, pa.int64()),
                 pa.array([ids[4 * a:4 * b] for a, b in zip(at[:-1], at[1:])], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def write_token_shards(docs: DataFrame, out: str, path: str, end_id: int = 2, block: int = BLOCK) -> None:
    """Write the ids of all documents to ``out``, in ascending order of ``doc_id``.

    ``path`` is a file of the ``tokenizers`` library.  Every document, a null or
    empty text too, ends with ``end_id``.  Rows without a ``doc_id`` come first;
    rows that repeat are written as often as they occur.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(_write(path, end_id, block), "shard int, block int, doc_ids array<long>, lengths array<long>, "
                                                    "matrix binary").write.option("compression", "none").parquet(out)


def read_token_shards(spark: SparkSession, out: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in written shards.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.schema("shard int, block int, doc_ids array<long>, lengths array<long>, matrix binary").parquet(out)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    totals = blocks.select("shard", "block", size.alias("size"))
    # two steps, so that no task sees more than one row for each shard or block of a shard
    shards = totals.groupBy("shard").agg(F.sum("size").alias("size"))
    base = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("base"))
    inside = totals.join(F.broadcast(base), "shard").select(
        "shard", "block", (F.col("base") + F.sum("size").over(Window.partitionBy("shard").orderBy("block"))
                           - F.col("size")).alias("before"))
    return (blocks.join(F.broadcast(inside), ["shard", "block"]).select("before", "doc_ids", "lengths", "matrix")
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum, read back from its written shard."""
    out = new_run_dir(spark, "token_shards")
    write_token_shards(documents(spark, folder), out, tokenizer_file("byte_bpe_50k.json"))
    return read_token_shards(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
