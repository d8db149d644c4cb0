"""Token counts with a transducer compiled from a tokenizer.

The transducer reads a text unit by unit, a unit being white space and the
visible characters behind it, and every arc carries the number of tokens that
the tokenizer emits for its unit.  No token spans two units, so the state
between them is always the same and the counts on the path add up to the count
of the text.  Arcs are compiled when they are first needed.

A long text is read in chunks.  A chunk that begins inside a unit does not
know its state, so its map from entry state to exit state and count is kept
open at both ends: the text before its first cut, the count of the middle, and the text
after its last cut.  Such maps compose in any grouping, here pairwise.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, packed, unpacked
from ledgerlens.llm.tokenizing import UnitReader, reader, texts_of, tokenizer_file
from ledgerlens.llm.words import small_batches

CHUNK = 1 << 16
_CUT, _LAST_UNIT = re.compile(r"(?<=\S)(?=\s)"), re.compile(r"\s+\S*\Z")


class ChunkMap(NamedTuple):
    """What a chunk does to the state: ``head`` ends the unit that was open before
    it, ``count`` tokens follow, and ``tail`` stays open.  A chunk without a cut
    is all ``head`` and its ``tail`` is None."""

    head: str
    count: int
    tail: str | None


def chunk_map(chunk: str, count: Callable[[str], int]) -> ChunkMap:
    first = _CUT.search(chunk)
    if first is None:
        return ChunkMap(chunk, 0, None)
    last = _LAST_UNIT.search(chunk).start()
    return ChunkMap(chunk[:first.start()], count(chunk[first.start():last]), chunk[last:])


def compose(one: ChunkMap, two: ChunkMap, count: Callable[[str], int]) -> ChunkMap:
    """The map of two neighbouring chunks."""
    seam = (one.head if one.tail is None else one.tail) + two.head
    if one.tail is not None and two.tail is not None:
        return ChunkMap(one.head, one.count + count(seam) + two.count, two.tail)
    inner = chunk_map(seam, count)
    if one.tail is not None:
        if inner.tail is None:
            return ChunkMap(one.head, one.count, inner.head)
        return ChunkMap(one.head, one.count + count(inner.head) + inner.count, inner.tail)
    if two.tail is not None:
        if inner.tail is None:
            return ChunkMap(inner.head, two.count, two.tail)
        return ChunkMap(inner.head, inner.count + count(inner.tail) + two.count, two.tail)
    return inner


def count_tokens(text: str, units: UnitReader, chunk: int = CHUNK) -> int:
    if len(text) <= chunk or units.odd(text):
        return sum(units.units(text))

    def count(part: str) -> int:
        return sum(units.units(part)) if part else 0

    maps = [chunk_map(text[at:at + chunk], count) for at in range(0, len(text), chunk)]
    while len(maps) > 1:
        maps = [compose(*maps[i:i + 2], count) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
    return count(maps[0].head) + maps[0].count + count(maps[0].tail or "")


def _count(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = reader(path, len)
        for batch in small_batches(batches):
            counts = [count_tokens(t, units) for t in texts_of(batch)]
            rest = [i for i, name in enumerate(batch.schema.names) if name != "text"]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in rest] + [pa.array(counts, pa.int64())],
                                             [batch.schema.names[i] for i in rest] + ["n_tokens"])
    return run


def with_token_counts(docs: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``path`` is a file of the ``tokenizers`` library; no begin or end token
    counts, and special tokens spelled out in a text are read as the library
    does by default.  A null text counts as empty.  Input columns with these
    three names are replaced.
    """
    rows = packed(docs, text=F.col("text"), n_bytes=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    kind = rows.schema["doc"].dataType.simpleString()
    counted = rows.mapInArrow(_count(path), f"doc {kind}, n_bytes long, n_tokens long")
    return unpacked(counted, docs.columns, n_bytes="n_bytes", n_tokens="n_tokens",
                    over_limit=F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    docs = documents(spark, folder).select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
