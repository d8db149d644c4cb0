"""Passages that an earlier document already has, found by recompression.

Every window of ``size`` consecutive words gets the name of a high-level symbol
inside it (:mod:`ledgerlens.llm.recompression`); equal windows get equal names.
A name that only one document has rules its windows out.  The few windows that
remain are compared by 128-bit codes of their words, and a word is removed when
a window over it also starts in a document with a smaller ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, packed, stored, unpacked
from ledgerlens.llm.recompression import window_names
from ledgerlens.llm.words import Words, mix, small_batches, span_codes

_SECOND_BASE = 0xC2B2AE3D27D4EB4F
_ROW = np.uint64(0xD6E8FEB86659FD93)


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and row of every window that lies in one document."""
    row = np.repeat(np.arange(len(words.rows) - 1), words.counts())
    starts = np.flatnonzero(np.arange(len(row)) + size <= words.first[1:][row])
    return starts, row[starts]


def _lists(values: np.ndarray, owner: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    """Values grouped by their ascending owner 0 to n - 1, as one list each."""
    offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def _name_windows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = Words(batch.column("text"))
            starts, row = _windows(words, size)
            names = window_names(words.codes(), starts, size)
            new = np.ones(len(names), dtype=bool)
            new[1:] = (names[1:] != names[:-1]) | (row[1:] != row[:-1])
            out = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), batch.column("digest"),
                 _lists(names[new].view(np.int64), row[new], batch.num_rows, pa.int64())],
                ["doc_id", "version", "digest", "names"])
            yield out.filter(pa.array(words.counts() >= size))
    return run


def _open_windows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Codes of the windows whose name other documents have too.

    Among equal windows of one batch only those of the smallest id go on to be
    compared; the others are settled here.  A passage that very many documents
    share so reaches the shuffle once a batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("names").is_valid())
            flat = pa.RecordBatch.from_arrays(
                [pc.struct_field(batch.column("doc"), "text"), batch.column("doc_id"), batch.column("version"),
                 batch.column("names")], ["text", "doc_id", "version", "names"])
            for part in small_batches(iter([flat])):
                yield _settle(part, size)
    return run


def _settle(part: pa.RecordBatch, size: int) -> pa.RecordBatch:
    words = Words(part.column("text"))
    starts, row = _windows(words, size)
    codes = words.codes()
    names = window_names(codes, starts, size)
    lists = part.column("names")
    of = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
    shared = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    wanted = np.isin(names + row.astype(np.uint64) * _ROW, shared + of.astype(np.uint64) * _ROW)
    starts, row = starts[wanted], row[wanted]
    one, two = (span_codes(codes, starts, starts + size, *base) for base in ((), (_SECOND_BASE,)))
    ids, versions = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "version"))
    order = np.lexsort((starts, row, ids[row], two, one))
    one, two, row, place = one[order], two[order], row[order], (starts - words.first[row])[order]
    new = np.ones(len(one), dtype=bool)
    new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    least = ids[row][np.flatnonzero(new)][np.cumsum(new) - 1] if len(new) else ids[row]
    known = ids[row] > least
    # settled ones form one list a document, the others one list a window code and document
    one[known], two[known] = mix(ids[row[known]].astype(np.uint64)), np.uint64(0)
    order = np.lexsort((row, two, one, known))
    one, two, row, place, known = (x[order] for x in (one, two, row, place, known))
    new = np.ones(len(one), dtype=bool)
    new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1]) | (row[1:] != row[:-1]) | (known[1:] != known[:-1])
    at = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays(
        [pa.array(one[at].view(np.int64)), pa.array(two[at].view(np.int64)), pa.array(ids[row[at]]),
         pa.array(versions[row[at]]), pa.array(known[at]),
         _lists(place, np.cumsum(new) - 1, len(at), pa.int32())],
        ["one", "two", "doc_id", "version", "known", "places"])


def _cut(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts without their removed words and the white space after those."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pa.RecordBatch.from_arrays([batch.column("doc"), pc.struct_field(batch.column("doc"), "text"),
                                               batch.column("places"), batch.column("whole")],
                                              ["doc", "text", "places", "whole"])
            for part in small_batches(iter([flat])):
                words, lists = Words(part.column("text")), part.column("places")
                of = np.repeat(np.arange(part.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                at = words.first[of] + lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(depth, at, 1)
                np.add.at(depth, at + size, -1)
                whole = part.column("whole").fill_null(False).to_numpy(zero_copy_only=False)
                gone = (np.cumsum(depth[:-1]) > 0) | np.repeat(whole, words.counts())
                # each word owns the bytes up to the next word of its document
                until = np.append(words.starts[1:], len(words.data))
                until = np.minimum(until, np.repeat(words.rows[1:], words.counts()))
                edges = np.zeros(len(words.data) + 1, dtype=np.int8)
                edges[words.starts[gone]] += 1
                np.subtract.at(edges, until[gone], 1)
                keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
                offsets = np.append(0, np.cumsum(keep))[words.rows]
                text = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), part.num_rows,
                    [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep])])
                removed = np.append(0, np.cumsum(gone))[words.first]
                text = pc.if_else(part.column("text").is_valid(), text.cast(pa.large_string()), None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), text.cast(pa.string()), pa.array(words.counts().astype(np.int64)),
                     pa.array(np.diff(removed).astype(np.int64))], ["doc", "kept", "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """``docs`` without the passages that a document with a smaller id has.

    Words are ``[^\\x20\\x09-\\x0D]+``.  A word goes when some window of ``size``
    words over it also starts in a document with a smaller ``doc_id``; windows
    are judged on the input.  ``text`` loses the words and the white space after
    them; ``n_words`` and ``n_removed`` count words before, and removed.

    Texts under ``size`` words and null texts stay as they are.  Rows without a
    ``doc_id`` stay whole and rule nothing out.  Rows that share a ``doc_id`` do
    not rule each other out.  Input columns named ``n_words`` or ``n_removed``
    are replaced; an empty table gives an empty table.
    """
    columns = docs.columns
    rows = packed(docs, doc_id=F.col("doc_id").cast("long"), version=F.xxhash64("text"))
    named = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"),
                    F.unhex(F.sha2("text", 256)).alias("digest")).where("doc_id is not null and text is not null")
        .mapInArrow(_name_windows(size), "doc_id long, version long, digest binary, names array<long>"),
        "passage_names")
    # exact copies are settled at once: only the smallest id of a text is compared further
    owner = named.groupBy("digest").agg(F.min("doc_id").alias("owner"))
    owned = named.join(owner, "digest")
    copies = owned.where("doc_id > owner").select("doc_id", "version", F.lit(True).alias("whole"),
                                                 F.lit(None).cast("array<int>").alias("places"))
    originals = owned.where("doc_id = owner")
    names = originals.select("doc_id", F.explode("names").alias("name"))
    shared = (names.groupBy("name").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("name"))
    suspects = (names.join(shared, "name", "left_semi").groupBy("doc_id").agg(F.collect_set("name").alias("names"))
                .join(originals.select("doc_id", "version").distinct(), "doc_id"))
    windows = rows.join(suspects, ["doc_id", "version"], "left").mapInArrow(
        _open_windows(size), "one long, two long, doc_id long, version long, known boolean, places array<int>")
    earliest = F.min("doc_id").over(Window.partitionBy("one", "two"))
    places = (windows.withColumn("earliest", earliest).where("known or doc_id > earliest")
              .groupBy("doc_id", "version").agg(F.flatten(F.collect_list("places")).alias("places"))
              .select("doc_id", "version", F.lit(False).alias("whole"), "places"))
    cuts = copies.union(places).groupBy("doc_id", "version").agg(
        F.max("whole").alias("whole"), F.first("places", ignorenulls=True).alias("places"))
    kind = rows.schema["doc"].dataType.simpleString()
    done = rows.join(cuts, ["doc_id", "version"], "left").mapInArrow(
        _cut(size), f"doc {kind}, kept string, n_words long, n_removed long")
    return unpacked(done, columns, text="kept", n_words="n_words", n_removed="n_removed")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document keeps when passages of earlier documents go."""
    done = remove_repeated_passages(documents(spark, folder))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
