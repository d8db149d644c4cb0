"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

A vector is cut into equal parts and every part position has a small codebook.
Rounds of exact integer k-means fit the codebooks to all vectors: each part goes
to its nearest entry, then each entry moves to the mean of its parts.

Most parts keep their entry from round to round, and norm-of-sum bounds show it
without measuring distances again.  For each part a row keeps the distances to its
own entry and to the nearest other one, as of the round in which they were last
measured: the bounds' round stamp.  All codebooks so far are kept, so the true net
displacement of every entry since that round is known.  It is never more than the
sum of the steps in between.  Only parts whose bounds, shifted by it, no longer
tell the two entries apart are compared with the whole codebook again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored
from ledgerlens.llm.vector_search import quantised

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Bounds are rounded numbers; they must differ by more than this share to decide.
MARGIN = 1e-6
#: Vectors compared with a codebook at a time.
ROWS = 4096
STATE = ("vec_id long, label string, vector array<long>, entry array<tinyint>, stamp array<tinyint>, own array<float>, "
         "other array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def _measure(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry, squared distance to it, and squared distance to the next nearest."""
    squares = np.stack([((parts - entry) ** 2).sum(axis=1) for entry in book], axis=1)
    nearest = squares.argmin(axis=1)
    rows = np.arange(len(parts))
    own = squares[rows, nearest]
    if len(book) == 1:
        return nearest, own, np.full(len(parts), np.inf)
    squares[rows, nearest] = np.iinfo(np.int64).max
    return nearest, own, squares.min(axis=1)


def _undecided(entry: np.ndarray, stamp: np.ndarray, own: np.ndarray, other: np.ndarray,
               history: np.ndarray) -> np.ndarray:
    """Rows whose part may have changed its entry since its distances were measured.

    ``history`` holds the codebooks of one part position, one for each round so far.
    """
    moved = np.sqrt(((history[-1] - history).astype(np.float64) ** 2).sum(axis=2))
    # The farthest that any entry but the k-th has moved since each round.
    ordered = np.sort(moved, axis=1)
    second = ordered[:, -2] if moved.shape[1] > 1 else ordered[:, -1]
    rest = np.where(np.arange(moved.shape[1]) == moved.argmax(axis=1)[:, None], second[:, None], ordered[:, -1:])
    most = own + moved[stamp, entry]
    least = other - rest[stamp, entry]
    return ~(most * (1 + MARGIN) + MARGIN < least * (1 - MARGIN))


def _assign(history: np.ndarray) -> Callable:
    """A function that brings the state of every row up to the last codebooks.

    ``history`` has the codebooks by round, part and entry.
    """
    now, n_parts = len(history) - 1, history.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                parts = _matrix(batch.column("vector")).reshape(batch.num_rows, n_parts, -1)
                state = {c: _matrix(batch.column(c)).copy() for c in ("entry", "stamp", "own", "other")}
                entry, stamp, own, other = state.values()
                for p in range(n_parts):
                    again = stamp[:, p] < 0
                    known = np.flatnonzero(~again)
                    again[known] = _undecided(*(s[known, p] for s in state.values()), history[:, p])
                    if again.any():
                        entry[again, p], near, far = _measure(parts[again, p], history[now, p])
                        own[again, p], other[again, p], stamp[again, p] = np.sqrt(near), np.sqrt(far), now
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(_lists, state.values())], whole.schema.names)
    return run


def _sums(n_entries: int) -> Callable:
    """The sum and number of the parts at every entry, one row for each entry and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = counts = None
        for batch in batches:
            if not batch.num_rows:
                continue
            entry = _matrix(batch.column("entry"))
            parts = _matrix(batch.column("vector")).reshape(*entry.shape, -1)
            if total is None:
                total = np.zeros((entry.shape[1], n_entries, parts.shape[2]), np.int64)
                counts = np.zeros(total.shape[:2], np.int64)
            for p in range(entry.shape[1]):
                np.add.at(total[p], entry[:, p], parts[:, p])
                counts[p] += np.bincount(entry[:, p], minlength=n_entries)
        if total is not None:
            part, index = np.indices(counts.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.ravel()), pa.array(index.ravel()), pa.array(counts.ravel()),
                 _lists(total.reshape(-1, total.shape[2]))], ["part", "entry", "n", "total"])
    return run


def _moved(book: np.ndarray, state: DataFrame) -> np.ndarray:
    """The codebooks with every entry at the mean of its parts, rounded down."""
    sums = (state.select("vector", "entry")
            .mapInArrow(_sums(book.shape[1]), "part long, entry long, n long, total array<long>")
            .select("part", "entry", "n", F.posexplode("total").alias("at", "x"))
            .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("x").alias("total")))
    new = book.copy()
    for r in sums.where("n > 0").collect():  # one row for each number in the codebooks
        new[r["part"], r["entry"], r["at"]] = r["total"] // r["n"]
    return new


def _codes(book: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry, vectors = _matrix(batch.column("entry")), _matrix(batch.column("vector"))
            meant = book[np.arange(len(book)), entry].reshape(vectors.shape)
            error = ((vectors - meant) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in entry], pa.string()),
                 pa.array(error)], ["vec_id", "label", "code", "error"])
    return run


def code_vectors(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> tuple[np.ndarray, DataFrame]:
    """Fit codebooks to ``rows`` (vec_id, label, vector: array of longs) and code every vector.

    Returns the codebooks (part, entry, component) and a table of ``vec_id``,
    ``label`` as text, ``code`` (two hex digits for each part) and ``error``, the
    squared distance between the vector and what its code stands for.

    The codebooks start as the parts of the vectors with the smallest ids.  Equal
    distances go to the lower entry; an entry without parts stays where it is.  Null
    vectors and those with null components take no part, nor do vectors with
    another length than the smallest id's, or all if ``parts`` does not divide
    that.  Rows that share an id are coded each for itself.  At most 127 entries.

    States between rounds are cached on the executors.  What is lost with one of them
    is worked out again from the vectors and the codebooks, whose history is small.
    """
    usable = stored(rows.where("size(vector) > 0 and not exists(vector, x -> x is null)")
                    .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                            "vector"), "vectors")
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    width = len(first[0].vector) if first else 0
    first = [r.vector for r in first if len(r.vector) == width]
    if not first or width % parts:
        return np.zeros((parts, 0, 0), np.int64), usable.limit(0).selectExpr("vec_id", "label", "'' as code", "0L as error")
    books = [np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)]
    state = usable.where(F.size("vector") == width).select("*", *[
        F.array_repeat(F.lit(-1).cast(kind), parts).alias(c)
        for c, kind in (("entry", "tinyint"), ("stamp", "tinyint"), ("own", "float"), ("other", "float"))])
    before = None
    for _ in range(rounds):
        state = state.mapInArrow(_assign(np.array(books)), STATE).persist(StorageLevel.DISK_ONLY)
        books.append(_moved(books[-1], state))
        if before is not None:
            before.unpersist()
        before = state
    done = stored(state.mapInArrow(_assign(np.array(books)), STATE)
                  .mapInArrow(_codes(books[-1]), "vec_id long, label string, code string, error long"), "vector_codes")
    if before is not None:
        before.unpersist()
    return books[-1], done


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding and its error, alone and summed over its label."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    books, codes = code_vectors(rows.select("vec_id", "label", quantised(scale=4096).alias("vector")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    return (codes.alias("c").join(labels.alias("l"), F.expr("c.label <=> l.label"))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
