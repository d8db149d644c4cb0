"""Vector codes against k-means that measures every distance in every round."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.vector_codes import _measure, _undecided, code_vectors, coded_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, entry string, code int"


def plain(vectors, parts, entries, rounds):
    """Codebooks and entries, measuring everything each time; ``vectors`` are in order of their ids."""
    cut = np.array(vectors, np.int64).reshape(len(vectors), parts, -1)
    book = cut[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        entry = np.stack([((cut[:, p, None] - book[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)
        for p in range(parts if turn < rounds else 0):
            for e in range(book.shape[1]):
                mine = cut[entry[:, p] == e, p]
                if len(mine):
                    book[p, e] = mine.sum(0) // len(mine)
    error = ((cut - book[np.arange(parts), entry]) ** 2).sum((1, 2))
    return book, entry, error


def test_codes_of_embeddings(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(300, 16)), rng.integers(-2, 3, (200, 16)), np.ones((100, 16)),
                              np.full((1, 16), 1e5)]).astype(np.float32)
    vectors = vectors[rng.permutation(len(vectors))]
    labels = [None if i % 3 == 0 else i % 2 for i in range(len(vectors))]
    rows = [(i, v.tolist(), k, "x", "y", 1) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(-5, None, 1), (-4, [None] + [1.0] * 15, 1), (-3, [float("nan")] * 16, 1), (-2, [float("inf")] * 16, None),
           (700, [1.0] * 8, 1), (701, [], 1)]
    df = spark.createDataFrame(rows + [(*r, "x", "y", 1) for r in odd], SCHEMA).repartition(7)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    book, entry, error = plain(np.floor(vectors.astype(np.float64) * 4096), 8, 16, 6)
    digest = hashlib.sha256(",".join(map(str, book.ravel())).encode()).hexdigest()
    got = sorted(map(tuple, coded_embeddings(spark, str(tmp_path)).collect()))
    assert got == [(i, "".join(f"{e:02x}" for e in entry[i]), int(error[i]),
                    int(sum(e for e, k in zip(error, labels) if k == labels[i])), digest) for i in range(len(vectors))]


def test_few_vectors_and_none(spark):
    rows = spark.createDataFrame([(2, [5, 5]), (1, [1, 2]), (1, [1, 2])], "vec_id int, vector array<long>")
    books, codes = code_vectors(rows.withColumn("label", F.lit("a")), parts=2, entries=9)
    assert books.tolist() == [[[1], [1], [5]], [[2], [2], [5]]]
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == [(1, "0000", 0), (1, "0000", 0), (2, "0202", 0)]
    none = rows.where("vec_id > 5").withColumn("label", F.lit("a"))
    assert code_vectors(none)[1].count() == 0
    assert code_vectors(rows.withColumn("label", F.lit("a")), parts=8)[1].count() == 0


def test_bounds_never_hide_a_change_and_spare_most_measurements():
    rng = np.random.default_rng(4)
    parts = rng.integers(-3000, 3000, (5000, 8))
    history = [parts[:16].copy()]
    for _ in range(5):
        history.append(history[-1] + rng.integers(-40, 40, (16, 8)))
    history = np.array(history)
    entry, own, other = _measure(parts, history[1])
    stamp = np.ones(len(parts), np.int8)
    again = _undecided(entry, stamp, np.sqrt(own).astype("f4"), np.sqrt(other).astype("f4"), history)
    now = _measure(parts, history[-1])[0]
    assert not ((now != entry) & ~again).any()
    assert again.mean() < 0.7
