"""The language of a text, from the letters of its words.

Words and the groups of two to five letters in them are hashed to the rows of an
embedding table.  The mean of the rows of a text goes through a linear layer to a
softmax over the languages.  Both are trained by stochastic gradient descent on a
bounded sample of labelled texts.  Every step sees a random handful of a text's
features, so that short texts are learnt as well as long ones.

A part of the sample is kept from training.  It settles how sure the softmax may be
of itself, and below which score an answer is better rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, packed, unpacked
from ledgerlens.llm.toxicity import held_out
from ledgerlens.llm.words import mix, span_codes

#: What texts without a letter are said to be written in.
UNKNOWN = "und"
#: Rows and columns of the embedding table.
BUCKETS, WIDTH = 1 << 17, 16
#: Lengths of letter groups; a space before and after a word counts.
GROUPS = (2, 3, 4, 5)
#: Characters that are looked at together; longer texts are cut.
PIECE = 1 << 18
_SPACE = 32


class Model(NamedTuple):
    languages: list[str]
    table: np.ndarray     # each embedding through the linear layer, in whole steps of 2 ** -20, so that sums are exact
    bias: np.ndarray
    sharpness: float      # factor on the softmax's input that fits its scores to how often it is right
    least: float          # answers with a lower score are rejected


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of each code point, and a space for all that are no letters."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else _SPACE for c in map(chr, range(sys.maxunicode + 1))], np.uint64)


def _pieces(texts: Iterable[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about PIECE characters, each with the rows that they belong to."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE):
            part = text[at:at + PIECE]
            if size + len(part) > PIECE and parts:
                yield rows, parts
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(part)
            size += len(part)
    if parts:
        yield rows, parts


class _Features:
    """The distinct words of some texts and the buckets of their features."""

    def __init__(self, texts: list[str]):
        joined = " " + " ".join(texts) + " "
        letters = _letters()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        edges = np.flatnonzero(np.diff(letters != _SPACE)) + 1
        starts, ends, values = edges[::2], edges[1::2], mix(letters)
        _, first, self.word = np.unique(span_codes(values, starts, ends), return_index=True, return_inverse=True)
        # words of text i are word[at[i]:at[i + 1]]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.at = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]) + 1)
        begin, end = starts[first] - 1, ends[first] + 1
        #: (bucket of each feature, number of features of each word) for whole words and every group length
        self.buckets = [(span_codes(values, begin, end) % np.uint64(BUCKETS), np.ones(len(first), np.int64))]
        for n in GROUPS:
            count = np.maximum(end - begin - n + 1, 0)
            inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(begin, count) + inside
            self.buckets.append((span_codes(values, at, at + n) % np.uint64(BUCKETS), count))

    def counts(self) -> np.ndarray:
        """How often each bucket occurs in all texts together."""
        times = np.bincount(self.word, minlength=len(self.buckets[0][0]))
        return sum(np.bincount(b.astype(np.int64), np.repeat(times, n), BUCKETS) for b, n in self.buckets)

    def sums(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum of the table's rows over each text's features, and the number of features."""
        words = sum(_sums(table[b], np.concatenate([[0], np.cumsum(n)])) for b, n in self.buckets)
        sizes = sum(n for _, n in self.buckets)
        return _sums(words[self.word], self.at), _sums(sizes[self.word], self.at)


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of values[at[i]:at[i + 1]] for each i."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return np.diff(total[at], axis=0)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            total = np.zeros(BUCKETS)
            for _, parts in _pieces([text.as_py()]):
                total += _Features(parts).counts()
            used = np.flatnonzero(total)
            if len(used):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()]), pa.array([used.astype("<i4").tobytes()]),
                     pa.array([total[used].astype("<f4").tobytes()])], ["lang", "buckets", "counts"])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(examples: list[tuple[str, np.ndarray, np.ndarray]], steps: int = 3000, rate: float = 0.5, batch: int = 16,
        right: float = 0.99) -> Model:
    """Train on (language, buckets, counts) of each example; one in five serves for calibration.

    Every step draws ``batch`` examples, all languages alike.  Accepted answers should
    be right in a share of ``right`` of all cases.
    """
    rng = np.random.default_rng(0)
    languages = sorted({e[0] for e in examples})
    examples = [examples[i] for i in rng.permutation(len(examples))]
    label = np.array([languages.index(e[0]) for e in examples], np.int64)
    reach = [np.cumsum(e[2], dtype=np.float64) for e in examples]
    table = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    layer, bias = np.zeros((WIDTH, len(languages))), np.zeros(len(languages))

    def handful(i: int) -> np.ndarray:
        """Four to about a thousand features of an example, as often as they occur."""
        drawn = rng.random(int(2 ** rng.uniform(2, 10))) * reach[i][-1]
        return examples[i][1][np.searchsorted(reach[i], drawn, side="right")]

    def means(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        drawn = [handful(i) for i in rows]
        sizes = np.array([len(d) for d in drawn])
        used = np.concatenate(drawn)
        return np.add.reduceat(table[used], np.cumsum(sizes) - sizes) / sizes[:, None], used, sizes

    kept = np.arange(len(examples)) % 5 == 4
    learnt = np.flatnonzero(~kept)
    even = 1 / np.bincount(label[learnt], minlength=len(languages)).clip(1)[label[learnt]]
    for step in range(steps if len(languages) > 1 else 0):
        rows = rng.choice(learnt, batch, p=even / even.sum())
        mean, used, sizes = means(rows)
        off = _softmax(mean @ layer + bias)
        off[np.arange(batch), label[rows]] -= 1
        off *= rate * (1 - step / steps)
        np.subtract.at(table, used, np.repeat(off @ layer.T / sizes[:, None], sizes, axis=0))
        layer -= mean.T @ off
        bias -= off.sum(axis=0)

    sharpness, least = 1.0, 0.0
    judged = np.repeat(np.flatnonzero(kept), 5)
    if len(languages) > 1 and len(judged):
        inputs, truth = means(judged)[0] @ layer + bias, label[judged]
        losses = {s: -np.log(_softmax(inputs * s)[np.arange(len(truth)), truth] + 1e-9).mean()
                  for s in np.geomspace(0.1, 10, 41)}
        sharpness = float(min(losses, key=losses.get))
        chances = _softmax(inputs * sharpness)
        order = np.argsort(-chances.max(axis=1), kind="stable")
        share = np.cumsum((chances.argmax(axis=1) == truth)[order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(share >= right)
        least = float(chances.max(axis=1)[order[enough[-1]]]) if len(enough) else 1.0
    # the layer is linear: the mean of its answers is its answer to the mean, and takes fewer numbers
    return Model(languages, np.rint(table @ layer * 2 ** 20).astype(np.int32), bias, sharpness, least)


def train(docs: DataFrame, examples: int = 1000) -> Model:
    """Fit on about ``examples`` texts of each language in ``docs`` (text, lang, doc_id), or all if there are fewer.

    Documents without a language or text, and held-out ones, are left out.  The sample
    goes by a hash of id and text, so it is the same in every run.  Only counts of
    hashed features come to the driver, whatever the length of the texts.
    """
    usable = docs.where("text is not null and lang is not null").where(~held_out("doc_id")).select(
        F.col("lang").cast("string").alias("lang"), "text", F.xxhash64("doc_id", "text", F.lit(3)).alias("draw"))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"))  # one row for each language
    drawn = usable.join(F.broadcast(sizes), "lang").where(F.pmod("draw", F.lit(1 << 30)) < F.lit(examples << 30) / F.col("n"))
    rows = drawn.select("lang", "text").mapInArrow(_counted, "lang string, buckets binary, counts binary")
    found = sorted((r.lang, bytes(r.buckets), bytes(r.counts)) for r in rows.collect())
    return fit([(lang, np.frombuffer(buckets, "<i4"), np.frombuffer(counts, "<f4")) for lang, buckets, counts in found])


def _identify(model: Model, text_at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in pc.struct_field(batch.column("doc"), [text_at]))
            total, sizes = np.zeros((batch.num_rows, model.table.shape[1]), np.int64), np.zeros(batch.num_rows, np.int64)
            for rows, parts in _pieces(texts):
                sums, n = _Features(parts).sums(model.table)
                np.add.at(total, rows, sums)
                np.add.at(sizes, rows, n)
            languages, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            some = np.flatnonzero(sizes)
            if model.languages and len(some):
                mean = total[some] / sizes[some, None] / 2 ** 20
                chances = _softmax((mean + model.bias) * model.sharpness)
                languages[some] = np.array(model.languages, object)[chances.argmax(axis=1)]
                scores[some] = chances.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(languages, pa.string()), pa.array(scores),
                 pa.array((sizes > 0) & (scores >= model.least))], ["doc", "lang_pred", "score", "accepted"])
    return run


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language, its ``score`` (0 to 1) and ``accepted``.

    ``accepted`` is false where the score is too low to trust the answer.  Texts that are
    null or have no letter get the language "und" and score 0, and so do all texts if the
    model knows no language.  Input columns with these names are replaced.
    """
    rows = packed(docs)
    kind = rows.schema["doc"].dataType.simpleString()
    found = rows.mapInArrow(_identify(model, docs.columns.index("text")),
                            f"doc {kind}, lang_pred string, score double, accepted boolean")
    return unpacked(found, docs.columns, lang_pred="lang_pred", score="score", accepted="accepted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    docs = documents(spark, folder)
    found = identify_languages(docs.select("doc_id", "text"), train(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")
