"""Toxicity by the nearest labelled examples.

A bounded sample of labelled documents serves as examples.  Texts are weighted by
TF-IDF over the terms that tell toxic and clean examples apart, and compared by
exact cosine.  The examples' weights form an inverted index in blocks, each with
the highest weight of every term, so that whole blocks are skipped that cannot
hold one of the nearest.  The nearest examples vote, each by its cosine, and
their share of toxic votes is mapped to a probability learnt on the examples
themselves, each judged by the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, packed, unpacked
from ledgerlens.llm.tokenizing import forget, texts_of
from ledgerlens.llm.words import small_batches

_TERM = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that are terms of their own.
BEGINNINGS = (4, 5, 6)


class Model(NamedTuple):
    """An index of examples and what their votes mean."""

    terms: dict[str, int]
    rarity: np.ndarray    # inverse document frequency of each term
    weights: np.ndarray   # terms x examples, unit length per example
    highest: np.ndarray   # terms x blocks
    toxic: np.ndarray     # label of each example
    doc_ids: np.ndarray
    steps: np.ndarray     # upper vote shares of the calibration ...
    chances: np.ndarray   # ... and the probability up to each
    base: float           # probability for a text without any of the terms
    block: int
    neighbours: int


def terms_of(word: str) -> list[str]:
    """A word and its beginnings, which find inflected and compound forms."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


def term_counts(text: str, terms: dict[str, int]) -> dict[int, int]:
    counts: dict[int, int] = {}
    for word, n in Counter(_TERM.findall(text.lower())).items():
        for term in terms_of(word):
            at = terms.get(term)
            if at is not None:
                counts[at] = counts.get(at, 0) + n
    return counts


def _weigh(counts: dict[int, int], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.fromiter(counts, dtype=np.int64, count=len(counts))
    weights = (1 + np.log(np.fromiter(counts.values(), dtype=np.float64, count=len(counts)))) * rarity[at]
    return at, weights / np.sqrt((weights ** 2).sum())


def nearest(model: Model, at: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """The examples of highest cosine, ties to the first, and their cosines."""
    bounds = weights @ model.highest[at]
    found, score = np.zeros(0, dtype=np.int64), np.zeros(0)
    for block in np.argsort(-bounds, kind="stable"):
        if bounds[block] <= 0 or len(found) == model.neighbours and bounds[block] < score[-1]:
            break
        begin = block * model.block
        cosines = weights @ model.weights[at, begin:begin + model.block]
        new = np.flatnonzero(cosines > 0)
        new = new[new + begin != skip]
        found, score = np.concatenate([found, new + begin]), np.concatenate([score, cosines[new]])
        best = np.lexsort((found, -score))[:model.neighbours]
        found, score = found[best], score[best]
    return found, score


def _share(model: Model, found: np.ndarray, score: np.ndarray) -> float:
    return float((score * model.toxic[found]).sum() / score.sum()) if len(found) else -1.0


def _calibrate(shares: np.ndarray, toxic: np.ndarray, weight: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """A rising step function from vote share to probability (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for share in np.unique(shares):
        same = shares == share
        blocks.append([share, float((weight * toxic)[same].sum() + prior), float(weight[same].sum() + 1)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            top, hits, total = blocks.pop()
            blocks[-1] = [top, blocks[-1][1] + hits, blocks[-1][2] + total]
    return np.array([b[0] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


def fit(examples: list[tuple[int, str, int]], toxic_rate: float, max_terms: int = 256, neighbours: int = 15,
        block: int = 64) -> Model:
    """An index of (doc_id, text, toxic) examples.

    ``toxic_rate`` is the share of toxic documents among all, which the sample
    need not have.  A term is used if it is in at least one in fifty of the toxic or the clean
    examples, ten times as common there as in the others, and too often for chance.
    """
    examples = sorted(examples)
    toxic = np.array([e[2] for e in examples], dtype=np.float64)
    seen = [Counter(), Counter()]
    for _, text, label in examples:
        seen[label].update({t for w in set(_TERM.findall((text or "").lower())) for t in terms_of(w)})
    sizes = [max(1.0, float((toxic == label).sum())) for label in (0, 1)]
    # among so many terms, some differ this much by chance alone
    chance = 5 + np.log(1 + len(seen[0].keys() | seen[1].keys()))
    strength = {}
    for label in (0, 1):
        for term, n in seen[label].items():
            here, there = n / sizes[label], (seen[1 - label][term] + 0.5) / sizes[1 - label]
            if here >= 0.02 and here >= 10 * there and n * np.log(here / there) >= chance:
                strength[term] = here * np.log(here / there)
    chosen = sorted(strength, key=lambda t: (-strength[t], t))[:max_terms]
    terms = {t: i for i, t in enumerate(chosen)}
    spread = np.array([seen[0][t] + seen[1][t] for t in chosen], dtype=np.float64)
    rarity = np.log((1 + len(examples)) / (1 + spread)) + 1
    size = -(-max(1, len(examples)) // block) * block
    weights = np.zeros((len(terms), size))
    rows = []
    for i, (_, text, _) in enumerate(examples):
        counts = term_counts(text or "", terms)
        rows.append(_weigh(counts, rarity) if counts else None)
        if counts:
            weights[rows[-1][0], i] = rows[-1][1]
    highest = weights.reshape(len(terms), size // block, block).max(axis=2, initial=0)
    model = Model(terms, rarity, weights, highest, toxic, np.array([e[0] for e in examples], dtype=np.int64),
                  np.zeros(1), np.zeros(1), toxic_rate, block, neighbours)
    shares = np.array([-1.0 if r is None else _share(model, *nearest(model, *r, skip=i)) for i, r in enumerate(rows)])
    each = np.where(toxic == 1, toxic_rate / sizes[1], (1 - toxic_rate) / sizes[0]) * len(examples)
    without = shares < 0
    base = (float((each * toxic)[without].sum()) + toxic_rate) / (float(each[without].sum()) + 1)
    if (~without).any():
        steps, chances = _calibrate(shares[~without], toxic[~without], each[~without], toxic_rate)
    else:
        steps, chances = np.ones(1), np.array([toxic_rate])
    return model._replace(steps=steps, chances=chances, base=base)


def score(model: Model, text: str) -> tuple[float, list[int]]:
    """The probability that a text is toxic, and the nearest examples as evidence."""
    counts = term_counts(text, model.terms)
    found, cosines = nearest(model, *_weigh(counts, model.rarity)) if counts else (np.zeros(0, np.int64), np.zeros(0))
    share = _share(model, found, cosines)
    if share < 0:
        return model.base, []
    return float(np.interp(share, model.steps, model.chances)), model.doc_ids[found[:3]].tolist()


def _score(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in small_batches(batches):
            results = [score(model, t) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([r[0] for r in results], pa.float64()),
                 pa.array([r[1] for r in results], pa.list_(pa.int64()))], ["doc", "score", "evidence"])
    return run


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: a quarter, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, examples: int = 4000) -> Model:
    """Fit on at most ``examples`` labelled documents, half of them toxic if there are enough.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values and rows of held-out documents are
    left out.  The sample goes by a hash of the id, so it is the same in every run.
    """
    usable = (labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out("doc_id"))
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic")))
    n, hits = usable.agg(F.count("*"), F.sum("toxic")).first()
    order = F.xxhash64("doc_id", F.lit(7))
    sample = usable.where("toxic = 1").orderBy(order).limit(examples // 2).union(
        usable.where("toxic = 0").orderBy(order).limit(examples - examples // 2))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    rows = texts.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic").collect()
    return fit([tuple(r) for r in rows], (hits or 0) / n if n else 0.0)


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``evidence``.

    ``evidence`` holds the ids of up to three nearest examples.  Null, empty
    and other texts without a telling term get the rate at which such texts are
    toxic.  Input columns with these names are replaced.
    """
    rows = packed(docs, text=F.col("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    scored = rows.mapInArrow(_score(model), f"doc {kind}, score double, evidence array<long>")
    return unpacked(scored, docs.columns, score="score", predicted=(F.col("score") >= threshold).cast("int"),
                    evidence="evidence")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = documents(spark, folder)
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "evidence")
