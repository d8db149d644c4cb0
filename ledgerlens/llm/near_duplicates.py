"""Near-duplicate documents: an exact Jaccard join with PartEnum signatures.

A document is the set of its 5-word shingles.  Sets of similar size share a
band, and each band cuts the domain of shingles into parts.  Two sets of
similarity 0.8 differ in at most a quarter of their shingles, and a shingle in
which they differ spoils one part only, so some parts hold the same shingles
in both.  The signatures of a set are one code for each part that it occupies, up to
a fixed number of parts: a long document needs no more of them than a short one.

Similar sets share several signatures.  A document that has fewer in common with
others than that has no partner and drops out, which rids the join of documents
that merely share a passage.  What remains is compared exactly, shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import documents, packed, stored, unpacked
from ledgerlens.llm.words import Words, mix, small_batches, span_codes
from ledgerlens.operators.components import connected_components

SHINGLE = 5
#: Sets up to 2 ** SINGLES shingles have a part of its own for every shingle.
SINGLES = 6
#: Larger sets have signatures for so many parts of the domain, the same ones throughout a band.
#: Sets of similarity 0.8 agree in some 0.45 of them or more, so they share fewer than
#: ``AGREEING`` with a chance of about 1 in 10 ** 12.
COMPARED, AGREEING = 64, 4
#: 64-bit words of the sketch that rules out pairs before their shingles are compared.
ODD_WORDS = 16
_BAND, _SHORT = np.uint64(0x9FB21C651E98DF25), np.uint64(0x3C79AC492BA7B653)


def parts(band: int) -> int:
    """Parts of a band of sets with up to 2 ** band shingles, so at most three in each on average."""
    return max(COMPARED, (1 << band) // 3)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of every row, sorted, and the row of each.

    A row with one to four words has its whole word sequence as its shingle.
    """
    codes, counts = words.codes(lower=True), words.counts()
    row = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(np.arange(len(row)) + SHINGLE <= words.first[1:][row])
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    starts = np.concatenate([starts, words.first[short]])
    ends = np.concatenate([starts[:len(starts) - len(short)] + SHINGLE, words.first[short + 1]])
    shingles, row = span_codes(codes, starts, ends), row[starts]
    order = np.argsort(shingles)
    order = order[np.argsort(row[order].astype(np.int32), kind="stable")]
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], row[new]


def _signatures(shingles: np.ndarray, row: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each compared part that each row occupies in its band, and the rows."""
    count = np.array([0 if b <= SINGLES else parts(int(b)) for b in range(int(bands.max(initial=0)) + 1)],
                     dtype=np.uint64)[bands[row]]
    part = ((shingles >> np.uint64(32)) * count) >> np.uint64(32)  # ascends as the codes do
    compared = part < COMPARED
    shingles, row, count, part = shingles[compared], row[compared], count[compared], part[compared]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (part[1:] != part[:-1]) | (row[1:] != row[:-1]) | (count[1:] == 0)
    at = np.flatnonzero(new)
    sums = np.add.reduceat(mix(shingles), at) if len(at) else shingles
    band = np.maximum(bands[row[at]], SINGLES).astype(np.uint64)
    codes = mix(sums + part[at] * _SHORT + band * _BAND)
    return (codes & ~np.uint64(1)) | (band & np.uint64(1)), row[at]


def _as_lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity and signatures of every document's set.

    ``own`` are signatures in the set's band.  A set less than a quarter above
    the lower edge of its band may have partners below and gets the signatures of that band too.
    ``own_need`` and ``low_need`` say how many of them a partner shares at least.
    """
    for batch in small_batches(batches):
        n = batch.num_rows
        shingles, row = shingle_sets(Words(batch.column("text")))
        sizes = np.bincount(row, minlength=n)
        at = np.searchsorted(row, np.arange(n))
        padded = np.append(shingles, np.uint64(0))
        total = np.append(np.uint64(0), np.cumsum(mix(padded), dtype=np.uint64))
        other = np.append(np.uint64(0), np.cumsum(mix(padded ^ _BAND), dtype=np.uint64))
        one, two = total[at + sizes] - total[at], other[at + sizes] - other[at]
        bands = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        bands = np.maximum(bands, SINGLES)
        own, own_row = _signatures(shingles, row, bands)
        spare = np.where(bands > SINGLES, AGREEING, np.maximum(sizes - sizes // 4, 1))
        below = (bands > SINGLES) & (4 * sizes <= 5 * (1 << (bands - 1)))
        picked = below[row]
        low, low_row = _signatures(shingles[picked], row[picked], bands - 1)
        low_spare = np.where(bands > SINGLES + 1, AGREEING, np.maximum(sizes - 2 * sizes // 9, 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(one.view(np.int64)),
             pa.array(two.view(np.int64)), pa.array((bands & 1).astype(np.int32)),
             _as_lists(own, own_row, n), pa.array(spare.astype(np.int32)),
             _as_lists(low, low_row, n), pa.array(low_spare.astype(np.int32))],
            ["doc_id", "size", "one", "two", "parity", "own", "own_need", "low", "low_need"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each signature of a batch, with all documents that have it.

    A signature of very many documents so reaches the shuffle once a batch.
    """
    for batch in batches:
        lists = batch.column("signatures")
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        ids = np.repeat(batch.column("doc_id").to_numpy(), lengths)
        codes = lists.flatten().to_numpy()
        order = np.argsort(codes, kind="stable")
        codes, ids = codes[order], ids[order]
        new = np.ones(len(codes), dtype=bool)
        new[1:] = codes[1:] != codes[:-1]
        at, rest = np.flatnonzero(new), np.flatnonzero(~new)
        offsets = np.searchsorted(np.cumsum(new)[rest] - 1, np.arange(len(at) + 1)).astype(np.int32)
        more = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[rest]))
        more = pc.if_else(pa.array(np.diff(offsets) > 0), more, pa.scalar(None, more.type))
        yield pa.RecordBatch.from_arrays([pa.array(codes[at]), pa.array(ids[at]), more],
                                         ["signature", "doc_id", "more"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document's shingles, and whether it has an odd number in each of 1024 classes."""
    for batch in small_batches(batches):
        n = batch.num_rows
        shingles, row = shingle_sets(Words(batch.column("text")))
        place = row * (64 * ODD_WORDS) + (shingles % np.uint64(64 * ODD_WORDS)).astype(np.int64)
        odd = np.packbits((np.bincount(place, minlength=n * 64 * ODD_WORDS) & 1).astype(np.uint8))
        odd = odd.view(np.int64).reshape(n, ODD_WORDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.bincount(row, minlength=n)), _as_lists(shingles, row, n),
             *(pa.array(odd[:, i].copy()) for i in range(ODD_WORDS))],
            ["doc_id", "size", "shingles", *(f"odd{i}" for i in range(ODD_WORDS))])


def _sketches(sets: DataFrame, prefix: str) -> DataFrame:
    names = ["doc_id", "size", *(f"odd{i}" for i in range(ODD_WORDS))]
    return sets.select(*[F.col(c).alias(f"{prefix}_{c}") for c in names])


def _may_be_similar(one: str, two: str) -> Column:
    """Whether the sketches of two sets leave room for a similarity of 0.8.

    A class with an odd number in one set and an even one in the other holds a
    shingle in which they differ, and they may differ in a ninth of their sizes' sum.
    """
    apart = sum((F.bit_count(F.col(f"{one}_odd{i}").bitwiseXOR(F.col(f"{two}_odd{i}"))) for i in range(1, ODD_WORDS)),
                F.bit_count(F.col(f"{one}_odd0").bitwiseXOR(F.col(f"{two}_odd0"))))
    return 9 * apart <= F.col(f"{one}_size") + F.col(f"{two}_size")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those (a, b) whose sets have 80 of 100 shingles in common.

    The pairs are stored first: Spark then knows their size when it plans the
    joins, and moves no sets for a short list.
    """
    pairs = stored(pairs, "compared_pairs")
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("s"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("t")).join(
        pairs.select("b"), "b", "left_semi")
    both = pairs.join(first, "a").join(second, "b").select(
        "a", "b", (F.size("s") + F.size("t")).alias("total"), F.size(F.array_intersect("s", "t")).alias("common"))
    return both.where("100 * common >= 80 * (total - common)").select("a", "b")


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Enough similar pairs to connect every group of linked documents.

    First all documents of a signature are compared with one of them, which
    connects most of what belongs together; then, while that pays, with another
    one.  Connected documents need no comparison any more.  In the end every pair
    is compared that shares a signature and is not connected yet, by sketches
    inside the join and by shingles where those leave room.
    """
    one, two = _sketches(sets, "x"), _sketches(sets, "y")
    links, turn, before = None, 0, float("inf")
    grouped = members.withColumn("group", F.col("doc_id"))
    while True:
        order = F.col("doc_id") if turn == 0 else F.xxhash64("group", F.lit(turn))
        chosen = grouped.groupBy("signature").agg(
            F.min(F.struct(order.alias("order"), "doc_id", "group")).alias("one"))
        pairs = (grouped.join(chosen, "signature").where("group <> one.group")
                 .select(*_pair("doc_id", "one.doc_id")).distinct())
        near = (pairs.join(one, F.col("a") == F.col("x_doc_id")).join(two, F.col("b") == F.col("y_doc_id"))
                .where(_may_be_similar("x", "y")).select("a", "b"))
        found = stored(_similar(near, sets), "similar_pairs")
        links = found if links is None else links.union(found)
        groups = connected_components(links, "a", "b").withColumnRenamed("vertex", "doc_id")
        labelled = members.join(groups, "doc_id", "left").select(
            "signature", "doc_id", F.coalesce("component", "doc_id").alias("group"))
        split = (labelled.groupBy("signature").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                 .where("low < high").select("signature"))
        grouped = stored(labelled.join(split, "signature"), "open_signatures")
        inside = grouped.groupBy("signature", "group").count().groupBy("signature").agg(
            F.sum("count").alias("n"), F.sum(F.col("count").cast("double") ** 2).alias("inside"))
        open_pairs = inside.agg(F.sum((F.col("n").cast("double") ** 2 - F.col("inside")) / 2)).first()[0]
        if not open_pairs:
            return links
        turn += 1
        if open_pairs > before / 2:
            break
        before = open_pairs
    mine = grouped.join(one, F.col("doc_id") == F.col("x_doc_id"))
    other = grouped.select(F.col("signature").alias("its_signature"), F.col("doc_id").alias("other"),
                           F.col("group").alias("its")).join(two, F.col("other") == F.col("y_doc_id"))
    rest = (mine.join(other, (F.col("signature") == F.col("its_signature")) & (F.col("group") < F.col("its"))
                      & _may_be_similar("x", "y"))
            .select(*_pair("doc_id", "other")).distinct())
    return links.union(stored(_similar(rest, sets), "similar_pairs"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    A-Z count as a-z; words are ``[^\\x20\\x09-\\x0D]+``.  Documents link when
    their sets have at least 80 of 100 shingles in common; ``component_id`` is
    the smallest id that links lead to, the document's own included.  Texts
    without words, null texts among them, link with nothing.  Rows that share a
    ``doc_id`` count as one document that has the links of each.  A null
    ``doc_id`` links with nothing and has a null component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(texts.mapInArrow(
        _describe, "doc_id long, size long, one long, two long, parity int, own array<long>, own_need int, "
                   "low array<long>, low_need int"), "shingle_signatures")
    # documents with the same set form a class; only its smallest id is compared
    same = ["one", "two", "size"]
    owner = described.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("owner"))
    owned = described.where("size > 0 and doc_id is not null").join(owner, same).where("doc_id = owner")
    lists = owned.select("doc_id", F.col("own").alias("signatures")).union(
        owned.where(F.size("low") > 0).select("doc_id", "low"))
    everyone = Window.partitionBy("signature")
    having = F.sum(F.lit(1) + F.coalesce(F.size("more"), F.lit(0))).over(everyone)
    shared = (lists.mapInArrow(_gather, "signature long, doc_id long, more array<long>")
              .withColumn("having", having).where("having > 1")
              .select("signature", F.explode(F.concat(F.array("doc_id"), F.coalesce("more", F.array().cast("array<long>"))))
                      .alias("doc_id"), (F.col("signature") % 2 != 0).cast("int").alias("parity")))
    shared = stored(shared, "shared_signatures")
    needs = owned.select("doc_id", "parity", F.col("own_need").alias("need")).union(
        owned.where(F.size("low") > 0).select("doc_id", 1 - F.col("parity"), "low_need"))
    hopeful = (shared.groupBy("doc_id", "parity").count().join(needs, ["doc_id", "parity"])
               .where("count >= need").select("doc_id", "parity").distinct())
    members = shared.join(hopeful, ["doc_id", "parity"]).select("signature", "doc_id").distinct()
    crowd = members.groupBy("signature").count().where("count > 1").select("signature")
    members = stored(members.join(crowd, "signature"), "signature_members")
    odd = ", ".join(f"odd{i} long" for i in range(ODD_WORDS))
    candidates = stored(members.select("doc_id").distinct(), "candidates")  # a short list spares a shuffle of all texts
    sets = stored(texts.join(candidates, "doc_id")
                  .mapInArrow(_sets, f"doc_id long, size long, shingles array<long>, {odd}"), "shingle_sets")
    groups = connected_components(_links(members, sets), "a", "b")
    groups = groups.select(F.col("vertex").alias("owner"), "component")
    return (described.join(owner, same, "left").join(groups, "owner", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "owner", "doc_id")).alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group the smallest id stays.

    Rows without a ``doc_id`` stay.
    """
    groups = near_duplicate_groups(docs)
    later = stored(groups.where("component_id < doc_id").select("doc_id").distinct(), "later_copies")
    rows = packed(docs, doc_id=F.col("doc_id").cast("long"))
    return unpacked(rows.join(later, "doc_id", "left_anti"), docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(documents(spark, folder))
