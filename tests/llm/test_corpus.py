"""Corpus jobs against plain re-computations, on small rows with every kind of oddity."""

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (byte_bpe, fingerprints, licenses, near_duplicates, packing, passages, token_counts, toxicity,
                            vector_search, wavelet)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, version string, doc string, text_ string"


def prose(seed, n):
    """Made-up words."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeéß"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(1, 120), prose(2, 60)
    words = base.split()
    near = " ".join(words[:60] + ["changed"] + words[61:])
    texts = [base, base, near, f"{prose(3, 30)}\n{passage}\n{prose(4, 30)}", f"{prose(5, 55)}\t {passage}",
             "", None, "   \n\t ", "one", "one two three", "One two THREE", "go " * 200, "go " * 60 + "end", base,
             passage + " " + passage, "x" * 5000, "\x1c odd  space \x85 and <|endoftext|> here!  ", prose(6, 3000),
             " ".join(words[:49]), "it's  we'll\n\n\n 123 4567 ---  ...", prose(7, 700) + " " + base]
    out = [(i * 3, t) for i, t in enumerate(texts)]
    out += [(out[0][0], base), (None, base), (None, None), (6, prose(8, 80))]  # repeated and missing ids
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(rows, size=50):
    """Kept words of every row, by comparing all windows."""
    first = {}
    for i, text in rows:
        w = WORD.findall(text or "")
        for j in range(len(w) - size + 1):
            if i is not None:
                key = tuple(w[j:j + size])
                first[key] = min(first.get(key, i), i)
    for i, text in rows:
        w = WORD.findall(text or "")
        gone = set()
        for j in range(len(w) - size + 1):
            if i is not None and first[tuple(w[j:j + size])] < i:
                gone.update(range(j, j + size))
        yield i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


def test_repeated_passages(docs, rows):
    done = passages.remove_repeated_passages(docs)
    assert done.columns[:4] == docs.columns[:4]
    got = sorted((str(r.doc_id), r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in done.collect())
    assert got == sorted((str(i), *rest) for i, *rest in covered(rows))
    assert sum(r[2] for r in got) > 300


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text in rows:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.setdefault(i, []).append({tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a, b in combinations(group, 2):
            if any(s and 100 * len(s & t) >= 80 * len(s | t) for s in sets[a] for t in sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id) for r in got} == {(i, group.get(i)) for i in sets}
    assert sorted(r.n_shingles for r in got) == sorted(len(s) for v in sets.values() for s in v)
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if group.get(i) == i}


def test_near_duplicate_groups_of_many_copies(spark):
    """Copies of one text with few changed words, some of them further apart than 0.8."""
    rng, words = np.random.default_rng(5), prose(9, 300).split()
    texts = []
    for i in range(60):
        w = list(words)
        for j in rng.choice(300, rng.integers(0, 12), replace=False):
            w[j] = f"new{i}x{j}"
        texts.append(w)
    sets = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in texts]
    group = list(range(60))
    for _ in range(60):
        for a, b in combinations(range(60), 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(df).collect()}
    assert got == dict(enumerate(group)) and len(set(group)) > 1


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return {n: os.path.join(folder, n) for n in os.listdir(folder)}


def library_ids(path, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_packing(docs, rows, files):
    path = files["word_bpe_49k.json"]
    want = sorted((str(i), library_ids(path, t) + [1]) for i, t in rows)
    pieces = packing.pack(docs, path, length=64).collect()
    stream = {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0 and p.offset + p.length <= 64
        stream.update({p.sequence_id * 64 + p.offset + k: (str(p.doc_id), p.start + k, int(x)) for k, x in enumerate(ids)})
    assert sorted(stream) == list(range(sum(len(w) for _, w in want)))
    got, one = [], []
    for at in range(len(stream)):
        doc_id, start, token = stream[at]
        assert start == len(one)
        one.append(token)
        if at + 1 == len(stream) or stream[at + 1][1] == 0:
            got.append((doc_id, one))
            one = []
    assert sorted(got) == want


def test_token_counts(docs, rows, files):
    path = files["byte_bpe_50k.json"]
    got = token_counts.with_token_counts(docs, path).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == sorted(
        (len((t or "").encode()), len(library_ids(path, t))) for _, t in rows)
    units = token_counts.reader(path, len)
    for _, text in rows:
        for chunk in (1, 3, 17, 400):
            if text and len(text) < 2000 or chunk == 400 and text:
                assert token_counts.count_tokens(text, units, chunk) == len(library_ids(path, text))


def test_byte_bpe(docs, rows, files):
    path = files["byte_bpe_multi_50k.tiktoken"]
    encoder = byte_bpe.encoding(path)
    back = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    assert sorted(bytes(r.decoded) for r in back) == sorted((t or "").encode() for _, t in rows)
    for _, text in rows:
        for piece in (1, 10, 333):
            part = (text or "")[:2000]
            assert byte_bpe.encode(part, encoder, piece) == encoder.encode_ordinary(part)


def test_token_shards(spark, docs, rows, files, scratch):
    path = files["byte_bpe_50k.json"]
    wavelet.write_token_shards(docs, f"{scratch}/shards", path, block=500)
    got = sorted(wavelet.read_token_shards(spark, f"{scratch}/shards").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    at = 0
    for r in got:
        assert r.start == at and len(r.ids) == 4 * r.n_tokens
        at += r.n_tokens
    assert sorted(bytes(r.ids) for r in got) == sorted(
        np.array(library_ids(path, t) + [2], "<u4").tobytes() for _, t in rows)


@pytest.mark.parametrize("ids", [[], [0], [0, 0, 0], [7, 1, 7, 3, 7, 70000, 0, 1] * 5, list(range(100))])
def test_wavelet_matrix(ids):
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(np.array(ids, np.uint32)).to_bytes())
    assert matrix.ids().tolist() == ids == [matrix[i] for i in range(len(ids))]
    for value in {*ids, 5, 1 << 20}:
        places = [i for i, x in enumerate(ids) if x == value]
        assert matrix.count(value) == len(places)
        assert [matrix.find(value, n) for n in range(len(places))] == places
        assert matrix.count(value, len(ids) // 2) == sum(p < len(ids) // 2 for p in places)


def test_top_inner_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-200, 200, (90, 6))
    vectors[10:40] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (3, vectors[3].tolist()), (200, None), (201, [1, None, 2, 3, 4, 5]), (None, [1] * 6), (300, [5, 5]), (301, [1, 2])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in vector_search.top_inner_products(df, df.where("vec_id % 10 = 0"), k=4).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    usable = {i: v for i, v in rows if i is not None and v and None not in v}
    want = {}
    for q in (i for i in usable if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items()
                        if i != q and len(v) == len(usable[q]))[:4]
        want[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert {q: sorted(v) for q, v in got.items()} == want
    odd = spark.createDataFrame([([1.0, float("nan")],), ([0.5, -0.001],), (None,)], "embedding array<float>")
    assert [r[0] for r in odd.select(vector_search.quantised()).collect()] == [None, [128, -1], None]


def test_licenses(spark, docs, rows):
    mit = licenses.KNOWN[0][1]
    texts = ["Copyright (c) 2020 Someone\n" + mit.upper().replace(",", " ;"), "Some prose.\n  released under the MIT Licence!\nMore",
             mit + " and more", None, "", "..."]
    df = spark.createDataFrame(list(enumerate(texts)) + [(1, texts[1])], "doc_id long, text string")
    got = sorted((r.doc_id, r.text_license, tuple(r.line_licenses))
                 for r in licenses.scan_licenses(df, licenses.known_licenses(spark)).collect())
    assert got == [(0, "MIT", ()), (1, None, ("MIT",)), (1, None, ("MIT",)), (2, None, ()), (3, None, ()), (4, None, ()),
                   (5, None, ())]
    assert licenses.scan_licenses(docs, licenses.known_licenses(spark)).count() == len(rows)


@pytest.mark.parametrize("file, name", [
    ("Apache-2.0", "Apache-2.0"), ("BSD", "BSD-3-Clause"), ("GPL-2", "GPL-2.0-only"), ("GPL-3", "GPL-3.0-only"),
    ("LGPL-2.1", "LGPL-2.1-only"), ("LGPL-3", "LGPL-3.0-only"), ("MPL-2.0", "MPL-2.0")])
def test_whole_license_texts(spark, file, name):
    path = f"/usr/share/common-licenses/{file}"
    if not os.path.exists(path):
        pytest.skip("no licence texts on this machine")
    with open(path, encoding="utf-8") as f:
        df = spark.createDataFrame([(1, f.read())], "doc_id long, text string")
    assert licenses.scan_licenses(df, licenses.known_licenses(spark)).first().text_license == name


def test_toxicity(spark, docs, empty, rows):
    """Made-up insults mark the toxic examples."""
    data = [(i, prose(i + 50, 40) + (" grumblewort " * (1 + i % 3) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    texts = spark.createDataFrame(data, "doc_id long, text string, label int")
    labels = texts.select("doc_id", F.col("label").alias("toxic")).union(
        spark.createDataFrame([(None, 1), (5, None), (9999, 1)], "doc_id long, toxic int"))
    model = toxicity.train(texts, labels)
    scored = toxicity.score_toxicity(texts, model).where(toxicity.held_out("doc_id")).collect()
    assert len(scored) > 50 and all(r.predicted == r.label for r in scored)
    assert all(r.evidence for r in scored if r.label)
    assert set(model.doc_ids.tolist()) <= {i for i, *_ in data if zlib.crc32(str(i).encode()) % 4 != 2}
    got = toxicity.score_toxicity(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    nothing = toxicity.train(empty, labels)
    assert toxicity.score_toxicity(docs, nothing).count() == len(rows)


def test_nearest_examples_are_exact():
    examples = [(i, " ".join(np.random.default_rng(i).choice(["bad", "worse", "worst", "fine", "good"], 6)), i % 2)
                for i in range(300)]
    examples = [(i, t + (" vile" if y else " kind"), y) for i, t, y in examples]
    model = toxicity.fit(examples, 0.5, block=8)
    at, weights = toxicity._weigh(toxicity.term_counts("vile vile kind", model.terms), model.rarity)
    found, cosines = toxicity.nearest(model, at, weights)
    every = weights @ model.weights[at]
    best = np.lexsort((np.arange(len(every)), -every))[:model.neighbours]
    assert found.tolist() == best.tolist() and np.allclose(cosines, every[best])


def test_fingerprints(spark):
    texts = [("a\nb\nc", "a\nb\nd"), ("", None), ("a\na\nb", "b\na"), (None, "x"),
             ("\n".join(map(str, range(300))), "\n".join(map(str, range(100, 420))))]
    df = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "i int, one string, two string")
    got = fingerprints.compare_versions(df, {"f": "one", "g": "two"}, {"near": ("one", "two")}).orderBy("i").collect()
    for r, (one, two) in zip(got, texts):
        a, b = ({x for x in (t or "").split("\n") if x} for t in (one, two))
        assert r.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert (r.f == r.g) == (a == b)
    assert hashlib.sha256(got[0].f.encode()).digest() != hashlib.sha256(got[0].g.encode()).digest()


def test_likeness_of_texts_in_one_line(spark):
    """Made-up words, with and without sentence ends; the last quarter differs, or a word is put in."""
    words, other = prose(20, 200).split(), prose(21, 50).split()
    ends = [w + "." * (i % 9 == 8) for i, w in enumerate(words)]
    pairs = [(" ".join(t), " ".join(e)) for t in (words, ends) for e in (t[:150] + other, t[:20] + ["new"] + t[20:])]
    pairs += [("go " * 200, "go " * 150 + " ".join(other)), ("".join(words), "".join(words[:150] + other))]
    df = spark.createDataFrame(pairs, "one string, two string")
    got = fingerprints.compare_versions(df, {}, {"near": ("one", "two")}).collect()
    assert all(0.1 < r.near < 1 for r in got)


def test_difference_of_digests_that_share_their_cells(spark):
    sets = spark.createDataFrame([([5, 7], [7, 5 - 2 ** 63]), ([5], [])], "one array<long>, two array<long>")
    got = sets.select(fingerprints.difference(F.col("one"), F.col("two")).alias("apart")).collect()
    assert [sorted(r.apart or []) for r in got] == [[5 - 2 ** 63, 5], [5]]


def test_empty_tables(spark, empty, files, scratch):
    path = files["byte_bpe_50k.json"]
    assert passages.remove_repeated_passages(empty).count() == 0
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert packing.pack(empty, path).count() == 0
    assert token_counts.with_token_counts(empty, path).count() == 0
    wavelet.write_token_shards(empty, f"{scratch}/none", path)
    assert wavelet.read_token_shards(spark, f"{scratch}/none").count() == 0
    assert licenses.scan_licenses(empty, licenses.known_licenses(spark)).count() == 0
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.top_inner_products(none, none).count() == 0
