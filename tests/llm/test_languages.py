"""Languages of texts that the tests make up from typical words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import languages

WORDS = {
    "en": "the and that with have this from they would there which about their other".split(),
    "de": "der und nicht eine auch nach über schon können würde zwischen straße jedoch".split(),
    "el": "και στο που είναι από για την δεν αυτό ένα πως μέσα".split(),
}


def rows(n, seed, longest=60):
    rng = np.random.default_rng(seed)
    made = []
    for i in range(n):
        lang = list(WORDS)[i % 3]
        made.append((i, " ".join(rng.choice(WORDS[lang], rng.integers(3, longest))).capitalize() + ".", lang))
    return made


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(400, 1), "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(docs):
    return languages.train(docs)


def test_held_out_texts(docs, model):
    found = languages.identify_languages(docs, model).where(languages.held_out("doc_id")).collect()
    assert len(found) > 50
    assert np.mean([r.lang == r.lang_pred for r in found]) >= 0.98
    assert np.mean([r.accepted for r in found]) >= 0.9
    assert all(0 <= r.score <= 1 for r in found)


def test_held_out_labels_are_never_learnt(docs, model):
    other = docs.withColumn("lang", F.when(languages.held_out("doc_id"), "xx").otherwise(F.col("lang")))
    again = languages.train(other.union(docs.selectExpr("doc_id + 1000", "text", "string(null)")))
    assert again.languages == ["de", "el", "en"]
    assert (again.table == model.table).all()


def test_odd_texts_and_clashing_columns(spark, model):
    made = [(1, None, 5), (2, "", 5), (3, " 12.5 --\n!", 5), (4, "και", 5), (4, "και", 6), (5, "the and " * 200_000, 5),
            (None, "nicht über die Straße", None)]
    df = spark.createDataFrame(made, "doc_id long, text string, score int").withColumn("doc", F.lit("x"))
    found = languages.identify_languages(df, model)
    assert found.columns == ["doc_id", "text", "score", "doc", "lang_pred", "accepted"]
    got = [(r.doc_id, r.lang_pred) for r in found.orderBy(F.asc_nulls_last("doc_id")).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "el"), (4, "el"), (5, "en"), (None, "de")]
    assert {r.score for r in found.where("doc_id < 4").collect()} == {0.0}


def test_score_does_not_depend_on_the_texts_beside(docs, model):
    apart = languages.identify_languages(docs.repartition(13), model)
    together = languages.identify_languages(docs.coalesce(1), model)
    assert sorted(map(tuple, apart.collect())) == sorted(map(tuple, together.collect()))


def test_nothing_to_learn_from(docs):
    empty = docs.limit(0)
    nothing = languages.train(empty)
    assert languages.identify_languages(empty, nothing).count() == 0
    assert {(r.lang_pred, r.score) for r in languages.identify_languages(docs, nothing).collect()} == {("und", 0.0)}
    one = languages.train(docs.where("lang = 'en'"))
    assert {r.lang_pred for r in languages.identify_languages(docs, one).collect()} == {"en"}


def test_feature_sums_match_plain_counts():
    texts = ["Über  den Fluß!", "a", "...", "A b a"]
    found = languages._Features(texts)
    sizes = found.sums(np.ones((languages.BUCKETS, 1), np.int64))
    plain = [sum(1 + sum(max(0, len(w) + 3 - n) for n in languages.GROUPS) for w in words)
             for words in (["über", "den", "fluß"], ["a"], [], ["a", "b", "a"])]
    assert sizes[0].ravel().tolist() == sizes[1].tolist() == plain
    assert found.counts().sum() == sum(plain)
