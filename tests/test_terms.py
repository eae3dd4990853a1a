from collections import Counter

import pytest
from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from polarity.operators import features, terms

STOP = ["not", "no", "nor", "a", "the", "don't", "i"]


@pytest.fixture(scope="module")
def posts(spark):
    texts = ["i can t won t", "not good", "good good day", "", "the ok sad", "happy coffee ok ok"]
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, clean_text string")


def test_tokens_and_terms(posts):
    rows = {r.id: (r.tokens, r.terms) for r in terms.with_terms(posts, STOP).collect()}
    assert rows[0] == (["can", "won"], ["can", "won"])
    assert rows[1] == (["not", "good"], ["good"])
    assert rows[3] == ([], [])
    assert rows[4][1] == ["ok", "sad"]


def test_hash_buckets_of_known_words(spark):
    words = spark.createDataFrame([(w,) for w in ["ok", "sad", "good", "happy"]], "term string")
    got = {r.term: r.bucket for r in terms.term_buckets(words).collect()}
    assert got == {"ok": 1589, "sad": 60102, "good": 47896, "happy": 52339}


def test_hashed_counts_sum_to_term_count(posts):
    with_terms = terms.with_terms(posts, STOP)
    tf = terms.hashed_term_counts(with_terms).groupBy("id").agg(F.sum("tf").alias("s"))
    sizes = {r.id: len(r.terms) for r in with_terms.collect()}
    for r in tf.collect():
        assert r.s == sizes[r.id]
    assert {r.id for r in tf.collect()} == {i for i, n in sizes.items() if n}


def test_term_statistics_brute_force(posts):
    with_terms = terms.with_terms(posts, STOP)
    got = {r.term: (r.docs, r.occurrences) for r in terms.term_statistics(with_terms).collect()}
    docs, occ = Counter(), Counter()
    for r in with_terms.collect():
        occ.update(r.terms)
        docs.update(set(r.terms))
    assert got == {t: (docs[t], occ[t]) for t in occ}


def test_idf_matches_mllib(posts):
    with_terms = terms.with_terms(posts, STOP)
    ours = {r.bucket: (r.doc_freq, r.idf) for r in features.tfidf_weights(with_terms, min_doc_freq=2).collect()}
    hashed = terms.hashing_tf("terms", "tf").transform(with_terms)
    model = IDF(minDocFreq=2, inputCol="tf", outputCol="w").fit(hashed)
    for bucket, (df_count, idf) in ours.items():
        # The fitted model keeps document counts only at or above the cut-off.
        assert model.docFreq[bucket] == (df_count if df_count >= 2 else 0)
        assert model.idf[bucket] == pytest.approx(idf, abs=1e-12)
    assert model.numDocs == posts.count()


def test_collisions_list_distinct_terms(spark):
    df = spark.createDataFrame([(["ok", "sad"],)], "terms array<string>")
    assert terms.hash_bucket_collisions(df).count() == 0


def test_negation_loss(spark):
    df = spark.createDataFrame([(1, "not good not"), (1, "good"), (0, "no way nor")], "label int, clean_text string")
    got = {r.label: tuple(r)[1:] for r in terms.negation_loss_by_label(terms.tokenize(df), STOP).collect()}
    assert got == {1: (2, 1, 2), 0: (1, 1, 2)}


def test_hashed_counts_on_real_posts(spark, small):
    from polarity import jobs

    tf = jobs.hashed_term_counts(spark, small).groupBy().agg(F.sum("tf").alias("s")).first().s
    terms_total = jobs.remove_stop_words(spark, small).select(F.sum(F.size("terms")).alias("n")).first().n
    assert tf == terms_total
