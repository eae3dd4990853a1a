import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from polarity import columns as C
from polarity.operators import metrics
from polarity.operators.prepare import prepare_posts
from polarity.operators.sampling import split_rows
from polarity.operators.scoring import score_posts, with_positive_probability
from polarity.operators.weights import class_weights
from polarity.plans.flows import scored_for_metrics
from polarity.plans.training import fit_sentiment_model, load_model, naive_bayes, save_model
from polarity.sources.tables import read_raw_posts, read_table, stop_word_list, table_path


@pytest.fixture(scope="module")
def split(spark, medium):
    raw = read_raw_posts(spark, table_path(medium, "raw_posts"))
    return split_rows(prepare_posts(raw), 0.8, 44).checkpoint()


@pytest.fixture(scope="module")
def words(spark, medium):
    return stop_word_list(read_table(spark, medium, "stop_words"))


@pytest.fixture(scope="module")
def fitted(split, words):
    train = split.where(F.col("split") == "train").drop("split")
    return fit_sentiment_model(train, words)


def test_fit_report(fitted, split):
    model, report = fitted
    train = split.where(F.col("split") == "train")
    complete = train.where(" AND ".join(f"{c} IS NOT NULL" for c in C.NUMERIC_COLS)).count()
    assert report.train_rows == complete
    assert report.skipped_rows == train.count() - complete
    assert report.feature_count == C.NUM_BUCKETS + 5
    idf = model.stages[3]
    assert idf.numDocs == report.train_rows


def test_objective_is_minimised(fitted, split):
    model, _ = fitted
    train = split.where(F.col("split") == "train").drop("split")
    rows = class_weights(train.where(" AND ".join(f"{c} IS NOT NULL" for c in C.NUMERIC_COLS)))
    feats = PipelineModel(stages=model.stages[:-1]).transform(rows)
    u = F.unwrap_udt("features")
    data = feats.select(u["type"].alias("t"), u["indices"].alias("i"), u["values"].alias("v"), "label", "class_weight").collect()
    lr = model.stages[-1]
    beta, b = lr.coefficients.toArray(), lr.intercept
    d = len(beta)
    w = np.array([r.class_weight for r in data])
    y = np.array([r.label for r in data], dtype=float)
    idx = [np.array(r.i if r.t == 0 else range(len(r.v)), dtype=int) for r in data]
    val = [np.array(r.v, dtype=float) for r in data]
    z = np.array([b + beta[i] @ v for i, v in zip(idx, val)])
    p = 1 / (1 + np.exp(-z))
    sw, sw2 = w.sum(), (w * w).sum()
    s1, s2, g = np.zeros(d), np.zeros(d), np.zeros(d)
    for wi, ri, i, v in zip(w, p - y, idx, val):
        np.add.at(s1, i, wi * v)
        np.add.at(s2, i, wi * v * v)
        np.add.at(g, i, wi * ri * v)
    var = np.maximum((s2 - s1 * s1 / sw) / (sw - sw2 / sw), 0.0)
    grad = g / sw + C.REG_PARAM * var * beta
    grad[var == 0] = 0.0
    assert np.all(beta[var == 0] == 0)
    assert abs((w * (p - y)).sum() / sw) < 1e-4
    assert np.max(np.abs(grad)) < 1e-4


def test_probability_is_sigmoid_of_margin(fitted, split):
    model, _ = fitted
    test = split.where(F.col("split") == "test").drop("split")
    out = model.transform(test).select(
        vector_to_array("rawPrediction")[1].alias("z"), vector_to_array("probability")[1].alias("p")
    ).where(~F.isnan("z")).limit(200).collect()
    for r in out:
        assert r.p == pytest.approx(1 / (1 + math.exp(-r.z)), rel=1e-12)


def test_reload_scores_the_same_and_auc(fitted, split, tmp_path):
    model, report = fitted
    test = split.where(F.col("split") == "test").drop("split")
    save_model(model, str(tmp_path / "m"))
    again = load_model(str(tmp_path / "m"))
    before = with_positive_probability(model, test, "a")
    both = with_positive_probability(again, before, "b")
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    nulls = both.where(F.col("a").isNull()).count()
    incomplete = test.where(" OR ".join(f"{c} IS NULL" for c in C.NUMERIC_COLS)).count()
    assert nulls == incomplete
    if report.train_rows >= 10_000:
        assert metrics.roc_auc(scored_for_metrics(model, test)).first().auc >= 0.75


def test_result_record(fitted, split):
    model, _ = fitted
    test = split.where(F.col("split") == "test").drop("split").limit(300)
    rows = score_posts(model, test).collect()
    for r in rows:
        if r.predicted_label is None:
            assert r.positive_probability is None and r.sentiment is None
        else:
            assert (r.sentiment == "Positive") == (r.predicted_label == 1)


def test_naive_bayes_variant(split, words):
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model, report = fit_sentiment_model(train, words, estimator=naive_bayes())
    assert report.feature_count == C.NUM_BUCKETS + 5
    probs = model.transform(test.dropna(subset=C.NUMERIC_COLS)).select(vector_to_array("probability").alias("p")).limit(300).collect()
    for r in probs:
        assert 0 <= r.p[0] <= 1 and r.p[0] + r.p[1] == pytest.approx(1.0)
    if report.train_rows >= 10_000:
        assert metrics.roc_auc(scored_for_metrics(model, test)).first().auc >= 0.70


def test_text_only_keeps_rows_without_numbers(split, words):
    train = split.where(F.col("split") == "train").drop("split")
    model, report = fit_sentiment_model(train, words, use_numeric=False)
    assert report.skipped_rows == 0 and report.feature_count == C.NUM_BUCKETS
    test = split.where(F.col("split") == "test").drop("split")
    assert with_positive_probability(model, test).where(F.col("p_positive").isNull()).count() == 0


def test_top_coefficients_list_every_term_of_their_bucket(spark, small):
    from polarity import jobs
    from polarity.operators import terms

    top = jobs.model_top_coefficients(spark, small).collect()
    vocab = terms.term_buckets(terms.distinct_terms(terms.with_terms(jobs.prepared_posts(spark, small), jobs.stop_words(spark, small))))
    by_bucket = {}
    for r in vocab.collect():
        by_bucket.setdefault(r.bucket, []).append(r.term)
    assert len(top) == 40
    for r in top:
        assert r.terms == sorted(by_bucket.get(r.bucket, []))
    for direction, sign in (("positive", -1), ("negative", 1)):
        ranked = sorted((r for r in top if r.direction == direction), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, 21))
        assert ranked == sorted(ranked, key=lambda r: (sign * r.coefficient, r.bucket))
