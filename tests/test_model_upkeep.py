"""Storing, explaining, tuning, promoting and back-testing models."""

import math
import os

import pytest
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.sql import functions as F

from polarity import jobs
from polarity.columns import NUMERIC_COLS
from polarity.operators.prepare import numeric_complete, prepare_posts
from polarity.operators.sampling import fold_rows
from polarity.operators.scoring import with_positive_probability
from polarity.plans import flows
from polarity.plans.training import fit_sentiment_model, load_model, logistic_regression, model_stored, save_model
from polarity.sources.tables import read_raw_posts, read_table, stop_word_list, table_path


@pytest.fixture(scope="module")
def posts(spark, small):
    return prepare_posts(read_raw_posts(spark, table_path(small, "raw_posts")), keep=("posted_at",)).checkpoint()


@pytest.fixture(scope="module")
def words(spark, small):
    return stop_word_list(read_table(spark, small, "stop_words"))


@pytest.fixture(scope="module")
def fitted(posts, words):
    return fit_sentiment_model(posts, words)[0]


def test_a_save_that_breaks_off_leaves_the_old_model_in_use(spark, fitted, posts, words, tmp_path):
    path = str(tmp_path / "store")
    assert not model_stored(spark, path)
    with pytest.raises(FileNotFoundError):
        load_model(path)
    save_model(fitted, path)
    # What a save leaves behind when it stops halfway: the first folder that Spark writes.
    os.makedirs(f"{path}/versions/broken/metadata")
    assert load_model(path).uid == fitted.uid
    newer, _ = fit_sentiment_model(posts, words, use_numeric=False)
    save_model(newer, path)
    assert model_stored(spark, path) and load_model(path).uid == newer.uid


def test_folds_hold_every_row_once_whatever_the_partitions(spark, posts):
    rows = posts.select("id", "clean_text").unionByName(spark.createDataFrame([(7, "copied")] * 500, "id long, clean_text string"))
    found = fold_rows(rows, 3).groupBy("id", "clean_text", "fold").count().collect()
    again = fold_rows(rows.repartition(7), 3).groupBy("id", "clean_text", "fold").count().collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))
    assert sum(r["count"] for r in found) == rows.count()
    assert sorted(r["count"] for r in found if r.id == 7) == [166, 167, 167]
    sizes = [sum(r["count"] for r in found if r.fold == fold) for fold in range(3)]
    assert max(sizes) < 1.2 * min(sizes)


def test_the_best_penalty_is_fitted_on_all_rows_and_stored(posts, words, tmp_path):
    rows = flows.tune_penalty(posts.drop("posted_at"), words, str(tmp_path / "m"), penalties=(0.1, 10.0), folds=2).collect()
    assert all(0.5 < r.min_auc <= r.mean_auc for r in rows)
    (chosen,) = [r.penalty for r in rows if r.chosen]
    assert chosen == max(rows, key=lambda r: (r.mean_auc, r.penalty)).penalty
    stored = load_model(str(tmp_path / "m"))
    assert stored.stages[-1].getRegParam() == chosen
    assert stored.stages[3].numDocs == posts.where(numeric_complete(["hour", "dayofweek", "num_exclaim"])).count()


def test_only_a_model_that_is_no_worse_goes_into_service(spark, fitted, posts, words, tmp_path):
    path, half = str(tmp_path / "serving"), F.xxhash64("id") % 2 == 0
    train, test = posts.where(half).drop("posted_at"), posts.where(~half).drop("posted_at")
    # Made-up feedback that contradicts the posts spoils the candidate.
    wrong = posts.withColumn("label", 1 - F.col("label")).drop("posted_at")
    rows = {r.model: r for r in flows.promote_retrained_model(fitted, train, wrong, test, words, path).collect()}
    assert rows["stored"].serving and not rows["candidate"].serving and rows["candidate"].auc < rows["stored"].auc
    assert load_model(path).uid == fitted.uid
    poor, _ = fit_sentiment_model(train, words, logistic_regression(penalty=1e6))
    rows = {r.model: r for r in flows.promote_retrained_model(poor, train, test, test, words, path).collect()}
    assert rows["candidate"].serving and not rows["stored"].serving and load_model(path).uid not in (fitted.uid, poor.uid)
    added = test.where(numeric_complete(["hour", "dayofweek", "num_exclaim"])).count()
    assert rows["candidate"].train_rows - rows["stored"].train_rows == added


def test_backtest_grows_by_the_month_tested(posts, words):
    rows = flows.monthly_backtest(posts, words).orderBy("month").collect()
    assert [str(r.month) for r in rows] == ["2024-05-01", "2024-06-01"]
    assert rows[1].train_rows == rows[0].train_rows + rows[0].test_rows
    assert all(0.5 < r.auc <= 1 for r in rows)
    one_label = flows.monthly_backtest(posts.where("label = 1 or posted_at >= '2024-05-01'"), words).orderBy("month").collect()
    assert one_label[0].auc is one_label[0].f1_score is one_label[0].accuracy is None and one_label[1].auc is not None
    assert flows.monthly_backtest(posts.where("false"), words).count() == 0


def test_one_against_the_rest_can_end_the_pipeline(posts, words):
    model, report = fit_sentiment_model(posts, words, OneVsRest(classifier=LogisticRegression(maxIter=20, regParam=0.1)))
    assert report.feature_count == 65_541 and report.iterations is None
    scored = with_positive_probability(model, posts).where("p_positive is not null")
    right = scored.agg(F.avg(((F.col("p_positive") > 0.5).cast("int") == F.col("label")).cast("int"))).first()[0]
    assert right > 0.6


def test_a_new_model_scores_the_stream_anew(spark, small):
    first = {r.request_id: r.positive_probability for r in jobs.score_request_stream(spark, small).collect()}
    jobs.train_sentiment_model(spark, small)
    again = {r.request_id: r.positive_probability for r in jobs.score_request_stream(spark, small).collect()}
    batch = {r.request_id: r.positive_probability for r in jobs.score_requests_batch(spark, small).collect()}
    assert again == batch and first.keys() == again.keys()
