import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from polarity.operators import metrics

LABELS = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]
SCORES = [0.9, 0.8, 0.7, 0.6, 0.6, 0.5, 0.3, 0.2, 0.1, 0.05]


@pytest.fixture(scope="module")
def ten(spark):
    rows = [(y, s, int(s > 0.5)) for y, s in zip(LABELS, SCORES)]
    return spark.createDataFrame(rows, "label int, score double, prediction int")


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_ten_row_report(ten):
    r = metrics.evaluation_report(ten).first()
    assert r.AUC == pytest.approx(20.5 / 24)
    assert r.f1_score == pytest.approx(0.703030, abs=1e-6)
    assert (r.accuracy, r.precision, r.recall) == pytest.approx((0.7, 0.6, 0.75))
    o = metrics.outcome_counts(ten).first()
    assert (o.tp, o.tn, o.fp, o.fn) == (3, 4, 2, 1)


def test_confusion_matrix_keeps_both_columns(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (1, 0)], "label int, prediction int")
    rows = metrics.confusion_matrix(df).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 0), (1, 2, 0)]
    assert metrics.confusion_matrix(df).columns == ["label", "0", "1"]


def test_nothing_predicted_positive(spark):
    df = spark.createDataFrame([(0, 0.1, 0), (1, 0.2, 0)], "label int, score double, prediction int")
    assert metrics.precision_positive(df).first().precision == 0.0
    assert metrics.recall_positive(df).first().recall == 0.0


def test_single_class_has_no_auc(spark):
    df = spark.createDataFrame([(1, 0.3, 0), (1, 0.9, 1)], "label int, score double, prediction int")
    assert metrics.roc_auc(df).first().auc is None
    assert metrics.roc_auc_binned(df).first().auc is None
    assert metrics.accuracy_rate(df.limit(0)).first().accuracy is None


def test_auc_matches_brute_force_and_mllib(spark):
    rng = random.Random(7)
    labels = [rng.randint(0, 1) for _ in range(3000)]
    scores = [round(rng.random() * (0.6 + 0.4 * y), 2) for y in labels]
    df = spark.createDataFrame(list(zip(labels, scores)), "label int, score double")
    expected = brute_auc(labels, scores)
    assert metrics.roc_auc(df, buckets=16).first().auc == pytest.approx(expected, abs=1e-12)
    mllib = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
        df.withColumn("label", F.col("label").cast("double"))
    )
    assert mllib == pytest.approx(expected, abs=1e-12)
    binned = metrics.roc_auc_binned(df, bins=20).first().auc
    assert abs(binned - expected) <= 2 / 20


def test_binned_auc_stays_near_when_few_scores_hold_most_rows(spark):
    rng = random.Random(11)
    rows = [(0, 0.2)] * 3000 + [(1, 0.8)] * 3000 + [(rng.randint(0, 1), rng.random()) for _ in range(1500)]
    df = spark.createDataFrame(rows, "label int, score double")
    exact = metrics.roc_auc(df).first().auc
    assert abs(metrics.roc_auc_binned(df, bins=100).first().auc - exact) <= 2 / 100
    assert metrics.roc_auc_binned(df, bins=2000).first().auc == pytest.approx(exact, abs=1e-12)


def test_roc_points_trapezoid_is_auc(spark):
    rng = random.Random(3)
    labels = [rng.randint(0, 1) for _ in range(500)]
    scores = [rng.randint(0, 40) / 40 for _ in labels]
    df = spark.createDataFrame(list(zip(labels, scores)), "label int, score double")
    pts = sorted(((r.fpr, r.tpr) for r in metrics.roc_curve_points(df, buckets=8).collect()))
    pts = [(0.0, 0.0)] + pts
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert area == pytest.approx(brute_auc(labels, scores), abs=1e-12)
    assert pts[-1] == (1.0, 1.0)


def test_f1_and_accuracy_match_mllib(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 1), rng.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    as_double = df.select(F.col("label").cast("double"), F.col("prediction").cast("double"))
    for name, ours in (("f1", metrics.weighted_f1(df).first().f1_score),
                       ("accuracy", metrics.accuracy_rate(df).first().accuracy)):
        theirs = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=name)
        assert ours == pytest.approx(theirs.evaluate(as_double), abs=1e-12)


def test_thresholds_agree_with_report_at_half(ten):
    by_t = {round(r.threshold, 1): r for r in metrics.precision_recall_by_threshold(ten).collect()}
    assert (by_t[0.5].precision, by_t[0.5].recall, by_t[0.5].accuracy) == pytest.approx((0.6, 0.75, 0.7))
    assert by_t[0.9].precision == 0.0 and by_t[0.9].f1 == 0.0


def test_confusion_cells_cover_every_row(spark):
    rng = random.Random(2)
    rows = [(rng.choice([0, 1]), rng.choice([0, 1])) for _ in range(777)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    cells = metrics.confusion_matrix(df).collect()
    assert sum(r["0"] + r["1"] for r in cells) == 777
