import pytest
from pyspark.sql import functions as F

from polarity.functions.labels import binarize_label
from polarity.operators.weights import class_weights, label_counts


def test_binarize(spark):
    df = spark.createDataFrame([(t,) for t in [0, 4, 2, -1, None, 1]], "target int")
    assert [r.label for r in df.select(binarize_label("target").alias("label")).collect()] == [0, 1, 1, 1, 1, 1]


def test_weights_of_unbalanced_labels(spark):
    df = spark.createDataFrame([(i, l) for i, l in enumerate([0, 0, 0, 1])], "id long, label int")
    w = {r.id: r.class_weight for r in class_weights(df).collect()}
    assert w[0] == pytest.approx(8 / 3) and w[3] == pytest.approx(8.0)


def test_null_label_counts_but_weighs_one(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "id long, label int")
    w = {r.id: r.class_weight for r in class_weights(df).collect()}
    # N = 3, K = 3: each labelled class gets 3 / 1 * 3.
    assert w == {1: 9.0, 2: 9.0, 3: 1.0}
    counts = {r.label: (r.posts, r.total_posts, r.classes) for r in label_counts(df).collect()}
    assert counts[None] == (1, 3, 3)


def test_every_class_carries_the_same_weight(spark):
    df = spark.range(1000).select("id", (F.col("id") % 7 == 0).cast("int").alias("label"))
    totals = class_weights(df).groupBy("label").agg(F.sum("class_weight").alias("w")).collect()
    assert {round(r.w, 6) for r in totals} == {2000.0}
