"""Fitting models makes every text once, however many fits share it."""

from pyspark.sql import functions as F

from polarity.operators import features
from polarity.operators.terms import sparse_entries
from polarity.plans.flows import find_mislabelled_posts
from polarity.plans.training import fit_sentiment_models, naive_bayes

STOP_WORDS = ["the"]


def counted_posts(spark, rows=60):
    """Posts made up for the test, and a counter of how often one of their texts was made."""
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        made.add(1)
        return f"good day {i % 7}" if i % 2 else f"bad rain {i % 5}"

    posts = spark.range(rows).select("id", text("id").alias("clean_text"), (F.col("id") % 2).cast("int").alias("label"))
    numeric = {"hour": F.col("id") % 24, "dayofweek": F.col("id") % 7 + 1, "num_exclaim": F.col("id") % 3}
    lengths = {"char_count": F.length("clean_text"), "total_words": F.size(F.split("clean_text", " "))}
    return posts.withColumns({name: value.cast("int") for name, value in (numeric | lengths).items()}), made


def test_a_fit_makes_each_text_once(spark):
    posts, made = counted_posts(spark)
    _, report = fit_sentiment_models(posts, STOP_WORDS, [naive_bayes()])[0]
    assert (report.train_rows, report.skipped_rows) == (60, 0)
    assert made.value == 60


def test_all_folds_share_the_texts(spark, tmp_path):
    posts, made = counted_posts(spark)
    judged = find_mislabelled_posts(posts, STOP_WORDS, str(tmp_path / "review"), folds=2)
    assert judged.count() == 60
    assert made.value == 60


def test_feature_rows_are_fitted_on_stored_term_counts(spark, monkeypatch):
    posts, made = counted_posts(spark)
    late = posts.where("id < 9").withColumn("hour", F.lit(None).cast("int"))
    rows = posts.unionByName(posts.where("id = 3")).unionByName(late)
    _, featured, hashed = features.fit_and_featurize(rows, STOP_WORDS)
    entries = featured.select("id", F.explode(sparse_entries("features")).alias("e"))
    expected = sorted((r.id, r.e["index"], round(r.e["value"], 9)) for r in entries.collect())
    hashed.unpersist()

    fit, seen = features.fit_and_featurize, []
    monkeypatch.setattr(features, "fit_and_featurize", lambda given, *rest: seen.append(given.columns) or fit(given, *rest))
    before = made.value
    found = features.assemble_features(rows, STOP_WORDS)
    assert sorted((r.id, r.slot, round(r.value, 9)) for r in found.collect()) == expected
    assert "tf" in seen[0] and "clean_text" not in seen[0]
    assert made.value - before == 70
