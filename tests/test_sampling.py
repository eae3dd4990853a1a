import math

from pyspark.sql import functions as F

from polarity.operators import sampling


def test_split_is_complete_disjoint_and_stable(spark):
    df = spark.range(20000).select("id", (F.col("id") % 13).alias("v"))
    a = sampling.split_rows(df, 0.8, 44)
    b = sampling.split_rows(df.repartition(7), 0.8, 44)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert len(rows_a) == 20000
    assert len({r[0] for r in rows_a}) == 20000
    train = sum(1 for r in rows_a if r[2] == "train")
    assert abs(train / 20000 - 0.8) <= 0.01


def test_split_divides_a_huge_group_of_copies(spark, monkeypatch):
    monkeypatch.setattr(sampling, "EXPAND_CHUNK", 1000)
    copies = spark.range(12000).select(F.lit(-1).cast("long").alias("id"))
    df = copies.unionByName(spark.range(24000).select("id"))
    out = sampling.split_rows(df, 0.8, 44)
    grouped = out.groupBy((F.col("id") == -1).alias("hot"), "split").agg(F.count("*").alias("n"))
    counts = {(r.hot, r.split): r.n for r in grouped.collect()}
    assert counts[(True, "train")] + counts[(True, "test")] == 12000
    assert abs(counts[(True, "train")] / 12000 - 0.8) <= 0.001
    assert out.count() == 36000


def test_sample_is_a_sub_multiset_of_about_the_right_size(spark):
    df = spark.range(50000).select((F.col("id") % 40000).alias("id"))
    s = sampling.sample_rows(df, 0.01, 44)
    n = s.count()
    assert abs(n - 500) <= 4 * math.sqrt(500) + 2
    src = {r.id: r.c for r in df.groupBy("id").agg(F.count("*").alias("c")).collect()}
    for r in s.groupBy("id").agg(F.count("*").alias("c")).collect():
        assert r.c <= src[r.id]
    assert sorted(tuple(r) for r in s.collect()) == sorted(tuple(r) for r in sampling.sample_rows(df.repartition(5), 0.01, 44).collect())


def test_expand_counts(spark, monkeypatch):
    monkeypatch.setattr(sampling, "EXPAND_CHUNK", 3)
    df = spark.createDataFrame([("a", 0), ("b", 2), ("c", 10)], "k string, n long")
    got = sorted(r.k for r in sampling.expand_counts(df, "n").collect())
    assert got == ["b"] * 2 + ["c"] * 10


def test_real_posts_split_share(spark, medium):
    from polarity import jobs

    first = jobs.train_test_split(spark, medium)
    counts = {r.split: r.n for r in first.groupBy("split").agg(F.count("*").alias("n")).collect()}
    total = counts["train"] + counts["test"]
    assert total == jobs.raw_posts(spark, medium).count()
    assert abs(counts["train"] / total - 0.8) <= 0.01
    again = jobs.train_test_split(spark, medium)
    key = ["id", "clean_text", "label", "split"]
    assert first.groupBy(*key).count().exceptAll(again.groupBy(*key).count()).count() == 0


def test_split_does_not_look_at_the_label(spark):
    base = spark.range(5000).select("id", (F.col("id") % 3).alias("v"))
    a = sampling.split_rows(base.withColumn("label", F.lit(0)))
    b = sampling.split_rows(base.withColumn("label", F.lit(1)))
    got_a = {r.id: r.split for r in a.collect()}
    got_b = {r.id: r.split for r in b.collect()}
    assert got_a == got_b


def test_labels_of_copies_do_not_change_how_many_train(spark):
    same = spark.createDataFrame([(i, 0) for i in range(300) for _ in range(5)], "id long, label int")
    mixed = spark.createDataFrame([(i, int(k == 2)) for i in range(300) for k in range(5)], "id long, label int")

    def trained(rows):
        split = sampling.split_rows(rows)
        assert split.count() == 1500
        return {r["id"]: r["count"] for r in split.where("split = 'train'").groupBy("id").count().collect()}

    assert trained(same) == trained(mixed)
