import random

from pyspark.sql import functions as F

from polarity.operators import profile
from polarity.operators.topk import top_k_per_group


def test_histogram_bins(spark):
    df = spark.createDataFrame([(x,) for x in [0, 1, 2, 3, 4, 5, 10, None]], "x int")
    rows = [tuple(r) for r in profile.equal_width_histogram(df, "x", 4).orderBy("bin").collect()]
    assert rows == [(1, 0.0, 2.5, 3), (2, 2.5, 5.0, 2), (3, 5.0, 7.5, 1), (4, 7.5, 10.0, 1)]


def test_histogram_constant_and_empty(spark):
    same = spark.createDataFrame([(3,), (3,), (None,)], "x int")
    assert [tuple(r) for r in profile.equal_width_histogram(same, "x", 5).collect()] == [(1, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([(None,)], "x int")
    assert profile.equal_width_histogram(empty, "x", 5).count() == 0


def test_top_authors_order_and_ties(spark):
    rows = [("b", 1)] * 3 + [("a", 0)] * 3 + [("c", 1)] * 5 + [(None, 1)] * 9 + [("d", 0)]
    df = spark.createDataFrame(rows, "author string, label int")
    got = [tuple(r) for r in profile.top_authors(df, 3).orderBy("rank").collect()]
    assert got == [(1, "c", 5, 1.0), (2, "a", 3, 0.0), (3, "b", 3, 1.0)]


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 2), f"t{rng.randint(0, 300)}", rng.randint(0, 50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, term string, v int").dropDuplicates(["g", "term"])
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("term").asc()], 7, salt_cols=["term"], salt_buckets=4)
    got = sorted((r.g, r.rank, r.term) for r in got.collect())
    expected = []
    for g in range(3):
        members = sorted(((-r.v, r.term) for r in df.collect() if r.g == g))[:7]
        expected += [(g, i + 1, t) for i, (_, t) in enumerate(members)]
    assert got == sorted(expected)


def test_mention_url_and_exclaim_usage(spark):
    df = spark.createDataFrame(
        [(0, "hi @bob"), (0, "see www.x"), (1, "wow!"), (1, None), (1, "@ alone http")],
        "label int, text string",
    )
    got = {r.label: tuple(r)[1:] for r in profile.mention_url_usage_by_label(df).collect()}
    assert got == {0: (2, 1, 1, 0), 1: (3, 0, 0, 1)}


def test_histograms_and_counts_cover_every_row(spark, medium):
    from polarity import jobs

    rows = jobs.raw_posts(spark, medium).count()
    for job in (jobs.char_count_histogram, jobs.word_count_histogram):
        bins = job(spark, medium).collect()
        assert sum(r.posts for r in bins) == rows
        assert [r.bin for r in sorted(bins, key=lambda r: r.bin)] == list(range(1, 21))
    for job in (jobs.hour_distribution, jobs.weekday_distribution, jobs.exclaim_by_label, jobs.weekday_hour_activity):
        assert sum(r.posts for r in job(spark, medium).collect()) == rows
    assert sum(r.posts for r in jobs.label_counts(spark, medium).collect()) == rows


def test_only_posts_of_texts_labelled_both_ways_are_counted(spark):
    rows = [
        (0, 1, "ann", "good day", 0), (4, 2, "Ann", "good day", 1), (4, 1, "ann", "good day", 1), (4, 2, "Ann", "good day", 1),
        (0, 3, "bob", "bad day", 0), (None, 4, "bob", "bad day", 1),
        (0, 5, "bob", "", 0), (4, 6, "bob", "", 1),
        (0, None, "bob", "no id", 0), (4, 7, "bob", "no id", 1),
        (0, 8, None, "no author", 0), (4, 9, None, "no author", 1),
        (0, 10, "bob", None, 0), (4, 11, "bob", None, 1),
    ]
    posts = spark.createDataFrame(rows, "target int, id long, author string, clean_text string, label int")
    found = profile.conflicting_text_labels(posts)
    assert sorted(map(tuple, found.collect())) == [("good day", 1, 2, 2), ("no author", 1, 1, 0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [clean_text") < plan.index("Join LeftSemi")
