"""Approximate aggregates stay within their stated error of exact answers on the medium tables."""

import pytest
from pyspark.sql import functions as F

from polarity import jobs
from polarity.operators.terms import term_statistics, top_terms_per_class, with_terms


def within(estimate, exact, rel):
    return abs(estimate - exact) <= rel * exact


def test_distinct_terms(spark, medium):
    got = {r.label: r.distinct_terms for r in jobs.approx_distinct_terms(spark, medium).collect()}
    exploded = jobs.prepare_posts_job(spark, medium).select("label", "clean_text")
    rows = with_terms(exploded, jobs.stop_words(spark, medium)).select("label", F.explode("terms").alias("t"))
    exact = {r.label: r.n for r in rows.groupBy("label").agg(F.countDistinct("t").alias("n")).collect()}
    exact[None] = rows.select("t").distinct().count()
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert within(got[k], v, 0.05)


def test_distinct_authors(spark, medium):
    got = jobs.approx_distinct_authors(spark, medium).collect()
    total = jobs.raw_posts(spark, medium).select("author").distinct().count()
    assert {r.total_authors for r in got} and all(within(r.total_authors, total, 0.05) for r in got)
    exact = {r.day: r.authors for r in jobs.daily_sentiment_trend(spark, medium).collect()}
    for r in got:
        assert within(r.authors, exact[r.day], 0.05)


def test_length_quantiles_rank_error(spark, medium):
    counts = jobs.clean_post_text(spark, medium).select("char_count", "total_words").collect()
    n = len(counts)
    for r in jobs.text_length_quantiles_approx(spark, medium).collect():
        for value, col in ((r.chars, 0), (r.words, 1)):
            smaller = sum(1 for c in counts if c[col] < value)
            no_larger = sum(1 for c in counts if c[col] <= value)
            assert smaller <= (r.q + 0.01) * n and no_larger >= (r.q - 0.01) * n
            assert any(c[col] == value for c in counts)


def test_heavy_hitters_law(spark, medium):
    got = {r.term: r.occurrences for r in jobs.approx_term_heavy_hitters(spark, medium).collect()}
    stats = {r.term: r.occurrences for r in jobs.token_document_frequency(spark, medium).collect()}
    total = sum(stats.values())
    for term, occ in stats.items():
        if occ >= 0.001 * total:
            assert term in got
        if occ < (0.001 - 0.0001) * total:
            assert term not in got
    for term, est in got.items():
        assert abs(est - stats[term]) <= 0.0001 * total


@pytest.mark.parametrize("k", [3])
def test_top_terms_agree_with_frequencies(spark, medium, k):
    posts = with_terms(jobs.prepare_posts_job(spark, medium), jobs.stop_words(spark, medium))
    top = top_terms_per_class(posts, k).collect()
    stats = term_statistics(posts, ["label"]).collect()
    for label in {r.label for r in stats}:
        best = sorted((-r.occurrences, r.term) for r in stats if r.label == label)[:k]
        got = sorted((r.rank, r.term) for r in top if r.label == label)
        assert [t for _, t in got] == [t for _, t in best]
