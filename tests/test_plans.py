"""Plans stay on the JVM and evaluate the text cleaner once per scan."""

import contextlib
import io

import pytest

from polarity import jobs

LAZY_JOBS = [
    jobs.clean_post_text,
    jobs.prepare_posts_job,
    jobs.hourly_sentiment_profile,
    jobs.char_count_histogram,
    jobs.author_sentiment_summary,
    jobs.raw_post_quality_report,
    jobs.token_document_frequency,
    jobs.top_terms_per_class,
    jobs.hashed_term_counts,
    jobs.tfidf_weights,
    jobs.score_raw_posts,
    jobs.score_requests_batch,
    jobs.ingest_post_exports,
    jobs.dedup_scoring_requests,
    jobs.train_test_split,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small, job):
    text = plan_text(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


@pytest.mark.parametrize(
    "job", [jobs.hourly_sentiment_profile, jobs.char_count_histogram, jobs.score_raw_posts], ids=lambda j: j.__name__
)
def test_cleaner_runs_once_per_scan(spark, small, job):
    physical = plan_text(job(spark, small)).split("\n\n(")
    scans = sum(1 for node in physical if "Scan parquet" in node.split("\n")[0] and "raw_posts" in node)
    cleanings = sum(1 for node in physical if "(?:http|www" in node and not node.startswith("Subquery"))
    assert scans >= 1
    assert cleanings <= scans
