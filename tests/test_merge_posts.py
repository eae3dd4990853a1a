"""Merging exports into stored posts: each row is accepted once or rejected with a reason."""

from polarity import jobs
from polarity.columns import RAW_POSTS_DDL
from polarity.operators.quality import merge_posts

WHEN = "Mon Apr 01 10:00:00 UTC 2024"


def test_reasons_and_conflicts(spark):
    # Posts made up for this test.
    stored = [
        (0, 1, WHEN, "no_query", "ann", "same row"),
        (0, 2, WHEN, "no_query", "bob", "first text"),
        (None, 3, WHEN, "no_query", "bob", "no target"),
        (4, 4, "yesterday", "no_query", "bob", "no date"),
        (4, 5, WHEN, "no_query", "bob", None),
    ]
    exported = [
        (0, 1, WHEN, "no_query", "ann", "same row", False),
        (4, 2, WHEN, "no_query", "bob", "other text", False),
        (4, None, WHEN, "no_query", "bob", "no id", False),
        (4, 6, WHEN, "no_query", "bob", "seven fields", True),
        (4, 7, WHEN, "no_query", "eve", "fine", False),
    ]
    merged = merge_posts(
        spark.createDataFrame(stored, RAW_POSTS_DDL), spark.createDataFrame(exported, RAW_POSTS_DDL + ", bad_line boolean")
    )
    got = sorted(((r.id or 0, r.reason) for r in merged.collect()), key=str)
    assert got == [
        (0, "null_id"), (1, None), (2, "conflicting_id"), (2, "conflicting_id"), (3, "null_target"),
        (4, "bad_date"), (5, "null_text"), (6, "bad_line"), (7, None),
    ]


def test_published_ids_are_unique(spark, small):
    posts = jobs.refresh_training_posts(spark, small)
    assert posts.count() == posts.select("id").distinct().count() > 1000


def test_export_scores_do_not_depend_on_kept_columns(spark, small):
    wide = {(r.file_id, r.line_no): r.positive_probability for r in jobs.score_post_exports(spark, small).collect()}
    narrow = jobs.score_post_exports(spark, small, ["line_no", "file_id", "line_no", "missing"])
    assert narrow.columns == ["line_no", "file_id", "predicted_label", "positive_probability", "sentiment"]
    assert {(r.file_id, r.line_no): r.positive_probability for r in narrow.collect()} == wide


def test_estimators_are_compared_on_the_same_rows(spark, small):
    rows = jobs.compare_estimators(spark, small).collect()
    assert len(rows) == 4 and len({r.test_rows for r in rows}) == 1
    assert sum(r.best for r in rows) == 1
    assert max(rows, key=lambda r: r.auc).best
    assert all(0 <= v <= 1 for r in rows for v in (r.auc, r.f1_score, r.accuracy))
