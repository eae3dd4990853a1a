"""The jobs return the same rows as their DuckDB restatement, on the small and the dirty tables."""

import os

import pytest

from polarity import jobs
from polarity import duckdb_sql as sql

from .rowcompare import duckdb_rows, same_rows

PAIRS = {
    "clean_post_text": (jobs.clean_post_text, sql.CLEAN_POST_TEXT_SQL),
    "exclaim_count": (jobs.exclaim_count, sql.EXCLAIM_COUNT_SQL),
    "lowercase_text": (jobs.lowercase_text, sql.LOWERCASE_TEXT_SQL),
    "strip_urls": (jobs.strip_urls, sql.STRIP_URLS_SQL),
    "strip_mentions": (jobs.strip_mentions, sql.STRIP_MENTIONS_SQL),
    "strip_symbols": (jobs.strip_symbols, sql.STRIP_SYMBOLS_SQL),
    "squeeze_whitespace": (jobs.squeeze_whitespace, sql.SQUEEZE_WHITESPACE_SQL),
    "char_count": (jobs.char_count, sql.CHAR_COUNT_SQL),
    "word_count": (jobs.word_count, sql.WORD_COUNT_SQL),
    "strip_timezone": (jobs.strip_timezone, sql.STRIP_TIMEZONE_SQL),
    "parse_post_date": (jobs.parse_post_date, sql.PARSE_POST_DATE_SQL),
    "date_features": (jobs.date_features, sql.DATE_FEATURES_SQL),
    "binarize_label": (jobs.binarize_label, sql.BINARIZE_LABEL_SQL),
    "prepare_posts": (jobs.prepare_posts_job, sql.PREPARE_POSTS_SQL),
    "default_timestamp": (jobs.default_timestamp, sql.DEFAULT_TIMESTAMP_SQL),
    "label_counts": (jobs.label_counts, sql.LABEL_COUNTS_SQL),
    "class_weights": (jobs.class_weights, sql.CLASS_WEIGHTS_SQL),
    "hourly_sentiment_profile": (jobs.hourly_sentiment_profile, sql.HOURLY_SENTIMENT_PROFILE_SQL),
    "hour_distribution": (jobs.hour_distribution, sql.HOUR_DISTRIBUTION_SQL),
    "weekday_distribution": (jobs.weekday_distribution, sql.WEEKDAY_DISTRIBUTION_SQL),
    "char_count_histogram": (jobs.char_count_histogram, sql.CHAR_COUNT_HISTOGRAM_SQL),
    "word_count_histogram": (jobs.word_count_histogram, sql.WORD_COUNT_HISTOGRAM_SQL),
    "exclaim_by_label": (jobs.exclaim_by_label, sql.EXCLAIM_BY_LABEL_SQL),
    "weekday_hour_activity": (jobs.weekday_hour_activity, sql.WEEKDAY_HOUR_ACTIVITY_SQL),
    "exclaim_rate_by_hour": (jobs.exclaim_rate_by_hour, sql.EXCLAIM_RATE_BY_HOUR_SQL),
    "author_sentiment_summary": (jobs.author_sentiment_summary, sql.AUTHOR_SENTIMENT_SUMMARY_SQL),
    "top_authors": (jobs.top_authors, sql.TOP_AUTHORS_SQL),
    "mention_url_usage_by_label": (jobs.mention_url_usage_by_label, sql.MENTION_URL_USAGE_BY_LABEL_SQL),
    "daily_sentiment_trend": (jobs.daily_sentiment_trend, sql.DAILY_SENTIMENT_TREND_SQL),
    "raw_post_quality_report": (jobs.raw_post_quality_report, sql.RAW_POST_QUALITY_REPORT_SQL),
    "quarantine_invalid_posts": (jobs.quarantine_invalid_posts, sql.QUARANTINE_INVALID_POSTS_SQL),
    "duplicate_post_ids": (jobs.duplicate_post_ids, sql.DUPLICATE_POST_IDS_SQL),
    "dedup_scoring_requests": (jobs.dedup_scoring_requests, sql.DEDUP_SCORING_REQUESTS_SQL),
    "request_lateness_profile": (jobs.request_lateness_profile, sql.REQUEST_LATENESS_PROFILE_SQL),
    "tokenize_posts": (jobs.tokenize_posts, sql.TOKENIZE_POSTS_SQL),
    "remove_stop_words": (jobs.remove_stop_words, sql.REMOVE_STOP_WORDS_SQL),
    "token_document_frequency": (jobs.token_document_frequency, sql.TOKEN_DOCUMENT_FREQUENCY_SQL),
    "top_terms_per_class": (jobs.top_terms_per_class, sql.TOP_TERMS_PER_CLASS_SQL),
    "numeric_feature_vectors": (jobs.numeric_feature_vectors, sql.NUMERIC_FEATURE_VECTORS_SQL),
    "numeric_feature_scales": (jobs.numeric_feature_scales, sql.NUMERIC_FEATURE_SCALES_SQL),
    "hashed_term_counts": (jobs.hashed_term_counts, sql.HASHED_TERM_COUNTS_SQL),
    "tfidf_weights": (jobs.tfidf_weights, sql.TFIDF_WEIGHTS_SQL),
    "hash_bucket_collisions": (jobs.hash_bucket_collisions, sql.HASH_BUCKET_COLLISIONS_SQL),
    "conflicting_text_labels": (jobs.conflicting_text_labels, sql.CONFLICTING_TEXT_LABELS_SQL),
    "hashtag_sentiment_trend": (jobs.hashtag_sentiment_trend, sql.HASHTAG_SENTIMENT_TREND_SQL),
    "telling_word_pairs": (jobs.telling_word_pairs, sql.TELLING_WORD_PAIRS_SQL),
    "author_posting_sessions": (jobs.author_posting_sessions, sql.AUTHOR_POSTING_SESSIONS_SQL),
    "negation_loss_by_label": (jobs.negation_loss_by_label, sql.NEGATION_LOSS_BY_LABEL_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_root, name, folder):
    path = os.path.normpath(os.path.join(data_root, folder))
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    job, text = PAIRS[name]
    df = job(spark, path)
    cols, expected = duckdb_rows(path, text)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert same_rows(df.collect(), expected)
