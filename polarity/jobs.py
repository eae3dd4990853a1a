"""Ready-to-run jobs over a folder of tables.

Every job takes a SparkSession and a folder holding the tables as
``<name>.parquet`` (raw_posts, stop_words, scoring_requests, export_lines, and
for some jobs conversations, documents and labels) and returns a DataFrame.
Splits, models, reports and stream checkpoints go under the session's shared
checkpoint folder (see ``polarity.workspace``), kept apart per input folder.
A job that needs a stored model loads the one trained earlier in the session
for the same input, or trains and stores it first.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import FMClassifier, LinearSVC
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from polarity import columns as C
from polarity import workspace
from polarity.functions import dates, labels, text
from polarity.operators import approx, drift, explain, features, intervals, profile, quality, requests, review, round_trip, sessions, terms, word_pairs
from polarity.operators.prepare import prepare_posts, with_clean_text, with_date_features, with_label
from polarity.operators.sampling import sample_rows, split_rows
from polarity.operators.scoring import sentiment_result, with_positive_probability
from polarity.operators.weights import class_weights as add_class_weights
from polarity.operators.weights import label_counts as count_labels
from polarity.plans import calibration, daily_trend, flows
from polarity.plans.training import fit_sentiment_model, load_model, logistic_regression, model_stored, naive_bayes, save_model
from polarity.sources.exports import export_line_faults, parse_export_lines
from polarity.sources.exports import export_file_summary as summarize_export_files
from polarity.sources.sinks import write_json_record, write_parquet, write_posts_csv
from polarity.sources.tables import read_posts_csv, read_raw_posts, read_table, stop_word_list, table_path
from polarity.streaming import exports as export_stream
from polarity.streaming import requests as request_stream

TEXT_NUMERIC = "text_numeric"
TEXT_ONLY = "text_only"
NAIVE_BAYES = "naive_bayes"


# Inputs and places -----------------------------------------------------------------------


def _key(data_dir: str) -> str:
    return workspace.input_key(data_dir if "://" in data_dir else os.path.abspath(data_dir))


def _place(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return workspace.work_path(spark, _key(data_dir), *parts)


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw posts table, with the six post columns typed."""
    return read_raw_posts(spark, table_path(data_dir, "raw_posts"))


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop-word table as a list (a model parameter, size-checked)."""
    return stop_word_list(read_table(spark, data_dir, "stop_words"))


def prepared_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts cleaned into the model's columns."""
    return prepare_posts(raw_posts(spark, data_dir))


def _input_version(spark: SparkSession, data_dir: str) -> str:
    """A short name for the present state of the files that splits and models are made from."""
    files = []
    for name in ("raw_posts", "stop_words"):
        found = spark.read.parquet(table_path(data_dir, name)).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files.append(found.distinct().agg(F.count("*"), F.bit_xor(F.xxhash64(*found.columns))).first())
    return workspace.input_key(*map(str, files))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def splits_dir(spark: SparkSession, data_dir: str) -> str:
    """The train/test split tables of the input, written on first use and when its files have changed."""
    path = _place(spark, data_dir, _input_version(spark, data_dir), "splits")
    if not _exists(spark, path):
        flows.prepare_training_splits(raw_posts(spark, data_dir), path)
    return path


def model_dir(spark: SparkSession, data_dir: str, variant: str = TEXT_NUMERIC) -> str:
    """Where the model of this input and variant is stored."""
    return _place(spark, data_dir, _input_version(spark, data_dir), "models", variant)


# Models already loaded or fitted in this process, by the path they are stored at. Every job
# that stores a model under such a path refreshes or drops its entry.
_loaded: dict[str, PipelineModel] = {}


def _train(spark: SparkSession, data_dir: str, variant: str):
    estimator = naive_bayes() if variant == NAIVE_BAYES else logistic_regression()
    path = model_dir(spark, data_dir, variant)
    model, report = flows.train_and_save(
        spark,
        splits_dir(spark, data_dir),
        stop_words(spark, data_dir),
        path,
        use_numeric=variant != TEXT_ONLY,
        estimator=estimator,
    )
    _loaded[path] = model
    return model, report


def saved_model(spark: SparkSession, data_dir: str, variant: str = TEXT_NUMERIC) -> PipelineModel:
    """The stored model of this input, trained and stored first if there is none yet.

    A model is read from storage once per process and then reused.
    """
    path = model_dir(spark, data_dir, variant)
    if path not in _loaded:
        if model_stored(spark, path):
            _loaded[path] = load_model(path)
        else:
            _train(spark, data_dir, variant)
    return _loaded[path]


def _raw_with_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(with_date_features(with_clean_text(raw_posts(spark, data_dir))))


# Cleaning, one step at a time ----------------------------------------------------------


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text with exclamation, character and word counts per raw post."""
    cleaned = with_clean_text(raw_posts(spark, data_dir))
    return cleaned.select("id", "clean_text", "num_exclaim", "char_count", "total_words")


def exclaim_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post: the number of '!' in its text, before any cleaning."""
    return raw_posts(spark, data_dir).select("id", text.exclaim_count("text").alias("num_exclaim"))


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post: the lower-cased text, NULL as ''."""
    return raw_posts(spark, data_dir).select("id", text.lowercase_text("text").alias("lower_text"))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post: the lower-cased text with links replaced by spaces."""
    no_urls = text.strip_urls(text.lowercase_text("text"))
    return raw_posts(spark, data_dir).select("id", no_urls.alias("no_urls"))


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post: the text without links or @handles."""
    no_mentions = text.strip_mentions(text.strip_urls(text.lowercase_text("text")))
    return raw_posts(spark, data_dir).select("id", no_mentions.alias("no_mentions"))


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post: the text without links or handles, every other character outside a-z,
    digits and whitespace replaced one for one by a space."""
    letters = text.strip_symbols(text.strip_mentions(text.strip_urls(text.lowercase_text("text"))))
    return raw_posts(spark, data_dir).select("id", letters.alias("letters_only"))


def squeeze_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post: the symbol-stripped text with whitespace runs squeezed and ends trimmed."""
    letters = text.strip_symbols(text.strip_mentions(text.strip_urls(text.lowercase_text("text"))))
    return raw_posts(spark, data_dir).select("id", text.squeeze_whitespace(letters).alias("clean_text"))


def char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post: characters of the cleaned text."""
    return clean_post_text(spark, data_dir).select("id", "char_count")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post: space-separated pieces of the cleaned text (the empty text counts one)."""
    return clean_post_text(spark, data_dir).select("id", "total_words")


def strip_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post: the date string with its zone word deleted and whitespace collapsed."""
    return raw_posts(spark, data_dir).select("id", dates.strip_timezone("date").alias("date_no_zone"))


def parse_post_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post: the parsed post time (wall clock read as UTC), NULL when it does not parse."""
    return raw_posts(spark, data_dir).select("id", dates.post_time("date").alias("posted_at"))


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post: hour and day of week (Sunday 1) of the parsed post time."""
    return with_date_features(raw_posts(spark, data_dir)).select("id", "hour", "dayofweek")


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw post: the target as read and the 0/1 label."""
    return raw_posts(spark, data_dir).select("id", "target", labels.binarize_label("target").alias("label"))


def prepare_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw post cleaned into the model's columns; nothing is dropped."""
    return prepared_posts(spark, data_dir)


def default_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post time of every scoring request: its sent date, else its arrival time."""
    reqs = requests.with_request_time(read_table(spark, data_dir, "scoring_requests"))
    return reqs.select("request_id", "received_at", "post_time", "hour", "dayofweek")


# Splits, samples and weights -------------------------------------------------------------


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared post with its reproducible 'train' or 'test' side (about 80/20)."""
    return split_rows(prepared_posts(spark, data_dir), C.TRAIN_FRACTION, C.SPLIT_SEED)


def sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of about 1% of the prepared posts."""
    return sample_rows(prepared_posts(spark, data_dir), C.SAMPLE_FRACTION, C.SPLIT_SEED)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per 0/1 label, with the total and the number of labels."""
    return count_labels(with_label(raw_posts(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prepared post: its class weight N / n_c * K."""
    return add_class_weights(prepared_posts(spark, data_dir)).select("id", "label", "class_weight")


def prepare_training_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the train and test splits of the raw posts (replacing earlier ones) and returns both."""
    return flows.prepare_training_splits(raw_posts(spark, data_dir), _place(spark, data_dir, "splits"))


def train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written train split (written first if needed); the split filter prunes the test folder."""
    return flows.read_split(spark, splits_dir(spark, data_dir), "train")


# Profiles ------------------------------------------------------------------------------


def hourly_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of posting: posts, share positive and mean cleaned length."""
    return profile.hourly_sentiment_profile(prepared_posts(spark, data_dir))


def hour_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hour of posting (NULL for dates that do not parse)."""
    return profile.count_by(prepared_posts(spark, data_dir), "hour")


def weekday_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per day of week (NULL for dates that do not parse)."""
    return profile.count_by(prepared_posts(spark, data_dir), "dayofweek")


def char_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of cleaned text length over all posts."""
    return profile.equal_width_histogram(clean_post_text(spark, data_dir), "char_count", 20)


def word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of words per cleaned post over all posts."""
    return profile.equal_width_histogram(clean_post_text(spark, data_dir), "total_words", 20)


def exclaim_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per exclamation count and label."""
    return profile.count_by(prepared_posts(spark, data_dir), "num_exclaim", "label")


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and share positive per (day of week, hour) cell."""
    return profile.weekday_hour_activity(prepared_posts(spark, data_dir))


def exclaim_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: posts, mean '!' count and share of posts with any."""
    return profile.exclaim_rate_by_hour(prepared_posts(spark, data_dir))


def author_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, distinct ids, share positive, mean length, first and last post."""
    return profile.author_sentiment_summary(_raw_with_times(spark, data_dir))


def author_posting_sessions(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Per account and sitting: first and last post, posts, distinct ids and share positive."""
    return sessions.posting_sessions(with_label(with_date_features(raw_posts(spark, data_dir))), gap)


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors with most posts, with their share positive."""
    return profile.top_authors(with_label(raw_posts(spark, data_dir)), 10)


def mention_url_usage_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: posts, and posts holding a mention, a link or a '!'."""
    return profile.mention_url_usage_by_label(with_label(raw_posts(spark, data_dir)))


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day of posting: posts, share positive and distinct authors."""
    posts = _raw_with_times(spark, data_dir).withColumn("day", dates.utc_day("posted_at"))
    return profile.daily_sentiment_trend(posts)


def conflicting_text_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned texts that are labelled both negative and positive, with posts per label and authors."""
    return profile.conflicting_text_labels(with_label(with_clean_text(raw_posts(spark, data_dir))))


def hashtag_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and hashtag: posts, posts the week before and share positive."""
    return profile.hashtag_sentiment_trend(with_label(with_date_features(raw_posts(spark, data_dir))))


def explore_post_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts behind the exploration plots, over a 1% sample of prepared posts."""
    return flows.explore_post_sample(prepared_posts(spark, data_dir))


# Data quality ------------------------------------------------------------------------------


def raw_post_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the nine data checks on raw posts."""
    return quality.raw_post_quality_report(_raw_with_times(spark, data_dir))


def quarantine_invalid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its quarantine reason; valid and quarantined rows are written apart.

    The output table is partitioned by ``status``: ``status=valid`` holds the rows
    fit for training and ``status=quarantined`` the others with their reason.
    """
    checked = quality.quarantine_reason(with_date_features(raw_posts(spark, data_dir)))
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    out = _place(spark, data_dir, "quarantine", "posts")
    write_parquet(checked.withColumn("status", status), out, partition_by=["status"])
    return spark.read.parquet(out).select(*C.RAW_POST_COLUMNS, "reason")


def refresh_training_posts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Merges new exports into the stored posts and publishes one clean table, a row per id.

    Accepted and rejected rows are written apart (``status``), the latter with their reason.
    With ``strict``, a date that was sent but does not parse stops the job before it writes.
    """
    lines = read_table(spark, data_dir, "export_lines")
    faults = export_line_faults(lines).select("file_id", "line_no", F.lit(True).alias("bad_line"))
    exported = parse_export_lines(lines).join(faults, ["file_id", "line_no"], "left").fillna(False, ["bad_line"])
    posts = raw_posts(spark, data_dir)
    if strict:
        sent = posts.select("date").unionByName(exported.select("date")).where(F.col("date").isNotNull())
        if not sent.where(dates.post_time("date").isNull()).isEmpty():
            raise ValueError("some post dates do not parse")
    merged = quality.merge_posts(posts, exported)
    out = _place(spark, data_dir, "training_posts")
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    write_parquet(merged.withColumn("status", status), out, partition_by=["status"])
    return prepare_posts(spark.read.parquet(out).where("status = 'accepted'").select(*C.RAW_POST_COLUMNS))


def duplicate_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids found in several raw rows: rows, distinct versions and distinct targets."""
    return quality.duplicate_post_ids(raw_posts(spark, data_dir))


def ingest_post_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post rows parsed from the raw CSV export lines."""
    return parse_export_lines(read_table(spark, data_dir, "export_lines"))


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all posts as CSV exports, reads them back and counts the values that survive."""
    posts, out = raw_posts(spark, data_dir), _place(spark, data_dir, "csv_exports")
    write_posts_csv(posts, out)
    return round_trip.surviving_values(posts, read_posts_csv(spark, out, escape='"'))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, whether the first line is the header, rows kept and faulty lines."""
    return summarize_export_files(read_table(spark, data_dir, "export_lines"))


def quarantine_bad_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed export lines with their reason, written to a quarantine table."""
    out = _place(spark, data_dir, "quarantine", "export_lines")
    write_parquet(export_line_faults(read_table(spark, data_dir, "export_lines")), out)
    return spark.read.parquet(out)


# Terms and features ---------------------------------------------------------------------


def _with_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.with_terms(prepared_posts(spark, data_dir), stop_words(spark, data_dir))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: the tokens of its cleaned text."""
    return terms.tokenize(clean_post_text(spark, data_dir)).select("id", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: its terms, the tokens without stop words."""
    return _with_terms(spark, data_dir).select("id", "terms")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post and non-empty hash bucket: the term count."""
    return terms.hashed_term_counts(_with_terms(spark, data_dir))


def token_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: posts containing it and total occurrences."""
    return terms.term_statistics(_with_terms(spark, data_dir)).select("term", "docs", "occurrences")


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent terms of each label."""
    return terms.top_terms_per_class(_with_terms(spark, data_dir), 20)


def negation_loss_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, posts that lose a negation word to the stop-word filter, and how many such tokens."""
    tokens = terms.tokenize(prepared_posts(spark, data_dir))
    return terms.negation_loss_by_label(tokens, stop_words(spark, data_dir))


def telling_word_pairs(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """Per pair of neighbouring words, stop words included: how strongly it goes with one sentiment."""
    known = with_label(with_clean_text(raw_posts(spark, data_dir).where(F.col("target").isNotNull())))
    return word_pairs.telling_word_pairs(terms.tokenize(known), min_posts)


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash buckets shared by two or more distinct corpus terms."""
    return terms.hash_bucket_collisions(_with_terms(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hash bucket: document frequency and IDF over all posts."""
    return features.tfidf_weights(_with_terms(spark, data_dir))


def numeric_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: the five numeric features as a list, NULL as NaN."""
    return features.numeric_vectors(prepared_posts(spark, data_dir))


def numeric_feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric feature: rows, sample standard deviation and scale factor."""
    return features.numeric_feature_scales(prepared_posts(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post and non-zero slot: the value of its full feature vector."""
    return features.assemble_features(prepared_posts(spark, data_dir), stop_words(spark, data_dir))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct terms per label and overall."""
    return approx.approx_distinct_terms(_with_terms(spark, data_dir))


def approx_term_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms making up at least 0.1% of all term occurrences."""
    return approx.heavy_hitter_terms(_with_terms(spark, data_dir))


def text_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of cleaned length and word count."""
    return approx.length_quantiles(clean_post_text(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per day of posting and overall."""
    posts = with_date_features(raw_posts(spark, data_dir)).withColumn("day", dates.utc_day("posted_at"))
    return approx.approx_distinct_authors(posts)


# Models ----------------------------------------------------------------------------------


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the text-plus-numeric weighted logistic regression on the train split and stores it."""
    _, report = _train(spark, data_dir, TEXT_NUMERIC)
    return flows.fit_report_frame(spark, report)


def train_text_only_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the text-only variant on the train split and stores it."""
    _, report = _train(spark, data_dir, TEXT_ONLY)
    return flows.fit_report_frame(spark, report, with_skipped=False)


def train_naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the same feature stages ending in weighted multinomial naive Bayes and stores it."""
    _, report = _train(spark, data_dir, NAIVE_BAYES)
    return spark.createDataFrame(
        [(report.train_rows, report.feature_count)], "train_rows bigint, feature_count int"
    )


def score_with_loaded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the stored model from storage and scores every raw post with it."""
    saved_model(spark, data_dir)
    model = load_model(model_dir(spark, data_dir))
    return sentiment_result(with_positive_probability(model, prepared_posts(spark, data_dir)), keep=("id", "label"))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloads the stored model, scores the test split, writes the metrics JSON and confusion matrix."""
    saved_model(spark, data_dir)
    return flows.evaluate_saved_model(
        spark,
        splits_dir(spark, data_dir),
        model_dir(spark, data_dir),
        _place(spark, data_dir, "reports", "metrics.json"),
        _place(spark, data_dir, "reports", "confusion_matrix"),
    )


def metric_confidence_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 200, level: float = 0.95, seed: int = C.SPLIT_SEED
) -> DataFrame:
    """Per held-out metric of the stored model: its value and how far chance may move it."""
    test = flows.read_split(spark, splits_dir(spark, data_dir), "test")
    scored = flows.scored_for_metrics(saved_model(spark, data_dir), test)
    return intervals.metric_confidence_intervals(scored, resamples, level, seed)


def find_mislabelled_posts(spark: SparkSession, data_dir: str, folds: int = 3, threshold: float = 0.7) -> DataFrame:
    """Labelled posts with the probability that a model which never saw them gives to their label."""
    known = prepare_posts(raw_posts(spark, data_dir).where(F.col("target").isNotNull()))
    return flows.find_mislabelled_posts(known, stop_words(spark, data_dir), _place(spark, data_dir, "suspect_posts"), folds, threshold)


def retrain_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow from raw posts to written reports, each stage through its outputs."""
    _loaded.pop(model_dir(spark, data_dir), None)
    return flows.retrain_and_report(
        raw_posts(spark, data_dir),
        stop_words(spark, data_dir),
        _place(spark, data_dir, _input_version(spark, data_dir), "splits"),
        model_dir(spark, data_dir),
        _place(spark, data_dir, "reports", "metrics.json"),
        _place(spark, data_dir, "reports", "confusion_matrix"),
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-only and text-plus-numeric models on one split, held-out metrics side by side."""
    return flows.compare_feature_sets(spark, splits_dir(spark, data_dir), stop_words(spark, data_dir))


def compare_estimators(spark: SparkSession, data_dir: str, estimators: dict[str, Estimator] | None = None) -> DataFrame:
    """Several kinds of classifier on the same features and split, side by side; the best is stored."""
    chosen = estimators or {
        "logistic_regression": logistic_regression(),
        "naive_bayes": naive_bayes(),
        "linear_svm": LinearSVC(maxIter=50, regParam=0.01),
        "factorization_machine": FMClassifier(factorSize=2, maxIter=50, stepSize=0.05, seed=C.SPLIT_SEED),
    }
    place = _place(spark, data_dir, "models", "best_estimator")
    return flows.compare_estimators(spark, splits_dir(spark, data_dir), stop_words(spark, data_dir), chosen, place)


def tune_penalty(spark: SparkSession, data_dir: str, penalties: Sequence[float] = (0.01, 0.1, 1.0), folds: int = 3) -> DataFrame:
    """Cross-validated AUC of each L2 penalty on the train split; the model with the best one is stored."""
    train = flows.read_split(spark, splits_dir(spark, data_dir), "train")
    return flows.tune_penalty(train, stop_words(spark, data_dir), _place(spark, data_dir, "models", "tuned_penalty"), penalties, folds)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month but the first: a model fitted on all earlier posts, evaluated on the month's."""
    posts = prepare_posts(raw_posts(spark, data_dir), keep=("posted_at",))
    return flows.monthly_backtest(posts, stop_words(spark, data_dir))


def _requests_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared scoring requests whose senders said how they meant them, with that as the label."""
    verdicts = read_table(spark, data_dir, "request_feedback").where(F.col("label").isNotNull())
    labels_given = verdicts.groupBy("request_id").agg(F.any_value("label").alias("given"))
    deduped = requests.dedup_requests(read_table(spark, data_dir, "scoring_requests"))
    return requests.prepare_requests(deduped).join(labels_given, "request_id").withColumn("label", (F.col("given") != 0).cast("int"))


def promote_retrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrains with the requests that have feedback; the better of old and new model goes into service.

    The serving model has a store of its own, so jobs that ask for the trained model keep it.
    """
    splits = splits_dir(spark, data_dir)
    return flows.promote_retrained_model(
        saved_model(spark, data_dir),
        flows.read_split(spark, splits, "train"),
        _requests_with_feedback(spark, data_dir),
        flows.read_split(spark, splits, "test"),
        stop_words(spark, data_dir),
        _place(spark, data_dir, "models", "serving"),
    )


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: class-1 probability from the fitted model and from the same model saved and reloaded."""
    train = flows.read_split(spark, splits_dir(spark, data_dir), "train")
    model, _ = fit_sentiment_model(train, stop_words(spark, data_dir))
    return flows.model_round_trip(model, prepared_posts(spark, data_dir), _place(spark, data_dir, "round_trip_model"))


def fit_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept (slot -1) and non-zero coefficients of the weighted L2 logistic regression on all kept rows."""
    prepared = prepared_posts(spark, data_dir)
    model, _ = fit_sentiment_model(prepared, stop_words(spark, data_dir))
    lr = model.stages[-1]
    values = lr.coefficients.toArray()
    rows = [(-1, float(lr.intercept))] + [(int(i), float(v)) for i, v in enumerate(values) if v != 0.0]
    return spark.createDataFrame(rows, "slot int, coefficient double")


def model_top_coefficients(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k largest and k smallest text coefficients of the stored model, with the corpus terms of each bucket."""
    lr = saved_model(spark, data_dir).stages[-1]
    text_coefs = lr.coefficients.toArray()[: C.NUM_BUCKETS]
    order = sorted(range(len(text_coefs)), key=lambda i: (-text_coefs[i], i))
    chosen = [("positive", r + 1, i, float(text_coefs[i])) for r, i in enumerate(order[:k])]
    order = sorted(range(len(text_coefs)), key=lambda i: (text_coefs[i], i))
    chosen += [("negative", r + 1, i, float(text_coefs[i])) for r, i in enumerate(order[:k])]
    top = spark.createDataFrame(chosen, "direction string, rank int, bucket int, coefficient double")
    # Only terms of the chosen buckets are shuffled: each post's distinct terms are hashed
    # and filtered before the corpus-wide distinct.
    post_terms = _with_terms(spark, data_dir).select(F.explode(F.array_distinct("terms")).alias("term"))
    wanted = (
        terms.term_buckets(post_terms)
        .where(F.col("bucket").isin(sorted({b for _, _, b, _ in chosen})))
        .distinct()
    )
    per_bucket = wanted.groupBy("bucket").agg(F.array_sort(F.collect_list("term")).alias("terms"))
    return top.join(per_bucket, "bucket", "left").select(
        "direction", "rank", "bucket", "coefficient",
        F.coalesce(F.col("terms"), F.array().cast("array<string>")).alias("terms"),
    )


# Scoring -----------------------------------------------------------------------------------


def _scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_positive_probability(saved_model(spark, data_dir), prepared_posts(spark, data_dir))


def score_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans and scores every raw post with the stored model, beside its true label."""
    return sentiment_result(_scored_posts(spark, data_dir), keep=("id", "label"))


def score_post_exports(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ("file_id", "line_no", "id", "author", "target")
) -> DataFrame:
    """Scores new export lines with the stored model, beside the columns in ``keep``.

    Names that are no column are ignored and repeated ones count once.
    """
    parsed = parse_export_lines(read_table(spark, data_dir, "export_lines"))
    prepared = with_label(with_date_features(with_clean_text(parsed)))
    kept = [name for name in dict.fromkeys(keep) if name in prepared.columns]
    out = _place(spark, data_dir, "scored_exports")
    write_parquet(sentiment_result(with_positive_probability(saved_model(spark, data_dir), prepared), keep=kept), out)
    return spark.read.parquet(out)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten probability bins of width 0.1, with posts and positives per bin, empty bins included."""
    scored = _scored_posts(spark, data_dir)
    bin_of = F.least(F.floor(F.col("p_positive") * 10), F.lit(9)).cast("int")
    in_bin = [bin_of == b for b in range(10)]
    counts = scored.agg(
        *[F.count_if(c).alias(f"_p{b}") for b, c in enumerate(in_bin)],
        *[F.count_if(c & (F.col("label") == 1)).alias(f"_q{b}") for b, c in enumerate(in_bin)],
    )
    grid = F.array(*[
        F.struct(F.lit(b).alias("bin"), F.col(f"_p{b}").alias("posts"), F.col(f"_q{b}").alias("positives"))
        for b in range(10)
    ])
    return counts.select(F.explode(grid).alias("_g")).select("_g.*")


def score_conversation_turns(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Scores each conversation turn's text as an undated post.

    Hour and weekday come from one as-of time for every turn: ``as_of`` (read as
    UTC when it has no zone) or, by default, the current time.
    """
    if as_of is None:
        when = F.current_timestamp()
    else:
        stamp = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
        when = F.timestamp_micros(F.lit(int(stamp.timestamp() * 1_000_000)))
    turns = read_table(spark, data_dir, "conversations").withColumn("date", F.lit(None).cast("string"))
    cleaned = with_clean_text(turns).withColumn("post_time", dates.default_timestamp("date", when))
    prepared = cleaned.withColumns(
        {"hour": dates.hour_of_day("post_time"), "dayofweek": dates.day_of_week("post_time")}
    ).select("conv_id", "turn", "role", "clean_text", *C.NUMERIC_COLS)
    scored = with_positive_probability(saved_model(spark, data_dir), prepared)
    return sentiment_result(scored, keep=("conv_id", "turn", "role"))


def dedup_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scoring request, with the number of deliveries."""
    return requests.dedup_requests(read_table(spark, data_dir, "scoring_requests"))


def _scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = requests.dedup_requests(read_table(spark, data_dir, "scoring_requests"))
    return request_stream.scored_requests(saved_model(spark, data_dir), deduped)


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores each scoring request once with the stored model."""
    return sentiment_result(_scored_requests(spark, data_dir), keep=("request_id", "received_at", "channel"))


def explain_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each word and numeric feature of a request adds to the log-odds of its score."""
    deduped = requests.dedup_requests(read_table(spark, data_dir, "scoring_requests"))
    return explain.score_contributions(saved_model(spark, data_dir), requests.prepare_requests(deduped))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: the model's probability and how often held-out posts with that score were positive.

    The calibration is stored for later scoring, and a report of its effect on the held-out posts.
    """
    model = saved_model(spark, data_dir)
    held_out = flows.scored_for_metrics(model, flows.read_split(spark, splits_dir(spark, data_dir), "test"))
    fitted = calibration.fit_calibration(held_out)
    save_model(fitted, _place(spark, data_dir, "models", "calibration"))
    write_json_record(calibration.calibration_report(fitted, held_out), _place(spark, data_dir, "reports", "calibration.json"))
    scored = _scored_requests(spark, data_dir).select("request_id", F.col("p_positive").alias("raw_probability"))
    return calibration.calibrate(fitted, scored)


def request_labelling_queue(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Per channel the requests that people should label next: those the model is least sure of."""
    deduped = requests.dedup_requests(read_table(spark, data_dir, "scoring_requests"))
    posts = with_clean_text(raw_posts(spark, data_dir).where(F.col("target").isNotNull())).select("clean_text")
    labelled = posts.unionByName(_requests_with_feedback(spark, data_dir).select("clean_text"))
    return review.labelling_queue(saved_model(spark, data_dir), requests.prepare_requests(deduped), labelled, k)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and feature: how far the scoring requests' values are from the posts'."""
    deduped = requests.dedup_requests(read_table(spark, data_dir, "scoring_requests"))
    week = F.trunc(dates.utc_day("received_at"), "week")
    return drift.feature_drift(prepared_posts(spark, data_dir), requests.prepare_requests(deduped).withColumn("week_start", week), "week_start")


def channel_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request channel: requests, scored, predicted positives and mean probability."""
    return requests.channel_sentiment_summary(_scored_requests(spark, data_dir))


def update_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily sentiment figures after taking in the export files that are new to them."""
    store = _place(spark, data_dir, _input_version(spark, data_dir), "daily_trend")
    daily_trend.start_daily_trend(raw_posts(spark, data_dir), store)
    daily_trend.take_exports(read_table(spark, data_dir, "export_lines"), store)
    return daily_trend.daily_trend(spark, store)


def request_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request channel: lag in seconds from the sent post time to arrival."""
    return requests.lateness_profile(requests.dedup_requests(read_table(spark, data_dir, "scoring_requests")))


def train_on_labelled_documents(spark: SparkSession, data_dir: str, label_col: str = "quality") -> DataFrame:
    """Text-only training and evaluation on documents joined with their quality (or toxic) label.

    Documents without a label, or whose label is NULL, are left out.
    """
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    doc_labels = (
        read_table(spark, data_dir, "labels")
        .select(F.col("doc_id").alias("id"), F.col(label_col).alias("label"))
        .where(F.col("label").isNotNull())
    )
    return flows.train_on_labelled_text(docs.join(doc_labels, "id"), stop_words(spark, data_dir))


# Streams ---------------------------------------------------------------------------------


def stream_source(data_dir: str, name: str) -> str:
    """The table file as a file-stream source: a glob naming just that file, so its folder is the base."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _stream_places(spark: SparkSession, data_dir: str, name: str, model: PipelineModel | None = None) -> tuple[str, str]:
    """Output and checkpoint of a stream; what a model scored is kept apart from what others did."""
    base = _place(spark, data_dir, "streams", name, *([model.uid] if model else []))
    return f"{base}/output", f"{base}/checkpoint"


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores scoring requests as a stream, each request once, resuming from its checkpoint."""
    model = saved_model(spark, data_dir)
    out, ckpt = _stream_places(spark, data_dir, "scored_requests", model)
    return request_stream.score_request_stream(spark, stream_source(data_dir, "scoring_requests"), model, out, ckpt)


def evaluate_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the live model agrees with the senders, per day and channel, from two streams."""
    scored = score_request_stream(spark, data_dir)
    model = saved_model(spark, data_dir)
    scored_dir, _ = _stream_places(spark, data_dir, "scored_requests", model)
    out, ckpt = _stream_places(spark, data_dir, "judged_requests", model)
    judged = request_stream.judged_request_stream(spark, scored_dir, stream_source(data_dir, "request_feedback"), out, ckpt)
    return requests.accuracy_by_day_and_channel(scored, judged)


def stream_clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans scoring requests as a stream into the model's input columns, once per request."""
    out, ckpt = _stream_places(spark, data_dir, "clean_requests")
    return request_stream.clean_request_stream(spark, stream_source(data_dir, "scoring_requests"), out, ckpt)


def stream_request_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per channel in ten-minute arrival windows, as a stream."""
    out, ckpt = _stream_places(spark, data_dir, "request_counts")
    return request_stream.request_counts_by_window(spark, stream_source(data_dir, "scoring_requests"), out, ckpt)


def stream_sentiment_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-hour arrival window: requests, scored, predicted positives, mean probability, as a stream."""
    model = saved_model(spark, data_dir)
    out, ckpt = _stream_places(spark, data_dir, "sentiment_by_window", model)
    return request_stream.stream_sentiment_by_window(spark, stream_source(data_dir, "scoring_requests"), model, out, ckpt)


def ingest_export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses export lines as they land into typed post rows, each file taken once."""
    out, ckpt = _stream_places(spark, data_dir, "export_ingest")
    return export_stream.ingest_export_stream(spark, stream_source(data_dir, "export_lines"), out, ckpt)
