"""Scoring requests: redelivery collapse, post times, lateness and per-channel summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.functions import dates
from polarity.operators.prepare import with_clean_text

REQUEST_COLUMNS = ["request_id", "received_at", "channel", "text", "date"]


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with its values and ``deliveries``, the rows that carried it.

    Redelivered rows are equal in every column, so any row's values serve; the
    aggregation is partial per partition, so a request delivered many times does
    not weigh on one task.
    """
    return requests.groupBy("request_id").agg(
        *[F.any_value(c).alias(c) for c in REQUEST_COLUMNS[1:]],
        F.count(F.lit(1)).alias("deliveries"),
    )


def with_request_time(requests: DataFrame, fallback_col: str = "received_at") -> DataFrame:
    """Adds ``post_time`` (sent date, else the fallback cut to seconds), ``hour`` and ``dayofweek``."""
    return requests.withColumn(
        "post_time", dates.default_timestamp("date", F.col(fallback_col))
    ).withColumns({"hour": dates.hour_of_day("post_time"), "dayofweek": dates.day_of_week("post_time")})


def prepare_requests(requests: DataFrame) -> DataFrame:
    """The model's input columns for each request, beside request_id, received_at and channel."""
    out = with_request_time(with_clean_text(requests))
    return out.select(
        "request_id", "received_at", "channel", "clean_text", "num_exclaim", "char_count", "total_words",
        "hour", "dayofweek",
    )


def lateness_profile(deduped: DataFrame) -> DataFrame:
    """Per channel: requests, requests with a parseable date, and mean/min/max arrival lag in seconds."""
    sent = dates.post_time("date")
    lag = (F.unix_micros("received_at") - F.unix_micros(sent)) / 1e6
    return deduped.groupBy("channel").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(sent).alias("dated"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.min(lag).alias("min_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


def channel_sentiment_summary(scored: DataFrame, p_col: str = "p_positive") -> DataFrame:
    """Per channel of one-row-per-request scores: requests, scored, predicted positives, share, mean probability."""
    p = F.col(p_col)
    return scored.groupBy("channel").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(p).alias("scored"),
        F.count_if(p > 0.5).alias("predicted_positive"),
        F.try_divide(F.count_if(p > 0.5).cast("double"), F.count(p).cast("double")).alias("positive_share"),
        F.avg(p).alias("avg_positive_probability"),
    )


def accuracy_by_day_and_channel(scored: DataFrame, judged: DataFrame) -> DataFrame:
    """Per UTC day of arrival and channel: requests, those with feedback, and how often the model was right.

    ``scored`` has one row per request, ``judged`` one per request with feedback (label,
    predicted_label). ``accuracy`` is NULL where no request can be judged.
    """
    by = [dates.utc_day("received_at").alias("day"), "channel"]
    label, prediction = F.col("label"), F.col("predicted_label")
    outcomes = judged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("with_feedback"),
        F.count(prediction).alias("judged"),
        F.count_if((label == 1) & (prediction == 1)).alias("tp"),
        F.count_if((label == 0) & (prediction == 0)).alias("tn"),
        F.count_if((label == 0) & (prediction == 1)).alias("fp"),
        F.count_if((label == 1) & (prediction == 0)).alias("fn"),
    )
    counts = ["with_feedback", "judged", "tp", "tn", "fp", "fn"]
    all_requests = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("requests"))
    joined = all_requests.join(outcomes, ["day", "channel"], "left").na.fill(0, counts)
    return joined.select("day", "channel", "requests", *counts, F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("judged")).alias("accuracy"))


def requests_by_window(requests: DataFrame, duration: str, *group_cols: str, time_col: str = "received_at") -> DataFrame:
    """Requests per tumbling window of arrival (aligned to the hour) and group, one row per request in."""
    w = F.window(time_col, duration)
    return requests.groupBy(w.alias("w"), *group_cols).agg(
        F.count(F.lit(1)).alias("requests")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *group_cols, "requests")


def sentiment_by_window(scored: DataFrame, duration: str, p_col: str = "p_positive", time_col: str = "received_at") -> DataFrame:
    """Per tumbling window of arrival over one-row-per-request scores: requests, scored, positives, mean probability."""
    p = F.col(p_col)
    return scored.groupBy(F.window(time_col, duration).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(p).alias("scored"),
        F.count_if(p > 0.5).alias("predicted_positive"),
        F.avg(p).alias("avg_positive_probability"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "requests", "scored", "predicted_positive", "avg_positive_probability",
    )
