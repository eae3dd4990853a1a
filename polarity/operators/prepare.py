"""Table operators that clean posts and derive the model's columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.columns import PREPARED_COLUMNS
from polarity.functions import dates, labels, text


def with_clean_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``num_exclaim``, ``clean_text``, ``char_count`` and ``total_words``.

    ``num_exclaim`` counts '!' in the raw text (NULL for NULL text); the others
    come from the cleaned text, which is never NULL.
    """
    return df.withColumns(
        {
            "num_exclaim": text.exclaim_count(text_col),
            "clean_text": text.clean_text(text_col),
        }
    ).withColumns(
        {
            "char_count": text.char_count("clean_text"),
            "total_words": text.word_count("clean_text"),
        }
    )


def with_date_features(df: DataFrame, date_col: str = "date", time_col: str = "posted_at") -> DataFrame:
    """Adds the parsed post time and its ``hour`` and ``dayofweek`` (NULL when it does not parse)."""
    return df.withColumn(time_col, dates.post_time(date_col)).withColumns(
        {"hour": dates.hour_of_day(time_col), "dayofweek": dates.day_of_week(time_col)}
    )


def with_label(df: DataFrame, target_col: str = "target", label_col: str = "label") -> DataFrame:
    return df.withColumn(label_col, labels.binarize_label(target_col))


def prepare_posts(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleans text, dates and labels of raw posts and keeps the model's columns.

    One row per input row; nothing is dropped. Columns ``id, hour, dayofweek,
    char_count, total_words, num_exclaim, clean_text, label`` plus any ``keep``.
    """
    prepared = with_label(with_date_features(with_clean_text(raw)))
    return prepared.select(*PREPARED_COLUMNS, *[c for c in keep if c not in PREPARED_COLUMNS])


def numeric_complete(cols: list[str]) -> Column:
    """True when none of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
