"""Scalar column functions: text cleaning, date parsing and labels."""

from polarity.functions.dates import (
    day_of_week,
    default_timestamp,
    hour_of_day,
    parse_post_date,
    post_time,
    strip_timezone,
    utc_day,
)
from polarity.functions.labels import binarize_label
from polarity.functions.text import (
    char_count,
    clean_text,
    exclaim_count,
    lowercase_text,
    squeeze_whitespace,
    strip_mentions,
    strip_symbols,
    strip_urls,
    word_count,
)

__all__ = [
    "binarize_label",
    "char_count",
    "clean_text",
    "day_of_week",
    "default_timestamp",
    "exclaim_count",
    "hour_of_day",
    "lowercase_text",
    "parse_post_date",
    "post_time",
    "squeeze_whitespace",
    "strip_mentions",
    "strip_symbols",
    "strip_timezone",
    "strip_urls",
    "utc_day",
    "word_count",
]
