"""Validation of raw posts: data problem counts, quarantine and duplicate ids.

Identical rows (NULL equal to NULL) are counted by a digest of all six columns, so
that whole texts are not shuffled; copies collapse map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.columns import RAW_POST_COLUMNS
from polarity.functions.dates import post_time

ROW_CHECKS = ["null_target", "odd_target", "missing_date", "bad_date", "null_text",
              "empty_clean_text", "long_text"]
LONG_TEXT_CHARS = 1000


def row_versions(raw: DataFrame) -> DataFrame:
    """Distinct raw rows as (id, target, content, copies): a digest of the row and how often it occurs."""
    content = F.unhex(F.sha2(F.to_json(F.struct(*RAW_POST_COLUMNS)), 256))  # NULL fields are left out, empty ones are not
    return raw.groupBy("id", "target", content.alias("content")).agg(F.count(F.lit(1)).alias("copies"))


def raw_post_quality_report(checked: DataFrame) -> DataFrame:
    """Row counts of the nine data checks, all always present.

    ``checked`` holds the raw columns plus ``clean_text`` and ``posted_at``.
    """
    target, date, text = F.col("target"), F.col("date"), F.col("text")
    row_level = checked.agg(
        F.count_if(target.isNull()).alias("null_target"),
        F.count_if(target.isNotNull() & ~target.isin(0, 4)).alias("odd_target"),
        F.count_if(date.isNull() | (date == "")).alias("missing_date"),
        F.count_if(date.isNotNull() & (date != "") & F.col("posted_at").isNull()).alias("bad_date"),
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(text.isNotNull() & (F.col("clean_text") == "")).alias("empty_clean_text"),
        F.count_if(F.length(text) > LONG_TEXT_CHARS).alias("long_text"),
    )
    versions = row_versions(checked.select(*RAW_POST_COLUMNS))
    repeated = versions.agg(F.sum(F.col("copies") - 1).alias("repeated_row"))
    reused = (
        versions.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("reused_id"))
    )
    parts = [
        row_level.unpivot([], ROW_CHECKS, "check", "rows"),
        repeated.unpivot([], ["repeated_row"], "check", "rows"),
        reused.unpivot([], ["reused_id"], "check", "rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.coalesce(F.col("rows").cast("long"), F.lit(0)).alias("rows"))


def quarantine_reason(checked: DataFrame) -> DataFrame:
    """Raw columns plus ``reason``: 'null_target', 'bad_date' or 'null_text', NULL when valid."""
    reason = (
        F.when(F.col("target").isNull(), "null_target")
        .when(F.col("posted_at").isNull(), "bad_date")
        .when(F.col("text").isNull(), "null_text")
    )
    return checked.select(*RAW_POST_COLUMNS, reason.alias("reason"))


def merge_posts(raw: DataFrame, exported: DataFrame) -> DataFrame:
    """Stored and newly exported posts together, each with its reason for rejection.

    Copies of a sound row are made one; every faulty row is kept.

    ``exported`` also has ``bad_line``, true for rows of malformed lines. The first reason
    that applies counts: 'bad_line', 'null_id', 'null_target', 'bad_date', 'null_text', then
    'conflicting_id' for ids that still have several different rows. NULL: accepted.
    """
    rows = raw.select(*RAW_POST_COLUMNS, F.lit(False).alias("bad_line")).unionByName(exported.select(*RAW_POST_COLUMNS, "bad_line"))
    reason = (
        F.when(F.col("bad_line"), "bad_line")
        .when(F.col("id").isNull(), "null_id")
        .when(F.col("target").isNull(), "null_target")
        .when(post_time("date").isNull(), "bad_date")
        .when(F.col("text").isNull(), "null_text")
    )
    judged = rows.select(*RAW_POST_COLUMNS, reason.alias("reason"))
    versions = judged.where(F.col("reason").isNull()).drop("reason").distinct()
    ids = versions.groupBy("id").agg(F.count("*").alias("different"))
    conflict = F.when(F.col("different") > 1, "conflicting_id")
    sound = versions.join(ids, "id").select(*RAW_POST_COLUMNS, conflict.alias("reason"))
    return sound.unionByName(judged.where(F.col("reason").isNotNull()))


def duplicate_post_ids(raw: DataFrame) -> DataFrame:
    """Ids found in two or more rows: rows, distinct versions and distinct targets (NULL a value)."""
    versions = row_versions(raw)
    return (
        versions.groupBy("id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            (F.countDistinct("target") + F.max(F.col("target").isNull().cast("long"))).alias("targets"),
        )
        .where(F.col("rows") > 1)
    )
