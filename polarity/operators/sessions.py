"""Posting sessions: an account's posts grouped into sittings separated by a pause."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def posting_sessions(posts: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Per author and session: first and last post, posts, distinct ids and share positive.

    A post belongs to the session of the author's post before it if it comes at most ``gap``
    later. ``posts`` holds author, posted_at, id and label; posts without a time are left out.

    Posts of an author within one stretch of time as long as the gap always share a session,
    so they are summed per stretch first. The window then sees one row per stretch, however
    many posts an account has.
    """
    micros = gap // dt.timedelta(microseconds=1)
    stretch = F.floor(F.unix_micros("posted_at") / F.lit(max(micros, 1)))
    per_id = (
        posts.where(F.col("posted_at").isNotNull())
        .groupBy("author", stretch.alias("stretch"), "id")
        .agg(
            F.min("posted_at").alias("first_at"),
            F.max("posted_at").alias("last_at"),
            F.count("*").alias("rows"),
            F.sum("label").alias("positive"),
        )
    )
    stretches = per_id.groupBy("author", "stretch").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    in_order = Window.partitionBy("author").orderBy("stretch")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_order))
    opened = stretches.withColumn("opens_at", F.when(pause.isNull() | (pause > micros), F.col("first_at")))
    sessions = opened.select(
        F.col("author").alias("of_author"),
        F.col("stretch").alias("of_stretch"),
        F.last("opens_at", ignorenulls=True).over(in_order).alias("session_start"),
    )
    same = F.col("author").eqNullSafe(F.col("of_author")) & (F.col("stretch") == F.col("of_stretch"))
    return (
        per_id.join(sessions, same)
        .groupBy("author", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("rows").alias("posts"),
            F.countDistinct("id").alias("distinct_ids"),
            (F.sum("positive") / F.sum("rows")).alias("positive_share"),
        )
    )
