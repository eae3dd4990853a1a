"""Profiles of prepared posts: the numbers behind the exploration plots and summaries.

All are grouped aggregations with map-side partial aggregation; global values
such as a histogram's range come from scalar subqueries, never from a join of
all rows with a one-row table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions import text as text_fn
from polarity.functions.dates import utc_day

# A hashtag in lower-case text; a '#' behind '&' starts a numeric entity instead.
HASHTAG_PATTERN = r"(?<!&)#([a-z0-9_]+)"


def _rows() -> Column:
    return F.count(F.lit(1))


def count_by(df: DataFrame, *cols: str, name: str = "posts") -> DataFrame:
    """Rows per value combination of ``cols``, NULL forming its own group."""
    return df.groupBy(*cols).agg(_rows().alias(name))


def hourly_sentiment_profile(prepared: DataFrame) -> DataFrame:
    """Per hour (NULL included): posts, share positive and mean cleaned length."""
    return prepared.groupBy("hour").agg(
        _rows().alias("posts"),
        F.avg("label").alias("positive_share"),
        F.avg("char_count").alias("avg_char_count"),
    )


def weekday_hour_activity(prepared: DataFrame) -> DataFrame:
    """Per (dayofweek, hour) cell: posts and share positive."""
    return prepared.groupBy("dayofweek", "hour").agg(
        _rows().alias("posts"), F.avg("label").alias("positive_share")
    )


def exclaim_rate_by_hour(prepared: DataFrame) -> DataFrame:
    """Per hour: posts, mean '!' count and share of posts using any '!'."""
    n = F.col("num_exclaim")
    return prepared.groupBy("hour").agg(
        _rows().alias("posts"),
        F.avg(n).alias("avg_exclaim"),
        F.avg(F.when(n.isNotNull(), (n > 0).cast("double"))).alias("share_with_exclaim"),
    )


def equal_width_histogram(df: DataFrame, value_col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ``value_col`` with ``bins`` bins over [min, max].

    NULLs are dropped. Value x goes to bin floor((x - lo) * n / (hi - lo)) + 1,
    capped at n, so the last bin is closed. Every bin 1..n is returned, empty ones
    with 0; a single bin 1 when lo equals hi; no rows when no value remains.

    Values are first counted per distinct value; the range comes from that small
    table and all bins are counted in one conditional aggregation, so the input
    is read once and no filter or join lands on the (possibly costly) value.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    values = df.groupBy(F.col(value_col).cast("double").alias("x")).agg(_rows().alias("n"))
    stats = values.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi")).alias("s")).scalar()
    lo, hi = stats["lo"], stats["hi"]
    n = F.lit(bins)
    bin_of = (
        F.when(F.col("x").isNull(), F.lit(None))
        .when(hi > lo, F.least(F.floor((F.col("x") - lo) * n / (hi - lo)) + 1, n))
        .otherwise(F.lit(1))
        .cast("int")
    )
    per_bin = values.withColumn("_bin", bin_of).agg(
        *[F.coalesce(F.sum(F.when(F.col("_bin") == b, F.col("n"))), F.lit(0)).alias(f"_b{b}") for b in range(1, bins + 1)]
    )
    width = (hi - lo) / n
    grid = F.array(*[F.struct(F.lit(b).alias("bin"), F.col(f"_b{b}").alias("posts")) for b in range(1, bins + 1)])
    return (
        per_bin.select(F.explode(grid).alias("_g"))
        .select(
            F.col("_g.bin").alias("bin"),
            (lo + (F.col("_g.bin") - 1) * width).alias("lower"),
            (lo + F.col("_g.bin") * width).alias("upper"),
            F.col("_g.posts").cast("long").alias("posts"),
        )
        .where(lo.isNotNull() & ((hi > lo) | (F.col("bin") == 1)))
    )


def author_sentiment_summary(posts: DataFrame) -> DataFrame:
    """Per author: posts, distinct ids, share positive, mean cleaned length, first and last post."""
    return posts.groupBy("author").agg(
        _rows().alias("posts"),
        F.countDistinct("id").alias("distinct_ids"),
        F.avg("label").alias("positive_share"),
        F.avg("char_count").alias("avg_char_count"),
        F.min("posted_at").alias("first_post_at"),
        F.max("posted_at").alias("last_post_at"),
    )


def top_authors(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with most posts (ties by author), with rank and share positive.

    The ordering is a distributed top-k: each partition keeps its best k before
    the final merge, so no task sees more than k rows per partition.
    """
    per_author = (
        posts.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(_rows().alias("posts"), F.avg("label").alias("positive_share"))
    )
    order = [F.col("posts").desc(), F.col("author").asc()]
    best = per_author.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "author",
        "posts",
        "positive_share",
    )


def mention_url_usage_by_label(raw: DataFrame, label_col: str = "label", text_col: str = "text") -> DataFrame:
    """Per label: posts, and posts whose text holds a mention, a link or a '!'."""
    lower = F.lower(F.col(text_col))
    has_mention = lower.rlike(text_fn.MENTION_PATTERN)
    has_url = lower.rlike(text_fn.URL_PATTERN)
    has_exclaim = F.col(text_col).contains("!")
    return raw.groupBy(label_col).agg(
        _rows().alias("posts"),
        F.count_if(has_mention).alias("with_mention"),
        F.count_if(has_url).alias("with_url"),
        F.count_if(has_exclaim).alias("with_exclaim"),
    )


def daily_sentiment_trend(posts: DataFrame, day_col: str = "day") -> DataFrame:
    """Per calendar day (NULL for dates that do not parse): posts, share positive, distinct authors."""
    return posts.groupBy(day_col).agg(
        _rows().alias("posts"),
        F.avg("label").alias("positive_share"),
        F.countDistinct("author").alias("authors"),
    )


def conflicting_text_labels(posts: DataFrame) -> DataFrame:
    """Cleaned texts labelled both ways: distinct ids per label and distinct authors.

    ``posts`` holds target, id, author, clean_text and label. Posts without a target or
    with an empty cleaned text are left out. Few texts have both labels, so these are found
    first, by a hash of the text, and only their posts are counted.
    """
    known = posts.where(F.col("target").isNotNull()).select(
        "id",
        "author",
        "clean_text",
        F.when(F.col("clean_text") != "", F.col("label")).alias("label"),
        F.xxhash64("clean_text").alias("text_hash"),
    )
    labels = known.groupBy("text_hash").agg(F.min("label").alias("lowest"), F.max("label").alias("highest"))
    both_ways = labels.where(F.col("lowest") < F.col("highest"))
    per_text = known.join(both_ways, "text_hash", "left_semi").groupBy("clean_text").agg(
        F.countDistinct(F.when(F.col("label") == 0, F.col("id"))).alias("negative_posts"),
        F.countDistinct(F.when(F.col("label") == 1, F.col("id"))).alias("positive_posts"),
        F.countDistinct("author").alias("authors"),
    )
    return per_text.where((F.col("negative_posts") > 0) & (F.col("positive_posts") > 0))


def hashtag_sentiment_trend(posts: DataFrame) -> DataFrame:
    """Per week (from Monday) and hashtag: posts, posts in the week before and share positive.

    ``posts`` holds text, posted_at and label. A post counts once per hashtag; links and
    numeric entities such as ``&#39;`` hold none. Posts without a time are left out.
    """
    day = utc_day("posted_at")
    tags = F.regexp_extract_all(text_fn.strip_urls(text_fn.lowercase_text("text")), F.lit(HASHTAG_PATTERN), F.lit(1))
    used = posts.select(F.date_sub(day, F.weekday(day)).alias("week_start"), "label", F.explode(F.array_distinct(tags)).alias("hashtag"))
    weekly = (
        used.where(F.col("week_start").isNotNull())
        .groupBy("week_start", "hashtag")
        .agg(F.count("*").alias("posts"), F.avg((F.col("label") == 1).cast("double")).alias("positive_share"))
    )
    by_week = Window.partitionBy("hashtag").orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    previous = F.when(follows, F.lag("posts").over(by_week)).otherwise(F.lit(0))
    return weekly.select("week_start", "hashtag", "posts", previous.cast("long").alias("previous_posts"), "positive_share")
