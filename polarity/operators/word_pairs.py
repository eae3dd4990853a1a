"""Pairs of neighbouring words that go with one sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def neighbouring_pairs(tokens: Column) -> Column:
    """The distinct pairs of tokens that follow each other, each joined by a space."""
    pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(tokens, 1, pairs), F.slice(tokens, 2, pairs), lambda a, b: F.concat_ws(" ", a, b)))


def telling_word_pairs(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Per pair of neighbouring tokens in ``min_posts`` posts or more: how strongly it goes with a label.

    ``posts`` holds tokens, stop words included, and a 0/1 label; a post counts once per pair.
    ``g2`` is the log-likelihood ratio of pair and label, 0 where they are independent, to
    three decimals. Posts of fewer than two tokens have no pair but count in the totals.
    """
    totals = posts.agg(F.count_if(F.col("label") == 0).alias("negative"), F.count_if(F.col("label") == 1).alias("positive"))
    total = totals.select(F.struct("negative", "positive")).scalar()
    held = posts.select("label", F.explode(neighbouring_pairs(F.col("tokens"))).alias("pair"))
    counts = held.groupBy("pair").agg(
        F.count_if(F.col("label") == 0).alias("negative_posts"),
        F.count_if(F.col("label") == 1).alias("positive_posts"),
    )
    frequent = counts.where(F.col("negative_posts") + F.col("positive_posts") >= min_posts)
    with_pair = F.col("negative_posts") + F.col("positive_posts")
    rows = (total["negative"] + total["positive"]).cast("double")

    def cell(observed: Column, pair_total: Column, label_total: Column) -> Column:
        expected = pair_total.cast("double") * label_total / rows
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(F.lit(0.0))

    g2 = F.lit(0.0)
    for name in ("negative", "positive"):
        found = F.col(f"{name}_posts")
        g2 = g2 + cell(found, with_pair, total[name]) + cell(total[name] - found, rows - with_pair, total[name])
    # Rounding errors can leave an independent pair a little under 0.
    return frequent.select("pair", "negative_posts", "positive_posts", F.greatest(F.round(2 * g2, 3), F.lit(0.0)).alias("g2"))
