"""Approximate distinct counts, quantiles and frequent terms for profiling at scale."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches; results stay well inside 5%.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error about 1/10,000 of the rows.
QUANTILE_ACCURACY = 10_000

# A frequent-items sketch that tracks n items is off by at most this many n-ths of all items.
SKETCH_ERROR = 3.5

DEFAULT_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_terms(with_terms: DataFrame, label_col: str = "label", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct terms per label, plus a NULL-label row for all rows together."""
    terms = with_terms.select(label_col, F.explode("terms").alias("term"))
    return terms.rollup(label_col).agg(F.approx_count_distinct("term", rsd).alias("distinct_terms"))


def approx_distinct_authors(posts: DataFrame, day_col: str = "day", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct authors per day (NULL day included) and over the whole table."""
    total = posts.select(F.approx_count_distinct("author", rsd)).scalar()
    return posts.groupBy(day_col).agg(F.approx_count_distinct("author", rsd).alias("authors")).select(
        day_col, "authors", total.alias("total_authors")
    )


def heavy_hitter_terms(with_terms: DataFrame, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Terms making up at least ``share`` of all term occurrences, with estimated counts.

    A frequent-items sketch of fixed size counts the terms, whatever the vocabulary. It never
    counts a term too low and at most ``error`` of all occurrences too high, so no term over
    ``share`` is missed and none under ``share - error`` is returned.
    """
    if not 0 < error < share:
        raise ValueError("need 0 < error < share")
    tracked, most = math.ceil(SKETCH_ERROR / error), math.ceil(1 / (share - error))
    terms = with_terms.select(F.explode("terms").alias("term"))
    found = terms.agg(F.expr(f"approx_top_k(term, {most}, {max(tracked, most)})").alias("top"), F.count("term").alias("total"))
    return (
        found.select(F.explode("top").alias("t"), "total")
        .where(F.col("t.count") >= F.lit(float(share)) * F.col("total"))
        .select(F.col("t.item").alias("term"), F.col("t.count").alias("occurrences"))
    )


def length_quantiles(
    df: DataFrame,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
    char_col: str = "char_count",
    word_col: str = "total_words",
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of text length and word count; each value occurs in its column."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = df.agg(
        F.percentile_approx(char_col, qs, accuracy).alias("c"),
        F.percentile_approx(word_col, qs, accuracy).alias("w"),
    )
    return agg.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("c").alias("chars"), F.col("w").alias("words"))).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.chars").cast("int").alias("chars"), F.col("_z.words").cast("int").alias("words")
    )
