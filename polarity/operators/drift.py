"""Compares the features of new rows with those the model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.columns import NUMERIC_COLS

# Features with few values, each a bin of its own; the bins of the others double in width.
CALENDAR_FEATURES = ("hour", "dayofweek")


def doubling_bin(value: Column) -> Column:
    """0 for 0, 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return F.when(value == 0, 0).otherwise(F.length(F.bin(value)))


def _binned(rows: DataFrame, features: Sequence[str], *keep: str) -> DataFrame:
    """Rows per ``keep`` columns, feature and bin; NULL is a bin."""
    bins = [
        F.struct(F.lit(name).alias("feature"), (F.col(name) if name in CALENDAR_FEATURES else doubling_bin(F.col(name))).cast("int").alias("bin"))
        for name in features
    ]
    each = rows.select(*keep, F.explode(F.array(*bins)).alias("b"))
    return each.groupBy(*keep, F.col("b.feature").alias("feature"), F.col("b.bin").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))


def feature_drift(baseline: DataFrame, compared: DataFrame, period: str, features: Sequence[str] = NUMERIC_COLS) -> DataFrame:
    """Population stability index of each feature in each period of ``compared`` against ``baseline``.

    Over the bins that hold a baseline row or a row of the period, with one row added to each
    on both sides, the index adds up (q - p) * ln(q / p) for the shares p and q. Returns
    ``period``, feature, requests, null_requests and psi; 0 means equal shares.
    """
    before = _binned(baseline, features).withColumnRenamed("rows", "old")
    now = _binned(compared, features, period).withColumnRenamed("rows", "new")
    # Only counts are joined: a few dozen bins per feature and period.
    every = now.select(period, "feature").distinct().join(before, "feature").select(period, "feature", "bin", "old", F.lit(0).alias("new"))
    both = every.unionByName(now.withColumn("old", F.lit(0))).groupBy(period, "feature", "bin").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    grouped = both.groupBy(period, "feature").agg(
        F.sum("old").alias("old"),
        F.sum("new").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col("new"))), F.lit(0)).alias("null_requests"),
        F.sort_array(F.collect_list(F.struct("old", "new"))).alias("bins"),
    )

    def part(counts: Column) -> Column:
        p = (counts["old"] + 1) / (F.col("old") + F.size("bins"))
        q = (counts["new"] + 1) / (F.col("requests") + F.size("bins"))
        return (q - p) * F.log(q / p)

    psi = F.aggregate("bins", F.lit(0.0), lambda total, counts: total + part(counts))
    return grouped.select(period, "feature", "requests", "null_requests", psi.alias("psi"))
