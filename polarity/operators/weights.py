"""Class counts and the class weights used to balance training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per label, with the total row count and the number of labels that occur.

    The grouped result has one row per class, so the totals are taken over that
    small table.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("posts"))
    everything = Window.partitionBy()
    return counts.select(
        label_col,
        "posts",
        F.sum("posts").over(everything).alias("total_posts"),
        F.count(F.lit(1)).over(everything).cast("int").alias("classes"),
    )


def class_weights(df: DataFrame, label_col: str = "label", weight_col: str = "class_weight") -> DataFrame:
    """Adds ``N / n_c * K`` to each row: N rows, n_c rows of its label, K labels.

    A NULL label counts towards N and K but its rows get weight 1.0. Every class
    then carries the same total weight N * K. The weight table has one row per
    class and is broadcast.
    """
    weights = label_counts(df, label_col).select(
        F.col(label_col).alias("_label"),
        (F.col("total_posts") / F.col("posts") * F.col("classes")).alias("_weight"),
    )
    joined = df.join(F.broadcast(weights), df[label_col] == weights["_label"], "left")
    return joined.withColumn(weight_col, F.coalesce(F.col("_weight"), F.lit(1.0))).drop("_label", "_weight")
