"""Top-k rows per group without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_cols: Sequence[str],
    rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """Keeps the first ``k`` rows of each group under ``order`` and numbers them 1..k.

    Each group is first cut into ``salt_buckets`` slices by a hash of
    ``salt_cols``; every slice keeps its own best k, and only those candidates
    (at most ``salt_buckets * k`` per group) are ranked together. ``order`` must
    be a total order for the ranks to be reproducible.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    in_slice = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = (
        salted.withColumn("_r", F.row_number().over(in_slice))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    in_group = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(in_group).cast("int")).where(
        F.col(rank_col) <= k
    )
