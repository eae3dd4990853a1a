"""Connected components of a link table by repeated aggregation, without a driver-side graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): the smallest node that links lead to.

    Links have no direction; nodes without links do not appear. Each round lets every
    node hang its larger neighbours, then its smaller ones, on the smallest node it
    knows, until every node hangs on its component's smallest: the number of rounds
    grows with the logarithm of the longest chain of links.
    """
    down = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = down.unionByName(down.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        lowest = both.groupBy("node").agg(F.min("parent").alias("low")).withColumn("low", F.least("node", "low"))
        large = (
            both.where(F.col("parent") > F.col("node"))
            .join(lowest, "node")
            .select(F.col("parent").alias("node"), F.col("low").alias("parent"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
        small = large.join(lowest, "node").where(F.col("parent") != F.col("low"))
        down = (
            small.select(F.col("parent").alias("node"), F.col("low").alias("parent"))
            .unionByName(lowest.select("node", F.col("low").alias("parent")))
            .distinct()
            .checkpoint()
        )
        state = down.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    tops = down.select("parent").distinct().select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return down.select("node", F.col("parent").alias("component")).unionByName(tops)
