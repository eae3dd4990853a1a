"""Exact top-k search by inner product with vector-approximation files.

Vectors are kept a second time as one byte a component: the number of a cell between the
block's least and largest value. A query scans only these cells, which bound each score
from both sides. Exact vectors are then read in order of their bounds, first as many as
are asked for, then those whose bound still reaches the last of these: after that the
result is certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
#: Blocks of vectors are spread over groups, each of which meets every block of queries:
#: at least so many groups, and more once each would hold over ``GROUP_BLOCKS`` full blocks.
LEAST_GROUPS = 64
GROUP_BLOCKS = 16
CELLS = 256


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _blocks_of_one_length(batch: pa.RecordBatch, rows: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """(length, part) for parts of up to ``rows`` vectors that have the same number of components."""
    lengths = pc.list_value_length(batch.column("vector")).to_numpy()
    for length in np.unique(lengths).tolist():
        same = batch if (lengths == length).all() else batch.filter(pa.array(lengths == length))
        for first in range(0, same.num_rows, rows):
            yield length, same.slice(first, rows)


def group_count(vectors: int) -> int:
    """Groups for so many vectors."""
    return max(LEAST_GROUPS, -(-vectors // (BLOCK_ROWS * GROUP_BLOCKS)))


def quantised_blocks(vectors: DataFrame, keep: int) -> DataFrame:
    """Blocks of up to ``BLOCK_ROWS`` vectors (id, vector) as cells.

    A row holds the vectors' length, ids and cells, and each dimension's first cell and width.

    Of equal vectors in a block only the ``keep`` smallest ids are stored: ties go to
    smaller ids, so no other can be in a result.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in _blocks_of_one_length(batch, BLOCK_ROWS):
                ids, values = part.column("id").to_numpy(), _matrix(part.column("vector"))
                order = np.lexsort((ids, *values.T))
                ids, values = ids[order], values[order]
                starts = np.flatnonzero(np.append(True, (values[1:] != values[:-1]).any(axis=1)))
                rank = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
                ids, values = ids[rank < keep], values[rank < keep]
                low = values.min(axis=0)
                width = (values.max(axis=0) - low) // CELLS + 1
                columns = [ids, ((values - low) // width).astype(np.uint8), low, width]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([length], pa.int32()),
                        *(pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in zip(columns, ("<i8", "u1", "<i8", "<i8"))),
                    ],
                    names=["length", "ids", "cells", "low", "width"],
                )

    return vectors.mapInArrow(blocks, "length int, ids binary, cells binary, low binary, width binary")


def query_blocks(queries: DataFrame) -> DataFrame:
    """Blocks of up to ``BLOCK_ROWS`` / 4 queries (id, vector)."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in _blocks_of_one_length(batch, BLOCK_ROWS // 4):
                columns = [part.column("id").to_numpy(), _matrix(part.column("vector"))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([length], pa.int32()), *(pa.array([x.astype("<i8").tobytes()], pa.binary()) for x in columns)],
                    names=["length", "query_ids", "query_values"],
                )

    return queries.mapInArrow(blocks, "length int, query_ids binary, query_values binary")


def bounded_candidates(pairs: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, lower, upper) for vectors that may be among a query's ``k`` best of their block."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked, ids = np.frombuffer(row["query_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
                queries = np.frombuffer(row["query_values"], "<i8").reshape(len(asked), -1).astype(np.float64)
                low, width = np.frombuffer(row["low"], "<i8"), np.frombuffer(row["width"], "<i8")
                first = (np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1) * width + low).astype(np.float64)
                # A cell's ends times the query's component; whole numbers, so the sums are exact.
                lower = queries @ first.T + np.minimum(queries, 0) @ (width - 1)[:, None]
                upper = lower + np.abs(queries) @ (width - 1)[:, None]
                own = asked[:, None] == ids[None, :]
                lower[own], upper[own] = -np.inf, -np.inf
                if len(ids) > k:
                    enough = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k]
                else:
                    enough = np.full(len(asked), -np.inf)
                query, vector = np.nonzero((upper >= enough[:, None]) & ~own)
                columns = [asked[query], ids[vector], lower[query, vector].astype(np.int64), upper[query, vector].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", "vec_id", "lower", "upper"])

    return pairs.mapInArrow(scan, "query_id bigint, vec_id bigint, lower bigint, upper bigint")


def product(a: str, b: str) -> Column:
    """Inner product of two array columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products with the vectors, its own row left out.

    ``vectors`` and ``queries`` have the columns id (bigint, unique) and vector (array of
    bigint, no nulls). Returns (query_id, rank, vec_id, score), ranks from 1, ties to the
    smaller vec_id; all vectors where there are fewer than ``k``. A query is compared with
    the vectors of its own length only, as there is no product with others. Empty tables
    give an empty result.
    """
    groups = group_count(vectors.count())
    stored = quantised_blocks(vectors, k + 1).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    spread = query_blocks(queries).withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    bounded = bounded_candidates(stored.join(spread, ["group", "length"]).drop("group", "length"), k).checkpoint()

    by_bound = Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id")
    ordered = bounded.withColumn("place", F.row_number().over(by_bound))
    named = vectors.select(F.col("id").alias("vec_id"), "vector")
    asked = queries.select(F.col("id").alias("query_id"), F.col("vector").alias("asked"))

    def read(places: DataFrame) -> DataFrame:
        return (
            places.select("query_id", "vec_id").join(named, "vec_id").join(asked, "query_id").select("query_id", "vec_id", product("vector", "asked").alias("score"))
        )

    nearest = read(ordered.where(F.col("place") <= k)).checkpoint()
    least = nearest.groupBy("query_id").agg(F.min("score").alias("least"))
    others = ordered.where(F.col("place") > k).join(least, "query_id").where(F.col("upper") >= F.col("least"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        nearest.unionByName(read(others))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
