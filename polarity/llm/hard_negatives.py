"""Mines hard negatives: rows of another label that score just below an anchor's positives.

Vectors are packed into R-trees by sort-tile-recursive order. A node's minimum bounding box
gives an interval for the inner product of everything below it with an anchor, coordinate by
coordinate. Anchors walk a tree together, a block at a time: each leaves the walk at boxes
wholly outside its score windows, or strictly below the worst score it still keeps, and those
that reach a leaf are compared with it in one matrix product. A group of trees meets a block of
anchors in one task, which returns only what is best in the whole group; both have a bounded
size, and every block meets every group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a leaf, nodes below an inner node, vectors in a tree, trees in a group, anchors in a block.
LEAF_ROWS = 256
FANOUT = 8
TREE_ROWS = 4096
GROUP_TREES = 16
ANCHOR_ROWS = 4096
#: Groups that few trees are spread over, so that several tasks share them.
LEAST_GROUPS = 8


@dataclass
class RTree:
    """Vectors in tile order with the boxes above them, level by level from the leaves up.

    ``low`` and ``high`` hold each level's boxes; the label is one more coordinate of a box
    (``labels``: least and greatest), so that a search can pass over nodes by label.
    """

    ids: np.ndarray
    label: np.ndarray
    values: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    labels: list[tuple[np.ndarray, np.ndarray]]


def tile_order(values: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """Sort-tile-recursive order: slabs along one coordinate, each cut along the next, and so on.

    Coordinates go by falling spread, since with many of them only the first are cut.
    """
    by_spread = np.argsort(-np.ptp(values, axis=0), kind="stable") if len(values) else np.zeros(0, np.int64)

    def tile(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = -(-len(rows) // leaf_rows)
        if pages <= 1 or depth == len(by_spread):
            return [rows]
        slabs = max(2, int(np.ceil(pages ** (1 / (len(by_spread) - depth)))))
        size = -(-pages // slabs) * leaf_rows
        rows = rows[np.argsort(values[rows, by_spread[depth]], kind="stable")]
        return [part for at in range(0, len(rows), size) for part in tile(rows[at : at + size], depth + 1)]

    return np.concatenate(tile(np.arange(len(values)), 0))


def pack_tree(ids: np.ndarray, label: np.ndarray, values: np.ndarray, leaf_rows: int = LEAF_ROWS, fanout: int = FANOUT) -> RTree:
    """Boxes over vectors that are in tile order already."""
    starts = np.arange(0, len(ids), leaf_rows)
    low, high = [np.minimum.reduceat(values, starts)], [np.maximum.reduceat(values, starts)]
    labels = [(np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts))]
    while len(low[-1]) > 1:
        starts = np.arange(0, len(low[-1]), fanout)
        low.append(np.minimum.reduceat(low[-1], starts))
        high.append(np.maximum.reduceat(high[-1], starts))
        labels.append((np.minimum.reduceat(labels[-1][0], starts), np.maximum.reduceat(labels[-1][1], starts)))
    return RTree(ids, label, values, low, high, labels)


def _intervals(tree: RTree, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, the least and greatest inner product of every anchor with every box."""
    above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return [(above @ low.T + below @ high.T, above @ high.T + below @ low.T) for low, high in zip(tree.low, tree.high)]


@dataclass
class Anchors:
    """A block of anchors, their score windows and the best that each has found in every window.

    ``least``, ``most`` (anchors x windows) are the windows' bounds; ``scores`` and ``found``
    (anchors x windows x k) hold scores and ids, best first, with -inf in places still free.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    scores: np.ndarray
    found: np.ndarray

    @classmethod
    def asking(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, least: np.ndarray, most: np.ndarray, k: int) -> Anchors:
        kind, shape = vectors.dtype, (*least.shape, k)
        finite = np.maximum(least, np.finfo(np.float32).min)
        return cls(ids, labels, vectors, finite.astype(kind), most.astype(kind), np.full(shape, -np.inf, kind), np.full(shape, np.iinfo(np.int64).max))

    def keep(self, row: np.ndarray, window: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in scored ids that lie in a window of an anchor; ties go to smaller ids."""
        if not len(row):
            return
        windows, k = self.scores.shape[1:]
        asked = row * windows + window
        order = np.lexsort((ids, -scores, asked))
        asked, scores, ids = asked[order], scores[order], ids[order]
        first = np.append(True, asked[1:] != asked[:-1])
        starts, group = np.flatnonzero(first), np.cumsum(first) - 1
        place = np.arange(len(asked)) - starts[group]
        few = place < k
        touched = np.divmod(asked[starts], windows)
        new_scores, new_ids = np.full((len(starts), k), -np.inf, scores.dtype), np.full((len(starts), k), np.iinfo(np.int64).max)
        new_scores[group[few], place[few]], new_ids[group[few], place[few]] = scores[few], ids[few]
        new_scores, new_ids = np.hstack([self.scores[touched], new_scores]), np.hstack([self.found[touched], new_ids])
        order = np.lexsort((new_ids, -new_scores), axis=1)[:, :k]
        self.scores[touched], self.found[touched] = np.take_along_axis(new_scores, order, 1), np.take_along_axis(new_ids, order, 1)


def search(tree: RTree, anchors: Anchors, same_label: bool, leaf_rows: int = LEAF_ROWS, fanout: int = FANOUT) -> None:
    """Lets all anchors keep what is best for them in the tree: vectors of their label only, or of others only."""

    def may_hold(level: int, node: int, labels: np.ndarray) -> np.ndarray:
        least, most = (bound[node] for bound in tree.labels[level])
        return (least <= labels) & (labels <= most) if same_label else (least != labels) | (most != labels)

    top = len(tree.low) - 1
    asking = np.flatnonzero(may_hold(top, 0, anchors.labels))
    if not len(asking):
        return
    intervals = _intervals(tree, anchors.vectors[asking])
    waiting = [(top, 0, np.arange(len(asking)))]
    while waiting:
        level, node, at = waiting.pop()
        rows = asking[at]
        lower, upper = (bound[at, node][:, None] for bound in intervals[level])
        floors = np.maximum(anchors.least[rows], anchors.scores[rows, :, -1])
        wanted = ((upper >= floors) & (lower <= anchors.most[rows]) & (floors <= anchors.most[rows])).any(axis=1)
        at = at[wanted & may_hold(level, node, anchors.labels[rows])]
        if not len(at):
            continue
        if level:
            children = np.arange(node * fanout, min((node + 1) * fanout, len(tree.low[level - 1])))
            promising = np.argsort(intervals[level - 1][1][np.ix_(at, children)].mean(axis=0), kind="stable")
            waiting += [(level - 1, int(child), at) for child in children[promising]]  # the last is next
        else:
            _search_leaf(tree, slice(node * leaf_rows, (node + 1) * leaf_rows), anchors, asking[at], same_label)


def _search_leaf(tree: RTree, leaf: slice, anchors: Anchors, rows: np.ndarray, same_label: bool) -> None:
    ids, label = tree.ids[leaf], tree.label[leaf]
    scores = anchors.vectors[rows] @ tree.values[leaf].T
    if label.min() != label.max():
        scores[(label == anchors.labels[rows][:, None]) != same_label] = -np.inf
    most, k = anchors.most[rows], anchors.scores.shape[2]
    floors = np.maximum(anchors.least[rows], anchors.scores[rows, :, -1])
    if len(ids) > k + 1:
        # Where places are free, the leaf's own best give a floor; one of them may be the anchor.
        for window in range(most.shape[1]):
            free = np.flatnonzero(anchors.scores[rows, window, -1] == -np.inf)
            inside = np.where(scores[free] <= most[free, window][:, None], scores[free], -np.inf)
            floors[free, window] = np.maximum(floors[free, window], np.partition(inside, len(ids) - k - 1, axis=1)[:, len(ids) - k - 1])
    near = scores >= floors.min(axis=1)[:, None]
    near &= scores <= most.max(axis=1)[:, None]
    near = np.flatnonzero(near)
    row, column = np.divmod(near, len(ids))
    other = ids[column] != anchors.ids[rows[row]]
    near, row, column = near[other], row[other], column[other]
    found = scores.ravel()[near]
    pick, window = np.nonzero((found[:, None] >= floors[row]) & (found[:, None] <= most[row]))
    anchors.keep(rows[row[pick]], window, found[pick], ids[column[pick]])


def _distinct_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """Of equal vectors with one label, the ``keep`` smallest ids: ties go to smaller ids, so no other can be in a result."""
    # The hash decides nearly every comparison of the sort, so that few vectors are compared in full.
    place = F.row_number().over(Window.partitionBy("hash", "label", "vector").orderBy("id"))
    return vectors.withColumn("hash", F.xxhash64("vector")).withColumn("place", place).where(F.col("place") <= keep).drop("hash", "place")


def packed_trees(vectors: DataFrame, tree_rows: int = TREE_ROWS) -> DataFrame:
    """(size, width, ids, labels, matrix): vectors of one length in tile order, at most ``tree_rows`` in a row.

    ``width`` is the number of bytes that a component takes in ``matrix``. Vectors without
    components have no score and are left out.

    The first slabs are cut by Spark: rows are dealt by label and the range of their first two
    coordinates, each partition is then tiled in pieces.
    """
    count = vectors.count()
    slabs = max(1, -(-count // tree_rows))
    sized = vectors.withColumn("size", F.size("vector")).where("size > 0")
    dealt = sized.repartitionByRange(slabs, "size", "label", F.try_element_at("vector", F.lit(1)), F.try_element_at("vector", F.lit(2)), "id")

    def runs(values: np.ndarray) -> list[tuple[int, int]]:
        edges = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
        return [*zip(edges, edges[1:])]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for begin, end in runs(sizes) if len(sizes) else []:
                for first in range(begin, end, tree_rows):
                    part = batch.slice(first, min(tree_rows, end - first))
                    values = part.column("vector").flatten().to_numpy().reshape(part.num_rows, sizes[begin])
                    ids, label = part.column("id").to_numpy(), part.column("label").to_numpy()
                    tiled = np.concatenate([a + tile_order(values[a:b]) for a, b in runs(label)])
                    width = max(np.min_scalar_type(min(int(values.min()), -1 - int(values.max()))).itemsize, 1)
                    arrays = [ids[tiled], label[tiled], values[tiled].astype(f"<i{width}")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([values.shape[1]], pa.int32()), pa.array([width], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in arrays)],
                        names=["size", "width", "ids", "labels", "matrix"],
                    )

    return dealt.sortWithinPartitions("size", "label").mapInArrow(pack, "size int, width int, ids binary, labels binary, matrix binary")


def _searched(trees: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, window, id, score): each anchor's ``k`` best in every group of trees and window.

    ``anchors`` has the columns id, label, vector, least and most (arrays, an entry per window).
    """
    n_trees = trees.count()
    groups = max(1, -(-n_trees // GROUP_TREES), min(n_trees, LEAST_GROUPS))
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    cell, tasks = ["size", "group", "block"], min(groups * blocks, 10_000)

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    grouped = trees.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups))).withColumn("block", every(blocks))
    asked = anchors.withColumn("size", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("group", every(groups))

    def walk(packed: pa.Table, asking: pa.Table) -> pa.Table:
        kinds = {"anchor_id": pa.int64(), "window": pa.int32(), "id": pa.int64(), "score": pa.int64()}
        if not packed.num_rows or not asking.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in kinds.items()})
        size = packed.column("size")[0].as_py()
        ids, labels = (asking.column(name).to_numpy() for name in ("id", "label"))
        vectors, least, most = (asking.column(name).combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for name in ("vector", "least", "most"))
        matrices = []
        for width, matrix in zip(packed.column("width").to_pylist(), packed.column("matrix")):
            matrices.append(np.frombuffer(matrix.as_buffer(), f"<i{width}").reshape(-1, size))
        # Single precision is exact as long as no sum can reach 2**24.
        largest = np.max([np.maximum(m.max(axis=0), -m.min(axis=0).astype(np.float64)) for m in matrices], axis=0)
        kind = np.float32 if np.abs(vectors).max(axis=0) @ largest < 2**24 else np.float64
        anchors = Anchors.asking(ids, labels, vectors.astype(kind), least, most, k)
        for row, matrix in enumerate(matrices):
            held, label = (np.frombuffer(packed.column(name)[row].as_buffer(), "<i8") for name in ("ids", "labels"))
            search(pack_tree(held, label, matrix.astype(kind)), anchors, same_label)
        at, window, place = np.nonzero(anchors.scores > -np.inf)
        columns = [ids[at], window, anchors.found[at, window, place], anchors.scores[at, window, place].astype(np.int64)]
        return pa.table({name: pa.array(x, kind) for (name, kind), x in zip(kinds.items(), columns)})

    met = grouped.repartition(tasks, *cell).groupBy(*cell).cogroup(asked.repartition(tasks, *cell).groupBy(*cell))
    return met.applyInArrow(walk, "anchor_id bigint, window int, id bigint, score bigint")


def _ranked(found: DataFrame, k: int, *by: str) -> DataFrame:
    best = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95, tree_rows: int = TREE_ROWS
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a score window.

    ``vectors`` and ``anchors`` have the columns id (bigint, unique), label (bigint) and vector
    (array of bigint); anchors are rows of ``vectors``. A row's score is its inner product with
    the anchor, which must stay below 2**53. An anchor's positives are its ``positives`` best
    other rows of the same label; a negative of another label has at least ``least_percent``
    and at most ``most_percent`` of the positive's score, in whole numbers. Of these the
    ``negatives`` best are returned (fewer where there are fewer), ties to smaller ids:
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Vectors of different lengths are not compared, empty ones with nothing. A positive without negatives, an anchor
    without positives and an empty table give no rows; for a positive score below zero no
    negative qualifies. Rows with a null label or vector, or a null component, must be
    left out before.
    """
    columns = ["id", "label", "vector"]
    source, asked = vectors.select(*columns), anchors.select(*columns)
    trees = packed_trees(_distinct_vectors(source, max(positives, negatives) + 1), tree_rows).checkpoint()
    unbounded = asked.withColumns({name: F.array(F.lit(float(bound))) for name, bound in (("least", "-inf"), ("most", "inf"))})
    best = _ranked(_searched(trees, unbounded, True, positives), positives, "anchor_id")
    best = best.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # A window for each place among the positives; where there are fewer, the others are closed.
    score = F.col("positive_score")
    bounds = {"least": (F.ceil(score * least_percent / 100), "inf"), "most": (F.floor(score * most_percent / 100), "-inf")}
    windows = best.groupBy("anchor_id").agg(*[
        F.array(*[F.coalesce(F.max(F.when(F.col("window") == place, bound.cast("double"))), F.lit(float(closed))) for place in range(positives)]).alias(name)
        for name, (bound, closed) in bounds.items()
    ])
    asked = asked.join(windows, F.col("id") == F.col("anchor_id")).select(*columns, "least", "most").checkpoint()
    found = _ranked(_searched(trees, asked, False, negatives), negatives, "anchor_id", "window")
    return found.join(best, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
