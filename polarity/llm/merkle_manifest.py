"""A Merkle manifest of a dataset: one root digest, and for each row a witness that it belongs.

Rows of a tree (for example one source) are appended in order. Every ``FANOUT`` consecutive
digests become their parent, level by level, until one is left; the roots of all trees form
a last tree in the same way. Witnesses grow on the way: when a subtree is complete, it joins
the witnesses of the open subtrees beside it, and it gets those that came before it as its
own. Rows below a subtree share its witness instead of holding copies.

The work is cut into aligned blocks, so that tasks append the rows of one block each, however
large its tree is. The roots of the blocks are then appended in further blocks, and their
witnesses extend those of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.llm.sizes import broadcast_if_small

FANOUT = 16
#: Levels that one task builds: blocks of 256 rows, then of 4096 block roots.
ROW_LEVELS = 2
ROOT_LEVELS = 3
#: Witness entries of block roots that executors can hold with ease, about 1 KB each.
MAX_BROADCAST_ENTRIES = 20_000

WITNESS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' texts, joined, as lower-case hex."""
    return F.sha2(F.concat(*[part.cast("string") for part in parts]), 256)


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as its size in UTF-8 bytes, ``:`` and its text, null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts])


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with the siblings in its witness."""
    return F.aggregate(witness, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def witness_digest(witness: Column) -> Column:
    """One digest for all siblings in a witness, level by level and left to right."""
    return digest(F.array_join(F.transform(witness, lambda level: F.concat(level["before"], level["after"])), ""))


class Subtree:
    """A complete subtree: its digest, its place in its run, and the siblings known so far."""

    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, value: str, before: str) -> None:
        self.digest, self.before, self.after, self.parent = value, before, [], None

    def witness(self) -> list[dict[str, str]]:
        """Siblings from this subtree's level up to the last one that is complete."""
        levels, node = [], self
        while node.parent is not None:
            levels.append({"before": node.before, "after": "".join(node.after)})
            node = node.parent
        return levels


class Appender:
    """Appends digests to an aligned block of ``levels`` levels."""

    def __init__(self, levels: int) -> None:
        self.open: list[list[Subtree]] = [[] for _ in range(levels)]
        self.root: Subtree | None = None

    def append(self, value: str, level: int = 0) -> Subtree:
        """Adds a complete subtree at a level; closes the runs that it fills."""
        if level == len(self.open):
            self.root = Subtree(value, "")
            return self.root
        run = self.open[level]
        node = Subtree(value, "".join(sibling.digest for sibling in run))
        for sibling in run:
            sibling.after.append(value)
        run.append(node)
        if len(run) == FANOUT:
            self._close(level)
        return node

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        joined = hashlib.sha256("".join(node.digest for node in run).encode()).hexdigest()
        parent = self.append(joined, level + 1)
        for node in run:
            node.parent = parent

    def finish(self) -> str:
        """Closes the runs that are not full and returns the block's root."""
        for level in range(len(self.open)):
            if self.open[level]:
                self._close(level)
        return self.root.digest


def levels_above(nodes: int) -> int:
    """Levels from this many nodes up to a single one."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place`` (from 0, in ascending order, nulls first) and ``total`` within each ``tree``.

    Sorted by range, so that the rows of one large tree, and equal ones, spread over tasks.
    """
    by = ["tree", *order, "spread"]
    ranged = (
        nodes.withColumn("spread", F.monotonically_increasing_id())
        .repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .drop("spread")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("row", 33))
        .checkpoint()
    )
    parts = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "part", (F.sum("held").over(whole.orderBy("part")) - F.col("held") - F.col("first")).alias("shift"), F.sum("held").over(whole).alias("total")
    )
    return ranged.join(broadcast_if_small(parts.checkpoint()), ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _appended(nodes: DataFrame, levels: int) -> DataFrame:
    """Builds blocks of FANOUT**levels nodes (tree, place, total, digest, item).

    Returns a row per run of siblings: (tree, total, block, height, digests, items, path,
    root), ``height`` being the levels built, ``path`` the witness that the run's members
    share above their own level, and ``root`` the block's root, given once for each block.
    """

    def close(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        height = min(levels, levels_above(table["total"][0].as_py()))
        block = Appender(height)
        nodes = [block.append(value) for value in table["digest"].to_pylist()]
        root = block.finish()
        starts = range(0, len(nodes), FANOUT)
        offsets = pa.array([*starts, len(nodes)], pa.int32())
        paths = [nodes[at].parent.witness() if height else [] for at in starts]
        count = len(paths)
        return pa.RecordBatch.from_arrays(
            [
                *(pa.array([table[name][0].as_py()] * count, table.schema.field(name).type) for name in ("tree", "total", "block")),
                pa.array([height] * count, pa.int32()),
                *(pa.ListArray.from_arrays(offsets, table[name].combine_chunks()) for name in ("digest", "item")),
                pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))),
                pa.array([root, *[None] * (count - 1)], pa.string()),
            ],
            names=["tree", "total", "block", "height", "digests", "items", "path", "root"],
        )

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            keys = list(zip(batch.column("tree").to_pylist(), batch.column("block").to_pylist()))
            first = 0
            for row, key in enumerate(keys):
                if key != current:
                    if row > first:
                        held.append(batch.slice(first, row - first))
                    if held:
                        yield close(held)
                    held, first, current = [], row, key
            if len(keys) > first:
                held.append(batch.slice(first))
        if held:
            yield close(held)

    placed = nodes.withColumn("block", F.floor(F.col("place") / FANOUT**levels))
    kind = nodes.schema["item"].dataType.simpleString()
    columns = f"tree string, total bigint, block bigint, height int, digests array<string>, items array<{kind}>, path {WITNESS}, root string"
    return (
        placed.repartition("tree", "block")
        .sortWithinPartitions("tree", "block", "place")
        .select("tree", "total", "block", "digest", "item")
        .mapInArrow(append, columns)
        .checkpoint()
    )


def _members(runs: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, item, witness, subroot, root): every node with its witness up to the root of all trees.

    ``above`` has the witnesses of the blocks' roots: (tree, block, upper, subroot, root).
    """
    at = F.col("at")
    own = F.struct(
        F.array_join(F.slice("digests", F.lit(1), at), "").alias("before"), F.array_join(F.slice("digests", at + 2, F.lit(FANOUT)), "").alias("after")
    )
    below = F.when(F.col("height") > 0, F.concat(F.array(own), F.col("path"))).otherwise(F.array().cast(WITNESS))
    return (
        runs.join(broadcast_if_small(above, "upper", MAX_BROADCAST_ENTRIES), ["tree", "block"])
        .select("tree", "digests", "height", "path", "upper", "subroot", "root_of_all", F.posexplode("items").alias("at", "item"))
        .select("tree", "item", F.concat(below, F.col("upper")).alias("witness"), "subroot", "root_of_all")
    )


def _tree_levels(nodes: DataFrame, row_levels: int, root_levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees from the rows up, and each tree's root (tree, digest)."""
    runs, levels = [], row_levels
    most = nodes.agg(F.max("total")).first()[0] or 0
    while True:
        runs.append(_appended(nodes, levels))
        roots = runs[-1].where("root is not null")
        most = -(-most // FANOUT**levels)
        if most <= 1:
            return runs, roots.select("tree", F.col("root").alias("digest"))
        nodes = roots.select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / FANOUT**levels).alias("total"), F.col("root").alias("digest"), F.col("block").alias("item")
        )
        levels = root_levels


def _witnessed(runs: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Hands witnesses down from the trees' roots (tree, upper, subroot, root_of_all) to the rows."""
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(runs[1:]):
        above = _members(blocks, above).select("tree", F.col("item").alias("block"), F.col("witness").alias("upper"), "subroot", "root_of_all").checkpoint()
    return _members(runs[0], above)


def add_witnesses(
    rows: DataFrame, leaf: str = "leaf", tree: str = "source", order: str = "doc_id", row_levels: int = ROW_LEVELS, root_levels: int = ROOT_LEVELS
) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``witness`` to rows that have a leaf digest.

    Rows of one value of ``tree`` form a tree, in ascending ``order``; equal places go by
    the leaf, so repeated rows are repeated leaves. Trees go by UTF-8 bytes, null first and
    a tree of its own. ``witness`` lists, from the leaf to the root, the digests of a run
    before and after the row's subtree; a tree of one row has its leaf as subroot, and an
    only tree's subroot is the root. Columns of these names are replaced. An empty table
    stays empty. ``row_levels`` and ``root_levels`` set the size of the blocks that a task
    builds and do not change the result.
    """
    kept = [name for name in rows.columns if name not in ("subroot", "root", "witness")]
    names = F.coalesce(F.concat(F.lit("+"), F.col(tree).cast("string")), F.lit(""))  # null sorts before every name
    nodes = rows.select(
        names.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct(*[F.col(name).alias(f"c{i}") for i, name in enumerate(kept)]).alias("item")
    )
    runs, subroots = _tree_levels(_numbered(nodes.checkpoint(), ["key", "digest"]).drop("key"), row_levels, root_levels)
    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", "digest").alias("item"))
    tree_runs, top = _tree_levels(_numbered(trees, ["key"]).drop("key"), row_levels, root_levels)
    top = top.select("tree", F.array().cast(WITNESS).alias("upper"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root_of_all"))
    roots = _witnessed(tree_runs, top).select(
        F.col("item.tree").alias("tree"), F.col("witness").alias("upper"), F.col("item.digest").alias("subroot"), "root_of_all"
    )
    found = _witnessed(runs, roots.checkpoint())
    return found.select(*[F.col(f"item.c{i}").alias(name) for i, name in enumerate(kept)], "subroot", F.col("root_of_all").alias("root"), "witness")
