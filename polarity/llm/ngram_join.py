"""Exact Jaccard join of documents on word shingles by vertical partitioning.

The shingles of the corpus get one global order, rare ones first, which is cut into
fragments. A pair's overlap is counted fragment by fragment and summed, so a long
document is never compared in one piece. What leads to the pairs:

* Documents with equal shingle sets form one class and are compared once.
* A class with too many shingles of its own cannot reach the threshold with any other.
  One fragment of the hash space shows that for nearly all documents, so only the rest
  have their whole sets read.
* The rest meet where they share one of the first shingles of the global order, as any
  pair over the threshold must. All members of such a meeting are first compared with
  one of them; only members that this leaves in different components meet again.
* Links lead nowhere outside a component, so all of them are counted by comparing each
  component's classes, a block with a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.llm.components import connected_components
from polarity.llm.names import unused_names
from polarity.llm.sizes import broadcast_if_small
from polarity.llm.words import document_shingles, text_slices

_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Numbers of 64 parity bits by which two sets are compared before their shingles are.
PARITIES = 8
_PARITY_NAMES = [f"parity_{k}" for k in range(PARITIES)]
#: Shingles in a block of sets that meets other blocks; a set counts as at least ``LEAST_SHINGLES``.
BLOCK_SHINGLES = 1 << 18
LEAST_SHINGLES = 1 << 10
#: Shingles whose holders are multiplied at once.
COUNTED_SHINGLES = 1 << 12


def _set_key(shingles: np.ndarray) -> tuple[int, int]:
    """Two numbers that name a set of hashes."""
    mixed = (shingles ^ (shingles >> np.uint64(31))) * _MIX
    return tuple(np.array([(mixed ^ (mixed >> np.uint64(30))).sum(), shingles.sum()], dtype=np.uint64).view(np.int64).tolist())


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each of 64 * PARITIES cells, whether an odd number of shingles falls into it.

    Two sets differ in at least as many shingles as their cells differ.
    """
    cells = np.bincount((shingles & np.uint64(64 * PARITIES - 1)).view(np.int64), minlength=64 * PARITIES) & 1
    return np.packbits(cells.astype(np.uint8), bitorder="little").view(np.int64)


def shingle_classes(docs: DataFrame, ngram: int) -> DataFrame:
    """(doc, n_shingles, set_key, set_check) for docs (doc, text); both numbers name the set together."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [found for _, found in document_shingles(batch.column("text"), ngram)]
            keys = [_set_key(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([key for key, _ in keys], pa.int64()),
                    pa.array([check for _, check in keys], pa.int64()),
                ],
                names=["doc", "n_shingles", "set_key", "set_check"],
            )

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(profile, f"doc {kind}, n_shingles bigint, set_key bigint, set_check bigint")


def _fragment_rows(docs: DataFrame, ngram: int, share_bits: int) -> DataFrame:
    """(shingle, set_key): the shingles whose hash lies in the first 1/2**share_bits of the hash space."""
    limit = np.uint64(1 << (64 - share_bits))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            parts, holders = [np.zeros(0, np.uint64)], []
            for _, found in document_shingles(batch.column("text"), ngram):
                if len(found):
                    parts.append(found[: np.searchsorted(found, limit)].copy())
                    holders.append(np.full(len(parts[-1]), _set_key(found)[0]))
            holder = np.concatenate(holders) if holders else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(parts).view(np.int64)), pa.array(holder)], names=["shingle", "set_key"]
            )

    return docs.mapInArrow(rows, "shingle bigint, set_key bigint")


def _whole_sets(docs: DataFrame, ngram: int) -> DataFrame:
    """(set_key, n_shingles, parities, shingles) for docs (text, set_key), where the text has that set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            wanted = batch.column("set_key").to_pylist()
            found = [s for row, s in document_shingles(batch.column("text"), ngram) if _set_key(s)[0] == wanted[row]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([_set_key(s)[0] for s in found], pa.int64()),
                    pa.array([len(s) for s in found], pa.int64()),
                    pa.array([_parities(s) for s in found], pa.list_(pa.int64())),
                    pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                ],
                names=["set_key", "n_shingles", "parities", "shingles"],
            )

    return docs.mapInArrow(rows, "set_key bigint, n_shingles bigint, parities array<bigint>, shingles array<bigint>")


def _may_reach(percent: int, other: str) -> Column:
    """Whether two sets can overlap enough, by what is known without comparing their shingles.

    Shingles that a set has for itself are never shared, and differing parities tell of
    differing shingles. ``other`` is the prefix of the second set's columns.
    """
    total = F.col("n_shingles") + F.col(f"{other}n_shingles")
    differing = sum((F.bit_count(F.col(name).bitwiseXOR(F.col(other + name))) for name in _PARITY_NAMES), F.lit(0))
    most = F.least(F.col("n_shingles") - F.col("own"), F.col(f"{other}n_shingles") - F.col(f"{other}own"), (total - differing) / 2)
    return (100 + percent) * most >= percent * total


def _linked(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold: overlaps per fragment, summed per pair."""
    left = segments.select(F.col("set_key").alias("a"), "fragment", F.col("part").alias("part_a"), F.col("n_shingles").alias("n_a"))
    right = segments.select(F.col("set_key").alias("b"), "fragment", F.col("part").alias("part_b"), F.col("n_shingles").alias("n_b"))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .groupBy("a", "b")
        .agg(F.sum(F.size(F.array_intersect("part_a", "part_b"))).alias("shared"), F.first(F.col("n_a") + F.col("n_b")).alias("total"))
        .where((100 + percent) * F.col("shared") >= percent * F.col("total"))
        .select("a", "b")
    )


def _block_links(sets: pa.Table, percent: int) -> pa.Table:
    """(set_key, class_links): each set's links across two blocks, or within one where all sets are of one block."""
    size, block = sets.column("n_shingles").to_numpy(), sets.column("block").to_numpy()
    shingles = sets.column("shingles").combine_chunks()
    holder = np.repeat(np.arange(len(size)), shingles.value_lengths().to_numpy())
    _, shingle = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holder, shingle = holder[order], shingle[order]
    first, second = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    shared = np.zeros((len(first), len(second)), np.int64)
    for begin in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, COUNTED_SHINGLES):
        some = slice(*np.searchsorted(shingle, (begin, begin + COUNTED_SHINGLES)))
        held = np.zeros((len(size), min(COUNTED_SHINGLES, int(shingle[-1]) + 1 - begin)), np.float32)
        held[holder[some], shingle[some] - begin] = 1
        shared += (held[first] @ held[second].T).astype(np.int64)
    linked = (100 + percent) * shared >= percent * (size[first][:, None] + size[second])
    links = np.zeros(len(size), np.int64)
    if block.min() == block.max():
        np.fill_diagonal(linked, False)
    else:
        links[second] = linked.sum(axis=0)
    links[first] = linked.sum(axis=1)
    return pa.table({"set_key": sets.column("set_key"), "class_links": pa.array(links)})


def _count_links(placed: DataFrame, ordered: DataFrame, percent: int) -> DataFrame:
    """(set_key, class_links): with how many other sets each set of a component reaches the threshold."""
    sizes = placed.join(ordered.select("set_key", "n_shingles"), "set_key")
    before = F.sum(F.greatest("n_shingles", F.lit(LEAST_SHINGLES))).over(Window.partitionBy("component").orderBy("set_key"))
    blocks = sizes.select("set_key", "component", F.floor(before / BLOCK_SHINGLES).alias("own_block"))
    last = blocks.groupBy("component").agg(F.max("own_block").alias("last"))
    meetings = blocks.join(last, "component").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    sets = ordered.select("set_key", "n_shingles", F.col("shared.shingle").alias("shingles"))
    cells = meetings.join(sets, "set_key").select(
        "component", F.least("own_block", "other").alias("low"), F.greatest("own_block", "other").alias("high"),
        "set_key", "n_shingles", F.col("own_block").alias("block"), "shingles",
    )

    def count(key: tuple[pa.Scalar, ...], found: pa.Table) -> pa.Table:
        # Numbers of blocks may be left out, so a block can find itself alone at a meeting with another.
        alone = key[1] != key[2] and len(found.column("block").unique()) == 1
        if alone:
            return pa.table({"set_key": found.column("set_key"), "class_links": pa.array(np.zeros(len(found), np.int64))})
        return _block_links(found, percent)

    found = cells.groupBy("component", "low", "high").applyInArrow(count, "set_key bigint, class_links bigint")
    return found.groupBy("set_key").agg(F.sum("class_links").alias("class_links"))


def near_duplicate_components(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    ngram: int = 4,
    percent: int = 85,
    share_bits: int = 2,
    count_links: bool = True,
) -> DataFrame:
    """Groups documents that chains of similar pairs connect.

    Two documents are linked when their sets of distinct ``ngram``-word shingles (case of
    A-Z ignored; the whole word sequence where there are fewer words) have a Jaccard
    similarity of at least ``percent`` / 100, decided in whole numbers. Returns one row
    per row of ``docs``: (doc_id, n_shingles, component_id, class_links), the component
    being the smallest id that links lead to, itself included, and ``class_links`` the
    number of other sets of shingles that the document's own is linked with (documents with
    equal sets count once). Without ``count_links`` that column is left out.

    Null and empty texts have no shingles and are linked with nothing. Ids are expected
    to be unique. A row without an id has the component of rows with the same shingles, null
    where there are none, and connects no others. An empty table stays empty.
    """
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    profile = shingle_classes(source, ngram).checkpoint()
    classes = (
        profile.where("n_shingles > 0")
        .groupBy("set_key", "set_check")
        .agg(F.min("doc").alias("first_doc"), F.first("n_shingles").alias("n_shingles"))
    )
    spare = F.floor(F.col("n_shingles") * (100 - percent) / 100)  # shingles a set may have for itself
    own = (
        _fragment_rows(source, ngram, share_bits)
        .groupBy("shingle")
        .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last"))
        .where(F.col("set_key") == F.col("last"))
        .groupBy("set_key")
        .agg(F.count("*").alias("own"))
    )
    open_classes = (
        classes.join(own, "set_key", "left")
        .where(F.coalesce("own", F.lit(0)) <= spare)
        .select("set_key", "first_doc")
        .checkpoint()
    )

    first_docs = source.join(broadcast_if_small(open_classes), F.col("doc") == F.col("first_doc")).select("text", "set_key")
    sets = _whole_sets(first_docs, ngram)
    shingles = sets.select("set_key", F.explode("shingles").alias("shingle")).repartition("shingle")
    frequency = shingles.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    sizes = sets.select("set_key", "n_shingles", *[F.col("parities")[k].alias(name) for k, name in enumerate(_PARITY_NAMES)]).distinct()
    ordered = (
        shingles.join(frequency, "shingle")
        .groupBy("set_key")
        .agg(F.array_sort(F.collect_set(F.struct("holders", "shingle"))).alias("shared"))
        .join(sizes, "set_key")
        .withColumn("own", F.col("n_shingles") - F.size("shared"))
        .where(F.col("own") <= spare)
        .checkpoint()
    )
    # Cuts of the global order: by frequency in powers of four, then by hash.
    fragment = F.floor(F.log2("s.holders") / 2) * 8 + F.shiftrightunsigned("s.shingle", 61)
    segments = (
        ordered.select("set_key", "n_shingles", F.explode("shared").alias("s"))
        .groupBy("set_key", "n_shingles", fragment.alias("fragment"))
        .agg(F.collect_list("s.shingle").alias("part"))
        .checkpoint()
    )
    known = ["set_key", "n_shingles", "own", *_PARITY_NAMES]
    meeting = ordered.select(
        *known, F.explode(F.slice("shared", F.lit(1), (spare + 1 - F.col("own")).cast("int"))).alias("s")
    ).select(*known, F.col("s.shingle").alias("shingle"))

    centre = meeting.groupBy("shingle").agg(F.min(F.struct("own", "set_key")).alias("centre")).select("shingle", F.col("centre.set_key").alias("b"))
    others = ordered.select(*[F.col(name).alias(f"b_{name}") for name in known])
    starred = (
        meeting.join(centre, "shingle")
        .where(F.col("set_key") != F.col("b"))
        .drop("shingle")
        .distinct()
        .join(others, (F.col("b") == F.col("b_set_key")) & _may_reach(percent, "b_"))
        .select(F.col("set_key").alias("a"), "b")
    )
    links = _linked(starred, segments, percent).checkpoint()
    joined = connected_components(links).checkpoint()

    placed = (
        meeting.join(joined, F.col("set_key") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "set_key"))
        .drop("node")
    )
    unsettled = placed.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    placed = placed.join(unsettled.select("shingle"), "shingle").checkpoint()
    other = placed.select("shingle", *[F.col(name).alias(f"b_{name}") for name in [*known, "component"]])
    crossing = (
        placed.join(
            other,
            (placed["shingle"] == other["shingle"])
            & (F.col("set_key") < F.col("b_set_key"))
            & (F.col("component") != F.col("b_component"))
            & _may_reach(percent, "b_"),
        )
        .select(F.col("set_key").alias("a"), F.col("b_set_key").alias("b"))
        .distinct()
    )
    links = links.unionByName(_linked(crossing, segments, percent)).checkpoint()

    placed = connected_components(links).withColumnRenamed("node", "set_key").checkpoint()
    named = (
        classes.select("set_key", "set_check", "first_doc")
        .join(placed, "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    lowest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = named.join(lowest, "component").select("set_key", "set_check", "component_id")
    columns = [F.col("doc").alias(doc_id), "n_shingles", F.coalesce("component_id", "doc").alias("component_id")]
    if count_links:
        named = named.join(_count_links(placed, ordered, percent), "set_key", "left")
        columns.append(F.coalesce("class_links", F.lit(0).cast("long")).alias("class_links"))
    return profile.join(named, ["set_key", "set_check"], "left").select(*columns)


def keep_one_per_component(docs: DataFrame, doc_id: str = "doc_id", **options: object) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Repeated rows of one id are copies too and leave one row. Rows without an id are kept.
    Takes the options of :func:`near_duplicate_components`.
    """
    listed, component, copies = unused_names(docs, "listed", "component", "copies")
    rows = (
        near_duplicate_components(docs, doc_id=doc_id, count_links=False, **options)
        .where(F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias(listed))
        .agg(F.min("component_id").alias(component), F.count("*").alias(copies))
        .where((F.col(listed) != F.col(component)) | (F.col(copies) > 1))
        .checkpoint()
    )
    kept = docs.join(broadcast_if_small(rows), F.col(doc_id) == F.col(listed), "left_anti")
    repeated = rows.where(F.col(listed) == F.col(component))
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, F.col(doc_id) == F.col(listed), "left_semi").dropDuplicates([doc_id]))
