"""Finds benchmark items inside documents, however long the documents are.

Every item keeps a MinHash sketch: the smallest hashes of its word shingles. Items
are partitioned by size, and the partition sets the sketch length, so that a document
holding the wanted share of an item must hold at least one hash of its sketch: an item
of n shingles misses at most n - ceil(share * n) of them. The length of the document
plays no part. Documents that share a sketch hash with an item are candidates, and an
exact count of the item's shingles in the document decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.membership import marked, membership_table
from polarity.llm.names import unused_names
from polarity.llm.sizes import broadcast_if_small
from polarity.llm.words import document_shingles, text_slices

#: Size of the tables of item shingles, whatever the size of the benchmark: 2**25 bits, 4 MB.
TABLE_BITS = 25


def sketch_length(shingles: int, containment: float) -> int:
    """Hashes to keep for an item, by the upper bound of its size partition (powers of two)."""
    largest = 1 << max(0, shingles - 1).bit_length()
    return min(shingles, largest - math.ceil(containment * largest - 1e-9) + 1)


def item_sketches(items: DataFrame, ngram: int, containment: float) -> DataFrame:
    """(item, shingles, sketch) for items (item, text); items without words are left out."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, sets, sketches = [], [], []
            for row, found in document_shingles(batch.column("text"), ngram):
                if len(found):
                    rows.append(row)
                    sets.append(found.view(np.int64))
                    sketches.append(sets[-1].view(np.uint64)[: sketch_length(len(found), containment)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item").take(pa.array(rows, pa.int64())),
                    pa.array(sets, pa.list_(pa.int64())),
                    pa.array(sketches, pa.list_(pa.int64())),
                ],
                names=["item", "shingles", "sketch"],
            )

    kind = items.schema["item"].dataType.simpleString()
    return items.mapInArrow(sketch, f"item {kind}, shingles array<bigint>, sketch array<bigint>")


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    ngram: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Pairs of document and benchmark item where the document holds the item's wording.

    Returns (doc_id, item_id, item_shingles, shared_shingles, containment), one row per
    pair with at least ``containment`` of the item's distinct ``ngram``-word shingles in
    the document (case of A-Z ignored). An item shorter than ``ngram`` words is one
    shingle, found only in a document of exactly these words. Null and empty texts match
    nothing. Rows with the same id count as one document: the best of them is reported.
    """
    items = item_sketches(benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")), ngram, containment)
    items = items.checkpoint()
    session = docs.sparkSession.sparkContext
    known = session.broadcast(membership_table(items.select(F.explode("shingles").alias("hash")), TABLE_BITS))
    probes = session.broadcast(membership_table(items.select(F.explode("sketch").alias("hash")), TABLE_BITS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, found, probing = [], [], []
            for row, hashes in document_shingles(batch.column("text"), ngram):
                hits = hashes[marked(known.value, hashes)]
                asked = hits[marked(probes.value, hits)]
                if len(asked):
                    rows.append(row)
                    found.append(hits.view(np.int64))
                    probing.append(asked.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(rows, pa.int64())),
                    pa.array(found, pa.list_(pa.int64())),
                    pa.array(probing, pa.list_(pa.int64())),
                ],
                names=["doc", "hits", "probes"],
            )

    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    hits = source.mapInArrow(scan, f"doc {kind}, hits array<bigint>, probes array<bigint>").checkpoint()
    # A passage that many documents share gives them the same hits: match each set of hits once.
    sketch = items.select("item", F.explode("sketch").alias("hash"))
    candidates = (
        hits.select("hits", "probes")
        .distinct()
        .select("hits", F.explode("probes").alias("hash"))
        .join(sketch, "hash")
        .select("hits", "item")
        .distinct()
    )
    matched = (
        candidates.join(items.withColumnRenamed("item", "key"), F.col("item").eqNullSafe(F.col("key")))
        .select(
            "hits",
            "item",
            F.size("shingles").alias("item_shingles"),
            F.size(F.array_intersect("hits", "shingles")).alias("shared_shingles"),
        )
        .where(F.col("shared_shingles") >= F.ceil(F.lit(containment) * F.col("item_shingles") - 1e-9))
    )
    return (
        hits.select("doc", "hits")
        .join(matched, "hits")
        .groupBy(F.col("doc").alias(doc_id), F.col("item").alias(item_id))
        .agg(F.max("item_shingles").alias("item_shingles"), F.max("shared_shingles").alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
    )


def drop_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: object
) -> DataFrame:
    """The documents that hold no benchmark item; takes the options of :func:`find_benchmark_text`.

    Rows with the same id go together. Rows without an id are told apart by their text.
    """
    text_hash = F.when(F.col(doc_id).isNull(), F.xxhash64(text))
    named = docs.select(F.struct(F.col(doc_id).alias("id"), text_hash.alias("text_hash")).alias("named"), F.col(text).alias("text"))
    leaks = find_benchmark_text(named, benchmark, doc_id="named", **options)
    leaking_doc, leaking_text = unused_names(docs, "leaking_doc", "leaking_text")
    leaks = leaks.select(F.col("named.id").alias(leaking_doc), F.col("named.text_hash").alias(leaking_text)).distinct().checkpoint()
    same = F.col(doc_id).eqNullSafe(F.col(leaking_doc)) & text_hash.eqNullSafe(F.col(leaking_text))
    return docs.join(broadcast_if_small(leaks), same, "left_anti")
