"""Removes passages that an earlier document holds already, by exact suffix sorting.

Only passages that may be repeated are sorted. In every window of the shortest length that
counts, the stretch with the smallest hash is its anchor, so equal windows have equal
anchors wherever they stand. Texts are cut into pieces of neighbouring windows with one
anchor, and a piece whose anchor occurs in a single text is left alone; copies of whole
texts are found by their hashes. Where all pieces of an anchor are equal, their hashes tell
what repeats. Otherwise the text of each different piece goes to the anchor's partition,
which sorts its pieces in shards, each with a suffix array and the common prefixes of its
neighbours, and finds windows that shards share by binary search.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.llm.membership import marked, membership_table
from polarity.llm.suffix_arrays import common_prefixes, suffix_order
from polarity.llm.words import TextBlock, hash_spans, text_blocks, text_slices
from polarity.workspace import work_path

ANCHOR_BYTES = 8
#: Size of the table of shared anchors, whatever the size of the corpus: 2**27 bits, 16 MB.
TABLE_BITS = 27
#: Anchors are sent in this many buckets, as a power of two.
BUCKET_BITS = 16
#: The same for tables of documents: 2 MB.
DOCUMENT_BITS = 24
SHARD_BYTES = 1 << 21
BLOCK_BYTES = 1 << 20
#: Bits for an anchor's place beside its hash; longer data is searched in overlapping stretches.
PLACE_BITS = 24
_LOW = np.uint64((1 << 24) - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _anchor_places(eights: np.ndarray, length: int, place_bits: int) -> np.ndarray:
    """Where each window of ``length`` bytes has the stretch of ANCHOR_BYTES with the smallest hash, the first of equals."""
    wanted = length - ANCHOR_BYTES + 1
    place_bits = max(place_bits, wanted.bit_length() + 1)
    low = np.uint64((1 << place_bits) - 1)
    windows, step = len(eights) - wanted + 1, (1 << place_bits) - wanted + 1
    places = np.empty(windows, np.int64)
    for first in range(0, windows, step):
        # Places count from the stretch's begin, so that they fit however long the data is.
        hashes = eights[first : first + step + wanted - 1] * _MULTIPLIER
        lowest = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < wanted:
            more = min(span, wanted - span)
            lowest = np.minimum(lowest[:-more], lowest[more:])
            span += more
        places[first : first + step] = (lowest & low).view(np.int64) + first
    return places


def anchored_pieces(block: TextBlock, length: int, place_bits: int = PLACE_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of a block's documents: document, first byte, last byte (exclusive) and the anchor's hash.

    A piece covers neighbouring windows of ``length`` bytes whose anchor is at one place. The
    anchor is the stretch of ANCHOR_BYTES with the window's smallest hash, made longer on the
    side where the window has more room: few texts then share one by chance.
    """
    none = np.zeros(0, np.int64)
    data, size = block.data, len(block.data) - 8
    if size < length:
        return none, none, none, none.view(np.uint64)
    eights = np.ndarray((size + 1,), dtype="<u8", buffer=data, strides=(1,))
    anchors = _anchor_places(eights[: size - ANCHOR_BYTES + 1], length, place_bits)
    more = (length - ANCHOR_BYTES) // 2
    anchors -= more * (anchors - np.arange(len(anchors)) >= more)
    inside = np.zeros(len(anchors) + 1, dtype=np.int8)
    windows = np.diff(block.offsets) - length + 1
    long = windows > 0
    inside[block.offsets[:-1][long]] = 1
    inside[block.offsets[:-1][long] + windows[long]] -= 1
    valid = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    begins = valid.copy()
    begins[1:] &= ~valid[:-1] | (anchors[1:] != anchors[:-1])
    begins[block.offsets[:-1][long]] = True
    ends = valid.copy()
    ends[:-1] &= ~valid[1:] | begins[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    hashed = hash_spans(data, anchors[first], anchors[first] + ANCHOR_BYTES + more)
    return np.searchsorted(block.offsets, first, side="right") - 1, first, last + length, hashed


def _first_of_copies(docs: DataFrame, length: int) -> DataFrame:
    """(a, b, end, first_doc, texts): texts of at least ``length`` bytes by two hashes and size, and who has them first."""
    named = docs.where(F.octet_length("text") >= length)
    return named.groupBy(*_text_names()).agg(F.min("doc").alias("first_doc"), F.count("*").alias("texts"))


def _text_names() -> list[Column]:
    return [F.xxhash64("text").alias("a"), F.xxhash64("text", F.lit(1)).alias("b"), F.octet_length("text").cast("long").alias("end")]


def _without_copies(batches: Iterator[pa.RecordBatch], firsts: Broadcast) -> Iterator[pa.RecordBatch]:
    """The documents that the table of first ones marks: all that are first to have their text, and a few copies."""
    for batch in batches:
        yield batch.filter(pa.array(marked(firsts.value, batch.column("doc_hash").to_numpy().view(np.uint64))))


def _shared_anchors(docs: DataFrame, length: int, firsts: Broadcast) -> DataFrame:
    """(hash) of anchors that more than one text has, cut to their first 48 bits.

    Tasks send them sorted by bucket, four bytes each. Two of a batch are enough to know that
    an anchor is shared.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _without_copies(batches, firsts):
            found = [np.zeros(0, np.uint64)]
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                document, _, _, hashes = anchored_pieces(block, length)
                found.append((hashes & ~_LOW) | ((block.first + document).view(np.uint64) & _LOW))
            held = _at_most_two(np.unique(np.concatenate(found)))
            buckets = held >> np.uint64(64 - BUCKET_BITS)
            starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])[: len(held)])
            packed = ((held >> np.uint64(32 - BUCKET_BITS)) & np.uint64(0xFFFFFFFF)).astype("<u4").tobytes()
            offsets = pa.array(np.append(starts, len(held)) * 4, pa.int32())
            values = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays([pa.array(buckets[starts].astype(np.int32)), values], names=["bucket", "anchors"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for batch in batches:
            buckets = batch.column("bucket").to_numpy().astype(np.uint64) << np.uint64(64 - BUCKET_BITS)
            sizes = pc.binary_length(batch.column("anchors")).to_numpy() // 4
            rest = np.frombuffer(b"".join(batch.column("anchors").to_pylist()), "<u4").astype(np.uint64)
            held.append(np.repeat(buckets, sizes) | (rest << np.uint64(32 - BUCKET_BITS)))
        held = np.sort(np.concatenate(held))
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(held[1:][held[1:] == held[:-1]]).view(np.int64))], names=["hash"])

    return docs.mapInArrow(anchors, "bucket int, anchors binary").repartition("bucket").mapInArrow(shared, "hash bigint")


def _at_most_two(held: np.ndarray) -> np.ndarray:
    """Of sorted values that differ in their last 24 bits only, the first two."""
    third = np.zeros(len(held), dtype=bool)
    third[2:] = (held[2:] ^ held[:-2]) <= _LOW
    return held[~third]


def _marked_pieces(batch: pa.RecordBatch, length: int, table: np.ndarray) -> Iterator[tuple[TextBlock, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts, the pieces whose anchor the table marks.

    Yields the block and, for each piece, its row in the block, first byte, last byte
    (exclusive), the anchor's hash and the piece's own hash, its key.
    """
    for block in text_blocks(batch.column("text"), BLOCK_BYTES):
        row, first, last, anchor = anchored_pieces(block, length)
        known = marked(table, anchor)
        row, first, last, anchor = row[known], first[known], last[known], anchor[known]
        yield block, row, first, last, anchor, hash_spans(block.data, first, last)


def _piece_keys(docs: DataFrame, length: int, table: Broadcast, firsts: Broadcast) -> DataFrame:
    """(anchor, key, size, first_doc, last_doc, alone): distinct pieces that matter.

    ``alone`` tells that all pieces of the anchor are equal. Pieces that are alone and stand
    in one document only are left out.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _without_copies(batches, firsts):
            ids, found = batch.column("doc").to_numpy(), [np.zeros((4, 0), np.int64)]
            for block, row, first, last, anchor, key in _marked_pieces(batch, length, table.value):
                found.append(np.stack([anchor.view(np.int64), key.view(np.int64), last - first, ids[block.first + row]]))
            anchor, key, size, doc = np.concatenate(found, axis=1)
            order = np.lexsort((doc, key, anchor))
            same = (key[order[1:]] == key[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
            begins, ends = order[np.append(True, ~same)[: len(order)]], order[np.append(~same, True)[: len(order)]]
            columns = [anchor[begins], key[begins], size[begins], doc[begins], doc[ends]]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["anchor", "key", "size", "first_doc", "last_doc"])

    of_anchor = Window.partitionBy("anchor")
    return (
        docs.mapInArrow(keys, "anchor bigint, key bigint, size bigint, first_doc bigint, last_doc bigint")
        .repartition("anchor")
        .groupBy("anchor", "key")
        .agg(F.first("size").alias("size"), F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"))
        .withColumn("alone", F.min("key").over(of_anchor) == F.max("key").over(of_anchor))
        .where(~F.col("alone") | (F.col("first_doc") < F.col("last_doc")))
    )


def _piece_texts(docs: DataFrame, length: int, table: Broadcast, firsts: Broadcast, holders: Broadcast) -> DataFrame:
    """(anchor, key, first_doc, piece): the text of pieces, from the documents that ``holders`` marks."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _without_copies(batches, firsts):
            ids = batch.column("doc").to_numpy()
            for block, row, first, last, anchor, key in _marked_pieces(batch, length, table.value):
                doc = ids[block.first + row]
                wanted = marked(holders.value, key ^ (doc.view(np.uint64) << np.uint64(64 - TABLE_BITS)))
                raw = block.data.tobytes()
                pieces = [raw[a:b] for a, b in zip(first[wanted].tolist(), last[wanted].tolist())]
                columns = [anchor[wanted].view(np.int64), key[wanted].view(np.int64), doc[wanted], pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["anchor", "key", "doc", "piece"])

    return (
        docs.mapInArrow(texts, "anchor bigint, key bigint, doc bigint, piece binary")
        .repartition("anchor")
        .groupBy("anchor", "key")
        .agg(F.min("doc").alias("first_doc"), F.first("piece").alias("piece"))
    )


def _piece_places(docs: DataFrame, length: int, table: Broadcast, firsts: Broadcast) -> DataFrame:
    """(anchor, key, doc, start): every place of a piece."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _without_copies(batches, firsts):
            ids = batch.column("doc").to_numpy()
            for block, row, first, _, anchor, key in _marked_pieces(batch, length, table.value):
                columns = [anchor.view(np.int64), key.view(np.int64), ids[block.first + row], first - block.offsets[row]]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["anchor", "key", "doc", "start"])

    return docs.mapInArrow(places, "anchor bigint, key bigint, doc bigint, start bigint")


class Shard:
    """Some pieces, and for each of their windows the first document known to hold it."""

    def __init__(self, pieces: list[bytes], first_docs: np.ndarray, length: int) -> None:
        self.length = length
        self.data = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8)
        sizes = np.array([len(piece) for piece in pieces])
        ends = np.cumsum(sizes)
        windows = sizes - length + 1
        self.offsets = np.append(0, np.cumsum(windows))
        order = suffix_order(self.data, length)
        prefixes = common_prefixes(self.data, order)
        owner = np.repeat(np.arange(len(pieces)), sizes)
        whole = (np.arange(len(order)) + length <= ends[owner])[order]
        # Windows in sorted order, in classes of equal ones; places that run into the next piece drop out.
        classes = np.cumsum(prefixes < length)[whole]
        places = order[whole]
        starts = np.flatnonzero(np.append(True, classes[1:] != classes[:-1]))
        self.sample = places[starts]
        self.first = np.minimum.reduceat(first_docs[owner[places]], starts)
        number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(places))))
        by_place = np.full(len(order), -1)
        by_place[places] = number
        self.window_class = by_place[by_place >= 0]

    def strings(self) -> np.ndarray:
        """The distinct windows, sorted."""
        rows = self.data[self.sample[:, None] + np.arange(self.length)]
        return rows.view(f"S{self.length}").ravel()


def merge_shards(shards: list[Shard]) -> None:
    """Gives windows that several shards hold the first document of all, by binary search."""
    strings = [shard.strings() for shard in shards] if len(shards) > 1 else []
    for b in range(1, len(shards)):
        for a in range(b):
            at = np.minimum(np.searchsorted(strings[a], strings[b]), len(strings[a]) - 1)
            rows = np.flatnonzero(strings[a][at] == strings[b])
            earliest = np.minimum(shards[a].first[at[rows]], shards[b].first[rows])
            shards[a].first[at[rows]] = shards[b].first[rows] = earliest


def _repeated_parts(pieces: DataFrame, length: int) -> DataFrame:
    """(anchor, key, begin, end, first_doc): parts of pieces, and the first document that has all their windows."""

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, names, held, size = [], [], [], 0

        def close() -> None:
            table = pa.Table.from_batches(held)
            shards.append(Shard(table["piece"].to_pylist(), table["first_doc"].to_numpy(), length))
            names.append(table.select(["anchor", "key"]))

        for batch in batches:
            first, ends = 0, np.cumsum([len(piece) for piece in batch.column("piece").to_pylist()])
            while first < batch.num_rows:
                done = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + SHARD_BYTES - size, side="right")))
                held.append(batch.slice(first, last - first))
                size += int(ends[last - 1]) - done
                first = last
                if size >= SHARD_BYTES - 2 * length:
                    close()
                    held, size = [], 0
        if held:
            close()
        merge_shards(shards)
        for shard, named in zip(shards, names):
            piece = np.repeat(np.arange(len(named)), np.diff(shard.offsets))
            earliest = shard.first[shard.window_class]
            begins = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (earliest[1:] != earliest[:-1])))
            ends = np.append(begins[1:], len(piece))
            owner = piece[begins]
            columns = [
                *(named[name].take(pa.array(owner)).combine_chunks() for name in ("anchor", "key")),
                pa.array(begins - shard.offsets[owner]),
                pa.array(ends - shard.offsets[owner] + length - 1),
                pa.array(earliest[begins]),
            ]
            yield from pa.table(columns, names=["anchor", "key", "begin", "end", "first_doc"]).to_batches()

    return pieces.mapInArrow(sort_shards, "anchor bigint, key bigint, begin bigint, end bigint, first_doc bigint")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts each row's spans in order and makes those that touch or overlap one."""
    for batch in batches:
        column = batch.column("spans")
        spans = column.flatten()
        base = np.repeat(np.arange(batch.num_rows), column.value_lengths().to_numpy()) << 32
        begins, ends = (spans.field(name).to_numpy() + base for name in ("begin", "end"))
        order = np.argsort(begins)
        begins, ends = begins[order], np.maximum.accumulate(ends[order])
        first = np.flatnonzero(np.append(True, begins[1:] > ends[:-1])[: len(begins)])
        rows, last = begins[first] >> 32, np.append(first[1:], len(begins))[: len(first)] - 1
        merged = pa.StructArray.from_arrays(
            [pa.array(begins[first] - (rows << 32)), pa.array(ends[last] - (rows << 32))], names=["begin", "end"]
        )
        offsets = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.ListArray.from_arrays(offsets, merged)], names=["doc", "spans"])


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """(doc_id, spans) for documents with bytes that repeat an earlier document.

    ``spans`` lists structs (begin, end) in order, the end exclusive, that cover every byte
    inside a string of ``length`` bytes that also stands in a document with a smaller id.
    """
    if length < ANCHOR_BYTES:
        raise ValueError(f"length must be at least {ANCHOR_BYTES} bytes")
    source = _with_ids(docs, doc_id, text)
    copies = _first_of_copies(source, length).checkpoint()
    return _repeated_spans(source, copies, _table_of_firsts(copies), length).withColumnRenamed("doc", doc_id)


def _with_ids(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, text, doc_hash) of the rows that have an id."""
    doc = F.col(doc_id).cast("long")
    return docs.where(F.col(doc_id).isNotNull()).select(doc.alias("doc"), F.col(text).alias("text"), F.xxhash64(doc).alias("doc_hash"))


def _table_of_firsts(copies: DataFrame) -> Broadcast:
    return copies.sparkSession.sparkContext.broadcast(membership_table(copies.select(F.xxhash64("first_doc").alias("hash")), DOCUMENT_BITS))


def _repeated_spans(source: DataFrame, copies: DataFrame, firsts: Broadcast, length: int) -> DataFrame:
    table = source.sparkSession.sparkContext.broadcast(membership_table(_shared_anchors(source, length, firsts), TABLE_BITS))
    path = work_path(source.sparkSession, "repeated-pieces", uuid.uuid4().hex)
    _piece_keys(source, length, table, firsts).write.parquet(path)
    keys = source.sparkSession.read.parquet(path)
    # Only pieces that differ from others of their anchor are sorted, each from the first document that has it.
    holder = F.col("key").bitwiseXOR(F.shiftleft("first_doc", 64 - TABLE_BITS)).alias("hash")
    holders = source.sparkSession.sparkContext.broadcast(membership_table(keys.where("not alone").select(holder), TABLE_BITS))
    parts = _repeated_parts(_piece_texts(source, length, table, firsts, holders), length)
    equal = keys.where("alone").select("anchor", "key", F.lit(0).cast("long").alias("begin"), F.col("size").alias("end"), "first_doc")
    passages = (
        _piece_places(source, length, table, firsts)
        .join(parts.unionByName(equal), ["anchor", "key"])
        .where(F.col("first_doc") < F.col("doc"))
        .select("doc", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))
    )
    return (
        passages.unionByName(_whole_copies(source, copies, length))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
        .mapInArrow(_joined, "doc bigint, spans array<struct<begin: bigint, end: bigint>>")
    )


def _whole_copies(docs: DataFrame, copies: DataFrame, length: int) -> DataFrame:
    """(doc, begin, end) over the whole text of documents that equal an earlier one."""
    named = docs.where(F.octet_length("text") >= length).select("doc", *_text_names())
    first = copies.where("texts > 1").drop("texts")
    return named.join(first, ["a", "b", "end"]).where("doc > first_doc").select("doc", F.lit(0).cast("long").alias("begin"), "end")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Texts without the bytes that repeat an earlier document.

    Returns (doc_id, n_bytes, spans, kept), one row per row of ``docs``: the text's size in
    UTF-8 bytes, the removed spans (see :func:`repeated_spans`) and the remaining bytes,
    joined. What repeats is judged on the whole input. Null texts are empty; rows without an
    id are compared with nothing, and rows of one id not with each other.
    """
    source = _with_ids(docs, doc_id, text)
    copies = _first_of_copies(source, length).checkpoint()
    firsts = _table_of_firsts(copies)
    spans = _repeated_spans(source, copies, firsts, length).withColumnRenamed("doc", "named").checkpoint()
    losing = docs.sparkSession.sparkContext.broadcast(membership_table(spans.select(F.xxhash64("named").alias("hash")), DOCUMENT_BITS))
    whole = docs.select(
        F.col(doc_id).alias("doc"), F.xxhash64(F.col(doc_id).cast("long")).alias("doc_hash"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("bytes")
    )
    kind = whole.schema["doc"].dataType.simpleString()
    columns = f"doc {kind}, n_bytes bigint, spans array<struct<begin: bigint, end: bigint>>, kept binary"

    def cut(batch: pa.RecordBatch, spans: list[list[dict[str, int]]]) -> pa.RecordBatch:
        kept = []
        for data, removed in zip(batch.column("bytes").to_pylist(), spans):
            ends = [0, *(span["end"] for span in removed)]
            begins = [*(span["begin"] for span in removed), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(ends, begins)))
        kinds = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        sizes = pc.binary_length(batch.column("bytes")).cast(pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("doc"), sizes, pa.array(spans, kinds), pa.array(kept, pa.binary())], names=["doc", "n_bytes", "spans", "kept"])

    def parted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Slices, with the rows that are copies for certain and the others that may lose something."""
        for batch in text_slices(batches, "bytes"):
            hashes = batch.column("doc_hash").to_numpy().view(np.uint64)
            named = batch.column("doc").is_valid().to_numpy(zero_copy_only=False)
            long = pc.binary_length(batch.column("bytes")).to_numpy() >= length
            copied = named & long & ~marked(firsts.value, hashes)
            yield batch, copied, named & ~copied & marked(losing.value, hashes)

    # Only texts that lose a part, and a few others, move to meet their spans.
    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, copied, open_rows in parted(batches):
            batch, copied = batch.filter(pa.array(~open_rows)), copied[~open_rows]
            sizes = pc.binary_length(batch.column("bytes")).to_pylist()
            yield cut(batch, [[{"begin": 0, "end": size}] if gone else [] for gone, size in zip(copied.tolist(), sizes)])

    def unsettled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, open_rows in parted(batches):
            yield batch.filter(pa.array(open_rows)).select(["doc", "bytes"])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "bytes"):
            yield cut(batch, [removed or [] for removed in batch.column("spans").to_pylist()])

    moved = whole.mapInArrow(unsettled, f"doc {kind}, bytes binary").join(spans, F.col("doc") == F.col("named"), "left").select("doc", "bytes", "spans")
    return whole.mapInArrow(settled, columns).unionByName(moved.mapInArrow(shorten, columns)).withColumnRenamed("doc", doc_id)
