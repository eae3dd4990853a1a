"""Token ids in directly addressable codes.

Each id is cut into bytes. The lowest bytes of all ids form the first level; a bitmap
marks the ids that go on, whose next bytes form the second level, and so on. Counts of
marks up to every 512th id (the rank directory) give an id's place in the next level, so
any id is read by a few lookups, without decoding those before it.

A corpus is stored as a Parquet table of segments in ascending document order: each row
holds the codes of some whole documents, their ids and lengths, and its place.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.llm.words import TextBlock, hash_spans, text_blocks

MAGIC = b"DAC1"
RANK_STEP = 512
SEGMENT_IDS = 1 << 19
ENCODED_BYTES = 1 << 21

#: Kinds of bytes: letters, digits, the apostrophe, other ASCII signs, white space, and the rest.
LETTER, DIGIT, APOSTROPHE, SIGN, WHITE, OTHER = range(6)
_KINDS = np.full(256, OTHER, dtype=np.uint8)
_KINDS[:0x80] = SIGN
for _first, _last, _kind in (
    (0x30, 0x39, DIGIT), (0x41, 0x5A, LETTER), (0x61, 0x7A, LETTER), (0x27, 0x27, APOSTROPHE), (0x09, 0x0D, WHITE), (0x20, 0x20, WHITE)
):
    _KINDS[_first : _last + 1] = _kind
#: Whether texts can be cut between two kinds. An apostrophe may begin a contraction, and
#: white space goes with what follows it.
_CUTS = np.zeros((6, 6), dtype=bool)
_CUTS[[LETTER, DIGIT, APOSTROPHE, SIGN], WHITE] = True
_CUTS[LETTER, [DIGIT, APOSTROPHE, SIGN]] = True
_CUTS[DIGIT, [LETTER, APOSTROPHE, SIGN]] = True
_CUTS[SIGN, [LETTER, DIGIT]] = True
_CUTS = _CUTS.ravel()

_ONE_WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


def _byte_signs() -> dict[int, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible Latin-1 for itself, others from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: 256 + place for place, byte in enumerate(hidden)}


_BYTE_SIGNS = _byte_signs()
_SPACE_SIGN = chr(_BYTE_SIGNS[0x20])


def _cuts(data: np.ndarray) -> np.ndarray:
    """Flags for the bytes before which a text can be cut without changing its tokens."""
    kinds = _KINDS[data]
    latin = np.flatnonzero(data[:-1] == 0xC3)  # letters from U+00C0 to U+00FF, but for two signs
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
    kinds[latin] = kinds[latin + 1] = LETTER
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = _CUTS[kinds[:-1] * np.uint8(6) + kinds[1:]]
    return cut


def encode_codes(ids: np.ndarray) -> bytes:
    """Ids from 0 to 2**32 - 1 as levels of bytes with continuation bitmaps and rank directories."""
    levels, rest = [], np.ascontiguousarray(ids, dtype=np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        marks = np.packbits(more, bitorder="little")
        steps = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        ranks = np.cumsum(steps, dtype=np.uint32) - steps
        levels.append(struct.pack("<Q", len(rest)) + rest.astype(np.uint8).tobytes() + marks.tobytes() + ranks.astype("<u4").tobytes())
        rest = rest[more] >> np.uint32(8)
    return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class TokenCodes:
    """Reads ids from what :func:`encode_codes` wrote."""

    def __init__(self, data: bytes) -> None:
        if data[:4] != MAGIC:
            raise ValueError("not a block of token codes")
        (count,) = struct.unpack_from("<I", data, 4)
        self.levels, at = [], 8
        for _ in range(count):
            (size,) = struct.unpack_from("<Q", data, at)
            low = np.frombuffer(data, np.uint8, size, at + 8)
            marks = np.frombuffer(data, np.uint8, -(-size // 8), at + 8 + size)
            ranks = np.frombuffer(data, "<u4", -(-size // RANK_STEP), at + 8 + size + len(marks))
            self.levels.append((low, marks, ranks))
            at += 8 + size + len(marks) + 4 * len(ranks)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, at: int) -> int:
        """The id at one place, from a byte, a mark and a rank for each of its levels."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        value = 0
        for level, (low, marks, ranks) in enumerate(self.levels):
            value |= int(low[at]) << (8 * level)
            if not marks[at >> 3] >> (at & 7) & 1:
                break
            begin = at // RANK_STEP * RANK_STEP
            before = np.unpackbits(marks[begin >> 3 : (at >> 3) + 1], bitorder="little")[: at - begin]
            at = int(ranks[at // RANK_STEP]) + int(before.sum())
        return value

    def all(self) -> np.ndarray:
        """Every id, in order."""
        upper = np.zeros(0, np.uint32)
        for low, marks, _ in reversed(self.levels):
            values = low.astype(np.uint32)
            more = np.unpackbits(marks, count=len(low), bitorder="little").view(bool)
            values[more] |= upper << np.uint32(8)
            upper = values
        return upper


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text once.

    The tokenizer splits texts into runs of letters, digits, other signs and white space,
    a space going with the run behind it, and encodes each run apart. Pieces are cut only
    where it splits too, and never inside the strings of added tokens such as
    ``<|endoftext|>``, which have ids of their own. Pieces met before are taken from a
    table, which starts anew when it holds ``table_ids`` ids.
    """

    def __init__(self, tokenizer_file: str, table_ids: int = 1 << 22) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = sorted((token.content.encode() for token in added), key=len, reverse=True)
        self.added_pattern = re.compile(b"|".join(map(re.escape, self.added)))
        # Tokens that depend on the text around them need that text in one piece.
        self.added_need_text = any(token.lstrip or token.rstrip or token.single_word for token in added)
        self.added_words = any(_ONE_WORD.fullmatch(token.content + "a") for token in added)
        self.table_ids = table_ids
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of pieces, sorted, and each one's row in ``starts``
        self.rows = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)  # of each piece's ids, and the end of all

    def _encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode("utf-8", "replace")
        if not self.added_words and _ONE_WORD.fullmatch(text):  # a single run: no need to split it
            signs = text.replace(" ", _SPACE_SIGN) if text.isascii() else piece.decode("latin-1").translate(_BYTE_SIGNS)
            return [token.id for token in self.model.tokenize(signs)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _keep_added_whole(self, cut: np.ndarray, raw: bytes, offsets: np.ndarray) -> None:
        """Takes back cuts inside the strings of added tokens."""
        if not any(token in raw for token in self.added):
            return
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for found in self.added_pattern.finditer(raw, begin, end):
                if self.added_need_text:
                    cut[begin:end] = False
                    break
                cut[found.start() + 1 : found.end()] = False

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Adds pieces with new hashes, given in ascending order."""
        found = [self._encode_piece(piece) for piece in pieces]
        places = np.searchsorted(self.known, hashes)
        self.rows = np.insert(self.rows, places, np.arange(len(self.known), len(self.known) + len(found)))
        self.known = np.insert(self.known, places, hashes)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) + len(self.ids)
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32)])
        self.starts = np.concatenate([self.starts, ends])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's texts, one after the other, and where each text's ids begin."""
        data = block.data
        size = len(data) - 8
        if not size:
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        if len(self.ids) > self.table_ids:
            self.forget()
        cut, raw = _cuts(data[:size]), data.tobytes()
        self._keep_added_whole(cut, raw, block.offsets)
        cut[block.offsets[:-1][block.offsets[:-1] < size]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], size)
        hashes = hash_spans(data, starts, ends)
        # Sorting hashes with the row number in their low bits is much faster than argsort.
        bits = np.uint64((1 << int(len(hashes)).bit_length()) - 1)
        order = (np.sort((hashes & ~bits) | np.arange(len(hashes), dtype=np.uint64)) & bits).astype(np.int64)
        ranked = hashes[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        distinct = ranked[first]
        new = ~np.isin(distinct, self.known, assume_unique=True)
        self._learn(distinct[new], [raw[starts[row] : ends[row]] for row in order[first[new]].tolist()])
        entries = np.empty(len(hashes), dtype=np.int64)
        entries[order] = np.repeat(self.rows[np.searchsorted(self.known, distinct)], np.diff(np.append(first, len(order))))
        begins = self.starts[entries]
        lengths = self.starts[entries + 1] - begins
        places = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(begins - places[:-1], lengths) + np.arange(places[-1])]
        return ids, places[np.searchsorted(starts, block.offsets)]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The process's encoder for a tokenizer file, kept from one task to the next.

    Loading a tokenizer takes longer than encoding a small partition, and the memory of one
    that is dropped does not all return to the system.
    """
    return TextEncoder(tokenizer_file)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_codes(
    docs: DataFrame,
    path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> None:
    """Encodes every text and writes the ids at ``path``, ``end_id`` closing each document.

    Documents are stored in ascending order of id, null first, and rows of one id in a
    fixed order. Null and empty texts consist of the end id. The table has the columns
    ``part`` and ``segment`` (place in the order), ``n_ids``, ``doc_ids``, ``lengths`` (ids
    per document, end id included) and ``codes``. An empty table has no segments.
    ``tokenizer_file`` is a byte-level BPE file that every executor finds; it defaults to
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    file = tokenizer_file or default_tokenizer_file()
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    placed = source.repartitionByRange("doc", "tie").sortWithinPartitions("doc", "tie").withColumn("part", F.spark_partition_id())
    kind = source.schema["doc"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(file)
        number, names, lengths, parts, held = 0, [], [], [], 0

        def close(part: int) -> pa.RecordBatch:
            ids = np.concatenate(parts)
            docs_held = pa.concat_arrays(names)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.array([len(ids)], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(docs_held)], pa.int32()), docs_held),
                    pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                    pa.array([encode_codes(ids)], pa.binary()),
                ],
                names=["part", "segment", "n_ids", "doc_ids", "lengths", "codes"],
            )

        part = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part")[0].as_py()
            for block in text_blocks(batch.column("text"), ENCODED_BYTES):
                ids, places = encoder.encode(block)
                names.append(batch.column("doc").slice(block.first, len(block)))
                lengths.append(np.diff(places) + 1)
                parts.append(np.insert(ids, places[1:], np.uint32(end_id)))
                held += len(parts[-1])
                if held >= SEGMENT_IDS:
                    yield close(part)
                    number, names, lengths, parts, held = number + 1, [], [], [], 0
        if held:
            yield close(part)

    columns = f"part int, segment int, n_ids bigint, doc_ids array<{kind}>, lengths array<bigint>, codes binary"
    placed.select("doc", "text", "part").mapInArrow(segments, columns).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents stored at ``path``, one row each.

    ``ids`` holds the token ids as little-endian 32-bit integers and ``n_tokens`` counts
    them; ``part``, ``segment`` and ``place`` tell where the document begins.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = TokenCodes(batch.column("codes")[row].as_py()).all().astype("<u4").tobytes()
                lengths = batch.column("lengths")[row].values.to_numpy()
                ends = np.cumsum(lengths)
                count = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_ids")[row].values,
                        pa.array(np.full(count, batch.column("part")[row].as_py(), np.int32)),
                        pa.array(np.full(count, batch.column("segment")[row].as_py(), np.int32)),
                        pa.array(ends - lengths),
                        pa.array(lengths),
                        pa.array([ids[4 * (end - length) : 4 * end] for end, length in zip(ends.tolist(), lengths.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "part", "segment", "place", "n_tokens", "ids"],
                )

    columns = f"doc_id {kind}, part int, segment int, place bigint, n_tokens bigint, ids binary"
    return stored.select("part", "segment", "doc_ids", "lengths", "codes").mapInArrow(documents, columns)


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """(part, segment, start): how many ids the corpus at ``path`` has before each segment."""
    stored = spark.read.parquet(path).select("part", "segment", "n_ids")
    earlier_parts = F.sum("held").over(Window.orderBy("part")) - F.col("held")
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("held")).select("part", earlier_parts.alias("before"))
    in_part = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    return stored.withColumn("in_part", in_part).join(parts, "part").select("part", "segment", (F.col("before") + F.col("in_part")).alias("start"))
