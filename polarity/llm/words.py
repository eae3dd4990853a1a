"""Words and word shingles of whole Arrow text columns, hashed with numpy.

Tasks read texts as the UTF-8 bytes that Arrow holds, in blocks of whole
documents, so that the arrays made on the way stay small however large a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
SLICE_BYTES = 1 << 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_bytes(*separators: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags: True for bytes outside the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for first, last in separators:
        table[first : last + 1] = False
    return table


#: Words end at ASCII white space only.
SPACED = word_bytes((0x09, 0x0D), (0x20, 0x20))
#: Words are runs of lower-case letters, digits and characters beyond ASCII.
ALPHANUMERIC = word_bytes((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def text_slices(batches: Iterator[pa.RecordBatch], name: str = "text", slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of rows whose values in one column add up to about ``slice_bytes``.

    What a task makes of a slice is returned before the next one is looked at, so it never
    holds more than that, however many rows Spark hands over at once.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy().astype(np.int64))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + slice_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


@dataclass
class TextBlock:
    """Some whole documents of a batch: rows ``first`` to ``last`` and their bytes.

    ``data`` is followed by eight zero bytes; ``offsets`` has one entry more than
    there are rows.
    """

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cuts a string column (null: empty text) into blocks of whole documents."""
    column = pc.fill_null(column, "")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        piece = np.zeros(ends[last] - ends[first] + 8, dtype=np.uint8)
        piece[:-8] = raw[ends[first] : ends[last]]
        yield TextBlock(first, last, piece, ends[first : last + 1] - ends[first])
        first = last


@dataclass
class Words:
    """Words of a block: byte positions, hashes, and where each document's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and everything else as it was."""
    return _LOWER[data]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; ``data`` needs eight bytes of padding."""
    eights = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64) * _SECOND
    rows, at = None, starts
    while len(at):
        part = eights[at] & _KEEP[np.minimum(left, 8)]
        mixed = (part ^ (hashes if rows is None else hashes[rows])) * _MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
        if rows is None:
            hashes = mixed
        else:
            hashes[rows] = mixed
        more = np.flatnonzero(left > 8)
        rows = more if rows is None else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Runs of word bytes; a run never crosses from one document into the next."""
    inside = table[data[:-8]]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def _chain(columns: list[np.ndarray]) -> np.ndarray:
    total = columns[0] * _SECOND
    for column in columns[1:]:
        total = (total ^ (total >> np.uint64(29))) * _MULTIPLIER + column
    total = (total ^ (total >> np.uint64(32))) * _SECOND
    return total ^ (total >> np.uint64(29))


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each document, its distinct ``size``-word shingles as sorted hashes.

    A document with fewer words has its whole word sequence as one shingle, one
    without words has none.
    """
    hashes = words.hashes
    if len(hashes) >= size:
        chained = _chain([hashes[k : len(hashes) - size + 1 + k] for k in range(size)])
    else:
        chained = hashes[:0]
    for begin, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if end - begin >= size:
            found = np.sort(chained[begin : end - size + 1])
            distinct = np.empty(len(found), dtype=bool)
            distinct[0] = True
            np.not_equal(found[1:], found[:-1], out=distinct[1:])
            yield found[distinct]
        elif end > begin:
            short = np.uint64(end - begin)
            yield _chain([*(hashes[k : k + 1] for k in range(begin, end)), np.array([short])])
        else:
            yield hashes[:0]


def document_shingles(column: pa.Array, size: int, table: np.ndarray = SPACED) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and distinct shingles, case of A-Z ignored, of every text in a column."""
    for block in text_blocks(column):
        words = find_words(lowered(block.data), block.offsets, table)
        yield from enumerate(shingle_sets(words, size), block.first)
