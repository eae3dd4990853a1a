"""Byte-level BPE encoding of texts of any length by tree concatenation, and decoding.

A long text that offers no sure place to split it is cut in halves, these in halves again,
until the parts are short. Parts are encoded apart, in different tasks. Two neighbours are
then joined: the tokens around their join are encoded again as one window of text, which
grows on each side until the tokens at its ends are those that the neighbours have there.
Beyond such a place nothing can change, so the joined tokens are those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.words import text_slices

#: Texts beyond this many characters are encoded in parts.
PART_CHARS = 1 << 16
#: Tokens at each end of a window that must be the neighbours' own.
AGREEING = 3
#: Ids that a task remembers for pieces of text it met.
TABLE_IDS = 1 << 20

#: A stretch of white space and what follows it. Tokens never reach across a blank that comes
#: after something other than white space.
STRETCH = re.compile(r"\s*(?:\S+(?:[^\S \t\n]\s*)?)+|\s+")
#: A word of Latin letters and the space before it. Tokens end with it, unless another letter
#: or a mark follows, which only characters beyond ASCII can be.
WORD = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+(?![A-Za-z\u0080-\U0010ffff])")
#: Words, and the stretches of what lies between them.
PIECE = re.compile(f"{WORD.pattern}|{STRETCH.pattern}")
#: Pieces longer than this are not remembered.
LONGEST_KNOWN = 64


def byte_signs() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible Latin-1 for itself, others from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + place): byte for place, byte in enumerate(hidden)}


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BytePairCoder:
    """Encodes and decodes with a byte-level BPE tokenizer file; ids are arrays of unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        kinds = json.loads(self.tokenizer.to_str())
        splits, added = kinds["pre_tokenizer"] or {}, kinds["added_tokens"]
        if kinds["model"]["type"] != "BPE" or splits.get("type") != "ByteLevel" or splits.get("add_prefix_space") or kinds["normalizer"]:
            raise ValueError(f"{tokenizer_file} is no plain byte-level BPE tokenizer")
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] or re.search(r"\s", token["content"]) for token in added):
            raise ValueError(f"{tokenizer_file} has added tokens that depend on the text around them")
        signs = byte_signs()
        self.signs = {byte: sign for sign, byte in signs.items()}
        self.model = self.tokenizer.model
        self.added = re.compile("|".join(re.escape(token["content"]) for token in added) or "(?!)")
        texts = {token["id"]: token["content"].encode() for token in added}
        self.token_bytes = [b""] * (max([*self.tokenizer.get_vocab().values(), -1]) + 1)
        for token, number in self.tokenizer.get_vocab().items():
            self.token_bytes[number] = texts[number] if number in texts else bytes(map(signs.__getitem__, token))
        #: A window must hold every added token that stands across a join.
        self.reach = max((len(text) for text in texts.values()), default=0)
        self.known: dict[str, bytes] = {}
        self.known_ids = 0

    def encode_whole(self, text: str) -> np.ndarray:
        """The tokenizer's own ids."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, piece: str) -> bytes:
        if WORD.fullmatch(piece) and not self.added.search(piece):  # the tokenizer would not split it before merging
            tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.signs))
            found = np.array([token.id for token in tokens], np.uint32).tobytes()
        else:
            found = self.encode_whole(piece).tobytes()
        if len(piece) <= LONGEST_KNOWN:
            self.known[piece] = found
            self.known_ids += len(found) // 4
        return found

    def encode(self, text: str) -> np.ndarray:
        """The same ids; pieces met before are taken from a table, which starts anew when it is full.

        Strings of added tokens may hold words, so texts with such strings are cut at blanks only.
        """
        if self.known_ids > TABLE_IDS:
            self.known, self.known_ids = {}, 0
        pieces = (STRETCH if self.added.search(text) else PIECE).findall(text)
        return np.frombuffer(b"".join([self.known.get(piece) or self._learn(piece) for piece in pieces]), np.uint32)

    def text_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return self.text_bytes(ids).decode("utf-8", "replace")

    def _take(self, ids: np.ndarray, step: int, count: int) -> int:
        """At least ``count`` ids from one end whose text covers the reach and begins or ends between characters."""
        while count < len(ids):
            held = self.text_bytes(ids[-count:] if step < 0 else ids[:count])
            edge = held[:1] if step < 0 else self.text_bytes(ids[count : count + 1])[:1]
            if len(held) >= self.reach and not 0x80 <= edge[0] < 0xC0:
                return count
            count += 1
        return len(ids)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two texts' concatenation, from the ids of each."""
        before, after = self._take(left, -1, AGREEING + 1), self._take(right, 1, AGREEING + 1)
        while True:
            old = np.concatenate([left[len(left) - before :], right[:after]])
            new = self.encode_whole(self.text_bytes(old).decode("utf-8"))
            starts_alike = before == len(left) or np.array_equal(new[:AGREEING], old[:AGREEING])
            ends_alike = after == len(right) or np.array_equal(new[-AGREEING:], old[-AGREEING:])
            if starts_alike and ends_alike:
                return np.concatenate([left[: len(left) - before], new, right[after:]])
            if not starts_alike:
                before = self._take(left, -1, 2 * before)
            if not ends_alike:
                after = self._take(right, 1, 2 * after)

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """The ids of consecutive parts of a text, joined in pairs, these in pairs again, and so on."""
        while len(parts) > 1:
            parts = [self.join(*parts[at : at + 2]) if at + 1 < len(parts) else parts[at] for at in range(0, len(parts), 2)]
        return parts[0] if parts else np.zeros(0, np.uint32)


def halves(text: str, longest: int) -> list[str]:
    """The text cut in halves, these in halves, until no part is longer than ``longest`` characters."""
    if len(text) <= longest:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], longest) + halves(text[middle:], longest)


def encode_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer_file: str | None = None, part_chars: int = PART_CHARS) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text as little-endian unsigned 32-bit integers.

    The ids are those of the tokenizer library without special tokens added; strings of added
    tokens in a text, such as ``<|endoftext|>``, have their own ids. One row for each row of
    ``docs``, repeated ids and rows without an id included; null and empty texts have no
    tokens. ``tokenizer_file`` is a byte-level BPE file that every executor finds, by default
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR; others are refused.
    """
    file = tokenizer_file or default_tokenizer_file()
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = source.schema["doc"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(file)
        for some in text_slices(batches):
            ids = [coder.encode(held.as_py()).tobytes() for held in some.column("text")]
            yield pa.RecordBatch.from_arrays([*some.columns[:-1], pa.array(ids, pa.binary())], names=[*some.schema.names[:-1], "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                parts = halves(batch.column("text")[row].as_py(), part_chars)
                for first in range(0, len(parts), 64):
                    some = parts[first : first + 64]
                    same = pa.array([0] * len(some))
                    names = [batch.column(name).slice(row, 1).take(same) for name in ("row", "doc")]
                    yield pa.RecordBatch.from_arrays([*names, pa.array(range(first, first + len(some)), pa.int32()), pa.array(some)], names=["row", "doc", "part", "text"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(file)
        for batch in batches:
            for row in range(batch.num_rows):
                parts = [np.frombuffer(part.as_py(), np.uint32) for part in batch.column("parts")[row].values.field("ids")]
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(row, 1), pa.array([coder.join_all(parts).tobytes()], pa.binary())], names=["doc", "ids"])

    is_long = F.char_length("text") > part_chars
    short = source.where(~is_long).select("doc", "text").mapInArrow(encode, f"doc {kind}, ids binary")
    parts = source.where(is_long).mapInArrow(cut, f"row bigint, doc {kind}, part int, text string").repartition("row", "part")
    encoded = parts.mapInArrow(encode, f"row bigint, doc {kind}, part int, ids binary")
    joined = encoded.groupBy("row").agg(F.first("doc").alias("doc"), F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    long = joined.select("doc", "parts").mapInArrow(join, f"doc {kind}, ids binary")
    return short.unionByName(long).withColumnRenamed("doc", doc_id)


def decode_ids(encoded: DataFrame, ids: str = "ids", text: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """Adds the text of token ids, special tokens included; null ids give a null text.

    Ids that the tokenizer does not have raise an error.
    """
    file = tokenizer_file or default_tokenizer_file()
    source = encoded.drop(text) if text != ids else encoded

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(file)
        for some in text_slices(batches, ids):
            texts = [None if held.as_py() is None else coder.decode(np.frombuffer(held.as_py(), "<u4")) for held in some.column(ids)]
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], names=[*some.schema.names, text])

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in source.schema)
    return source.mapInArrow(decode, f"{columns}, `{text}` string")
