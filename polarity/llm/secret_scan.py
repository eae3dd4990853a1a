"""Finds credentials in texts: known forms, and strings that look random.

A candidate string is looked at through a window that slides over it, class of
characters by class. The window's Shannon entropy follows from counts that change by
one character in and one out, and a stretch of high entropy is reported unless an
allow-list pattern covers it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.words import find_words, lowered, text_blocks, word_bytes

#: Kinds with a known form, in the order in which spans at one place are listed.
KNOWN_KINDS = ("assign", "access", "hex")
KINDS = (*KNOWN_KINDS, "entropy")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]+")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

#: Characters of candidate strings; everything else ends one.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]+")
CANDIDATE_BYTES = word_bytes(
    (0x00, 0x2A), (0x2C, 0x2C), (0x3A, 0x3C), (0x3E, 0x40), (0x5B, 0x5E), (0x60, 0x60), (0x7B, 0xFF)
)
SHORTEST = 20

#: Character classes with the least entropy, in bits a character, of a random-looking window.
CLASSES = ((re.compile(r"[0-9a-fA-F]+"), 2.9), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7))
_UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
#: A part of a path or of a hyphenated name: a word in one case or capitalized, a number or a UUID.
_PLAIN_PART = rf"(?:{_UUID}|[A-Z]?[a-z]+|[A-Z]+|[0-9]+)"
#: Random-looking strings that are no secrets: UUIDs, placeholders, paths and plain or hyphenated words.
#: Parts that mix letters with digits, or cases, are no plain parts: keys are written in such groups.
ALLOWED = (
    _UUID,
    r"(?i).*(example|sample|placeholder|changeme|xxxx).*",
    # What was read as a part is not read again in another way, so time grows with the length only.
    rf"[/._=-]*(?>{_PLAIN_PART}[/._=-]+)*+{_PLAIN_PART}?",
    r"[A-Za-z]?[a-z._/=-]*",
    r"[A-Z._/=-]*",
    r"[0-9._/=+-]*",
)


def random_stretches(text: str, window: int, least: float) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) of a string where windows reach the given entropy."""
    term = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    counts: Counter[str] = Counter()
    total, start, end = 0.0, None, 0
    for at, char in enumerate(text):
        total += term[counts[char] + 1] - term[counts[char]]
        counts[char] += 1
        if at < window - 1:
            continue
        if math.log2(window) - total / window >= least:
            if start is None or at - window + 1 > end:
                if start is not None:
                    yield start, end
                start = at - window + 1
            end = at + 1
        gone = text[at - window + 1]
        total += term[counts[gone] - 1] - term[counts[gone]]
        counts[gone] -= 1
    if start is not None:
        yield start, end


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of the known forms, each kind searched from left to right."""
    found = [(m.start(), m.end(), 0) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), 2) for m in HEX_RUN.finditer(text) if len(m[0]) >= 24]
    return found


def random_strings(text: str, allowed: re.Pattern[str], known: Sequence[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of random-looking stretches beside the known forms."""
    found = set()
    taken: list[list[int]] = []  # the known forms, joined where they overlap
    for start, end, _ in sorted(known):
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(end, taken[-1][1])
        else:
            taken.append([start, end])
    begins = [start for start, _ in taken]
    for candidate in CANDIDATE.finditer(text):
        if len(candidate[0]) < SHORTEST or allowed.fullmatch(candidate[0]):
            continue
        for members, least in CLASSES:
            for run in members.finditer(candidate[0]):
                if len(run[0]) < SHORTEST or allowed.fullmatch(run[0]):
                    continue
                for start, end in random_stretches(run[0], SHORTEST, least):
                    start, end = candidate.start() + run.start() + start, candidate.start() + run.start() + end
                    before = bisect_left(begins, end) - 1
                    if before < 0 or taken[before][1] <= start:
                        found.add((start, end))
    merged: list[tuple[int, int, int]] = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), 3)
        else:
            merged.append((start, end, 3))
    return merged


def find_secrets(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", allowed: Sequence[str] = ALLOWED
) -> DataFrame:
    """(doc_id, secrets) with one row per row of ``docs``.

    ``secrets`` lists structs (start, end, kind) by start, then kind in the order of
    ``KINDS``; places count code points, the end is exclusive. Known forms are always
    reported; stretches of kind ``entropy`` are not where they overlap a known form or
    where the string matches an ``allowed`` pattern. Null and empty texts have none.
    """
    exempt = re.compile("|".join(f"(?:{p})" if not p.startswith("(?i)") else f"(?i:{p[4:]})" for p in allowed))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, starts, ends, kinds = [0], [], [], []
            for block in text_blocks(batch.column("text")):
                words = find_words(block.data, block.offsets, CANDIDATE_BYTES)
                long = np.searchsorted(block.offsets, words.starts[words.ends - words.starts >= SHORTEST], side="right") - 1
                suspects = set(long.tolist())
                lower = lowered(block.data).tobytes()
                for word in KEYWORDS:
                    at = lower.find(word)
                    while at >= 0:
                        row = int(np.searchsorted(block.offsets, at, side="right")) - 1
                        suspects.add(row)
                        at = lower.find(word, int(block.offsets[row + 1]))
                raw = block.data.tobytes()
                for row in range(len(block)):
                    if row in suspects:
                        whole = raw[block.offsets[row] : block.offsets[row + 1]].decode("utf-8", "replace")
                        known = known_secrets(whole)
                        for start, end, kind in sorted([*known, *random_strings(whole, exempt, known)], key=lambda s: (s[0], s[2])):
                            starts.append(start)
                            ends.append(end)
                            kinds.append(KINDS[kind])
                    offsets.append(len(starts))
            spans = pa.StructArray.from_arrays(
                [pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(kinds, pa.string())], names=["start", "end", "kind"]
            )
            secrets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), secrets], names=["doc", "secrets"])

    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    found = source.mapInArrow(scan, f"doc {kind}, secrets array<struct<start: bigint, end: bigint, kind: string>>")
    return found.withColumnRenamed("doc", doc_id)
