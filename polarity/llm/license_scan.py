"""Finds licence wording in texts with templates compiled into token automata.

A template's optional regions become paths around them and its replaceable regions
become steps that take any word, so a place is accepted only where all mandatory words
stand in order. Texts are searched for pairs of words that can begin a template, and
the automaton runs from these places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.words import ALPHANUMERIC, find_words, lowered, text_blocks

MARKUP = re.compile(r"<<(beginOptional|endOptional|var;max=\d+)>>")
ANY = -1


@dataclass
class Automaton:
    """Steps by state and word (``ANY``: whatever the word), free moves, and the accepting state."""

    steps: list[dict[int, int]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)
    mandatory: int = 0
    final: int = 0

    def state(self) -> int:
        self.steps.append({})
        self.free.append([])
        return len(self.steps) - 1

    def reached(self, states: set[int]) -> set[int]:
        """The states and all that free moves lead to."""
        found, todo = set(states), list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return found

    def after(self, states: set[int], word: int) -> set[int]:
        taken = {self.steps[s][w] for s in states for w in (word, ANY) if w in self.steps[s]}
        return self.reached(taken)

    def match(self, words: list[int]) -> int:
        """Words taken by the longest accepted beginning, 0 if none."""
        states, longest = self.reached({0}), 0
        for taken, word in enumerate(words, 1):
            states = self.after(states, word)
            if not states:
                break
            if self.final in states:
                longest = taken
        return longest


def template_words(text: str) -> list[bytes]:
    data = np.frombuffer(text.encode() + bytes(8), np.uint8)
    found = find_words(lowered(data), np.array([0, len(data) - 8]), ALPHANUMERIC)
    return [lowered(data)[a:b].tobytes() for a, b in zip(found.starts, found.ends)]


def compile_template(text: str, vocabulary: dict[bytes, int]) -> Automaton:
    """Builds a template's automaton; new words get the next numbers, from 1."""
    automaton = Automaton()
    at, opened, optional = automaton.state(), [], 0
    for part in MARKUP.split(text):
        if part == "beginOptional":
            opened.append(at)
        elif part == "endOptional":
            automaton.free[opened.pop()].append(at)
        elif part.startswith("var;max="):
            begin, last = at, int(part[8:])
            skipped = []
            for _ in range(last):
                skipped.append(at)
                following = automaton.state()
                automaton.steps[at][ANY] = following
                at = following
            closing = automaton.state()
            for state in {begin, *skipped, at}:
                automaton.free[state].append(closing)
            at = closing
        else:
            for word in template_words(part):
                following = automaton.state()
                automaton.steps[at][vocabulary.setdefault(word, len(vocabulary) + 1)] = following
                at = following
                automaton.mandatory += not opened
    automaton.final = at
    return automaton


class TemplateMatcher:
    """All templates over one vocabulary, with a table of the word pairs that can begin them."""

    def __init__(self, templates: Mapping[str, str]) -> None:
        vocabulary: dict[bytes, int] = {}
        self.automata = {label: compile_template(text, vocabulary) for label, text in templates.items()}
        joined = b"".join(vocabulary) + bytes(8)
        ends = np.cumsum([len(word) for word in vocabulary])
        data = np.frombuffer(joined, np.uint8)
        words = find_words(data, np.concatenate([[0], ends]), ALPHANUMERIC)
        order = np.argsort(words.hashes)
        self.known, self.numbers = words.hashes[order], order.astype(np.int32) + 1
        size = len(vocabulary) + 1
        self.beginnings = {}
        self.longest = max((len(automaton.steps) for automaton in self.automata.values()), default=0)
        self.begins = np.zeros((size, size), dtype=bool)
        for label, automaton in self.automata.items():
            table = np.zeros((size, size), dtype=bool)
            opening = automaton.reached({0})
            if automaton.after(opening, 0):
                raise ValueError(f"template {label} can begin with any word")
            for first in range(size):
                states = automaton.after(opening, first)
                if automaton.final in states:
                    table[first] = True
                elif states:
                    table[first] = [bool(automaton.after(states, second)) for second in range(size)]
            self.beginnings[label] = table
            self.begins |= table

    def word_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of words, 0 for words in no template."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.numbers[at], 0)

    def matches(self, numbers: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, str]]:
        """(document, first word, words, label) of each accepted place, in order."""
        if not len(numbers):
            return
        following = np.append(numbers[1:], 0)
        for at in np.flatnonzero(self.begins[numbers, following]).tolist():
            document = int(np.searchsorted(offsets, at, side="right")) - 1
            rest = None
            for label, automaton in self.automata.items():
                if self.beginnings[label][numbers[at], following[at]]:
                    if rest is None:
                        rest = numbers[at : min(offsets[document + 1], at + self.longest)].tolist()
                    if taken := automaton.match(rest):
                        yield document, at - int(offsets[document]), taken, label


def find_licenses(
    docs: DataFrame, templates: Mapping[str, str], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_words, licenses) with one row per row of ``docs``.

    ``licenses`` lists structs (label, start, words, mandatory) for every place where a
    template's mandatory wording stands, by start: ``start`` counts the text's words from
    0, ``words`` is the length of the longest match there and ``mandatory`` the number of
    words that the template insists on. Null and empty texts have no words.
    """
    matcher = TemplateMatcher(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, offsets, found = [], [0], []
            for block in text_blocks(batch.column("text")):
                words = find_words(lowered(block.data), block.offsets, ALPHANUMERIC)
                lengths = np.zeros(len(block), dtype=np.int64)
                for document, start, taken, label in matcher.matches(matcher.word_numbers(words.hashes), words.offsets):
                    found.append((label, start, taken, matcher.automata[label].mandatory))
                    lengths[document] += 1
                counts.extend(np.diff(words.offsets).tolist())
                offsets.extend((offsets[-1] + np.cumsum(lengths)).tolist())
            labels, starts, taken, mandatory = zip(*found) if found else ([], [], [], [])
            spans = pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), *(pa.array(x, pa.int64()) for x in (starts, taken, mandatory))],
                names=["label", "start", "words", "mandatory"],
            )
            licenses = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(counts, pa.int64()), licenses], names=["doc", "n_words", "licenses"]
            )

    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    struct = "struct<label: string, start: bigint, words: bigint, mandatory: bigint>"
    return source.mapInArrow(scan, f"doc {kind}, n_words bigint, licenses array<{struct}>").withColumnRenamed("doc", doc_id)
