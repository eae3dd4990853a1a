"""Language identification with interpolated Kneser-Ney models over characters.

The models of all languages share sorted arrays of n-gram hashes; each language has its
own column of log probabilities and back-off weights beside them. A text goes to the
language whose model gives its characters the lowest mean cross-entropy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
#: Labelled documents per language to learn from, on average, and the share of them that sets the limits.
TRAINING_DOCS = 1500
CALIBRATION_SHARE = 0.25
UNKNOWN = "und"
#: Mean bits a character settle with a text's length up to here; in longer texts their distance is one of content.
SETTLED_CHARS = 1000
#: How many times the 95th percentile of held-back texts a text may stray.
STRAY = 5.0

#: Letters, and some numbers such as fractions.
LETTER = re.compile(r"[^\W\d_]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SYMBOLS = np.arange(128, dtype=np.uint32)
_SYMBOLS[[c for c in range(128) if not chr(c).isalpha()]] = 32
BLOCK_CHARS = 1 << 18


def has_letter(text: str) -> bool:
    """Whether a text holds a letter of any script."""
    return any(found[0].isalpha() for found in LETTER.finditer(text))


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of texts and where each begins, ASCII signs and digits as spaces.

    Every text is preceded by spaces, the history of its first characters.
    """
    padded = [" " * (ORDER - 1) + text.lower() for text in texts]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = points < 128
    points = np.where(plain, _SYMBOLS[np.where(plain, points, 0)], points)
    return points, np.append(0, np.cumsum([len(text) for text in padded]))


def gram_hashes(points: np.ndarray, longest: int = ORDER) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each place from ``longest`` - 1 on, for n from 1 to ``longest``."""
    rolling, found = np.zeros(len(points), np.uint64), []
    values = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    weight = np.uint64(1)
    for n in range(longest):
        shifted = values if n == 0 else np.concatenate([np.zeros(n, np.uint64), values[:-n]])
        rolling = rolling + (shifted ^ (shifted >> np.uint64(32))) * weight
        with np.errstate(over="ignore"):
            weight = weight * _MULTIPLIER
        mixed = rolling * _MULTIPLIER
        found.append((mixed ^ (mixed >> np.uint64(29)))[longest - 1 :])
    return found


@dataclass
class HashTable:
    """Sorted hashes with a row of values each, and where each range of hashes begins."""

    keys: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    shift: np.uint64

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> HashTable:
        order = np.argsort(keys)
        bits = max(1, int(len(keys)).bit_length())
        shift = np.uint64(64 - bits)
        keys = keys[order]
        starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << shift)
        return cls(np.append(keys, np.uint64(0xFFFFFFFFFFFFFFFF)), values[order].astype(np.float32), starts.astype(np.int32), shift)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers, and whether each hash is there."""
        at = self.starts[(hashes >> self.shift).view(np.int64)]
        behind = np.flatnonzero(self.keys[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < hashes[behind]]
        return at, (self.keys[at] == hashes) & (at < len(self.values))


@dataclass
class LanguageModels:
    """Log2 probabilities by n-gram and log2 back-off weights by context, a column per language."""

    languages: list[str]
    grams: list[HashTable]
    contexts: list[HashTable]
    floor: float
    usual: np.ndarray | None = None
    spread: float = 0.0

    def log_probabilities(self, points: np.ndarray) -> np.ndarray:
        """A row per character from the ``ORDER``-th on: its log2 probability in each language."""
        hashes = gram_hashes(points)
        # The context of a character is what ends at the character before it.
        earlier = gram_hashes(points[:-1], ORDER - 1)
        total = np.zeros((len(hashes[0]), len(self.languages)), dtype=np.float32)
        open_rows = np.arange(len(total))
        for n in range(ORDER, 0, -1):
            at, found = self.grams[n - 1].find(hashes[n - 1][open_rows])
            hit = open_rows[found]
            total[hit] += self.grams[n - 1].values[at[found]]
            open_rows = open_rows[~found]
            if not len(open_rows):
                return total
            if n > 1:
                at, known = self.contexts[n - 2].find(earlier[n - 2][open_rows])
                total[open_rows[known]] += self.contexts[n - 2].values[at[known]]
        total[open_rows] += self.floor
        return total

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean bits a character of each text in each language, and characters counted."""
        if len(texts) == 1 and len(texts[0]) > BLOCK_CHARS:
            return self._long_cross_entropy(texts[0])
        points, offsets = characters(texts)
        if len(points) < ORDER:
            return np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        scored = self.log_probabilities(points)
        # Places before a text's first character belong to its padding.
        sums = np.vstack([np.zeros((1, scored.shape[1])), np.cumsum(scored, axis=0, dtype=np.float64)])
        lengths = np.diff(offsets) - (ORDER - 1)
        ends = offsets[1:] - (ORDER - 1)
        return -(sums[ends] - sums[ends - lengths]) / np.maximum(lengths, 1)[:, None], lengths

    def _long_cross_entropy(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The same for one long text, in windows that each begin with the end of the one before."""
        total, length, history = np.zeros(len(self.languages)), 0, ORDER - 1
        for first in range(0, len(text), BLOCK_CHARS):
            points, _ = characters([text[max(0, first - history) : first + BLOCK_CHARS]])
            scored = self.log_probabilities(points[history:] if first else points)
            total -= scored.sum(axis=0, dtype=np.float64)
            length += len(scored)
        return total[None, :] / length, np.array([length])

    def rejected(self, bits: np.ndarray, lengths: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Texts far less usual than nearly all texts held back for the limits, at their length."""
        return (bits - self.usual[languages] - 1.0) * _steadiness(lengths) > self.spread


def _steadiness(lengths: np.ndarray) -> np.ndarray:
    """What makes distances from the usual bits comparable between texts of different lengths."""
    return np.sqrt(np.minimum(lengths, SETTLED_CHARS))


def _kneser_ney(grams: np.ndarray, counts: np.ndarray, alphabet: int) -> tuple[list[dict[bytes, float]], list[dict[bytes, float]]]:
    """Probabilities by n-gram and back-off weights by context, for one language.

    ``grams`` holds the distinct n-grams of the highest order as rows of code points.
    Lower orders count the different characters seen before an n-gram instead of its uses.
    """
    tables = [(grams, counts.astype(np.float64))]
    for _ in range(ORDER - 1):
        shorter, uses = np.unique(tables[0][0][:, 1:], axis=0, return_counts=True)
        tables.insert(0, (shorter, uses.astype(np.float64)))
    probabilities, weights = [], []
    for n, (rows, uses) in enumerate(tables, 1):
        once, twice = (uses == 1).sum(), (uses == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        heads, group, kinds = np.unique(rows[:, :-1], axis=0, return_inverse=True, return_counts=True) if n > 1 else (
            None, np.zeros(len(rows), np.int64), np.array([len(rows)])
        )
        group = group.ravel()
        totals = np.bincount(group, uses)
        weight = discount * kinds / totals
        if n == 1:
            lower = np.full(len(rows), 1 / alphabet)
        else:
            lower = np.array([probabilities[-1][row.tobytes()] for row in np.ascontiguousarray(rows[:, 1:])])
            weights.append({row.tobytes(): w for row, w in zip(np.ascontiguousarray(heads), weight)})
        value = np.maximum(uses - discount, 0) / totals[group] + weight[group] * lower
        probabilities.append({row.tobytes(): p for row, p in zip(np.ascontiguousarray(rows), value)})
    return probabilities, weights


def _probability(gram: bytes, probabilities: list, weights: list, floor: float) -> float:
    """A language's probability of an n-gram's last character, whether it has seen the n-gram or not."""
    factor = 1.0
    while gram:
        n = len(gram) // 4
        if gram in probabilities[n - 1]:
            return factor * probabilities[n - 1][gram]
        if n > 1:
            factor *= weights[n - 2].get(gram[:-4], 1.0)
        gram = gram[4:]
    return factor * floor


def build_models(counted: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from each language's distinct n-grams (rows of code points) and their counts."""
    languages = sorted(counted)
    alphabet = len(np.unique(np.concatenate([grams.ravel() for grams, _ in counted.values()]))) + 1
    fitted = [_kneser_ney(*counted[language], alphabet) for language in languages]
    gram_tables, context_tables = [], []
    for n in range(1, ORDER + 1):
        union = sorted(set().union(*(probabilities[n - 1] for probabilities, _ in fitted)))
        values = np.array([[_probability(gram, p, w, 1 / alphabet) for p, w in fitted] for gram in union])
        gram_tables.append(HashTable.build(_row_hashes(union, n), np.log2(values)))
        if n < ORDER:
            union = sorted(set().union(*(weights[n - 1] for _, weights in fitted)))
            values = np.array([[weights[n - 1].get(gram, 1.0) for _, weights in fitted] for gram in union])
            context_tables.append(HashTable.build(_row_hashes(union, n), np.log2(values)))
    return LanguageModels(languages, gram_tables, context_tables, float(-np.log2(alphabet)))


def _row_hashes(grams: list[bytes], n: int) -> np.ndarray:
    """The hash that :func:`gram_hashes` gives each n-gram."""
    points = np.frombuffer(b"".join(grams), np.uint32)
    return gram_hashes(points, n)[n - 1][::n]


def train_models(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS, required: bool = True) -> LanguageModels:
    """Learns from labelled (key, text, lang) rows, about ``docs_per_language`` of each language.

    A hash of ``key`` chooses them, so the sample stays this small whatever the size of the
    table, and the n-grams that reach the driver with it. Nulls are left out. A part of the
    sample is held back to find how far from its model a language's own texts stray. Without
    labelled rows there is an error or, unless a language is ``required``, models of no
    language, by which every text is unknown.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        if required:
            raise ValueError("there are no labelled documents to learn from")
        return LanguageModels([], [], [], 0.0)
    shares = F.create_map(*[F.lit(x) for lang, count in sizes.items() for x in (lang, min(1.0, docs_per_language / count))])
    draw = F.shiftrightunsigned(F.xxhash64("key", F.lit("sample")), 11) * F.lit(2.0**-53)
    held_back = F.pmod(F.xxhash64("key", F.lit("limits")), F.lit(1000)) < int(1000 * CALIBRATION_SHARE)
    sample = labelled.where(draw < shares[F.col("lang")]).select("lang", "text", held_back.alias("held_back")).checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            texts = batch.column("text").to_pylist()
            for lang in sorted(set(langs.tolist())):
                points, _ = characters([texts[row] for row in np.flatnonzero(langs == lang)])
                if len(points) >= ORDER:
                    _, first, uses = np.unique(gram_hashes(points)[-1], return_index=True, return_counts=True)
                    grams = [points[at : at + ORDER].tobytes() for at in first.tolist()]
                    columns = [pa.array([lang] * len(grams)), pa.array(grams, pa.binary()), pa.array(uses)]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "uses"])

    learned = sample.where(~F.col("held_back")) if sample.where("not held_back").select("lang").distinct().count() == len(sizes) else sample
    grams = learned.select("lang", "text").mapInArrow(count, "lang string, gram binary, uses bigint")
    table = grams.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")).toPandas()
    counted = {
        lang: (np.frombuffer(b"".join(rows["gram"]), np.uint32).reshape(-1, ORDER), rows["uses"].to_numpy())
        for lang, rows in table.groupby("lang")
    }
    models = build_models(counted)
    checked = _scored(sample.where("held_back").select("text", F.col("lang").alias("doc")), models).toPandas()
    own = checked[checked["doc"] == checked["language"]]
    everyone = own["bits"].median() if len(own) else 0.0
    models.usual = np.array([own["bits"][own["language"] == lang].median() for lang in models.languages])
    models.usual = np.where(np.isnan(models.usual), everyone, models.usual)
    over = (own["bits"] - models.usual[[models.languages.index(x) for x in own["language"]]]) * _steadiness(own["characters"])
    # A quantile, as a few odd texts among the labelled ones must not set the limit for all.
    models.spread = STRAY * max(float(over.quantile(0.95)), 0.0) if len(own) else float("inf")
    return models


def _predictions(column: pa.Array, models: LanguageModels) -> Iterator[pa.RecordBatch]:
    """(language, score, bits, characters, rejected) for the texts of a column, a block at a time."""
    names, first = np.array([*models.languages, UNKNOWN], dtype=object), 0
    while first < len(column):
        texts, held = [], 0
        while first + len(texts) < len(column):
            text = column[first + len(texts)].as_py() or ""
            if texts and held + len(text) > BLOCK_CHARS:  # a longer text is scored by itself
                break
            texts.append(text)
            held += len(text)
        first += len(texts)
        bits, lengths = models.cross_entropies(texts) if models.languages else (np.zeros((len(texts), 1)), np.zeros(len(texts), np.int64))
        best, lowest = bits.argmin(axis=1), bits.min(axis=1)
        score = 1 / np.exp2((lowest[:, None] - bits) * 8).sum(axis=1)
        blank = np.array([not models.languages or not has_letter(text) for text in texts])
        rejected = blank | (models.rejected(lowest, lengths, best) if models.usual is not None else False)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(names[np.where(blank, len(models.languages), best)], pa.string()),
                pa.array(np.where(blank, 0.0, score)),
                pa.array(np.where(blank, 0.0, lowest)),
                pa.array(lengths),
                pa.array(rejected),
            ],
            names=["language", "score", "bits", "characters", "rejected"],
        )


def _scored(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """(doc, language, score, bits, characters, rejected) for docs (doc, text)."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for found in _predictions(batch.column("text"), models):
                docs_scored = batch.column("doc").slice(first, found.num_rows)
                yield pa.RecordBatch.from_arrays([docs_scored, *found.columns], names=["doc", *found.schema.names])
                first += found.num_rows

    kind = docs.schema["doc"].dataType.simpleString()
    columns = f"doc {kind}, language string, score double, bits double, characters bigint, rejected boolean"
    return docs.select("doc", "text").mapInArrow(predict, columns)


def identify_languages(docs: DataFrame, models: LanguageModels, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The likeliest language of every text.

    Returns (doc_id, language, score, bits, characters, rejected), one row per row of
    ``docs``. ``score`` is the share of the chosen language, 0 to 1; ``bits`` the mean
    cross-entropy a character. Null texts and texts without a letter get ``und`` and score
    0. They are rejected, and so are texts that stray from the chosen language's model much
    further than nearly all texts held back in training, given their length.
    """
    scored = _scored(docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")), models)
    return scored.withColumnRenamed("doc", doc_id)


def keep_identified(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text :func:`identify_languages` does not reject."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for found in _predictions(batch.column(text), models):
                yield batch.slice(first, found.num_rows).filter(pc.invert(found.column("rejected")))
                first += found.num_rows

    return docs.mapInArrow(keep, docs.schema)
