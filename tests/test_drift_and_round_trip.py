"""Drift of features and loss in exported files, against plain Python."""

import contextlib
import io
import math
import re
from collections import Counter

import pytest

from polarity.columns import RAW_POSTS_DDL
from polarity.operators.drift import feature_drift
from polarity.operators.round_trip import surviving_values
from polarity.sources.sinks import write_posts_csv
from polarity.sources.tables import read_posts_csv

FEATURES = "hour int, dayofweek int, char_count int, total_words int, num_exclaim int"


def expected_drift(baseline, compared):
    names = [part.split()[0] for part in FEATURES.split(", ")]
    found = set()
    for week in {row[0] for row in compared}:
        for at, name in enumerate(names):
            def bin_of(value):
                return value if value is None or at < 2 else value.bit_length()

            old = Counter(bin_of(row[at]) for row in baseline)
            new = Counter(bin_of(row[at + 1]) for row in compared if row[0] == week)
            bins = old.keys() | new.keys()
            p = {b: (old[b] + 1) / (old.total() + len(bins)) for b in bins}
            q = {b: (new[b] + 1) / (new.total() + len(bins)) for b in bins}
            psi = sum((q[b] - p[b]) * math.log(q[b] / p[b]) for b in bins)
            found.add((week, name, new.total(), new[None], round(psi, 9)))
    return found


def test_drift_equals_a_count_by_hand(spark):
    baseline = [(i % 24, 1 + i % 7, i, i // 5, None if i % 9 == 0 else 0) for i in range(200)]
    compared = [(w, None if i == 3 else 5 + w, 2, 2 ** (i % 12), i % 4, i % 3) for w in (1, 2) for i in range(30)]
    old = spark.createDataFrame(baseline, FEATURES)
    new = spark.createDataFrame(compared, f"week int, {FEATURES}").repartition(3)
    found = feature_drift(old, new, "week").collect()
    assert {(r.week, r.feature, r.requests, r.null_requests, round(r.psi, 9)) for r in found} == expected_drift(baseline, compared)
    assert len(found) == 10 and all(r.psi >= 0 for r in found)
    assert {(r.requests, r.feature) for r in feature_drift(old.where("false"), new, "week").collect()} == {(30, r.feature) for r in found}
    assert feature_drift(old, new.where("false"), "week").count() == 0


def test_only_the_named_losses_occur(spark, tmp_path):
    texts = ['say "hi", you', '"', '""', "a,b", " padded\t", "café \u0085", "猫 \U0001f600!", "two\nlines\r\n", "", None, "back\\slash\\", "#x", "a\nb"]
    rows = [(4, i, f"d{i}", "no_query", text, text) for i, text in enumerate(texts)] + [(None, 3, None, "", "x", "a,b")] * 2
    posts = spark.createDataFrame(rows, RAW_POSTS_DDL).repartition(3)
    write_posts_csv(posts, str(tmp_path / "csv"))
    read = read_posts_csv(spark, str(tmp_path / "csv"), escape='"')
    assert read.count() == len(rows)
    assert {r.id: r.text for r in read.collect() if r.id in (0, 4, 6, 7)} == {0: texts[0], 4: texts[4], 6: "? ?!", 7: "two lines  "}
    found = {(r.column_name, r.trait): (r.value_count, r.survived) for r in surviving_values(posts, read).collect()}
    assert {trait: counts for (name, trait), counts in found.items() if name == "text"} == {
        "any": (15, 11), "null": (1, 1), "empty": (1, 0), "quote": (3, 3), "comma": (4, 4), "accent": (1, 1), "foreign": (1, 0), "line_break": (2, 0),
    }
    assert found["target", "null"] == (2, 2) and found["flag", "empty"] == (2, 0) and found["id", "any"] == (15, 15)
    lost = surviving_values(posts, read.where("id > 0")).where("column_name = 'id' and trait = 'any'").first()
    assert lost.survived == 14


def test_posts_written_alike_are_counted_together(spark):
    rows = [(0, 1, "d", "f", "a", ""), (0, 1, "d", "f", "a", None), (0, 2, "d", "f", "a", "b\nc"), (0, 2, "d", "f", "a", "b c")]
    read = [(0, 1, "d", "f", "a", None)] * 2 + [(0, 2, "d", "f", "a", "b c")]
    found = surviving_values(*(spark.createDataFrame(part, RAW_POSTS_DDL) for part in (rows, read))).collect()
    assert {r.trait: (r.value_count, r.survived) for r in found if r.column_name == "text"} == {
        "any": (4, 1), "null": (1, 1), "empty": (1, 0), "line_break": (1, 0),
    }
    assert {(r.value_count, r.survived) for r in found if r.column_name == "id"} == {(4, 2)}


def test_no_text_is_shuffled_to_compare_files(spark):
    posts = spark.createDataFrame([(0, 1, "d", "f", "a", "b")], RAW_POSTS_DDL)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        surviving_values(posts, posts).explain("formatted")
    shuffled = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", out.getvalue())
    assert shuffled and not [columns for columns in shuffled if re.search(r"\b(text|author|_groupingexpression)#", columns)]


@pytest.mark.parametrize("text", ["x" * 5_000])
def test_long_fields_come_back(spark, tmp_path, text):
    posts = spark.createDataFrame([(0, 1, None, "f", "a", text)], RAW_POSTS_DDL)
    write_posts_csv(posts, str(tmp_path / "csv"))
    assert read_posts_csv(spark, str(tmp_path / "csv"), escape='"').first().text == text
