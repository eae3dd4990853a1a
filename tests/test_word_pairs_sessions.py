"""Word pairs and posting sessions, against counts by hand."""

import datetime as dt
import math
import random
from itertools import pairwise

from polarity.operators.sessions import posting_sessions
from polarity.operators.word_pairs import telling_word_pairs


def expected_pairs(rows, min_posts):
    found = {}
    for pair in {pair for _, tokens in rows for pair in pairwise(tokens)}:
        cells = {(has, label): 0 for has in (True, False) for label in (0, 1)}
        for label, tokens in rows:
            cells[pair in set(pairwise(tokens)), label] += 1
        g2 = 0.0
        for (has, label), observed in cells.items():
            with_has = cells[has, 0] + cells[has, 1]
            with_label = cells[True, label] + cells[False, label]
            g2 += 2 * observed * math.log(observed * len(rows) / (with_has * with_label)) if observed else 0
        if cells[True, 0] + cells[True, 1] >= min_posts:
            found[" ".join(pair)] = (cells[True, 0], cells[True, 1], round(g2, 3) + 0.0)
    return found


def test_pairs_equal_a_count_by_hand(spark):
    draw = random.Random(7)
    words = ["not", "good", "so", "bad", "day"]
    rows = [(draw.randint(0, 1), draw.choices(words, k=draw.randint(0, 8))) for _ in range(150)]
    rows += [(0, ["not", "good"])] * 30 + [(1, ["so", "good"])] * 30 + [(1, []), (0, ["good"])]
    found = telling_word_pairs(spark.createDataFrame(rows, "label int, tokens array<string>").repartition(5), 5).collect()
    by_pair = {r.pair: (r.negative_posts, r.positive_posts, r.g2) for r in found}
    expected = expected_pairs(rows, 5)
    assert by_pair.keys() == expected.keys() and len(found) == len(by_pair)
    for pair, (negative, positive, g2) in expected.items():
        assert by_pair[pair][:2] == (negative, positive) and abs(by_pair[pair][2] - g2) < 0.0011
    assert by_pair["not good"][2] > 10 and min(g2 for _, _, g2 in by_pair.values()) >= 0


def test_pairs_of_an_empty_table(spark):
    assert telling_word_pairs(spark.createDataFrame([], "label int, tokens array<string>")).count() == 0


def expected_sessions(rows, gap):
    by_author = {}
    for row in rows:
        if row[1] is not None:
            by_author.setdefault(row[0], []).append(row)
    found = set()
    for author, posts in by_author.items():
        posts.sort(key=lambda row: row[1])
        sessions = [[posts[0]]]
        for before, post in pairwise(posts):
            if post[1] - before[1] <= gap:
                sessions[-1].append(post)
            else:
                sessions.append([post])
        for s in sessions:
            found.add((author, s[0][1], s[-1][1], len(s), len({p[2] for p in s}), sum(p[3] for p in s) / len(s)))
    return found


def test_sessions_equal_a_grouping_by_hand(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 4, 6, 22, 0)
    gap = dt.timedelta(minutes=30)
    rows = [
        (draw.choice(["a", "A", "b "]), start + dt.timedelta(minutes=draw.randint(0, 3000)), draw.randint(0, 40), draw.randint(0, 1))
        for _ in range(250)
    ]
    # Pauses of exactly the gap and a second more, equal times, repeated rows, and no time at all.
    rows += [("c", start + dt.timedelta(minutes=30 * i), i % 3, 1) for i in range(6)] * 2
    rows += [("d", start, 1, 0), ("d", start + gap + dt.timedelta(seconds=1), 1, 1), ("d", None, 2, 1), ("e", None, 3, 0)]
    rows += [(None, start, 1, 0), (None, start + gap, 2, 1)]
    posts = spark.createDataFrame(rows, "author string, posted_at timestamp, id bigint, label int").repartition(4)
    for length in (gap, dt.timedelta(0), dt.timedelta(days=2)):
        found = posting_sessions(posts, length).collect()
        assert {tuple(r) for r in found} == expected_sessions(rows, length)
        assert sum(r.posts for r in found) == len(rows) - 2
    assert posting_sessions(posts.where("false")).count() == 0
