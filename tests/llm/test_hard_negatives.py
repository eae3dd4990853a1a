"""Mined negatives against a full scan, with ties, copies, odd lengths and few labels."""

import numpy as np
from pyspark.sql import functions as F

from polarity.llm import hard_negatives as mining


def full_scan(rows, anchors, positives=5, negatives=3):
    found = set()
    for own, label, vector in (r for r in rows if r[0] in anchors):
        scores = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != own and len(v) == len(vector)]
        for score, positive, _ in sorted(s for s in scores if s[2] == label)[:positives]:
            fits = sorted(s for s in scores if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score)[:negatives]
            found |= {(own, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return found


def test_equals_a_full_scan(spark):
    pick = np.random.default_rng(7)
    centres = pick.integers(-60, 60, (4, 6))
    rows = [(i, int(pick.integers(0, 3)), (centres[i % 4] + pick.integers(-25, 25, 6)).tolist()) for i in range(900)]
    rows += [(1000 + i, i % 2, rows[40][2]) for i in range(60)]  # copies with two labels
    rows += [(2000, 0, [3, 4]), (2001, 0, [5, 1]), (2002, 1, [2, 3]), (2003, 1, []), (2050, 9, rows[3][2])]
    table = spark.createDataFrame(rows, "id long, label long, vector array<long>").repartition(5)
    anchors = {i for i, _, _ in rows if i % 50 == 0} | {1003}
    asked = table.where(F.col("id").isin(anchors))
    expected = full_scan(rows, anchors)
    assert len(expected) > 100
    for tree_rows in (4096, 150):
        found = mining.hard_negatives(table, asked, tree_rows=tree_rows).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert mining.hard_negatives(table.where(F.lit(False)), asked.where(F.lit(False))).count() == 0


def test_boxes_hold_what_is_below_them_and_prune():
    pick = np.random.default_rng(2)
    values = pick.normal(0, 50, (2000, 3)).round()
    order = mining.tile_order(values, leaf_rows=32)
    assert sorted(order.tolist()) == list(range(2000))
    tree = mining.pack_tree(order, np.zeros(2000, np.int64), values[order], leaf_rows=32, fanout=4)
    anchor = np.array([[30.0, -7.0, 12.0]])
    scores = values[order] @ anchor[0]
    for level, (lower, upper) in enumerate(mining._intervals(tree, anchor)):
        width = 32 * 4**level
        for node in range(lower.shape[1]):
            held = scores[node * width : (node + 1) * width]
            assert lower[0, node] <= held.min() and held.max() <= upper[0, node]
    # With few coordinates most leaves lie below the best scores.
    assert (mining._intervals(tree, anchor)[0][1][0] < np.sort(scores)[-5]).mean() > 0.5
