"""The manifest against a tree built in one piece."""

import hashlib

import pytest
from pyspark.sql import functions as F

from polarity.llm import merkle_manifest as merkle


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of some digests, and for each of them its siblings (before, after) up to there."""
    members, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        upper, upper_members = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for i in range(len(run)):
                for leaf in members[at + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            upper.append(joined(*run))
            upper_members.append([leaf for held in members[at : at + 16] for leaf in held])
        nodes, members = upper, upper_members
    return nodes[0], paths


def expected_rows(rows):
    """(id, leaf) -> (subroot, root, witness), for rows (id, source, leaf)."""
    trees = {}
    for doc, source, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(source, []).append((doc, leaf))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {name: climb([leaf for _, leaf in trees[name]]) for name in names}
    root, upper = climb([built[name][0] for name in names])
    found = []
    for name, above in zip(names, upper):
        subroot, paths = built[name]
        found += [(doc, leaf, subroot, root, [*path, *above]) for (doc, leaf), path in zip(trees[name], paths)]
    return found


@pytest.mark.parametrize("levels", [(1, 1), (2, 3)])
def test_witnesses_equal_those_of_a_tree_built_whole(spark, levels):
    sources = ["big"] * 300 + ["é"] * 17 + ["z"] + [None] * 16 + [""] * 2 + [f"s{i}" for i in range(20)]
    rows = [(i * 7 % 1000, source, joined(str(i))) for i, source in enumerate(sources)]
    rows += [rows[0], rows[0], (None, "big", joined("no id")), (None, "big", joined("none"))]
    # The extra columns have names that the operator uses itself.
    table = spark.createDataFrame([(*row, "mine", 5) for row in rows], "doc_id long, source string, leaf string, tree string, witness int").repartition(5)
    found = merkle.add_witnesses(table, row_levels=levels[0], root_levels=levels[1])
    assert found.columns == ["doc_id", "source", "leaf", "tree", "subroot", "root", "witness"]
    checked = found.withColumns({"folded": merkle.folded_root(F.col("leaf"), F.col("witness")), "proof": merkle.witness_digest(F.col("witness"))}).collect()
    given = sorted([(r.doc_id, r.leaf, r.subroot, r.root, [tuple(level) for level in r.witness]) for r in checked], key=str)
    assert given == sorted(expected_rows(rows), key=str)
    assert all(r.folded == r.root and r.tree == "mine" for r in checked)
    assert all(r.proof == joined(*(text for level in r.witness for text in level)) for r in checked)


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(1, None, "ab")], "doc_id long, source string, leaf string")
    (only,) = merkle.add_witnesses(table).collect()
    assert (only.subroot, only.root, only.witness) == ("ab", "ab", [])
    assert merkle.add_witnesses(table.where(F.lit(False))).count() == 0


def test_leaves_tell_null_from_empty_and_count_bytes(spark):
    row = spark.createDataFrame([(12, None, "", "é")], "a long, b string, c string, d string")
    assert row.select(merkle.leaf_digest("a", "b", "c", "d")).first()[0] == joined("2:12-0:2:é")
