"""The dataset manifest against a tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from slant.llm.manifest import RUN, folded, proofs, row_digest, siblings, write_manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest(*last[i : i + RUN]) for i in range(0, len(last), RUN)])
    return levels


def plain_siblings(levels: list[list[str]], i: int) -> str:
    out = ""
    for level in levels[:-1]:
        first = i // RUN * RUN
        out += "".join(level[first:i] + level[i + 1 : first + RUN])
        i //= RUN
    return out


@pytest.mark.parametrize("groups", [{"a": 1}, {"a": 17, None: 16, "": 1}, {"a": 5000, "B": 257, "é": 256, **{f"g{i}": 2 for i in range(20)}}])
def test_proofs_equal_a_tree_in_memory(spark, groups):
    rows = [(k, g, digest(f"{g}{k}")) for g, n in groups.items() for k in range(n)]
    made = write_manifest(spark.createDataFrame(rows, "key long, part string, mark string"), "part", "key", "mark")
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_levels([digest(f"{g}{k}") for k in range(groups[g])]) for g in order}
    top = plain_levels([trees[g][-1][0] for g in order])
    assert made.root == top[-1][0]
    expected = {
        trees[g][0][k]: (k, trees[g][-1][0], plain_siblings(trees[g], k) + plain_siblings(top, i))
        for i, g in enumerate(order)
        for k in range(groups[g])
    }
    found = proofs(made).select("key", "node", "subroot", siblings(F.col("path")).alias("all"), folded(F.col("node"), F.col("path")).alias("root"))
    found = found.collect()
    assert len(found) == len(rows) and {r.root for r in found} == {made.root}
    assert {r.node: (r.key, r.subroot, r["all"]) for r in found} == expected


def test_changed_rows_do_not_fit(spark):
    """Row 7 was altered later; the kept columns have names that the tree uses too."""
    rows = [(i, "a", digest(str(i)), digest("altered") if i == 7 else digest(str(i))) for i in range(40)]
    docs = spark.createDataFrame(rows, "nodes long, tree string, mark string, path string")
    found = proofs(write_manifest(docs, "tree", "nodes", "mark", keep=("path", "tree")))
    root = folded(F.col("node"), F.col("path"))
    wrong = found.where(folded(F.col("kept.path"), F.col("path")) != root)
    assert [(r.key, r.kept.tree) for r in wrong.collect()] == [(7, "a")]


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a", "x")] * 40 + [(None, "a", "y")], "key long, part string, mark string")
    made = write_manifest(rows, "part", "key", "mark")
    assert made.root == plain_levels(["y"] + ["x"] * 40)[-1][0]
    assert proofs(made).where(folded(F.col("node"), F.col("path")) == made.root).count() == 41
    none = write_manifest(rows.where("false"), "part", "key", "mark")
    assert none.root is None and proofs(none).count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([(None, "ab"), ("", "ab"), ("a", "b"), ("é", None), ("-", None)], "a string, b string")
    found = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [digest(x) for x in ("-2:ab", "0:2:ab", "1:a1:b", "2:é-", "1:--")]
