"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slant.llm.jobs import repeated_word_runs
from slant.llm.periodic_runs import WaveletTree, find_runs, repeated_words


def plain_runs(words: list, shortest: int = 24) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - i
            if end > i and length >= max(shortest, 3 * period):
                found.setdefault((i, length), period)
            i = end + 1
    return sorted(((start, n, p) for (start, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(seed: int) -> list[int]:
    """Stretches that repeat, one after the other and within each other."""
    pick, words = random.Random(seed), []
    while len(words) < 150:
        part = [pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(pick.randint(1, 20))]
        words += (part * pick.randint(1, 9))[: pick.randint(1, 100)]
        words += words if pick.random() < 0.2 else []
    return words[:400]


@pytest.mark.parametrize("shortest", [3, 6, 13, 24, 50])
def test_runs_equal_a_search_over_all_periods(shortest):
    for seed in range(150):
        words = made_up_words(seed)
        found = find_runs(np.array([*words, 99]), shortest)
        assert [tuple(r) for r in found.tolist()] == plain_runs(words, shortest)


def test_wavelet_tree_counts_and_orders():
    values = np.random.default_rng(1).permutation(77)
    tree = WaveletTree(values)
    lo, hi = np.array([0, 5, 30]), np.array([77, 40, 31])
    assert tree.below(lo, hi, np.array([77, 20, 0])).tolist() == [77, int((values[5:40] < 20).sum()), 0]
    assert tree.nth(lo, hi, np.array([76, 3, 0])).tolist() == [76, sorted(values[5:40])[3], values[30]]


def test_repeats_are_collapsed(spark):
    line = "the same line again and again "
    texts = [None, "", " \t", "one", line * 2, line * 9 + "end", "start\n" + line * 9, "a " * 24, "a " * 23, "é " * 30000]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r.found for r in rows.select("doc_id", repeated_words(F.col("text")).alias("found")).collect()}
    runs = lambda i: [tuple(r) for r in found[i].runs]
    assert [found[i].collapsed for i in range(5)] == ["", "", "", "one", (line * 2).strip()]
    assert runs(5) == [(0, 54, 6)] and found[5].collapsed == line + "end"
    assert runs(6) == [(1, 54, 6)] and found[6].collapsed == "start " + line.strip()
    assert runs(7) == [(0, 24, 1)] and found[7].collapsed == "a"
    assert runs(8) == [] and found[8].n_words == 23
    assert runs(9) == [(0, 30000, 1)] and found[9].collapsed == "é"


def test_run_with_most_periods(spark):
    text = " ".join(["a b c d e f g h"] * 3 + ["x"] * 24 + ["-"] + ["y"] * 24)
    rows = spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string")
    found = repeated_word_runs(rows).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in found if r.doc_id == 1] == [
        (3, 24, 24, 1, 24000)
    ] * 2
    assert [(r.n_runs, r.start) for r in found if r.doc_id == 2] == [(0, None)]
    assert repeated_word_runs(rows.where("false")).count() == 0
