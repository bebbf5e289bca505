"""Fingerprints of equal, edited and unrelated texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from slant.llm import fingerprints
from slant.llm.fingerprints import DIGITS, PART, WALKS, fingerprint, likeness, near_texts
from slant.llm.textbytes import text_buffer
from tests.llm.test_operators import sentence


def plain_walk(text: str, walk: int) -> list[int]:
    """The step at which a walk leaves each character of a short text."""
    waits = fingerprints._waits().reshape(WALKS, -1, fingerprints._KINDS) // fingerprints._KINDS
    step, left = 0, []
    for char in text:
        kind = ((ord(char) * 0x9E3779B1) & 0xFFFFFFFF) >> 26
        step += int(waits[walk, step, kind])
        left.append(step)
    return left


def test_walks_equal_single_steps():
    texts = ["a", "some words of a text", "x" * 300]
    kinds = [((ord(c) * 0x9E3779B1) & 0xFFFFFFFF) >> 26 for t in texts for c in t]
    size = np.array([300, 20, 1])
    walks = fingerprints._Walks(np.array(kinds, dtype=np.int32), np.array([21, 1, 0]), size)
    for part, text in enumerate(reversed(texts)):
        for walk in range(WALKS):
            chars = np.arange(len(text))
            assert walks.leaves(part, walk, chars).tolist() == plain_walk(text, walk)
            shown = walks.shown(np.full(9, part), walk, np.arange(9))
            expected = [min(np.searchsorted(plain_walk(text, walk), s, side="right"), len(text) - 1) for s in range(9)]
            assert shown.tolist() == expected


def test_fingerprints_do_not_depend_on_other_texts():
    texts = ["", "é", "字", "a b", " ".join(sentence(1, 90)), "x" * (PART + 1), " ".join(sentence(2, 9000))]
    together = fingerprints._digits(*text_buffer(pa.array(texts)))
    for i, text in enumerate(texts[1:], 1):
        assert (fingerprints._digits(*text_buffer(pa.array([text])))[0] == together[i]).all()


def test_likeness_follows_edits(spark):
    rows = []
    for i in range(60):
        words = sentence(i, 200)
        edited = [*words[:90], "inserted", *words[90:]]
        half = words[:100] + sentence(i + 1000, 100)
        rows.append((i, *(" ".join(w) for w in (words, edited, half, sentence(i + 2000, 200)))))
    texts = spark.createDataFrame(rows, "id long, text string, edited string, half string, other string")
    mark = lambda c: fingerprint(F.col(c)).alias(c)
    prints = texts.select(*map(mark, ["text", "edited", "half", "other"]))
    near = prints.select(*(likeness(F.col("text"), F.col(c)).alias(c) for c in prints.columns)).toPandas()
    assert (near.text == 1).all() and prints.where(F.length("text") != DIGITS).count() == 0
    assert near.edited.mean() > near.half.mean() + 0.1 and 0.5 < near.half.mean() < 0.7 and near.other.mean() < 0.1
    assert (near.half > near.other).all()


def test_nulls_and_empty_texts(spark):
    rows = spark.createDataFrame([(None, None), ("", None), ("", "a"), (None, "a b"), ("a", "a")], "a string, b string")
    near = rows.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near"))
    assert [r.near for r in near.collect()] == [1, 1, 0, 0, 1]
    assert near.where("false").count() == 0


def test_near_texts_are_found(spark):
    texts = [" ".join(sentence(i, 150)) for i in range(40)]
    known = [*texts, texts[3], texts[3], None, ""]
    asked = [texts[3], texts[7] + " and more", "nothing of the kind", None]
    table = lambda rows: spark.createDataFrame([(t,) for t in rows], "text string").select(
        "text", fingerprint(F.col("text")).alias("fingerprint")
    )
    rows, queries = table(known), table(asked[:3])
    found = near_texts(queries, rows).join(rows, "fingerprint").join(
        queries.select(F.col("fingerprint").alias("query"), F.col("text").alias("asked")), "query"
    )
    pairs = sorted((r.asked, r.text) for r in found.collect())
    assert pairs == sorted([(texts[3], texts[3])] * 3 + [(asked[1], texts[7])])
