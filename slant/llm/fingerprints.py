"""Short fingerprints of whole texts that agree in proportion to the texts.

Shared random walks turn edit distance into Hamming distance: a walk shows
the character it stands on at each step, and a random bit of that step and
character decides whether it moves on.  Two walks that an edit has set apart
meet again soon and then show the same characters at the same steps.  Each
digit of a fingerprint is taken from one random step.  Fingerprints are
compared in bands of a few digits first; those that share a band are then
verified by all digits.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slant.llm.textbytes import mix, text_parts
from slant.session import new_path, write_table

WALKS, DIGITS, BAND = 4, 128, 3

#: Characters after which walks begin anew, so that long texts take no longer.
PART = 2048

#: Steps that a part's walk never comes near: it takes about two for each character.
_STEPS, _KINDS = 4 * PART, 64

_HEX = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)


@cache
def _waits() -> np.ndarray:
    """Steps that a walk spends on a character, by walk, step and kind of
    character, in units of ``_KINDS``."""
    moves = np.random.default_rng(5).integers(0, 2, (WALKS, _STEPS, _KINDS), dtype=np.int8)
    wait = np.ones(moves.shape, dtype=np.int32)
    for step in reversed(range(_STEPS - 1)):
        wait[:, step] += np.where(moves[:, step], 0, wait[:, step + 1])
    return (wait * _KINDS).ravel()


@cache
def _places() -> np.ndarray:
    """For each digit, steps in rising order; a text uses the last one it reaches.

    That step is spread evenly over texts of any length, and two texts use
    the same one as often as their lengths agree.
    """
    chance = np.random.default_rng(6).random((DIGITS, 64))
    steps = np.zeros((DIGITS, 65))
    for i in range(64):
        steps[:, i + 1] = np.maximum(steps[:, i] + 1, np.ceil((steps[:, i] + 1) / chance[:, i]) - 1)
    return np.minimum(steps, 2.0**60).astype(np.int64)


def _characters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character, and where each text's characters begin."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[starts].astype(np.uint32)
    wide = np.flatnonzero(codes >= 0xC0)
    for k in range(1, 4):
        wide = wide[starts[wide] + k < data.size]
        byte = data[starts[wide] + k]
        wide, byte = wide[byte & 0xC0 == 0x80], byte[byte & 0xC0 == 0x80]
        codes[wide] = (codes[wide] << 8) + byte
    return codes, np.searchsorted(starts, at)


class _Walks:
    """All walks over all parts of the texts, made at the same time.

    ``begin`` and ``size`` give the parts' characters, longest part first.
    """

    def __init__(self, kinds: np.ndarray, begin: np.ndarray, size: np.ndarray):
        self.size = size
        active = np.searchsorted(-size, -np.arange(size[0]), side="left")
        self.row = np.append(0, np.cumsum(active)) * WALKS
        turn = np.repeat(np.arange(active.size), active)
        part = np.arange(turn.size) - np.repeat(np.cumsum(active) - active, active)
        kind = np.repeat(kinds[begin[part] + turn], WALKS)
        waits, self.left = _waits(), np.empty(kind.size, dtype=np.int32)
        first = np.arange(WALKS, dtype=np.int32) * (_STEPS * _KINDS)
        now, wait = np.tile(first, size.size), np.empty(size.size * WALKS, dtype=np.int32)
        for a, b in zip(self.row.tolist(), self.row[1:].tolist()):
            here = now[: b - a]
            waits.take(here + kind[a:b], out=wait[: b - a], mode="clip")
            here += wait[: b - a]
            self.left[a:b] = here

    def leaves(self, part: np.ndarray, walk: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The step at which a walk leaves the ``char``-th character of a part."""
        return self.left[self.row[char] + part * WALKS + walk] // _KINDS - walk * _STEPS

    def shown(self, part: np.ndarray, walk: np.ndarray, step: np.ndarray) -> np.ndarray:
        """The character on which a walk stands at a step, the last one if it has ended."""
        low, high = np.zeros(part.shape, dtype=np.int64), np.broadcast_to(self.size[part] - 1, part.shape).copy()
        while (low < high).any():
            middle = (low + high) // 2
            on = self.leaves(part, walk, middle) > step
            low, high = np.where(on, low, np.minimum(middle + 1, high)), np.where(on, middle, high)
        return low


def _digits(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of digits below 16 for each text; those of empty texts don't matter."""
    codes, first = _characters(data, at)
    count = np.diff(first)
    out = np.zeros((count.size, DIGITS), dtype=np.uint8)
    some = np.flatnonzero(count)
    if not some.size:
        return out
    parts = -(-count[some] // PART)
    before = np.cumsum(parts) - parts
    begin = np.repeat(first[some], parts) + (np.arange(parts.sum()) - np.repeat(before, parts)) * PART
    size = np.minimum(PART, np.repeat(first[some + 1], parts) - begin)
    order = np.argsort(-size, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(order.size)
    kinds = ((codes * np.uint32(0x9E3779B1)) >> np.uint32(26)).astype(np.int32)
    walks = _Walks(kinds, begin[order], size[order])
    walk, digits = np.arange(DIGITS) % WALKS, np.arange(DIGITS)
    # A full part counts as two steps for each character.
    span, last = 2 * PART, before + parts - 1
    ends = walks.leaves(rank[last][:, None], np.arange(WALKS), size[last][:, None] - 1)
    steps = ((parts - 1) * span)[:, None] + np.minimum(ends, span)
    place = np.empty((some.size, DIGITS), dtype=np.int64)
    for d in range(DIGITS):
        place[:, d] = _places()[d][np.searchsorted(_places()[d], steps[:, walk[d]]) - 1]
    part = before[:, None] + place // span
    char = begin[part] + walks.shown(rank[part], walk, place % span)
    seen = mix(codes[char].astype(np.uint64) ^ mix((place * DIGITS + digits).astype(np.uint64)))
    out[some] = (seen >> np.uint64(60)).astype(np.uint8)
    return out


def fingerprint(text: Column) -> Column:
    """A fingerprint of each whole text: 128 hexadecimal digits.

    Equal texts have equal ones.  Empty texts and nulls have an empty one.
    """

    @F.arrow_udf("string")
    def each(texts: pa.Array) -> pa.Array:
        done = [pa.array([], pa.string())]
        for data, at in text_parts(texts):
            digits = _HEX[_digits(data, at)][np.diff(at) > 0]
            offsets = np.append(0, np.cumsum((np.diff(at) > 0) * DIGITS)).astype(np.int32)
            done.append(
                pa.StringArray.from_buffers(at.size - 1, pa.py_buffer(offsets.tobytes()), pa.py_buffer(digits.tobytes()))
            )
        return pa.concat_arrays(done)

    return each(F.coalesce(text, F.lit("")))


def bands(fingerprint: Column) -> Column:
    """The bands of a fingerprint, each with its place in front."""
    starts = F.sequence(F.lit(1), F.lit(DIGITS - BAND + 1), F.lit(BAND))
    cut = F.transform(starts, lambda i: F.concat_ws(":", i, F.substring(fingerprint, i, F.lit(BAND))))
    return F.when(fingerprint == "", F.array(F.lit(""))).otherwise(cut)


def likeness(a: Column, b: Column) -> Column:
    """The share of digits in which two fingerprints agree, from 0 to 1.

    It is 0 if they share no band, or if only one text is empty.  A null on
    either side counts as the fingerprint of an empty text.
    """

    @F.arrow_udf("double")
    def each(left: pa.Array, right: pa.Array) -> pa.Array:
        filled = [np.array(x.to_pylist(), dtype=f"S{DIGITS}") for x in (left, right)]
        x, y = (f.view(np.uint8).reshape(len(f), DIGITS) for f in filled)
        same = x == y
        whole = same[:, : DIGITS - DIGITS % BAND].reshape(len(same), -1, BAND).all(axis=2).any(axis=1)
        return pa.array(np.where(whole, same.mean(axis=1), 0.0))

    return each(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))


def near_texts(queries: DataFrame, rows: DataFrame, least: float = 0.6) -> DataFrame:
    """For each fingerprint in ``queries``, those in ``rows`` that are alike.

    Both have a column ``fingerprint``.  Returns one row (query, fingerprint,
    likeness) for each pair of distinct fingerprints that share a band and
    are alike by ``least`` or more.  Copies of a text share a fingerprint and
    cost nothing more; a join on it gives all their rows.  Nulls are left out.
    """
    spark = rows.sparkSession
    each = lambda df, name: df.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
    left = each(queries, "query").withColumn("band", F.explode(bands(F.col("query"))))
    right = each(rows, "fingerprint").withColumn("band", F.explode(bands(F.col("fingerprint"))))
    # Spark splits a frequent band only where both sides are plain reads.
    left, right = (write_table(df, new_path(spark, "bands")) for df in (left, right))
    pairs = left.join(right, "band").select("query", "fingerprint").distinct()
    return pairs.withColumn("likeness", likeness(F.col("query"), F.col("fingerprint"))).where(F.col("likeness") >= least)
