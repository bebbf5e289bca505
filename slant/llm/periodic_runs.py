"""Stretches of words that repeat with a fixed period, such as a line pasted
over and over.

A run is a stretch of words with smallest period q that is at least
``shortest`` words and three periods long and that no neighbouring word
extends.  Every run of period q holds, near its beginning, a whole block of
``2**k <= q`` words starting at a multiple of ``2**k``, and that block occurs
again q words on.  So for each such block its next occurrences in the
neighbouring window are looked up: a wavelet tree over the suffix array gives
the smallest ones at or after a place.  Occurrences so close together form
an arithmetic progression, whose members are the candidate periods.  Each
candidate is then extended to both sides as far as words agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from slant.llm.textbytes import mix, runs, span_hashes, text_parts

_SOLID = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_RESULT = "struct<runs:array<struct<start:int,length:int,period:int>>,n_words:int,collapsed:string>"


class WaveletTree:
    """Counts and order statistics over any part of a list of numbers."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.size).bit_length())):
            low = (values >> bit) & 1 == 0
            self.levels.append((bit, np.append(0, np.cumsum(low)).astype(np.int32)))
            values = np.concatenate([values[low], values[~low]])

    def below(self, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the values in ``[lo, hi)`` are smaller than ``limit``."""
        found = np.zeros(lo.size, dtype=np.int64)
        for bit, low in self.levels:
            a, b = low[lo], low[hi]
            high = (limit >> bit) & 1 == 1
            found += np.where(high, b - a, 0)
            lo, hi = np.where(high, lo - a + low[-1], a), np.where(high, hi - b + low[-1], b)
        return found

    def nth(self, lo: np.ndarray, hi: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The ``n``-th smallest value in ``[lo, hi)``, counted from 0."""
        value = np.zeros(lo.size, dtype=np.int64)
        for bit, low in self.levels:
            a, b = low[lo], low[hi]
            high = n >= b - a
            n = np.where(high, n - (b - a), n)
            value += high.astype(np.int64) << bit
            lo, hi = np.where(high, lo - a + low[-1], a), np.where(high, hi - b + low[-1], b)
        return value


def dyadic_ranks(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all blocks of 1, 2, 4, ... words, and the suffix array.

    Blocks of equal words have equal ranks: the place of the first suffix
    that begins with them in the suffix array.  The last word must be unique.
    """
    place = np.arange(words.size)
    ranks, key = [], words
    while True:
        order = np.argsort(key, kind="stable")
        new = np.append(True, np.diff(key[order]) != 0)
        rank = np.empty(words.size, dtype=np.int32)
        rank[order] = np.maximum.accumulate(np.where(new, place, 0))
        ranks.append(rank)
        if new.all():
            return ranks, order
        ahead = np.zeros(words.size, dtype=np.int64)
        size = 1 << (len(ranks) - 1)
        ahead[:-size] = rank[size:]
        key = rank.astype(np.int64) * words.size + ahead


def _agreeing(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from ``a`` and ``b > a`` on, or before them."""
    total = np.zeros(a.size, dtype=np.int64)
    for k in reversed(range(len(ranks))):
        size = 1 << k
        x, y = (a - total - size, b - total - size) if back else (a + total, b + total)
        same = (x >= 0) & (ranks[k][np.maximum(x, 0)] == ranks[k][np.maximum(y, 0)])
        total += same.astype(np.int64) << k
    return total


def _candidates(
    ranks: list[np.ndarray], suffixes: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks, and the distances at which each occurs again."""
    tree = WaveletTree(suffixes)
    places, distances = [], []
    for k in range(least.bit_length() - 1, len(ranks)):
        size = 1 << k
        block = np.arange(0, suffixes.size, size)
        rank = ranks[k][suffixes]
        lo = ranks[k][block].astype(np.int64)
        hi = np.searchsorted(rank, lo, side="right")
        block, lo, hi = (x[hi - lo > 1] for x in (block, lo, hi))
        # Shorter periods than the smallest block are looked for with that one.
        for near in (1, size) if size == least else (size,):
            begin, end = block + near, block + (2 * size if near == size else size)
            a = tree.below(lo, hi, np.minimum(begin, suffixes.size))
            b = tree.below(lo, hi, np.minimum(end, suffixes.size))
            some = b > a
            count = (b - a)[some]
            first = tree.nth(lo[some], hi[some], a[some])
            step = tree.nth(lo[some], hi[some], np.minimum(a + 1, b - 1)[some]) - first
            turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(block[some], count)
            places.append(at)
            distances.append(np.repeat(first, count) + np.repeat(step, count) * turn - at)
    return np.concatenate(places or [suffixes[:0]]), np.concatenate(distances or [suffixes[:0]])


def find_runs(words: np.ndarray, shortest: int = 24) -> np.ndarray:
    """All runs of a list of word numbers as rows of (start, length, period).

    Word numbers that occur once end every run, so several texts may follow
    each other with such a number behind each, the last one included.
    ``shortest`` must be 3 or more.
    """
    ranks, suffixes = dyadic_ranks(words)
    at, period = _candidates(ranks, suffixes, 1 << ((shortest // 3).bit_length() - 1))
    start = at - _agreeing(ranks, at, at + period, back=True)
    length = at + period + _agreeing(ranks, at, at + period, back=False) - start
    found = np.stack([start, length, period], axis=1)[length >= np.maximum(shortest, 3 * period)]
    # Multiples of a period give the same stretch again; the smallest comes first.
    found = found[np.lexsort(found.T[::-1])]
    new = np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))[: len(found)]
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _suspects(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Texts in which some ``size`` words in a row occur twice; only they can
    hold a run."""
    text = np.repeat(np.arange(first.size - 1), np.diff(first))
    block, width = hashes.copy(), 1
    while width < size:
        block[:-width] = mix(block[:-width] ^ mix(block[width:]))
        width *= 2
    whole = np.arange(hashes.size) + size <= np.repeat(first[1:], np.diff(first))
    block, text = mix(block[whole] + text[whole].astype(np.uint64)), text[whole]
    order = np.argsort(block)
    twice = np.flatnonzero(block[order][1:] == block[order][:-1])
    return np.unique(text[order[twice]])


def _runs_of_texts(hashes: np.ndarray, first: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, rows of start, length, period) of all runs; starts count the
    words of all texts."""
    none = np.zeros(0, dtype=np.int64), np.zeros((0, 3), dtype=np.int64)
    texts = _suspects(hashes, first, 1 << ((shortest // 3).bit_length() - 1))
    if not texts.size:
        return none
    size = first[texts + 1] - first[texts]
    begin = np.cumsum(size + 1) - size - 1
    turn = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    numbers = np.unique(hashes[np.repeat(first[texts], size) + turn], return_inverse=True)[1]
    words = np.empty(int((size + 1).sum()), dtype=np.int64)
    words[np.repeat(begin, size) + turn] = numbers
    words[begin + size] = numbers.size + np.arange(texts.size)
    found = find_runs(words, shortest)
    which = np.searchsorted(begin, found[:, 0], side="right") - 1
    found[:, 0] += (first[texts] - begin)[which]
    return texts[which], found


def _collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The texts' kept words, joined by one blank."""
    kept = np.flatnonzero(keep)
    border = np.searchsorted(kept, first)
    starts, ends = starts[kept], ends[kept] + 1
    ends[border[1:][np.diff(border) > 0] - 1] -= 1
    edge = np.zeros(data.size + 2, dtype=np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    held = np.cumsum(edge[: data.size], dtype=np.int8).astype(bool)
    out = np.where(_SOLID[data], data, np.uint8(32))[held]
    offsets = np.append(0, np.cumsum(ends - starts))[border]
    return pa.LargeStringArray.from_buffers(
        first.size - 1, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(out.tobytes())
    )


def repeated_words(text: Column, shortest: int = 24) -> Column:
    """The runs of each whole text, its number of words, and the text without
    their repeats.

    Words are what ASCII white space separates; they are numbered from 0 and
    equal only if all characters are.  ``runs`` come by start and period.
    ``collapsed`` holds the words, joined by one blank, that no run contains
    after its first period.  Null counts as an empty text, which has no words.
    A text takes some hundred bytes of memory per word.
    """

    @F.arrow_udf(_RESULT)
    def find(texts: pa.Array) -> pa.Array:
        counts, rows, sizes, collapsed = [np.zeros(1, dtype=np.int64)], [], [], []
        for data, at in text_parts(texts):
            starts, ends = runs(_SOLID[data], at)
            first = np.searchsorted(starts, at)
            which, found = _runs_of_texts(span_hashes(data, starts, ends), first, shortest)
            edge = np.zeros(starts.size + 1, dtype=np.int64)
            np.add.at(edge, found[:, 0] + found[:, 2], 1)
            np.add.at(edge, found[:, 0] + found[:, 1], -1)
            collapsed.append(_collapse(data, starts, ends, first, np.cumsum(edge[:-1]) == 0))
            found[:, 0] -= first[which]
            rows.append(found)
            sizes.append(np.diff(first))
            counts.append(counts[-1][-1] + np.cumsum(np.bincount(which, minlength=at.size - 1)))
        rows = np.concatenate([np.zeros((0, 3), dtype=np.int64), *rows]).astype(np.int32)
        items = pa.StructArray.from_arrays(
            [pa.array(np.ascontiguousarray(rows[:, i])) for i in range(3)], names=["start", "length", "period"]
        )
        whole = pa.concat_arrays(collapsed) if collapsed else pa.array([], pa.large_string())
        columns = [
            pa.ListArray.from_arrays(pa.array(np.concatenate(counts).astype(np.int32)), items),
            pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *sizes]).astype(np.int32)),
            whole.cast(pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, names=["runs", "n_words", "collapsed"])

    return find(F.coalesce(text, F.lit("")))
