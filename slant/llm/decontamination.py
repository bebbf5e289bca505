"""Find benchmark items that leaked into texts, also slightly edited ones.

A random walk over a passage's word pairs, which stays or steps on by a random
bit of the pair it stands on, turns few edits into few differing steps: after an
edit two walks soon meet again.  Passages that agree at a few sampled steps
are therefore likely close in edit distance.  Walks from every word of a text
are compared with those of the items, repeatedly with fresh bits, steps and
beginnings, and what agrees is verified by its true edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slant.llm.textbytes import mix, plain_text, shingles, text_buffer, text_parts, words
from slant.session import new_path, write_table

#: Share of an item's words that may be edited (inserted, removed, replaced).
EDITED = 0.2
#: Independent walks, and sampled steps of each.  An item of 10 words or more is
#: then found with a probability of over 0.95 with all those words edited.
REPEATS, SAMPLED = 40, 3
#: Shorter items are found only word for word.
LEAST_WORDS = 8
#: Steps have a bit each in a word's hash.
MOST_STEPS = 48
#: Items compared in one pass over the texts.
ITEMS_AT_ONCE = 20_000

_SPREAD = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Walk:
    """One kind of walk for items of similar length: where it looks, what the
    items show up to there, which show what, and the word of each it begins at."""

    bits: np.uint64
    steps: list[int]
    shown: list[np.ndarray]
    items: np.ndarray
    offsets: np.ndarray

    def follow(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts whose walk shows what an item shows, and what that is."""
        place, seen, step = starts, np.zeros(starts.size, dtype=np.uint64), 0
        for look, known in zip(self.steps, self.shown):
            place, step = _go(text, place, self.bits, step, look), look
            seen = (seen ^ text[place]) * _SPREAD
            near = np.minimum(np.searchsorted(known, seen), known.size - 1)
            keep = np.flatnonzero(known[near] == seen)
            starts, place, seen = starts[keep], place[keep], seen[keep]
        return starts, seen


def _go(text: np.ndarray, place: np.ndarray, bits: np.uint64, step: int, look: int) -> np.ndarray:
    """Where walks stand at step ``look`` that stood at ``place`` at ``step``."""
    for s in range(step, look):
        turn = mix(text[place] * bits) >> np.uint64(63 - s)
        place = place + (turn & np.uint64(1)).astype(np.int64)
    return place


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Each word with its next one, and room for walks beyond the end."""
    ahead = np.concatenate([hashes, np.zeros(MOST_STEPS + 1, dtype=np.uint64)])
    return mix(ahead[:-1] + _SPREAD * ahead[1:])


@dataclass(frozen=True)
class ItemIndex:
    """Benchmark items as word hashes with the walks that find them."""

    ids: list[int]
    words: list[np.ndarray]
    walks: list[Walk] = field(default_factory=list)
    #: By number of words: the hash of all words of each shorter item, and its id.
    short: dict[int, dict[int, list[int]]] = field(default_factory=dict)
    begins: np.ndarray = field(default_factory=lambda: np.zeros(1 << 20, dtype=bool))

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> "ItemIndex":
        """Index items by their texts, given as :func:`plain_text` makes them."""
        _, _, hashes, first = words(*text_buffer(pa.array(texts, pa.string())))
        held = [hashes[a:b] for a, b in zip(first, first[1:])]
        kept = [i for i, w in enumerate(held) if w.size >= LEAST_WORDS]
        index = cls([ids[i] for i in kept], [held[i] for i in kept])
        for item, w in zip(ids, held):
            if 0 < w.size < LEAST_WORDS:
                whole = int(shingles(w, np.array([0, w.size]), w.size)[0][0])
                index.short.setdefault(w.size, {}).setdefault(whole, []).append(item)
        size = np.array([w.size for w in index.words], dtype=np.int64)
        random = np.random.default_rng(11)
        for least in LEAST_WORDS * 2 ** np.arange(20):
            own = np.flatnonzero((size >= least) & (size < 2 * least))
            # The longest walks meet the most edits.
            repeats = 2 * REPEATS if least > MOST_STEPS else REPEATS
            for repeat in range(repeats if own.size else 0):
                # Beginnings lie all over an item, as edits may crowd in one part of
                # it; a walk takes half as many words as steps, seldom more than 5/8.
                span = min(int(least), MOST_STEPS)
                offsets = (size[own] - 5 * span // 8) * repeat // (repeats - 1)
                index.walks.append(index._walk(own, offsets, span, random))
        return index

    def _walk(self, own: np.ndarray, offsets: np.ndarray, span: int, random: np.random.Generator) -> Walk:
        steps = [0, *sorted(random.choice(np.arange(1, span), SAMPLED - 1, replace=False).tolist())]
        bits = np.uint64(random.integers(1, 2**63)) | np.uint64(1)
        text = [_pairs(self.words[i][offset:]) for i, offset in zip(own, offsets)]
        place = np.cumsum([0, *(t.size for t in text[:-1])])
        text, seen, step, shown = np.concatenate(text), np.zeros(own.size, np.uint64), 0, []
        self.begins[text[place] >> np.uint64(44)] = True
        for look in steps:
            place, step = _go(text, place, bits, step, look), look
            seen = (seen ^ text[place]) * _SPREAD
            shown.append(np.sort(seen))
        order = np.argsort(seen, kind="stable")
        return Walk(bits, steps, shown, own[order], offsets[order])

    def find(self, data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item id, first byte, edits): the first close match of each
        item in each text."""
        begin, _, hashes, first = words(data, at)
        if not hashes.size:
            return
        for size, known in self.short.items():
            grams, first_gram = shingles(hashes, first, size)
            places = np.flatnonzero(np.isin(grams, np.array(list(known), dtype=np.uint64)))
            text = np.searchsorted(first_gram, places, side="right") - 1
            _, once = np.unique(np.stack([text.astype(np.uint64), grams[places]]), axis=1, return_index=True)
            for i, place in zip(text[once].tolist(), places[once].tolist()):
                for item in known[int(grams[place])]:
                    yield i, item, int(begin[first[i] + place - first_gram[i]]), 0
        if not self.walks:
            return
        pairs = _pairs(hashes)
        found = []
        begins = np.flatnonzero(self.begins[pairs[: hashes.size] >> np.uint64(44)])
        for walk in self.walks:
            starts, seen = walk.follow(pairs, begins)
            left = np.searchsorted(walk.shown[-1], seen)
            count = np.searchsorted(walk.shown[-1], seen, side="right") - left
            which = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            # A passage that lost its first words may begin with the text.
            own = first[np.searchsorted(first, starts, side="right") - 1]
            which += np.repeat(left, count)
            starts = np.maximum(np.repeat(starts, count) - walk.offsets[which], np.repeat(own, count))
            found.append(np.stack([starts, walk.items[which]], axis=1))
        near = np.unique(np.concatenate(found), axis=0)
        text = np.searchsorted(first, near[:, 0], side="right") - 1
        done = set()
        for i, place, item in zip(text.tolist(), near[:, 0].tolist(), near[:, 1].tolist()):
            if (i, item) in done:
                continue
            wanted = self.words[item]
            slack = int(EDITED * wanted.size)
            a, b = max(int(first[i]), place - slack), min(int(first[i + 1]), place + wanted.size + slack)
            edits, end = closest(wanted.tolist(), hashes[a:b].tolist())
            if edits <= slack:
                done.add((i, item))
                _, back = closest(wanted[::-1].tolist(), hashes[a : a + end][::-1].tolist())
                yield i, self.ids[item], int(begin[a + end - back]), edits


def closest(wanted: list[int], text: list[int]) -> tuple[int, int]:
    """Least edits between ``wanted`` and any stretch of ``text``, and the end
    of the first such stretch; a column of the table is one long integer."""
    holds: dict[int, int] = {}
    for i, word in enumerate(wanted):
        holds[word] = holds.get(word, 0) | 1 << i
    full, last = (1 << len(wanted)) - 1, 1 << (len(wanted) - 1)
    up, down, edits, best, end = full, 0, len(wanted), len(wanted), 0
    for place, word in enumerate(text, 1):
        same = holds.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up) & full, up & across
        edits += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(same | down | more) & full, more & (same | down)
        if edits < best:
            best, end = edits, place
    return best, end


def item_indexes(items: DataFrame, blocks: int, key: str = "item_id", text: str = "text") -> Iterator[ItemIndex]:
    """Indexes of all items, one for each of ``blocks`` parts of them."""
    # Items of many copies are one item; blocks are split by a hash of the key.
    rows = items.select(F.col(key).cast("long").alias("id"), plain_text(F.col(text)).alias("text"))
    rows = rows.where("id is not null").distinct()
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        yield ItemIndex.of([r[0] for r in part], [r[1] for r in part])


def leaked_items(text: Column, index: ItemIndex) -> Column:
    """Items of ``index`` close to a passage of each whole text: an array of
    (item_id, start, edits), ``start`` counting characters.

    Null and empty texts hold none.
    """

    @F.arrow_udf("array<struct<item_id:bigint,start:int,edits:int>>")
    def find(texts: pa.Array) -> pa.Array:
        rows: list[tuple[int, int, int, int]] = []
        done = 0
        for data, at in text_parts(texts):
            for i, item, byte, edits in index.find(data, at):
                start = int(np.count_nonzero((data[at[i] : byte] & 0xC0) != 0x80))
                rows.append((done + i, item, start, edits))
            done += at.size - 1
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
        begin = np.searchsorted(table[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
        held = pa.StructArray.from_arrays(
            [pa.array(table[:, 1]), pa.array(table[:, 2].astype(np.int32)), pa.array(table[:, 3].astype(np.int32))],
            names=["item_id", "start", "edits"],
        )
        return pa.ListArray.from_arrays(pa.array(begin), held)

    return find(plain_text(text))


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with an array column ``leaks`` of the items each text holds.

    Every document stays; a column of that name is replaced.  The matches of
    each block of items are written before the next block is collected.
    """
    spark = docs.sparkSession
    blocks = 1 + items.count() // ITEMS_AT_ONCE
    if blocks == 1:
        return docs.withColumn("leaks", leaked_items(F.col("text"), next(item_indexes(items, blocks))))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = docs.select("text", digest.alias("digest"))
    parts = []
    for index in item_indexes(items, blocks):
        found = texts.select("digest", leaked_items(F.col("text"), index).alias("held")).where(F.size("held") > 0)
        parts.append(write_table(found.dropDuplicates(["digest"]), new_path(spark, "leaks")))
    found = reduce(DataFrame.unionAll, parts).groupBy("digest").agg(F.sort_array(F.flatten(F.collect_list("held"))).alias("held"))
    none = F.array().cast("array<struct<item_id:bigint,start:int,edits:int>>")
    joined = docs.select(F.struct("*").alias("row"), digest.alias("digest")).join(found, "digest", "left")
    kept = (F.col("row")[c].alias(c) for c in docs.columns if c != "leaks")
    return joined.select(*kept, F.coalesce("held", none).alias("leaks"))
