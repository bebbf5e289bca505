"""Find passages that repeat, exactly or nearly, in different documents.

The smallest hash among the 5-grams of a passage is its signature.  All
passages of a text whose signature comes from one place form a compact
window: they hold that place and end before a smaller hash on either side.
There are about two windows for each passage length of text, however many
passages they stand for.  Windows of two texts with one signature are laid on
each other, and where enough of them overlaps, the texts are compared.

Each window is compared with the first text of its signature only.  Where a
signature is common, as in a line that many texts hold, that text may hold it
in another context.  Passages with common signatures therefore get finer ones
too, from several grams each and from all grams together.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slant.llm.marks import marked
from slant.llm.textbytes import mix, plain_text, shingles, text_slices, words
from slant.session import Scratch

GRAM = 5
#: Least words of a passage, and the least share of its grams that agree.
LEAST_WORDS, THRESHOLD = 50, 0.8
#: Signatures of each passage.  One of them agrees with a probability of 0.998
#: if four grams in five do.
SIGNATURES = 4
#: Finer signatures of passages whose own are common, and the grams of each.
FINER, JOINED = 8, 3

_PLACE = np.uint64((1 << 28) - 1)
_BASE = 0x9E3779B97F4A7C15
_WINDOW = "signature long, doc long, centre int, begin int, end int"


def compact_windows(hashes: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(text, centre, begin, end) of the windows that hold ``least`` grams.

    ``first`` has each text's first gram (one more at the end); places count
    within a text, ``end`` exclusive.
    """
    texts = first.size - 1
    text = np.repeat(np.arange(texts), np.diff(first))
    # Zeros between the texts end every window; places make the hashes distinct.
    at = np.arange(hashes.size) + text + 1
    line = np.zeros(hashes.size + texts + 1, dtype=np.uint64)
    line[at] = (hashes | np.uint64(1 << 63)) & ~_PLACE | at.astype(np.uint64)
    longest = int(np.diff(first).max(initial=0))
    if longest < least:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    least_of = [line]  # the smallest of the next 1, 2, 4, ... places
    while 2 ** len(least_of) <= longest:
        step = 2 ** (len(least_of) - 1)
        least_of.append(np.minimum(least_of[-1][:-step], least_of[-1][step:]))
    top = least.bit_length() - 1
    ahead = least_of[top]
    smallest = np.minimum(ahead[: line.size - least + 1], ahead[least - 2**top :][: line.size - least + 1])
    centre = np.unique(smallest[smallest > 0] & _PLACE).astype(np.int64)
    own, begin, end = line[centre], centre.copy(), centre + 1
    for level in range(len(least_of) - 1, -1, -1):
        table, step = least_of[level], 2**level
        back = np.maximum(begin - step, 0)
        begin = np.where((begin >= step) & (table[np.minimum(back, table.size - 1)] > own), back, begin)
        end = np.where((end + step <= line.size) & (table[np.minimum(end, table.size - 1)] > own), end + step, end)
    text = np.searchsorted(first + np.arange(first.size), centre, side="right") - 1
    offset = first[text] + text + 1
    return text, centre - offset, begin - offset, end - offset


def _grams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, _, hashes, first = words(data, at)
    return shingles(hashes, first, GRAM)


def _drawn(grams: np.ndarray, k: int) -> np.ndarray:
    return mix(grams + np.uint64(k * _BASE % 2**64))


def _windows(texts: DataFrame, least: int) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, "text"):
            grams, first = _grams(data, at)
            for k in range(SIGNATURES):
                hashes = _drawn(grams, k)
                text, centre, begin, end = compact_windows(hashes, first, least)
                places = (pa.array(x.astype(np.int32)) for x in (centre, begin, end))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first[text] + centre].view(np.int64)), rows.column(0).take(pa.array(text)), *places],
                    names=["signature", "doc", "centre", "begin", "end"],
                )

    return texts.mapInArrow(each, _WINDOW)


def finer_signatures(grams: np.ndarray, starts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(signature, centre) of the passages of ``least`` grams at ``starts``."""
    place = np.arange(grams.size, dtype=np.uint64)
    step = 1 << (least.bit_length() - 1)
    for k in range(FINER):
        signature = np.zeros(starts.size, dtype=np.uint64)
        for j in range(JOINED):
            hashes = _drawn(grams, SIGNATURES + JOINED * k + j)
            line, width = hashes & ~_PLACE | place, 1
            while width < step:
                line = np.minimum(line[:-width], line[width:])
                width *= 2
            centre = (np.minimum(line[starts], line[starts + least - step]) & _PLACE).astype(np.int64)
            signature = mix(signature ^ hashes[centre])
        yield signature, centre


def whole_signatures(grams: np.ndarray, starts: np.ndarray, least: int) -> np.ndarray:
    """A hash of all grams of each passage of ``least`` grams at ``starts``."""
    power = np.cumprod(np.full(grams.size, _BASE, dtype=np.uint64))
    total = np.append(np.uint64(0), np.cumsum(grams * power))
    back = np.cumprod(np.full(grams.size, pow(_BASE, -1, 2**64), dtype=np.uint64))
    return mix((total[starts + least] - total[starts]) * back[starts])


def _finer_windows(texts: DataFrame, common: DataFrame, least: int) -> DataFrame:
    """Windows of finer signatures where the windows ``common`` lie."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, "text"):
            grams, first = _grams(data, at)
            lists = rows.column("windows")
            held, count = lists.flatten(), lists.value_lengths().to_numpy()
            centre, begin, end = (held.field(c).to_numpy().astype(np.int64) for c in ("centre", "begin", "end"))
            own, last = np.repeat(first[:-1], count), np.repeat(first[1:], count) - least + 1
            low = np.minimum(own + np.maximum(begin, centre - least + 1), np.maximum(last, own))
            high = np.maximum(np.minimum(own + np.minimum(centre, end - least) + 1, last), low)
            size = grams.size + 1
            crowd = np.cumsum(np.bincount(low, minlength=size) - np.bincount(high, minlength=size))
            # One signature in common is no sign of a repeat yet.
            starts = np.flatnonzero(crowd >= 2)
            if not starts.size:
                continue
            inside = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + least, minlength=size)[:size])
            places = np.flatnonzero(inside[:-1])
            part, at_part = grams[places], np.searchsorted(places, starts)
            text = np.searchsorted(first, starts, side="right") - 1
            found = [(s, places[c], starts, text) for s, c in finer_signatures(part, at_part, least)]
            # A repeat with a rare signature is compared by that one.
            full = crowd[starts] >= SIGNATURES
            found.append((whole_signatures(part, at_part[full], least), starts[full], starts[full], text[full]))
            for signature, centre, start, text in found:
                if not start.size:
                    continue
                new = (np.diff(signature) != 0) | (np.diff(start) != 1) | (np.diff(text) != 0) | (np.diff(centre) != 0)
                begins, ends = np.append(0, np.flatnonzero(new) + 1), np.append(np.flatnonzero(new), start.size - 1)
                text = text[begins]
                spans = (centre[begins], start[begins], start[ends] + least)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(signature[begins].view(np.int64)),
                        rows.column("doc").take(pa.array(text)),
                        *(pa.array((x - first[text]).astype(np.int32)) for x in spans),
                    ],
                    names=["signature", "doc", "centre", "begin", "end"],
                )

    lists = common.groupBy("doc").agg(F.collect_list(F.struct("centre", "begin", "end")).alias("windows"))
    texts = marked(texts, common, "doc").dropDuplicates(["doc"])
    return texts.join(lists, "doc").select("doc", "text", "windows").mapInArrow(each, _WINDOW)


def _shared(windows: DataFrame, scratch: Scratch) -> DataFrame:
    """The windows whose signature several documents have, with the first of
    these and whether more than two windows have it."""
    windows = scratch.write(windows)
    # Few signatures occur in several documents; only their windows go on.
    several = windows.groupBy("signature").agg(
        F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"), (F.count("*") > 2).alias("common")
    )
    # As a table of its own: Spark splits a frequent signature only where both sides are plain reads.
    several = scratch.write(several.where("first_doc < last_doc").drop("last_doc"))
    shared = scratch.write(windows.join(several, "signature"))
    scratch.drop(windows, several)
    return shared


def _links(shared: DataFrame, least: int, scratch: Scratch) -> DataFrame:
    """(doc, first_doc, ahead, begin, end): where windows overlap with that of
    the first document by ``least`` grams, and how far ahead of it they are."""
    firsts = shared.where("doc = first_doc").groupBy("signature").agg(
        F.min(F.struct("centre", "begin", "end")).alias("first")
    )
    shared = shared.where("doc != first_doc").join(scratch.write(firsts), "signature")
    low = F.greatest(F.col("begin") - F.col("centre"), F.col("first.begin") - F.col("first.centre"))
    high = F.least(F.col("end") - F.col("centre"), F.col("first.end") - F.col("first.centre"))
    return shared.where(high - low >= least).select(
        "doc",
        "first_doc",
        (F.col("centre") - F.col("first.centre")).alias("ahead"),
        (F.col("centre") + low).alias("begin"),
        (F.col("centre") + high).alias("end"),
    )


def _stretches(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``wanted`` stretches (doc, begin, end, first_doc, ahead, most) with
    their grams, of which 32 bits do for a comparison."""

    place = ["begin", "end", "first_doc", "ahead", "most"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, "text"):
            grams, first = _grams(data, at)
            short = (mix(grams) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            for i, stretches in enumerate(rows.column("stretches")):
                begin, end, *link = (stretches.values.field(c) for c in place)
                own = short[first[i] : first[i + 1]]
                cut = [own[a:b] for a, b in zip(begin.to_numpy(), end.to_numpy())]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(rows.column("doc")[i], len(cut)), begin, end, *link, pa.array(cut, pa.list_(pa.int32()))],
                    names=["doc", *place, "grams"],
                )

    # Lists of a bounded length, so that a text shared by many gets several rows.
    some = F.pmod(F.xxhash64(*place), 1 + F.floor(F.col("count") / 1000))
    wanted = wanted.join(wanted.groupBy("doc").count(), "doc").withColumn("some", some)
    lists = wanted.groupBy("doc", "some").agg(F.collect_list(F.struct(*place)).alias("stretches"))
    texts = marked(texts, wanted, "doc").dropDuplicates(["doc"])
    rows = texts.join(lists, "doc").select("doc", "text", "stretches")
    return rows.mapInArrow(each, "doc long, begin int, end int, first_doc long, ahead int, most int, grams array<int>")


def _places(x: np.ndarray, y: np.ndarray, shift: int, least: float) -> np.ndarray | None:
    """Where each gram of ``x`` is in ``y``, or -1: ``shift`` places on if it is
    there, else nearest to where the last gram that ``y`` holds once leads.
    None if ``y`` holds fewer than ``least`` of them."""
    here = np.arange(x.size)
    order = np.argsort(y, kind="stable")
    line = y[order]
    left, right = np.searchsorted(line, x), np.searchsorted(line, x, side="right")
    if np.count_nonzero(right > left) < least:
        return None
    once = np.flatnonzero(right - left == 1)
    ahead = np.append(order[left[once]] - once, shift)
    wanted = np.clip(here + ahead[np.searchsorted(once, here, side="right") - 1], 0, y.size)
    held = np.searchsorted(line, line) * (y.size + 1) + order
    after = np.searchsorted(held, left * (y.size + 1) + wanted)
    before = order[np.clip(after - 1, left, np.maximum(right - 1, left)).clip(max=y.size - 1)]
    after = order[np.clip(after, left, np.maximum(right - 1, left)).clip(max=y.size - 1)]
    near = np.where(abs(before - wanted) <= abs(after - wanted), before, after)
    same = np.clip(here + shift, 0, y.size - 1)
    return np.where(right == left, -1, np.where(y[same] == x, same, near))


def agreeing(x: np.ndarray, y: np.ndarray, shift: int, least: int) -> list[tuple[int, int, int]]:
    """(begin, end, begin in ``y``) of what agrees in two stretches of grams.

    That is all within ``least`` grams of ``x`` of which ``y`` holds the
    threshold's share, in a stretch of which they are that share too, from a
    gram held to a gram held.  Words may be missing on either side.
    """
    if min(x.size, y.size) < THRESHOLD * least or x.size < least:
        return []
    if 0 <= shift <= y.size - x.size and (y[shift : shift + x.size] == x).all():
        return [(0, x.size, shift)]
    place = _places(x, y, shift, THRESHOLD * least)
    if place is None:
        return []
    held = np.flatnonzero(place >= 0)
    starts = np.arange(x.size - least + 1)
    a, b = np.searchsorted(held, starts), np.searchsorted(held, starts + least)
    good = np.flatnonzero(b - a >= THRESHOLD * least)
    a, b = a[good], b[good]
    span = place[held[b - 1]] - place[held[a]] + 1
    good = good[(span > 0) & (b - a >= THRESHOLD * span)]
    change = np.bincount(good, minlength=x.size + 1) - np.bincount(good + least, minlength=x.size + 1)
    inside = np.append(False, np.cumsum(change) > 0)
    borders = np.flatnonzero(inside[1:] != inside[:-1])
    found = []
    for begin, end in zip(borders[::2], borders[1::2]):
        own = held[np.searchsorted(held, begin) : np.searchsorted(held, end)]
        found.append((int(own[0]), int(own[-1]) + 1, int(place[own[0]])))
    return found


def uncovered(rows: list[tuple[int, int, int]]) -> list[bool]:
    """Which (first_doc, begin, end) lie in no passage shared with a smaller
    first_doc; ``rows`` are sorted."""
    begins, ends, kept, same = [], [], [], []  # passages that lie in no other, by begin and so by end
    for k, (first_doc, begin, end) in enumerate(rows):
        at = bisect_right(begins, begin)
        kept.append(not at or ends[at - 1] < end)
        same.append((begin, end))
        if k + 1 < len(rows) and rows[k + 1][0] == first_doc:
            continue
        for begin, end in same:
            at = bisect_right(begins, begin)
            if not at or ends[at - 1] < end:
                low, high = bisect_left(begins, begin), bisect_right(ends, end)
                begins[low:high], ends[low:high] = [begin], [end]
        same = []
    return kept


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, start, n_words, first_doc_id, first_start) of repeated passages.

    Each passage of at least ``least_words`` words is linked to the document
    with the smallest doc_id found to share it, so a passage of many documents
    gives a row for each, not for each two.  Places count words.
    Null texts count as empty; rows that repeat a doc_id count as one document.
    """
    scratch = Scratch(docs.sparkSession, "windows")
    least = least_words - GRAM + 1
    slack = int((1 - THRESHOLD) * least)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), plain_text(F.col("text")).alias("text"))
    shared = _shared(_windows(texts, least), scratch)
    finer = _shared(_finer_windows(texts, shared.where("common"), least), scratch)
    # All that two texts share at neighbouring distances is compared at once:
    # each word inserted or removed changes the distance.
    links = _links(shared, least, scratch).unionAll(_links(finer, least, scratch)).groupBy("doc", "first_doc", "ahead").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end")
    )
    by_distance = Window.partitionBy("doc", "first_doc").orderBy("ahead")
    far = F.coalesce(F.col("ahead") - F.lag("ahead").over(by_distance) > slack, F.lit(False)).cast("int")
    links = links.withColumn("far", far).withColumn("group", F.sum("far").over(by_distance))
    links = links.groupBy("doc", "first_doc", "group").agg(
        F.greatest(F.min("begin") - slack, F.lit(0)).alias("begin"),
        (F.max("end") + slack).alias("end"),
        F.min("ahead").alias("ahead"),
        F.max("ahead").alias("most"),
    )
    links = scratch.write(links.select("doc", "begin", "end", "first_doc", "ahead", "most"))
    scratch.drop_others(links)
    in_first = [
        F.greatest(F.col("begin") - F.col("most") - slack, F.lit(0)).alias("first_begin"),
        (F.col("end") - F.col("ahead") + slack).alias("first_end"),
    ]
    none = [F.lit(None).cast(kind) for kind in ("long", "int", "int")]
    firsts = links.select("first_doc", *in_first).distinct().select("*", *none)
    cut = scratch.write(_stretches(texts, links.unionAll(firsts)))
    first = cut.where("first_doc is null").select(*(F.col(c).alias(f"first_{c}") for c in ("doc", "begin", "end", "grams")))

    @F.arrow_udf("array<struct<begin:int,end:int,first:int>>")
    def compare(a: pa.Array, b: pa.Array, shift: pa.Array) -> pa.Array:
        found = [
            [dict(zip(("begin", "end", "first"), part)) for part in agreeing(x.values.to_numpy(), y.values.to_numpy(), s, least)]
            for x, y, s in zip(a, b, shift.to_pylist())
        ]
        return pa.array(found, pa.list_(pa.struct([(c, pa.int32()) for c in ("begin", "end", "first")])))

    pairs = cut.where("first_doc is not null").select("doc", "begin", "ahead", "first_doc", *in_first, "grams")
    shift = F.col("begin") - F.col("ahead") - F.col("first_begin")
    found = pairs.join(first, ["first_doc", "first_begin", "first_end"]).select(
        "doc", "begin", "first_doc", "first_begin", F.explode(compare("grams", "first_grams", shift)).alias("part")
    )
    n_words = F.col("part.end") - F.col("part.begin") + GRAM - 1
    start = F.col("begin") + F.col("part.begin")
    row = F.struct(
        F.col("first_doc").alias("first_doc_id"),
        start.alias("start"),
        (start + n_words).alias("end"),
        (F.col("first_begin") + F.col("part.first")).alias("first_start"),
    )
    lists = found.where(n_words >= least_words).groupBy("doc").agg(F.sort_array(F.collect_list(row)).alias("rows"))

    @F.arrow_udf("array<boolean>")
    def keep(lists: pa.Array) -> pa.Array:
        columns = ("first_doc_id", "start", "end")
        rows = (zip(*(x.values.field(c).to_pylist() for c in columns)) for x in lists)
        return pa.array([uncovered(list(r)) for r in rows], pa.list_(pa.bool_()))

    kept = lists.withColumn("kept", keep("rows")).select("doc", F.explode(F.arrays_zip("rows", "kept")).alias("row"))
    return kept.where("row.kept").select(
        F.col("doc").alias("doc_id"),
        F.col("row.rows.start").alias("start"),
        (F.col("row.rows.end") - F.col("row.rows.start")).alias("n_words"),
        F.col("row.rows.first_doc_id").alias("first_doc_id"),
        F.col("row.rows.first_start").alias("first_start"),
    )
