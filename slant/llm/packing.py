"""Pack tokenised documents into as few fixed-capacity sequences as possible.

How full sequences get depends only on how many pieces there are of each
length.  The plan is therefore made from that histogram, which has at most
``capacity`` rows however large the corpus is, and every piece then finds
its place from its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slant.llm.textbytes import text_slices
from slant.llm.tokens import encoder
from slant.session import new_path, write_table

#: Pieces ranked in one group; more groups are used for more pieces.
RANKED_TOGETHER = 250_000


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Token ids of each document, cut where it exceeds ``capacity``.

    A document's ids end with ``end_id``.  A longer document becomes pieces
    of ``capacity`` ids, of which the first may be shorter.  Returns the key,
    piece (from 0), start (ids of the document before the piece), length and
    ids (little-endian unsigned 32-bit integers).  A null or empty text is
    the end id alone; every row counts, repeated ones too.
    """
    kind = docs.schema[key].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for rows, data, at in text_slices(batches, "text"):
            ids, begin = encode(data, at)
            ids = np.insert(ids, begin[1:], end_id)
            begin = begin + np.arange(begin.size)
            size = np.diff(begin)
            pieces = -(-size // capacity)
            doc = np.repeat(np.arange(size.size), pieces)
            piece = np.arange(doc.size) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = size - (pieces - 1) * capacity
            start = np.where(piece > 0, short[doc] + (piece - 1) * capacity, 0)
            border = np.append(begin[doc] + start, begin[-1])
            blobs = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(),
                doc.size,
                [None, pa.py_buffer(border * 4), pa.py_buffer(ids.astype("<u4"))],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(np.diff(border)),
                    blobs.cast(pa.binary()),
                ],
                names=[key, "piece", "start", "length", "ids"],
            )

    columns = docs.select(F.col(key), F.col(text).alias("text"))
    schema = f"`{key}` {kind.simpleString()}, piece int, start long, length long, ids binary"
    return columns.mapInArrow(cut, schema)


def packing_plan(
    histogram: dict[int, int], capacity: int
) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Lengths above a third of the capacity fit at most twice into a sequence:
    from the longest down, each is matched with the longest partner that
    fits.  Shorter ones then go, longest first, into the smallest gap that
    takes them.  Equal sequences are handled as one group, so the work
    depends on the number of lengths, not of pieces.

    Returns rows (length, first_rank, n_pieces, first_sequence,
    per_sequence, offset): these ranks of that length fill sequences one
    after the other, ``per_sequence`` in each, from ``offset`` on.
    """
    left = {n: c for n, c in histogram.items() if c > 0}
    placed = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences
    opened = 0

    def place(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        plan.append((length, placed[length], count, sequence, each, offset))
        placed[length] += count
        left[length] -= count

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for i, a in enumerate(large):
        for b in large[i:]:
            if a + b > capacity or not left[a]:
                continue
            pairs = left[a] // 2 if a == b else min(left[a], left[b])
            if pairs and a == b:
                place(a, 2 * pairs, opened, 2, 0)
            elif pairs:
                place(a, pairs, opened, 1, 0)
                place(b, pairs, opened, 1, a)
            if pairs:
                insort(gaps, (capacity - a - b, opened, pairs))
                opened += pairs
        if alone := left[a]:
            insort(gaps, (capacity - a, opened, alone))
            place(a, alone, opened, 1, 0)
            opened += alone
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(gaps, (length, -1, -1))
            if k == len(gaps):
                new = -(-left[length] // (capacity // length))
                insort(gaps, (capacity, opened, new))
                opened += new
                continue
            gap, sequence, count = gaps.pop(k)
            each = min(gap // length, left[length])
            used = min(count, left[length] // each)
            place(length, used * each, sequence, each, capacity - gap)
            insort(gaps, (gap - each * length, sequence, used))
            if count > used:
                insort(gaps, (gap, sequence + used, count - used))
    return plan


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces that have a ``length``.

    Pieces of one sequence lie gapless from offset 0 and hold at most
    ``capacity`` ids.  All columns are kept; those named sequence_id or
    offset are replaced.  Equal rows each get a place.  Lengths must be from
    1 to ``capacity``.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    stored = write_table(pieces.select(*kept), new_path(spark, "pieces"))
    histogram = {r[0]: r[1] for r in stored.groupBy("length").count().collect()}
    if not all(n is not None and 1 <= n <= capacity for n in histogram):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    plan = spark.createDataFrame(
        packing_plan(histogram, capacity),
        "_length long, _from long, _count long, _sequence long, _each long, _offset long",
    )
    groups = 32 + max(histogram.values(), default=0) // RANKED_TOGETHER
    order = [F.col(c) for c in kept if stored.schema[c].dataType.typeName() != "map"]
    ranked = stored.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = (
        ranked.groupBy("length", "_group")
        .count()
        .select(
            F.col("length").alias("_of"),
            F.col("_group").alias("_in"),
            (
                F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")
            ).alias("_before"),
        )
    )
    within = Window.partitionBy("length", "_group").orderBy(*order)
    ranked = ranked.withColumn("_rank", F.row_number().over(within)).join(
        before, (F.col("length") == F.col("_of")) & (F.col("_group") == F.col("_in"))
    )
    rank = F.col("_before") + F.col("_rank") - 1
    step = F.col("_at") - F.col("_from")
    # The plan has a few rows for each possible length, whatever the input.
    return (
        ranked.withColumn("_at", rank)
        .join(
            F.broadcast(plan),
            (F.col("length") == F.col("_length"))
            & (F.col("_at") >= F.col("_from"))
            & (F.col("_at") < F.col("_from") + F.col("_count")),
        )
        .select(
            *kept,
            (F.col("_sequence") + F.expr("(_at - _from) div _each")).alias("sequence_id"),
            (F.col("_offset") + step % F.col("_each") * F.col("length")).alias("offset"),
        )
    )
