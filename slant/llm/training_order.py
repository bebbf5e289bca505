"""Write tokenised documents as binary shards in a random training order.

A keyed permutation gives each sequence its slot in the whole corpus, without
a sort or a table of slots, and the same key gives the same order again.  A
shard holds a range of slots at a fixed stride, so training reads files from
front to back and resumes at any slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slant.llm.textbytes import text_slices
from slant.llm.tokens import encoder
from slant.session import new_path, write_table

ROUNDS = 6
#: Ends each sequence in a shard: one more 16-bit number, always 0.
END = "\0\0"


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``count`` - 1.

    A Feistel network permutes the numbers of the next even count of bits;
    what falls outside is permuted again until it falls inside.
    """
    half = np.uint64(max(1, -(-(count - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    rest = np.arange(out.size)
    while rest.size:
        left, right = out[rest] >> half, out[rest] & mask
        for step in range(ROUNDS):
            x = (right + np.uint64(key * 2 + 1 & 2**63 - 1)) * np.uint64(0x9E3779B97F4A7C15 + 2 * step)
            x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (x >> np.uint64(40)) & mask ^ (x >> np.uint64(13)) & mask
        out[rest] = left << half | right
        rest = rest[out[rest] >= count]
    return out.astype(np.int64)


def slot(index: Column, count: int, key: int) -> Column:
    """The slot of each sequence among ``count``."""

    @F.arrow_udf("long")
    def place(index: pa.Array) -> pa.Array:
        return pa.array(permuted(index.to_numpy(), count, key))

    return place(index)


def token_sequences(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """(first_doc, ids_crc32, ids): all texts one after the other in sequences
    of ``length``.

    ``ids`` are compressed unsigned 16-bit integers.  Each document ends with
    ``end_id``, which also fills the last sequence of each few megabytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for rows, data, at in text_slices(batches, "text"):
            ids, begin = encode(data, at)
            if ids.size and ids.max() >= 1 << 16:
                raise ValueError("token ids need more than 16 bits")
            ids = np.insert(ids, begin[1:], end_id).astype("<u2")
            begin = begin + np.arange(begin.size)
            ids = np.append(ids, np.full(-ids.size % length, end_id, dtype="<u2")).reshape(-1, length)
            first = np.searchsorted(begin, np.arange(len(ids)) * length, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).take(pa.array(np.minimum(first, rows.num_rows - 1))),
                    pa.array([crc32(x) for x in ids], pa.int64()),
                    pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True) for x in ids], pa.binary()),
                ],
                names=["first_doc", "ids_crc32", "ids"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "first_doc long, ids_crc32 long, ids binary")


def write_training_order(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    key: int,
    length: int = 1024,
    per_shard: int = 16_384,
    end_id: int = 50256,
) -> DataFrame:
    """Write all documents (doc_id, text) as shards under ``path``.

    ``docs`` must be read from files, so that rows come in the same order
    twice.

    Shard s, the one file in ``path``/shard=s, holds the slots from s times
    ``per_shard`` on, each as ``length`` little-endian 16-bit ids and a 0.
    Returns slot, shard, place in the shard, first_doc (whose text the
    sequence begins with) and ids_crc32 of every sequence.  A null text counts
    as empty; repeated rows are written as often.  An empty input has no
    shards.
    """
    spark = docs.sparkSession
    sequences = token_sequences(docs, tokenizer, length, end_id)
    sequences = sequences.withColumn("part", F.spark_partition_id()).withColumn(
        "row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    )
    # The slots need the number of sequences.  Tokenising twice takes less room
    # than a further copy of all ids.
    listed = write_table(sequences.drop("ids"), new_path(spark, "sequences"))
    # One row for each task that made sequences.
    counts = sorted(tuple(r) for r in listed.groupBy("part").count().collect())
    before = np.cumsum([0, *(c for _, c in counts)]).tolist()
    total = before[-1]
    begins = F.broadcast(
        spark.createDataFrame([(p, b) for (p, _), b in zip(counts, before)], "part int, before long")
    )

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.join(begins, "part")
        rows = rows.withColumn("slot", slot(F.col("before") + F.col("row"), max(total, 1), key))
        return rows.withColumn("shard", F.expr(f"int(slot div {per_shard})"))

    @F.arrow_udf("binary")
    def opened(ids: pa.Array) -> pa.Array:
        return pa.array([pa.decompress(x.as_buffer(), 2 * length, "zstd", asbytes=True) for x in ids], pa.binary())

    if total:
        shards = placed(sequences).select("shard", "slot", "ids")
        shards = shards.repartitionById(-(-total // per_shard), "shard").sortWithinPartitions("shard", "slot")
        ids = opened("ids").cast("string").alias("value")
        shards.select("shard", ids).write.partitionBy("shard").option("lineSep", END).text(path)
    place = (F.col("slot") % per_shard).alias("place")
    return placed(listed).select("slot", "shard", place, "first_doc", "ids_crc32")


def read_shard(file: str, length: int = 1024, place: int = 0) -> np.ndarray:
    """The sequences of one shard file from ``place`` on, without reading others."""
    numbers = np.memmap(file, dtype="<u2", mode="r").reshape(-1, length + 1)
    return numbers[place:, :length]
