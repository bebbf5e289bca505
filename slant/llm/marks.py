"""A bitmap of fixed size that tells which rows can't have a partner in a join.

Joining whole texts with a few keys moves all texts.  With the keys marked in
a bitmap first, only texts that are marked move; some without a partner do
too, and the join leaves these out.  The more keys, the more of them: beyond
a hundred million keys nearly all texts move, as they would without the bitmap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: 8 MB on the driver and in each Python worker.
BITS = 1 << 26
_PART = 32_768


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS)) + 1


def marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` may occur in ``keys``, and none less."""
    slot = _slot(F.col(key))
    parts = keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bits = np.zeros(BITS // 8, dtype=np.uint8)
    for part, held in parts.toLocalIterator():
        bits[(part - 1) * (_PART // 8) : part * (_PART // 8)] = np.frombuffer(held, dtype=np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def held(slots: pa.Array) -> pa.Array:
        place = slots.to_numpy() - 1
        return pa.array((shared.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0)

    return rows.where(held(slot))
