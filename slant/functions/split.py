"""Deterministic key hashing for train/test splits.

``unit_hash(key, seed)`` maps a key to a number in [0, 1): the first 8 hex
digits of ``md5("<seed>:<key>")`` read as an unsigned 32-bit integer, over
2**32.  The value depends only on the key and seed, so a split built on it
is the same under any partitioning, row order or retry, rows sharing a key
always land on the same side, and any SQL engine with ``md5`` can
recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(key: str | Column, seed: int) -> Column:
    """Key and seed hashed to a number in [0, 1) (see the module description)."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    top32 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return top32.cast("double") / F.lit(TWO_POW_32)
