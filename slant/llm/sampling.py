"""Bounded samples that models are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(docs: DataFrame, keys: DataFrame, count: int, key: str = "doc_id") -> DataFrame:
    """The documents of ``count`` of the ``keys``, chosen by a hash of the key."""
    chosen = keys.select(key).distinct().orderBy(F.xxhash64(F.col(key), F.lit(7)), key).limit(count)
    # At most ``count`` keys, whatever the input.
    return docs.join(F.broadcast(chosen), key, "left_semi")
