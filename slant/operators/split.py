"""Train/test splits and the checks made on them.

The default split hashes a key (see :mod:`slant.functions.split`): it is a
pure per-row projection, needs no shuffle, sort or sampling pass, and gives
the same sets under any partitioning.  A seeded random split is kept for
parity with jobs that used ``randomSplit``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slant.functions.split import unit_hash
from slant.functions.text import rounded_percent
from slant.session import new_path, write_table

TRAIN, TEST = "train", "test"


def hash_split(
    df: DataFrame, key: str = "article_id", ratio: float = 0.85, seed: int = 42
) -> DataFrame:
    """Adds ``u`` in [0, 1) and ``split``: 'train' when ``u < ratio``, else 'test'."""
    u = unit_hash(key, seed)
    return df.withColumn("u", u).withColumn(
        "split", F.when(F.col("u") < F.lit(ratio), F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def random_split(df: DataFrame, ratio: float = 0.85, seed: int = 42) -> DataFrame:
    """Adds ``split`` from an independent seeded uniform draw per row.

    One pass and one column: the two sides are disjoint and together are the
    input.  As with any row-random draw, membership depends on partitioning;
    rerunning over the same partitioning with the same seed repeats it.
    """
    return df.withColumn(
        "split",
        F.when(F.rand(seed) < F.lit(ratio), F.lit(TRAIN)).otherwise(F.lit(TEST)),
    )


def train_test_split(
    df: DataFrame, key: str = "article_id", ratio: float = 0.85, seed: int = 42, method: str = "hash"
) -> DataFrame:
    """Adds ``split``: by key hash (``method="hash"``, also adds ``u``) or by a
    seeded random draw (``method="random"``)."""
    if method == "hash":
        return hash_split(df, key, ratio, seed)
    if method == "random":
        return random_split(df, ratio, seed)
    raise ValueError(f"unknown split method '{method}'")


def time_cutoff(df: DataFrame, column: str, ratio: float) -> int | None:
    """The earliest instant, in microseconds, up to which at least ``ratio`` of
    the rows lie; rows without one don't count.  None if there are none.

    Exact for any number of rows: counts of ever shorter spans of time lead to
    it, at most 65,536 at a time, so nothing is sorted.
    """
    since = F.unix_micros(column)
    n, first, last = df.agg(F.count(column), F.min(since), F.max(since)).first()
    if not n:
        return None
    needed, found = math.ceil(Fraction(str(ratio)) * n), 0
    within = df.select((since - F.lit(first)).alias("since")).where("since is not null")
    for shift in reversed(range(0, max(1, (last - first).bit_length()), 16)):
        counts = within.groupBy(F.shiftright("since", shift).alias("span")).count()
        for found, count in sorted(tuple(r) for r in counts.collect()):
            if count >= needed:
                break
            needed -= count
        within = within.where(F.shiftright("since", shift) == found)
    return first + found


def split_sizes(df: DataFrame) -> DataFrame:
    """Rows per split value."""
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))


def train_rows(df: DataFrame) -> DataFrame:
    """Rows of the training side."""
    return df.filter(F.col("split") == F.lit(TRAIN))


def test_rows(df: DataFrame) -> DataFrame:
    """Rows of the test side."""
    return df.filter(F.col("split") == F.lit(TEST))


def test_distribution(test: DataFrame, label: str = "leaning") -> DataFrame:
    """Each class's test rows and exact percentage (half up, two places)."""
    counts = test.groupBy(label).agg(F.count(F.lit(1)).alias("test_count"))
    total = F.sum("test_count").over(Window.partitionBy())
    return counts.select(
        label, "test_count", rounded_percent("test_count", total).alias("test_percentage")
    )


def leakage_check(
    split_df: DataFrame, text: str = "text", label: str = "leaning", key: str = "article_id"
) -> DataFrame:
    """Test rows whose exact text also occurs among training rows.

    Texts are matched by their SHA-256 digest, so the shuffles move 32 bytes
    per row instead of whole articles (a digest collision between different
    real texts is not a practical concern).  Training rows are first reduced
    to one row per (digest, label) with its count, then per digest (copies,
    and the set of labels, at most the number of classes), so a text
    repeated by a third of all rows becomes one row before the join.
    """
    digest = F.sha2(F.col(text), 256)
    train = (
        train_rows(split_df)
        .groupBy(digest.alias("_text"), F.col(label))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_text = train.groupBy("_text").agg(
        F.sum("_n").alias("train_copies"),
        F.collect_set(label).alias("_labels"),
    )
    # Spark splits a frequent text's test rows only where both sides are plain reads.
    spark = split_df.sparkSession
    per_text = write_table(per_text, new_path(spark, "training_texts"))
    test = test_rows(split_df).select(key, label, digest.alias("_text"))
    joined = test.join(per_text, on="_text", how="inner")
    return joined.select(
        key,
        label,
        "train_copies",
        F.array_contains("_labels", F.col(label)).alias("same_label"),
    )
