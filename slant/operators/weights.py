"""Balanced class weights, learned from training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_weights(train: DataFrame, label: str = "leaning") -> DataFrame:
    """``(label, train_count, class_weight)`` with weight ``N / (K * n_c)``.

    One grouped count (partial aggregation map-side), then the totals as a
    window over the K class rows; no pass over the data is repeated.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_count"))
    every = Window.partitionBy()
    n_total = F.sum("train_count").over(every)
    n_classes = F.count(F.lit(1)).over(every)
    return counts.select(
        label,
        "train_count",
        (n_total.cast("double") / (n_classes * F.col("train_count"))).alias("class_weight"),
    )


def attach_class_weights(
    train: DataFrame, weights: DataFrame, label: str = "leaning", out: str = "class_weight"
) -> DataFrame:
    """Each training row with its class's weight.

    ``weights`` holds one row per class, and the number of classes is bounded
    by the model itself (its coefficients are K x features on the driver), so
    the lookup is broadcast and the training rows are never shuffled.
    """
    lookup = weights.select(label, F.col("class_weight").alias(out))
    return train.join(F.broadcast(lookup), on=label, how="inner")
