"""Streaming operators on incoming deliveries (sources are streaming DataFrames)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slant.functions.text import combined_text
from slant.functions.time import utc_day
from slant.operators.models import scored

DELIVERY_KEY = ["article_id", "ingested_at"]
LATE_AFTER_HOURS = 24


def with_text(deliveries: DataFrame) -> DataFrame:
    """Adds the combined, lower-cased model input ``text`` of each delivery."""
    return deliveries.withColumn("text", combined_text("clean_title", "clean_content"))


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivery; copies dropped by de-duplication state.

    No watermark is set, so no late or out-of-order delivery is dropped;
    the state holds one key per delivery seen (use the RocksDB state store
    for long-running jobs).
    """
    return deliveries.dropDuplicates(DELIVERY_KEY)


def score_deliveries(deliveries: DataFrame, model: PipelineModel, labels: list[str]) -> DataFrame:
    """``(article_id, ingested_at, prediction, predicted_leaning, probability)``.

    One row per distinct delivery with non-empty text.  ``model`` goes from
    ``text`` to ``prediction``/``probability``; scoring is a per-row projection
    with the model broadcast, so it streams.  Copies are equal and are dropped
    after scoring: only keys and scores are shuffled, no text.
    """
    rows = with_text(deliveries).filter(F.col("text") != F.lit(""))
    return distinct_deliveries(scored(model, rows, labels, DELIVERY_KEY))


def hourly_arrivals(deliveries: DataFrame) -> DataFrame:
    """Rows and distinct deliveries per one-hour window of ``ingested_at``.

    Every row adds to the first total and the first copy of a delivery to the
    second, so a stream keeps two numbers per hour and the delivery keys, and
    re-emits an hour's totals when a late row arrives.
    """
    keys = deliveries.select(*DELIVERY_KEY)
    rows = keys.select("ingested_at", F.lit(1).alias("n_rows"), F.lit(0).alias("deliveries"))
    firsts = distinct_deliveries(keys).select("ingested_at", F.lit(0).alias("n_rows"), F.lit(1).alias("deliveries"))
    totals = rows.unionAll(firsts).groupBy(F.window("ingested_at", "1 hour").alias("w")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("deliveries").alias("deliveries")
    )
    return totals.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_rows", "deliveries"
    )


def daily_lateness(deliveries: DataFrame) -> DataFrame:
    """Per UTC arrival day over distinct deliveries: late and undated counts
    and the longest publication-to-arrival delay in hours."""
    delay_s = F.unix_micros("ingested_at") - F.unix_micros("published_at")
    late = delay_s > LATE_AFTER_HOURS * 3_600_000_000
    return (
        distinct_deliveries(deliveries)
        .groupBy(utc_day("ingested_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
            F.count_if(F.col("published_at").isNull()).alias("no_published"),
            F.max(delay_s / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
        )
    )


def daily_prediction_counts(scored_deliveries: DataFrame) -> DataFrame:
    """Scored deliveries per UTC arrival day and predicted class."""
    return scored_deliveries.groupBy(
        utc_day("ingested_at").alias("day"), "predicted_leaning"
    ).agg(F.count(F.lit(1)).alias("deliveries"))
