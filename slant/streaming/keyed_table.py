"""The current prediction of each article, kept from scored delivery batches.

Merging appends a batch to a Parquet folder and moves nothing else.  Reading
takes the latest delivery of each article and counts its distinct ones, so the
order and size of batches don't matter, and neither does merging one again,
be it after a stop, from a new checkpoint or under another batch number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slant.session import literal_rows, path_exists

SCORES = ("prediction", "predicted_leaning", "probability")
SCHEMA = (
    "article_id bigint, ingested_at timestamp, prediction double, "
    "predicted_leaning string, probability array<double>"
)


class KeyedPredictionTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def merge(self, scored: DataFrame, batch_id: int | None = None) -> None:
        """Add scored deliveries; also a ``foreachBatch`` function."""
        scored.select("article_id", "ingested_at", *SCORES).write.mode("append").parquet(self.root)

    def read(self) -> DataFrame:
        """(article_id, ingested_at, n_deliveries, prediction, predicted_leaning, probability)."""
        if path_exists(self.spark, self.root):
            scored = self.spark.read.schema(SCHEMA).parquet(self.root)
        else:
            scored = literal_rows(self.spark, [], T.StructType.fromDDL(SCHEMA))
        deliveries = scored.groupBy("article_id", "ingested_at").agg(F.max(F.struct(*SCORES)).alias("scores"))
        latest = deliveries.groupBy("article_id").agg(
            F.max(F.struct("ingested_at", "scores")).alias("last"), F.count("*").alias("n_deliveries")
        )
        return latest.select("article_id", "last.ingested_at", "n_deliveries", "last.scores.*")
