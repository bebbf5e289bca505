"""Results follow the tables when rows are added within one session."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from slant.plans import models, splits
from slant.session import new_path
from tests.conftest import data_root


def test_added_rows_change_trained_results(spark):
    source = os.path.join(data_root(), "sf0.001")
    folder = new_path(spark, "changed")
    news = spark.read.parquet(f"{source}/news_articles.parquet")
    news.write.parquet(f"{folder}/news_articles.parquet")
    spark.read.parquet(f"{source}/stop_terms.parquet").write.parquet(f"{folder}/stop_terms.parquet")
    rows = lambda job: sorted(map(tuple, job(spark, folder).collect()), key=str)
    before = rows(splits.split_sizes), rows(splits.class_weights), models.confusion_counts(spark, folder).count()
    more = news.withColumn("article_id", F.col("article_id") + 1_000_000).where("leaning != 'right'")
    more.write.mode("append").parquet(f"{folder}/news_articles.parquet")
    assert rows(splits.split_sizes) != before[0]
    assert rows(splits.class_weights) != before[1]
    tested = sum(r.n if "n" in r else r[-1] for r in models.confusion_counts(spark, folder).collect())
    sizes = {r[0]: r[1] for r in splits.split_sizes(spark, folder).collect()}
    assert tested == sizes["test"]
