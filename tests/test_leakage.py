"""Anything learned comes from training rows only: editing test rows changes
no IDF value, class weight or class order."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from slant.functions.split import unit_hash
from slant.plans import features, splits
from slant.sources.tables import read_table


def test_editing_test_rows_changes_nothing_learned(spark, sf001, scratch):
    root = os.path.join(scratch, "edited-" + uuid.uuid4().hex)
    news = read_table(spark, sf001, "news_articles")
    is_test = unit_hash("article_id", 42) >= F.lit(0.85)
    # Test rows get made-up text and a different (still known) label.
    edited = news.withColumns(
        {
            "clean_title": F.when(is_test, F.lit("edited words only")).otherwise(F.col("clean_title")),
            "clean_content": F.when(is_test, F.lit("zzz qqq")).otherwise(F.col("clean_content")),
            "leaning": F.when(is_test & F.col("leaning").isNotNull(), F.lit("center-left")).otherwise(F.col("leaning")),
        }
    )
    edited.coalesce(1).write.parquet(os.path.join(root, "news_articles.parquet"))
    read_table(spark, sf001, "stop_terms").coalesce(1).write.parquet(os.path.join(root, "stop_terms.parquet"))

    def learned(data_dir):
        idf = sorted(tuple(r) for r in features.idf_weights(spark, data_dir).collect())
        weights = sorted(tuple(r) for r in splits.class_weights(spark, data_dir).collect())
        order = [tuple(r) for r in splits.label_mapping(spark, data_dir).orderBy("label_index").collect()]
        return idf, weights, order

    assert learned(sf001) == learned(root)
    assert splits.test_distribution(spark, sf001).collect() != splits.test_distribution(spark, root).collect()
