"""Labels without tokenizing, the final model's mistakes, held-out publishers."""

from __future__ import annotations

import os
import uuid

from slant.plans import experiments, features, models, splits
from slant.sources.tables import read_table


def test_class_counts_need_no_stop_list(spark, sf0001, scratch):
    root = os.path.join(scratch, "news-" + uuid.uuid4().hex)
    read_table(spark, sf0001, "news_articles").write.parquet(os.path.join(root, "news_articles.parquet"))
    for job in (
        splits.class_weights, splits.attach_class_weights, splits.index_labels, splits.label_mapping,
        features.tokenize, features.approx_token_count_quantiles,
    ):
        assert job(spark, root).collect() == job(spark, sf0001).collect()


def test_final_model_lists_all_its_mistakes(spark, sf001):
    metrics = models.train_final_model(spark, sf001).first()
    rows = models.final_model_misclassified_rows(spark, sf001).collect()
    assert len(rows) == round(metrics.n_test * (1 - metrics.accuracy)) > 0
    for r in rows:
        assert r.predicted_leaning != r.leaning
        assert max(r.probability) == r.probability[int(r.prediction)]
        assert "\n" not in (r.content_preview or "") and len(r.content_preview or "") <= 1000


def test_whole_publishers_are_held_out(spark, sf001):
    rows = {r.held_out: r for r in experiments.publisher_holdout_metrics(spark, sf001).collect()}
    sizes = {r.split: r.n_rows for r in splits.split_sizes(spark, sf001).collect()}
    assert (rows["article"].n_train, rows["article"].n_test) == (sizes["train"], sizes["test"])
    assert rows["source"].n_train + rows["source"].n_test == sum(sizes.values())
    for r in rows.values():
        assert abs(r.weighted_recall - r.accuracy) < 1e-9
