"""What the class counts of a fit read."""

from __future__ import annotations

from slant.plans.workflow import ArticleWorkflow


def test_class_counts_read_no_texts_once_terms_are_hashed(spark, sf0001):
    expected = sorted(ArticleWorkflow(spark, sf0001).class_weights.collect())
    hashed = ArticleWorkflow(spark, sf0001)
    assert hashed.hashed.columns
    hashed.__dict__["split"] = None  # the rows with texts may not be read again
    assert sorted(hashed.class_weights.collect()) == expected
