"""Physical plans stay in the JVM, and the final model beats the trivial one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from slant.plans import audit, features, models, splits
from slant.plans.workflow import workflow
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [
    audit.audit_raw_articles,
    audit.prepare_article_text,
    splits.split_leakage_check,
    splits.attach_class_weights,
    features.hashing_tf,
    features.tfidf_features,
    features.class_top_terms,
    features.document_frequency_top_terms,
    features.approx_distinct_terms,
    models.naive_bayes_predictions,
    models.naive_bayes_model,
    models.error_analysis_report,
    models.lr_weighted,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, sf0001, job):
    df = job(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_tuned_model_beats_the_largest_class_on_held_out_rows(spark):
    data = os.path.join(data_root(), "sf0.1")
    final = models.train_final_model(spark, data).first()
    test = workflow(spark, data).test
    largest = test.groupBy("leaning").count().agg(F.max("count")).first()[0]
    assert final.accuracy > largest / final.n_test
