"""Learned models and experiments: properties that hold whatever is learned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slant.operators import models
from slant.plans import experiments
from slant.plans import models as jobs
from slant.plans.workflow import workflow


def _check_scores(rows, k):
    for r in rows:
        assert len(r.probability) == k
        assert all(0.0 <= p <= 1.0 for p in r.probability)
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)
        best = max(range(k), key=lambda i: (r.probability[i], -i))
        assert r.prediction == float(best)


@pytest.mark.parametrize("job", [jobs.lr_baseline, jobs.lr_weighted])
def test_logistic_regression_scores(spark, sf001, job):
    rows = job(spark, sf001).collect()
    k = len(workflow(spark, sf001).labels)
    assert len(rows) == workflow(spark, sf001).test.count()
    _check_scores(rows, k)


def test_unit_weights_reproduce_unweighted_fit(spark, sf001):
    wf = workflow(spark, sf001)
    train = wf.train_features.withColumn("w", F.lit(1.0))
    plain = models.logistic_regression(max_iter=20).fit(train)
    unit = models.logistic_regression(max_iter=20, weight_col="w").fit(train)
    a = plain.coefficientMatrix.toArray()
    b = unit.coefficientMatrix.toArray()
    assert abs(a - b).max() < 1e-6


def test_identical_features_identical_predictions(spark, sf001):
    wf = workflow(spark, sf001)
    test = wf.test_features
    doubled = test.unionByName(test)
    scored = models.scored(wf.lr_model(False), doubled, wf.labels, ["article_id", "text"])
    per_text = scored.groupBy("text").agg(F.countDistinct("prediction").alias("n"))
    assert per_text.filter(F.col("n") > 1).count() == 0


def test_tuning_candidates(spark, sf001):
    rows = jobs.tuning_candidates(spark, sf001).collect()
    assert [(r.reg_param, r.max_iter) for r in rows] == [
        (0.0, 10), (0.0, 20), (0.01, 10), (0.01, 20), (0.1, 10), (0.1, 20)
    ]
    assert sum(r.chosen for r in rows) == 1
    best = max(r.validation_f1 for r in rows)
    first_best = next(r for r in rows if r.validation_f1 == best)
    assert first_best.chosen
    assert all(0.0 <= r.validation_f1 <= 1.0 for r in rows)


def test_train_final_model(spark, sf001):
    r = jobs.train_final_model(spark, sf001).first()
    sizes = dict(workflow(spark, sf001).split_counts())
    assert (r.n_train, r.n_test) == (sizes["train"], sizes["test"])
    assert r.best_reg_param in (0.0, 0.01, 0.1) and r.best_max_iter in (10, 20)
    for m in (r.accuracy, r.weighted_f1, r.weighted_precision, r.weighted_recall):
        assert 0.0 <= m <= 1.0
    assert r.weighted_recall == pytest.approx(r.accuracy)


def test_compare_models(spark, sf001):
    rows = {r.model: r for r in experiments.compare_models(spark, sf001).collect()}
    nb = jobs.accuracy(spark, sf001).first()
    assert rows["naive_bayes"].accuracy == pytest.approx(nb.accuracy)
    assert rows["naive_bayes"].n_test == nb.n_test
    lr = rows["logistic_regression"]
    assert lr.weighted_recall == pytest.approx(lr.accuracy)


def test_class_weight_ablation(spark, sf001):
    rows = experiments.class_weight_ablation(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.weighted, {})[r.leaning] = r
    assert set(by) == {False, True}
    assert {k: v.test_count for k, v in by[False].items()} == {k: v.test_count for k, v in by[True].items()}
    n_test = sum(v.test_count for v in by[False].values())
    for w, per in by.items():
        first = next(iter(per.values()))
        assert all(v.accuracy == pytest.approx(first.accuracy) for v in per.values())
        assert first.accuracy == pytest.approx(1 - sum(v.mistake_count for v in per.values()) / n_test)


def test_run_experiment_suite(spark, sf001):
    rows = experiments.run_experiment_suite(spark, sf001).collect()
    assert sorted(r.run_id for r in rows) == list(range(1, 10))
    assert sum(r.is_best for r in rows) == 1
    best = max(rows, key=lambda r: (r.weighted_f1, -r.run_id))
    assert best.is_best
    sweep = {r.ratio: r for r in experiments.split_ratio_sweep(spark, sf001).collect()}
    for r in rows:
        assert r.weighted_recall == pytest.approx(r.accuracy)
        if r.model == "naive_bayes" and r.train_ratio in sweep:
            s = sweep[r.train_ratio]
            assert (r.n_train, r.n_test) == (s.n_train, s.n_test)
            assert r.weighted_f1 == pytest.approx(s.weighted_f1)


def test_confusion_matrix_matches_counts(spark, sf001):
    wf = workflow(spark, sf001)
    matrix = jobs.confusion_matrix(spark, sf001).collect()
    counts = {(r.label, r.prediction): r["count"] for r in jobs.confusion_counts(spark, sf001).collect()}
    assert [r.label_index for r in matrix] == list(range(len(matrix)))
    for r in matrix:
        assert r.leaning == wf.labels[r.label_index]
        for j, name in enumerate(wf.labels):
            assert r[name] == counts.get((float(r.label_index), float(j)), 0)


def test_logistic_regression_scores_are_softmax_of_coefficients(spark, sf001):
    import numpy as np

    wf = workflow(spark, sf001)
    model = wf.lr_model(weighted=True)
    w = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    rows = (
        model.transform(wf.test_features)
        .select("features", "prediction", F.col("probability"))
        .collect()
    )
    assert rows
    for r in rows:
        x = r.features.toArray()
        z = w @ x + b
        p = np.exp(z - z.max())
        p /= p.sum()
        assert np.allclose(p, r.probability.toArray(), atol=1e-9)
        assert r.prediction == float(np.argmax(p))


def test_workflow_rebuilds_when_its_table_is_gone(spark, sf0001, scratch):
    import shutil

    first = workflow(spark, sf0001)
    n = first.hashed.count()
    path = first._hashed_path
    shutil.rmtree(path)
    again = workflow(spark, sf0001)
    assert again is not first
    assert again.hashed.count() == n
    assert again._hashed_path != path


def test_tuning_counts_validation_rows_of_unseen_classes(spark):
    from slant.operators.features import hashing_tf

    rows = models.inner_split(spark.range(600).withColumnRenamed("id", "article_id"), 0.8, 42)
    label = (
        F.when(~F.col("inner") & (F.col("article_id") % 4 == 0), F.lit("z"))
        .when(F.col("article_id") % 2 == 0, F.lit("a"))
        .otherwise(F.lit("b"))
    )
    rows = rows.withColumn("leaning", label).withColumn("filtered_words", F.array(F.col("leaning")))
    hashed = hashing_tf(1000).transform(rows).drop("inner")
    result = models.tune_lr(hashed, weight_col=None, reg_grid=[0.0], iter_grid=[10])
    f1 = result.candidates[0][2]
    # a/b rows are told apart by their token; every z row carries only a token
    # unseen in fitting, so all z rows get one prediction, a or b, and count
    # as mistakes: weighted F1 is one of two closed forms.
    valid = {r.leaning: r["count"] for r in rows.filter(~F.col("inner")).groupBy("leaning").count().collect()}
    n_a, n_b, n_z = valid["a"], valid["b"], valid["z"]
    n = n_a + n_b + n_z
    as_a = (n_a * 2 * n_a / (2 * n_a + n_z) + n_b) / n
    as_b = (n_b * 2 * n_b / (2 * n_b + n_z) + n_a) / n
    assert f1 == pytest.approx(as_a) or f1 == pytest.approx(as_b)


def test_final_model_reports_agree_with_its_metrics(spark, sf001):
    final = jobs.train_final_model(spark, sf001).first()
    comp = jobs.final_model_error_analysis(spark, sf001).collect()
    assert sum(r.test_count for r in comp) == final.n_test
    mistakes = sum(r.mistake_count for r in comp)
    assert 1 - mistakes / final.n_test == pytest.approx(final.accuracy)
    matrix = jobs.final_model_confusion_matrix(spark, sf001).collect()
    names = workflow(spark, sf001).labels
    assert sum(r[n] for r in matrix for n in names) == final.n_test
    assert sum(r[r.leaning] for r in matrix) == final.n_test - mistakes


def test_scoring_loads_a_saved_model(spark, sf001):
    from slant.plans import incoming

    jobs.train_final_model(spark, sf001)
    path = jobs.saved_model_path(spark, sf001)
    assert path is not None
    by_path = incoming.score_incoming_batch(spark, sf001, model_path=path)
    default = incoming.score_incoming_batch(spark, sf001)
    assert by_path.exceptAll(default).count() == 0 and default.exceptAll(by_path).count() == 0
    probs = by_path.select("probability", "prediction").collect()
    assert all(abs(sum(r.probability) - 1.0) < 1e-9 for r in probs)
    assert all(max(range(len(r.probability)), key=lambda i: (r.probability[i], -i)) == int(r.prediction) for r in probs)


def test_text_pipeline_matches_the_shared_stages(spark, sf001):
    from slant.operators import split as sp

    wf = workflow(spark, sf001)
    train = sp.train_rows(wf.split)
    model = models.text_pipeline(train, models.naive_bayes(), wf.stop_words)
    got = {
        (r.article_id, r.text): (r.prediction, tuple(round(p, 9) for p in r.probability))
        for r in models.scored(model, sp.test_rows(wf.split), wf.labels, ["article_id", "text"]).collect()
    }
    want = {
        (r.article_id, r.text): (r.prediction, tuple(round(p, 9) for p in r.probability))
        for r in wf.nb_predictions.collect()
    }
    assert got == want


def test_split_methods(spark):
    from slant.operators import split as sp

    rows = spark.range(500).select(F.col("id").alias("article_id"))
    hashed = sp.train_test_split(rows, method="hash")
    assert "u" in hashed.columns
    randomized = sp.train_test_split(rows, method="random")
    assert randomized.count() == 500
    with pytest.raises(ValueError):
        sp.train_test_split(rows, method="other")
