"""Scores from models that never saw the scored row.

Rows are dealt into folds by a hash of their key.  Each fold has a classifier
fitted on all other folds, so a row's own label never touches its score.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slant.operators.features import fit_idf
from slant.operators.labels import label_index_of_counts
from slant.operators.models import logistic_regression
from slant.operators.weights import attach_class_weights, class_weights
from slant.session import literal_rows

FOLDS = 5


@dataclass
class Classifier:
    """A class-weighted logistic regression on hashed term counts."""

    idf: IDFModel
    model: LogisticRegressionModel
    labels: list[str]

    def with_probabilities(self, rows: DataFrame, out: str = "probability") -> DataFrame:
        """``rows`` with an array of the classes' probabilities, in the order of ``labels``."""
        features = self.idf.copy().setOutputCol(f"{out}_features").transform(rows)
        model = self.model.copy().setFeaturesCol(f"{out}_features").setProbabilityCol(out)
        scored = model.setPredictionCol("").setRawPredictionCol("").transform(features)
        return scored.withColumn(out, vector_to_array(out)).drop(f"{out}_features")


def fit_classifier(
    train: DataFrame, label: str = "leaning", reg_param: float = 0.01, max_iter: int = 10
) -> Classifier | None:
    """Fit on rows with ``raw_features``; class order, weights and IDF come from
    these rows too.  None if there are none."""
    counted = class_weights(train, label)
    weights = literal_rows(train.sparkSession, [tuple(r) for r in counted.collect()], counted.schema)
    indexer = label_index_of_counts(weights, label)
    if not indexer.labels:
        return None
    idf = fit_idf(train)
    weighted = attach_class_weights(idf.transform(indexer.transform(train)), weights, label)
    model = logistic_regression(max_iter=max_iter, reg_param=reg_param, weight_col="class_weight").fit(weighted)
    return Classifier(idf, model, list(indexer.labels))


def likeliest(probability: Column, labels: Column) -> Column:
    """The class with the highest probability, the first one of several."""
    return F.element_at(labels, F.array_position(probability, F.array_max(probability)).cast("int"))


def fold_of(unit: str | Column, folds: int = FOLDS) -> Column:
    """The fold, from 0, of a number in [0, 1)."""
    return F.floor(unit * F.lit(folds)).cast("int")


def fit_folds(rows: DataFrame, label: str = "leaning", folds: int = FOLDS, parallelism: int = 2) -> list[Classifier | None]:
    """For each value of ``fold``, a classifier fitted on all other rows.

    ``parallelism`` fits run at a time; each caches its own copy of its rows.
    """
    others = [rows.where(F.col("fold") != k) for k in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda train: fit_classifier(train, label), others))


def score_out_of_fold(rows: DataFrame, classifiers: Sequence[Classifier | None]) -> DataFrame:
    """``rows`` with the ``probability`` of each class, the classes' names in
    ``classes`` and the likeliest one in ``predicted_leaning``, all by the
    classifier of the row's ``fold``.

    The rows are read once.  A fold without a classifier gives nulls.
    """
    kept = rows.columns
    probability = classes = F.lit(None)
    for k, classifier in enumerate(classifiers):
        if classifier:
            rows = classifier.with_probabilities(rows, f"probability_{k}")
            mine = F.col("fold") == k
            probability = F.when(mine, F.col(f"probability_{k}")).otherwise(probability)
            classes = F.when(mine, F.array(*map(F.lit, classifier.labels))).otherwise(classes)
    chosen = rows.select(
        *kept, probability.cast("array<double>").alias("probability"), classes.cast("array<string>").alias("classes")
    )
    return chosen.withColumn("predicted_leaning", likeliest(F.col("probability"), F.col("classes")))
