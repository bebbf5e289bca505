"""Classifiers on TF-IDF features: multinomial Naive Bayes and logistic regression.

Both are stock MLlib estimators.  Fitting aggregates sufficient statistics
(class/bucket sums, gradients) with tree aggregation, and scoring broadcasts
the fitted coefficients and computes each row's scores in the map phase, so
neither training nor scoring shuffles the article rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slant.functions.split import unit_hash
from slant.operators.evaluation import confusion_counts, metrics_row
from slant.operators.features import (
    fit_idf,
    hashing_tf,
    stop_word_remover,
    tokenizer,
    vector_entries,
)
from slant.operators.labels import fit_label_index, index_to_name, label_indexer
from slant.session import new_path, write_table

REG_GRID = (0.0, 0.01, 0.1)
ITER_GRID = (10, 20)


def naive_bayes(features: str = "features", label: str = "label", smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial Naive Bayes; priors ``ln((n_c+1)/(m+K))``, likelihoods ``ln((S_cj+1)/(S_c+F))``."""
    return NaiveBayes(featuresCol=features, labelCol=label, modelType="multinomial", smoothing=smoothing)


def logistic_regression(
    max_iter: int = 20,
    reg_param: float = 0.0,
    weight_col: str | None = None,
    features: str = "features",
    label: str = "label",
) -> LogisticRegression:
    """Softmax regression with intercept, L2 only, standardised features."""
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        family="multinomial",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        tol=1e-6,
    )
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def scored(
    model, df: DataFrame, labels: list[str], keep: Sequence[str], with_name: bool = True
) -> DataFrame:
    """Score rows: ``keep`` columns, ``prediction``, its class name, ``probability`` array."""
    out = model.transform(df)
    cols = [*keep, F.col("prediction")]
    if with_name:
        cols.append(index_to_name("prediction", labels).alias("predicted_leaning"))
    cols.append(vector_to_array("probability").alias("probability"))
    return out.select(*cols)


def naive_bayes_parameters(
    spark: SparkSession,
    train: DataFrame,
    labels: list[str],
    num_features: int,
    smoothing: float = 1.0,
    features: str = "features",
    label: str = "label",
    name: str = "leaning",
) -> DataFrame:
    """``(label_index, leaning, bucket, log_prior, log_likelihood)`` for every
    class and bucket, from the sufficient statistics the model is fitted on.

    Per-class feature sums come from one grouped sum over the training rows'
    stored entries; the K x num_features grid comes from ``range`` on the
    executors, so nothing of model size passes through the driver.
    ``log_prior = ln((n_c + s) / (m + K s))``,
    ``log_likelihood = ln((S_cb + s) / (S_c + num_features * s))``.
    """
    k, f, s = len(labels), int(num_features), float(smoothing)
    entries = vector_entries(train, features, [label], "bucket", "value")
    s_cb = entries.groupBy(F.col(label).cast("int").alias("label_index"), "bucket").agg(
        F.sum("value").alias("s_cb")
    )
    per_class = train.groupBy(F.col(label).cast("int").alias("label_index")).agg(
        F.count(F.lit(1)).alias("n_c")
    )
    s_c = s_cb.groupBy("label_index").agg(F.sum("s_cb").alias("s_c"))
    names = F.array(*[F.lit(v) for v in labels])
    classes = (
        spark.range(k)
        .select(F.col("id").cast("int").alias("label_index"))
        .join(per_class, "label_index", "left")
        .join(s_c, "label_index", "left")
        .select(
            "label_index",
            F.element_at(names, F.col("label_index") + 1).alias(name),
            F.coalesce("n_c", F.lit(0)).alias("n_c"),
            F.coalesce("s_c", F.lit(0.0)).alias("s_c"),
        )
    )
    m = F.sum("n_c").over(Window.partitionBy())
    classes = classes.withColumn("log_prior", F.log((F.col("n_c") + s) / (m + k * s)))
    grid = spark.range(k * f).select(
        (F.col("id") / f).cast("int").alias("label_index"),
        (F.col("id") % f).cast("int").alias("bucket"),
    )
    return (
        grid.join(F.broadcast(classes), "label_index")
        .join(s_cb, ["label_index", "bucket"], "left")
        .select(
            "label_index",
            name,
            "bucket",
            "log_prior",
            F.log((F.coalesce("s_cb", F.lit(0.0)) + s) / (F.col("s_c") + f * s)).alias("log_likelihood"),
        )
    )


def text_pipeline(
    train: DataFrame,
    classifier,
    stop_words: list[str],
    num_features: int = 20_000,
    text: str = "text",
    label: str = "leaning",
) -> PipelineModel:
    """Fit label index, tokenizer, stop words, hashing, IDF and ``classifier``
    as one pipeline on ``train``; the fitted model scores any frame with a
    ``text`` column (the label column is optional when scoring)."""
    stages = [
        label_indexer(label, "label"),
        tokenizer(text),
        stop_word_remover(stop_words),
        hashing_tf(num_features),
        IDF(inputCol="raw_features", outputCol="features"),
        classifier,
    ]
    return Pipeline(stages=stages).fit(train)


@dataclass
class TuningResult:
    """Outcome of a grid search: the winning settings and every candidate's
    ``(reg_param, max_iter, validation_f1)`` in grid order."""

    reg_param: float
    max_iter: int
    candidates: list[tuple[float, int, float]]


def inner_split(df: DataFrame, ratio: float, seed: int, key: str = "article_id") -> DataFrame:
    """Adds ``inner``: True for the inner fitting rows, False for validation.

    A second key hash, independent of the outer split, so the inner sets do
    not depend on partitioning and copies of an article stay together.
    """
    u = unit_hash(F.concat(F.lit("inner:"), F.col(key).cast("string")), seed)
    return df.withColumn("inner", u < F.lit(float(ratio)))


def tune_lr(
    train: DataFrame,
    weight_col: str | None = "class_weight",
    reg_grid: Sequence[float] = REG_GRID,
    iter_grid: Sequence[int] = ITER_GRID,
    inner_ratio: float = 0.8,
    seed: int = 42,
    label: str = "leaning",
    raw_features: str = "raw_features",
    parallelism: int = 2,
) -> TuningResult:
    """Grid search over L2 strength x iteration limit on one inner holdout.

    ``train`` holds the outer training rows with hashed term counts (and the
    row weight).  They are split again by key hash; class order and IDF are
    fitted once on the inner fitting rows (validation rows never reach
    them), both inner sets are transformed once and written out, and every
    candidate is fitted on the same table, ``parallelism`` at a time; each fit
    caches its own copy of the rows.  Each candidate is scored by unweighted weighted-F1 from one confusion
    aggregate.  Ties go to the first candidate in grid order (reg_param,
    then max_iter).
    """
    rows = inner_split(train, inner_ratio, seed)
    fit_rows = rows.filter(F.col("inner"))
    indexer = fit_label_index(fit_rows, label, "label")
    idf = fit_idf(fit_rows, raw_features, "features")
    # Validation rows of a class the inner fitting rows lack get the extra
    # index K: no candidate predicts it, so they count as mistakes.
    keep_unseen = indexer.copy().setHandleInvalid("keep")
    cols = ["label", "features", *([weight_col] if weight_col else [])]
    spark = train.sparkSession
    fit_part = write_table(
        idf.transform(indexer.transform(fit_rows)).select(*cols), new_path(spark, "tuning")
    )
    valid_part = write_table(
        idf.transform(keep_unseen.transform(rows.filter(~F.col("inner")))).select(*cols), new_path(spark, "tuning")
    )
    grid = [(float(r), int(i)) for r in reg_grid for i in iter_grid]

    def score(candidate: tuple[float, int]) -> float:
        reg, iters = candidate
        model = logistic_regression(max_iter=iters, reg_param=reg, weight_col=weight_col).fit(fit_part)
        row = metrics_row(confusion_counts(model.transform(valid_part))).first()
        return float(row.weighted_f1) if row and row.weighted_f1 is not None else 0.0

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = list(pool.map(score, grid))
    best = max(range(len(grid)), key=lambda i: (scores[i], -i))
    return TuningResult(grid[best][0], grid[best][1], [(r, i, f) for (r, i), f in zip(grid, scores)])
