"""Experiment jobs: compare models, split ratios, class weighting and whole
configured runs on the same labelled articles.

Runs that share a seed and hash width share one persisted hashed frame;
each run adds only its own split projection, fits and one small aggregate.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slant.operators import evaluation as ev
from slant.operators.crossfit import fit_classifier, likeliest
from slant.operators.labels import index_to_name
from slant.operators.split import hash_split, test_rows, train_rows
from slant.plans import sql_fragments as sq
from slant.plans.workflow import workflow
from slant.session import keyed_path, latest_path, new_path, write_table
from slant.sources.tables import input_stamp, read_table

SWEEP_RATIOS = (0.80, 0.85, 0.90)
# Runs fitted at the same time; each fit caches its own copy of the training rows.
PARALLEL_RUNS = 2


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _metrics(pred: DataFrame) -> DataFrame:
    return ev.metrics_row(ev.confusion_counts(pred))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression vs Naive Bayes on one split and feature set."""
    wf = workflow(spark, data_dir)
    rows = [
        _metrics(wf.lr_predictions(weighted=False)).select(F.lit("logistic_regression").alias("model"), "*"),
        _metrics(wf.nb_predictions).select(F.lit("naive_bayes").alias("model"), "*"),
    ]
    return _union(rows)


def split_ratio_sweep(spark: SparkSession, data_dir: str, ratios=SWEEP_RATIOS) -> DataFrame:
    """Naive Bayes refitted and scored at each training share.

    The shares' fits are independent, so they run concurrently; all share
    one hashed-term table.
    """

    def one(r: float) -> DataFrame:
        wf = workflow(spark, data_dir, ratio=r)
        n = dict(wf.split_counts())
        return _metrics(wf.nb_predictions).select(
            F.lit(float(r)).alias("ratio"),
            F.lit(n.get("train", 0)).cast("long").alias("n_train"),
            F.col("n_test"),
            "accuracy", "weighted_f1", "weighted_precision", "weighted_recall",
        )

    with ThreadPoolExecutor(max_workers=PARALLEL_RUNS) as pool:
        return _union(list(pool.map(one, ratios)))


def _per_class_with_metrics(pred: DataFrame, labels: list[str]) -> DataFrame:
    """Per true class: test and mistake counts, plus the model's four metrics
    (window sums over the K class rows, so no join back to a metrics row)."""
    stats = ev.class_stats(ev.confusion_counts(pred)).filter(F.col("support") > 0)
    every = Window.partitionBy()
    n = F.sum("support").over(every)

    def wmean(c: str):
        return F.sum(F.col("support") * F.col(c)).over(every) / n

    return stats.select(
        index_to_name("c", labels).alias("leaning"),
        F.col("support").alias("test_count"),
        (F.col("support") - F.col("true_positives")).alias("mistake_count"),
        (F.sum("true_positives").over(every) / n).alias("accuracy"),
        wmean("f1").alias("weighted_f1"),
        wmean("precision").alias("weighted_precision"),
        wmean("recall").alias("weighted_recall"),
    )


def class_weight_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression with and without balanced class weights.

    The two models are fitted concurrently on the same split and features.
    """
    wf = workflow(spark, data_dir)

    def one(w: bool) -> DataFrame:
        return _per_class_with_metrics(wf.lr_predictions(weighted=w), wf.labels).select(
            F.lit(w).alias("weighted"), "*"
        )

    with ThreadPoolExecutor(max_workers=2) as pool:
        return _union(list(pool.map(one, (False, True))))


def _run_predictions(spark: SparkSession, data_dir: str, cfg) -> tuple:
    wf = workflow(
        spark, data_dir,
        ratio=cfg["train_ratio"], seed=cfg["split_seed"],
        num_features=cfg["num_features"], label=cfg["label_column"],
    )
    if cfg["model"] == "naive_bayes":
        pred = wf.nb_predictions
    elif cfg["model"] == "logistic_regression" and cfg["tuned"]:
        pred = wf.tuned_predictions(
            reg_grid=cfg["reg_grid"], iter_grid=cfg["iter_grid"],
            inner_ratio=cfg["inner_ratio"] or 0.8, weighted=bool(cfg["weighted"]),
        )
    elif cfg["model"] == "logistic_regression":
        pred = wf.lr_predictions(
            weighted=bool(cfg["weighted"]),
            reg_param=cfg["reg_param"] if cfg["reg_param"] is not None else 0.0,
            max_iter=cfg["max_iter"] if cfg["max_iter"] is not None else 20,
        )
    else:
        raise ValueError(f"unknown model '{cfg['model']}' in run {cfg['run_id']}")
    return wf, pred


def publisher_holdout_metrics(spark: SparkSession, data_dir: str, ratio: float = 0.85, seed: int = 42) -> DataFrame:
    """Test metrics with whole publishers held out against the usual split.

    Much lower ones with publishers held out mean that the classifier learns
    a publisher's style rather than content.  A class that is absent from
    training counts as mistaken.
    """
    rows = workflow(spark, data_dir, ratio, seed).hashed.drop("u", "split", "text")
    keys = {"article": F.col("article_id"), "source": F.coalesce("source", F.lit(""))}
    return _union(
        [
            _holdout_metrics(hash_split(rows.withColumn("held", key), "held", ratio, seed)).select(
                F.lit(name).alias("held_out"), "*"
            )
            for name, key in keys.items()
        ]
    )


def _holdout_metrics(rows: DataFrame) -> DataFrame:
    train, test = train_rows(rows), test_rows(rows)
    classifier = fit_classifier(train)
    scored = classifier.with_probabilities(test)
    names = F.array(*map(F.lit, classifier.labels))
    pred = scored.withColumn("predicted_leaning", likeliest(F.col("probability"), names))
    metrics = ev.metrics_row(ev.confusion_counts(pred, "leaning", "predicted_leaning"))
    return metrics.select(F.lit(train.count()).cast("long").alias("n_train"), "*")


def _run_log(spark: SparkSession, data_dir: str, cfg) -> DataFrame:
    """One configured run's row of the log, from an earlier session if the
    configuration and the tables are the same."""
    settings = sorted((k, v) for k, v in cfg.asDict().items() if k not in ("run_id", "note"))
    key = (data_dir.rstrip("/"), *settings, *input_stamp(spark, data_dir))
    path = latest_path(spark, "experiment_runs", key)
    if path is None:
        path = keyed_path(spark, "experiment_runs", key)
        wf, pred = _run_predictions(spark, data_dir, cfg)
        n = dict(wf.split_counts())
        metrics = _metrics(pred).select(
            F.lit(n.get("train", 0)).cast("long").alias("n_train"),
            F.col("n_test"),
            "accuracy", "weighted_f1", "weighted_precision", "weighted_recall",
        )
        write_table(metrics, path)
    return spark.read.parquet(path).select(
        F.lit(cfg["run_id"]).cast("int").alias("run_id"),
        F.lit(cfg["model"]).alias("model"),
        F.lit(cfg["train_ratio"]).cast("double").alias("train_ratio"),
        F.lit(cfg["weighted"]).cast("boolean").alias("weighted"),
        F.lit(cfg["tuned"]).cast("boolean").alias("tuned"),
        "*",
    )


def run_experiment_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configured run's split sizes and test scores; best F1 marked.

    ``run_configs`` is a small configuration table read whole; each run is a
    distributed fit.  Runs are kept, so a later suite fits only what is new.
    The log is written to the workspace and returned from there.
    """
    configs = sorted(read_table(spark, data_dir, "run_configs").collect(), key=lambda c: c["run_id"])
    # A tuning run fits two candidates at a time itself, so it goes alone; of
    # the others two at a time do.  No more copies of the rows are cached.
    rows = [_run_log(spark, data_dir, c) for c in configs if c["tuned"]]
    with ThreadPoolExecutor(max_workers=PARALLEL_RUNS) as pool:
        rows += pool.map(lambda c: _run_log(spark, data_dir, c), [c for c in configs if not c["tuned"]])
    log = _union(rows)
    best = Window.orderBy(F.desc("weighted_f1"), F.asc("run_id"))
    log = log.withColumn("is_best", F.row_number().over(best) == 1)
    return write_table(log, new_path(spark, "experiment_log"))


# -- the same results in SQL (DuckDB, tables as views under their names) -------


def _sweep_branch(ratio: float) -> str:
    return f"""SELECT {ratio!r}::DOUBLE AS ratio, * FROM (
  WITH {sq.naive_bayes_ctes(ratio=ratio)},
  cc AS (SELECT label, prediction, count(*) AS n FROM nb_pred GROUP BY label, prediction),
  per AS (
    SELECT c, sum(sup) AS support, sum(pr) AS predicted, sum(tp) AS tp FROM (
      SELECT label AS c, n AS sup, 0 AS pr, CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM cc
      UNION ALL SELECT prediction, 0, n, 0 FROM cc
    ) GROUP BY c
  ),
  st AS (
    SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS p,
              CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r FROM per
  ),
  st2 AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM st)
  SELECT (SELECT count(*) FROM split WHERE split = 'train')::BIGINT AS n_train,
    sum(support)::BIGINT AS n_test, sum(tp) / sum(support) AS accuracy,
    sum(support * f1) / sum(support) AS weighted_f1, sum(support * p) / sum(support) AS weighted_precision,
    sum(support * r) / sum(support) AS weighted_recall
  FROM st2 WHERE support > 0
)"""


SPLIT_RATIO_SWEEP_SQL = "\nUNION ALL\n".join(_sweep_branch(r) for r in SWEEP_RATIOS)
