"""Model fitting, scoring and evaluation jobs.

Reports on test predictions ("the predictions") use the Naive Bayes model
fitted on the 85% training split, which is exact and reproducible; the
logistic regression jobs fit the models the final classifier is chosen
among.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slant.functions.text import one_line_preview
from slant.operators import evaluation as ev
from slant.operators import models
from slant.operators.labels import label_mapping
from slant.operators.prepare import labelled_rows, prepare_text
from slant.operators.split import hash_split, test_rows
from slant.plans import sql_fragments as sq
from slant.plans.workflow import ArticleWorkflow, workflow
from slant.session import keyed_path, latest_path, literal_rows, new_path, write_table
from slant.sources.csv import read_csv
from slant.sources.schemas import NEWS_ARTICLES_SCHEMA
from slant.sources.tables import input_stamp

PREDICTION_COLUMNS = ("article_id", "leaning", "label", "prediction", "predicted_leaning", "probability")
LR_COLUMNS = ("article_id", "leaning", "label", "prediction", "probability")


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class log priors and per-bucket log likelihoods of the fitted model."""
    wf = workflow(spark, data_dir)
    return models.naive_bayes_parameters(spark, wf.train_features, wf.labels, wf.num_features)


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by multinomial Naive Bayes."""
    return workflow(spark, data_dir).nb_predictions.select(*PREDICTION_COLUMNS)


def score_unlabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows without a label, scored by the Naive Bayes model."""
    wf = workflow(spark, data_dir)
    rows = wf.prepared.filter(F.col("leaning").isNull())
    feats = wf.idf_model.transform(wf.term_stages.transform(rows))
    return models.scored(wf.nb_model, feats, wf.labels, ["article_id"])


def _nb_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_counts(workflow(spark, data_dir).nb_predictions)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per observed (true class, predicted class) pair."""
    return _nb_confusion(spark, data_dir)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of test rows and the share predicted correctly."""
    return ev.metrics_row(_nb_confusion(spark, data_dir)).select("n_test", "accuracy")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 per true class, weighted by its test rows (the tuning objective)."""
    return ev.metrics_row(_nb_confusion(spark, data_dir)).select("weighted_f1")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision per true class, weighted by its test rows."""
    return ev.metrics_row(_nb_confusion(spark, data_dir)).select("weighted_precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall per true class, weighted by its test rows; equals accuracy."""
    return ev.metrics_row(_nb_confusion(spark, data_dir)).select("weighted_recall")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of every class of the dictionary."""
    wf = workflow(spark, data_dir)
    stats = ev.class_stats(ev.confusion_counts(wf.nb_predictions))
    classes = label_mapping(spark, wf.labels, "leaning")
    joined = classes.join(
        F.broadcast(stats), classes["label_index"].cast("double") == stats["c"], "left"
    )
    zero_l = F.lit(0).cast("long")
    return joined.select(
        "label_index",
        "leaning",
        F.coalesce("support", zero_l).alias("support"),
        F.coalesce("predicted", zero_l).alias("predicted"),
        F.coalesce("true_positives", zero_l).alias("true_positives"),
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
    )


def mistake_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each true class's share of all mistakes (not its error rate), with the mistake total."""
    return ev.mistake_distribution(workflow(spark, data_dir).nb_predictions, "leaning")


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrongly predicted test rows with publisher, both classes, probabilities and a 500-character preview."""
    return ev.misclassified_rows(workflow(spark, data_dir).nb_predictions, "text", 500)


def error_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes mistaken more often than their test share.

    Side outputs written to the workspace: the mistaken rows with
    500-character previews, and the named confusion matrix.
    """
    wf = workflow(spark, data_dir)
    pred = wf.nb_predictions
    write_table(ev.misclassified_rows(pred, "text", 500), new_path(spark, "error_analysis_mistakes"))
    write_table(ev.confusion_matrix(ev.confusion_counts(pred), wf.labels), new_path(spark, "confusion_matrix"))
    return ev.mistake_comparison(pred, "leaning")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named, zero-filled confusion matrix of the test predictions: one row per
    true class in index order, one count column per predicted class."""
    wf = workflow(spark, data_dir)
    return ev.confusion_matrix(ev.confusion_counts(wf.nb_predictions), wf.labels, "leaning")


def source_mistake_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rate of the test predictions per publisher, worst first."""
    return ev.source_mistake_rates(workflow(spark, data_dir).nb_predictions, "source")


def top_confident_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 wrong test predictions made with the highest confidence."""
    return ev.top_confident_mistakes(workflow(spark, data_dir).nb_predictions, 20, "text")


def lr_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted softmax regression (L2 0, 20 iterations) scored on test rows."""
    return workflow(spark, data_dir).lr_predictions(weighted=False).select(*LR_COLUMNS)


def lr_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted softmax regression scored on test rows."""
    return workflow(spark, data_dir).lr_predictions(weighted=True).select(*LR_COLUMNS)


def tuning_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation F1 of each grid candidate, with the chosen one marked."""
    result = workflow(spark, data_dir).tuned()
    best = max(range(len(result.candidates)), key=lambda i: (result.candidates[i][2], -i))
    rows = [(r, i, f, n == best) for n, (r, i, f) in enumerate(result.candidates)]
    schema = T.StructType(
        [
            T.StructField("reg_param", T.DoubleType()),
            T.StructField("max_iter", T.IntegerType()),
            T.StructField("validation_f1", T.DoubleType()),
            T.StructField("chosen", T.BooleanType()),
        ]
    )
    return literal_rows(spark, rows, schema)


def _train_and_save(wf: ArticleWorkflow, root: str) -> DataFrame:
    """Tune, fit, save, score and evaluate the final model; everything is
    written under ``root``, the metrics last."""
    result = wf.tuned()
    wf.text_model(wf.tuned_model()).write().save(f"{root}/model")
    pred = write_table(wf.tuned_predictions().select(*PREDICTION_COLUMNS), f"{root}/predictions")
    n = dict(wf.split_counts())
    metrics = ev.metrics_row(ev.confusion_counts(pred))
    row = metrics.select(
        F.lit(n.get("train", 0)).cast("long").alias("n_train"),
        F.lit(n.get("test", 0)).cast("long").alias("n_test"),
        F.lit(result.reg_param).cast("double").alias("best_reg_param"),
        F.lit(result.max_iter).cast("int").alias("best_max_iter"),
        "accuracy", "weighted_f1", "weighted_precision", "weighted_recall",
    )
    return write_table(row, f"{root}/metrics")


def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned, class-weighted logistic regression: fit, save, score, evaluate.

    Weights, class order and IDF come from training rows only.  The fitted
    pipeline is saved, the test predictions and the metrics row written.
    Scoring jobs of any later session find the model while the tables it was
    trained on stay the same.
    """
    root = keyed_path(spark, "final_model", _model_key(spark, data_dir))
    return _train_and_save(workflow(spark, data_dir), root)


CSV_COLUMNS = ("article_id", "source", "leaning", "clean_title", "clean_content")


def train_from_csv(spark: SparkSession, data_dir: str, articles: str | None = None) -> DataFrame:
    """The final model trained straight from a headed CSV export of articles.

    ``articles`` is a file or folder, by default ``news_articles.csv`` in the
    data folder, which also holds the stop list.  Columns are found by name;
    the job fails if one of ``CSV_COLUMNS`` is missing.  Short and long
    records are kept.  ``n_records`` counts all records read.
    """
    schema = T.StructType([f for f in NEWS_ARTICLES_SCHEMA.fields if f.name in CSV_COLUMNS])
    rows = read_csv(spark, articles or f"{data_dir.rstrip('/')}/news_articles.csv", schema, needed=CSV_COLUMNS)
    # Parsed once: a file with line breaks inside fields can't be split.
    rows = write_table(rows, new_path(spark, "csv_articles"))
    metrics = _train_and_save(ArticleWorkflow(spark, data_dir, articles=rows), new_path(spark, "csv_model"))
    return metrics.select(F.lit(rows.count()).cast("long").alias("n_records"), "*")


def final_model_error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes the tuned, class-weighted logistic regression gets wrong more
    often than their share of the test set (its mistake comparison)."""
    return ev.mistake_comparison(workflow(spark, data_dir).tuned_predictions(), "leaning")


def final_model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named confusion matrix of the tuned, class-weighted logistic regression."""
    wf = workflow(spark, data_dir)
    return ev.confusion_matrix(ev.confusion_counts(wf.tuned_predictions()), wf.labels, "leaning")


def final_model_misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test articles that the tuned, class-weighted logistic regression gets
    wrong, with both classes, probabilities and 1,000-character previews."""
    wf = workflow(spark, data_dir)
    previewed = ("clean_title", "clean_content")
    rows = labelled_rows(prepare_text(wf.news, keep=("article_id", "source", "leaning", *previewed)))
    test = test_rows(hash_split(rows, "article_id", wf.ratio, wf.seed))
    # Scored without the true class, so that one absent from training is a mistake, not an error.
    test = test.withColumnRenamed("leaning", "true_leaning")
    title, content = (one_line_preview(c, 1000) for c in previewed)
    keep = (
        "article_id", "source", F.col("true_leaning").alias("leaning"),
        title.alias("title_preview"), content.alias("content_preview"),
    )
    pred = models.scored(wf.text_model(wf.tuned_model()), test, wf.labels, keep)
    return pred.where("predicted_leaning != leaning")


def _model_key(spark: SparkSession, data_dir: str) -> tuple:
    return (data_dir.rstrip("/"), *input_stamp(spark, data_dir))


def saved_model_path(spark: SparkSession, data_dir: str) -> str | None:
    """The latest model that :func:`train_final_model` saved for the tables as they are."""
    root = latest_path(spark, "final_model", _model_key(spark, data_dir), last="metrics")
    return root and f"{root}/model"


def final_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> tuple[PipelineModel, list[str]]:
    """Load the saved text-to-prediction model and its class names.

    ``model_path`` names a model saved by an earlier training run; without
    it, the latest one saved for the tables as they are is used, training it
    first if there is none.
    """
    if model_path is None:
        model_path = saved_model_path(spark, data_dir)
        if model_path is None:
            train_final_model(spark, data_dir)
            model_path = saved_model_path(spark, data_dir)
    model = PipelineModel.load(model_path)
    labels = next(s.labels for s in model.stages if isinstance(s, StringIndexerModel))
    return model, list(labels)


# -- the same results in SQL (DuckDB, tables as views under their names) -------

_NB = f"WITH {sq.naive_bayes_ctes()}"

NAIVE_BAYES_MODEL_SQL = f"""{_NB}
SELECT p.idx AS label_index, p.leaning, r.range::INTEGER AS bucket, p.log_prior,
       ln((coalesce(scj.s, 0) + 1) / (p.s_c + 20000)) AS log_likelihood
FROM nb_params p CROSS JOIN range(20000) r LEFT JOIN scj ON scj.idx = p.idx AND scj.bucket = r.range
"""

NAIVE_BAYES_PREDICTIONS_SQL = f"{_NB} SELECT article_id, leaning, label, prediction, predicted_leaning, probability FROM nb_pred"

SCORE_UNLABELLED_ROWS_SQL = (
    "WITH "
    + sq.naive_bayes_ctes(
        targets="SELECT row_number() OVER () AS sid, article_id, text FROM prepared WHERE leaning IS NULL"
    )
    + " SELECT t.article_id, n.prediction, n.predicted_leaning, n.probability FROM targets t JOIN nb_scores n USING (sid)"
)

CONFUSION_COUNTS_SQL = f"{_NB} SELECT label, prediction, count(*)::BIGINT AS count FROM nb_pred GROUP BY label, prediction"

_STATS = f"""{_NB},
cc AS (SELECT label, prediction, count(*) AS n FROM nb_pred GROUP BY label, prediction),
per AS (
  SELECT c, sum(sup)::BIGINT AS support, sum(pr)::BIGINT AS predicted, sum(tp)::BIGINT AS true_positives FROM (
    SELECT label AS c, n AS sup, 0 AS pr, CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM cc
    UNION ALL SELECT prediction, 0, n, 0 FROM cc
  ) GROUP BY c
),
st AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE true_positives / predicted END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE true_positives / support END AS recall
  FROM per
),
st2 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM st
),
mets AS (
  SELECT sum(support)::BIGINT AS n_test, sum(true_positives) / sum(support) AS accuracy,
    sum(support * f1) / sum(support) AS weighted_f1, sum(support * precision) / sum(support) AS weighted_precision,
    sum(support * recall) / sum(support) AS weighted_recall
  FROM st2 WHERE support > 0
)"""

ACCURACY_SQL = f"{_STATS} SELECT n_test, accuracy FROM mets"
WEIGHTED_F1_SQL = f"{_STATS} SELECT weighted_f1 FROM mets"
WEIGHTED_PRECISION_SQL = f"{_STATS} SELECT weighted_precision FROM mets"
WEIGHTED_RECALL_SQL = f"{_STATS} SELECT weighted_recall FROM mets"

PER_CLASS_METRICS_SQL = f"""{_STATS}
SELECT c.idx AS label_index, c.leaning, coalesce(s.support, 0)::BIGINT AS support,
  coalesce(s.predicted, 0)::BIGINT AS predicted, coalesce(s.true_positives, 0)::BIGINT AS true_positives,
  coalesce(s.precision, 0.0) AS precision, coalesce(s.recall, 0.0) AS recall, coalesce(s.f1, 0.0) AS f1
FROM classes c LEFT JOIN st2 s ON s.c = c.idx
"""

MISTAKE_DISTRIBUTION_SQL = f"""{_NB}
SELECT leaning, mistake_count, ((20000 * mistake_count + total) // (2 * total)) / 100.0 AS mistake_percentage,
       total AS total_mistakes
FROM (
  SELECT leaning, count(*)::BIGINT AS mistake_count, (sum(count(*)) OVER ())::BIGINT AS total
  FROM nb_pred WHERE label <> prediction GROUP BY leaning
)
"""

MISCLASSIFIED_ROWS_SQL = (
    _NB
    + r""" SELECT article_id, source, leaning, predicted_leaning, probability,
       substr(regexp_replace(text, '[\r\n]+', ' ', 'g'), 1, 500) AS text_preview
FROM nb_pred WHERE label <> prediction"""
)

ERROR_ANALYSIS_REPORT_SQL = f"""{_NB},
per AS (
  SELECT leaning, count(*)::BIGINT AS test_count, count(*) FILTER (WHERE label <> prediction)::BIGINT AS mistake_count
  FROM nb_pred GROUP BY leaning
),
tot AS (SELECT *, sum(test_count) OVER () AS nt, sum(mistake_count) OVER () AS nm FROM per),
pct AS (
  SELECT leaning, test_count, ((20000 * test_count + nt) // (2 * nt)) / 100.0 AS test_percentage, mistake_count,
    CASE WHEN nm = 0 THEN 0.0 ELSE ((20000 * mistake_count + nm) // (2 * nm)) / 100.0 END AS mistake_percentage
  FROM tot
)
SELECT *, mistake_percentage > test_percentage AS over_represented FROM pct
"""

SOURCE_MISTAKE_RATES_SQL = f"""{_NB}
SELECT source, test_rows, mistakes, error_rate,
  (row_number() OVER (ORDER BY error_rate DESC, test_rows DESC, source ASC NULLS LAST))::INTEGER AS rank
FROM (
  SELECT source, count(*)::BIGINT AS test_rows, count(*) FILTER (WHERE label <> prediction)::BIGINT AS mistakes,
         count(*) FILTER (WHERE label <> prediction) / count(*) AS error_rate
  FROM nb_pred GROUP BY source
)
"""

TOP_CONFIDENT_MISTAKES_SQL = f"""{_NB}
SELECT (row_number() OVER (ORDER BY confidence DESC, article_id, text))::INTEGER AS rank,
       article_id, leaning, predicted_leaning, confidence
FROM (
  SELECT article_id, leaning, predicted_leaning, probability[prediction::INTEGER + 1] AS confidence, text
  FROM nb_pred WHERE label <> prediction
)
ORDER BY rank LIMIT 20
"""
