"""Jobs that help people review labels, predictions and the model's age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slant.functions.split import unit_hash
from slant.functions.text import combined_text
from slant.functions.time import utc_day
from slant.operators import evaluation as ev
from slant.operators.crossfit import fit_classifier, fold_of, likeliest, score_out_of_fold
from slant.operators.explain import term_contributions
from slant.operators.labels import index_to_name
from slant.operators.prepare import labelled_rows, prepare_text
from slant.operators.split import time_cutoff
from slant.plans.models import final_model
from slant.plans.workflow import workflow
from slant.session import new_path, write_table
from slant.sources.tables import read_table
from slant.streaming.incoming import DELIVERY_KEY, with_text


def label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled article scored by a model that never saw it.

    ``label_probability`` is what that model gives to the article's own label.
    Labels that it disagrees with are suspect; they are also written to a
    review table.  Rows of one article share a fold.
    """
    wf = workflow(spark, data_dir)
    rows = wf.hashed.select("article_id", "source", "leaning", fold_of(F.col("u")).alias("fold"), "raw_features")
    scored = score_out_of_fold(rows, wf.fold_classifiers)
    place = F.array_position("classes", F.col("leaning")).cast("int")
    reviewed = scored.select(
        "article_id", "source", "leaning", "fold", "predicted_leaning",
        F.coalesce(F.get("probability", place - 1), F.lit(0.0)).alias("label_probability"),
        (~F.col("predicted_leaning").eqNullSafe(F.col("leaning"))).alias("suspect"),
    )
    reviewed = write_table(reviewed, new_path(spark, "label_review"))
    write_table(reviewed.where("suspect"), new_path(spark, "suspect_labels"))
    return reviewed


def publisher_leaning_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each predicted leaning's share of a publisher's articles by month, and how
    it changed since the publisher's month before.

    Labelled and incoming articles count alike, copies once.  Models of the
    label review score them, so none was trained on an article that it scores.
    Copies are dropped after scoring, when only a digest of the text is left.
    """
    wf = workflow(spark, data_dir)
    each = lambda name: read_table(spark, data_dir, name).select(
        "article_id", "source", "published_at", combined_text("clean_title", "clean_content").alias("text")
    )
    rows = each("news_articles").unionAll(each("incoming_articles")).where("text != '' and published_at is not null")
    rows = rows.withColumn("fold", fold_of(unit_hash("article_id", wf.seed)))
    scored = score_out_of_fold(wf.term_stages.transform(rows), wf.fold_classifiers)
    articles = scored.select(
        "article_id", "source", "published_at", F.sha2("text", 256).alias("digest"), "predicted_leaning"
    ).distinct()
    names = sorted(r.leaning for r in wf.class_names.collect())
    monthly = articles.groupBy("source", F.trunc(utc_day("published_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.array(
            *(
                F.struct(F.lit(name).alias("leaning"), F.count_if(F.col("predicted_leaning") == name).alias("predicted"))
                for name in names
            )
        ).alias("leanings"),
    )
    shares = monthly.select("source", "month", "articles", F.inline("leanings")).withColumn(
        "share", F.col("predicted") / F.col("articles")
    )
    before = F.lag("share").over(Window.partitionBy("source", "leaning").orderBy("month"))
    return shares.select(
        "source", "month", "leaning", "articles", "predicted", "share", (F.col("share") - before).alias("change")
    )


def model_aging_report(spark: SparkSession, data_dir: str, ratio: float = 0.85) -> DataFrame:
    """Test metrics of each later month for a model of the earliest articles.

    The first ``ratio`` of the dated, labelled articles train it; all later
    ones are test rows.  A class that is absent from training counts as
    mistaken.
    """
    wf = workflow(spark, data_dir)
    dated = labelled_rows(prepare_text(wf.news, keep=("leaning", "published_at"))).where("published_at is not null")
    terms = wf.term_stages.transform(dated).select("leaning", "published_at", "raw_features")
    terms = write_table(terms, new_path(spark, "dated_terms"))
    cutoff = F.timestamp_micros(F.lit(time_cutoff(terms, "published_at", ratio)).cast("long"))
    later = terms.where(F.col("published_at") > cutoff)
    month = F.trunc(utc_day("published_at"), "month").alias("month")
    classifier = fit_classifier(terms.where(F.col("published_at") <= cutoff))
    if classifier:
        names = F.array(*map(F.lit, classifier.labels))
        guess = likeliest(F.col("probability"), names)
        scored = classifier.with_probabilities(later).select(month, "leaning", guess.alias("predicted_leaning"))
    else:
        scored = later.select(month, "leaning", F.lit(None).cast("string").alias("predicted_leaning"))
    metrics = ev.metrics_row(ev.confusion_counts(scored, "leaning", "predicted_leaning", ["month"]), ["month"])
    return metrics.select("month", cutoff.alias("cutoff"), "n_test", "accuracy", "weighted_f1")


def explain_incoming_predictions(
    spark: SparkSession, data_dir: str, model_path: str | None = None, terms: int = 10
) -> DataFrame:
    """The ``terms`` tokens of each incoming delivery that most favoured its
    predicted leaning over the next likely one, by the saved final model."""
    model, labels = final_model(spark, data_dir, model_path)
    deliveries = with_text(read_table(spark, data_dir, "incoming_articles")).where("text != ''")
    found = term_contributions(deliveries.select(*DELIVERY_KEY, "text"), model, DELIVERY_KEY).where("contribution > 0")
    # Copies of a delivery have equal tokens, which share a rank.
    order = Window.partitionBy(*DELIVERY_KEY).orderBy(F.desc("contribution"), "token")
    top = found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= terms)
    return top.dropDuplicates([*DELIVERY_KEY, "rank"]).select(
        *DELIVERY_KEY,
        index_to_name("predicted", labels).alias("predicted_leaning"),
        index_to_name("runner_up", labels).alias("runner_up"),
        "rank", "token", "occurrences", "contribution",
    )
