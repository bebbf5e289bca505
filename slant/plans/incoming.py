"""Jobs over incoming, unlabelled article deliveries (batch and streaming).

Streaming jobs read ``incoming_articles`` as a file stream, keep their
progress under a checkpoint folder in the workspace, drain what is
available, and return the final result read back from their sink.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slant.plans import sql_fragments as sq
from slant.plans.models import final_model
from slant.plans.workflow import workflow
from slant.session import new_path, write_table
from slant.sources.schemas import INCOMING_ARTICLES_SCHEMA
from slant.sources.tables import read_table, stream_table
from slant.streaming import incoming as inc
from slant.streaming.keyed_table import KeyedPredictionTable
from slant.streaming.runner import drain, ledger_latest, to_files, to_ledger

# Micro-batch bound: a backlog of files is drained in checkpointed batches of
# at most this many files rather than one unbounded batch.
MAX_FILES_PER_TRIGGER = 1000

SCORED_SCHEMA = (
    "article_id bigint, ingested_at timestamp, prediction double, "
    "predicted_leaning string, probability array<double>"
)


def _incoming_stream(spark: SparkSession, data_dir: str, max_files: int) -> DataFrame:
    return stream_table(spark, data_dir, "incoming_articles", max_files_per_trigger=max_files)


def naive_bayes_text_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, list[str]]:
    """The Naive Bayes model of the 85% split as one text-to-prediction pipeline."""
    wf = workflow(spark, data_dir)
    return wf.text_model(wf.nb_model), wf.labels


def incoming_known_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct incoming deliveries of articles that already carry a label.

    The labelled table is reduced to one row per article first (row count
    and its distinct labels, at most the number of classes), so a heavily
    repeated article costs one row in the join.  Deliveries are joined
    before they are de-duplicated: only the few matching rows are then
    de-duplicated, and they are already partitioned by article.
    """
    news = read_table(spark, data_dir, "news_articles").select("article_id", "leaning")
    known = news.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("labelled_rows"),
        F.sort_array(F.collect_set("leaning")).alias("known_leanings"),
    )
    # Spark splits a frequent article's deliveries only where both sides are plain reads.
    known = write_table(known, new_path(spark, "known_articles"))
    deliveries = read_table(spark, data_dir, "incoming_articles").select(*inc.DELIVERY_KEY)
    matched = deliveries.join(known, "article_id", "inner")
    return matched.dropDuplicates(inc.DELIVERY_KEY).select(
        "article_id", "ingested_at", "labelled_rows", "known_leanings"
    )


def score_incoming_batch(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every distinct incoming delivery with the saved final model.

    ``model_path`` names a saved model (by default the one the final training
    job saved).  Deliveries with empty text are written to a reject table
    with a reason; predictions are written to a table and returned from it.
    """
    model, labels = final_model(spark, data_dir, model_path)
    deliveries = inc.with_text(read_table(spark, data_dir, "incoming_articles"))
    rejects = (
        deliveries.filter(F.col("text") == F.lit(""))
        .select(*inc.DELIVERY_KEY)
        .distinct()
        .withColumn("reason", F.lit("empty_text"))
    )
    write_table(rejects, new_path(spark, "incoming_rejects"))
    scored = inc.score_deliveries(deliveries, model, labels)
    return write_table(scored, new_path(spark, "incoming_predictions"))


# -- streaming -----------------------------------------------------------------


def stream_dedup_incoming(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """One row per distinct delivery, written exactly once to a Parquet table."""
    output = output or new_path(spark, "incoming_deliveries")
    checkpoint = checkpoint or new_path(spark, "checkpoints")
    stream = inc.distinct_deliveries(_incoming_stream(spark, data_dir, max_files_per_trigger))
    drain(to_files(stream, output, checkpoint))
    return spark.read.schema(INCOMING_ARTICLES_SCHEMA).parquet(output)


def incoming_arrivals_per_hour(
    spark: SparkSession, data_dir: str, ledger: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Rows and distinct deliveries per hour of arrival, kept current as late
    rows arrive."""
    ledger = ledger or new_path(spark, "arrivals_ledger")
    checkpoint = checkpoint or new_path(spark, "checkpoints")
    drain(to_ledger(inc.hourly_arrivals(_incoming_stream(spark, data_dir, max_files_per_trigger)), ledger, checkpoint))
    empty = inc.hourly_arrivals(read_table(spark, data_dir, "incoming_articles").limit(0))
    return ledger_latest(spark, ledger, ["window_start", "window_end"], empty)


def late_arrival_report(
    spark: SparkSession, data_dir: str, ledger: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Per arrival day: deliveries, late ones, undated ones, longest delay."""
    ledger = ledger or new_path(spark, "lateness_ledger")
    checkpoint = checkpoint or new_path(spark, "checkpoints")
    drain(to_ledger(inc.daily_lateness(_incoming_stream(spark, data_dir, max_files_per_trigger)), ledger, checkpoint))
    empty = inc.daily_lateness(read_table(spark, data_dir, "incoming_articles").limit(0))
    return ledger_latest(spark, ledger, ["day"], empty).select(
        "day", "deliveries", "late", "no_published", "max_delay_hours"
    )


def stream_score_incoming(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Score deliveries as they arrive with the Naive Bayes model; each
    distinct non-empty delivery is appended to the predictions table once."""
    output = output or new_path(spark, "stream_predictions")
    checkpoint = checkpoint or new_path(spark, "checkpoints")
    model, labels = naive_bayes_text_model(spark, data_dir)
    stream = inc.score_deliveries(_incoming_stream(spark, data_dir, max_files_per_trigger), model, labels)
    drain(to_files(stream, output, checkpoint))
    return spark.read.schema(SCORED_SCHEMA).parquet(output)


def stream_prediction_share_by_day(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Share of each predicted class among scored deliveries per arrival day.

    Reads the scored-delivery table as a stream and keeps per-day counts in
    a checkpointed update-mode aggregate; shares are taken over each day.
    """
    predictions = new_path(spark, "stream_predictions")
    stream_score_incoming(spark, data_dir, output=predictions, max_files_per_trigger=max_files_per_trigger)
    ledger = new_path(spark, "prediction_share_ledger")
    scored = (
        spark.readStream.schema(SCORED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(predictions)
    )
    drain(to_ledger(inc.daily_prediction_counts(scored), ledger, new_path(spark, "checkpoints")))
    empty = inc.daily_prediction_counts(spark.read.schema(SCORED_SCHEMA).parquet(predictions).limit(0))
    counts = ledger_latest(spark, ledger, ["day", "predicted_leaning"], empty)
    day_total = F.sum("deliveries").over(Window.partitionBy("day"))
    return counts.select("day", "predicted_leaning", "deliveries", (F.col("deliveries") / day_total).alias("share"))


def upsert_scored_articles(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Current prediction per incoming article, merged batch by batch."""
    table = table or new_path(spark, "current_predictions")
    checkpoint = checkpoint or new_path(spark, "checkpoints")
    model, labels = naive_bayes_text_model(spark, data_dir)
    keyed = KeyedPredictionTable(spark, table)
    stream = inc.score_deliveries(_incoming_stream(spark, data_dir, max_files_per_trigger), model, labels)
    drain(
        stream.writeStream.outputMode("append")
        .foreachBatch(keyed.merge)
        .option("checkpointLocation", checkpoint)
    )
    return keyed.read()


# -- the same results in SQL (DuckDB, tables as views under their names) -------

INCOMING_KNOWN_ARTICLES_SQL = """
SELECT d.article_id, d.ingested_at, k.labelled_rows, k.known_leanings
FROM (SELECT DISTINCT article_id, ingested_at FROM incoming_articles) d
JOIN (
  SELECT article_id, count(*)::BIGINT AS labelled_rows,
         coalesce(list(DISTINCT leaning ORDER BY leaning) FILTER (WHERE leaning IS NOT NULL), []::VARCHAR[]) AS known_leanings
  FROM news_articles GROUP BY article_id
) k USING (article_id)
"""

STREAM_DEDUP_INCOMING_SQL = "SELECT DISTINCT * FROM incoming_articles"

INCOMING_ARRIVALS_PER_HOUR_SQL = """
SELECT date_trunc('hour', ingested_at) AS window_start,
       date_trunc('hour', ingested_at) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS n_rows, count(DISTINCT (article_id, ingested_at))::BIGINT AS deliveries
FROM incoming_articles GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(ingested_at AS DATE) AS day, count(*)::BIGINT AS deliveries,
  count(*) FILTER (WHERE published_at < ingested_at - INTERVAL 24 HOUR)::BIGINT AS late,
  count(*) FILTER (WHERE published_at IS NULL)::BIGINT AS no_published,
  max(epoch_us(ingested_at) - epoch_us(published_at)) / 3600000000.0 AS max_delay_hours
FROM (SELECT DISTINCT article_id, ingested_at, published_at FROM incoming_articles)
GROUP BY 1
"""

_DELIVERY_TARGETS = (
    "SELECT row_number() OVER () AS sid, article_id, ingested_at, text FROM ("
    f"SELECT DISTINCT article_id, ingested_at, {sq.TEXT_EXPR} AS text FROM incoming_articles"
    ") WHERE text <> ''"
)

_SCORED = f"""WITH {sq.naive_bayes_ctes(targets=_DELIVERY_TARGETS)},
scored AS (
  SELECT t.article_id, t.ingested_at, n.prediction, n.predicted_leaning, n.probability
  FROM targets t JOIN nb_scores n USING (sid)
)"""

STREAM_SCORE_INCOMING_SQL = f"{_SCORED} SELECT * FROM scored"

STREAM_PREDICTION_SHARE_BY_DAY_SQL = f"""{_SCORED}
SELECT day, predicted_leaning, deliveries, deliveries / sum(deliveries) OVER (PARTITION BY day) AS share FROM (
  SELECT CAST(ingested_at AS DATE) AS day, predicted_leaning, count(*)::BIGINT AS deliveries
  FROM scored GROUP BY 1, 2
)
"""

UPSERT_SCORED_ARTICLES_SQL = f"""{_SCORED}
SELECT article_id, max(ingested_at) AS ingested_at, count(*)::BIGINT AS n_deliveries,
  arg_max(prediction, ingested_at) AS prediction, arg_max(predicted_leaning, ingested_at) AS predicted_leaning,
  arg_max(probability, ingested_at) AS probability
FROM scored GROUP BY article_id
"""
