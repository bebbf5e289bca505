"""Streaming jobs: resuming after a stop, copies and late rows, merge laws."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from slant.plans import incoming
from slant.sources.tables import read_table
from slant.streaming.keyed_table import KeyedPredictionTable
from tests.compare import assert_same_rows, duck


def test_dedup_resumes_without_loss_or_repeats(spark, sf001, scratch):
    root = os.path.join(scratch, "dedup-" + uuid.uuid4().hex)
    folder = os.path.join(root, "incoming_articles.parquet")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    src = read_table(spark, sf001, "incoming_articles")
    bucket = F.abs(F.hash("article_id")) % 3

    def keys(df):
        return {(r.article_id, r.ingested_at) for r in df.select("article_id", "ingested_at").collect()}

    # First delivery files, then the job stops.
    src.filter(bucket == 0).coalesce(1).write.mode("append").parquet(folder)
    first = incoming.stream_dedup_incoming(spark, root, output=out, checkpoint=ckpt)
    assert keys(first) == keys(src.filter(bucket == 0))
    # More files arrive while stopped: re-sent copies of delivered rows, new
    # rows, and rows older than those already seen.  The restart resumes.
    src.filter(bucket <= 1).orderBy(F.desc("ingested_at")).coalesce(1).write.mode("append").parquet(folder)
    src.filter(bucket == 2).coalesce(1).write.mode("append").parquet(folder)
    result = incoming.stream_dedup_incoming(spark, root, output=out, checkpoint=ckpt)
    assert result.count() == len(keys(src))
    assert keys(result) == keys(src)


def _scored(spark, rows):
    return spark.createDataFrame(
        rows,
        "article_id long, ingested_at timestamp, prediction double, predicted_leaning string, probability array<double>",
    )


def test_keyed_table_merge_laws(spark, scratch):
    import datetime as dt

    t = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    deliveries = [
        (1, t[0], 0.0, "a", [0.9, 0.1]),
        (1, t[2], 1.0, "b", [0.2, 0.8]),
        (2, t[1], 0.0, "a", [0.6, 0.4]),
        (1, t[1], 0.0, "a", [0.7, 0.3]),
        (3, t[4], 1.0, "b", [0.1, 0.9]),
        (2, t[3], 1.0, "b", [0.3, 0.7]),
    ]

    def run(batches):
        table = KeyedPredictionTable(spark, os.path.join(scratch, "keyed-" + uuid.uuid4().hex))
        for i, b in enumerate(batches):
            table.merge(_scored(spark, b), i)
        return table, sorted(tuple(r) for r in table.read().collect())

    _, one = run([deliveries])
    _, many = run([[d] for d in reversed(deliveries)])
    _, mixed = run([deliveries[3:], deliveries[:3]])
    assert one == many == mixed
    table, state = run([deliveries[:2], deliveries[2:]])
    table.merge(_scored(spark, deliveries[2:]), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == state
    table.merge(_scored(spark, deliveries[2:]), 7)  # the same batch again under another number
    assert sorted(tuple(r) for r in table.read().collect()) == state
    by_id = {r[0]: r for r in one}
    assert by_id[1][1] == t[2] and by_id[1][2] == 3 and by_id[1][4] == "b"
    assert by_id[2][1] == t[3] and by_id[2][2] == 2


def test_stream_score_equals_batch_scoring_of_distinct_deliveries(spark, sf001):
    streamed = incoming.stream_score_incoming(spark, sf001)
    keys = streamed.select("article_id", "ingested_at")
    assert keys.count() == keys.distinct().count()
    upserted = incoming.upsert_scored_articles(spark, sf001)
    assert upserted.count() == keys.select("article_id").distinct().count()
    assert upserted.agg(F.sum("n_deliveries")).first()[0] == keys.count()


@pytest.fixture(scope="module")
def staged(spark, sf001, scratch):
    """A data folder whose incoming table arrives as four files.

    Files hold hash buckets of the deliveries in turn, the last one also
    re-sending the first bucket, so later files carry deliveries older than
    ones already seen (late rows) and copies of delivered rows.
    """
    root = os.path.join(scratch, "staged-" + uuid.uuid4().hex)
    for t in ("news_articles", "stop_terms", "run_configs"):
        read_table(spark, sf001, t).coalesce(1).write.parquet(os.path.join(root, f"{t}.parquet"))
    src = read_table(spark, sf001, "incoming_articles")
    bucket = F.abs(F.hash("article_id", "ingested_at")) % 3
    folder = os.path.join(root, "incoming_articles.parquet")
    for part in (src.filter(bucket == 0), src.filter(bucket == 1), src.filter(bucket == 2), src.filter(bucket == 0)):
        part.coalesce(1).write.mode("append").parquet(folder)
    return root


MULTI_BATCH = [
    ("stream_dedup_incoming", incoming.stream_dedup_incoming, incoming.STREAM_DEDUP_INCOMING_SQL),
    ("incoming_arrivals_per_hour", incoming.incoming_arrivals_per_hour, incoming.INCOMING_ARRIVALS_PER_HOUR_SQL),
    ("late_arrival_report", incoming.late_arrival_report, incoming.LATE_ARRIVAL_REPORT_SQL),
    ("stream_score_incoming", incoming.stream_score_incoming, incoming.STREAM_SCORE_INCOMING_SQL),
    ("stream_prediction_share_by_day", incoming.stream_prediction_share_by_day, incoming.STREAM_PREDICTION_SHARE_BY_DAY_SQL),
    ("upsert_scored_articles", incoming.upsert_scored_articles, incoming.UPSERT_SCORED_ARTICLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", MULTI_BATCH, ids=[m[0] for m in MULTI_BATCH])
def test_one_file_per_micro_batch(spark, staged, name, job, sql):
    got = job(spark, staged, max_files_per_trigger=1).collect()
    want = duck(staged).execute(sql).fetchall()
    assert_same_rows(got, want)


RESTARTABLE = [
    ("stream_score_incoming", incoming.stream_score_incoming, incoming.STREAM_SCORE_INCOMING_SQL, "output"),
    ("upsert_scored_articles", incoming.upsert_scored_articles, incoming.UPSERT_SCORED_ARTICLES_SQL, "table"),
]


@pytest.mark.parametrize("name,job,sql,sink", RESTARTABLE, ids=[r[0] for r in RESTARTABLE])
def test_resume_after_stop_equals_one_run(spark, sf001, scratch, name, job, sql, sink):
    root = os.path.join(scratch, f"{name}-" + uuid.uuid4().hex)
    for t in ("news_articles", "stop_terms", "run_configs"):
        read_table(spark, sf001, t).coalesce(1).write.parquet(os.path.join(root, f"{t}.parquet"))
    src = read_table(spark, sf001, "incoming_articles")
    bucket = F.abs(F.hash("article_id", "ingested_at")) % 4
    folder = os.path.join(root, "incoming_articles.parquet")
    state = {sink: os.path.join(root, "sink"), "checkpoint": os.path.join(root, "ckpt")}
    src.filter(bucket <= 1).coalesce(1).write.mode("append").parquet(folder)
    job(spark, root, max_files_per_trigger=1, **state)
    # Stopped; more files arrive, including re-sent copies; the job resumes.
    src.filter(bucket >= 1).coalesce(1).write.mode("append").parquet(folder)
    src.filter(bucket == 0).coalesce(1).write.mode("append").parquet(folder)
    got = job(spark, root, max_files_per_trigger=1, **state).collect()
    assert_same_rows(got, duck(root).execute(sql).fetchall())


def test_new_checkpoint_on_an_existing_table(spark, staged, scratch):
    table = os.path.join(scratch, "table-" + uuid.uuid4().hex)
    first = incoming.upsert_scored_articles(spark, staged, table=table).collect()
    again = incoming.upsert_scored_articles(spark, staged, table=table).collect()
    assert_same_rows(again, [tuple(r) for r in first])


def test_copies_are_dropped_without_shuffling_text(spark, sf001):
    model, labels = incoming.naive_bayes_text_model(spark, sf001)
    scored = incoming.inc.score_deliveries(read_table(spark, sf001, "incoming_articles"), model, labels)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    above_aggregate = plan.split("Aggregate", 1)[1].split("\n", 1)[0]
    assert "article_id" in above_aggregate and "text" not in above_aggregate


def test_monitors_on_an_empty_stream(spark, sf001, scratch):
    root = os.path.join(scratch, "empty-" + uuid.uuid4().hex)
    for t in ("news_articles", "stop_terms"):
        read_table(spark, sf001, t).coalesce(1).write.parquet(os.path.join(root, f"{t}.parquet"))
    read_table(spark, sf001, "incoming_articles").limit(0).coalesce(1).write.parquet(
        os.path.join(root, "incoming_articles.parquet")
    )
    hours = incoming.incoming_arrivals_per_hour(spark, root)
    assert hours.count() == 0
    assert hours.columns == ["window_start", "window_end", "n_rows", "deliveries"]
    assert incoming.late_arrival_report(spark, root).count() == 0
    assert incoming.stream_prediction_share_by_day(spark, root).count() == 0
    assert incoming.upsert_scored_articles(spark, root).count() == 0
