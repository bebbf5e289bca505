"""Label review, explanations, model aging and publisher drift.

The articles here are made up: each leaning has words of its own, so that a
classifier can tell them apart and expected rows can be written by hand.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from slant.operators.explain import term_contributions
from slant.operators.split import time_cutoff
from slant.plans import experiments, models, review
from slant.session import new_path
from slant.sources.schemas import INCOMING_ARTICLES_SCHEMA, NEWS_ARTICLES_SCHEMA, RUN_CONFIGS_SCHEMA

WORDS = {"left": "union strike wages", "right": "border order duty", "center": "budget council report"}


def folder(spark, news, incoming=()):
    """A data folder with these articles, given as dicts; other columns are null."""
    root = new_path(spark, "articles")
    for name, rows, schema in (
        ("news_articles", news, NEWS_ARTICLES_SCHEMA), ("incoming_articles", incoming, INCOMING_ARTICLES_SCHEMA)
    ):
        table = spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)
        table.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([("the", "en")], "term string, lang string").write.parquet(f"{root}/stop_terms.parquet")
    return root


def article(i, kind, day, source="Post", leaning=None):
    text = f"the {WORDS[kind]} {WORDS[kind]} item{i % 7}"
    when = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return {
        "article_id": i, "source": source, "leaning": leaning, "clean_title": "Title", "clean_content": text,
        "published_at": when, "ingested_at": when,
    }


def utc(value: dt.datetime) -> dt.datetime:
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value


@pytest.fixture(scope="module")
def known(spark):
    kinds = ["left", "left", "right"]
    return [article(i, kinds[i % 3], "2024-01-05", "Old", kinds[i % 3]) for i in range(90)]


def test_cutoff_is_the_exact_quantile(spark):
    pick = random.Random(4)
    for spread in (1, 50, 10**7, 10**15):
        for n, ratio in ((1, 0.85), (20, 0.85), (137, 0.85), (137, 1.0), (100, 0.3)):
            times = [pick.randrange(-spread, spread) for _ in range(n)]
            rows = spark.createDataFrame([(t,) for t in times] + [(None,)] * 9, "t long")
            expected = next(t for t in sorted(times) if 100 * sum(x <= t for x in times) >= round(100 * ratio) * n)
            assert time_cutoff(rows.select(F.timestamp_micros("t").alias("at")), "at", ratio) == expected
    assert time_cutoff(rows.where("false").select(F.timestamp_micros("t").alias("at")), "at", 0.5) is None


def test_wrong_labels_are_suspect(spark, known):
    news = [dict(r) for r in known]
    news[4]["leaning"], news[5]["leaning"] = "right", "left"  # the other way round by their words
    alone = article(900, "center", "2024-01-05", leaning="center")  # no other row has this label
    rows = {r.article_id: r for r in review.label_review(spark, folder(spark, [*news, news[7], alone])).collect()}
    assert {i for i, r in rows.items() if r.suspect} == {4, 5, 900}
    assert rows[4].predicted_leaning == "left" and rows[4].label_probability < 0.5
    assert rows[5].predicted_leaning == "right" and rows[900].label_probability == 0
    assert {r.fold for r in rows.values()} == set(range(5))


def test_own_label_never_changes_a_prediction(spark, sf0001):
    news = spark.read.parquet(f"{sf0001}/news_articles.parquet").where("leaning is not null")
    chosen = news.where("clean_content != ''").select(F.min("article_id")).first()[0]
    results = []
    for label in ("center", "right", "unheard of"):
        root = new_path(spark, "articles")
        changed = F.when(F.col("article_id") == chosen, F.lit(label)).otherwise(F.col("leaning"))
        news.withColumn("leaning", changed).coalesce(1).write.parquet(f"{root}/news_articles.parquet")
        spark.read.parquet(f"{sf0001}/stop_terms.parquet").write.parquet(f"{root}/stop_terms.parquet")
        row = review.label_review(spark, root).where(F.col("article_id") == chosen).first()
        results.append((row.fold, row.predicted_leaning))
    assert len(set(results)) == 1


def test_model_of_early_articles_by_month(spark, known):
    later = [
        article(100, "left", "2024-03-31T23:59:59", leaning="left"),
        article(101, "right", "2024-04-01", leaning="right"),
        article(102, "left", "2024-04-02", leaning="right"),
        article(103, "center", "2024-06-30", leaning="center"),  # a class that training lacks
        {**article(104, "left", "2024-06-30", leaning="left"), "published_at": None},
    ]
    rows = review.model_aging_report(spark, folder(spark, [*later, *known]), ratio=0.95).collect()
    found = {r.month.isoformat(): (r.n_test, r.accuracy, round(r.weighted_f1, 6)) for r in rows}
    # In April one of two is right: precision 1, recall 1/2 for "right".
    assert found == {"2024-03-01": (1, 1.0, 1.0), "2024-04-01": (2, 0.5, 0.666667), "2024-06-01": (1, 0.0, 0.0)}
    assert {utc(r.cutoff) for r in rows} <= {dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 0, 0)}


def test_drift_of_publishers(spark, known):
    incoming = [
        article(200, "left", "2024-02-01", "A"), article(201, "left", "2024-02-03", "A"),
        article(201, "left", "2024-02-03", "A"),  # a copy
        article(202, "right", "2024-05-01", "A"), article(203, "left", "2024-05-31T23:00:00", "A"),
        article(204, "right", "2024-02-01", None),
        {**article(205, "right", "2024-02-01", "A"), "published_at": None},
        {**article(206, "right", "2024-02-01", "A"), "clean_title": None, "clean_content": " "},
    ]
    rows = review.publisher_leaning_drift(spark, folder(spark, known, incoming)).where("source is null or source = 'A'")
    assert {(r.source, r.month.month, r.leaning): tuple(r)[3:] for r in rows.collect()} == {
        ("A", 2, "left"): (2, 2, 1.0, None), ("A", 2, "right"): (2, 0, 0.0, None),
        ("A", 5, "left"): (2, 1, 0.5, -0.5), ("A", 5, "right"): (2, 1, 0.5, 0.5),
        (None, 2, "left"): (1, 0, 0.0, None), (None, 2, "right"): (1, 1, 1.0, None),
    }


def test_contributions_sum_to_the_log_odds(spark, sf001):
    model, labels = models.final_model(spark, sf001)
    texts = spark.read.parquet(f"{sf001}/incoming_articles.parquet").limit(40)
    rows = texts.select(F.col("article_id").alias("row"), F.lower("clean_content").alias("text"))
    rows = rows.where("text != ''").groupBy("row").agg(F.min("text").alias("text"))
    scored = {r.row: r.probability for r in model.transform(rows).select("row", "probability").collect()}
    parts = term_contributions(rows, model, ["row"]).groupBy("row", "predicted", "runner_up").agg(F.sum("contribution").alias("total"))
    intercept = model.stages[-1].interceptVector
    found = parts.collect()
    assert len(found) == len(scored) > 0
    for r in found:
        odds = math.log(scored[r.row][r.predicted] / scored[r.row][r.runner_up])
        assert r.total + intercept[r.predicted] - intercept[r.runner_up] == pytest.approx(odds, abs=1e-6)


def test_best_terms_of_a_delivery(spark, known):
    asked = {**article(300, "left", "2024-02-01"), "clean_content": "the wages wages wages strike border item1"}
    root = folder(spark, known, [asked, asked])
    rows = review.explain_incoming_predictions(spark, root).orderBy("rank").collect()
    assert [(r.rank, r.token, r.occurrences) for r in rows][:2] == [(1, "wages", 3), (2, "strike", 1)]
    assert {(r.predicted_leaning, r.runner_up) for r in rows} == {("left", "right")}
    assert all(r.contribution > 0 and r.token != "border" for r in rows)


def test_later_sessions_find_the_saved_model(spark, known, monkeypatch):
    root = folder(spark, known, [article(300, "right", "2024-02-01")])
    models.train_final_model(spark, root)
    path = models.saved_model_path(spark, root)
    monkeypatch.setattr(models, "train_final_model", None)  # nothing may train again
    assert models.final_model(spark, root)[1] == ["left", "right"]
    more = spark.createDataFrame([tuple(known[0].get(f) for f in NEWS_ARTICLES_SCHEMA.names)], NEWS_ARTICLES_SCHEMA)
    more.write.mode("append").parquet(f"{root}/news_articles.parquet")
    assert path and models.saved_model_path(spark, root) is None


def test_known_runs_are_not_fitted_again(spark, known, monkeypatch):
    root = folder(spark, known)
    config = (1, "naive_bayes", 0.8, False, False, None, None, None, None, None, 42, 500, "leaning", "made up")
    write = lambda rows, mode: spark.createDataFrame(rows, RUN_CONFIGS_SCHEMA).write.mode(mode).parquet(f"{root}/run_configs.parquet")
    write([config], "errorifexists")
    first = experiments.run_experiment_suite(spark, root).collect()
    fitted, fit = [], experiments._run_predictions
    monkeypatch.setattr(experiments, "_run_predictions", lambda *args: fitted.append(args[2].run_id) or fit(*args))
    write([(2, *config[1:2], 0.9, *config[3:])], "append")
    second = experiments.run_experiment_suite(spark, root).orderBy("run_id").collect()
    assert fitted == [2] and second[0][:-1] == first[0][:-1] and len(second) == 2
    assert sum(r.is_best for r in second) == 1
