"""CSV export/ingest, schema checks and the quarantine split."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slant.plans import audit, ingest, models
from slant.session import new_path
from slant.sources.csv import ROWS_PER_FILE, read_csv, write_csv
from slant.sources.tables import read_table


def test_csv_edge_rows_round_trip(spark, scratch):
    # Made-up rows with empty fields, quotes, commas and line breaks.
    rows = [
        (1, None, None),
        (2, " ", 'x "q", y\nz'),
        (3, "only", "a\r\nb\rc"),
        (4, " lead", "trail  "),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = os.path.join(scratch, "edge_csv")
    write_csv(df, path)
    back = {r.id: (r.a, r.b) for r in read_csv(spark, path, df.schema).collect()}
    assert back == {r[0]: (r[1], r[2]) for r in rows}


def test_csv_export_gives_more_files_for_more_rows(spark, scratch):
    n = 2 * ROWS_PER_FILE + 1
    rows = spark.range(1, n + 1, numPartitions=1).select(
        "id", F.when(F.col("id") == n, F.lit("text")).otherwise(F.lit("7")).alias("a")
    )
    path = os.path.join(scratch, "long_csv")
    write_csv(rows, path)
    files = read_csv(spark, path, rows.schema).groupBy(F.input_file_name()).count()
    assert sorted(r["count"] for r in files.collect()) == [1, ROWS_PER_FILE, ROWS_PER_FILE]
    # Every file counts when types are inferred: only the last one holds text.
    assert [f.dataType.simpleString() for f in read_csv(spark, path).schema.fields] == ["int", "string"]


def test_csv_roundtrip_keeps_rows(spark, odd):
    news = read_table(spark, odd, "news_articles")
    back = ingest.csv_ingest_roundtrip(spark, odd)
    assert back.count() == news.count()
    assert back.groupBy("article_id").count().exceptAll(news.groupBy("article_id").count()).count() == 0


def test_csv_schema_inference(spark, sf001):
    got = {r.column_name: r.data_type for r in ingest.csv_schema_inference(spark, sf001).collect()}
    doubles = {
        "category_score", "flesch_reading_ease", "flesch_kincaid_grade",
        "title_sentiment_score", "content_sentiment_score",
    }
    assert got["article_id"] == "bigint"
    assert got["bertopic_topic"] == "int"
    assert got["published_at"] == "timestamp"
    for c in doubles:
        assert got[c] == "double"
    others = set(got) - doubles - {"article_id", "bertopic_topic", "published_at"}
    assert all(got[c] == "string" for c in others)
    assert list(got)[:3] == ["article_id", "source", "leaning"]


def test_validate_schema_stops_on_wrong_types(spark, scratch):
    bad = spark.createDataFrame([(1, "s", "x", "t", 5)], "article_id int, source string, leaning string, clean_title string, clean_content int")
    folder = os.path.join(scratch, "bad_schema")
    bad.write.parquet(os.path.join(folder, "news_articles.parquet"))
    with pytest.raises(ValueError):
        audit.validate_article_schema(spark, folder)


def test_quarantine_law(spark, odd):
    rejected = audit.quarantine_invalid_articles(spark, odd)
    labelled = audit.labelled(spark, odd)
    news = read_table(spark, odd, "news_articles")
    assert rejected.count() + labelled.count() == news.count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"null_label", "empty_text"}
    assert rejected.filter((F.col("reason") == "empty_text") & F.col("leaning").isNull()).count() == 0


CSV_ROWS = """leaning,clean_content,"odd, name",article_id,source,clean_title
left,"one, ""two""
three",x,1,Post,Title
right
left,text,,3,Post,Title,more,fields
"""


def test_csv_columns_are_found_by_name(spark, scratch):
    """Made-up records: one with a line break, a short one and a long one."""
    path = os.path.join(scratch, "by_name.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write(CSV_ROWS)
    schema = "article_id long, leaning string, clean_content string, published_at timestamp"
    rows = read_csv(spark, path, T.StructType.fromDDL(schema), needed=["article_id"])
    assert sorted(map(tuple, rows.collect()), key=str) == [
        (1, "left", 'one, "two"\nthree', None), (3, "left", "text", None), (None, "right", None, None)
    ]
    assert rows.count() == 3
    with pytest.raises(ValueError, match="author"):
        read_csv(spark, path, T.StructType.fromDDL("author string"), needed=["author"])


def test_training_from_csv_equals_training_from_the_table(spark, sf0001):
    news = read_table(spark, sf0001, "news_articles")
    path = new_path(spark, "news_articles_csv")
    few = [c for c in reversed(news.columns) if c not in ("title", "content", "published_at")]
    write_csv(news.select(*few).repartition(3), path)
    found, expected = models.train_from_csv(spark, sf0001, path).first(), models.train_final_model(spark, sf0001).first()
    assert found.n_records == news.count() and (found.n_train, found.n_test) == (expected.n_train, expected.n_test)
    assert abs(found.accuracy - found.weighted_recall) < 1e-9
    write_csv(news.drop("leaning"), path + "-unlabelled")
    with pytest.raises(ValueError, match="leaning"):
        models.train_from_csv(spark, sf0001, path + "-unlabelled")


def test_changed_columns_fail_or_are_counted(spark, sf0001):
    news = read_table(spark, sf0001, "news_articles")

    def stored(df):
        root = new_path(spark, "changed")
        df.write.parquet(f"{root}/news_articles.parquet")
        return root

    more = stored(news.withColumn("extra", F.lit(1)))
    assert audit.dataset_shape(spark, more).first().n_columns == len(news.columns) + 1
    assert read_table(spark, more, "news_articles").columns == news.columns
    for changed in (news.drop("tags"), news.withColumn("category_score", F.col("category_score").cast("string"))):
        with pytest.raises(ValueError, match="tags|category_score"):
            read_table(spark, stored(changed), "news_articles")
