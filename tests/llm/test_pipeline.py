"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from slant.session import new_path
from tests.llm.test_operators import sentence


def test_stages_keep_clean_documents_and_all_columns(spark):
    """The credential, the toxic words and the benchmark item are invented; the
    further columns have names that the stages might use themselves."""
    root = new_path(spark, "pipeline-test")
    text = lambda i: " ".join(sentence(i, 60))
    item = " ".join(sentence(777, 30))
    toxic = lambda i: text(i) + " vilebad awfulugh vilebad"
    rows = [(i, text(i)) for i in range(200)] + [(1000 + i, toxic(500 + i)) for i in range(60)]
    rows += [(300, text(5)), (301, f"{text(301)} {item} {text(302)}"), (302, text(303) + ' token = "abcdef123456"')]
    rows += [(303, None), (304, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").cast("long").alias("n_chars"),
        *(F.col("doc_id").alias(c) for c in ("row", "number", "leaks", "spans", "_row")),
    )
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(i, 0) for i in range(100)] + [(1000 + i, 1) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    clean = set(range(200)) | {300, 301, 302, 303, 304}

    def ids(df):
        assert df.columns == docs.columns
        rows = df.collect()
        assert all(r[c] == r.doc_id for r in rows for c in ("row", "number", "leaks", "spans", "_row"))
        return {r.doc_id for r in rows}

    assert ids(corpus_pipeline.drop_toxic(spark, docs, root)) == clean
    kept = docs.where("doc_id < 1000")
    assert ids(corpus_pipeline.keep_one_of_similar(spark, kept, root)) == clean - {300}
    assert ids(corpus_pipeline.drop_leaked(spark, kept, root)) == clean - {301}
    masked = corpus_pipeline.mask_secrets(spark, kept, root)
    assert ids(masked) == clean
    found = {r.doc_id: r for r in masked.collect()}
    assert "abcdef123456" not in found[302].text and found[302].n_chars == len(found[302].text)
    assert found[7].text == text(7) and found[303].text is None
    packed = corpus_pipeline.pack(spark, kept, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == clean
