"""Turn raw documents into packed training sequences.

Each stage takes what its predecessor kept and is written out before the next
one begins, so a stopped run loses one stage at most.  Documents may have
further columns of any name, which all stages but the last keep:

1. drop toxic documents,
2. keep one document of each group of near copies,
3. drop documents that hold benchmark items,
4. mask secrets in the texts,
5. pack the token ids into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slant.llm import decontamination, jobs, ngram_join, secret_scan, toxicity
from slant.session import new_path, write_table
from slant.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier learned from ``labels`` scores below 0.5."""
    model = toxicity.fit_on_labels(docs, read_table(spark, data_dir, "labels"), F.lit(True))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The row with the smallest doc_id of each group of similar ones."""
    # Rows may share a doc_id, so each gets a number, which has to be written to last.
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"))
    rows = write_table(rows, new_path(spark, "corpus"))
    texts = rows.select("number", F.col("row.text").alias("text"))
    classes = ngram_join.similar_documents(texts, key="number").select("number", "class_id")
    doc_id = F.col("row.doc_id")
    order = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "number")
    held = rows.select("number", order.alias("order")).join(classes, "number")
    first = held.groupBy("class_id").agg(F.min("order")["number"].alias("number"))
    return rows.join(first, "number", "left_semi").select("row.*")


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage close to an item of ``benchmark``."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = decontamination.benchmark_leaks(rows, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    spans = secret_scan.secret_spans(F.col("text"), secret_scan.fit(docs))
    rows = docs.select(F.struct("*").alias("row"), "text", spans.alias("spans"))
    masked = secret_scan.without_secrets(F.col("text"), F.col("spans"))
    # Named apart from the documents' columns, as the mask's expression looks at those.
    rows = rows.select("row", masked.alias("masked"), (F.size("spans") > 0).alias("found"))
    length = F.when(F.col("found"), F.length("masked").cast("long")).otherwise(F.col("row.n_chars"))
    new = {"text": F.col("masked"), "n_chars": length}
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_leaked),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), new_path(spark, "corpus"))
    return docs
