"""The operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads its whole tables and returns one
row per document, piece or query, with digests in place of long columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slant.llm import (
    decontamination, fingerprints, knn_join, manifest, ngram_join, packing, passages, periodic_runs,
    secret_scan, surrogates, toxicity,
)
from slant.llm import training_order as training_order_
from slant.llm.tokens import default_tokenizer
from slant.session import new_path
from slant.sources.tables import read_table


def in_fold(fold: int, folds: int = 4) -> Column:
    """Whether doc_id falls into a fold by its checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    pieces = packing.token_pieces(docs, default_tokenizer())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_on_labels(docs, read_table(spark, data_dir, "labels"), ~in_fold(2))
    return docs.select(
        "doc_id",
        F.coalesce(in_fold(2), F.lit(False)).alias("held_out"),
        toxicity.toxicity_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document; spans are listed as kind:start:end."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select(
        "doc_id", secret_scan.secret_spans(F.col("text"), secret_scan.fit(docs)).alias("found")
    )
    known = F.filter("found", lambda s: s["kind"] != "learned")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that each document holds, one row for each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose word 5-grams are similar by 0.8 or more."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key="documents")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.where(finite).select(F.col("vec_id").alias("id"), vector.alias("vector"))
    return knn_join.top_products(vectors.where("id % 50 = 0"), vectors, 5)


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary shards in a random order; list the slots."""
    docs = read_table(spark, data_dir, "documents")
    path = new_path(spark, "shards")
    return training_order_.write_training_order(docs, path, default_tokenizer(), key=2024)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """The number of runs of repeated words of each document, the one with most
    periods (ties: smallest start, then period), and digests of all runs and of
    the text without repeats."""
    found = docs.select("doc_id", periodic_runs.repeated_words(F.col("text")).alias("found")).select("doc_id", "found.*")
    more = lambda a, b: a["length"].cast("long") * b["period"] > b["length"].cast("long") * a["period"]
    first = F.element_at("runs", F.when(F.size("runs") > 0, 1))
    most = F.aggregate("runs", first, lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"most.{c}").cast("long").alias(c) for c in ("start", "length", "period")),
        F.expr("1000L * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def text_and_edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document's text and of its edited text, and how alike they are."""
    prints = docs.withColumns(
        {
            "fingerprint": fingerprints.fingerprint(F.col("text")),
            "edited_fingerprint": fingerprints.fingerprint(F.col("edited")),
        }
    )
    alike = fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint"))
    return prints.withColumn("near_edited", alike)


def verified_rows(docs: DataFrame) -> DataFrame:
    """Hash all rows into one root and check each row found later against it.

    ``digest`` is that of a row when the manifest is made, and ``found`` that
    of the row to check, null where it is the same.
    """
    made = manifest.write_manifest(docs, "source", "doc_id", "digest", keep=("found",))
    rows = manifest.proofs(made)
    checked = rows.select(
        F.col("key").alias("doc_id"),
        F.col("node").alias("leaf"),
        "subroot",
        F.lit(made.root).alias("root"),
        F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        manifest.folded(F.coalesce("kept.found", "node"), F.col("path")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
