"""Tokens, stop words, hashed term counts and TF-IDF.

The per-row stages are stock MLlib transformers (JVM code, no Python per
row) and learn nothing, so hashing runs once and is shared by every model.
Only the IDF is fitted, always on training rows.  Sparse vectors are
exposed as ``(row, bucket, value)`` rows with ``unwrap_udt``, never
densified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NUM_FEATURES = 20_000


def stop_words(stop_terms: DataFrame, lang: str = "en") -> list[str]:
    """The stop list for ``lang`` (a small fixed table) as a Python list."""
    rows = stop_terms.filter(F.col("lang") == F.lit(lang)).select("term").collect()
    return sorted(r.term for r in rows)


def tokenizer(text: str = "text", out: str = "words") -> Tokenizer:
    """Lower-case, split at each ASCII white-space character, drop trailing empties."""
    return Tokenizer(inputCol=text, outputCol=out)


def stop_word_remover(words: list[str], col: str = "words", out: str = "filtered_words") -> StopWordsRemover:
    """Whole-token, case-insensitive removal; order and repeats kept."""
    return StopWordsRemover(inputCol=col, outputCol=out, stopWords=words, caseSensitive=False)


def hashing_tf(num_features: int = NUM_FEATURES, col: str = "filtered_words", out: str = "raw_features") -> HashingTF:
    """MurmurHash3 x86_32 (seed 42) of each token's UTF-8 bytes, mod ``num_features``."""
    return HashingTF(inputCol=col, outputCol=out, numFeatures=num_features)


def term_pipeline(words: list[str], num_features: int = NUM_FEATURES, text: str = "text") -> PipelineModel:
    """Tokenize -> remove stop words -> hash.  Stateless, so no data is read."""
    stages = [tokenizer(text), stop_word_remover(words), hashing_tf(num_features)]
    return PipelineModel(stages)


def fit_idf(train: DataFrame, col: str = "raw_features", out: str = "features") -> IDFModel:
    """``ln((m + 1) / (df + 1))`` per bucket, from training rows only."""
    return IDF(inputCol=col, outputCol=out).fit(train)


def vector_entries(df: DataFrame, vector: str, keep: Sequence[str], index: str = "bucket", value: str = "value") -> DataFrame:
    """Explode an ML vector column into ``(keep..., index, value)`` rows.

    Sparse vectors give their stored entries (explicit zeros included);
    dense vectors give every position.
    """
    u = F.unwrap_udt(vector)
    idx = F.when(u["type"] == F.lit(0), u["indices"]).otherwise(
        F.sequence(F.lit(0), F.size(u["values"]) - F.lit(1))
    )
    return df.select(*keep, F.inline(F.arrays_zip(idx.alias(index), u["values"].alias(value))))


def idf_table(spark: SparkSession, train: DataFrame, model: IDFModel, vector: str = "raw_features") -> DataFrame:
    """``(bucket, doc_freq, idf)`` for every bucket, computed on the executors.

    Document frequencies are counted from the training rows' stored entries
    (one grouped count, combined map-side), every bucket of the hash width
    comes from ``range``, and ``idf = ln((m + 1) / (doc_freq + 1))`` with the
    model's own document count ``m`` -- the formula the fitted model uses.
    """
    m = float(model.numDocs)
    width = len(model.idf)
    doc_freq = (
        vector_entries(train, vector, [], "bucket", "value")
        .filter(F.col("value") != 0)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )
    buckets = spark.range(width).select(F.col("id").cast("int").alias("bucket"))
    df_col = F.coalesce(F.col("doc_freq"), F.lit(0)).cast("long")
    return buckets.join(doc_freq, "bucket", "left").select(
        "bucket",
        df_col.alias("doc_freq"),
        F.log((F.lit(m) + 1.0) / (df_col + 1.0)).alias("idf"),
    )


def bucket_of_terms(spark: SparkSession, terms: DataFrame, term: str, num_features: int) -> DataFrame:
    """Adds ``bucket`` for each token by running the same HashingTF on it."""
    single = terms.withColumn("_one", F.array(F.col(term)))
    hashed = HashingTF(inputCol="_one", outputCol="_v", numFeatures=num_features).transform(single)
    u = F.unwrap_udt("_v")
    return hashed.withColumn("bucket", F.element_at(u["indices"], 1)).drop("_one", "_v")


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= n)
