"""Token, hashing, IDF and vocabulary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slant.operators import features as feat
from slant.plans import sql_fragments as sq
from slant.plans.workflow import workflow

# Relative standard deviation asked of HyperLogLog++ distinct counts; the
# reports promise 5% relative error, so the sketch runs at 1%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows' lower-case tokens, split at each ASCII white space."""
    return workflow(spark, data_dir).prepared_words.select("article_id", "words")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows' tokens without English stop words, order and repeats kept."""
    return workflow(spark, data_dir).prepared_tokens.select("article_id", "filtered_words")


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(article_id, bucket, count)`` of each prepared row's hashed tokens."""
    wf = workflow(spark, data_dir)
    hashed = feat.hashing_tf(wf.num_features).transform(wf.prepared_tokens)
    return feat.vector_entries(hashed, "raw_features", ["article_id"], "bucket", "count")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of every bucket, from training rows."""
    wf = workflow(spark, data_dir)
    return feat.idf_table(spark, wf.train, wf.idf_model)


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(article_id, split, bucket, value)`` TF-IDF entries of labelled rows."""
    wf = workflow(spark, data_dir)
    return feat.vector_entries(wf.features, "features", ["article_id", "split"], "bucket", "value")


def _token_counts(rows: DataFrame, tokens: str = "filtered_words") -> DataFrame:
    """``(token, doc_freq, total_count)`` in one pass and one shuffle.

    Each row emits one (token, 1, 0) per distinct token and one (token, 0, 1)
    per occurrence; a grouped sum with map-side combining gives both counts,
    so a very common token is pre-aggregated before it is shuffled.
    """
    t = F.col(tokens)
    marks = F.concat(
        F.transform(F.array_distinct(t), lambda x: F.struct(x.alias("token"), F.lit(1).alias("d"), F.lit(0).alias("c"))),
        F.transform(t, lambda x: F.struct(x.alias("token"), F.lit(0).alias("d"), F.lit(1).alias("c"))),
    )
    return (
        rows.select(F.inline(marks))
        .groupBy("token")
        .agg(F.sum("d").cast("long").alias("doc_freq"), F.sum("c").cast("long").alias("total_count"))
    )


def document_frequency_top_terms(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` tokens in most training articles (after stop-word removal)."""
    wf = workflow(spark, data_dir)
    counts = _token_counts(wf.train_tokens)
    order = [F.desc("doc_freq"), F.desc("total_count"), F.asc("token")]
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    with_bucket = feat.bucket_of_terms(spark, ranked, "token", wf.num_features)
    return with_bucket.select("rank", "token", "doc_freq", "total_count", "bucket")


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets shared by two or more distinct training tokens."""
    wf = workflow(spark, data_dir)
    distinct_tokens = wf.train_tokens.select(F.explode("filtered_words").alias("token")).distinct()
    bucketed = feat.bucket_of_terms(spark, distinct_tokens, "token", wf.num_features)
    per_bucket = bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.sort_array(F.collect_list("token")).alias("tokens"),
    )
    return per_bucket.filter(F.col("n_tokens") >= 2)


def class_top_terms(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per class, the ``n`` tokens with most TF-IDF weight in its training rows.

    Token occurrences are counted per (class, token) with map-side combining,
    and each aggregated row is hashed to its bucket (no second tokenizing
    pass); the IDF lookup (one row per bucket, so bounded by the hash width)
    is broadcast; the per-class top-n is a windowed rank that Spark limits
    per partition before the shuffle.
    """
    wf = workflow(spark, data_dir)
    occ = (
        wf.train_tokens.select("leaning", F.explode("filtered_words").alias("token"))
        .groupBy("leaning", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    idf = feat.idf_table(spark, wf.train, wf.idf_model).select("bucket", "idf")
    weighted = (
        feat.bucket_of_terms(spark, occ, "token", wf.num_features)
        .join(F.broadcast(idf), "bucket")
        .withColumn("weight", F.col("occurrences") * F.col("idf"))
    )
    top = feat.top_n_per_group(weighted, ["leaning"], [F.desc("weight"), F.asc("token")], n)
    return top.select("leaning", "rank", "token", "occurrences", "weight")


def token_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per article and stop-word share, per class (NULL class included)."""
    wf = workflow(spark, data_dir)
    sized = wf.prepared_tokens.select(
        "leaning", F.size("words").alias("nw"), F.size("filtered_words").alias("nf")
    )
    agg = sized.groupBy("leaning").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("nw").cast("long").alias("total_tokens"),
        F.sum("nf").cast("long").alias("total_filtered"),
        F.max("nw").cast("long").alias("max_tokens"),
    )
    return agg.select(
        "leaning",
        "n_rows",
        "total_tokens",
        "total_filtered",
        (F.col("total_tokens") / F.col("n_rows")).alias("mean_tokens"),
        "max_tokens",
        F.when(F.col("total_tokens") == 0, F.lit(0.0))
        .otherwise(F.lit(1.0) - F.col("total_filtered") / F.col("total_tokens"))
        .alias("stop_share"),
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size per class and overall, by HyperLogLog++.

    One rollup aggregate gives the per-class rows and the overall row;
    ``grouping()`` tells the overall row from the NULL-label class.  Rows
    are counted from the first position of each row's token list (rows with
    no tokens count through ``posexplode_outer``'s NULL position).
    """
    wf = workflow(spark, data_dir)
    exploded = wf.prepared_tokens.select("leaning", F.posexplode_outer("filtered_words").alias("pos", "token"))
    agg = exploded.rollup("leaning").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_rows"),
        F.approx_count_distinct("token", DISTINCT_RSD).alias("approx_distinct_tokens"),
        F.grouping("leaning").alias("_all"),
    )
    return agg.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.lit("class")).alias("scope"),
        "leaning",
        "n_rows",
        F.col("approx_distinct_tokens").cast("long").alias("approx_distinct_tokens"),
    )


def approx_token_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile tokens per article, per class."""
    wf = workflow(spark, data_dir)
    sized = wf.prepared_words.select("leaning", F.size("words").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = sized.groupBy("leaning").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    return agg.select(
        "leaning",
        "n_rows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_distinct_articles_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct articles per publisher."""
    wf = workflow(spark, data_dir)
    return wf.news.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("article_id", DISTINCT_RSD).cast("long").alias("approx_articles"),
    )


# -- the same results in SQL (DuckDB, tables as views under their names) -------

_PREP_TOKENS = f"""WITH {sq.PREPARED}, {sq.STOPS},
ptok AS (
  SELECT row_number() OVER () AS rid, article_id, leaning, words, {sq.filtered_expr('words')} AS filtered_words
  FROM (SELECT *, {sq.words_expr('text')} AS words FROM prepared), stops
)"""

TOKENIZE_SQL = f"{_PREP_TOKENS} SELECT article_id, words FROM ptok"

REMOVE_STOP_WORDS_SQL = f"{_PREP_TOKENS} SELECT article_id, filtered_words FROM ptok"

HASHING_TF_SQL = f"""{_PREP_TOKENS},
tok AS (SELECT rid, article_id, unnest(filtered_words) AS token FROM ptok),
{sq.buckets_cte('tok')}
SELECT t.article_id, b.bucket, count(*)::DOUBLE AS count
FROM tok t JOIN buckets b USING (token) GROUP BY t.rid, t.article_id, b.bucket
"""

_NB = f"WITH {sq.naive_bayes_ctes()}"

IDF_WEIGHTS_SQL = f"{_NB} SELECT bucket, doc_freq, idf FROM idf"

TFIDF_FEATURES_SQL = f"{_NB} SELECT s.article_id, s.split, t.bucket, t.value FROM tfidf t JOIN split s USING (rid)"

_TRAIN_TOKENS = f"""WITH {sq.PREPARED}, {sq.split_cte()}, {sq.STOPS},
ttok AS (
  SELECT rid, leaning, unnest(fw) AS token FROM (
    SELECT s.rid, s.leaning, {sq.filtered_expr(f"({sq.words_expr('s.text')})")} AS fw
    FROM split s, stops WHERE s.split = 'train'
  )
)"""

DOCUMENT_FREQUENCY_TOP_TERMS_SQL = f"""{_TRAIN_TOKENS},
{sq.buckets_cte('ttok')},
counts AS (
  SELECT token, count(DISTINCT rid)::BIGINT AS doc_freq, count(*)::BIGINT AS total_count FROM ttok GROUP BY token
)
SELECT (row_number() OVER (ORDER BY doc_freq DESC, total_count DESC, token))::INTEGER AS rank,
       c.token, c.doc_freq, c.total_count, b.bucket
FROM counts c JOIN buckets b USING (token)
ORDER BY doc_freq DESC, total_count DESC, token LIMIT 100
"""

HASH_COLLISION_REPORT_SQL = f"""{_TRAIN_TOKENS},
{sq.buckets_cte('ttok')}
SELECT bucket, count(*)::BIGINT AS n_tokens, list(token ORDER BY token) AS tokens
FROM buckets GROUP BY bucket HAVING count(*) >= 2
"""

CLASS_TOP_TERMS_SQL = f"""{_NB},
ttok AS (
  SELECT s.leaning, t.token FROM tok t JOIN split s USING (rid) WHERE s.split = 'train'
),
occ AS (SELECT leaning, token, count(*)::BIGINT AS occurrences FROM ttok GROUP BY leaning, token),
w AS (
  SELECT o.leaning, o.token, o.occurrences, o.occurrences * i.idf AS weight
  FROM occ o JOIN buckets b USING (token) JOIN idf i USING (bucket)
)
SELECT leaning, rank, token, occurrences, weight FROM (
  SELECT *, (row_number() OVER (PARTITION BY leaning ORDER BY weight DESC, token))::INTEGER AS rank FROM w
) WHERE rank <= 20
"""

TOKEN_COUNT_PROFILE_SQL = f"""{_PREP_TOKENS}
SELECT leaning, count(*)::BIGINT AS n_rows,
  sum(len(words))::BIGINT AS total_tokens, sum(len(filtered_words))::BIGINT AS total_filtered,
  sum(len(words)) / count(*) AS mean_tokens, max(len(words))::BIGINT AS max_tokens,
  CASE WHEN sum(len(words)) = 0 THEN 0.0 ELSE 1.0 - sum(len(filtered_words)) / sum(len(words)) END AS stop_share
FROM ptok GROUP BY leaning
"""
