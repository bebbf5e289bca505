"""Declared schemas of the article tables.

Reading with a declared schema avoids an inference pass over the data and
fails fast when an export changes shape.
"""

from pyspark.sql import types as T

NEWS_ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("leaning", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("clean_title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("clean_content", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("article_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("category_score", T.DoubleType()),
        T.StructField("category_top3", T.StringType()),
        T.StructField("persons", T.StringType()),
        T.StructField("organizations", T.StringType()),
        T.StructField("locations", T.StringType()),
        T.StructField("flesch_reading_ease", T.DoubleType()),
        T.StructField("flesch_kincaid_grade", T.DoubleType()),
        T.StructField("bertopic_topic", T.IntegerType()),
        T.StructField("title_sentiment", T.StringType()),
        T.StructField("title_sentiment_score", T.DoubleType()),
        T.StructField("content_sentiment", T.StringType()),
        T.StructField("content_sentiment_score", T.DoubleType()),
        T.StructField("url", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

INCOMING_ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("clean_title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("clean_content", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

RUN_CONFIGS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("train_ratio", T.DoubleType()),
        T.StructField("weighted", T.BooleanType()),
        T.StructField("tuned", T.BooleanType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_grid", T.ArrayType(T.DoubleType())),
        T.StructField("iter_grid", T.ArrayType(T.IntegerType())),
        T.StructField("inner_ratio", T.DoubleType()),
        T.StructField("split_seed", T.LongType()),
        T.StructField("num_features", T.IntegerType()),
        T.StructField("label_column", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

STOP_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

SCHEMAS = {
    "news_articles": NEWS_ARTICLES_SCHEMA,
    "incoming_articles": INCOMING_ARTICLES_SCHEMA,
    "run_configs": RUN_CONFIGS_SCHEMA,
    "stop_terms": STOP_TERMS_SCHEMA,
}
