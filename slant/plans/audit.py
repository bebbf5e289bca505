"""Audit and preparation jobs over the labelled article export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slant.functions.text import one_line_preview
from slant.operators import audit
from slant.operators.prepare import combine_text as _combine_text
from slant.operators.prepare import labelled_rows
from slant.plans.workflow import workflow
from slant.plans.sql_fragments import PREPARED as _PREPARED
from slant.session import literal_rows, new_path, write_table
from slant.sources.tables import read_table, table_path

TEXT_COLUMNS = ("clean_title", "clean_content")
ROW_COLUMNS = ("article_id", "source", "leaning")

# Columns and types the training job needs from an article table.
REQUIRED_COLUMNS = (
    ("article_id", "bigint"),
    ("source", "string"),
    ("leaning", "string"),
    ("clean_title", "string"),
    ("clean_content", "string"),
)


def _news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_articles")


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (repeats counted) and columns of the raw labelled table."""
    return audit.dataset_shape(spark.read.parquet(table_path(data_dir, "news_articles")))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing labels, titles and bodies, in one pass."""
    return audit.null_counts(_news(spark, data_dir), ["leaning", "clean_title", "clean_content"])


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per leaning label, NULL its own group."""
    return audit.class_distribution(_news(spark, data_dir), "leaning")


def blank_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose title or body is blank after trimming spaces."""
    return audit.blank_text_rows(_news(spark, data_dir), TEXT_COLUMNS, ROW_COLUMNS)


def combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its combined lower-case text; empty text kept."""
    return _combine_text(_news(spark, data_dir), TEXT_COLUMNS, ROW_COLUMNS)


def prepare_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input table, written to the workspace and read back."""
    prepared = workflow(spark, data_dir).prepared
    return write_table(prepared, new_path(spark, "prepared_articles"))


def text_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line, 500-character previews of the raw and cleaned bodies."""
    return audit.text_preview(
        _news(spark, data_dir),
        {"content": "content_preview", "clean_content": "clean_content_preview"},
        ROW_COLUMNS,
        500,
    )


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First prepared rows by article_id then text, with 250-character previews."""
    top = audit.head_rows(workflow(spark, data_dir).prepared, ["article_id", "text"], n)
    return top.select("article_id", "leaning", one_line_preview("text", 250).alias("text_preview"))


def ranked_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes ranked by size after empty texts are dropped (bar-chart data)."""
    return audit.ranked_class_distribution(workflow(spark, data_dir).prepared, "leaning")


def publisher_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per publisher and leaning, with the leaning's share of the publisher."""
    return audit.publisher_class_distribution(_news(spark, data_dir), "source", "leaning")


def audit_raw_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, label/text NULLs, blank texts, distinct keys and repeated rows.

    Reads with the declared schema, writes the audit row and the class
    distribution to the workspace, and returns the written audit row.
    """
    news = _news(spark, data_dir)
    row = write_table(audit.audit_articles(news, "leaning", TEXT_COLUMNS, "article_id"), new_path(spark, "audit"))
    write_table(audit.class_distribution(news, "leaning"), new_path(spark, "audit_class_distribution"))
    return row


def quarantine_invalid_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows unusable for training, with the first failed check.

    Rejected rows go to a quarantine table and passing rows to a training
    table; both are written from one projection of the input.
    """
    checked = audit.quarantine_reasons(_news(spark, data_dir), "leaning", TEXT_COLUMNS, ROW_COLUMNS)
    rejected = checked.filter(F.col("reason").isNotNull()).select(*ROW_COLUMNS, "reason")
    passing = checked.filter(F.col("reason").isNull()).select(*ROW_COLUMNS, "text")
    out = write_table(rejected, new_path(spark, "quarantine"))
    write_table(passing, new_path(spark, "training_rows"))
    return out


def validate_article_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns with expected and actual types; raises if any is wrong.

    Only the table's schema is read (the Parquet footer), no rows.
    """
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/news_articles.parquet").schema
    rows = audit.validate_schema(schema, REQUIRED_COLUMNS)
    bad = [r for r in rows if not r[3]]
    if bad:
        raise ValueError(f"article table fails schema check: {bad}")
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("expected_type", T.StringType()),
            T.StructField("actual_type", T.StringType()),
            T.StructField("ok", T.BooleanType()),
        ]
    )
    return literal_rows(spark, rows, schema)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows that carry a label: the rows training and evaluation use."""
    return labelled_rows(workflow(spark, data_dir).prepared)


# -- the same results in SQL (DuckDB, tables as views under their names) -------

DATASET_SHAPE_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'news_articles')::INTEGER AS n_columns
FROM news_articles
"""

NULL_COUNTS_SQL = """
SELECT 'leaning' AS column_name, count(*) FILTER (WHERE leaning IS NULL)::BIGINT AS null_count FROM news_articles
UNION ALL SELECT 'clean_title', count(*) FILTER (WHERE clean_title IS NULL) FROM news_articles
UNION ALL SELECT 'clean_content', count(*) FILTER (WHERE clean_content IS NULL) FROM news_articles
"""

CLASS_DISTRIBUTION_SQL = "SELECT leaning, count(*)::BIGINT AS count FROM news_articles GROUP BY leaning"

BLANK_TEXT_ROWS_SQL = """
SELECT article_id, source, leaning, clean_title, clean_content FROM news_articles
WHERE trim(clean_title, ' ') = '' OR trim(clean_content, ' ') = ''
"""

COMBINE_TEXT_SQL = """
SELECT article_id, source, leaning, trim(lower(concat_ws(' ', clean_title, clean_content)), ' ') AS text
FROM news_articles
"""

PREPARE_ARTICLE_TEXT_SQL = f"WITH {_PREPARED} SELECT article_id, source, leaning, text FROM prepared"

TEXT_PREVIEW_SQL = r"""
SELECT article_id, source, leaning,
       substr(regexp_replace(content, '[\r\n]+', ' ', 'g'), 1, 500) AS content_preview,
       substr(regexp_replace(clean_content, '[\r\n]+', ' ', 'g'), 1, 500) AS clean_content_preview
FROM news_articles
"""

HEAD_ROWS_SQL = (
    f"WITH {_PREPARED} "
    + r"""SELECT article_id, leaning, substr(regexp_replace(text, '[\r\n]+', ' ', 'g'), 1, 250) AS text_preview
FROM prepared ORDER BY article_id, text LIMIT 5"""
)

RANKED_CLASS_DISTRIBUTION_SQL = f"""WITH {_PREPARED}
SELECT (row_number() OVER (ORDER BY count DESC, leaning ASC NULLS LAST))::INTEGER AS rank, leaning, count
FROM (SELECT leaning, count(*)::BIGINT AS count FROM prepared GROUP BY leaning)
"""

PUBLISHER_CLASS_DISTRIBUTION_SQL = """
SELECT source, leaning, count, source_rows, count / source_rows AS share FROM (
  SELECT source, leaning, count(*)::BIGINT AS count,
         (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS source_rows
  FROM news_articles GROUP BY source, leaning
)
"""

AUDIT_RAW_ARTICLES_SQL = """
SELECT count(*)::BIGINT AS n_rows,
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'news_articles')::INTEGER AS n_columns,
  count(*) FILTER (WHERE leaning IS NULL)::BIGINT AS null_leaning,
  count(*) FILTER (WHERE clean_title IS NULL)::BIGINT AS null_clean_title,
  count(*) FILTER (WHERE clean_content IS NULL)::BIGINT AS null_clean_content,
  count(*) FILTER (WHERE trim(clean_title, ' ') = '' OR trim(clean_content, ' ') = '')::BIGINT AS blank_text_rows,
  count(DISTINCT article_id)::BIGINT AS distinct_article_ids,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM news_articles)))::BIGINT AS repeated_rows
FROM news_articles
"""

QUARANTINE_INVALID_ARTICLES_SQL = """
SELECT article_id, source, leaning,
  CASE WHEN leaning IS NULL THEN 'null_label' ELSE 'empty_text' END AS reason
FROM news_articles
WHERE leaning IS NULL OR trim(lower(concat_ws(' ', clean_title, clean_content)), ' ') = ''
"""

VALIDATE_ARTICLE_SCHEMA_SQL = """
WITH required(pos, column_name, expected_type) AS (VALUES
  (1, 'article_id', 'bigint'), (2, 'source', 'string'), (3, 'leaning', 'string'),
  (4, 'clean_title', 'string'), (5, 'clean_content', 'string')),
actual AS (
  SELECT column_name, CASE data_type
    WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
    WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name = 'news_articles'
)
SELECT r.column_name, r.expected_type, a.actual_type, coalesce(a.actual_type = r.expected_type, false) AS ok
FROM required r LEFT JOIN actual a USING (column_name) ORDER BY r.pos
"""
