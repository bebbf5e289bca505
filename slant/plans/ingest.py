"""CSV export and re-ingest jobs for the labelled article table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slant.session import literal_rows, new_path
from slant.sources.csv import read_csv, write_csv
from slant.sources.schemas import NEWS_ARTICLES_SCHEMA
from slant.sources.tables import read_table


def csv_ingest_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled articles as headed CSV, read the folder back with
    the declared schema, and check no row was lost or gained."""
    news = read_table(spark, data_dir, "news_articles")
    path = new_path(spark, "news_articles_csv")
    write_csv(news, path)
    back = read_csv(spark, path, NEWS_ARTICLES_SCHEMA)
    n_in, n_out = news.count(), back.count()
    if n_in != n_out:
        raise ValueError(f"CSV round trip changed the row count: {n_in} written, {n_out} read")
    return back


def _reported_type(kind: T.DataType) -> str:
    """One of int, bigint, double, timestamp and string: numbers beyond 64 bits
    are doubles; what only looks like a date or a truth value is text."""
    if isinstance(kind, T.DecimalType):
        return "double"
    if isinstance(kind, (T.BooleanType, T.DateType)):
        return "string"
    return kind.simpleString()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types inferred from a CSV export, as when no schema is declared.

    Only the schema comes back to the driver: one row per column.
    """
    news = read_table(spark, data_dir, "news_articles")
    path = new_path(spark, "news_articles_csv")
    write_csv(news, path)
    inferred = read_csv(spark, path)
    rows = [(f.name, _reported_type(f.dataType)) for f in inferred.schema.fields]
    schema = T.StructType(
        [T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType())]
    )
    return literal_rows(spark, rows, schema)


# -- the same results in SQL (DuckDB, tables as views under their names) -------

_STRING_COLUMNS = [f.name for f in NEWS_ARTICLES_SCHEMA.fields if f.dataType.simpleString() == "string"]

CSV_INGEST_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    f"nullif({f.name}, '') AS {f.name}" if f.name in _STRING_COLUMNS else f.name
    for f in NEWS_ARTICLES_SCHEMA.fields
) + " FROM news_articles"

# Re-reading the export infers back each column's stored type.
CSV_SCHEMA_INFERENCE_SQL = """
SELECT column_name, CASE data_type
    WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
    WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE 'string' END AS data_type
FROM information_schema.columns WHERE table_name = 'news_articles' ORDER BY ordinal_position
"""
