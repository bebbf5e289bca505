"""Data audit: shape, missing values, blank texts, label counts, schema checks.

Every count is one aggregate over the scan, so a wide audit costs one pass
over the table instead of one pass per figure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slant.functions.text import combined_text, is_blank, one_line_preview


def dataset_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (repeats counted) and ``n_columns``."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, null_count)`` for each column, from a single aggregate."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column_name", "null_count")


def class_distribution(df: DataFrame, label: str = "leaning") -> DataFrame:
    """Rows per label value; NULL is its own group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def ranked_class_distribution(df: DataFrame, label: str = "leaning") -> DataFrame:
    """Classes ranked by size (descending), ties by label, NULL last.

    The window runs over the already-aggregated class rows (one per class),
    so it moves only K rows to a single partition.
    """
    counts = class_distribution(df, label)
    order = Window.orderBy(F.desc("count"), F.col(label).asc_nulls_last())
    return counts.select(
        F.row_number().over(order).cast("int").alias("rank"), label, "count"
    )


def publisher_class_distribution(
    df: DataFrame, source: str = "source", label: str = "leaning"
) -> DataFrame:
    """Rows per (publisher, label) and that label's share of the publisher's rows.

    The per-publisher total is a window over the (source, label) aggregate,
    partitioned by source, so it needs no second pass over the input.
    """
    pairs = df.groupBy(source, label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(source))
    return pairs.select(
        source,
        label,
        "count",
        total.alias("source_rows"),
        (F.col("count") / total).alias("share"),
    )


def blank_text_rows(df: DataFrame, text_cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Rows where any text column is blank after trimming spaces (NULL is not blank)."""
    cond = F.lit(False)
    for c in text_cols:
        cond = cond | is_blank(c)
    return df.filter(cond).select(*keep, *text_cols)


def text_preview(
    df: DataFrame, cols: dict[str, str], keep: Sequence[str], text_len: int = 500
) -> DataFrame:
    """One-line previews: ``cols`` maps source column to preview column name."""
    return df.select(*keep, *[one_line_preview(c, text_len).alias(out) for c, out in cols.items()])


def head_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def audit_articles(
    df: DataFrame,
    label: str = "leaning",
    text_cols: Sequence[str] = ("clean_title", "clean_content"),
    key: str = "article_id",
) -> DataFrame:
    """One-row audit: size, label and text NULLs, blank rows, keys and repeats.

    Repeated rows are found by grouping on a SHA-256 digest of the whole row
    (a JSON rendering that keeps NULLs, full double precision and
    microseconds) together with the key, so the shuffle moves a few dozen
    bytes per row instead of every column, and runs of copies are combined
    map-side.  Each group carries the counts of its rows; one final
    aggregate sums them.  Distinct rows are distinct digests: a SHA-256
    collision among real rows is not a practical concern.
    """
    blank = F.lit(False)
    for c in text_cols:
        blank = blank | is_blank(c)
    digest = F.sha2(
        F.to_json(
            F.struct(*[F.col(c) for c in df.columns]),
            {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
        ),
        256,
    )
    groups = df.groupBy(digest.alias("_row"), F.col(key)).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_if(F.col(label).isNull()).alias("_null_label"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in text_cols],
        F.count_if(blank).alias("_blank"),
    )
    n = F.col("_copies")
    return groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.coalesce(F.sum("_null_label"), F.lit(0)).alias(f"null_{label}"),
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"null_{c}") for c in text_cols],
        F.coalesce(F.sum("_blank"), F.lit(0)).alias("blank_text_rows"),
        F.count_distinct(key).alias("distinct_article_ids"),
        F.coalesce(F.sum(n) - F.count(F.lit(1)), F.lit(0)).alias("repeated_rows"),
    )


def quarantine_reasons(
    df: DataFrame,
    label: str = "leaning",
    text_cols: Sequence[str] = ("clean_title", "clean_content"),
    keep: Sequence[str] = ("article_id", "source", "leaning"),
) -> DataFrame:
    """Every row with ``reason``: the first failed check, or NULL when it passes.

    Checks in order: ``null_label`` (label is NULL), ``empty_text`` (combined
    text is the empty string).  One projection; callers split on ``reason``.
    """
    text = combined_text(*text_cols)
    reason = (
        F.when(F.col(label).isNull(), F.lit("null_label"))
        .when(text == F.lit(""), F.lit("empty_text"))
        .otherwise(F.lit(None).cast("string"))
    )
    return df.select(*keep, text.alias("text"), reason.alias("reason"))


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString().lower()


def validate_schema(schema: T.StructType, required: Sequence[tuple[str, str]]) -> list[tuple]:
    """Rows ``(column_name, expected_type, actual_type, ok)`` for required columns.

    Works on the schema only (no data is read).  Column names match exactly.
    """
    actual = {f.name: _type_name(f.dataType) for f in schema.fields}
    rows = []
    for name, expected in required:
        got = actual.get(name)
        rows.append((name, expected, got, got == expected))
    return rows
