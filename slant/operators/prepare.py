"""Building the model input text from the cleaned title and body."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slant.functions.text import combined_text

TEXT_COLUMNS = ("clean_title", "clean_content")
KEEP_COLUMNS = ("article_id", "source", "leaning")


def combine_text(
    df: DataFrame,
    text_cols: Sequence[str] = TEXT_COLUMNS,
    keep: Sequence[str] = KEEP_COLUMNS,
    out: str = "text",
) -> DataFrame:
    """Every row with its combined lower-case ``text``; empty text is kept."""
    return df.select(*keep, combined_text(*text_cols).alias(out))


def drop_empty_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Rows whose combined text is not the empty string."""
    return df.filter(F.col(text) != F.lit(""))


def prepare_text(
    df: DataFrame,
    text_cols: Sequence[str] = TEXT_COLUMNS,
    keep: Sequence[str] = KEEP_COLUMNS,
    out: str = "text",
) -> DataFrame:
    """Prepared rows: combined text, rows whose text is empty dropped.

    Repeated rows and rows with a NULL label are kept; callers that train
    take :func:`labelled_rows` of the result.
    """
    return drop_empty_text(combine_text(df, text_cols, keep, out), out)


def labelled_rows(df: DataFrame, label: str = "leaning") -> DataFrame:
    """Prepared rows that carry a label."""
    return df.filter(F.col(label).isNotNull())
