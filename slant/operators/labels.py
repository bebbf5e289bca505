"""Class indexes: most frequent training class first."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slant.session import literal_rows


def label_indexer(label: str = "leaning", out: str = "label", handle_invalid: str = "error") -> StringIndexer:
    """Descending training frequency, ties by code point.

    By default a label unseen in training (or NULL) fails the job rather than
    being dropped silently; ``handle_invalid`` may be ``"skip"`` or ``"keep"``.
    """
    return StringIndexer(
        inputCol=label, outputCol=out, stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    )


def fit_label_index(
    train: DataFrame, label: str = "leaning", out: str = "label", handle_invalid: str = "error"
) -> StringIndexerModel:
    """Fit the class index on training rows."""
    return label_indexer(label, out, handle_invalid).fit(train)


def label_index_of_counts(counts: DataFrame, label: str = "leaning", out: str = "label") -> StringIndexerModel:
    """The same class index from ``(label, train_count)``, one row per class."""
    rows = counts.select(F.col(label).cast("string"), "train_count").collect()
    names = [name for name, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    return StringIndexerModel.from_labels(names, inputCol=label, outputCol=out, handleInvalid="error")


def label_mapping(spark: SparkSession, labels: list[str], name: str = "leaning") -> DataFrame:
    """``(label_index, name)``: the class dictionary of a fitted indexer."""
    schema = T.StructType(
        [T.StructField("label_index", T.IntegerType(), False), T.StructField(name, T.StringType())]
    )
    return literal_rows(spark, list(enumerate(labels)), schema)


def index_to_name(index: str | Column, labels: list[str]) -> Column:
    """Class name of a (double) class index, as a literal-array lookup in codegen."""
    idx = F.col(index) if isinstance(index, str) else index
    names = F.array(*[F.lit(v) for v in labels])
    return F.element_at(names, (idx + F.lit(1)).cast("int"))
