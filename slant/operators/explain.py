"""Why a linear classifier prefers one class over the next: its terms' shares."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slant.operators.features import bucket_of_terms


def ranked_classes(model: PipelineModel) -> Column:
    """Class indexes of a scored row by falling probability, equal ones by index."""
    stage = next(s for s in model.stages if isinstance(s, LogisticRegressionModel))
    pairs = F.transform(
        vector_to_array(stage.getProbabilityCol()), lambda p, i: F.struct((-p).alias("less"), i.alias("index"))
    )
    return F.array_sort(pairs)["index"]


def bucket_weights(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``(bucket, weights)``: each class's coefficient times the bucket's IDF."""
    stage = lambda kind: next(s for s in model.stages if isinstance(s, kind))
    weights = stage(LogisticRegressionModel).coefficientMatrix.toArray() * stage(IDFModel).idf.toArray()
    table = [(bucket, column) for bucket, column in enumerate(weights.T.tolist())]
    return rows.sparkSession.createDataFrame(table, "bucket int, weights array<double>")


def term_counts(rows: DataFrame, words: str) -> DataFrame:
    """One row for each distinct token of a row, with its ``occurrences``.

    Tokens are sorted and counted within the row, so nothing is shuffled.
    """
    kept = [c for c in rows.columns if c != words]
    rows = rows.select(*kept, F.array_sort(words).alias("sorted"))
    new = lambda token, i: (i == 0) | (token != F.get("sorted", i - 1))
    marked = F.transform("sorted", lambda token, i: F.when(new(token, i), i))
    rows = rows.withColumn("first", F.filter(marked, lambda i: i.isNotNull()))
    count = lambda i, k: F.coalesce(F.get("first", k + 1), F.size("sorted")) - i
    each = F.transform(
        "first",
        lambda i, k: F.struct(F.get("sorted", i).alias("token"), count(i, k).cast("long").alias("occurrences")),
    )
    return rows.select(*kept, F.inline(each))


def term_contributions(rows: DataFrame, model: PipelineModel, keep: list[str]) -> DataFrame:
    """How much each token of a text favours its likeliest class over the next.

    ``rows`` have a ``text``.  One row for each distinct token: the columns in
    ``keep``, ``predicted`` and ``runner_up`` (class indexes), ``token``,
    ``occurrences`` and ``contribution``.  A text's contributions and a
    constant of the two classes sum to the logarithm of their odds.
    """
    scored = model.transform(rows).withColumn("ranked", ranked_classes(model))
    scored = scored.select(
        *keep, F.get("ranked", F.lit(0)).alias("predicted"), F.get("ranked", F.lit(1)).alias("runner_up"), "filtered_words"
    )
    width = next(s for s in model.stages if isinstance(s, HashingTF)).getNumFeatures()
    terms = bucket_of_terms(rows.sparkSession, term_counts(scored, "filtered_words"), "token", width)
    # One row for each bucket: no more than the model itself holds.
    weighed = terms.join(F.broadcast(bucket_weights(rows, model)), "bucket")
    more = F.get("weights", F.col("predicted")) - F.get("weights", F.col("runner_up"))
    return weighed.select(
        *keep, "predicted", "runner_up", "token", "occurrences", (F.col("occurrences") * more).alias("contribution")
    )
