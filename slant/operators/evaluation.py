"""Metrics and error analysis of test predictions.

Every figure is derived from one aggregate, the confusion counts
``(label, prediction, count)`` -- at most K x K rows however many test rows
there are -- instead of one scoring pass per metric.  Division by zero (a
class never predicted, no mistakes) yields 0 by definition, computed with
``try_divide`` so ANSI mode never raises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slant.functions.text import one_line_preview, rounded_percent


def _div0(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(
    pred: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Rows per observed (label, prediction) pair: at most K x K rows for each
    group in ``by``."""
    pairs = pred.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
    return pairs.agg(F.count(F.lit(1)).alias("count"))


def class_stats(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class ``c``: support, predicted, true_positives, precision, recall, f1.

    Each confusion cell contributes to its true class and to its predicted
    class; one grouped sum over those (<= 2 K^2) rows gives all three counts.
    """
    cells = confusion.select(
        *by,
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("c"),
                    F.col("count").alias("support"),
                    F.lit(0).cast("long").alias("predicted"),
                    F.when(F.col("label") == F.col("prediction"), F.col("count"))
                    .otherwise(F.lit(0))
                    .cast("long")
                    .alias("true_positives"),
                ),
                F.struct(
                    F.col("prediction").alias("c"),
                    F.lit(0).cast("long").alias("support"),
                    F.col("count").alias("predicted"),
                    F.lit(0).cast("long").alias("true_positives"),
                ),
            )
        ).alias("cell")
    ).select(*by, "cell.*")
    stats = cells.groupBy(*by, "c").agg(
        F.sum("support").alias("support"),
        F.sum("predicted").alias("predicted"),
        F.sum("true_positives").alias("true_positives"),
    )
    precision = _div0(F.col("true_positives"), F.col("predicted"))
    recall = _div0(F.col("true_positives"), F.col("support"))
    f1 = _div0(F.lit(2.0) * precision * recall, precision + recall)
    return stats.select(
        *by, "c", "support", "predicted", "true_positives",
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
    )


def metrics_row(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each group in ``by``: n_test, accuracy, weighted_f1,
    weighted_precision, weighted_recall.

    Weighted means run over true classes (support > 0); a predicted class
    that is never true adds nothing.
    """
    stats = class_stats(confusion, by).filter(F.col("support") > 0)
    n = F.sum("support")
    return stats.groupBy(*by).agg(
        n.alias("n_test"),
        _div0(F.sum("true_positives"), n).alias("accuracy"),
        _div0(F.sum(F.col("support") * F.col("f1")), n).alias("weighted_f1"),
        _div0(F.sum(F.col("support") * F.col("precision")), n).alias("weighted_precision"),
        _div0(F.sum(F.col("support") * F.col("recall")), n).alias("weighted_recall"),
    ).select(
        *by,
        F.coalesce(F.col("n_test"), F.lit(0)).cast("long").alias("n_test"),
        "accuracy", "weighted_f1", "weighted_precision", "weighted_recall",
    )


def mistakes(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows whose prediction differs from the true class."""
    return pred.filter(F.col(label) != F.col(prediction))


def mistake_distribution(pred: DataFrame, name: str = "leaning") -> DataFrame:
    """Per true class with mistakes: its count and share of all mistakes."""
    counts = mistakes(pred).groupBy(name).agg(F.count(F.lit(1)).alias("mistake_count"))
    total = F.sum("mistake_count").over(Window.partitionBy())
    return counts.select(
        name,
        "mistake_count",
        rounded_percent("mistake_count", total).alias("mistake_percentage"),
        total.cast("long").alias("total_mistakes"),
    )


def mistake_comparison(pred: DataFrame, name: str = "leaning") -> DataFrame:
    """Per class with test rows: test and mistake counts and shares, and whether
    the class's share of mistakes exceeds its share of the test set.

    One grouped aggregate gives both counts per class (a class with no
    mistakes gets 0); the totals are windows over the K class rows.
    """
    per_class = pred.groupBy(name).agg(
        F.count(F.lit(1)).alias("test_count"),
        F.count_if(F.col("label") != F.col("prediction")).alias("mistake_count"),
    )
    every = Window.partitionBy()
    n_test = F.sum("test_count").over(every)
    n_wrong = F.sum("mistake_count").over(every)
    test_pct = rounded_percent("test_count", n_test)
    wrong_pct = F.when(n_wrong > 0, rounded_percent("mistake_count", n_wrong)).otherwise(F.lit(0.0))
    return per_class.select(
        name,
        "test_count",
        test_pct.alias("test_percentage"),
        "mistake_count",
        wrong_pct.alias("mistake_percentage"),
        (wrong_pct > test_pct).alias("over_represented"),
    )


def misclassified_rows(pred: DataFrame, text: str = "text", text_len: int = 500) -> DataFrame:
    """Mistaken rows with their probabilities and a one-line text preview."""
    return mistakes(pred).select(
        "article_id", "source", "leaning", "predicted_leaning", "probability",
        one_line_preview(text, text_len).alias("text_preview"),
    )


def confusion_matrix(confusion: DataFrame, labels: list[str], name: str = "leaning") -> DataFrame:
    """Named K x K matrix: every true class as a row (index order), predicted
    classes as columns in index order, missing cells 0.

    Pivot values are the known class indexes, so the pivot needs no extra
    pass to discover them and every class gets a column.
    """
    k = len(labels)
    wide = (
        confusion.groupBy(F.col("label").cast("int").alias("label_index"))
        .pivot("prediction", [float(i) for i in range(k)])
        .agg(F.sum("count"))
    )
    classes = confusion.sparkSession.range(k).select(F.col("id").cast("int").alias("label_index"))
    names = F.array(*[F.lit(v) for v in labels])
    cols = [
        F.coalesce(F.col(f"`{float(i)}`"), F.lit(0)).cast("long").alias(labels[i]) for i in range(k)
    ]
    return (
        classes.join(wide, "label_index", "left")
        .select(
            "label_index",
            F.element_at(names, F.col("label_index") + 1).alias(name),
            *cols,
        )
        .orderBy("label_index")
    )


def source_mistake_rates(pred: DataFrame, source: str = "source") -> DataFrame:
    """Test rows, mistakes and error rate per publisher, ranked worst first."""
    per_source = pred.groupBy(source).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("label") != F.col("prediction")).alias("mistakes"),
    )
    rate = F.col("mistakes") / F.col("test_rows")
    order = Window.orderBy(rate.desc(), F.col("test_rows").desc(), F.col(source).asc_nulls_last())
    return per_source.select(
        source, "test_rows", "mistakes", rate.alias("error_rate"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def top_confident_mistakes(pred: DataFrame, n: int = 20, text: str = "text") -> DataFrame:
    """The ``n`` mistakes with the highest probability on the predicted class.

    A global top-n: Spark keeps the best ``n`` per partition and merges them,
    so no full sort of the mistakes happens.
    """
    conf = F.element_at("probability", F.col("prediction").cast("int") + 1)
    top = (
        mistakes(pred)
        .select("article_id", "leaning", "predicted_leaning", conf.alias("confidence"), text)
        .orderBy(F.desc("confidence"), F.asc("article_id"), F.asc(text))
        .limit(n)
    )
    order = Window.orderBy(F.desc("confidence"), F.asc("article_id"), F.asc(text))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "article_id", "leaning", "predicted_leaning", "confidence",
    )
