"""Split, class-weight and label-index jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slant.operators import split as sp
from slant.operators import weights
from slant.operators.labels import label_mapping as _label_mapping
from slant.operators.prepare import labelled_rows
from slant.plans.workflow import workflow
from slant.plans.sql_fragments import PREPARED as _PREPARED
from slant.plans.sql_fragments import split_cte as _split_cte


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with their key hash ``u`` and 85/15 ``split``."""
    return workflow(spark, data_dir).split.select("article_id", "leaning", "text", "u", "split")


def random_train_test_split(spark: SparkSession, data_dir: str, ratio: float = 0.85, seed: int = 42) -> DataFrame:
    """Labelled rows split by a seeded random draw (partitioning-dependent)."""
    rows = labelled_rows(workflow(spark, data_dir).prepared)
    return sp.random_split(rows, ratio, seed).select("article_id", "leaning", "text", "split")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test row counts of the key-hash split."""
    return sp.split_sizes(workflow(spark, data_dir).split)


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose exact text is also in training."""
    return sp.leakage_check(workflow(spark, data_dir).split, "text", "leaning", "article_id")


def test_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class's test rows and its share of the test set, in percent to two places."""
    return sp.test_distribution(sp.test_rows(workflow(spark, data_dir).split), "leaning")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights ``N / (K * n_c)`` from the training rows only."""
    return workflow(spark, data_dir).class_weights


def attach_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row with its class's weight, for weighted fitting."""
    wf = workflow(spark, data_dir)
    train = sp.train_rows(wf.split).select("article_id", "leaning")
    return weights.attach_class_weights(train, wf.class_weights, "leaning").select(
        "article_id", "leaning", "class_weight"
    )


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with their class index (most frequent training class 0)."""
    wf = workflow(spark, data_dir)
    rows = wf.split.select("article_id", "leaning", "split")
    return wf.indexer.transform(rows).select("article_id", "leaning", "split", F.col("label").cast("double"))


def label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class dictionary: class index to label name, most frequent class first."""
    wf = workflow(spark, data_dir)
    return _label_mapping(spark, wf.labels, "leaning")


# -- the same results in SQL (DuckDB, tables as views under their names) -------

_SPLIT = f"WITH {_PREPARED}, {_split_cte(0.85, 42)}"

TRAIN_TEST_SPLIT_SQL = f"{_SPLIT} SELECT article_id, leaning, text, u, split FROM split"

SPLIT_SIZES_SQL = f"{_SPLIT} SELECT split, count(*)::BIGINT AS n_rows FROM split GROUP BY split"

SPLIT_LEAKAGE_CHECK_SQL = f"""{_SPLIT}
SELECT t.article_id, t.leaning, count(*)::BIGINT AS train_copies, bool_or(r.leaning = t.leaning) AS same_label
FROM split t JOIN split r ON r.text = t.text AND r.split = 'train'
WHERE t.split = 'test'
GROUP BY t.rid, t.article_id, t.leaning
"""

TEST_DISTRIBUTION_SQL = f"""{_SPLIT}
SELECT leaning, test_count, ((20000 * test_count + total) // (2 * total)) / 100.0 AS test_percentage FROM (
  SELECT leaning, count(*)::BIGINT AS test_count, sum(count(*)) OVER ()::BIGINT AS total
  FROM split WHERE split = 'test' GROUP BY leaning
)
"""

CLASS_WEIGHTS_SQL = f"""{_SPLIT}
SELECT leaning, train_count, sum(train_count) OVER () / (count(*) OVER () * train_count) AS class_weight FROM (
  SELECT leaning, count(*)::BIGINT AS train_count FROM split WHERE split = 'train' GROUP BY leaning
)
"""

ATTACH_CLASS_WEIGHTS_SQL = f"""{_SPLIT},
w AS (
  SELECT leaning, sum(n) OVER () / (count(*) OVER () * n) AS class_weight FROM (
    SELECT leaning, count(*) AS n FROM split WHERE split = 'train' GROUP BY leaning
  )
)
SELECT s.article_id, s.leaning, w.class_weight FROM split s JOIN w USING (leaning) WHERE s.split = 'train'
"""

_CLASSES = """classes AS (
  SELECT leaning, (row_number() OVER (ORDER BY n DESC, leaning) - 1)::INTEGER AS idx
  FROM (SELECT leaning, count(*) AS n FROM split WHERE split = 'train' GROUP BY leaning)
)"""

INDEX_LABELS_SQL = f"""{_SPLIT}, {_CLASSES}
SELECT s.article_id, s.leaning, s.split, c.idx::DOUBLE AS label FROM split s JOIN classes c USING (leaning)
"""

LABEL_MAPPING_SQL = f"{_SPLIT}, {_CLASSES} SELECT idx AS label_index, leaning FROM classes"
