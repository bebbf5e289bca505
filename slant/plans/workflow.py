"""Shared, lazily built stages of the article classification workflow.

One :class:`ArticleWorkflow` exists per (session, data folder, split ratio,
seed, hash width, label column).  It builds each stage on first use and
keeps it: the hashed term frame is written once as a Parquet table in the
shared workspace and every model, report and experiment of that
configuration reads it, in later sessions too while the tables stay the same.
Each model is fitted once per session.

Stages, in dependency order::

    news -> prepared -> split -> hashed -> (label index, IDF) -> features
         -> naive Bayes / logistic regression models -> scored test rows
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slant.functions.split import unit_hash
from slant.operators import features as feat
from slant.operators import models, split, weights
from slant.operators.crossfit import Classifier, fit_folds, fold_of
from slant.operators.labels import label_index_of_counts
from slant.operators.prepare import labelled_rows, prepare_text
from slant.session import keyed_path, latest_path, literal_rows, new_path, path_exists, write_table
from slant.sources.tables import input_stamp, read_table

_LOCK = threading.Lock()
_WORKFLOWS: dict[tuple, "ArticleWorkflow"] = {}
_HASHED: dict[tuple, tuple[DataFrame, str]] = {}


def _hashed_columns(label: str) -> tuple[str, ...]:
    """Columns of the written hashed table; token arrays are recomputed on
    demand rather than kept, since only the sparse counts feed the models."""
    return tuple(dict.fromkeys(("article_id", "source", label, "text", "u", "raw_features")))


def _shared(build):
    """A property built once per workflow under its lock, so concurrent jobs
    never fit or write the same stage twice."""
    name = build.__name__

    def get(self):
        with self._lock:
            if name not in self.__dict__:
                self.__dict__[name] = build(self)
            return self.__dict__[name]

    get.__doc__ = build.__doc__
    return property(get)


def workflow(
    spark: SparkSession,
    data_dir: str,
    ratio: float = 0.85,
    seed: int = 42,
    num_features: int = feat.NUM_FEATURES,
    label: str = "leaning",
) -> "ArticleWorkflow":
    """The shared workflow for this session, configuration and state of the tables."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), float(ratio), int(seed), int(num_features), label)
    key += input_stamp(spark, data_dir)
    with _LOCK:
        wf = _WORKFLOWS.get(key)
        if wf is None or wf.stale():
            wf = ArticleWorkflow(spark, data_dir, ratio, seed, num_features, label)
            _WORKFLOWS[key] = wf
        return wf


def release_all() -> None:
    """Forget every shared stage and workflow (written tables stay in the workspace)."""
    with _LOCK:
        for wf in _WORKFLOWS.values():
            wf.release()
        _WORKFLOWS.clear()
        _HASHED.clear()


class ArticleWorkflow:
    """The stages of one configuration.

    ``articles`` takes the place of the folder's ``news_articles``; its stages
    are not shared with other workflows.
    """

    def __init__(
        self, spark, data_dir, ratio=0.85, seed=42, num_features=feat.NUM_FEATURES, label="leaning", articles=None
    ):
        self.spark: SparkSession = spark
        self.data_dir = data_dir
        self.ratio = float(ratio)
        self.seed = int(seed)
        self.num_features = int(num_features)
        self.label = label
        self._lock = threading.RLock()
        self._written: list[str] = []
        self._articles = articles

    def stale(self) -> bool:
        """True when a table this workflow wrote and reads has gone."""
        paths = list(self._written)
        if "_hashed_path" in self.__dict__:
            paths.append(self._hashed_path)
        return any(not path_exists(self.spark, f"{p}/_SUCCESS") for p in paths)

    def release(self) -> None:
        """Forget fitted models; the shared hashed frame is released by :func:`release_all`."""
        for name in ("_lr_models", "_tuned"):
            self.__dict__.pop(name, None)

    # -- inputs -------------------------------------------------------------
    @cached_property
    def news(self) -> DataFrame:
        return self._articles if self._articles is not None else read_table(self.spark, self.data_dir, "news_articles")

    @_shared
    def stop_words(self) -> list[str]:
        return feat.stop_words(read_table(self.spark, self.data_dir, "stop_terms"))

    @cached_property
    def prepared(self) -> DataFrame:
        """Prepared rows: article_id, source, label, text (empty text dropped)."""
        return prepare_text(self.news, keep=tuple(dict.fromkeys(("article_id", "source", self.label))))

    @cached_property
    def keyed(self) -> DataFrame:
        """Labelled rows with the split hash ``u`` (independent of the ratio)."""
        rows = labelled_rows(self.prepared, self.label)
        return rows.withColumn("u", unit_hash("article_id", self.seed))

    @cached_property
    def split(self) -> DataFrame:
        """Labelled rows with ``u`` and ``split`` from the key hash."""
        return self._with_split(self.keyed)

    def _with_split(self, df: DataFrame) -> DataFrame:
        side = F.when(F.col("u") < F.lit(self.ratio), F.lit(split.TRAIN)).otherwise(F.lit(split.TEST))
        return df.withColumn("split", side)

    @cached_property
    def term_stages(self) -> PipelineModel:
        return feat.term_pipeline(self.stop_words, self.num_features)

    @_shared
    def hashed(self) -> DataFrame:
        """Labelled rows with hashed term counts and ``split``.

        Tokenized and hashed once per seed and hash width, written as a
        Parquet table in the shared workspace and read back: every model,
        report and split ratio starts from it, the lineage is cut (a lost
        executor costs a re-read, not a re-tokenize), and column pruning
        lets fits read only the label and vector columns.
        """
        terms = lambda: self.term_stages.transform(self.keyed).select(*_hashed_columns(self.label))
        if self._articles is not None:
            self._hashed_path = new_path(self.spark, "hashed_terms")
            return self._with_split(write_table(terms(), self._hashed_path))
        key = (self.data_dir.rstrip("/"), self.seed, self.num_features, self.label, *input_stamp(self.spark, self.data_dir))
        session = (self.spark.sparkContext.applicationId, *key)
        with _LOCK:
            known = _HASHED.get(session)
            if known is None or not path_exists(self.spark, f"{known[1]}/_SUCCESS"):
                path = latest_path(self.spark, "hashed_terms", key)
                if path:
                    known = (self.spark.read.schema(terms().schema).parquet(path), path)
                else:
                    path = keyed_path(self.spark, "hashed_terms", key)
                    known = (write_table(terms(), path), path)
                _HASHED[session] = known
        self._hashed_path = known[1]
        return self._with_split(known[0])

    def split_counts(self) -> list[tuple[str, int]]:
        """``[(split, rows)]``: two aggregate rows."""
        return [(r["split"], r["n_rows"]) for r in self.n_split().collect()]

    @cached_property
    def train(self) -> DataFrame:
        return split.train_rows(self.hashed)

    @cached_property
    def test(self) -> DataFrame:
        return split.test_rows(self.hashed)

    # -- learned from training rows only ------------------------------------
    @_shared
    def class_weights(self) -> DataFrame:
        """Training rows and weight of each class, counted once; from the hashed
        table if it is there, which spares reading the texts.  No text is
        tokenized for them."""
        rows = self.hashed if "_hashed_path" in self.__dict__ else self.split
        counted = weights.class_weights(split.train_rows(rows), self.label)
        return literal_rows(self.spark, [tuple(r) for r in counted.collect()], counted.schema)

    @_shared
    def indexer(self):
        return label_index_of_counts(self.class_weights, self.label, "label")

    @cached_property
    def labels(self) -> list[str]:
        return list(self.indexer.labels)

    @_shared
    def idf_model(self):
        return feat.fit_idf(self.train)

    @cached_property
    def features(self) -> DataFrame:
        """All labelled rows with ``label`` index and TF-IDF ``features``."""
        return self.idf_model.transform(self.indexer.transform(self.hashed))

    @cached_property
    def train_features(self) -> DataFrame:
        return split.train_rows(self.features)

    @cached_property
    def test_features(self) -> DataFrame:
        return split.test_rows(self.features)

    # -- models ---------------------------------------------------------------
    @_shared
    def nb_model(self):
        return models.naive_bayes().fit(self.train_features)

    def score(self, model, df: DataFrame, keep=None) -> DataFrame:
        """Scored rows with id, source, label name and index, and text kept."""
        keep = tuple(dict.fromkeys(keep or ("article_id", "source", self.label, "label", "text")))
        return models.scored(model, df, self.labels, keep)

    @_shared
    def nb_predictions(self) -> DataFrame:
        """Test rows scored by Naive Bayes (with source and text for reports).

        Scored once and written to the workspace; the many reports on these
        predictions read that table (mostly just the label columns) instead
        of each scoring the test rows again.
        """
        path = new_path(self.spark, "naive_bayes_test_predictions")
        scored = write_table(self.score(self.nb_model, self.test_features), path)
        self._written.append(path)
        return scored

    def _memo(self, name: str, key: tuple, build):
        """Build ``build()`` once per ``(name, key)``; different keys build
        concurrently, the same key waits for the first build."""
        with self._lock:
            cache = self.__dict__.setdefault(f"_{name}", {})
            if key in cache:
                return cache[key]
            locks = self.__dict__.setdefault(f"_{name}_locks", {})
            key_lock = locks.setdefault(key, threading.Lock())
        with key_lock:
            if key not in cache:
                cache[key] = build()
            return cache[key]

    def lr_model(self, weighted: bool, reg_param: float = 0.0, max_iter: int = 20):
        """Logistic regression on all training rows (memoized per settings)."""

        def build():
            train, wcol = self.train_features, None
            if weighted:
                train = weights.attach_class_weights(train, self.class_weights, self.label)
                wcol = "class_weight"
            lr = models.logistic_regression(max_iter=max_iter, reg_param=reg_param, weight_col=wcol)
            return lr.fit(train)

        return self._memo("lr_models", (bool(weighted), float(reg_param), int(max_iter)), build)

    def lr_predictions(self, weighted: bool, reg_param: float = 0.0, max_iter: int = 20) -> DataFrame:
        return self.score(self.lr_model(weighted, reg_param, max_iter), self.test_features)

    @cached_property
    def weighted_train_hashed(self) -> DataFrame:
        """Training rows with raw term counts and their class weight."""
        return weights.attach_class_weights(self.train, self.class_weights, self.label)

    def tuned(self, reg_grid=models.REG_GRID, iter_grid=models.ITER_GRID, inner_ratio: float = 0.8, weighted: bool = True):
        """Grid search on an inner holdout of the training rows (memoized)."""
        key = (tuple(float(r) for r in reg_grid), tuple(int(i) for i in iter_grid), float(inner_ratio), bool(weighted))

        def build():
            return models.tune_lr(
                self.weighted_train_hashed if weighted else self.train,
                weight_col="class_weight" if weighted else None,
                reg_grid=reg_grid,
                iter_grid=iter_grid,
                inner_ratio=inner_ratio,
                seed=self.seed,
                label=self.label,
            )

        return self._memo("tuned", key, build)

    def tuned_model(self, weighted: bool = True, **kw):
        """The winning settings refitted on all training rows."""
        result = self.tuned(weighted=weighted, **kw)
        return self.lr_model(weighted, result.reg_param, result.max_iter)

    def tuned_predictions(self, weighted: bool = True, **kw) -> DataFrame:
        return self.score(self.tuned_model(weighted, **kw), self.test_features)

    def text_model(self, classifier) -> PipelineModel:
        """Text-to-prediction pipeline: term stages, label index, IDF, ``classifier``."""
        return PipelineModel(list(self.term_stages.stages) + [self.indexer, self.idf_model, classifier])

    @cached_property
    def class_names(self) -> DataFrame:
        """The labels that occur among the labelled rows."""
        return self.hashed.select(self.label).distinct()

    @_shared
    def fold_classifiers(self) -> list[Classifier | None]:
        """For each fold of the labelled rows, a classifier fitted on the others."""
        return fit_folds(self.hashed.withColumn("fold", fold_of(F.col("u"))), self.label)

    # -- prepared rows with tokens -------------------------------------------
    @cached_property
    def prepared_words(self) -> DataFrame:
        """All prepared rows (unlabelled too) with ``words``."""
        return feat.tokenizer().transform(self.prepared)

    @cached_property
    def prepared_tokens(self) -> DataFrame:
        """All prepared rows (unlabelled too) with ``words`` and ``filtered_words``."""
        return self.term_stages.stages[1].transform(self.prepared_words)

    @cached_property
    def train_tokens(self) -> DataFrame:
        """Training rows with their stop-word-filtered tokens."""
        stages = self.term_stages.stages
        rows = split.train_rows(self.split)
        return stages[1].transform(stages[0].transform(rows))

    def n_split(self) -> DataFrame:
        return self.hashed.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
