"""Operators on small inputs built here, including odd rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from slant.functions.split import unit_hash
from slant.functions.text import rounded_percent
from slant.operators import evaluation as ev
from slant.operators import features as feat
from slant.operators import models
from slant.operators import split as sp
from slant.operators import weights
from slant.operators.labels import fit_label_index
from slant.operators.prepare import combine_text, prepare_text
from slant.sources.tables import read_table
from tests.conftest import data_root


def _stop_words(spark):
    return feat.stop_words(read_table(spark, os.path.join(data_root(), "sf0.01"), "stop_terms"))


def test_combine_and_prepare_text(spark):
    rows = [
        (1, None, "b"),
        (2, None, None),
        (3, "", "x"),
        (4, "  ", None),
        (5, " \n ", None),
        (6, "ÀB ", "  C  "),
        (7, "a\tb", ""),
    ]
    df = spark.createDataFrame(rows, "article_id long, clean_title string, clean_content string").withColumns(
        {"source": F.lit("s"), "leaning": F.lit(None).cast("string")}
    )
    got = {r.article_id: r.text for r in combine_text(df).collect()}
    assert got == {1: "b", 2: "", 3: "x", 4: "", 5: "\n", 6: "àb    c", 7: "a\tb"}
    kept = sorted(r.article_id for r in prepare_text(df).collect())
    assert kept == [1, 3, 5, 6, 7]


def test_tokenize_and_stop_words(spark):
    df = spark.createDataFrame(
        [(1, "A  b\n\nc, The the."), (2, " a "), (3, ""), (4, "\n"), (5, "x y")], "id long, text string"
    )
    tok = feat.tokenizer().transform(df)
    got = {r.id: r.words for r in tok.collect()}
    assert got == {
        1: ["a", "", "b", "", "c,", "the", "the."],
        2: ["", "a"],
        3: [""],
        4: [],
        5: ["x y"],
    }
    filtered = feat.stop_word_remover(_stop_words(spark)).transform(tok)
    assert {r.id: r.filtered_words for r in filtered.collect()}[1] == ["", "b", "", "c,", "the."]


def test_hash_buckets(spark):
    terms = spark.createDataFrame([(t,) for t in ["", "a", "ab", "abc", "vote", "votes", "über"]], "token string")
    got = {r.token: r.bucket for r in feat.bucket_of_terms(spark, terms, "token", 20000).collect()}
    assert got == {"": 13372, "a": 6467, "ab": 6919, "abc": 7976, "vote": 9214, "votes": 8070, "über": 2954}


def _hashed(spark, rows):
    df = spark.createDataFrame(rows, "id long, filtered_words array<string>, leaning string")
    return feat.hashing_tf(20000).transform(df)


def test_idf_of_small_corpus(spark):
    hashed = _hashed(spark, [(1, ["vote", "vote", "tax"], "a"), (2, ["vote"], "a"), (3, ["vote", "court"], "b")])
    model = feat.fit_idf(hashed)
    idf = model.idf.toArray()
    buckets = {r.token: r.bucket for r in feat.bucket_of_terms(
        spark, spark.createDataFrame([("vote",), ("tax",), ("court",)], "token string"), "token", 20000).collect()}
    assert idf[buckets["vote"]] == 0.0
    assert idf[buckets["tax"]] == pytest.approx(math.log(2))
    assert idf[buckets["court"]] == pytest.approx(math.log(2))
    assert idf[0] == pytest.approx(math.log(4))
    table = {r.bucket: (r.doc_freq, r.idf) for r in feat.idf_table(spark, hashed, model).collect()}
    assert len(table) == 20000
    assert table[buckets["vote"]] == (3, 0.0)
    entries = feat.vector_entries(model.transform(hashed), "features", ["id"])
    zero = [r for r in entries.collect() if r.bucket == buckets["vote"]]
    assert len(zero) == 3 and all(r.value == 0.0 for r in zero)


def test_naive_bayes_on_small_corpus(spark):
    hashed = _hashed(
        spark,
        [(1, ["tax", "tax", "budget"], "a"), (2, ["tax", "court"], "a"), (3, ["vote", "court"], "b")],
    )
    indexer = fit_label_index(hashed, "leaning", "label")
    feats = feat.fit_idf(hashed).transform(indexer.transform(hashed))
    model = models.naive_bayes().fit(feats)
    scored = models.scored(model, feats, list(indexer.labels), ["id"])
    p_a = {r.id: r.probability[0] for r in scored.collect()}
    assert p_a[1] == pytest.approx(0.755546, abs=1e-6)
    assert p_a[2] == pytest.approx(0.642088, abs=1e-6)
    assert p_a[3] == pytest.approx(0.510103, abs=1e-6)
    params = models.naive_bayes_parameters(spark, feats, list(indexer.labels), 20000).collect()
    for c in (0, 1):
        assert sum(math.exp(r.log_likelihood) for r in params if r.label_index == c) == pytest.approx(1.0)
    priors = {r.label_index: r.log_prior for r in params}
    assert sum(math.exp(v) for v in priors.values()) == pytest.approx(1.0)


def _pairs(spark, pairs):
    return spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, prediction double")


def test_metrics_example(spark):
    pred = _pairs(spark, [(0, 0), (0, 0), (0, 3), (1, 0), (1, 1), (2, 0)])
    m = ev.metrics_row(ev.confusion_counts(pred)).first()
    assert m.n_test == 6
    assert m.accuracy == pytest.approx(0.5)
    assert m.weighted_f1 == pytest.approx(0.507937, abs=1e-6)
    assert m.weighted_precision == pytest.approx(0.583333, abs=1e-6)
    assert m.weighted_recall == pytest.approx(0.5)


PUBLISHED = [[5568, 213, 24], [172, 1475, 31], [20, 30, 660]]
NAMES = ["center-left", "center", "right"]


def _published(spark):
    rows = []
    for t, row in enumerate(PUBLISHED):
        for p, n in enumerate(row):
            rows += [(NAMES[t], float(t), float(p))] * n
    return spark.createDataFrame(rows, "leaning string, label double, prediction double")


def test_published_confusion_matrix(spark):
    pred = _published(spark)
    m = ev.metrics_row(ev.confusion_counts(pred)).first()
    assert m.n_test == 8193
    assert m.accuracy == pytest.approx(0.9401928476, abs=1e-9)
    assert m.weighted_f1 == pytest.approx(0.9404340534, abs=1e-9)
    assert m.weighted_precision == pytest.approx(0.9407472668, abs=1e-9)
    assert m.weighted_recall == pytest.approx(m.accuracy)
    comp = {r.leaning: r for r in ev.mistake_comparison(pred).collect()}
    assert (comp["center"].test_count, comp["center"].test_percentage) == (1678, 20.48)
    assert (comp["center-left"].test_count, comp["center-left"].test_percentage) == (5805, 70.85)
    assert (comp["right"].test_count, comp["right"].test_percentage) == (710, 8.67)
    assert (comp["center"].mistake_count, comp["center"].mistake_percentage) == (203, 41.43)
    assert (comp["center-left"].mistake_count, comp["center-left"].mistake_percentage) == (237, 48.37)
    assert (comp["right"].mistake_count, comp["right"].mistake_percentage) == (50, 10.2)
    assert comp["center"].over_represented and not comp["center-left"].over_represented
    matrix = ev.confusion_matrix(ev.confusion_counts(pred), NAMES).collect()
    assert [[r[n] for n in NAMES] for r in matrix] == PUBLISHED


def test_perfect_and_never_predicted(spark):
    perfect = ev.metrics_row(ev.confusion_counts(_pairs(spark, [(0, 0), (1, 1)]))).first()
    assert (perfect.accuracy, perfect.weighted_f1, perfect.weighted_precision) == (1.0, 1.0, 1.0)
    never = ev.class_stats(ev.confusion_counts(_pairs(spark, [(0, 0), (1, 0)]))).collect()
    c1 = [r for r in never if r.c == 1.0][0]
    assert (c1.precision, c1.recall, c1.f1) == (0.0, 0.0, 0.0)


def test_no_mistakes_gives_zero_shares(spark):
    pred = _pairs(spark, [(0, 0), (1, 1)]).withColumn("leaning", F.col("label").cast("string"))
    comp = ev.mistake_comparison(pred).collect()
    assert all(r.mistake_count == 0 and r.mistake_percentage == 0.0 and not r.over_represented for r in comp)
    assert ev.mistake_distribution(pred).count() == 0


def test_label_order_and_unseen_label(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "leaning string")
    model = fit_label_index(df)
    assert list(model.labels) == ["c", "a", "b"]
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([("z",)], "leaning string")).collect()


def test_rounded_percent_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (201, 20000), (0, 5)], "p long, w long")
    got = [r.pct for r in df.select(rounded_percent("p", "w").alias("pct")).collect()]
    assert got == [12.5, 33.33, 66.67, 1.01, 0.0]


def test_unit_hash_and_split(spark):
    ids = spark.createDataFrame([(0,), (1,), (2,)], "article_id long")
    u = [r.u for r in ids.select(unit_hash("article_id", 42).alias("u")).orderBy("article_id").collect()]
    assert [round(x * 2**32) for x in u] == [2836948935, 1494077868, 2010484695]
    rows = spark.range(2000).select(F.col("id").alias("article_id"), (F.col("id") % 7).cast("string").alias("leaning"))
    a = {(r.article_id, r.split) for r in sp.hash_split(rows).collect()}
    b = {(r.article_id, r.split) for r in sp.hash_split(rows.repartition(13)).collect()}
    assert a == b


def test_random_split_is_a_partition_of_the_input(spark):
    rows = spark.range(4000).select(F.col("id").alias("article_id")).repartition(4)
    s = sp.random_split(rows, 0.85, 42).persist()
    n = 4000
    n_test = s.filter(F.col("split") == "test").count()
    assert abs(n_test - 0.15 * n) <= 4 * math.sqrt(0.15 * 0.85 * n) + 1
    assert s.count() == n and s.select("article_id").distinct().count() == n
    again = sp.random_split(rows, 0.85, 42)
    assert s.exceptAll(again).count() == 0


def test_class_weights_laws(spark):
    train = spark.createDataFrame([("a",)] * 7 + [("b",)] * 2 + [("c",)], "leaning string")
    w = weights.class_weights(train).collect()
    assert sum(r.train_count * r.class_weight for r in w) == pytest.approx(10)
    attached = weights.attach_class_weights(train, weights.class_weights(train))
    assert attached.count() == 10
    assert attached.agg(F.sum("class_weight")).first()[0] == pytest.approx(10)
