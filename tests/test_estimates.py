"""Sketch-based reports stay within their stated error of exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from slant.plans import features
from slant.plans.workflow import workflow


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approx_distinct_terms(spark, sf001):
    got = {(r.scope, r.leaning): r for r in features.approx_distinct_terms(spark, sf001).collect()}
    tokens = workflow(spark, sf001).prepared_tokens
    exact_rows = tokens.groupBy("leaning").agg(F.count(F.lit(1)).alias("n")).collect()
    exact_tok = (
        tokens.select("leaning", F.explode("filtered_words").alias("t"))
        .groupBy("leaning").agg(F.countDistinct("t").alias("d")).collect()
    )
    d = {r.leaning: r.d for r in exact_tok}
    for r in exact_rows:
        g = got[("class", r.leaning)]
        assert g.n_rows == r.n
        assert _within(g.approx_distinct_tokens, d.get(r.leaning, 0))
    overall = tokens.select(F.explode("filtered_words").alias("t")).distinct().count()
    assert _within(got[("all", None)].approx_distinct_tokens, overall)
    assert got[("all", None)].n_rows == tokens.count()


def test_approx_token_count_quantiles(spark, sf001):
    got = {r.leaning: r for r in features.approx_token_count_quantiles(spark, sf001).collect()}
    lengths = {}
    for r in workflow(spark, sf001).prepared_tokens.select("leaning", F.size("words").alias("n")).collect():
        lengths.setdefault(r.leaning, []).append(r.n)
    for leaning, values in lengths.items():
        values.sort()
        n = len(values)
        g = got[leaning]
        assert g.n_rows == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack


def test_approx_distinct_articles_per_source(spark, odd):
    got = {r.source: r for r in features.approx_distinct_articles_per_source(spark, odd).collect()}
    news = workflow(spark, odd).news
    exact = news.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("article_id").alias("d"))
    for r in exact.collect():
        assert got[r.source].n_rows == r.n
        assert _within(got[r.source].approx_articles, r.d)
