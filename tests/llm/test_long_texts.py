"""Texts longer than what the operators read at once: nothing at their ends is lost."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from slant.llm import decontamination, ngram_join, packing, passages, secret_scan, surrogates, toxicity
from slant.llm.tokens import TextEncoder, default_tokenizer
from slant.session import new_path, write_table


def sentence(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 7))) for _ in range(n)]


PASSAGE = sentence(1, 60)
WORDS = 300_000  # about 1.7 MB
BODY = sentence(2, WORDS)
# The address and the key are made up for the test.
END = " write to ann.vole@mail1.example.com password = hunter2hunter2"


@pytest.fixture(scope="module")
def docs(spark):
    changed = [*BODY[:1000], "changed", *BODY[1001:]]
    rows = [(1, " ".join(BODY + PASSAGE) + END), (2, " ".join(changed + PASSAGE) + END)]
    rows += [(3, " ".join(sentence(3, 80) + PASSAGE)), (4, " ".join(sentence(4, 90))), (5, None)]
    return write_table(spark.createDataFrame(rows, "doc_id long, text string"), new_path(spark, "test"))


def test_secrets_at_the_end(docs):
    found = docs.select("doc_id", F.length("text").alias("n"), secret_scan.secret_spans(docs.text).alias("spans")).collect()
    assert {r.doc_id: [(s.kind, s.end == r.n) for s in r.spans] for r in found} == {
        1: [("assign", True)], 2: [("assign", True)], 3: [], 4: [], 5: []
    }


def test_benchmark_items_at_the_end(spark, docs):
    items = spark.createDataFrame([(7, " ".join(PASSAGE))], "item_id long, text string")
    leaks = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert leaks == {1: [(7, 0)], 2: [(7, 0)], 3: [(7, 0)], 4: [], 5: []}


def test_near_copies(docs):
    out = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()}
    assert out == {1: (1, 1), 2: (1, 1), 3: (3, 0), 4: (4, 0), 5: (5, 0)}


def test_passages_at_the_end(docs):
    out = passages.repeated_passages(docs).collect()
    assert [(r.first_doc_id, r.start, r.first_start, r.n_words) for r in out if r.doc_id == 3] == [(1, 80, WORDS, 60)]
    second = [r for r in out if r.doc_id == 2]
    assert sum(r.n_words for r in second) >= WORDS and {r.doc_id for r in out} == {2, 3}


def test_all_tokens_are_packed(docs):
    out = packing.pack(packing.token_pieces(docs, default_tokenizer())).toPandas()
    encode = TextEncoder(default_tokenizer()).whole.encode
    whole = {r.doc_id: len(encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert out.groupby("doc_id").length.sum().to_dict() == whole and out.length.max() == 1024


def test_surrogates_at_the_end(docs):
    out = {r.doc_id: r.text for r in surrogates.with_surrogates(docs, "key").collect()}
    old = {r.doc_id: r.text for r in docs.collect()}
    assert "ann.vole@" not in out[1] and out[1].startswith(" ".join(BODY)) and [out[i] for i in (3, 4, 5)] == [old[i] for i in (3, 4, 5)]


def test_toxic_words_at_the_end(spark, docs):
    # Two made-up words stand for toxic ones.
    text = lambda i: " ".join([*sentence(i, 40), *(["vilebad", "awfulugh"] if i % 5 == 0 else [])])
    known = spark.createDataFrame([(i, text(i)) for i in range(400)], docs.schema)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(known, labels, F.lit(True))
    ended = docs.select("doc_id", "text", F.concat("text", F.lit(" vilebad awfulugh")).alias("toxic"))
    scores = ended.select("doc_id", *(toxicity.toxicity_score(F.col(c), model).alias(c) for c in ("text", "toxic"))).collect()
    assert all(0 <= r.text <= 1 and (r.toxic > r.text or r.doc_id == 5) for r in scores)
