"""The operators on small rows made up here, against plain reference versions."""

from __future__ import annotations

import itertools
import random
import zlib
from glob import glob
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slant.llm import (
    decontamination,
    knn_join,
    ngram_join,
    packing,
    passages,
    preferences,
    secret_scan,
    surrogates,
    toxicity,
    training_order,
)
from slant.llm.textbytes import text_buffer
from slant.llm.tokens import TextEncoder, default_tokenizer
from slant.session import new_path, workspace, write_table

DOC = "doc_id long, text string"


def sentence(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 7))) for _ in range(n)]


def stored(spark, rows, schema=DOC):
    return write_table(spark.createDataFrame(rows, schema), new_path(spark, "test"))


def test_tokens_equal_those_of_whole_texts():
    encoder = TextEncoder(default_tokenizer())
    pick = random.Random(3)
    parts = ["a", "B", "'s", " ", "  ", "\n", "é", "7", ".", "“", "　", "字", "\t", "\x85", "<|endoftext|>", "😀"]
    texts = ["", None, " ", *("".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(500))]
    ids, at = encoder.encode(*text_buffer(pa.array(texts)))
    whole = encoder.whole.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [w.ids for w in whole]


def test_packing_is_gapless_and_complete(spark):
    rows = [(1, None), (2, ""), (3, "word " * 3000), (3, "word " * 3000), *((i, "x " * i) for i in range(4, 90))]
    pieces = packing.token_pieces(spark.createDataFrame(rows, DOC), default_tokenizer(), capacity=64)
    out = packing.pack(pieces, capacity=64).toPandas()
    assert out.groupby("doc_id").length.sum()[2] == 1 and len(out[out.doc_id == 1]) == 1
    for _, held in out.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == (held.length.cumsum() - held.length).tolist() and held.length.sum() <= 64
    assert out.sequence_id.nunique() <= 1.02 * out.length.sum() / 64 + 1
    assert packing.pack(pieces.where("false"), capacity=64).count() == 0


def test_toxicity_on_held_out_texts(spark):
    text = lambda i: " ".join([*sentence(i, 40), *(["vilebad", "awfulugh"] if i % 5 == 0 else [])])
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)] + [(600, None), (601, "")], DOC)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, labels, F.col("doc_id") < 400)
    scored = docs.withColumn("score", toxicity.toxicity_score(docs.text, model)).where("doc_id >= 400").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0 and r.doc_id < 600) for r in scored)
    none = toxicity.fit_on_labels(docs, labels.where("false"), F.col("doc_id") < 400)
    assert docs.select(toxicity.toxicity_score(docs.text, none).alias("s")).where("s > 0").count() == 0


def test_similar_documents_equal_brute_force(spark):
    rows = [(900, None), (901, ""), (902, "two words"), (903, "Two, words!")]
    for base in range(30):
        for copy in range(base % 5 + 1):
            words = sentence(base, 60 + base)
            for k in range(copy % 3):
                words[k * 31] = f"q{copy}{k}"
            rows.append((base * 10 + copy, " ".join(words)))
    out = {r.doc_id: r for r in ngram_join.similar_documents(spark.createDataFrame(rows, DOC)).collect()}
    grams = lambda t: {tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))} if t else set()
    sets = {i: grams((t or "").lower().replace(",", "").replace("!", "").split()) for i, t in rows}
    for i, a in sets.items():
        near = [j for j, b in sets.items() if i != j and a and len(a & b) >= 0.8 * len(a | b)]
        assert out[i].n_links == len(near)
        assert all(out[j].class_id == out[i].class_id for j in near)
    assert len(out) == len(rows)


def test_one_row_of_each_class_is_kept(spark):
    a, b, c = (" ".join(sentence(i, 40)) for i in (1, 2, 3))
    docs = stored(spark, [(9, a), (4, b), (4, b), (5, a), (5, c), (6, None), (None, b)])
    out = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in out} == {(4, b), (5, a), (5, c), (6, None)} and len(out) == 4


def test_edited_benchmark_items_are_found(spark):
    item = sentence(1, 40)
    edited = item[:7] + ["zz"] + item[8:20] + item[22:]
    rows = [(1, " ".join(sentence(2, 30) + edited)), (2, " ".join(sentence(3, 90))), (3, None), (4, "É " + " ".join(item))]
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    out = decontamination.benchmark_leaks(spark.createDataFrame(rows, DOC), items).collect()
    assert {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in out} == {1: [(5, 3)], 2: [], 3: [], 4: [(5, 0)]}
    assert [x.start for r in out if r.doc_id == 4 for x in r.leaks] == [2]


@pytest.mark.parametrize("length", [150, 300])
def test_items_with_a_new_first_sentence_are_found(length):
    item = sentence(1, length)
    index = decontamination.ItemIndex.of([5], [" ".join(item)])
    text = " ".join(sentence(2, 70) + sentence(3, 20) + item[20:] + sentence(4, 50))
    assert [(i, item_id) for i, item_id, _, _ in index.find(*text_buffer(pa.array([text])))] == [(0, 5)]


@pytest.mark.parametrize("length", [10, 20, 40, 100, 300])
def test_recall_at_the_edit_limit(length):
    """A fifth of the words of 200 made-up items is replaced."""
    pick = random.Random(length)
    items = [sentence(1000 * length + i, length) for i in range(200)]
    index = decontamination.ItemIndex.of(list(range(200)), [" ".join(w) for w in items])
    texts = []
    for i, item in enumerate(items):
        edited = list(item)
        for k in pick.sample(range(length), length // 5):
            edited[k] = f"new{pick.randrange(999)}"
        texts.append(" ".join([*sentence(i, 20), *edited, *sentence(i + 500, 20)]))
    found = {(text, item) for text, item, _, _ in index.find(*text_buffer(pa.array(texts)))}
    assert sum((i, i) in found for i in range(200)) >= 0.95 * 200


def test_short_items_are_found_word_for_word():
    index = decontamination.ItemIndex.of([5, 6, 7, 8], ["who was it", "who", "", "who was it then"])
    texts = ["", "so who was it? who was it", "who was", "was it"]
    found = sorted((i, item, byte) for i, item, byte, _ in index.find(*text_buffer(pa.array(texts))))
    assert found == [(1, 5, 3), (1, 6, 3), (2, 6, 25)]


def test_one_block_of_items_is_held_at_a_time(spark, monkeypatch):
    texts = [" ".join(sentence(i, 20)) for i in range(6)]
    docs = stored(spark, [(i, text) for i, text in enumerate([*texts, None, texts[0] + " " + texts[1], texts[0]])])
    items = stored(spark, list(enumerate(texts)), "item_id long, text string")
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 2)
    collected = []
    of, write = decontamination.ItemIndex.of, decontamination.write_table
    monkeypatch.setattr(decontamination.ItemIndex, "of", lambda *a: collected.append("items") or of(*a))
    monkeypatch.setattr(decontamination, "write_table", lambda *a: collected.append("matches") or write(*a))
    out = {r.doc_id: sorted(x.item_id for x in r.leaks) for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert out == {**{i: [i] for i in range(6)}, 6: [], 7: [0, 1], 8: [0]}
    assert collected == ["items", "matches"] * 4


def test_closest_is_the_edit_distance():
    pick = random.Random(9)
    for _ in range(200):
        a, b = pick.choices(range(4), k=pick.randint(1, 9)), pick.choices(range(4), k=pick.randint(0, 12))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.closest(a, b)[0] == min(row)


def test_known_and_learned_secrets(spark):
    # All secrets here are made up for the test.
    pick = random.Random(4)
    secret = lambda: "".join(pick.choices("0123456789abcdef", k=30))
    rows = [(i, " ".join([*sentence(i, 40), f'token = "{secret()}"', *sentence(i + 999, 20)])) for i in range(80)]
    rows += [(90, None), (91, "password=short secret=token:abcdefg"), (92, "é PassWord: 'abcdef1'")]
    docs = spark.createDataFrame(rows, DOC)
    out = docs.withColumn("found", secret_scan.secret_spans(docs.text, secret_scan.fit(docs)))
    masked = out.select("doc_id", "found", secret_scan.without_secrets(out.text, out.found).alias("text")).collect()
    found = {r.doc_id: [tuple(s) for s in r.found] for r in masked}
    assert found[90] == [] and found[91] == [] and found[92][0] == ("assign", 2, 20)
    assert all({s[0] for s in found[i]} == {"assign", "hex"} for i in range(80))
    assert {r.doc_id: r.text for r in masked}[92] == "é [secret]'"


def test_secrets_of_other_forms_are_learned(spark):
    """Made-up secrets after words that no pattern knows, and texts without any."""
    pick = random.Random(9)
    mixed = lambda n: "".join(pick.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=n))
    known = lambda i: f'token = "{pick.randbytes(20).hex()}"' if i % 4 == 0 else ""
    rows = [(i, " ".join([*sentence(i, 60), known(i), *sentence(i + 5000, 60)])) for i in range(800)]
    model = secret_scan.fit(spark.createDataFrame(rows, DOC))
    forms = ["pwd = {}", "auth_key={}", "passphrase: {}", "credential='{}'"]
    secrets = [mixed(14 + i % 20) for i in range(200)]
    held = [(i, " ".join([*sentence(i + 9000, 50), forms[i % 4].format(s), *sentence(i + 9500, 50)])) for i, s in enumerate(secrets)]
    clean = [(i, " ".join([*sentence(i + 20000, 80), "Room 12, 2024-05-01: mail7 costs 12.50"])) for i in range(200, 400)]
    texts = spark.createDataFrame(held + clean, DOC)
    found = {r.doc_id: r for r in texts.select("doc_id", "text", secret_scan.secret_spans(texts.text, model).alias("spans")).collect()}
    caught = [any(secrets[i] in found[i].text[s.start : s.end] for s in found[i].spans) for i in range(200)]
    assert sum(caught) >= 0.85 * 200
    assert sum(bool(found[i].spans) for i in range(200, 400)) <= 2


def test_decoding_equals_a_search_over_all_taggings():
    random_ = np.random.default_rng(2)
    for n in range(1, 7):
        score, moves = random_.normal(size=(n, 3)), random_.normal(size=(3, 3))

        def total(tags: tuple[int, ...]) -> float:
            path = [0, *tags, 0]
            return sum(score[i, t] for i, t in enumerate(tags)) + sum(moves[a, b] for a, b in zip(path, path[1:]))

        best = max(itertools.product(range(3), repeat=n), key=total)
        assert tuple(secret_scan._best_tags(score, moves).tolist()) == best


def test_passages_that_repeat(spark):
    shared = sentence(50, 60)
    rows = [(i, " ".join(sentence(100 + i, 20 * i) + shared + sentence(200 + i, 30))) for i in range(1, 6)]
    rows += [(7, " ".join(sentence(8, 200))), (8, None), (9, " ".join(shared[:40]))]
    out = passages.repeated_passages(spark.createDataFrame(rows, DOC)).collect()
    assert sorted((r.doc_id, r.first_doc_id, r.start, r.first_start, r.n_words) for r in out) == [
        (i, 1, 20 * i, 20, 60) for i in range(2, 6)
    ]


def test_passages_drop_what_no_step_needs(spark):
    folder = Path(workspace(spark).removeprefix("file:"), "windows")
    before = set(folder.glob("*"))
    shared = sentence(50, 60)
    rows = [(i, " ".join(sentence(100 + i, 20) + shared)) for i in range(1, 6)]
    out = passages.repeated_passages(spark.createDataFrame(rows, DOC))
    left = [spark.read.parquet(str(path)).columns for path in set(folder.glob("*")) - before]
    assert left and not any("signature" in columns for columns in left)
    assert out.count() == 4


def test_passages_with_an_inserted_word(spark):
    shared, long = sentence(50, 60), sentence(51, 400)
    often = [w for i in range(0, 400, 40) for w in [*long[i : i + 40], f"new{i}"]]
    texts = [shared, [*shared[:30], "inserted", *shared[30:]], long, often]
    rows = [(i, " ".join(sentence(100 + i, 40) + text + sentence(200 + i, 40))) for i, text in enumerate(texts)]
    out = passages.repeated_passages(spark.createDataFrame(rows, DOC)).collect()
    found = sorted((r.doc_id, r.first_doc_id, r.start, r.first_start, r.n_words) for r in out)
    assert found == [(1, 0, 40, 40, 61), (3, 2, 40, 40, 409)]


@pytest.mark.parametrize("length", [12, 25, 40])
def test_passages_among_frequent_lines(spark, length):
    pick = random.Random(length)
    lines = [sentence(1000 + i, length) for i in range(300)]
    texts = [[w for line in pick.choices(lines, k=240 // length) for w in line] for _ in range(600)]
    for i in range(50):
        begin = pick.randrange(len(texts[i]) - 50)
        texts[599 - i][60:60] = texts[i][begin : begin + 50]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    out = passages.repeated_passages(spark.createDataFrame(rows, DOC)).collect()
    held = {(r.doc_id, w) for r in out for w in range(r.start, r.start + r.n_words)}
    assert all((599 - i, 60 + w) in held for i in range(50) for w in range(50))


@pytest.mark.parametrize("count", [1, 2, 5, 1000])
def test_training_order_is_a_permutation(count):
    assert sorted(training_order.permuted(np.arange(count), count, 7).tolist()) == list(range(count))


def test_shards_hold_every_sequence(spark):
    docs = stored(spark, [(i, " ".join(sentence(i, 300))) for i in range(40)] + [(40, None)])
    path = new_path(spark, "shards")
    out = training_order.write_training_order(docs, path, default_tokenizer(), 1, length=32, per_shard=50).toPandas()
    assert sorted(out.slot) == list(range(len(out)))
    for file in glob(f"{path.removeprefix('file:')}/shard=*/part-*"):
        shard = int(file.split("shard=")[1].split("/")[0])
        held = out[out.shard == shard].sort_values("slot").ids_crc32.tolist()
        assert [zlib.crc32(np.ascontiguousarray(x).tobytes()) for x in training_order.read_shard(file, 32)] == held


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-9, 9, (300, 6))
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    out = knn_join.top_products(table.where("id % 20 = 0"), table, 4).toPandas()
    for i in range(0, 300, 20):
        score = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(300), -score)) if j != i][:4]
        assert out[out.query_id == i].sort_values("rank").vec_id.tolist() == best
    assert knn_join.top_products(table.where("false"), table.where("false"), 4).count() == 0


def test_top_products_of_repeated_queries(spark):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-9, 9, (300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [rows[0]] * 9, "id long, vector array<long>")
    queries = spark.createDataFrame([rows[0], rows[0], rows[20], rows[20]], table.schema)
    out = knn_join.top_products(queries, table, 4).toPandas()
    for i in (0, 20):
        ids = np.append(np.arange(300), [0] * 9)
        best = [ids[j] for j in np.lexsort((ids, -(vectors[ids] @ vectors[i]))) if ids[j] != i][:4]
        assert out[out.query_id == i].sort_values("rank").vec_id.tolist() == best


def test_top_products_of_far_groups_and_long_vectors(spark):
    """Groups far apart, so that queries skip most of them, and scores that no double holds."""
    draw = np.random.default_rng(5)
    centres = draw.integers(-1000, 1000, (40, 6)) * 1_000_000
    vectors = np.repeat(centres, 20, axis=0) + draw.integers(-9, 9, (800, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, rows[0][1]), (900, None), (901, []), (902, [None, 1, 1, 1, 1, 1])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    out = knn_join.top_products(table.where("id % 20 = 0 or id > 800"), table, 5).toPandas()
    assert set(out.query_id) == set(range(0, 800, 20))
    for i in range(0, 800, 20):
        score = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(800), -score)) if j != i][:5]
        held = out[out.query_id == i].sort_values("rank")
        assert held.vec_id.tolist() == best and held.score.tolist() == score[best].tolist()


def test_top_products_need_vectors_of_one_length(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1, 2, 3])], "id long, vector array<long>")
    with pytest.raises(ValueError, match="one length, not 2 to 3"):
        knn_join.top_products(table, table, 1)


def test_surrogates_are_distinct_and_agree(spark):
    # All people and numbers here are made up for the test.
    text = "a.b@mail1.example.com A.B@mail1.example.com +1 (555) 555-0101 Mr. Vole, Dr. Ann Vole 10.1.2.3 4111111111111111"
    rows = [(1, text), (2, "a.c@mail1.example.com 555-555-0101"), (3, None), (4, ""), (5, "on 2024-01-02 we had 17")]
    out = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, DOC), "key").collect()}
    one, two = out[1].text.split(" "), out[2].text.split(" ")
    assert one[0] != one[1] and one[0].lower() == one[1].lower() and one[0] != two[0]
    assert f"{one[3]}{one[4]}".replace("(", "").replace(")", "-").replace("-", "") == two[1].replace("-", "")
    assert one[6].strip(",") == one[9] != "Vole" and (one[5], one[7]) == ("Mr.", "Dr.")
    assert [out[i].text for i in (3, 4, 5)] == [None, "", rows[4][1]]


def test_no_entity_is_its_own_surrogate(spark):
    """All names of two letters, and addresses, under several keys."""
    letters = "bcdfghjklmnpqrstvwxyz"
    names = [f"Mr. {a.upper()}{b}" for a in letters for b in "aeiou"]
    rows = spark.createDataFrame([(n,) for n in [*names, *(f"10.0.{i}.{i * 7 % 256}" for i in range(256))]], "text string")
    for key in ("one", "two", "three"):
        made = [r[0] for r in rows.select(surrogates.surrogate(F.col("text"), F.lit(key))).collect()]
        assert len(set(made)) == len(made) and all(a != b.text for a, b in zip(made, rows.collect()))
        assert set(made[: len(names)]) == set(names)


def test_names_without_titles(spark):
    # Invented people; the extra columns have names that the operator might use itself.
    rows = spark.createDataFrame(
        [(1, "My name is Anna Vole. Ask Ms. Vole.", "kept", 7), (2, None, None, 7)],
        "doc_id long, text string, _found string, n_replaced int",
    )
    out = {r.doc_id: r for r in surrogates.with_surrogates(rows, "key").collect()}
    words = out[1].text.split(" ")
    assert words[:3] == ["My", "name", "is"] and words[3] != "Anna" and words[4] == words[7] != "Vole."
    assert (out[1]["_found"], out[1].n_replaced, out[2].text, out[2].n_replaced) == ("kept", 2, None, 0)


def test_preferences_share_one_prompt(spark):
    # The chat turns are made up for the test.
    turn = lambda side, n, role, text: (1, side, n, role, text)
    rows = [turn(s, 0, "user", "hi") for s in ("chosen", "rejected")]
    rows += [turn("chosen", 1, "assistant", "hello"), turn("rejected", 1, "assistant", None), (2, "chosen", 0, "user", "x")]
    table = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")
    pair = preferences.preference_pairs(table).collect()
    assert [(len(p.prompt), p.chosen[0].text, p.rejected[0].text) for p in pair] == [(1, "hello", "")]
    ids = preferences.token_pairs(preferences.preference_pairs(table), default_tokenizer()).first()
    assert len(ids.chosen_ids) == len(ids.chosen_mask) and 0 < sum(ids.chosen_mask) < len(ids.chosen_mask)
