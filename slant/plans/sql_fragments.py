"""DuckDB SQL building blocks for the equivalent SQL of the jobs.

Each job module states, as ``<NAME>_SQL`` constants, what its job returns
in plain SQL over the same tables (registered as views under their table
names).  The tests run both and compare.  These fragments are the shared
common-table expressions: prepared text, the key-hash split, tokens, the
hashed bucket of each token (MurmurHash3 x86_32, seed 42, written out in
SQL), TF-IDF and Naive Bayes scoring.
"""

from __future__ import annotations

WS = r"[ \t\n\x0B\f\r]"
M32 = "4294967296"

TEXT_EXPR = "trim(lower(concat_ws(' ', clean_title, clean_content)), ' ')"

PREPARED = f"""prepared AS (
  SELECT article_id, source, leaning, text FROM (
    SELECT article_id, source, leaning, {TEXT_EXPR} AS text FROM news_articles
  ) WHERE text <> ''
)"""


def split_cte(ratio: float = 0.85, seed: int = 42, name: str = "split") -> str:
    """Labelled prepared rows with ``u`` and ``split``; ``rid`` numbers the rows."""
    return f"""{name} AS (
  SELECT *, CASE WHEN u < {float(ratio)!r}::DOUBLE THEN 'train' ELSE 'test' END AS split FROM (
    SELECT row_number() OVER () AS rid, article_id, source, leaning, text,
           ('0x' || substr(md5('{int(seed)}:' || article_id::VARCHAR), 1, 8))::UBIGINT / {M32}.0 AS u
    FROM prepared WHERE leaning IS NOT NULL
  )
)"""


def words_expr(text: str = "text") -> str:
    stripped = f"regexp_replace({text}, '{WS}+$', '')"
    return (
        f"CASE WHEN {text} = '' THEN [''] "
        f"WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split_regex(lower({stripped}), '{WS}') END"
    )


STOPS = "stops AS (SELECT list(lower(term)) AS sw FROM stop_terms WHERE lang = 'en')"


def filtered_expr(words: str = "words") -> str:
    return f"list_filter({words}, lambda w: NOT list_contains(sw, lower(w)))"


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) % {M32}"


def _mixk(k: str) -> str:
    return f"(({_rotl(f'(({k}) * 3432918353) % {M32}', 15)}) * 461845907) % {M32}"


def _byte_hex(i: str) -> str:
    return f"substr(hx, 2 * ({i}) + 1, 2)"


def buckets_cte(tokens_table: str, num_features: int = 20000, name: str = "buckets") -> str:
    """``(token, bucket)`` for the distinct ``token`` values of ``tokens_table``.

    MurmurHash3 x86_32 over the UTF-8 bytes with seed 42: 4-byte
    little-endian blocks folded with ``list_reduce`` from the seed, the tail
    mixed as one block, length xor-ed in, then the final avalanche; the
    result read as a signed 32-bit integer, non-negative modulo the width.
    """
    block = (
        "('0x' || " + " || ".join(_byte_hex(f"4 * j + {b}") for b in (3, 2, 1, 0)) + ")::UBIGINT"
    )
    mixh = f"(({_rotl(f'xor(h, {_mixk(chr(107))})', 13)}) * 5 + 3864292196) % {M32}"
    tail = (
        "CASE n % 4 "
        f"WHEN 1 THEN ('0x' || {_byte_hex('n - 1')})::UBIGINT "
        f"WHEN 2 THEN ('0x' || {_byte_hex('n - 1')} || {_byte_hex('n - 2')})::UBIGINT "
        f"WHEN 3 THEN ('0x' || {_byte_hex('n - 1')} || {_byte_hex('n - 2')} || {_byte_hex('n - 3')})::UBIGINT "
        "ELSE 0::UBIGINT END"
    )
    f = int(num_features)
    return f"""{name}_b AS (
  SELECT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS n
  FROM (SELECT DISTINCT token FROM {tokens_table})
),
{name}_h1 AS (
  SELECT token, hx, n,
    list_reduce(list_concat([42::UBIGINT], list_transform(range(n // 4), lambda j: {block})),
                lambda h, k: {mixh}) AS h
  FROM {name}_b
),
{name}_h2 AS (
  SELECT token, xor(CASE WHEN n % 4 = 0 THEN h ELSE xor(h, {_mixk(tail)}) END, n::UBIGINT) AS h FROM {name}_h1
),
{name}_h3 AS (SELECT token, xor(h, h >> 16) AS h FROM {name}_h2),
{name}_h4 AS (SELECT token, (h * 2246822507) % {M32} AS h FROM {name}_h3),
{name}_h5 AS (SELECT token, xor(h, h >> 13) AS h FROM {name}_h4),
{name}_h6 AS (SELECT token, (h * 3266489909) % {M32} AS h FROM {name}_h5),
{name}_h7 AS (SELECT token, xor(h, h >> 16) AS h FROM {name}_h6),
{name} AS (
  SELECT token,
    ((((CASE WHEN h >= 2147483648 THEN h::BIGINT - {M32} ELSE h::BIGINT END) % {f}) + {f}) % {f})::INTEGER AS bucket
  FROM {name}_h7
)"""


TEST_TARGETS = "SELECT rid AS sid, text FROM split WHERE split = 'test'"


def naive_bayes_ctes(
    ratio: float = 0.85, seed: int = 42, num_features: int = 20000, targets: str = TEST_TARGETS
) -> str:
    """CTEs for the Naive Bayes model of the split and its scores on ``targets``.

    ``targets`` is a SELECT giving ``(sid, text)``.  Defines ``split``,
    ``tok`` (row, token), ``tf`` (row, bucket, count), ``idf``, ``tfidf``,
    ``classes`` (label index order), ``nb_params``, ``scj`` and ``nb_scores``
    ``(sid, prediction, predicted_leaning, probability)``.
    """
    f = int(num_features)
    return f"""{PREPARED},
{split_cte(ratio, seed)},
{STOPS},
targets AS ({targets}),
tok AS (
  SELECT rid, unnest(fw) AS token FROM (
    SELECT s.rid, {filtered_expr(f"({words_expr('s.text')})")} AS fw FROM split s, stops
  )
),
target_tok AS (
  SELECT sid, unnest(fw) AS token FROM (
    SELECT t.sid, {filtered_expr(f"({words_expr('t.text')})")} AS fw FROM targets t, stops
  )
),
all_tok AS (SELECT token FROM tok UNION ALL SELECT token FROM target_tok),
{buckets_cte("all_tok", f)},
tf AS (
  SELECT t.rid, b.bucket, count(*)::DOUBLE AS cnt FROM tok t JOIN buckets b USING (token) GROUP BY t.rid, b.bucket
),
m AS (SELECT count(*)::DOUBLE AS m FROM split WHERE split = 'train'),
dfreq AS (
  SELECT bucket, count(*) AS doc_freq FROM tf JOIN split USING (rid) WHERE split = 'train' GROUP BY bucket
),
idf AS (
  SELECT r.range::INTEGER AS bucket, coalesce(d.doc_freq, 0)::BIGINT AS doc_freq,
         ln((m.m + 1) / (coalesce(d.doc_freq, 0) + 1)) AS idf
  FROM range({f}) r LEFT JOIN dfreq d ON d.bucket = r.range, m
),
tfidf AS (SELECT tf.rid, tf.bucket, tf.cnt * idf.idf AS value FROM tf JOIN idf USING (bucket)),
classes AS (
  SELECT leaning, (row_number() OVER (ORDER BY n DESC, leaning) - 1)::INTEGER AS idx, n
  FROM (SELECT leaning, count(*) AS n FROM split WHERE split = 'train' GROUP BY leaning)
),
k AS (SELECT count(*) AS k FROM classes),
scj AS (
  SELECT c.idx, t.bucket, sum(t.value) AS s
  FROM tfidf t JOIN split s USING (rid) JOIN classes c ON c.leaning = s.leaning
  WHERE s.split = 'train' GROUP BY c.idx, t.bucket
),
sc AS (SELECT c.idx, coalesce(sum(scj.s), 0) AS s FROM classes c LEFT JOIN scj USING (idx) GROUP BY c.idx),
nb_params AS (
  SELECT c.idx, c.leaning, ln((c.n + 1) / (m.m + k.k)) AS log_prior, sc.s AS s_c
  FROM classes c JOIN sc USING (idx), m, k
),
target_x AS (
  SELECT t.sid, b.bucket, count(*) * idf.idf AS value
  FROM target_tok t JOIN buckets b USING (token) JOIN idf USING (bucket) GROUP BY t.sid, b.bucket, idf.idf
),
target_scores AS (
  SELECT t.sid, p.idx,
    p.log_prior + coalesce(sum(x.value * (ln(coalesce(scj.s, 0) + 1) - ln(p.s_c + {f}))), 0) AS score
  FROM targets t CROSS JOIN nb_params p
  LEFT JOIN target_x x ON x.sid = t.sid
  LEFT JOIN scj ON scj.idx = p.idx AND scj.bucket = x.bucket
  GROUP BY t.sid, p.idx, p.log_prior
),
nb_best AS (SELECT sid, first(idx ORDER BY score DESC, idx ASC) AS idx FROM target_scores GROUP BY sid),
nb_probs AS (
  SELECT sid, list(exp(score - mx) / z ORDER BY idx) AS probability FROM (
    SELECT sid, idx, score, mx, sum(exp(score - mx)) OVER (PARTITION BY sid) AS z FROM (
      SELECT sid, idx, score, max(score) OVER (PARTITION BY sid) AS mx FROM target_scores
    )
  ) GROUP BY sid
),
nb_scores AS (
  SELECT b.sid, b.idx::DOUBLE AS prediction, c.leaning AS predicted_leaning, p.probability
  FROM nb_best b JOIN nb_probs p USING (sid) JOIN classes c ON c.idx = b.idx
),
nb_pred AS (
  SELECT s.rid, s.article_id, s.source, s.leaning, s.text, lc.idx::DOUBLE AS label,
         n.prediction, n.predicted_leaning, n.probability
  FROM split s JOIN nb_scores n ON n.sid = s.rid JOIN classes lc ON lc.leaning = s.leaning
)"""
