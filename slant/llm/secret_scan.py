"""Find secrets such as passwords and access keys in texts.

Fixed patterns find the known forms.  A linear-chain conditional random field
learns from those, on a bounded sample, what secrets look like and what
stands around them, and finds others: it tags each token as the beginning or
inside of a secret or as outside, from the token's shape, its neighbouring
words and the file it stands in.  It sees each known secret once more with the
words around it hidden, after another mark and in the shape of some other
random string, so that other secrets after other words are found too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slant.llm.sampling import bounded_sample
from slant.llm.textbytes import DIGIT, LETTER, LOWER, runs, span_hashes, text_parts, text_slices

#: Known forms: name, pattern, the group that holds the secret, its least length.
PATTERNS = (
    (
        "assign",
        re.compile(
            r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
KINDS = (*(p[0] for p in PATTERNS), "learned")
#: The known forms as Spark matches them, each with its least length.
_SQL_FORMS = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
    "AKIA[A-Z0-9]{16}",
    "[0-9a-f]{24}",
)
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"api")
_SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Documents with known secrets, and as many others, that the random field is
#: fitted on at most; windows of tokens from each, and tokens in a window.
SAMPLE_DOCS, SAMPLE_WINDOWS, WINDOW = 2_000, 8, 32
#: Neighbouring words that get weights of their own.
CONTEXT_WORDS = 64

_CODES = np.arange(256)
_HEX = DIGIT | ((_CODES >= 97) & (_CODES <= 102))
_TOKEN = LETTER | DIGIT | np.isin(_CODES, [ord(c) for c in "+/_-"]) | (_CODES >= 128)
_FORM = np.select(
    [(_CODES >= 97) & (_CODES <= 122), LETTER, DIGIT, _CODES >= 128, _TOKEN], [1, 2, 4, 8, 16], 0
).astype(np.uint8)
_LENGTHS = np.array([4, 8, 12, 16, 20, 24, 32, 40, 64])
_CHANGES = np.array([2, 4])
_LEADS = b" =:\"'"
OUT, BEGIN, INSIDE = 0, 1, 2


def _shape(length: np.ndarray, mixed: np.ndarray, form: np.ndarray) -> np.ndarray:
    """One number for a token's range of length, how mixed it is and what it holds."""
    return (length * (_CHANGES.size + 1) + mixed) * 32 + form


def known_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret) of the known forms, in order."""
    found = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), kind, m.end(), m.start(group)))
    return sorted(found)


def _suspects(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The texts in which a known form can occur at all."""
    starts, ends = runs(_HEX[data], at)
    long = starts[ends - starts >= PATTERNS[2][3]]
    found = set((np.searchsorted(at, long, side="right") - 1).tolist())
    for raw, marks in ((data.tobytes(), (b"AKIA",)), (LOWER[data].tobytes(), _KEYWORDS)):
        for mark in marks:
            place = raw.find(mark)
            while place >= 0:
                text = int(np.searchsorted(at, place, side="right")) - 1
                found.add(text)
                place = raw.find(mark, int(at[text + 1]))
    return np.array(sorted(found), dtype=np.int64)


@dataclass
class Tokens:
    """The tokens of a slice of texts and what the random field sees of them."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    shape: np.ndarray
    data: np.ndarray
    at: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, at: np.ndarray) -> "Tokens":
        starts, ends = runs(_TOKEN[data], at)
        if not starts.size:
            return cls(starts, ends, starts, starts, data, at)
        form = np.bitwise_or.reduceat(_FORM[data], starts)
        # Random strings change often between lower case, upper case and digits.
        kind = _FORM[data] & 7
        changes = np.append(0, np.cumsum((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)))
        mixed = np.searchsorted(_CHANGES, changes[ends - 1] - changes[starts], side="right")
        shape = _shape(np.searchsorted(_LENGTHS, ends - starts, side="right"), mixed, form)
        return cls(starts, ends, np.searchsorted(at, starts, side="right") - 1, shape, data, at)

    def _word(self, k: np.ndarray, step: int) -> np.ndarray:
        """Hash of the neighbouring token in the same text, else 0."""
        other = k + step
        fits = (other >= 0) & (other < self.starts.size)
        other = np.where(fits, other, 0)
        fits &= self.text[other] == self.text[k]
        word = span_hashes(LOWER[self.data], self.starts[other], self.ends[other])
        return np.where(fits, word, 0).view(np.int64)

    def context(self, k: np.ndarray) -> np.ndarray:
        """Columns: words before and after, mark before, digits in the file."""
        mark = np.full(k.size, len(_LEADS))
        before = self.starts[k] - 1
        # One blank may stand between a mark and a token.
        before -= (before > self.at[self.text[k]]) & (self.data[before] == 32)
        inside = before >= self.at[self.text[k]]
        for i, lead in enumerate(_LEADS):
            mark[inside & (self.data[before] == lead)] = i
        digits = np.append(0, np.cumsum(DIGIT[self.data], dtype=np.int64))[self.at]
        share = np.diff(digits) / np.maximum(np.diff(self.at), 1)
        file = np.searchsorted([0.005, 0.02, 0.1], share)[self.text[k]]
        return np.stack([self._word(k, -1), self._word(k, 1), mark, file], axis=1)


@dataclass(frozen=True)
class SecretModel:
    """Weights of the random field: per feature and tag, and between tags."""

    words: tuple[np.ndarray, np.ndarray]
    weights: tuple[np.ndarray, ...]
    moves: np.ndarray

    def columns(self, shape: np.ndarray, context: np.ndarray) -> list[np.ndarray]:
        """The index of each token's value in each group of features."""
        near = []
        for column, known in enumerate(self.words):
            place = np.minimum(np.searchsorted(known, context[:, column]), known.size - 1)
            near.append(np.where(known[place] == context[:, column], place + 1, 0))
        return [shape, *near, context[:, 2], context[:, 3]]


def _windows(docs: DataFrame) -> DataFrame:
    """Stretches of tokens for training: those around known secrets and one
    from the middle of every text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, "text"):
            tokens = Tokens.of(data, at)
            if not tokens.starts.size:
                continue
            tags = np.zeros(tokens.starts.size, dtype=np.int64)
            first = np.searchsorted(tokens.text, np.arange(at.size))
            middle = ((first[:-1] + first[1:]) // 2)[np.diff(first) > 0]
            texts = rows.column("text")
            for text in _suspects(data, at).tolist():
                string = texts[text].as_py()
                for _, _, end, begin in known_spans(string):
                    a = at[text] + len(string[:begin].encode())
                    b = at[text] + len(string[:end].encode())
                    held = np.flatnonzero((tokens.starts < b) & (tokens.ends > a))
                    tags[held] = INSIDE
                    tags[held[:1]] = BEGIN
            secrets = np.flatnonzero(tags == BEGIN)
            turn = np.arange(secrets.size) - np.searchsorted(tokens.text[secrets], tokens.text[secrets])
            centre = np.unique(np.append(middle, secrets[turn < SAMPLE_WINDOWS - 1]))
            begin = np.clip(centre - WINDOW // 2, 0, max(0, tokens.starts.size - WINDOW))
            if tokens.starts.size < WINDOW:
                continue
            k = (begin[:, None] + np.arange(WINDOW)).ravel()
            table = np.column_stack([tags[k], tokens.shape[k], tokens.context(k)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(table.reshape(begin.size, -1)), pa.list_(pa.int64()))], names=["cells"]
            )

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, "cells array<long>")


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", steps: int = 120) -> SecretModel | None:
    """Learn from the known forms in a bounded sample of ``docs``.

    Half of the sample holds known secrets, however rare they are.  Null texts
    count as empty and give nothing; repeated rows count each.  Returns None
    if no document holds a known secret.
    """
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    known = F.coalesce(F.col("text").rlike("|".join(f"(?:{form})" for form in _SQL_FORMS)), F.lit(False))
    parts = [bounded_sample(rows, rows.where(chosen), SAMPLE_DOCS, key) for chosen in (known, ~known)]
    # At most SAMPLE_WINDOWS for each sampled document.
    cells = [r[0] for r in _windows(parts[0].unionAll(parts[1])).collect()]
    if not cells:
        return None
    table = np.array(cells, dtype=np.int64).reshape(-1, WINDOW, 6)
    tags = table[..., 0]
    if not (tags == BEGIN).any():
        return None
    words = []
    for column in (2, 3):
        near, count = np.unique(table[..., column][tags == BEGIN], return_counts=True)
        words.append(np.sort(near[np.argsort(-count, kind="stable")][:CONTEXT_WORDS]))
    sizes = (32 * (_CHANGES.size + 1) * (_LENGTHS.size + 1), words[0].size + 1, words[1].size + 1, len(_LEADS) + 1, 4)
    model = SecretModel(tuple(words), tuple(np.zeros((n, 3)) for n in sizes), np.zeros((3, 3)))
    hidden = table[(tags == BEGIN).any(axis=1)]
    hidden[..., 2:4] = 0
    # Strings of eight or more letters and digits, some with marks in between.
    drawn, secret = np.random.default_rng(3), hidden[..., 0] == BEGIN
    form = drawn.choice([5, 6, 7, 7], secret.sum()) + drawn.choice([0, 16], secret.sum())
    hidden[secret, 1] = _shape(drawn.integers(2, _LENGTHS.size + 1, secret.sum()), _CHANGES.size, form)
    hidden[secret, 4] = drawn.integers(0, len(_LEADS) + 1, secret.sum())
    table = np.concatenate([table, hidden])
    tags, flat = table[..., 0], table.reshape(-1, 6)
    columns = model.columns(flat[:, 1], flat[:, 2:])
    _ascend(model, columns, tags, steps)
    # A shape that the sample lacks is no sign of a secret, whatever stands around it.
    lacking = np.setdiff1d(np.arange(sizes[0]), columns[0])
    model.weights[0][lacking, OUT] = 20
    return model


def _ascend(model: SecretModel, columns: list[np.ndarray], tags: np.ndarray, steps: int) -> None:
    """Raise the tags' log likelihood by gradient steps (Adam), in place."""
    n, width = tags.shape
    target = np.eye(3)[tags]
    pairs = np.einsum("nti,ntj->ij", target[:, :-1], target[:, 1:])
    parts = [*model.weights, model.moves]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        score = sum(w[c] for w, c in zip(model.weights, columns)).reshape(n, width, 3)
        score -= score.max(axis=2, keepdims=True)
        local, move = np.exp(score), np.exp(model.moves)
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, width):
            x = ahead[:, t - 1] @ move * local[:, t]
            ahead[:, t] = x / x.sum(axis=1, keepdims=True)
        for t in range(width - 2, -1, -1):
            x = (back[:, t + 1] * local[:, t + 1]) @ move.T
            back[:, t] = x / x.sum(axis=1, keepdims=True)
        chance = ahead * back
        chance /= chance.sum(axis=2, keepdims=True)
        both = ahead[:, :-1, :, None] * move * (back * local)[:, 1:, None, :]
        both /= both.sum(axis=(2, 3), keepdims=True)
        wrong = (target - chance).reshape(-1, 3)
        slopes = [
            np.stack([np.bincount(c, wrong[:, s], minlength=len(w)) for s in range(3)], axis=1)
            for w, c in zip(model.weights, columns)
        ]
        slopes.append(pairs - both.sum(axis=(0, 1)))
        for i, (part, slope) in enumerate(zip(parts, slopes)):
            slope = slope / n - 1e-4 * part
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            part += 0.1 * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-9)


def _best_tags(score: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest tags of a stretch between two outside tokens (Viterbi)."""
    total, came = moves[OUT] + score[0], []
    for row in score[1:]:
        ways = total[:, None] + moves
        came.append(ways.argmax(axis=0))
        total = ways.max(axis=0) + row
    tags = [int((total + moves[:, OUT]).argmax())]
    for back in reversed(came):
        tags.append(int(back[tags[-1]]))
    return np.array(tags[::-1])


def learned_spans(tokens: Tokens, model: SecretModel) -> list[tuple[int, int, int]]:
    """(text, first byte, end) of what the random field tags as secrets.

    A token whose best tag beats no change of its neighbours' tags is surely
    outside.  Such tokens split a text exactly, and only the stretches
    between them need decoding.
    """
    lead = [w[:, 1:].max(axis=1) - w[:, OUT] for w in model.weights]
    slack = 2 * (model.moves.max() - model.moves.min())
    unsure = np.flatnonzero((lead[0] + sum(x.max() for x in lead[1:]) + slack >= 0)[tokens.shape])
    if not unsure.size:
        return []
    columns = model.columns(tokens.shape[unsure], tokens.context(unsure))
    score = sum(w[c] for w, c in zip(model.weights, columns))
    open_ = score[:, 1:].max(axis=1) - score[:, OUT] + slack >= 0
    unsure, score = unsure[open_], score[open_]
    text = tokens.text[unsure]
    border = np.flatnonzero((np.diff(unsure) > 1) | (np.diff(text) > 0)) + 1
    spans = []
    for k, rows in zip(np.split(unsure, border), np.split(score, border)):
        if not k.size:
            continue
        tags = _best_tags(rows, model.moves)
        for i in np.flatnonzero((tags > 0) & ((tags == BEGIN) | (np.append(OUT, tags[:-1]) == OUT))):
            last = i
            while last + 1 < tags.size and tags[last + 1] == INSIDE:
                last += 1
            spans.append((int(tokens.text[k[i]]), int(tokens.starts[k[i]]), int(tokens.ends[k[last]])))
    return spans


def secret_spans(text: Column, model: SecretModel | None = None) -> Column:
    """All secrets of each whole text: an array of (kind, start, end).

    Positions count characters, ``end`` exclusive.  Known forms are always
    there; spans that only the model finds are of kind ``learned`` and
    overlap no other.  Null counts as an empty text, which has none.
    """

    @F.arrow_udf(_SPANS)
    def find(texts: pa.Array) -> pa.Array:
        counts, kinds, starts, ends = [0], [], [], []
        row = 0
        for data, at in text_parts(texts):
            found: dict[int, list[tuple[int, int, int]]] = {}
            for i in _suspects(data, at).tolist():
                found[i] = [s[:3] for s in known_spans(texts[row + i].as_py())]
            for i, a, b in learned_spans(Tokens.of(data, at), model) if model else []:
                start = int(np.count_nonzero((data[at[i] : a] & 0xC0) != 0x80))
                end = start + int(np.count_nonzero((data[a:b] & 0xC0) != 0x80))
                if all(end <= s or start >= e for s, _, e in found.setdefault(i, [])):
                    found[i].append((start, len(KINDS) - 1, end))
            size = np.zeros(at.size - 1, dtype=np.int64)
            for i in sorted(found):
                size[i] = len(found[i])
                for start, kind, end in sorted(found[i]):
                    kinds.append(KINDS[kind])
                    starts.append(start)
                    ends.append(end)
            counts.extend((counts[-1] + np.cumsum(size)).tolist())
            row += at.size - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
            names=["kind", "start", "end"],
        )
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)

    return find(F.coalesce(text, F.lit("")))


def without_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each span replaced by ``mask``; overlapping ones by one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    merged = F.aggregate(
        spans,
        start,
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(
            F.struct(
                s["end"].alias("at"),
                F.when(s["start"] < done["at"], done["kept"])
                .otherwise(F.concat(done["kept"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask)))
                .alias("kept"),
            )
        ),
    )
    rest = lambda done: F.concat(done["kept"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.transform(F.array(merged), rest)[0]).otherwise(text)
