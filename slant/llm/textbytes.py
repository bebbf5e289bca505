"""Words of a whole Arrow batch of texts at once, on the raw UTF-8 bytes.

Splitting a text into a Python list of words costs more than most of what is
then done with the words.  These helpers find the words of many texts in a
few vectorised passes over the bytes and give each word a 64-bit hash.

A word is a longest run of ASCII letters and digits and of non-ASCII
characters.  ASCII letters are folded to lower case; :func:`plain_text`
folds all other letters and blanks out punctuation beyond ASCII beforehand,
inside Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text handled in one vectorised pass; bounds a worker's memory.
SLICE_BYTES = 1 << 20

#: Blanks and punctuation beyond ASCII that separate words.
WIDE_MARKS = " «»  –—‘’“”„… 　"

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
LOWER = np.where(_UPPER, _CODES + 32, _CODES).astype(np.uint8)
DIGIT = (_CODES >= 48) & (_CODES <= 57)
LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122))
WORD = LETTER | DIGIT | (_CODES >= 128)

_ONE = np.uint64(0x9E3779B97F4A7C15)
_TWO = np.uint64(0xC2B2AE3D27D4EB4F)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def plain_text(text: Column) -> Column:
    """Lower-case ``text`` with wide marks as blanks; null becomes empty."""
    return F.translate(F.lower(F.coalesce(text, F.lit(""))), WIDE_MARKS, " " * len(WIDE_MARKS))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` and where each text begins (one more at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches of about ``SLICE_BYTES`` of text, with their bytes.

    A longer text makes a part of its own; no text is cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        data, at = text_buffer(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(at, at[first] + SLICE_BYTES, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (
                batch.slice(first, last - first),
                data[at[first] : at[last]],
                at[first : last + 1] - at[first],
            )
            first = last


def text_parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of a column of texts in the same parts, without its rows."""
    rows = pa.RecordBatch.from_arrays([texts], names=["text"])
    return ((data, at) for _, data, at in text_slices(iter([rows]), "text"))


def runs(member: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True that don't cross a text's border."""
    if not member.size:
        none = np.zeros(0, dtype=np.int64)
        return none, none
    before = np.empty_like(member)
    before[0], before[1:] = False, member[:-1]
    inner = at[1:-1][at[1:-1] < member.size]
    before[inner] = False
    after = np.empty_like(member)
    after[-1], after[:-1] = False, member[1:]
    after[inner[inner > 0] - 1] = False
    return np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly."""
    x = x * _ONE
    x ^= x >> np.uint64(32)
    x *= _TWO
    x ^= x >> np.uint64(29)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, eight bytes a step."""
    if not starts.size:
        return np.zeros(0, dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(data.size + 1, dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    out = mix(eight[starts] & _KEEP[np.minimum(length, 8)]) + length.astype(np.uint64)
    rest, done = np.flatnonzero(length > 8), 8
    while rest.size:
        part = eight[starts[rest] + done] & _KEEP[np.minimum(length[rest] - done, 8)]
        out[rest] = mix(out[rest] ^ part)
        done += 8
        rest = rest[length[rest] > done]
    return mix(out)


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts: starts, ends, hashes, and each text's first word
    (one more at the end)."""
    data = LOWER[data]
    starts, ends = runs(WORD[data], at)
    return starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, at)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` neighbouring words and each text's first one.

    A text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    count = np.diff(first)
    total = hashes.size
    ahead = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    whole = np.zeros(total, dtype=np.uint64)
    text_end = np.repeat(first[1:], count)
    place = np.arange(total)
    for k in range(size):
        whole = mix(whole ^ np.where(place + k < text_end, ahead[k : k + total], np.uint64(0)))
    keep = (place + size <= text_end) | (place == np.repeat(first[:-1], count))
    return whole[keep], np.concatenate([[0], np.cumsum(keep)])[first]
