"""Token ids of whole texts with a public byte-level BPE tokenizer.

The tokenizer splits a text into pieces before it merges bytes, and never
joins a blank with what stands before it.  Texts can therefore be cut in
front of blanks, and each distinct piece of a slice of texts needs encoding
only once.  The ids are the same as those of whole texts.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer

from slant.llm.textbytes import DIGIT, LETTER, span_hashes

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLANK, _SOLID, _LETTER, _MARK, _BREAK = 1, 2, 4, 8, 16


def _kind(code: int) -> int:
    """What a byte is to the cuts, as bits."""
    if code in (9, 10, 11, 12, 13, 32):
        return _BLANK | _BREAK * (code != 32)
    if not 32 < code < 127:
        return 0
    if LETTER[code]:
        return _SOLID | _LETTER
    return _SOLID | _MARK * (not DIGIT[code])


_WIDE = np.array([0xC2, 0xE1, 0xE2, 0xE3], dtype=np.uint8)
_KINDS = bytes(map(_kind, range(256)))

_encoders: dict[str, "TextEncoder"] = {}


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoder(path: str) -> "TextEncoder":
    """This worker's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones for themselves, the others counted on from 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TextEncoder:
    """Encodes slices of texts given as bytes."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        if stored["pre_tokenizer"].get("type") != "ByteLevel" or stored.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special = [t["content"].encode() for t in stored["added_tokens"]]
        value = _byte_values()
        ranks = {
            bytes(value[c] for c in token): rank
            for token, rank in stored["model"]["vocab"].items()
            if token.encode() not in self.special
        }
        self.whole = Tokenizer.from_file(path)
        self.merge = tiktoken.Encoding(
            "texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.line = ranks[b"\n"]

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin.

        ``data`` and ``at`` are the texts as ``textbytes.text_buffer`` gives
        them.
        """
        if not data.size:
            return np.zeros(0, dtype=np.uint32), np.zeros(at.size, dtype=np.int64)
        starts, odd = self._cuts(data, at)
        ends = np.append(starts[1:], data.size)
        which, keys = pd.factorize(span_hashes(data, starts, ends))
        seen = np.empty(keys.size, dtype=np.int64)
        seen[which[::-1]] = np.arange(which.size)[::-1]
        ids, size = self._pieces(data, starts[seen], ends[seen], odd[seen])
        begin = np.cumsum(size) - size
        sizes = size[which]
        after = np.cumsum(sizes)
        ids = ids[np.repeat(begin[which] - after + sizes, sizes) + np.arange(after[-1])]
        return ids, np.append(0, after)[np.searchsorted(starts, at)]

    def _pieces(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, odd: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in a row, and how many each has.

        Pieces without line breaks are encoded together, one a line: a line
        break between them is always a token of its own.
        """
        raw = data.tobytes()
        text = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        plain, rest = np.flatnonzero(~odd), np.flatnonzero(odd)
        lines = b"\n".join([text[i] for i in plain.tolist()] + [b""]).decode()
        ids = np.array(self.merge(lines), dtype=np.uint32)
        stop = ids == self.line
        size = np.zeros(starts.size, dtype=np.int64)
        size[plain] = np.diff(np.flatnonzero(stop), prepend=-1) - 1
        others = [self._alone(text[i]) for i in rest.tolist()]
        size[rest] = [len(x) for x in others]
        place = np.empty(starts.size, dtype=np.int64)
        order = np.append(plain, rest)
        place[order] = np.cumsum(size[order]) - size[order]
        ids = np.concatenate([ids[~stop], *(np.array(x, dtype=np.uint32) for x in others)])
        after = np.cumsum(size)
        return ids[np.repeat(place - after + size, size) + np.arange(after[-1])], size

    def _alone(self, piece: bytes) -> list[int]:
        if any(token in piece for token in self.special):
            return self.whole.encode(piece.decode(), add_special_tokens=False).ids
        return self.merge(piece.decode())

    def _cuts(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where pieces begin, and which pieces can't share a text with
        others, as blanks at their ends or line breaks could join.

        A piece begins before a blank that follows none, and between a letter
        and a punctuation mark.
        """
        raw = data.tobytes()
        kind = np.frombuffer(raw.translate(_KINDS), dtype=np.uint8)
        before, here = kind[:-1], kind[1:]
        cut = np.zeros(data.size, dtype=bool)
        cut[1:] = (here & (before >> 1) & 1) | ((here >> 3) & (before >> 2) & 1)
        # After a wide character: not if it may be a blank, which begin with C2 or E1 to E3.
        wide = np.flatnonzero((here & 1) & (data[:-1] >> 7)) + 1
        cut[wide] = ~_wide_blank(data, wide)
        cut[at[:-1][at[:-1] < data.size]] = True
        whole = self._with_special(raw, at)
        for text in whole:
            cut[at[text] + 1 : at[text + 1]] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], data.size)
        space = data[starts] == 32
        lead = np.minimum(starts + space, ends - 1)
        odd = ((kind[lead] | kind[ends - 1]) & _BLANK) > 0
        odd |= np.isin(data[lead], _WIDE) | _wide_blank(data, ends)
        odd[np.searchsorted(starts, np.flatnonzero(kind & _BREAK), side="right") - 1] = True
        odd[np.searchsorted(starts, at[whole])] = True
        return starts, odd

    def _with_special(self, raw: bytes, at: np.ndarray) -> list[int]:
        """The texts that hold the string of a special token."""
        found = set()
        for token in self.special:
            place = raw.find(token)
            while place >= 0:
                text = int(np.searchsorted(at, place, side="right")) - 1
                found.add(text)
                place = raw.find(token, int(at[text + 1]))
        return sorted(found)


def _wide_blank(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether a wide blank may end at each place, judged by its first byte."""
    two, three = data[np.maximum(place - 2, 0)], data[np.maximum(place - 3, 0)]
    return (two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3))
