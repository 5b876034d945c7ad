"""Token ids of whole text columns for a word-level BPE tokenizer file.

The tokenizer encodes every word on its own, so the ids of a text are the ids
of its words in order.  Words are found with array operations, each different
word is encoded once and remembered, and the ids are put together per text.
Texts with characters outside the plain range, or with the tokenizer's special
strings, are encoded directly by the tokenizer.
"""

from __future__ import annotations

import itertools
import os
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from pieceledger.llm.text_arrays import range_hashes

#: Code points up to here are classified by table; their lower case is one character.
PLAIN = 0x0250
#: Words remembered per worker.  Beyond it the memory starts anew, which costs time only.
REMEMBERED_WORDS = 2_000_000

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def _classes() -> tuple[np.ndarray, np.ndarray]:
    kind, low = np.full(PLAIN, _OTHER, np.uint8), np.arange(PLAIN, dtype=np.uint32)
    for code in range(PLAIN):
        c = chr(code)
        if c.isspace() and code not in range(0x1C, 0x20):
            kind[code] = _SPACE
        elif c.isalpha():
            kind[code] = _LETTER
        elif c.isnumeric():
            kind[code] = _NUMBER
        if len(c.lower()) == 1:
            low[code] = ord(c.lower())
    return kind, low


_KIND, _LOW = _classes()
#: Characters below PLAIN that this module leaves to the tokenizer: separators that only some libraries call white space, and the capital I with a dot.
_LEFT = re.compile("[\x1c-\x1f\u0130]|<[|]")
#: Endings that are words of their own after an apostrophe.
_ENDINGS_1 = np.array([ord(c) for c in "stmd"], np.uint32)
_ENDINGS_2 = [tuple(map(ord, x)) for x in ("re", "ve", "ll")]


def _byte_table() -> dict[int, int]:
    """The characters that stand for single bytes in a byte-level vocabulary: printable ones stand for themselves, the rest follow from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return dict(zip((b for b in range(256) if b not in printable), range(256, 512)))


_BYTE_CHARACTERS = _byte_table()


def _byte_characters(word: str) -> str:
    if word.isascii() and word.isprintable():
        return word
    return word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)


@cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


class WordTokenizer:
    """Encodes texts exactly as the tokenizer file does, without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.narrow = self.tokenizer.get_vocab_size() <= 1 << 16  # ids fit 16 bits
        self._forget()

    def _forget(self) -> None:
        """Known words by hash, in order, and where their ids lie in ``ids``."""
        self.known, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and their offsets (one more than there are texts)."""
        codes = [np.frombuffer((t or "").encode("utf-32-le"), np.uint32) for t in texts]
        plain = [not len(c) or (c.max() < PLAIN and not _LEFT.search(t)) for c, t in zip(codes, texts)]
        ids, sizes = self._by_words([c for c, p in zip(codes, plain) if p])
        if all(plain):
            return ids, np.concatenate([[0], np.cumsum(sizes)])
        direct = iter(self.tokenizer.encode_batch([t for t, p in zip(texts, plain) if not p], add_special_tokens=False))
        parts, at, k = [], 0, 0
        for p in plain:
            if p:
                parts.append(ids[at : at + sizes[k]])
                at, k = at + sizes[k], k + 1
            else:
                parts.append(np.array(next(direct).ids, np.uint32))
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])

    def _by_words(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(x) + 1 for x in texts])])  # a space after every text parts them
        codes = np.full(offsets[-1], 32, np.uint32)
        for x, at in zip(texts, offsets):
            codes[at : at + len(x)] = x
        codes = _LOW[codes]
        start, end = self._words(codes)
        hashes, first, word = np.unique(range_hashes(codes, start, end), return_index=True, return_inverse=True)
        place = self._places(codes, hashes, start[first], end[first])[word]
        n = self.size[place]
        ends = np.cumsum(n)
        ids = self.ids[np.arange(int(n.sum())) - np.repeat(ends - n - self.begin[place], n)]
        text_ends = np.concatenate([[0], ends])[np.searchsorted(start, offsets)]
        return ids, np.diff(text_ends)

    @staticmethod
    def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of letters, single numbers and runs of other characters; an apostrophe with one of the endings is a word."""
        kind = _KIND[codes]
        begins = np.ones(len(codes), bool)
        begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)
        quotes = np.flatnonzero((codes[:-3] == 39) & begins[:-3]) if len(codes) > 3 else np.zeros(0, np.int64)
        if len(quotes):
            one = np.isin(codes[quotes + 1], _ENDINGS_1)
            two = ~one & np.logical_or.reduce([(codes[quotes + 1] == a) & (codes[quotes + 2] == b) for a, b in _ENDINGS_2])
            for hit, size in ((quotes[one], 2), (quotes[two], 3)):
                begins[hit + 1] = False
                after = hit + size
                begins[after] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(codes))
        word = kind[start] != _SPACE
        return start[word], end[word]

    def _places(self, codes: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where each of the different words stands among the known ones; new words are encoded first."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool) if not len(self.known) else self.known[np.minimum(at, len(self.known) - 1)] != hashes
        if new.any():
            everything = codes.astype("<u4").tobytes().decode("utf-32-le")
            words = [everything[a:b] for a, b in zip(start[new].tolist(), end[new].tolist())]
            found = [[t.id for t in self.model.tokenize(_byte_characters(w))] for w in words]
            size = np.array([len(x) for x in found], np.int64)
            begin = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(size.sum()))])
            for name, values in (("size", size), ("begin", begin), ("known", hashes[new])):
                setattr(self, name, np.insert(getattr(self, name), at[new], values))
            at = np.searchsorted(self.known, hashes)
        return at
