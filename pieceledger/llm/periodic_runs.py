"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are the
same) that covers its period at least ``MIN_TURNS`` times, has ``MIN_WORDS`` words
or more, and that no neighbouring word extends.

Runs are found by a suffix automaton that grows word by word.  The states of all
suffixes of the text so far lie on one path of its link tree.  A link-cut tree cuts
such paths into segments whose strings ended last at the same place.  A new word
opens the path of its own suffixes (an ``access``) and recolours its segments.  If
a segment was last seen ``d`` words ago and its longest string has at least ``d``
words, the text ends in a square of period ``d``, and the string's length tells
where the repetition began.  The place of its last such word is the end of the run.

The automaton only reads stretches where a run is possible at all: there every three
words in a row occur three times or more.  Such stretches are found for many texts
together with array operations.  Spark deals the texts over the tasks; a task holds
some texts at a time, and the automaton about 100 bytes per word of one stretch.

A null text has no words.  Repeated rows each get the same result.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pieceledger.llm.stored import with_fields
from pieceledger.llm.text_arrays import AS_WRITTEN, Words, joined_words, mixed, slices, text_of, words_of

MIN_TURNS, MIN_WORDS = 4, 6
#: Words that are compared at once to find stretches that may hold a run, and how often a run has each of them.
GRAM, TIMES = 3, 3
TEXT_BYTES = 2_000_000


class LastSeen:
    """A link-cut tree over the automaton's links.

    Each splay tree is one segment of a path, ordered from short strings to long
    ones, and only its root knows where the segment's strings ended last.  State 0,
    the empty string, is left out and stands for "none".
    """

    def __init__(self, states: int):
        self.up, self.left, self.right, self.end = (array("i", bytes(4 * states)) for _ in range(4))

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its segment."""
        up, left, right = self.up, self.left, self.right
        parent = up[x]
        top = x
        while parent and (left[parent] == x or right[parent] == x):
            above = up[parent]
            inner = above and (left[above] == parent or right[above] == parent)
            if inner:  # two levels up: first the parent or, around a corner, x itself
                turn = parent if (left[above] == parent) == (left[parent] == x) else x
                self._rotate(turn)
                self._rotate(x)
                top = above
            else:
                self._rotate(x)
                top = parent
            parent = up[x]
        self.end[x] = self.end[top]

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        parent = up[x]
        above = up[parent]
        if left[parent] == x:
            inner = left[parent] = right[x]
            right[x] = parent
        else:
            inner = right[parent] = left[x]
            left[x] = parent
        if inner:
            up[inner] = parent
        up[parent], up[x] = x, above
        if above:
            if left[above] == parent:
                left[above] = x
            elif right[above] == parent:
                right[above] = x

    def insert_above(self, state: int, new: int) -> None:
        """Put ``new`` between a state and its link, in the state's segment."""
        self.splay(state)
        rest = self.left[new] = self.left[state]
        if rest:
            self.up[rest] = new
        self.left[state], self.up[new] = new, state


def runs_of(word: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of numbered words, by start and period."""
    states = 2 * len(word) + 2
    length, link = array("i", bytes(4 * states)), array("i", bytes(4 * states))
    only_word, only_next = array("i", bytes(4 * states)), array("i", bytes(4 * states))
    branches: dict[int, dict[int, int]] = {0: {}}  # states that go on with several words
    seen = LastSeen(states)
    up, right, end = seen.up, seen.right, seen.end
    found: dict[tuple[int, int], int] = {}
    last, used = 0, 1

    for i, w in enumerate(word):
        current, used = used, used + 1
        length[current] = i + 1
        p, q = last, 0
        while True:
            others = branches.get(p)
            if others is not None:
                q = others.get(w, 0)
                if q:
                    break
                others[w] = current
            elif only_next[p]:
                if only_word[p] == w:
                    q = only_next[p]
                    break
                branches[p] = {only_word[p]: only_next[p], w: current}
            else:
                only_word[p], only_next[p] = w, current
            if not p:
                break
            p = link[p]
        if q and length[q] != length[p] + 1:
            copy, used = used, used + 1
            length[copy], link[copy] = length[p] + 1, link[q]
            only_word[copy], only_next[copy] = only_word[q], only_next[q]
            if q in branches:
                branches[copy] = dict(branches[q])
            seen.insert_above(q, copy)
            link[q] = copy
            while True:
                others = branches.get(p)
                if others is not None:
                    if others.get(w) != q:
                        break
                    others[w] = copy
                elif only_word[p] == w and only_next[p] == q:
                    only_next[p] = copy
                else:
                    break
                if not p:
                    break
                p = link[p]
            q = copy
        link[current] = up[current] = q
        last = below = current
        x = q
        while x:  # the segments of the path to the empty string
            seen.splay(x)
            apart, common = i - end[x], length[x]
            if common >= (MIN_TURNS - 1) * apart and common + apart >= MIN_WORDS:
                found[i - apart - common + 1, apart] = i
            longer = right[x]
            if longer:
                end[longer] = end[x]
            right[x] = below
            below, x = x, up[x]
        end[below] = i
    return sorted((start, to + 1 - start, period) for (start, period), to in found.items())


def _stretches(hashes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches in which every GRAM words in a row occur TIMES times in their group or more."""
    grams = len(hashes) - GRAM + 1
    if grams < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = group[:grams].astype(np.uint64)
    for k in range(GRAM):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + grams])
    order = np.argsort(key)
    ordered = key[order]
    often = np.zeros(grams, bool)
    same = ordered[TIMES - 1 :] == ordered[: max(0, grams - TIMES + 1)]
    for k in range(TIMES):
        often[order[k : k + len(same)][same]] = True
    often &= group[:grams] == group[GRAM - 1 :]
    edge = np.diff(np.concatenate([[0], often, [0]]).astype(np.int8))
    change = np.zeros(grams + 1, bool)
    change[1:-1] = often[1:] & often[:-1] & (group[1:grams] != group[: grams - 1])
    start, end = np.flatnonzero((edge == 1) | change), np.flatnonzero((edge == -1) | change) + GRAM - 1
    long = end - start >= MIN_WORDS
    return start[long], end[long]


def candidate_stretches(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of words that may hold runs; every run lies within one of them."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start, end = _stretches(words.hash, text)
    while len(start):
        # What a stretch holds only once does not repeat in it: look again at each on its own.
        size = end - start
        places = np.arange(int(size.sum())) + np.repeat(start - np.cumsum(size) + size, size)
        inner, until = _stretches(words.hash[places], np.repeat(np.arange(len(start)), size))
        if (until - inner).sum() == len(places):
            break
        start, end = places[inner], places[until - 1] + 1
    return start, end


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, runs (start, length and period in words, by start and period) and collapsed for every row.

    ``collapsed`` is the text without the repetitions: of every run only the words of
    its first period stay, joined by single spaces like all other words.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column, TEXT_BYTES):
            text = text_of(part.column(text_column))
            words = words_of(text, AS_WRITTEN)
            covered, found = np.zeros(len(words.hash) + 1, np.int64), []
            for a, b in zip(*candidate_stretches(words)):
                own = int(np.searchsorted(words.first, a, side="right")) - 1
                for start, length, period in runs_of(np.unique(words.hash[a:b], return_inverse=True)[1].tolist()):
                    found.append((own, int(a - words.first[own]) + start, length, period))
                    covered[a + start + period] += 1
                    covered[a + start + length] -= 1
            rows = np.array(sorted(found), np.int64).reshape(-1, 4)
            offsets = pa.array(np.searchsorted(rows[:, 0], np.arange(len(part) + 1)).astype(np.int32))
            runs = pa.StructArray.from_arrays([pa.array(rows[:, k].copy()) for k in (1, 2, 3)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column(id_column), pa.ListArray.from_arrays(offsets, runs), joined_words(text, words, np.cumsum(covered)[:-1] == 0), pa.array(np.diff(words.first))],
                names=[id_column, "runs", "collapsed", "n_words"],
            )

    source = docs.select(id_column, text_column)
    fields = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string, n_words bigint"
    return source.mapInArrow(search, with_fields(source.select(id_column).schema, fields))


def strongest_first() -> F.Column:
    """The column ``runs`` by how often each covers its period, then by start and period."""
    def order(a, b):
        turns = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(*(F.nullif(F.signum(x), F.lit(0.0)) for x in (turns, a["start"] - b["start"], a["period"] - b["period"])), F.lit(0.0)).cast("int")

    return F.array_sort("runs", order)
