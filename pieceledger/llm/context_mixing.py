"""A language model by online logistic mixing of hashed bit contexts.

A text is a sequence of tokens: its words, then one end.  Each token is spelled
in bits, and several predictors estimate every bit, each from how often it was 0
or 1 in its own context (the last letters of the word, or the whole word so far).
The contexts are hashed and counted in a table that Spark deals out by hash, so
it grows with the vocabulary.  The estimates are combined in the logistic
domain by weights that a gate selects: how many predictors know their context,
and how far the letter is spelled.  The weights are learned online by gradient
steps, each token being predicted as if it had not been counted yet.  A last
table refines the mixed estimate by what followed such estimates before.  The
bits of a text add up to its total code length.

Bit contexts stay within a word, so this part of the model is computed once for
each different token, on Spark partitions of the vocabulary.  Every token is then
scored in its place: its probability is mixed with how often the training texts
have the token at all, after the word before it, and after the two words before
it.  These contexts are counted over all training texts in a second table of
that kind, which grows with the texts.  How far a
context is trusted depends on how often it was seen and whether it foretold the
last token, and is learned from the training texts, each token being left out of
the counts that predict it.  Last comes how often the text itself has used the
token so far; that part's weight grows with its success.

Texts are kept as chunks of token numbers.  The different tokens of every chunk are
dealt out by hash too: each part of the vocabulary adds up their counts and later
answers every chunk with the scores of its own tokens.  Spark moves a few packed rows
for each chunk and part, never one for each word.

A null text counts as empty: its only token is the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pieceledger.llm.stored import remove, stored, stored_by, with_fields
from pieceledger.llm.text_arrays import NON_SPACE, mixed, packed_numbers, range_hashes, slices, text_of, unpacked_numbers, words_of
from pieceledger.session import scratch_folder

#: Text bytes whose tokens are numbered together.
CHUNK_BYTES = 12_000_000
#: Letters of different tokens that are spelled together.
BLOCK_LETTERS = 1_000_000
#: Letters of all chunks' different tokens that fill one part of the vocabulary.
PART_LETTERS = 4_000_000
#: Letters of context of each predictor but the last, which sees the word so far.
CONTEXT_LETTERS = (1, 3, 5)
ORDERS = len(CONTEXT_LETTERS) + 1
#: A letter's first bits have weights of their own.
DEPTHS = 4
GATES = (ORDERS + 1) * DEPTHS
#: Steps of the final refinement, by the mixed estimate's logit.
LEVELS = 33
PRIOR = 0.1
#: How strongly the first weights are held against the first steps.
STIFFNESS = 1_000.0
WORDS_AT_ONCE = 20_000
#: Tokens of whole texts that lie in one row and teach together, or a single longer text.
TOKENS_AT_ONCE = 500_000
#: As many are scored together.
SCORED_AT_ONCE = 100_000
#: Preceding words in the longest context of whole tokens.
WORDS_BACK = 2
#: Letters or tokens whose contexts fill one part of a table of contexts, and bits of a context's hash within a part.
#: A part then holds some million contexts at any size of the input, and about one in a million shares its hash.
PART_SIZE = 1 << 20
HASH_BITS = 40
#: Trust in a context is learned apart for each power of two of its count, and for contexts that foretold the last token.
TRUST_GATES = 32
#: Steps of the logarithm of how much likelier a context makes a token; the first is for tokens it has never seen.
GAINS = 80

#: A word ends with a space; the end of a text is the token "\n" alone.  So every token of joined ones ends with its only white space.
WORD_END, TEXT_END = b" \n"


class Spelling(NamedTuple):
    """A prefix code of bytes: frequent bytes take few bits.  By ``rank``, bytes whose codes begin alike stand together."""

    code: np.ndarray
    size: np.ndarray
    rank: np.ndarray


def spelling(counts: np.ndarray) -> Spelling:
    """The Huffman code for these byte counts; every byte has a code."""
    heap = [(int(n) + 1, i, (i,)) for i, n in enumerate(counts)]
    heapq.heapify(heap)
    code, size = np.zeros(256, np.int64), np.zeros(256, np.int64)
    serial = 256
    while len(heap) > 1:
        n0, _, zeros = heapq.heappop(heap)
        n1, _, ones = heapq.heappop(heap)
        for half, bit in ((zeros, 0), (ones, 1)):
            index = list(half)
            code[index] |= bit << size[index]
            size[index] += 1
        heapq.heappush(heap, (n0 + n1, serial, zeros + ones))
        serial += 1
    return Spelling(code, size, np.argsort(np.argsort(code << (62 - size))))


class Letters(NamedTuple):
    """The letters of several tokens, the token of each, and the hashed contexts before each."""

    value: np.ndarray
    token: np.ndarray
    contexts: list[np.ndarray]


def token_ends(value: np.ndarray) -> np.ndarray:
    """Where each of the joined tokens ends."""
    return np.flatnonzero((value == WORD_END) | (value == TEXT_END)) + 1


def token_hashes(value: np.ndarray) -> np.ndarray:
    ends = token_ends(value)
    return range_hashes(value, np.append(0, ends[:-1]), ends)


def letters_of(value: np.ndarray) -> Letters:
    """The letters of joined tokens."""
    sizes = np.diff(token_ends(value), prepend=0)
    token = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(value)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    contexts, h = [], np.zeros(len(value), np.uint64)
    for back in range(1, CONTEXT_LETTERS[-1] + 1):
        before = np.zeros(len(value), np.uint64)
        before[back:] = np.where(place[back:] >= back, value[:-back].astype(np.uint64) + np.uint64(1), np.uint64(0))
        h = (h + before + np.uint64(back)) * np.uint64(0x9E3779B97F4A7C15)
        if back in CONTEXT_LETTERS:
            contexts.append(h ^ (h >> np.uint64(29)))
    here = np.arange(len(value))
    contexts.append(range_hashes(value, here - place, here))
    return Letters(value, token, contexts)


def part_bits_for(size: int) -> int:
    """log2 of the number of parts of a table of contexts of this many letters or tokens."""
    return (size // PART_SIZE).bit_length()


def hash_bits_for(part_bits: int) -> int:
    """Bits of a context's hash within a part; part, hash and a letter fit 64 bits together."""
    return min(HASH_BITS, 56 - part_bits)


def _deal(table: int, chunk: int, keys: np.ndarray, counts: np.ndarray, part_bits: int, key_bits: int) -> pa.RecordBatch:
    """A chunk's ordered keys (as steps from one to the next) and their counts, for each part of a table of contexts that gets any."""
    part = keys >> np.uint64(key_bits)
    cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
    parts = part[np.append(0, cuts)].astype(np.int64) + (table << part_bits)
    steps = [packed_numbers(np.diff(x & np.uint64((1 << key_bits) - 1), prepend=np.uint64(0))) for x in np.split(keys, cuts)]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts), pa.array(np.full(len(parts), chunk)), pa.array(steps, pa.binary()), pa.array([packed_numbers(x) for x in np.split(counts, cuts)], pa.binary())],
        names=["part", "chunk", "keys", "counts"],
    )


def _add_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """One part of a table of contexts: its different keys, their counts over all chunks, the place of every key sent, and each chunk's own keys and counts."""
    sent = [np.cumsum(unpacked_numbers(x.as_py()), dtype=np.uint64) for x in table.column("keys")]
    own = [unpacked_numbers(x.as_py()).view(np.int64) for x in table.column("counts")]
    keys, place = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.bincount(place, np.concatenate(own), len(keys)).astype(np.int64)
    return keys, total, place, sent, own


def _answer(table: pa.Table, values: np.ndarray, ends: np.ndarray) -> pa.Table:
    """``values`` are what all other chunks add to a chunk's own counts: mostly nothing, which packs well."""
    return pa.table({"part": table.column("part"), "chunk": table.column("chunk"), "counts": pa.array([packed_numbers(x) for x in np.split(values, ends[:-1])], pa.binary())})


def letter_keys(letters: Letters, spell: Spelling, part_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each predictor the different pairs of hashed context and letter's rank in order, and the place of each letter's pair."""
    for context in letters.contexts:
        hashed = mixed(context) >> np.uint64(64 - hash_bits_for(part_bits) - part_bits)
        yield np.unique(hashed << np.uint64(8) | spell.rank[letters.value].astype(np.uint64), return_inverse=True)


def _sizes(keys: np.ndarray, spell: Spelling) -> np.ndarray:
    """Length of the path to each key's letter, with both ends."""
    return spell.size[np.argsort(spell.rank)][(keys & np.uint64(255)).astype(np.int64)] + 1


def paths_of(keys: np.ndarray, total: np.ndarray, spell: Spelling) -> np.ndarray:
    """How often each key's context was followed by any letter, by one whose code has the same first bit, the same two and so on."""
    code, length = spell.code[np.argsort(spell.rank)][(keys & np.uint64(255)).astype(np.int64)], _sizes(keys, spell)
    starts, context = np.cumsum(length) - length, keys >> np.uint64(8)
    path, rows = np.empty(int(length.sum()), np.int64), np.arange(len(keys))
    for depth in range(int(length.max(initial=0))):
        rows = rows[length[rows] > depth]
        node, owner = code[rows] >> (length[rows] - 1 - depth), context[rows]
        new = np.ones(len(rows), bool)
        new[1:] = (node[1:] != node[:-1]) | (owner[1:] != owner[:-1])
        group = np.cumsum(new) - 1
        path[starts[rows] + depth] = np.bincount(group, total[rows])[group]
    return path


def _answer_letters(spell: Spelling):
    def answer(table: pa.Table) -> pa.Table:
        """Answer every block with the paths of the keys it sent."""
        keys, total, place, sent, counts = _add_up(table)
        path, length = paths_of(keys, total, spell), _sizes(keys, spell)
        starts, own = (np.cumsum(length) - length)[place], length[place]
        upto = np.cumsum(own)
        everywhere = path[np.arange(int(own.sum())) + np.repeat(starts - upto + own, own)]
        here = np.concatenate([paths_of(k, n, spell) for k, n in zip(sent, counts)])
        return _answer(table, everywhere - here, np.append(0, upto)[np.cumsum([len(x) for x in sent])])

    return answer


class Bits(NamedTuple):
    """All bits that spell some tokens: their values, tokens, places in the letter's code, and each predictor's logit of the right value (0: unknown context)."""

    value: np.ndarray
    token: np.ndarray
    depth: np.ndarray
    logits: list[list[np.ndarray]]


def _logits(path: np.ndarray, leave_out: bool) -> np.ndarray:
    """For each step of the paths the logit of going on; ``leave_out`` takes one occurrence of the token itself out of the counts."""
    same, other = path[1:].astype(np.float32), np.maximum(path[:-1] - path[1:], 0).astype(np.float32)
    if leave_out:
        same = np.maximum(same - 1, 0)
    logit = np.log((same + PRIOR) / (other + PRIOR))
    logit[(logit == 0) & (same > 0)] = 1e-30  # the context is known, and knows nothing
    return logit


def spelled_tokens(batches: Iterator[pa.RecordBatch], spell: Spelling, part_bits: int, leave_out: tuple[bool, ...]) -> Iterator[tuple[int, np.ndarray, Bits]]:
    """Some tokens at a time: their block, counts and bits, with logits for each of ``leave_out``."""
    first_bit = np.cumsum(spell.size) - spell.size
    depth_of = np.arange(int(spell.size.sum())) - np.repeat(first_bit, spell.size)
    value_of = ((np.repeat(spell.code, spell.size) >> (np.repeat(spell.size, spell.size) - depth_of - 1)) & 1).astype(np.uint8)
    depth_of = np.minimum(depth_of, DEPTHS - 1).astype(np.uint8)
    for batch in batches:
        for i in range(len(batch)):
            block, counts = batch.column("chunk")[i].as_py(), unpacked_numbers(batch.column("counts")[i].as_py()).view(np.int64)
            letters = letters_of(np.frombuffer(batch.column("words")[i].as_py(), np.uint8))
            answers = batch.column("answers")[i].values
            table, answers = answers.field("part").to_numpy() >> part_bits, answers.field("counts")
            logits, starts = [], []
            for order, (keys, place) in enumerate(letter_keys(letters, spell, part_bits)):
                others = np.concatenate([unpacked_numbers(answers[int(k)].as_py()) for k in np.flatnonzero(table == order)]).view(np.int64)
                path = others + paths_of(keys, np.bincount(place, counts[letters.token], len(keys)), spell)
                logits.append([_logits(path, x) for x in leave_out])
                length = _sizes(keys, spell)
                starts.append((np.cumsum(length) - length)[place])
            for at in range(0, len(counts), WORDS_AT_ONCE):
                a, b = np.searchsorted(letters.token, [at, at + WORDS_AT_ONCE])
                size = spell.size[letters.value[a:b]]
                before, bits = np.cumsum(size) - size, np.arange(int(size.sum()))
                step = np.repeat(first_bit[letters.value[a:b]] - before, size) + bits
                found = [[] for _ in leave_out]
                for known, start in zip(logits, starts):
                    here = np.repeat(start[a:b] - before, size) + bits
                    for x, logit in zip(found, known):
                        x.append(logit.take(here))
                yield block, counts[at : at + WORDS_AT_ONCE], Bits(value_of.take(step), np.repeat(letters.token[a:b] - at, size), depth_of.take(step), found)


class Mixer:
    """The gated weights of the predictors, and the refinement."""

    def __init__(self):
        self.weights = np.full((GATES, ORDERS), 1 / ORDERS)
        self.weights[-DEPTHS:] = [0] * (ORDERS - 1) + [1]  # the word so far is known
        self.curve = np.zeros((GATES, ORDERS, ORDERS)) + np.eye(ORDERS) * STIFFNESS
        self.followed = np.zeros((GATES, LEVELS, 2))

    def _inputs(self, bits: Bits, logits: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The gate, the mixed logit of the right value, and the place in the refinement, which goes by the logit of a 1."""
        known = sum((x != 0).view(np.uint8) for x in logits)
        gate = (known * np.uint8(DEPTHS) + bits.depth).astype(np.int64)
        logit = np.clip(sum(self.weights[:, k].astype(np.float32).take(gate) * x for k, x in enumerate(logits)), -20, 20)
        level = np.clip(np.rint(logit * 2), -(LEVELS // 2), LEVELS // 2) * (bits.value * np.float32(2) - 1)
        return gate, logit, (gate * LEVELS + level.astype(np.int64) + LEVELS // 2) * 2 + bits.value

    def learn(self, bits: Bits, counts: np.ndarray) -> None:
        """One online Newton step over these tokens, weighted by their counts; steps grow smaller as more is seen."""
        (x,), weight = bits.logits, counts.astype(np.float32).take(bits.token)
        gate, logit, place = self._inputs(bits, x)
        p = 1 / (1 + np.exp(-logit))
        error = weight * (1 - p)
        spread = error * p
        slope = np.stack([np.bincount(gate, error * a, GATES) for a in x], axis=1)
        for i in range(ORDERS):
            scaled = spread * x[i]
            for k in range(i + 1):
                self.curve[:, i, k] += np.bincount(gate, scaled * x[k], GATES)
                self.curve[:, k, i] = self.curve[:, i, k]
        self.weights += np.linalg.solve(self.curve, slope[:, :, None])[:, :, 0]
        self.followed += np.bincount(place, weight, GATES * LEVELS * 2).reshape(self.followed.shape)

    def score(self, bits: Bits, tokens: int) -> list[np.ndarray]:
        """For each kind of logits log10 of each token's probability."""
        found = []
        ones = (self.followed[:, :, 1] + 0.5) / (self.followed.sum(axis=2) + 1)
        table = np.stack([1 - ones, ones], axis=2).astype(np.float32).ravel()
        for logits in bits.logits:
            _, logit, place = self._inputs(bits, logits)
            p = (3 / (1 + np.exp(-logit)) + table.take(place)) / 4
            found.append(np.bincount(bits.token, np.log10(np.maximum(p, 1e-12)), tokens))
        return found


class Chunk(NamedTuple):
    """The tokens of several texts: their numbers, whether they begin a text, whether they teach; and the text sizes."""

    numbers: np.ndarray
    first: np.ndarray
    taught: np.ndarray
    sizes: np.ndarray


def _chunk(numbers: bytes, sizes: np.ndarray, train: np.ndarray) -> Chunk:
    numbers = np.frombuffer(numbers, np.uint32)
    first = np.zeros(len(numbers), bool)
    first[np.cumsum(sizes) - sizes] = True
    return Chunk(numbers, first, np.repeat(train, sizes), sizes)


def whole_texts(sizes: np.ndarray, limit: int) -> Iterator[tuple[slice, slice]]:
    """Places of some texts at a time with up to ``limit`` tokens, or of a single longer text, and the places of their tokens."""
    bounds, at = np.append(0, np.cumsum(sizes)), 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield slice(at, to), slice(bounds[at], bounds[to])
        at = to


def _after(values: np.ndarray, first: np.ndarray, at_start: int) -> np.ndarray:
    """For every token the value of the one before it in its text."""
    out = np.roll(values, 1)
    out[first] = at_start
    return out


def word_runs(chunk: Chunk, here: np.ndarray, part_bits: int) -> Iterator[np.ndarray]:
    """For one preceding word, then two and so on: the hashed run of words and token of every token; ``here`` are the hashes of the different tokens."""
    run = here[chunk.numbers]
    for _ in range(WORDS_BACK):
        run = _after(run, chunk.first, 1)
        for at in range(0, len(run), TOKENS_AT_ONCE):  # in place, to save memory
            some = slice(at, at + TOKENS_AT_ONCE)
            run[some] = mixed(run[some] * np.uint64(0x9E3779B97F4A7C15) + here[chunk.numbers[some]])
        yield run >> np.uint64(64 - hash_bits_for(part_bits) - part_bits)


def counts_in_place(runs: np.ndarray, taught: np.ndarray, parts: np.ndarray, answers: list[bytes], part_bits: int) -> np.ndarray:
    """For every token the count of its run: the chunk's own and the others', which come by part; a few parts at a time, to save memory."""
    out, step = np.empty(len(runs), np.int64), max(1, len(answers) // 8)
    part = (runs >> np.uint64(hash_bits_for(part_bits))).astype(np.int64)
    for at in range(0, len(answers), step):
        mine = np.flatnonzero((part >= parts[at]) & (part <= parts[at : at + step][-1]))
        _, place = np.unique(runs[mine], return_inverse=True)
        others = np.concatenate([unpacked_numbers(x) for x in answers[at : at + step]]).view(np.int64)
        out[mine] = (others + np.bincount(place, taught[mine], len(others)).astype(np.int64))[place]
    return out


def _send_runs(part_bits: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every chunk's different word runs and how often its training texts have them."""
        for batch in batches:
            for i in range(len(batch)):
                train = batch.column("docs")[i].values.field("train").to_numpy(zero_copy_only=False)
                chunk = _chunk(batch.column("tokens")[i].as_py(), batch.column("sizes")[i].values.to_numpy(), train)
                hashes = token_hashes(np.frombuffer(batch.column("words")[i].as_py(), np.uint8))
                for back, runs in enumerate(word_runs(chunk, hashes, part_bits)):
                    runs = runs << np.uint64(1) | chunk.taught  # sorted together, which needs less memory than an order of both
                    runs.sort()
                    taught, runs = (runs & np.uint64(1)).astype(np.uint8), runs >> np.uint64(1)
                    first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
                    yield _deal(back, batch.column("chunk")[i].as_py(), runs[first], np.add.reduceat(taught, first, dtype=np.int64), part_bits, hash_bits_for(part_bits))

    return send


def _answer_runs(table: pa.Table) -> pa.Table:
    """Answer every chunk with the counts of all other chunks."""
    _, total, place, sent, own = _add_up(table)
    return _answer(table, total[place] - np.concatenate(own), np.cumsum([len(x) for x in sent]))


def _mixed_log(log_p: np.ndarray, q: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """log10 of (1 - weight) p + weight q, also where p is too small for a number of its own."""
    kept = np.log10(1 - weight) + log_p
    out = kept.copy()
    some = q * weight > 0
    out[some] = np.log10(10.0 ** kept[some] + (q * weight)[some])
    return out


class Trust:
    """How far each context of whole tokens is trusted against the shorter ones."""

    def __init__(self, gains: np.ndarray):
        """``gains`` has for each context length and gate how many tokens gained how much."""
        ratio = np.exp((np.arange(GAINS) - GAINS // 4) / 2)
        ratio[0] = 0
        seen = gains + 0.0
        seen[..., 0] += 1
        self.weights = np.full(gains.shape[:-1], 0.5)
        for _ in range(100):
            w = self.weights[..., None]
            self.weights = (seen * (w * ratio / (w * ratio + 1 - w))).sum(-1) / seen.sum(-1)


def mix_contexts(chunk: Chunk, model: np.ndarray, counts: list[np.ndarray], tokens: int, texts: int, trust: Trust | None) -> np.ndarray:
    """log10 of the probability of every token in its place, or without ``trust`` the gains from which it is learned.

    ``model`` has each token's log10 probability, ``counts`` how often the training
    texts have the token and the runs that end with it.  For learning, only
    tokens that teach count, and each is left out of its own counts.
    """
    own = 0 if trust else chunk.taught.astype(np.int64)
    gains = np.zeros((len(counts), TRUST_GATES, GAINS))
    p = model
    for back, count in enumerate(counts):
        seen = np.full(len(p), tokens) if back == 0 else _after(counts[back - 1], chunk.first, texts if back == 1 else 0)
        seen, here = np.maximum(seen.astype(np.int64) - own, 0), np.maximum(count.astype(np.int64) - own, 0)
        foretold = _after(here, chunk.first, 0) > 0
        gate = np.minimum(np.frexp(seen.astype(np.float64))[1], TRUST_GATES // 2 - 1) * 2 + foretold
        q = here / np.maximum(seen, 1)
        now = trust
        if now is None:
            used = chunk.taught & (seen > 0)
            gain = np.clip(np.rint(2 * np.log(10) * (np.log10(np.maximum(q[used], 1e-300)) - p[used])) + GAINS // 4, 1, GAINS - 1).astype(np.int64)
            gain[q[used] == 0] = 0
            gains[back] = np.bincount(gate[used] * GAINS + gain, minlength=TRUST_GATES * GAINS).reshape(TRUST_GATES, GAINS)
            now = Trust(gains)
        weight = np.where(seen > 0, now.weights[back][gate], 0)
        p = _mixed_log(p, q, weight)
    return p if trust else gains


def adapt_to_texts(tokens: np.ndarray, sizes: np.ndarray, model: np.ndarray) -> np.ndarray:
    """log10 probability of every token, given the model's and the tokens before it in its text.

    ``tokens`` are the numbers of the tokens of several texts with ``sizes``
    tokens each; ``model`` has a log10 probability for each.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    before = np.arange(len(tokens)) - first
    order = np.argsort(text * (int(tokens.max(initial=0)) + 1) + tokens, kind="stable")
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[order][1:] != tokens[order][:-1]) | (text[order][1:] != text[order][:-1])
    place = np.arange(len(tokens))
    uses = np.empty(len(tokens), np.int64)
    uses[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    repeated, plain = uses / np.maximum(before, 1), 10.0**model
    wins = np.concatenate([[0], np.cumsum(repeated > plain)])
    weight = (wins[:-1] - wins[first] + 0.1) / (before + 10)
    return _mixed_log(model, repeated, weight)


def _tokens(value: np.ndarray) -> pa.Array:
    """Joined tokens one by one."""
    ends = np.append(0, token_ends(value)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(value)])


def _joined(tokens: pa.Array) -> bytes:
    """The letters of all tokens of an array, one after the other."""
    ends = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset : tokens.offset + len(tokens) + 1]
    return tokens.buffers()[2][int(ends[0]) : int(ends[-1])].to_pybytes()


def _number_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts as numbers of their different tokens, frequent ones first, with each token's count in training texts."""
    chunk, held, size = TaskContext.get().partitionId() << 33, [], 0

    def flush() -> pa.RecordBatch:
        hashes, first, place = np.unique(np.concatenate([h[1] for h in held]), return_index=True, return_inverse=True)
        words = pa.concat_arrays([h[2] for h in held]).take(pa.array(first))
        uses, taught = (np.bincount(place, np.concatenate([h[k] for h in held]), len(hashes)).astype(np.int64) for k in (3, 4))
        order = np.argsort(-uses, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        starts = np.cumsum([0, *(len(h[1]) for h in held)])
        tokens = np.concatenate([rank[place[at + h[5]]] for at, h in zip(starts, held)])
        ids, sizes = pa.concat_arrays([h[0] for h in held]), np.concatenate([h[6] for h in held])
        row = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        packed = pa.array([packed_numbers(taught[order])], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk]), row(ids), row(pa.array(sizes)), pa.array([tokens.tobytes()], pa.binary()), pa.array([_joined(words.take(pa.array(order)))], pa.binary()), packed],
            names=["chunk", "docs", "sizes", "tokens", "words", "taught"],
        )

    for part in slices(batches, "text", 2_000_000):
        text = text_of(part.column("text"))
        words = words_of(text, NON_SPACE)
        per_text = np.diff(words.first)
        hashes, first, place = np.unique(words.hash, return_index=True, return_inverse=True)
        low = NON_SPACE[text.data]
        low[low == 255] = 0
        start, length = words.start[first], (words.end - words.start)[first]
        length += 1  # with the space at its end
        ends = np.cumsum(length)
        letters = np.append(low, np.uint8(WORD_END))[np.arange(int(length.sum())) + np.repeat(start - ends + length, length)]
        letters[ends - 1] = WORD_END
        train = part.column("train").to_numpy(zero_copy_only=False).astype(np.float64)
        uses, taught = np.bincount(place, minlength=len(first)), np.bincount(place, np.repeat(train, per_text), len(first))
        # The end of a text is one more token, numbered behind the words.
        place = np.insert(place, words.first[1:], len(first))
        held.append((
            part.column("doc"), np.append(hashes, np.uint64(0)), _tokens(np.append(letters, np.uint8(TEXT_END))),
            np.append(uses, len(part)), np.append(taught, train.sum()), place, per_text + 1,
        ))
        size += len(text.data)
        if size >= CHUNK_BYTES:
            yield flush()
            chunk, held, size = chunk + 1, [], 0
    if held:
        yield flush()


def _by_part(hashes: np.ndarray, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of the vocabulary that each token belongs to, and the order in which a chunk's tokens are dealt out to them."""
    part = (hashes >> np.uint64(64 - part_bits)).astype(np.int64) if part_bits else np.zeros(len(hashes), np.int64)
    return part, np.argsort(part, kind="stable")


def _deal_tokens(part_bits: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every chunk's different tokens and how often its training texts have them, for each part of the vocabulary."""
        for batch in batches:
            for chunk, words, taught in zip(*(batch.column(x) for x in ("chunk", "words", "taught"))):
                value = np.frombuffer(words.as_py(), np.uint8)
                part, order = _by_part(token_hashes(value), part_bits)
                dealt, taught, part = _tokens(value).take(pa.array(order)), unpacked_numbers(taught.as_py())[order], part[order]
                cuts = np.flatnonzero(np.diff(part)) + 1
                rows = [(int(part[a]), chunk.as_py(), _joined(dealt[a:b]), packed_numbers(taught[a:b])) for a, b in zip([0, *cuts], [*cuts, len(part)])]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), _DEALT)], names=["part", "chunk", "words", "taught"])

    return deal


_DEALT = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]


def _add_up_tokens(table: pa.Table) -> pa.Table:
    """One part of the vocabulary: its tokens in blocks that are spelled together, and where each chunk's tokens stand in it."""
    value = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint8)
    own = [unpacked_numbers(x.as_py()) for x in table.column("taught")]
    _, first, place = np.unique(token_hashes(value), return_index=True, return_inverse=True)
    counts = np.bincount(place, np.concatenate(own), len(first)).astype(np.int64)
    words, part = _tokens(value).take(pa.array(first)), table.column("part")[0].as_py()
    rows = [{"chunk": c.as_py(), "places": packed_numbers(x)} for c, x in zip(table.column("chunk"), np.split(place, np.cumsum([len(x) for x in own])[:-1]))]
    for k, (some, _) in enumerate(whole_texts(pc.binary_length(words).to_numpy(), BLOCK_LETTERS)):
        words_ = _joined(words[some])
        letters = np.frombuffer(words_, np.uint8)
        weight = np.repeat(counts[some], np.diff(token_ends(letters), prepend=0))
        rows.append({
            "chunk": (part << 32) + k, "words": words_, "counts": packed_numbers(counts[some]), "letters": len(letters),
            "known": int(np.count_nonzero(counts[some])), "seen": np.bincount(letters, weight, 256).tolist(),
        })
    kinds = {"chunk": pa.int64(), "places": pa.binary(), "words": pa.binary(), "counts": pa.binary(), "letters": pa.int64(), "known": pa.int64(), "seen": pa.list_(pa.float64())}
    return pa.Table.from_pylist([{"part": part, **row} for row in rows], pa.schema({"part": pa.int64(), **kinds}))


_VOCABULARY = "part bigint, chunk bigint, places binary, words binary, counts binary, letters bigint, known bigint, seen array<double>"


def _answer_tokens(table: pa.Table) -> pa.Table:
    """Answer every chunk with the counts and scores of the tokens it sent to one part of the vocabulary."""
    asked, blocks = table.filter(table.column("places").is_valid()), table.filter(table.column("places").is_null()).sort_by("chunk")
    counts = np.concatenate([unpacked_numbers(x.as_py()) for x in blocks.column("counts")])
    scores = [np.frombuffer(b"".join(blocks.column(name).to_pylist()), np.float32) for name in ("score", "left_out")]
    places = [unpacked_numbers(x.as_py()).view(np.int64) for x in asked.column("places")]
    found = [pa.array([packed_numbers(counts[x]) for x in places], pa.binary()), *(pa.array([s[x].tobytes() for x in places], pa.binary()) for s in scores)]
    return pa.table([asked.column("chunk"), asked.column("part"), *found], names=["chunk", "part", "count", "score", "left_out"])


def score_vocabulary(blocks: DataFrame, seen: np.ndarray, size: int, folder: str) -> DataFrame:
    """For every block its counts, and for its tokens score (log10 of the probability as it is spelled) and left_out (the same, had it been counted once less).

    ``blocks`` are those of ``_add_up_tokens``, with ``size`` letters in all; a count of 0
    teaches nothing.  ``seen`` has the counts of all letters.  ``folder`` keeps the
    counts of their contexts, which the result reads.  What the driver gathers has a
    fixed size: the weights and refinement of each task.
    """
    spell, part_bits = spelling(seen), part_bits_for(size)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every block's different contexts and letters, and how often the training texts have them."""
        for batch in batches:
            for chunk, words, counts in zip(*(batch.column(x) for x in ("chunk", "words", "counts"))):
                letters = letters_of(np.frombuffer(words.as_py(), np.uint8))
                weight = unpacked_numbers(counts.as_py())[letters.token]
                for order, (keys, place) in enumerate(letter_keys(letters, spell, part_bits)):
                    yield _deal(order, chunk.as_py(), keys, np.bincount(place, weight, len(keys)), part_bits, hash_bits_for(part_bits) + 8)

    sent = blocks.select("chunk", "words", "counts").mapInArrow(send, "part bigint, chunk bigint, keys binary, counts binary")
    answers = sent.groupBy("part").applyInArrow(_answer_letters(spell), "part bigint, chunk bigint, counts binary")
    by_block = answers.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("part", "counts"))).alias("answers"))
    spelled = stored(blocks.select("part", "chunk", "words", "counts").join(by_block, "chunk"), "spelled-vocabulary", folder)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = Mixer(), 0
        for _, counts, bits in spelled_tokens(batches, spell, part_bits, (True,)):
            own.learn(bits, counts)
            total += int(counts.sum())
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([own.weights.tobytes()]), pa.array([own.followed.tobytes()])], names=["n", "weights", "followed"])

    mixer, learned = Mixer(), spelled.mapInArrow(learn, "n bigint, weights binary, followed binary").collect()
    if learned:
        n = np.array([r["n"] for r in learned], np.float64)
        mixer.weights = np.average([np.frombuffer(r["weights"]) for r in learned], axis=0, weights=n).reshape(GATES, ORDERS)
        mixer.followed = np.sum([np.frombuffer(r["followed"]) for r in learned], axis=0).reshape(GATES, LEVELS, 2)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, some in groupby(spelled_tokens(batches, spell, part_bits, (False, True)), lambda found: found[0]):
            counts, scores = [], []
            for _, count, bits in some:
                counts.append(count)
                scores.append(mixer.score(bits, len(count)))
            packed = [packed_numbers(np.concatenate(counts)), *(np.concatenate(x).astype(np.float32).tobytes() for x in zip(*scores))]
            yield pa.RecordBatch.from_arrays([pa.array([block >> 32]), pa.array([block]), *(pa.array([x], pa.binary()) for x in packed)], names=["part", "chunk", "counts", "score", "left_out"])

    return spelled.mapInArrow(score, "part bigint, chunk bigint, counts binary, score binary, left_out binary")


def score_texts(docs: DataFrame, trains: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, the ``trains`` column, n_tokens, n_known, train_tokens, base_score, score.

    Texts whose boolean column ``trains`` is true teach the model, all are
    scored.  base_score is the log10 probability under single-token counts with
    one added to each, score the one under the mixed model.
    """
    doc = F.struct(F.col(id_column).alias("id"), F.coalesce(F.col(trains), F.lit(False)).alias("train"))
    source = docs.select(doc.alias("doc"), F.coalesce(F.col(trains), F.lit(False)).alias("train"), F.col(text_column).alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    numbered = source.mapInArrow(_number_tokens, f"chunk bigint, docs array<{kind}>, sizes array<bigint>, tokens binary, words binary, taught binary")
    chunks = stored_by(numbered, "chunk", size // CHUNK_BYTES + 1, "token-chunks")
    word_bits = ((chunks.agg(F.sum(F.length("words"))).first()[0] or 0) // PART_LETTERS).bit_length()
    dealt = chunks.select("chunk", "words", "taught").mapInArrow(_deal_tokens(word_bits), "part bigint, chunk bigint, words binary, taught binary")
    vocabulary = stored(dealt.groupBy("part").applyInArrow(_add_up_tokens, _VOCABULARY), "vocabulary")
    blocks, asked = vocabulary.filter("places IS NULL"), vocabulary.filter("places IS NOT NULL")
    totals = blocks.agg(F.sum("known"), F.sum("letters"), *(F.sum(F.get("seen", F.lit(i))) for i in range(256))).first()
    v, letters, *seen = (x or 0 for x in totals)
    texts = int(seen[TEXT_END])
    n = texts + int(seen[WORD_END])
    spelled, none = scratch_folder(docs.sparkSession, "spelled-vocabulary"), F.lit(None).cast("binary")
    scored = score_vocabulary(blocks, np.array(seen), letters, spelled)
    both = asked.select("part", "chunk", "places", none.alias("counts"), none.alias("score"), none.alias("left_out")).unionAll(scored.select("part", "chunk", none, "counts", "score", "left_out"))
    fetched = stored(both.groupBy("part").applyInArrow(_answer_tokens, "chunk bigint, part bigint, count binary, score binary, left_out binary"), "token-scores")
    remove(docs.sparkSession, spelled)
    part_bits = part_bits_for((chunks.agg(F.sum(F.length("tokens"))).first()[0] or 0) // 4)
    runs = chunks.select("chunk", "docs", "sizes", "tokens", "words").mapInArrow(_send_runs(part_bits), "part bigint, chunk bigint, keys binary, counts binary")
    answers = stored(runs.groupBy("part").applyInArrow(_answer_runs, "part bigint, chunk bigint, counts binary"), "run-counts")
    known = fetched.withColumn("runs", none).unionAll(answers.select("chunk", "part", none, none, none, "counts")).withColumnRenamed("chunk", "in_chunk")

    def gather(chunk: pa.Table, found: pa.Table) -> pa.Table:
        """Some texts a row: each different token's count and model scores, and for every token how often its runs were counted."""
        tokens, answered = found.filter(found.column("runs").is_null()).sort_by("part"), found.filter(found.column("runs").is_valid()).sort_by("part")
        part, answers = answered.column("part").to_numpy(), answered.column("runs").to_pylist()
        ends = np.searchsorted(part >> part_bits, np.arange(WORDS_BACK + 1))
        sizes, docs_ = chunk.column("sizes").combine_chunks(), chunk.column("docs").combine_chunks()
        own = _chunk(chunk.column("tokens")[0].as_py(), sizes.flatten().to_numpy(), docs_.flatten().field("train").to_numpy(zero_copy_only=False))
        hashes = token_hashes(np.frombuffer(chunk.column("words")[0].as_py(), np.uint8))
        runs = word_runs(own, hashes, part_bits)
        parts = list(whole_texts(own.sizes, TOKENS_AT_ONCE))
        counts = []
        for x, a, b in zip(runs, ends, ends[1:]):
            found_ = counts_in_place(x, own.taught, part[a:b] & ((1 << part_bits) - 1), answers[a:b], part_bits)
            counts.append([packed_numbers(found_[place]) for _, place in parts])
        del runs, answers, answered
        _, order = _by_part(hashes, word_bits)
        values, rows = [np.concatenate([unpacked_numbers(x.as_py()).view(np.int64) for x in tokens.column("count")])], []
        values += [np.frombuffer(b"".join(tokens.column(name).to_pylist()), np.float32) for name in ("score", "left_out")]
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        values = [x[back] for x in values]
        for k, (some, place) in enumerate(parts):
            used = np.zeros(len(hashes), bool)
            used[own.numbers[place]] = True
            numbers = (np.cumsum(used, dtype=np.uint32) - np.uint32(1))[own.numbers[place]]
            raw = [pa.array([x.tobytes()], pa.binary()) for x in (numbers, *(v[used] for v in values))]
            lists = [pa.ListArray.from_arrays(pa.array([0, some.stop - some.start], pa.int32()), x.flatten()[some]) for x in (docs_, sizes)]
            rows.append(pa.table([*lists, *raw, pa.array([[x[k] for x in counts]], pa.list_(pa.binary()))], names=["docs", "sizes", "tokens", "count", "score", "left_out", "runs"]))
        return pa.concat_tables(rows)

    placed = stored(
        chunks.drop("taught").groupBy("chunk").cogroup(known.groupBy("in_chunk"))
        .applyInArrow(gather, f"docs array<{kind}>, sizes array<bigint>, tokens binary, count binary, score binary, left_out binary, runs array<binary>"),
        "placed-tokens",
    )

    def in_place(batches: Iterator[pa.RecordBatch], trust: Trust | None) -> Iterator[tuple[pa.Array, Chunk, np.ndarray, np.ndarray]]:
        """Some texts at a time: their documents, their tokens, each different token's count, and what ``mix_contexts`` finds."""
        for batch in batches:
            for i in range(len(batch)):
                docs_ = batch.column("docs")[i].values
                whole = _chunk(batch.column("tokens")[i].as_py(), batch.column("sizes")[i].values.to_numpy(), docs_.field("train").to_numpy(zero_copy_only=False))
                count = np.frombuffer(batch.column("count")[i].as_py(), np.int64)
                model = np.frombuffer(batch.column("score" if trust else "left_out")[i].as_py(), np.float32).astype(np.float64)
                runs = [unpacked_numbers(x.as_py()).view(np.int64) for x in batch.column("runs")[i].values]
                for some, part in whole_texts(whole.sizes, SCORED_AT_ONCE if trust else TOKENS_AT_ONCE):
                    own = Chunk(whole.numbers[part], whole.first[part], whole.taught[part], whole.sizes[some])
                    counts = [count[own.numbers], *(x[part] for x in runs)]
                    yield docs_[some], own, count, mix_contexts(own, model[own.numbers], counts, n, texts, trust)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((found for *_, found in in_place(batches, None)), np.zeros((WORDS_BACK + 1, TRUST_GATES, GAINS))).ravel()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["place", "tokens"])

    # All tasks learn at the same time, and Spark adds up what they found: the driver gets one row for each gain.
    gains = np.zeros((WORDS_BACK + 1) * TRUST_GATES * GAINS)
    for row in placed.mapInArrow(learn, "place bigint, tokens double").groupBy("place").agg(F.sum("tokens").alias("tokens")).collect():
        gains[row["place"]] = row["tokens"]
    trust = Trust(gains.reshape(WORDS_BACK + 1, TRUST_GATES, GAINS))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs_, own, count, mixed_ in in_place(batches, trust):
            starts = np.cumsum(own.sizes) - own.sizes
            base = np.log10((count + 1) / (n + v + 1))
            add = lambda values: pa.array(np.add.reduceat(values, starts))
            yield pa.RecordBatch.from_pydict({
                id_column: docs_.field("id"), trains: docs_.field("train"), "n_tokens": own.sizes, "n_known": add((count > 0).astype(np.int64)[own.numbers]),
                "train_tokens": np.full(len(own.sizes), n), "base_score": add(base[own.numbers]), "score": add(adapt_to_texts(own.numbers.astype(np.int64), own.sizes, mixed_)),
            })

    schema = with_fields(docs.select(id_column).schema, f"`{trains}` boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return placed.mapInArrow(add_up, schema)
