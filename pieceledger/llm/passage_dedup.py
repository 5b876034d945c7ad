"""Repeated passages, found by relative Lempel-Ziv parsing.

A *window* is ``WINDOW`` consecutive words of one text.  Every word of a window that
also starts earlier (in a text with a smaller id, or further up in the same text) is
a repetition and is removed.

All texts lie in blocks of some megabytes, and every block is indexed as a reference.
The index samples runs of ``SEED`` words such that every window holds a sampled one,
and equal windows hold the same one.  It knows the first place of each in all blocks.
A text is parsed greedily into factors: from a seed that stood somewhere earlier, the
factor follows the earlier text as far as the next seeds stand there at the same
distance.  Neighbouring seeds overlap, so a factor's words are all the same as those
of its reference.  A factor of ``WINDOW`` words or more is a repetition as a whole.

At the boundaries of factors a window may still be equal to one at another place
than the factor's reference.  There each window is looked up itself, again over all
blocks.  The first window of its kind is never inside a factor, so nothing is missed.

Both indexes are dealt out by hash over parts of about equal size.  A block sends each
run of words once, however often it has it, so a phrase that stands in every text costs
one entry per block.  Texts stay where they are stored; only hashes and places move.
Two different runs with the same 64-bit hash would count as equal.

Texts without an id come last.  Rows with the same id count as texts of their own, one
after the other.  A null text has no words, and texts shorter than a window stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pieceledger.llm.stored import stored_by
from pieceledger.llm.text_arrays import AS_WRITTEN, Words, joined_words, packed_numbers, range_hashes, slices, text_of, unpacked_numbers, words_of

WINDOW, SEED = 20, 11
#: Of so many neighbouring runs of SEED words the one with the smallest hash is sampled: as many as a window has, and fewer than a run has words.
CHOICE = WINDOW - SEED + 1
BLOCK_BYTES = 8_000_000
#: Text bytes for which an index has one part; it then holds about a million entries.
PART_BYTES = 30_000_000

_SENT = "part bigint, block bigint, keys binary, ids binary, places binary, again binary"
_PLACES = "block bigint, place binary, first_block binary, first_place binary"


class Samples(NamedTuple):
    """A block's words, the number of the text of each, which windows lie within one text, and the place and hash of each window's seed."""

    words: Words
    text: np.ndarray
    windows: np.ndarray
    seed: np.ndarray
    hashes: np.ndarray


def sample(texts: pa.Array) -> Samples:
    words = words_of(text_of(texts), AS_WRITTEN)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    count = max(0, len(text) - WINDOW + 1)
    at = np.arange(count + CHOICE - 1 if count else 0)
    hashes = range_hashes(words.hash, at, at + SEED)
    # The place is part of what is compared, so that the leftmost of equal runs is taken and found again.
    bits, step = np.uint64((1 << 20) - 1), 1 << 19
    seed = np.empty(count, np.int64)
    for begin in range(0, count, step):
        part = hashes[begin : begin + step + CHOICE - 1]
        part = (part & ~bits) | np.arange(len(part), dtype=np.uint64)
        reach = 1
        while reach < CHOICE:
            more = min(reach, CHOICE - reach)
            part = np.minimum(part[:-more], part[more:])
            reach += more
        seed[begin : begin + step] = begin + (part & bits).astype(np.int64)
    return Samples(words, text, text[:count] == text[WINDOW - 1 :], seed, hashes)


def _deal(block: int, hashes: np.ndarray, places: np.ndarray, ids: np.ndarray, part_bits: int) -> pa.RecordBatch:
    """A block's different hashes with the first place of each, one row for every part of the index that gets any."""
    keys, first, times = np.unique(hashes, return_index=True, return_counts=True)
    parts = keys >> np.uint64(64 - part_bits) if part_bits else np.zeros(len(keys), np.uint64)
    cuts = np.flatnonzero(parts[1:] != parts[:-1]) + 1
    begin = np.concatenate([[0], cuts]).astype(np.int64)[: len(keys)]
    pack = lambda values: pa.array([packed_numbers(x) for x in np.split(values, cuts)][: len(begin)], pa.binary())
    steps = np.diff(keys, prepend=np.uint64(0))
    steps[begin] = keys[begin]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[begin].astype(np.int64)), pa.array(np.full(len(begin), block)), pack(steps), pack(ids[first]), pack(places[first]), pack(times > 1)],
        names=["part", "block", "keys", "ids", "places", "again"],
    )


def _numbers(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [unpacked_numbers(x.as_py()) for x in column]


def _first_places(table: pa.Table) -> pa.Table:
    """Tell every block where those of its hashes that occur again stood first: in the text with the smallest id."""
    names = ["block", "place", "first_block", "first_place"]
    if table.column("part")[0].as_py() < 0:  # factors on their way back to their block
        return pa.table([table.column("block"), table.column("places"), table.column("again"), table.column("ids")], names=names)
    sent = [np.cumsum(x, dtype=np.uint64) for x in _numbers(table.column("keys"))]
    sizes = [len(x) for x in sent]
    keys, block = np.concatenate(sent), np.repeat(table.column("block").to_numpy(), sizes)
    ids, places, again = (np.concatenate(_numbers(table.column(name))).view(np.int64) for name in ("ids", "places", "again"))
    order = np.lexsort((block, ids, keys))
    new = np.append(True, keys[order][1:] != keys[order][:-1])
    first = np.empty(len(keys), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    repeated = np.bincount(first, 1 + again, len(keys))[first] > 1
    answers = [[], [], []]
    for begin, end in zip(np.cumsum(sizes) - sizes, np.cumsum(sizes)):
        mine = begin + np.flatnonzero(repeated[begin:end])
        for answer, values in zip(answers, (places[mine], block[first[mine]], places[first[mine]])):
            answer.append(packed_numbers(values))
    return pa.table([table.column("block"), *(pa.array(x, pa.binary()) for x in answers)], names=names)


def _answers(table: pa.Table) -> np.ndarray:
    """Place, first block and first place of all answers to one block, by place."""
    if not len(table):
        return np.zeros((3, 0), np.int64)
    found = np.stack([np.concatenate(_numbers(table.column(name))).view(np.int64) for name in ("place", "first_block", "first_place")])
    return found[:, np.argsort(found[0])]


def factors(seeds: np.ndarray, known: np.ndarray, first_block: np.ndarray, first_place: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches that follow an earlier text from seed to seed."""
    earlier = known & ((first_block != block) | (first_place != seeds))
    apart = first_place - seeds
    follows = np.zeros(len(seeds) + 1, bool)
    follows[1:-1] = earlier[1:] & earlier[:-1] & (first_block[1:] == first_block[:-1]) & (apart[1:] == apart[:-1]) & (np.diff(seeds) <= CHOICE)
    return seeds[earlier & ~follows[:-1]], seeds[earlier & ~follows[1:]] + SEED


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, n_words, kept (the words that stay, joined by single spaces) and removed (start and end of each removed stretch, in words) of every row.

    Ids are whole numbers.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    part_bits = (size // PART_BYTES).bit_length()
    source = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts by id in rows of BLOCK_BYTES, or a single longer text."""
        block, held, size = TaskContext.get().partitionId() << 33, [], 0

        def flush() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).sort_by("id").combine_chunks()
            row = lambda name: pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(name).combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array([block]), row("id"), row("text")], names=["block", "ids", "texts"])

        for part in slices(batches, "text"):
            held.append(part)
            size += int(text_of(part.column("text")).offsets[-1])
            if size >= BLOCK_BYTES:
                yield flush()
                block, held, size = block + 1, [], 0
        if held:
            yield flush()

    blocks = stored_by(source.mapInArrow(in_blocks, "block bigint, ids array<bigint>, texts array<string>"), "block", size // BLOCK_BYTES + 1, "text-blocks")

    def order_of(ids: pa.Array, texts: np.ndarray) -> np.ndarray:
        return pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy()[texts]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, texts in zip(*batch.columns):
                found = sample(texts.values)
                seeds = np.unique(found.seed[found.windows])
                yield _deal(block.as_py(), found.hashes[seeds], seeds, order_of(ids.values, found.text[seeds]), part_bits)

    def parse(own: pa.Table, answers: pa.Table) -> pa.Table:
        """The factors of a block's texts, and the windows at their boundaries."""
        block, ids, texts = own.column("block")[0].as_py(), own.column("ids")[0].values, own.column("texts")[0].values
        found, (place, first_block, first_place) = sample(texts), _answers(answers)
        seeds = np.unique(found.seed[found.windows])
        _, first, kind = np.unique(found.hashes[seeds], return_index=True, return_inverse=True)
        row = np.searchsorted(place, seeds[first])
        known = np.append(place, -1)[row] == seeds[first]
        row[~known] = 0
        reference = [np.append(x, 0)[row][kind] for x in (first_block, first_place)]
        start, end = factors(seeds, known[kind], *reference, block)
        long = end - start >= WINDOW
        start, end = start[long], end[long]
        inside = np.zeros(len(found.seed) + 1, np.int64)
        np.add.at(inside, start, 1)
        np.add.at(inside, end - WINDOW + 1, -1)
        sampled = np.zeros(len(found.hashes), bool)
        sampled[seeds[known[kind]]] = True
        windows = np.flatnonzero(found.windows & sampled[found.seed] & (np.cumsum(inside)[:-1] == 0))
        hashes = range_hashes(found.words.hash, windows, windows + WINDOW)
        later = np.ones(len(windows), bool)
        later[np.unique(hashes, return_index=True)[1]] = False
        start, end = np.append(start, windows[later]), np.append(end, windows[later] + WINDOW)
        sent = _deal(block, hashes, windows, order_of(ids, found.text[windows]), part_bits)
        here = pa.RecordBatch.from_arrays(
            [pa.array([-1 - block]), pa.array([block]), *(pa.array([x], pa.binary()) for x in (b"", packed_numbers(end), packed_numbers(start), packed_numbers(np.full(len(start), -1))))],
            names=sent.schema.names,
        )
        return pa.Table.from_batches([sent, here])

    def remove(own: pa.Table, answers: pa.Table) -> pa.Table:
        """Take factors and repeated windows out of a block's texts."""
        block, ids, texts = own.column("block")[0].as_py(), own.column("ids")[0].values, own.column("texts")[0].values
        text = text_of(texts)
        words = words_of(text, AS_WRITTEN)
        place, first_block, first_place = _answers(answers)
        factor = first_block == -1
        gone = factor | (first_block != block) | (first_place != place)
        change = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(change, place[gone], 1)
        np.add.at(change, np.where(factor, first_place, place + WINDOW)[gone], -1)
        removed = np.cumsum(change)[:-1] > 0
        own_text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        edge = np.append(True, own_text[1:] != own_text[:-1])[: len(removed)]
        begins = np.flatnonzero(removed & (edge | ~np.append(False, removed[:-1])[: len(removed)]))
        ends = np.flatnonzero(removed & np.append(edge[1:] | ~removed[1:], True)[: len(removed)]) + 1
        spans = pa.StructArray.from_arrays([pa.array(x - words.first[own_text[begins]]) for x in (begins, ends)], names=["start", "end"])
        offsets = pa.array(np.searchsorted(begins, words.first).astype(np.int32))
        return pa.table({id_column: ids, "n_words": np.diff(words.first), "kept": joined_words(text, words, ~removed), "removed": pa.ListArray.from_arrays(offsets, spans)})

    def by_block(sent: DataFrame):
        return sent.groupBy("part").applyInArrow(_first_places, _PLACES).groupBy("block")

    own = blocks.groupBy("block")
    parsed = own.cogroup(by_block(blocks.mapInArrow(index, _SENT))).applyInArrow(parse, _SENT)
    kept = own.cogroup(by_block(parsed)).applyInArrow(remove, f"`{id_column}` bigint, n_words bigint, kept string, removed array<struct<start: bigint, end: bigint>>")
    return kept.withColumn(id_column, F.col(id_column).cast(docs.schema[id_column].dataType))
