"""Words of whole Arrow text columns, found and hashed with NumPy array operations.

A word is a maximal run of word bytes in the UTF-8 text.  No Python object is
made per word, so a task handles tens of megabytes of text a second.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLICE_BYTES = 1_000_000

# An odd multiplier has an inverse modulo 2**64, so a word's hash can be cut
# out of running sums over the whole text.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Text(NamedTuple):
    """UTF-8 bytes of several texts, one after the other; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges and 64-bit hashes of all words, and for text i its words first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def _table(keep: np.ndarray) -> np.ndarray:
    """For each byte its lower-case form (A to Z only), or 0 where it separates words."""
    low = np.arange(256, dtype=np.uint8)
    low[65:91] += 32
    low[~keep] = 0
    return low


_BYTES = np.arange(256)
#: Letters, digits and every non-ASCII character.
ALPHANUMERIC = _table((_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES < 58)) | ((_BYTES >= 65) & (_BYTES < 91)) | ((_BYTES >= 97) & (_BYTES < 123)))
#: Everything but space and the control characters from tab to carriage return.
NON_SPACE = _table(~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)) | (_BYTES == 0)))
NON_SPACE[0] = 255  # a NUL is an ordinary character; 255 never occurs in UTF-8
#: The same words with their letters as they are written.
AS_WRITTEN = np.where((NON_SPACE != 0) & (_BYTES != 0), _BYTES, NON_SPACE).astype(np.uint8)


def text_of(column: pa.Array | pa.ChunkedArray) -> Text:
    """The column's bytes without copies of single values; null counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Text(raw[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], text_column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or a single longer row."""
    for batch in batches:
        offsets = text_of(batch.column(text_column)).offsets
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each range; equal ranges hash alike wherever they lie."""
    power, inverse = _powers(1 << max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[: len(values)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start])


def words_of(text: Text, table: np.ndarray = ALPHANUMERIC) -> Words:
    """All words of the texts, in order."""
    low = table[text.data]
    inside = np.zeros(len(low) + 2, bool)
    inside[1:-1] = low != 0
    edge = np.zeros(len(low) + 1, bool)
    edge[text.offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(start, end, range_hashes(low, start, end), np.searchsorted(start, text.offsets))


def joined_words(text: Text, words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's words for which ``keep`` holds, joined by one space."""
    kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
    start, end = words.start[keep], words.end[keep]
    spaced = np.ones(len(start), bool)
    spaced[kept[:-1][kept[:-1] < kept[1:]]] = False
    size = end - start + spaced
    ends = np.cumsum(size)
    out = text.data[np.arange(int(size.sum())) + np.repeat(end - ends, size)]
    out[(ends - size)[spaced]] = 32
    offsets = np.concatenate([[0], ends])[kept].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def packed_numbers(values: np.ndarray) -> bytes:
    """Whole numbers, all lowest bytes first, so that the empty high bytes take no room."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).reshape(-1))


def unpacked_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)
