"""Packing documents into training sequences along a space-filling curve.

The tokens of a document are hashed into a vector, which a fixed random
projection takes to a few dimensions.  Documents are range-sorted by the
Hilbert key of that point, so neighbours along the curve have similar text.
Laid end to end in this order they are cut into sequences of full length; only
the very last sequence can be shorter.

Equal documents have equal keys.  So that they do not end up side by side, the
curve is walked several times: first with one copy of every document, then with
the second copies, and so on.

Only ids, keys and lengths are sorted.  The start of every range in the overall
order comes from one total per range, the only data the driver sees.  A null
text counts as empty and consists of the end token; repeated rows are packed as
often as they occur; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pieceledger.llm.stored import stored, with_fields
from pieceledger.llm.text_arrays import slices
from pieceledger.llm.word_tokens import shared_tokenizer

SEQUENCE_LENGTH = 4096
END_TOKEN = 2
#: Size of the hashed document vectors, dimensions of the curve, and bits of each coordinate.
HASHED_SIZE = 4096
DIMENSIONS = 4
COORDINATE_BITS = 15


def hilbert_keys(points: np.ndarray, bits: int = COORDINATE_BITS) -> np.ndarray:
    """Place of each point (rows of whole coordinates below 2**bits) along the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    # From coordinates to the curve's transposed index: undo the reflections and rotations from the top bit down.
    for shift in range(bits - 1, 0, -1):
        bit, low = 1 << shift, (1 << shift) - 1
        for d in range(dims):
            reflect = (x[d] & bit) != 0
            swap = np.where(reflect, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(reflect, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << shift), (1 << shift) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for d in range(dims):
            key = (key << 1) | ((x[d] >> shift) & 1)
    return key


def curve_places(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hilbert keys of token sequences; every sequence has at least one token."""
    directions = np.random.default_rng(0).standard_normal((HASHED_SIZE, DIMENSIONS)).astype(np.float32)
    bucket = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(20)
    sums = np.stack([np.add.reduceat(directions[:, d][bucket], offsets[:-1]) for d in range(DIMENSIONS)], axis=1)
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return hilbert_keys(np.clip((sums + 1) / 2 * (1 << COORDINATE_BITS), 0, (1 << COORDINATE_BITS) - 1))


def tokenize(docs: DataFrame, tokenizer_path: str, id_column: str, text_column: str) -> DataFrame:
    """id, row (unique), tokens (binary, unsigned 16 or 32 bits each), n, key."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        row = TaskContext.get().partitionId() << 33
        for part in slices(batches, "text"):
            found, cuts = tokenizer.encode(part.column("text").to_pylist())
            ids = np.insert(found, cuts[1:], END_TOKEN)
            offsets = cuts + np.arange(len(cuts))
            raw = ids.astype("<u2" if tokenizer.narrow else "<u4")
            tokens = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer((offsets * raw.itemsize).astype(np.int64)), pa.py_buffer(raw)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(row + np.arange(len(part))), tokens, pa.array(np.diff(offsets)), pa.array(curve_places(ids, offsets))],
                names=["id", "row", "tokens", "n", "key"],
            )
            row += len(part)

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(encode, with_fields(source.select("id").schema, "row bigint, tokens binary, n bigint, key bigint"))


def _number_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows with the same key stand before each row of its range."""
    last, seen, part = None, 0, TaskContext.get().partitionId()
    for batch in batches:
        key = batch.column("key").to_numpy()
        if not len(key):
            continue
        new = np.append(key[0] != last, key[1:] != key[:-1])
        place = np.arange(len(key))
        copy = place - np.maximum.accumulate(np.where(new, place, 0))
        if not new[0]:
            copy[: int(np.argmax(new)) or len(key) if new.any() else len(key)] += seen
        last, seen = key[-1], int(copy[-1]) + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(copy), pa.array(np.full(len(key), part, np.int32))], names=["row", "key", "n", "copy", "part"])


def _with_copies(rows: DataFrame) -> DataFrame:
    """``rows`` (row, key, n) and ``copy``: 0 for the first row of each key, 1 for the second and so on.

    A key with very many rows lies in several ranges; the driver sees one line per
    range and tells each how many rows of its first key stand before it.
    """
    along = rows.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    numbered = stored(along.mapInArrow(_number_copies, "row bigint, key bigint, n bigint, copy bigint, part int"), "document-copies")
    ends = numbered.groupBy("part").agg(F.min("key").alias("first"), F.max(F.struct("key", "copy")).alias("last")).orderBy("part").collect()
    before, key, seen = [], None, 0
    for r in ends:
        carried = seen if r["first"] == key else 0
        before.append((r["part"], r["first"], carried))
        key, seen = r["last"]["key"], r["last"]["copy"] + 1 + (carried if r["last"]["key"] == r["first"] else 0)
    before = F.broadcast(rows.sparkSession.createDataFrame(before, "part int, first bigint, carried bigint"))  # one row per range
    return numbered.join(before, "part").select("row", "key", "n", (F.col("copy") + F.when(F.col("key") == F.col("first"), F.col("carried")).otherwise(0)).alias("copy"))


def _running_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The start of each row within its range, in the order of the rows."""
    at, part = 0, TaskContext.get().partitionId()
    for batch in batches:
        n = batch.column("n").to_numpy()
        ends = at + np.cumsum(n)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(ends - n), pa.array(n), pa.array(np.full(len(n), part, np.int32))], names=["row", "begin", "n", "part"])
        at = int(ends[-1]) if len(n) else at


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: id, start (tokens of the document before it), ids (binary, unsigned 32 bits each), doc_tokens, sequence_id, offset."""
    spark = docs.sparkSession
    tokens = stored(tokenize(docs, tokenizer_path, id_column, text_column), "document-tokens")
    along = _with_copies(tokens.select("row", "key", "n")).repartitionByRange("copy", "key", "row").sortWithinPartitions("copy", "key", "row")
    placed = stored(along.mapInArrow(_running_starts, "row bigint, begin bigint, n bigint, part int"), "curve-order")

    totals = sorted((r["part"], r["n"]) for r in placed.groupBy("part").agg(F.sum("n").alias("n")).collect())
    before, bases = 0, []
    for part, n in totals:
        bases.append((part, before))
        before += n
    bases = F.broadcast(spark.createDataFrame(bases, "part int, base bigint"))  # one row per range
    starts = placed.join(bases, "part").select("row", (F.col("base") + F.col("begin")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, at = batch.column("n").to_numpy(), batch.column("at").to_numpy()
            pieces = (at + n - 1) // length - at // length + 1
            row = np.repeat(np.arange(len(n)), pieces)
            place = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[row] // length + place
            begin, end = np.maximum(sequence * length, at[row]), np.minimum((sequence + 1) * length, at[row] + n[row])
            texts = batch.column("tokens").to_pylist()
            ids = [
                np.frombuffer(texts[r], "<u2" if len(texts[r]) == 2 * n[r] else "<u4")[a:b].astype("<u4").tobytes()
                for r, a, b in zip(row.tolist(), (begin - at[row]).tolist(), (end - at[row]).tolist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(begin - at[row]), pa.array(ids, pa.binary()), pa.array(n[row]), pa.array(sequence), pa.array(begin - sequence * length)],
                names=[id_column, "start", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    schema = with_fields(docs.select(id_column).schema, "start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
    return tokens.join(starts, "row").select("id", "n", "at", "tokens").mapInArrow(cut, schema)
