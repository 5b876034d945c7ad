"""Nearest neighbours by multi-index hashing.

A rotation learned from a bounded sample turns vectors into binary codes whose
bits split the data evenly and lose little.  Codes are cut into substrings, and
every block of candidates indexes each substring.  By the pigeonhole principle
a code within Hamming distance r of a query agrees with it up to r // m bits in
at least one of the m substrings, so looking up the substring values that near
finds every code within the radius.  The codes found are re-ranked by the
inner product of the original vectors in double precision.

Vectors that are null, all zero, of another length, or hold null or non-finite
components take no part.  A radius that finds too few candidates in a block is
widened there until it holds enough.  Queries and candidates meet block by
block, so no task depends on how many vectors are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pieceledger.llm.stored import stored

#: Vectors that the rotation and the radius are learned from.
SAMPLE_SIZE = 4_000
#: Code bits for each dimension of the vectors (several rotations side by side), and bits of a substring.
ROTATIONS = 4
SUBSTRING_BITS = 16
#: Share of true neighbours of the sample that the learned radius must reach.
RADIUS_RECALL = 0.985
CANDIDATE_BLOCK = 8_192
QUERY_BLOCK = 1_024


class Coder(NamedTuple):
    """Codes are the signs of (v - mean) @ rotation; radius is the Hamming distance to search."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.mean) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """An orthogonal rotation that brings the centred sample close to the corners of the cube."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
        rotation = u @ v
    return rotation


def learn_coder(sample: np.ndarray, k: int) -> Coder:
    """Rotations from the whole sample, and the radius that holds the nearest vectors of its first rows."""
    mean = sample.mean(axis=0)
    width = -(-sample.shape[1] * ROTATIONS // SUBSTRING_BITS) * SUBSTRING_BITS
    rotation = np.concatenate([learn_rotation(sample - mean, seed) for seed in range(ROTATIONS + 1)], axis=1)[:, :width]
    coder = Coder(mean, rotation, width)
    queries = sample[:500]
    near = queries @ sample.T
    np.fill_diagonal(near, -np.inf)
    # A sample is thinner than the whole table, so its few nearest stand for the table's k nearest.
    best = np.argsort(-near, axis=1)[:, : max(1, min(k // 4, len(sample) - 1))]
    codes = coder.codes(sample)
    apart = np.bitwise_count(codes[: len(queries), None, :] ^ codes[best]).sum(axis=2, dtype=np.int64)
    return coder._replace(radius=int(np.quantile(apart, RADIUS_RECALL)))


class BlockIndex:
    """For each substring the different values of a block, and the rows that hold each value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.parts = []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            values, first = np.unique(part[order], return_index=True)
            self.parts.append((values, order, np.append(first, len(order))))

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code is within the radius of the query's."""
        per_part = radius // len(self.parts)
        found = np.zeros(len(self.codes), bool)
        for (values, order, first), value in zip(self.parts, query):
            near = np.bitwise_count(values ^ value) <= per_part
            found[order[np.repeat(near, np.diff(first))]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ query).sum(axis=1, dtype=np.int64) <= radius]

    def at_least(self, query: np.ndarray, radius: int, count: int) -> np.ndarray:
        """As ``within``, with the radius widened until it holds ``count`` rows or the whole block."""
        count = min(count, len(self.codes))
        while len(rows := self.within(query, radius)) < count:
            radius += self.codes.shape[1]
        return rows


def usable(vector: Column, size: int) -> Column:
    """Whether a vector can take part."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(vectors: DataFrame, size: int, rows: int, name: str) -> DataFrame:
    """Vectors packed into rows of up to ``rows`` vectors each: a unique number, the ids and the components."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, parts = TaskContext.get().partitionId() << 33, [], []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([np.concatenate(ids).tobytes()], pa.binary()), pa.array([np.concatenate(parts).tobytes()], pa.binary())], names=[name, f"{name}_ids", f"{name}_vectors"])

        held = 0
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                if held + len(part) > rows:
                    yield block()
                    number, ids, parts, held = number + 1, [], [], 0
                ids.append(part.column("id").to_numpy())
                parts.append(part.column("vector").flatten().to_numpy().astype(np.float64))
                held += len(part)
        if held:
            yield block()

    return stored(vectors.mapInArrow(pack, f"{name} bigint, {name}_ids binary, {name}_vectors binary"), f"{name}-blocks")


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """For each query the k candidates of largest inner product: query_id, rank (from 1), id, score.

    Every row but the query's own id is a candidate.  Ids are whole numbers;
    rows without one take no part.  Ties go to the smaller id.
    """
    spark = vectors.sparkSession
    all_ = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asked"))
    sizes = all_.filter("vector is not null and size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    result = f"query_id bigint, rank int, {id_column} bigint, score double"
    if common is None:
        return spark.createDataFrame([], result)
    size = common["size"]
    good = all_.filter(F.col("id").isNotNull() & usable(F.col("vector"), size))
    # The end of the sample is found by ids alone, so no task sends more than a few vectors to the driver.
    place = F.struct(F.xxhash64("id").alias("place"), "id")
    end = good.select(place.alias("at")).orderBy("at").limit(SAMPLE_SIZE).agg(F.max("at").alias("at")).select("at.*").first()
    if end["id"] is None:
        return spark.createDataFrame([], result)
    sample = good.filter(place <= F.struct(F.lit(end["place"]).cast("long"), F.lit(end["id"]).cast("long"))).select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_SIZE).collect()
    if len(sample) < 2:
        return spark.createDataFrame([], result)
    coder = learn_coder(np.array([r["vector"] for r in sample], np.float64), k)

    candidates = _blocks(good, size, CANDIDATE_BLOCK, "candidate")
    queries = _blocks(good.filter("asked"), size, QUERY_BLOCK, "query")
    # Each block of queries visits every block of candidates.  The hint lets every task read its own
    # part of both, so blocks are neither copied for their visits nor gathered on the driver.
    visits = candidates.repartition("candidate").hint("shuffle_replicate_nl").crossJoin(queries.drop("query"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = ids = matrix = index = None
        for batch in batches:
            for r in range(len(batch)):
                if batch.column("candidate")[r].as_py() != number:  # the visits to a block follow each other
                    number = batch.column("candidate")[r].as_py()
                    ids = np.frombuffer(batch.column("candidate_ids")[r].as_py(), np.int64)
                    matrix = np.frombuffer(batch.column("candidate_vectors")[r].as_py(), np.float64).reshape(-1, size)
                    index = BlockIndex(coder.codes(matrix))
                asked = np.frombuffer(batch.column("query_ids")[r].as_buffer(), np.int64)
                wanted, found = np.frombuffer(batch.column("query_vectors")[r].as_buffer(), np.float64).reshape(-1, size), []
                for query, vector, code in zip(asked, wanted, coder.codes(wanted)):
                    rows = index.at_least(code, coder.radius, k + 1)
                    rows = rows[ids[rows] != query]
                    scores = matrix[rows] @ vector
                    best = np.lexsort((ids[rows], -scores))[:k]
                    found.append((np.full(len(best), query), ids[rows[best]], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", id_column, "score"])

    near = visits.mapInArrow(search, f"query_id bigint, {id_column} bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
