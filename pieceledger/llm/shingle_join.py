"""Near-duplicate texts: a Jaccard join on word shingles with MinHash bands.

A text is the set of its runs of five words.  Texts with the same set are one
class from the start.  The MinHash signature of a set is cut into sequences of
bytes.  Two sets meet where one of their sequences begins alike.  Matching whole
sequences would find only the closest pairs, so the prefix is as short as pairs at
the similarity threshold need to be found with the target recall.

Sets below a common prefix are compared by their whole signatures, which drops
chance matches, and form candidate groups.  In each group the shingle sets
themselves are compared, every pair of them, so the result is exact.  Crowded
prefixes and groups are cut into blocks that meet pair by pair in separate
tasks.  No pair is ever written: tasks return counts and links to a leader.

Texts of fewer than five words have one shingle, the whole text.  Texts without
any word (null ones too) are alone in their class, with no link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pieceledger.llm.components import connected_components, local_components
from pieceledger.llm.key_filter import likely_partners
from pieceledger.llm.stored import stored, with_fields
from pieceledger.llm.text_arrays import mixed, slices, text_of, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sequences of a signature, and hash values (one byte each) in a sequence.
TREES = 20
DEPTH = 8
TARGET_RECALL = 0.999
#: Pairs whose signatures agree in a smaller share are not compared further.  For a
#: pair at the threshold the share varies by 0.03, so it falls this low once in 10**8 times.
SIGNATURE_SHARE = SIMILARITY - 0.18
#: Members of one block of a crowded prefix or group.
BLOCK = 512


def prefix_length(similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> int:
    """The longest prefix at which some sequence matches a pair of this similarity with the given recall."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different shingle hashes of every text, and their offsets."""
    words = words_of(text_of(column))
    count = np.diff(words.first)
    n = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(n)), n)
    start = np.repeat(words.first[:-1], n) + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    last = words.first[1:][owner] - 1
    hashes = np.zeros(len(owner), np.uint64)
    for k in range(size):
        inside = start + k <= last
        hashes = np.where(inside, mixed(hashes * np.uint64(31) + words.hash[np.minimum(start + k, last)] + np.uint64(k)), hashes)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(n) + 1))


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of TREES * DEPTH bytes per set: the low byte of the least value under each hash function."""
    rng = np.random.default_rng(5)
    factors = rng.integers(1, 1 << 62, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(offsets) - 1, len(factors)), np.uint8)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        starts = offsets[filled]
        for k, factor in enumerate(factors):
            least = np.minimum.reduceat(hashes * factor, starts)
            out[filled, k] = mixed(least) & np.uint64(255)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, row_key, number of shingles, a hash of the whole set, and its signature."""
    for part in slices(batches, "text"):
        hashes, offsets = shingle_sets(part.column("text"))
        sums = np.concatenate([[0], np.cumsum(mixed(hashes ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)]).astype(np.uint64)
        sizes = np.diff(offsets)
        set_hash = mixed(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64)).view(np.int64)
        rows = signatures(hashes, offsets)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), part.column("row_key"), pa.array(sizes), pa.array(set_hash), pa.array([r.tobytes() for r in rows], pa.binary())],
            names=["id", "row_key", "shingles", "set", "signature"],
        )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 4_096) -> Iterator[pa.Table]:
    """Join batches sorted by ``key`` so that no group is cut, in tables of about ``rows`` rows or one larger group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            keys = batch.column(key).to_numpy()
            if sum(map(len, held)) >= rows:
                last = held[-1].column(key)[-1].as_py()
                end = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
                held.append(batch.slice(0, end))
                batch = batch.slice(end)
                if len(batch):
                    yield pa.Table.from_batches(held)
                    held = []
                continue
            held.append(batch.slice(0, rows))
            batch = batch.slice(rows)
    if held:
        yield pa.Table.from_batches(held)


def in_blocks(members: DataFrame, group: str, count: str) -> DataFrame:
    """Deal the members of crowded groups into blocks; ``meeting`` names each pair of blocks, and a block meets itself."""
    blocks = F.ceil(F.col(count) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set"), blocks).cast("int")
    other = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return other.withColumn("meeting", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))).withColumn("itself", F.col("own") == F.col("other"))


def _group_bounds(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, np.int64)


def _link_by_signature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) from each set to the leader of the similar signatures it meets."""
    for table in whole_groups(batches, "meeting"):
        keys, sets = table.column("meeting").to_numpy(), table.column("set").to_numpy()
        rows = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(keys), -1)
        bounds = _group_bounds(keys)
        last = np.repeat(bounds[1:], np.diff(bounds))
        at, pairs = np.arange(len(keys)), []
        for shift in range(1, int(np.diff(bounds).max())):
            at = at[at + shift < last[at]]
            same = (rows[at] == rows[at + shift]).mean(axis=1) >= SIGNATURE_SHARE
            pairs.append((at[same], at[same] + shift))
        if pairs:
            a, b = (np.concatenate(x) for x in zip(*pairs))
            leader = local_components(len(keys), a, b)
            led = leader != np.arange(len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(sets[led]), pa.array(sets[leader[led]])], names=["a", "b"])


def _compare_sets(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each set the documents it is similar to in this meeting, and the leader of its similar sets."""
        for table in whole_groups(batches, "meeting", 256):
            keys, sets = table.column("meeting").to_numpy(), table.column("set").to_numpy()
            own, docs, itself = (table.column(c).to_numpy() for c in ("own", "docs", "itself"))
            shingles = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
            links, leader = np.zeros(len(keys), np.int64), np.arange(len(keys))
            bounds = _group_bounds(keys)
            for lo, hi in zip(bounds, bounds[1:]):
                if hi - lo < 2:
                    continue
                near = jaccard(shingles[lo:hi]) >= similarity
                np.fill_diagonal(near, False)
                if not itself[lo]:  # pairs inside a block are counted where the block meets itself
                    near &= own[lo:hi, None] != own[None, lo:hi]
                links[lo:hi] = near @ docs[lo:hi]
                leader[lo:hi] = lo + local_components(hi - lo, *np.nonzero(near))
            yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(links), pa.array(sets[leader])], names=["set", "links", "leader"])

    return compare


def jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Similarity of every two sets; each set has different values, none is empty."""
    sizes = np.array([len(x) for x in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        similar = shared / (sizes.sum() - shared)
        return np.array([[1.0, similar], [similar, 1.0]])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, repeated = np.repeat(np.arange(len(sets)), sizes), count > 1
    column = (np.cumsum(repeated) - 1)[value]
    keep = repeated[value]
    row, column = row[keep], column[keep]
    shared, width = np.zeros((len(sets), len(sets)), np.float32), max(1, 16_000_000 // len(sets))
    for at in range(0, int(repeated.sum()), width):  # the table of sets by shingles is built piece by piece
        part = (column >= at) & (column < at + width)
        holds = np.zeros((len(sets), min(width, int(repeated.sum()) - at)), np.float32)
        holds[row[part], column[part] - at] = 1
        shared += holds @ holds.T
    np.fill_diagonal(shared, sizes)
    return shared / (sizes[:, None] + sizes[None, :] - shared.astype(np.float64))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        hashes, offsets = shingle_sets(part.column("text"))
        found = [hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([part.column("row_key"), pa.array(found, pa.binary())], names=["row_key", "hashes"])


def find_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, class_id (the smallest id of its class), links (documents at least this similar), row_key, kept.

    A class holds all documents connected by links.  Repeated rows link to each
    other like any other copies.  One text of each class is ``kept``, under its
    smallest id; ``row_key`` (xxhash64 of id and text) tells texts with the same id apart.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("row_key", F.xxhash64("id", "text"))
    described = source.mapInArrow(_describe, with_fields(source.select("id", "row_key").schema, "shingles bigint, `set` bigint, signature binary"))
    described = stored(described, "text-signatures")
    rows = described.select("id", "row_key", "shingles", "set")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key")).alias("first")
    sets = stored(
        described.filter("shingles > 0").groupBy("set")
        .agg(F.count("*").alias("docs"), first, F.min("row_key").alias("row_key"), F.min("signature").alias("signature")),
        "text-sets",
    )

    length = prefix_length(similarity)
    prefixes = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(t, F.substring("signature", t * DEPTH + 1, F.lit(length))))
    paths = sets.select("set", F.explode(prefixes).alias("prefix"))
    crowded = paths.groupBy("prefix").count().filter("count > 1")
    members = in_blocks(paths.join(crowded, "prefix"), "prefix", "count").select("set", "meeting").join(sets.select("set", "signature"), "set")
    links = members.repartition("meeting").sortWithinPartitions("meeting", "set").mapInArrow(_link_by_signature, "a bigint, b bigint")
    groups = connected_components(links)

    sizes = groups.groupBy("component").count()
    chosen = stored(groups.join(sizes, "component").join(sets.select(F.col("set").alias("node"), "row_key", "docs"), "node"), "candidate-groups")
    # An inner join stays behind the filter; a semi join would be pushed before it and shuffle every text.
    texts = likely_partners(source.select("row_key", "text"), chosen, "row_key").join(chosen.select("row_key"), "row_key")
    hashed = texts.mapInArrow(_shingles, "row_key bigint, hashes binary").dropDuplicates(["row_key"])
    meetings = in_blocks(chosen.withColumnRenamed("node", "set").join(hashed, "row_key"), "component", "count")
    compared = stored(
        meetings.select("meeting", "set", "own", "itself", "docs", "hashes").repartition("meeting").sortWithinPartitions("meeting", "set")
        .mapInArrow(_compare_sets(similarity), "`set` bigint, links bigint, leader bigint"),
        "compared-texts",
    )
    classes = connected_components(compared.filter("`set` <> leader").select(F.col("set").alias("a"), F.col("leader").alias("b")))
    smallest = classes.join(sets.select(F.col("set").alias("node"), "first"), "node").groupBy("component").agg(F.min("first").alias("class_first"))
    linked = (
        classes.join(smallest, "component").select(F.col("node").alias("set"), "class_first")
        .join(compared.groupBy("set").agg(F.sum("links").alias("links")), "set")
    )
    by_set = sets.select("set", "docs", "first").join(linked, "set", "left").select(
        "set", F.coalesce("class_first", "first").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("docs") - 1).alias("links"),
    )
    in_class = F.col("shingles") > 0
    return rows.join(by_set, (rows["set"] == by_set["set"]) & in_class, "left").select(
        F.col("id").alias(id_column), F.when(in_class, F.col("first.id")).otherwise(F.col("id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"), "row_key",
        (~in_class | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("row_key") == F.col("first.row_key")))).alias("kept"),
    )
