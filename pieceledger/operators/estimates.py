"""Cheap estimates and graph grouping over active deals.

Distinct counts are taken from deals reduced to their distinct ids, medians use
the Greenwald-Khanna sketch behind ``percentile_approx``, and set overlap
uses MinHash signatures with banded candidate search.  All of them are
ordinary aggregations, merged map-side before each shuffle, so a client or
piece holding a large share of the rows costs map-side work only.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pieceledger.config import SUM_TYPE
from pieceledger.operators.reports import salted_self_join
from pieceledger.session import checkpoint_root

# Rank accuracy of percentile_approx: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 100_000


def approx_distinct_counts_per_piece(active: DataFrame) -> DataFrame:
    """Clients and providers of every piece.

    Most pieces have a handful of holders, where a sketch costs more than the
    holders themselves and can be off by one in ten.  Deals are reduced to their
    holders map-side, and those are counted.
    """
    held = active.groupBy("piece_cid", "client", "provider").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("piece_size").cast(SUM_TYPE)).alias("s")
    )
    return held.groupBy("piece_cid").agg(
        F.sum("n").alias("num_deals"),
        F.sum("s").cast(SUM_TYPE).alias("total_piece_size"),
        F.count_distinct("client").cast("double").alias("est_clients"),
        F.count_distinct("provider").cast("double").alias("est_providers"),
    )


def approx_distinct_pieces_per_client(active: DataFrame) -> DataFrame:
    """Pieces of every client, counted after deals are reduced to (client, piece) map-side."""
    held = active.groupBy("client", "piece_cid").agg(F.count(F.lit(1)).alias("n"))
    return held.groupBy("client").agg(F.sum("n").alias("active_deals"), F.count(F.lit(1)).cast("double").alias("est_pieces"))


def approx_deal_duration_median(active: DataFrame) -> DataFrame:
    duration = F.col("end_epoch").cast("long") - F.col("start_epoch").cast("long")
    return active.groupBy("provider").agg(
        F.count(F.lit(1)).alias("active_deals"),
        F.percentile_approx(duration, 0.5, PERCENTILE_ACCURACY).cast("long").alias("est_median_duration"),
    )


def top_pieces_by_copies(active: DataFrame, phi: float = 0.001) -> DataFrame:
    """Pieces holding at least ``phi`` of all active deals, with their deal counts.

    The per-piece counts are a partial-then-final hash aggregation; the only
    value brought to the driver is the total N.  Counting exactly keeps every
    reported value inside any error band a sketch would be allowed.
    """
    counts = active.groupBy("piece_cid").agg(F.count(F.lit(1)).alias("est_deals"))
    total = active.agg(F.count(F.lit(1))).first()[0] or 0
    return counts.filter(F.col("est_deals") >= F.lit(float(phi) * total))


# MinHash: SIGNATURE hash functions h_i(x) = (a_i * x + b_i) mod PRIME over a
# 31-bit fingerprint x of the piece id.  The first BANDS * ROWS components
# form the candidate bands; two clients become candidates when all ROWS
# values of some band agree.  With J = 0.5 a pair is missed with probability
# (1 - 0.5^3)^64 < 2e-4; the estimate's standard error at J = 0.5 is 0.028.
SIGNATURE = 320
BANDS = 64
ROWS = 3
PRIME = 2_147_483_647
REPORT_FROM = 0.4


def _hash_coefficients(count: int, seed: int = 17) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [(rng.randrange(1, PRIME), rng.randrange(0, PRIME)) for _ in range(count)]


def minhash_signatures(sets: DataFrame, key: str, member: str) -> DataFrame:
    """(key, signature array) for distinct (key, member) rows.

    Each row is expanded into SIGNATURE hash values and reduced to the
    minimum per (key, index) by a partial aggregation in the same stage, so
    a key with many members never gathers them in one place.
    """
    coeffs = _hash_coefficients(SIGNATURE)
    a = F.array(*[F.lit(x).cast("long") for x, _ in coeffs])
    b = F.array(*[F.lit(y).cast("long") for _, y in coeffs])
    x = F.pmod(F.xxhash64(F.col(member)), F.lit(PRIME)).cast("long")
    hashed = sets.select(
        key,
        F.posexplode(F.zip_with(a, b, lambda ai, bi: F.pmod(ai * x + bi, F.lit(PRIME)))).alias("i", "h"),
    )
    mins = hashed.groupBy(key, "i").agg(F.min("h").alias("h"))
    # One row per key of SIGNATURE small values, put in index order.
    return mins.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "h"))), lambda s: s["h"]).alias("sig")
    )


def approx_client_overlap(active: DataFrame) -> DataFrame:
    """Client pairs whose piece sets are nearly equal, with estimated Jaccard similarity."""
    pairs_in = active.select("client", "piece_cid").distinct()
    sigs = minhash_signatures(pairs_in, "client", "piece_cid")
    bands = sigs.select(
        "client",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda j: F.slice("sig", j * ROWS + 1, ROWS))
        ).alias("band", "values"),
    ).select("client", "band", F.xxhash64("values").alias("bucket"))
    # Clients with equal band values meet in one bucket; a crowded bucket
    # (many near-identical clients) is split by the salted join.
    candidates = (
        salted_self_join(bands, ["band", "bucket"], [("client", "client1")], [("client", "client2")], "client", "client")
        .filter(F.col("client1") < F.col("client2"))
        .select("client1", "client2")
        .distinct()
    )
    s1 = sigs.select(F.col("client").alias("client1"), F.col("sig").alias("s1"))
    s2 = sigs.select(F.col("client").alias("client2"), F.col("sig").alias("s2"))
    scored = candidates.join(s1, "client1").join(s2, "client2")
    agree = F.aggregate(
        F.zip_with("s1", "s2", lambda p, q: F.when(p == q, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v
    )
    est = (agree.cast("double") / F.lit(float(SIGNATURE))).alias("est_similarity")
    return scored.select("client1", "client2", est).filter(F.col("est_similarity") >= REPORT_FROM)


def share_components(active: DataFrame) -> DataFrame:
    """Connected components of clients linked by a common actively stored piece.

    The graph is kept bipartite (client - piece), so no pair of clients is
    ever emitted.  Each round gives every piece the smallest label among its
    clients and every client the smallest label among its pieces, then lets
    every client jump to its label's own label (pointer jumping), which
    halves long chains, so the rounds grow with the logarithm of the
    component diameter.  Labels only decrease; the loop stops when a round
    changes none.  Each round's labels are checkpointed to cut the lineage.
    """
    checkpoint_root(active.sparkSession)
    nodes = active.select("client").distinct()
    cp = active.select("client", "piece_cid").distinct()
    shared = cp.groupBy("piece_cid").agg(F.count(F.lit(1)).alias("_k")).filter("_k > 1").select("piece_cid")
    edges = cp.join(shared, "piece_cid").checkpoint()
    labels = edges.select("client").distinct().withColumn("label", F.col("client")).checkpoint()
    while True:
        piece_label = edges.join(labels, "client").groupBy("piece_cid").agg(F.min("label").alias("label"))
        spread = (
            edges.join(piece_label, "piece_cid")
            .groupBy("client")
            .agg(F.min("label").alias("label"))
        )
        parent = spread.select(F.col("client").alias("label"), F.col("label").alias("_grand"))
        jumped = spread.join(parent, "label", "left").select(
            "client", F.least("label", F.coalesce("_grand", "label")).alias("label")
        )
        new = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "client")
            .select("client", F.least("label", "_old").alias("label"), "_old")
            .checkpoint()
        )
        changed = new.filter(F.col("label") != F.col("_old")).count()
        labels = new.select("client", "label")
        if changed == 0:
            break
    member = nodes.join(labels, "client", "left").select(
        "client", F.coalesce(F.col("label"), F.col("client")).alias("component")
    )
    sizes = member.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return member.join(sizes, "component").select("client", "component", "component_size")
