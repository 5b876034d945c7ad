"""The duplicate-content reports.

All three start from active deals and aggregate on piece, provider or client.
Sums are widened to decimal(38,0) so they stay exact past 2^63, and every
aggregation first combines rows map-side, so a piece or client holding a
large share of all deals is reduced before it reaches a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pieceledger.config import SUM_TYPE
from pieceledger.session import checkpoint_root

# A piece whose number of distinct parties passes this is split into several
# join tasks in the pair reports, so no task has to emit the pairs of a very
# popular piece alone.
HOT_PIECE_PARTIES = 2000


def exact_sum(column: str) -> F.Column:
    return F.sum(F.col(column).cast(SUM_TYPE))


def piece_party_totals(active: DataFrame, party: str) -> DataFrame:
    """Per (piece_cid, party): deal count ``n`` and exact size sum ``s``."""
    return active.groupBy("piece_cid", party).agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum("piece_size").alias("s"),
    )


def duplicate_deals_per_cid(active: DataFrame) -> DataFrame:
    """Pieces held by two or more distinct clients, with copies and sizes.

    A first aggregation on (piece, client, provider) collapses repeated
    copies; the second one counts distinct clients and providers from those
    few rows per piece, so a hot piece costs only its distinct parties.
    """
    per_party = active.groupBy("piece_cid", "client", "provider").agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum("piece_size").alias("s"),
    )
    per_piece = per_party.groupBy("piece_cid").agg(
        F.count_distinct("client").alias("num_distinct_clients"),
        F.sum("s").cast(SUM_TYPE).alias("total_piece_size"),
        F.sum("n").alias("num_deals"),
        F.count_distinct("provider").alias("num_distinct_providers"),
    )
    return per_piece.filter(F.col("num_distinct_clients") > 1).select(
        "piece_cid", "num_distinct_clients", "total_piece_size", "num_deals", "num_distinct_providers"
    )


def pieces_by_size(per_cid: DataFrame) -> DataFrame:
    """The per-piece report in order: largest total first, then piece id.

    The sort is range-partitioned across tasks and saved as a checkpoint, so
    the numbering below sees one fixed order.  ``monotonically_increasing_id``
    puts the partition index in its upper bits; each partition's row count
    (one small row per partition) gives the offset of its first rank, so no
    task ever holds the whole report.
    """
    ordered = per_cid.select("piece_cid", "total_piece_size").orderBy(
        F.col("total_piece_size").desc(), F.col("piece_cid").asc()
    )
    checkpoint_root(per_cid.sparkSession)
    ordered = ordered.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_id"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    within = F.col("_id") - F.shiftleft(F.col("_part"), 33)
    return numbered.select(
        (F.coalesce(F.col("_before"), F.lit(0)) + within + 1).cast("long").alias("rank"),
        "piece_cid",
        "total_piece_size",
    ).orderBy("rank")


def repeated_pieces_per_provider(active: DataFrame) -> DataFrame:
    """(piece, provider) groups of three or more active deals."""
    totals = piece_party_totals(active, "provider")
    return totals.filter(F.col("n") > 2).select(
        "piece_cid",
        "provider",
        F.col("n").alias("num_deals"),
        F.col("s").cast(SUM_TYPE).alias("total_piece_size"),
    )


def duplicate_deals_per_sp(active: DataFrame) -> DataFrame:
    """Per provider: deals, bytes and pieces of its repeated (piece, provider) groups."""
    repeated = repeated_pieces_per_provider(active)
    return repeated.groupBy("provider").agg(
        F.sum(F.col("num_deals").cast(SUM_TYPE)).cast(SUM_TYPE).alias("num_deals"),
        F.sum("total_piece_size").cast(SUM_TYPE).alias("total_piece_size"),
        F.count(F.lit(1)).alias("num_distinct_piece_cids"),
    )


def salted_self_join(
    rows: DataFrame,
    keys: list[str],
    left: list[tuple[str, str]],
    right: list[tuple[str, str]],
    salt_by: str,
    party: str,
    hot_size: int | None = None,
) -> DataFrame:
    """``rows`` joined with themselves on ``keys``, with large groups split.

    ``left`` and ``right`` name the (column, alias) pairs each side keeps.
    Callers keep pairs of different parties only, so groups of a single
    ``party`` are dropped before the join.  A group with more than
    ``hot_size`` rows is cut into ``b`` blocks by a hash of ``salt_by``, and
    every two blocks meet under a key of their own: a task makes at most about
    ``hot_size`` squared pairs of a group, and every pair appears exactly once.
    """
    hot = int(hot_size or HOT_PIECE_PARTIES)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"), F.min(party).alias("_first"), F.max(party).alias("_last"))
    sizes = sizes.filter("_first <> _last")
    buckets = sizes.select(*keys, F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(hot))).cast("int").alias("_b"))
    own = F.pmod(F.xxhash64(salt_by), F.col("_b")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_b") - 1))
    sized = rows.join(buckets, keys)
    lhs = sized.select(*keys, *[F.col(c).alias(a) for c, a in left], own.alias("_block1"), every.alias("_block2"))
    rhs = sized.select(*keys, *[F.col(c).alias(a) for c, a in right], every.alias("_block1"), own.alias("_block2"))
    return lhs.join(rhs, [*keys, "_block1", "_block2"])


def _salted_pairs(totals: DataFrame, party: str) -> DataFrame:
    """(piece, party) totals joined with themselves on piece, parties different."""
    pairs = salted_self_join(
        totals, ["piece_cid"], [(party, "p1"), ("n", "n1")], [(party, "p2"), ("n", "n2"), ("s", "s2")], party, party
    )
    return pairs.filter(F.col("p1") != F.col("p2"))


def pair_report(active: DataFrame, party: str, first: str, second: str) -> DataFrame:
    """Ordered party pairs sharing pieces: deal pairs, second side's bytes, pieces.

    Deals are first reduced to (piece, party) totals, so the join emits one
    row per pair of parties on a piece instead of one per pair of deals:
    ``num_deals = sum(n1 * n2)`` and ``total_piece_size = sum(n1 * s2)``.
    """
    totals = piece_party_totals(active, party)
    pairs = _salted_pairs(totals, party)
    return pairs.groupBy(F.col("p1").alias(first), F.col("p2").alias(second)).agg(
        F.sum((F.col("n1").cast(SUM_TYPE) * F.col("s2")).cast(SUM_TYPE)).cast(SUM_TYPE).alias("total_piece_size"),
        F.sum(F.col("n1") * F.col("n2")).cast("long").alias("num_deals"),
        F.count(F.lit(1)).alias("distinct_piece_cids"),
    )


def duplicate_deals_across_clients(active: DataFrame) -> DataFrame:
    """Per ordered client pair: deal pairs on shared pieces, bytes on client2's side."""
    return pair_report(active, "client", "client1", "client2")


def client_pairs_by_address(active: DataFrame, mapping: DataFrame) -> DataFrame:
    """The cross-client report with clients of one account address merged.

    The mapping has one row per client, far fewer than deals; the join is
    left to the planner, which broadcasts it when it is small.
    """
    accounts = active.join(mapping, "client", "left").select(
        "piece_cid",
        "piece_size",
        F.coalesce(F.col("client_address"), F.col("client")).alias("account"),
    )
    return pair_report(accounts, "account", "account1", "account2")


def cross_client_matches(active: DataFrame) -> DataFrame:
    """Every ordered pair of active deals of different clients on one piece.

    The output is the pair list itself; a hot piece is split as in
    ``salted_self_join`` so its pairs are produced by several tasks.
    """
    deals = active.select("piece_cid", "deal_id", "client", "piece_size")
    pairs = salted_self_join(
        deals,
        ["piece_cid"],
        [("deal_id", "deal_id1"), ("client", "client1")],
        [("deal_id", "deal_id2"), ("client", "client2"), ("piece_size", "piece_size2")],
        "deal_id",
        "client",
    ).filter(F.col("client1") != F.col("client2"))
    return pairs.select("piece_cid", "deal_id1", "client1", "deal_id2", "client2", "piece_size2")


def client_pair_containment(active: DataFrame) -> DataFrame:
    """For each ordered client pair sharing pieces: how much of client1's content client2 also holds.

    Deals are reduced to distinct (piece, client) first, so the salted self
    join emits one row per pair of clients on a piece.
    """
    held = active.select("piece_cid", "client").distinct().select(
        "piece_cid", "client", F.lit(1).cast("long").alias("n"), F.lit(0).cast(SUM_TYPE).alias("s")
    )
    pairs = _salted_pairs(held, "client")
    shared = pairs.groupBy(F.col("p1").alias("client1"), F.col("p2").alias("client2")).agg(
        F.count(F.lit(1)).alias("shared_pieces")
    )
    own = held.groupBy(F.col("client").alias("client1")).agg(F.count(F.lit(1)).alias("client1_pieces"))
    return shared.join(own, "client1").select(
        "client1",
        "client2",
        "shared_pieces",
        "client1_pieces",
        (F.col("shared_pieces").cast("double") / F.col("client1_pieces").cast("double")).alias("containment"),
    )
