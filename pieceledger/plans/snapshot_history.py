"""Jobs that apply snapshots to the stored state and track it over time.

Snapshots are applied in a given order (by snapshot id, or by the time their
files landed).  Because a merge keeps the first proposal and the latest
applied state of each deal, the state after any number of snapshots has a
closed form, so these jobs never run one join per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pieceledger.config import PROPOSAL_COLUMNS, SUM_TYPE
from pieceledger.functions.epochs import timestamp_to_epoch as ts_to_epoch
from pieceledger.operators import deals, filters, merge
from pieceledger.plans import snapshot_members
from pieceledger.sources import tables


# Every job here keeps, per deal, the member with the smallest or largest seq,
# or works with distinct deal ids, so exact repeated member rows cannot change
# its result: the members are read without the de-duplicating shuffle.


def _collapsed(spark: SparkSession, base: str) -> DataFrame:
    return deals.collapse_repeated_keys(deals.validate_deals(tables.snapshot_members(spark, base, dedupe=False)))


def _collapsed_one(spark: SparkSession, base: str, snapshot_id: int) -> DataFrame:
    members = tables.snapshot_members(spark, base, dedupe=False)
    members = members.filter(F.col("snapshot_id") == F.lit(int(snapshot_id)))
    return deals.collapse_repeated_keys(deals.validate_deals(members))


def _accepted(spark: SparkSession, base: str) -> DataFrame:
    return deals.validate_deals(tables.snapshot_members(spark, base, dedupe=False))


def _order_by_arrival(spark: SparkSession, base: str) -> DataFrame:
    return merge.apply_order_by_arrival(tables.snapshot_files(spark, base))


def _taken_epochs(spark: SparkSession, base: str) -> DataFrame:
    """Each snapshot's as-of epoch: the epoch at which it was taken."""
    files = tables.snapshot_files(spark, base)
    return files.select("snapshot_id", ts_to_epoch("taken_at").alias("as_of_epoch"))


def upsert_deals(spark: SparkSession, base: str, snapshot_id: int = 6) -> DataFrame:
    """The stored state with one snapshot merged into it."""
    return merge.upsert_deals(tables.deal_state(spark, base), _collapsed_one(spark, base, snapshot_id))


def deal_state_as_of(spark: SparkSession, base: str, last_snapshot: int = 3) -> DataFrame:
    """The state right after snapshots 1..K were applied in id order (K = 0: as stored)."""
    stored = tables.deal_state(spark, base)
    if int(last_snapshot) == 0:
        return stored
    return merge.merge_through(stored, _accepted(spark, base), None, int(last_snapshot))


def merged_state_final(spark: SparkSession, base: str) -> DataFrame:
    """The state after every snapshot, applied in the order the files landed."""
    return merge.merge_through(tables.deal_state(spark, base), _accepted(spark, base), _order_by_arrival(spark, base), None)


def _active_by_snapshot(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """(snapshot_id, deal ``columns``) for every deal active in the state after that snapshot."""
    taken = _taken_epochs(spark, base)
    # One row per snapshot file: reading the largest id is a tiny action.
    last = taken.agg(F.max("snapshot_id")).first()[0] or 0
    needed = ["verified_deal", "end_epoch", *columns]
    states = merge.states_by_step(tables.deal_state(spark, base), _accepted(spark, base), last, needed)
    tagged = states.withColumnRenamed("step", "snapshot_id").join(F.broadcast(taken), "snapshot_id")
    return tagged.filter(filters.is_active(F.col("as_of_epoch")))


def active_deals_by_snapshot(spark: SparkSession, base: str) -> DataFrame:
    active = _active_by_snapshot(spark, base, "piece_cid", "piece_size")
    counts = active.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("active_deals"),
        F.sum(F.col("piece_size").cast(SUM_TYPE)).cast(SUM_TYPE).alias("active_bytes"),
        F.count_distinct("piece_cid").alias("distinct_pieces"),
    )
    # Snapshots whose state holds no active deal still get a row of zeros.
    files = tables.snapshot_files(spark, base).select("snapshot_id")
    return files.join(counts, "snapshot_id", "left").select(
        "snapshot_id",
        F.coalesce("active_deals", F.lit(0)).cast("long").alias("active_deals"),
        F.coalesce("active_bytes", F.lit(0)).cast(SUM_TYPE).alias("active_bytes"),
        F.coalesce("distinct_pieces", F.lit(0)).cast("long").alias("distinct_pieces"),
    )


def client_active_bytes_by_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return _active_by_snapshot(spark, base, "client", "piece_cid", "piece_size").groupBy("snapshot_id", "client").agg(
        F.count(F.lit(1)).alias("active_deals"),
        F.sum(F.col("piece_size").cast(SUM_TYPE)).cast(SUM_TYPE).alias("active_bytes"),
        F.count_distinct("piece_cid").alias("distinct_pieces"),
    )


def provider_active_bytes_by_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each provider's active verified storage in the state after every snapshot.

    The provider-side twin of ``client_active_bytes_by_snapshot``: it shows
    which providers gain or lose active storage as snapshots are applied.
    """
    return _active_by_snapshot(spark, base, "provider", "client", "piece_size").groupBy("snapshot_id", "provider").agg(
        F.count(F.lit(1)).alias("active_deals"),
        F.sum(F.col("piece_size").cast(SUM_TYPE)).cast(SUM_TYPE).alias("active_bytes"),
        F.count_distinct("client").alias("distinct_clients"),
    )


def duplicate_pieces_by_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The per-piece duplicate report as of each snapshot, keyed by snapshot."""
    active = _active_by_snapshot(spark, base, "piece_cid", "piece_size", "client", "provider")
    per_party = active.groupBy("snapshot_id", "piece_cid", "client", "provider").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("piece_size").cast(SUM_TYPE)).alias("s"),
    )
    per_piece = per_party.groupBy("snapshot_id", "piece_cid").agg(
        F.count_distinct("client").alias("num_distinct_clients"),
        F.sum("s").cast(SUM_TYPE).alias("total_piece_size"),
        F.sum("n").alias("num_deals"),
        F.count_distinct("provider").alias("num_distinct_providers"),
    )
    return per_piece.filter(F.col("num_distinct_clients") > 1)


def deal_state_history(spark: SparkSession, base: str) -> DataFrame:
    return merge.state_versions(tables.deal_state(spark, base), _collapsed(spark, base), None)


def state_regressions(spark: SparkSession, base: str) -> DataFrame:
    return merge.state_regressions(
        tables.deal_state(spark, base), _collapsed(spark, base), _order_by_arrival(spark, base)
    )


def snapshot_state_changes(spark: SparkSession, base: str) -> DataFrame:
    return merge.snapshot_state_changes(_collapsed(spark, base), tables.snapshot_files(spark, base))


def deals_missing_from_snapshot(spark: SparkSession, base: str, snapshot_id: int = 6) -> DataFrame:
    present = _accepted(spark, base).filter(F.col("snapshot_id") == F.lit(int(snapshot_id))).select("deal_id")
    stored = tables.deal_state(spark, base).select("deal_id", "client", "provider", "end_epoch", "slash_epoch")
    return stored.join(present, "deal_id", "left_anti")


def proposal_conflicts(spark: SparkSession, base: str, snapshot_id: int = 6) -> DataFrame:
    """Known deals whose incoming proposal differs from the stored one, with the differing columns."""
    stored = tables.deal_state(spark, base).select("deal_id", *[F.col(c).alias(f"s_{c}") for c in PROPOSAL_COLUMNS])
    incoming = _collapsed_one(spark, base, snapshot_id).select("deal_id", *PROPOSAL_COLUMNS)
    both = stored.join(incoming, "deal_id")
    names = F.array(*[F.when(F.col(c) != F.col(f"s_{c}"), F.lit(c)) for c in sorted(PROPOSAL_COLUMNS)])
    return both.select("deal_id", F.filter(names, lambda x: x.isNotNull()).alias("columns")).filter(
        F.size("columns") > 0
    )


def new_clients_per_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Clients of accepted members seen neither in the stored state nor in an earlier snapshot."""
    per_snapshot = _accepted(spark, base).groupBy("client", "snapshot_id").agg(F.count_distinct("deal_id").alias("deals"))
    first_seen = per_snapshot.groupBy("client").agg(F.min(F.struct("snapshot_id", "deals")).alias("_first"))
    known = tables.deal_state(spark, base).select("client")
    return first_seen.join(known, "client", "left_anti").select("_first.snapshot_id", "client", "_first.deals")


def provider_onboarding_by_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot and provider, the deal ids seen for the first time."""
    proposal = F.struct("snapshot_id", "provider", "piece_size", "verified_deal")
    first = _accepted(spark, base).groupBy("deal_id").agg(F.min_by(proposal, F.struct("snapshot_id", "seq")).alias("_first"))
    new = first.join(tables.deal_state(spark, base).select("deal_id"), "deal_id", "left_anti").select("_first.*")
    return new.groupBy("snapshot_id", "provider").agg(
        F.count(F.lit(1)).alias("new_deals"),
        F.sum(F.col("piece_size").cast(SUM_TYPE)).cast(SUM_TYPE).alias("new_bytes"),
        F.count_if("verified_deal").alias("new_verified"),
    )


def snapshot_arrival_order(spark: SparkSession, base: str) -> DataFrame:
    """Rank of each file by arrival, and whether a later-taken snapshot landed before it.

    ``snapshot_files`` has one row per snapshot file, so the unpartitioned
    windows below sort only that short list.
    """
    files = tables.snapshot_files(spark, base).select(
        "snapshot_id", "arrived_at", F.unix_micros("taken_at").alias("_taken")
    )
    by_arrival = Window.orderBy(F.col("arrived_at").asc(), F.col("snapshot_id").asc())
    later_taken = Window.orderBy("_taken").rangeBetween(1, Window.unboundedFollowing)
    earliest_later = F.min("arrived_at").over(later_taken)
    return files.select(
        "snapshot_id",
        F.row_number().over(by_arrival).cast("long").alias("arrival_rank"),
        F.coalesce(earliest_later < F.col("arrived_at"), F.lit(False)).alias("late"),
    )


def timestamp_to_epoch(spark: SparkSession, base: str) -> DataFrame:
    files = tables.snapshot_files(spark, base)
    return files.select(
        "snapshot_id", ts_to_epoch("taken_at").alias("taken_epoch"), ts_to_epoch("arrived_at").alias("arrived_epoch")
    )


TIMESTAMP_TO_EPOCH_SQL = """
SELECT snapshot_id,
       CAST(trunc((floor((epoch_us(taken_at) + 500000) / 1000000) - 1598306400) / 30) AS INTEGER) AS taken_epoch,
       CAST(trunc((floor((epoch_us(arrived_at) + 500000) / 1000000) - 1598306400) / 30) AS INTEGER) AS arrived_epoch
FROM snapshot_files
"""

SNAPSHOT_ARRIVAL_ORDER_SQL = """
SELECT a.snapshot_id, row_number() OVER (ORDER BY a.arrived_at, a.snapshot_id) AS arrival_rank,
       EXISTS (SELECT 1 FROM snapshot_files b WHERE b.taken_at > a.taken_at AND b.arrived_at < a.arrived_at) AS late
FROM snapshot_files a
"""



# SQL statements of the same results, for DuckDB over the same tables.
_STORED = "deal_id, piece_cid, piece_size, verified_deal, client, provider, label, start_epoch, end_epoch, " \
    "storage_price_per_epoch, provider_collateral, client_collateral"
_STATE = ["sector_start_epoch", "last_updated_epoch", "slash_epoch"]

UPSERT_DEALS_SQL = f"""
WITH i AS (SELECT * FROM ({snapshot_members.COLLAPSE_REPEATED_KEYS_SQL}) c WHERE snapshot_id = 6)
SELECT COALESCE(s.deal_id, i.deal_id) AS deal_id,
       {', '.join(f'COALESCE(s.{c}, i.{c}) AS {c}' for c in _STORED.split(', ')[1:])},
       {', '.join(f'COALESCE(i.{c}, s.{c}) AS {c}' for c in _STATE)}
FROM deal_state s FULL OUTER JOIN i ON s.deal_id = i.deal_id
"""

DEALS_MISSING_FROM_SNAPSHOT_SQL = f"""
SELECT deal_id, client, provider, end_epoch, slash_epoch FROM deal_state
WHERE deal_id NOT IN (SELECT deal_id FROM ({snapshot_members.VALIDATE_DEALS_SQL}) v WHERE snapshot_id = 6)
"""

NEW_CLIENTS_PER_SNAPSHOT_SQL = f"""
WITH v AS ({snapshot_members.VALIDATE_DEALS_SQL}),
f AS (SELECT client, MIN(snapshot_id) AS snapshot_id FROM v
      WHERE client NOT IN (SELECT client FROM deal_state) GROUP BY client)
SELECT v.snapshot_id, v.client, COUNT(DISTINCT v.deal_id) AS deals
FROM v JOIN f ON v.client = f.client AND v.snapshot_id = f.snapshot_id
GROUP BY v.snapshot_id, v.client
"""

PROVIDER_ONBOARDING_BY_SNAPSHOT_SQL = f"""
WITH c AS ({snapshot_members.COLLAPSE_REPEATED_KEYS_SQL}),
f AS (SELECT deal_id, MIN(snapshot_id) AS snapshot_id FROM c
      WHERE deal_id NOT IN (SELECT deal_id FROM deal_state) GROUP BY deal_id)
SELECT c.snapshot_id, c.provider, COUNT(*) AS new_deals,
       SUM(CAST(c.piece_size AS DECIMAL(38,0))) AS new_bytes, COUNT(*) FILTER (WHERE c.verified_deal) AS new_verified
FROM c JOIN f ON c.deal_id = f.deal_id AND c.snapshot_id = f.snapshot_id
GROUP BY c.snapshot_id, c.provider
"""

SNAPSHOT_STATE_CHANGES_SQL = f"""
WITH c AS ({snapshot_members.COLLAPSE_REPEATED_KEYS_SQL}),
p AS (SELECT snapshot_id + 1 AS snapshot_id, deal_id, {', '.join(_STATE)} FROM c),
j AS (SELECT COALESCE(c.snapshot_id, p.snapshot_id) AS snapshot_id, COALESCE(c.deal_id, p.deal_id) AS deal_id,
             {', '.join(f'p.{x} AS old_{x}' for x in _STATE)}, {', '.join(f'c.{x} AS new_{x}' for x in _STATE)}
      FROM c FULL OUTER JOIN p ON c.snapshot_id = p.snapshot_id AND c.deal_id = p.deal_id)
SELECT snapshot_id, deal_id,
       CASE WHEN old_slash_epoch IS NULL THEN 'added' WHEN new_slash_epoch IS NULL THEN 'removed' ELSE 'changed' END
         AS change,
       {', '.join(f'old_{x}' for x in _STATE)}, {', '.join(f'new_{x}' for x in _STATE)}
FROM j
WHERE snapshot_id IN (SELECT snapshot_id FROM snapshot_files)
  AND snapshot_id - 1 IN (SELECT snapshot_id FROM snapshot_files)
  AND (old_slash_epoch IS NULL OR new_slash_epoch IS NULL
       OR {' OR '.join(f'old_{x} <> new_{x}' for x in _STATE)})
"""

DEAL_STATE_AS_OF_SQL = f"""
WITH v AS (SELECT * FROM ({snapshot_members.VALIDATE_DEALS_SQL}) a WHERE snapshot_id <= 3),
i AS (SELECT deal_id,
             {', '.join(f'arg_min({c}, (snapshot_id, seq)) AS {c}' for c in _STORED.split(', ')[1:])},
             {', '.join(f'arg_max({c}, (snapshot_id, seq)) AS {c}' for c in _STATE)}
      FROM v GROUP BY deal_id)
SELECT COALESCE(s.deal_id, i.deal_id) AS deal_id,
       {', '.join(f'COALESCE(s.{c}, i.{c}) AS {c}' for c in _STORED.split(', ')[1:])},
       {', '.join(f'COALESCE(i.{c}, s.{c}) AS {c}' for c in _STATE)}
FROM deal_state s FULL OUTER JOIN i ON s.deal_id = i.deal_id
"""

_PROPOSAL = _STORED.split(", ")[1:]

PROPOSAL_CONFLICTS_SQL = f"""
WITH i AS (SELECT * FROM ({snapshot_members.COLLAPSE_REPEATED_KEYS_SQL}) c WHERE snapshot_id = 6),
d AS (SELECT s.deal_id,
             list_filter([{', '.join(f"CASE WHEN s.{c} <> i.{c} THEN '{c}' END" for c in sorted(_PROPOSAL))}],
                         lambda x: x IS NOT NULL) AS columns
      FROM deal_state s JOIN i ON s.deal_id = i.deal_id)
SELECT deal_id, columns FROM d WHERE len(columns) > 0
"""
