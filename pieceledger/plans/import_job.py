"""The import job: one snapshot into the stored state, then client addresses.

Steps, each safe to run again after a stop at any point:

1. Create the state and mapping tables when absent.
2. Validate the snapshot's members; rejected ones go to the quarantine
   partition of their snapshot (replaced, not appended, on a re-run).
3. Collapse repeated keys, merge into the latest committed state and commit
   the result as a new version.  Re-running on the same snapshot commits an
   identical state, since the merge is idempotent.
4. Look up every client that still has no address (stored or incoming, once
   each), in steps: each step's replies are written once and its successes
   appended to the mapping before the next step asks.  Clients mapped by an
   earlier, interrupted run are skipped.
5. With an as-of epoch, rebuild the stored report of duplicate pieces.

Command line::

    spark-submit --py-files pieceledger.zip pieceledger/plans/import_job.py \
        (--snapshot-file <json or json.zst> | --members <parquet>) \
        --store <folder> --snapshot-id <k> [--as-of <epoch or now>] \
        [--endpoint <url> --lookups-at-once <n>]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pieceledger.functions.epochs import epoch_argument
from pieceledger.operators import clients, deals, filters, merge, reports
from pieceledger.plans.client_addresses import append_to_mapping
from pieceledger.plans.table_writes import store_report_once
from pieceledger.session import cached
from pieceledger.sources.snapshot_file import read_members
from pieceledger.sources.store import Store, committed, partitions, replace_partition

# The account-key service tolerates this many concurrent callers.
LOOKUP_PARALLELISM = 8
# Clients each caller asks for in one step: as many calls as a lost task can repeat.
LOOKUPS_PER_CALLER = 500


@dataclass
class ImportReport:
    snapshot_id: int
    members_read: int
    accepted: int
    rejected: int
    state_version: int
    clients_looked_up: int
    clients_resolved: int


def apply_snapshot(store: Store, members: DataFrame, snapshot_id: int) -> tuple[int, dict]:
    """Steps 2 and 3 for the members of one snapshot; returns (version, counts).

    The members are counted while the rejected ones are written.  These replace the
    snapshot's quarantine partition, also when a corrected snapshot has none.
    """
    classified = cached(deals.classify_members(members))
    counts = Observation()
    counted = classified.observe(
        counts, F.count(F.lit(1)).alias("read"), F.count_if(F.col("reject_reason").isNull()).alias("accepted")
    )
    rejected = counted.filter(F.col("reject_reason").isNotNull()).select("snapshot_id", "seq", "deal_key", "reject_reason")
    replace_partition(rejected, store.quarantine_path, "snapshot_id", int(snapshot_id))
    accepted = classified.filter(F.col("reject_reason").isNull()).select(*deals.MEMBER_KEY, *merge.DEAL_COLUMNS)
    incoming = deals.collapse_repeated_keys(accepted)
    merged = merge.upsert_deals(store.read_state(), incoming)
    version = store.commit_state(merged)
    classified.unpersist()
    return version, {"read": counts.get["read"], "accepted": counts.get["accepted"]}


def resolve_addresses(
    store: Store,
    stored: DataFrame,
    members: DataFrame,
    resolver: clients.Resolver,
    attach: Callable[[DataFrame], DataFrame] | None = None,
    parallelism: int = LOOKUP_PARALLELISM,
    run: str | None = None,
) -> tuple[int, int]:
    """Step 4: look up unmapped clients once, record replies, append successes; returns (asked, appended).

    The requests are stored as a queue, split into steps, so each step reads only its
    own.  A ``run`` with a name that was stopped goes on with its queue: steps whose
    replies were saved are not asked again, only their successes are appended.
    """
    folder = store.lookup_path(run)
    if not committed(store.spark, f"{folder}/requests"):
        wanted = cached(clients.clients_to_resolve(stored, members, store.read_mapping()))
        steps = -(-wanted.count() // (parallelism * LOOKUPS_PER_CALLER))
        queue = wanted if attach is None else attach(wanted)
        queue = queue.withColumn("step", F.pmod(F.xxhash64("client"), F.lit(max(1, steps))))
        queue.repartition("step").write.mode("overwrite").partitionBy("step").parquet(f"{folder}/requests")
        wanted.unpersist()
    asked = appended = 0
    for step in partitions(store.spark, f"{folder}/requests", "step"):
        replies = f"{folder}/replies/step={step}"
        if not committed(store.spark, replies):
            part = store.spark.read.parquet(f"{folder}/requests/step={step}")
            clients.lookup_client_addresses(part, resolver, parallelism).write.mode("overwrite").parquet(replies)
        found = store.spark.read.schema(clients.REPLY_SCHEMA).parquet(replies)
        asked += found.count()
        appended += append_to_mapping(store.spark, store.mapping_path, clients.resolved_from_replies(found)).count()
    return asked, appended


def refresh_duplicate_report(store: Store, as_of_epoch: int) -> None:
    """Rebuild the per-piece duplicate report from the latest state, as a new stored version."""
    active = filters.active_deals(store.read_state(), as_of_epoch)
    store_report_once(reports.duplicate_deals_per_cid(active), store.report_path("duplicate_deals_per_cid"), refresh=True)


def import_snapshot(
    store: Store,
    members: DataFrame,
    snapshot_id: int,
    resolver: clients.Resolver | None = None,
    attach: Callable[[DataFrame], DataFrame] | None = None,
    initial_state: DataFrame | None = None,
    initial_mapping: DataFrame | None = None,
    lookups_at_once: int = LOOKUP_PARALLELISM,
    report_as_of_epoch: int | None = None,
) -> ImportReport:
    """The whole import of one snapshot's members into ``store``."""
    store.bootstrap(initial_state, initial_mapping)
    members = members.dropDuplicates(["snapshot_id", "seq"])
    stored_before = store.read_state()
    version, counts = apply_snapshot(store, members, snapshot_id)
    looked_up = resolved = 0
    if resolver is not None:
        looked_up, resolved = resolve_addresses(store, stored_before, members, resolver, attach, lookups_at_once)
    if report_as_of_epoch is not None:
        refresh_duplicate_report(store, report_as_of_epoch)
    return ImportReport(
        snapshot_id=int(snapshot_id),
        members_read=int(counts["read"]),
        accepted=int(counts["accepted"]),
        rejected=int(counts["read"] - counts["accepted"]),
        state_version=version,
        clients_looked_up=looked_up,
        clients_resolved=resolved,
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Import one market-deal snapshot into a table store.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--members", help="Parquet of snapshot members (snapshot_id, seq, deal_key, body)")
    source.add_argument("--snapshot-file", help="The snapshot's JSON file (one object of deal id -> deal; .zst allowed)")
    parser.add_argument("--store", required=True, help="Root folder of the table store")
    parser.add_argument("--snapshot-id", type=int, required=True)
    parser.add_argument("--endpoint", help="JSON-RPC endpoint of the account-key service")
    parser.add_argument("--timeout", type=float, default=30.0)
    parser.add_argument("--lookups-at-once", type=int, default=LOOKUP_PARALLELISM, help="Concurrent callers of the service")
    parser.add_argument("--as-of", type=epoch_argument, help="Rebuild the duplicate report as of this epoch, or 'now'")
    args = parser.parse_args(argv)
    from pieceledger.session import build_session

    spark = build_session("pieceledger-import")
    if args.snapshot_file:
        members = read_members(spark, args.snapshot_file, args.snapshot_id)
    else:
        members = spark.read.parquet(args.members).filter(F.col("snapshot_id") == args.snapshot_id)
    resolver = clients.json_rpc_resolver(args.endpoint, args.timeout) if args.endpoint else None
    print(import_snapshot(Store(spark, args.store), members, args.snapshot_id, resolver, lookups_at_once=args.lookups_at_once, report_as_of_epoch=args.as_of))


if __name__ == "__main__":
    main()
