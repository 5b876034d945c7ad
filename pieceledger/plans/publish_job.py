"""The regular run: apply landed snapshots, look up client addresses, publish the duplicate reports.

Every finished step leaves a record in the store, so a run that was stopped goes on
where it was when it is started again:

1. A snapshot's members are validated and landed as typed rows; rejected ones go to
   its quarantine partition with the reason.
2. The snapshot is merged into the ranged state.  The new version also records that
   the snapshot is applied.
3. Clients without an address are looked up from a stored queue of their own.
4. After the last snapshot the three duplicate reports are stored as one table, in one
   commit, so readers see either none or all of them.

Command line::

    spark-submit --py-files pieceledger.zip pieceledger/plans/publish_job.py \\
        --tables <folder with market_snapshot and snapshot_files> --store <folder> \\
        --target monthly [--as-of <epoch or now>] [--refresh] \\
        [--endpoint <url> --lookups-at-once <n>]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pieceledger.config import DEFAULT_AS_OF_EPOCH
from pieceledger.functions.epochs import epoch_argument
from pieceledger.operators import clients, deals, filters, merge, reports
from pieceledger.plans.import_job import LOOKUP_PARALLELISM, resolve_addresses
from pieceledger.plans.table_writes import read_report, store_report_once
from pieceledger.session import cached
from pieceledger.sources import tables
from pieceledger.sources.ranged_state import RangedState
from pieceledger.sources.store import Store, committed, replace_partition


def all_duplicate_reports(state: DataFrame, as_of_epoch: int) -> DataFrame:
    """The three duplicate reports as one table: report, subject, other, num_deals, total_piece_size, distinct_pieces.

    ``subject`` is the first client, the provider or the piece; ``other`` is the second
    client, or empty.
    """
    active = filters.active_deals(state, as_of_epoch).select("deal_id", "piece_cid", "piece_size", "client", "provider")
    parts = [
        (reports.duplicate_deals_across_clients, "client1", F.col("client2"), F.col("distinct_piece_cids")),
        (reports.duplicate_deals_per_sp, "provider", F.lit(""), F.col("num_distinct_piece_cids")),
        (reports.duplicate_deals_per_cid, "piece_cid", F.lit(""), F.lit(1)),
    ]
    rows = [
        build(active).select(
            F.lit(build.__name__).alias("report"), F.col(subject).alias("subject"), other.alias("other"),
            F.col("num_deals").cast(reports.SUM_TYPE).alias("num_deals"), "total_piece_size", pieces.cast("long").alias("distinct_pieces"),
        )
        for build, subject, other, pieces in parts
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def land_members(store: Store, members: DataFrame, snapshot_id: int) -> tuple[DataFrame, dict]:
    """Step 1: the snapshot's accepted members as stored typed rows, and how many were read and accepted."""
    counts = Observation()
    classified = cached(deals.classify_members(members.dropDuplicates(["snapshot_id", "seq"])))
    counted = classified.observe(counts, F.count(F.lit(1)).alias("read"), F.count_if(F.col("reject_reason").isNull()).alias("accepted"))
    rejected = counted.filter(F.col("reject_reason").isNotNull()).select("snapshot_id", "seq", "deal_key", "reject_reason")
    replace_partition(rejected, store.quarantine_path, "snapshot_id", snapshot_id)
    accepted = classified.filter(F.col("reject_reason").isNull()).select(*deals.MEMBER_KEY, *deals.DEAL_COLUMNS)
    replace_partition(accepted, store.landing_path, "snapshot_id", snapshot_id)
    classified.unpersist()
    landed = store.spark.read.schema(accepted.drop("snapshot_id").schema).parquet(f"{store.landing_path}/snapshot_id={snapshot_id}")
    return landed.withColumn("snapshot_id", F.lit(snapshot_id).cast("long")), counts.get


def import_and_publish(
    store: Store,
    snapshots: list[int],
    members_of: Callable[[int], DataFrame],
    target: str,
    as_of_epoch: int = DEFAULT_AS_OF_EPOCH,
    resolver: clients.Resolver | None = None,
    attach: Callable[[DataFrame], DataFrame] | None = None,
    lookups_at_once: int = LOOKUP_PARALLELISM,
    refresh: bool = False,
    initial_state: DataFrame | None = None,
    initial_mapping: DataFrame | None = None,
    finished: Callable[[str], None] = lambda step: None,
) -> DataFrame:
    """Run all steps that are not done yet and return the reports stored under ``target``.

    ``snapshots`` are the ids of the landed snapshots in the order they arrived, and
    ``members_of`` reads the members of one.  Reports that are already stored stay as
    they are unless ``refresh`` is asked for.  ``finished`` is told each finished step.
    """
    state = RangedState(store.spark, store.ranged_state_path)
    if not state.exists():
        state.create(initial_state if initial_state is not None else state.empty())
    store.bootstrap_mapping(initial_mapping)
    finished("tables")
    applied = state.applied()
    for snapshot_id in map(int, snapshots):
        if snapshot_id not in applied:
            landed, counts = land_members(store, members_of(snapshot_id), snapshot_id)
            finished(f"snapshot {snapshot_id}: {counts['accepted']} of {counts['read']} members accepted")
            ranges = state.apply(deals.collapse_repeated_keys(landed), snapshot_id)
            finished(f"snapshot {snapshot_id}: {len(ranges)} ranges of the state written")
        done = f"{store.root}/addresses_done/snapshot_id={snapshot_id}"
        if resolver is not None and not committed(store.spark, done):
            asked, found = resolve_addresses(
                store, state.read(), members_of(snapshot_id), resolver, attach, lookups_at_once, run=f"snapshot-{snapshot_id}"
            )
            finished(f"snapshot {snapshot_id}: {found} of {asked} addresses found")
            store.spark.createDataFrame([(asked, found)], "asked long, found long").write.mode("overwrite").parquet(done)
    report = all_duplicate_reports(state.read(), as_of_epoch)
    store_report_once(report, store.report_path(target), refresh)
    finished("reports")
    return read_report(store.spark, store.report_path(target))


def arrival_order(files: DataFrame) -> list[int]:
    """Ids of the landed snapshots, one per file, as they arrived."""
    return [r.snapshot_id for r in merge.apply_order_by_arrival(files).orderBy("step").collect()]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Apply all landed snapshots, look up client addresses and publish the duplicate reports.")
    parser.add_argument("--tables", required=True, help="Folder holding market_snapshot and snapshot_files")
    parser.add_argument("--store", required=True, help="Root folder of the table store")
    parser.add_argument("--target", required=True, help="Name to store the reports under")
    parser.add_argument("--as-of", type=epoch_argument, default=DEFAULT_AS_OF_EPOCH, help="As-of epoch of the reports, or 'now'")
    parser.add_argument("--refresh", action="store_true", help="Replace reports that are already stored")
    parser.add_argument("--endpoint", help="JSON-RPC endpoint of the account-key service")
    parser.add_argument("--timeout", type=float, default=30.0)
    parser.add_argument("--lookups-at-once", type=int, default=LOOKUP_PARALLELISM, help="Concurrent callers of the service")
    args = parser.parse_args(argv)
    from pieceledger.session import build_session

    spark: SparkSession = build_session("pieceledger-publish")
    import_and_publish(
        Store(spark, args.store),
        arrival_order(tables.snapshot_files(spark, args.tables)),
        lambda k: tables.read_table(spark, args.tables, "market_snapshot").filter(F.col("snapshot_id") == k),
        args.target,
        args.as_of,
        clients.json_rpc_resolver(args.endpoint, args.timeout) if args.endpoint else None,
        lookups_at_once=args.lookups_at_once,
        refresh=args.refresh,
        finished=print,
    )


if __name__ == "__main__":
    main()
