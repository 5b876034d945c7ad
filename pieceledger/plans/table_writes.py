"""Jobs that store tables: clustered state, landed snapshots, reports, bootstrap.

Each job writes under a folder of the caller's choosing; the ``(spark,
base)`` forms pick a fresh folder under the session's checkpoint root, read
the inputs from ``base`` and return what was stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pieceledger.config import DEFAULT_AS_OF_EPOCH
from pieceledger.operators import deals, filters, reports
from pieceledger.session import cached, scratch_folder
from pieceledger.sources import tables
from pieceledger.sources.store import Store, commit_next, latest_committed, replace_partition

# Files per range of piece ids in the clustered layout: at 128 MB a file,
# a lookup by piece reads one file, and by client or provider reads the
# files whose Bloom filters match.
CLUSTER_ROWS_PER_FILE = 1_000_000


def write_clustered(state: DataFrame, path: str, rows_per_file: int = CLUSTER_ROWS_PER_FILE) -> None:
    """Store deals range-partitioned and sorted by piece, with Bloom filters on client and provider.

    ``repartitionByRange`` gives each file its own range of piece ids, so
    min/max statistics prune a piece lookup to one file.  Only a piece with more
    deals than a file holds is spread over several.  Sorting by client
    inside a file tightens its row-group statistics, and Parquet Bloom
    filters make equality lookups by client or provider skip row groups.
    The partition count follows the row count, computed by the engine.
    """
    rows = state.count()
    parts = max(1, -(-rows // int(rows_per_file)))
    sizes = state.groupBy("piece_cid").agg(F.ceil(F.count(F.lit(1)) / F.lit(int(rows_per_file))).alias("_shares"))
    large = sizes.filter("_shares > 1")
    (
        state.join(large, "piece_cid", "left")
        .withColumn("_share", F.pmod(F.xxhash64("deal_id"), F.coalesce("_shares", F.lit(1))))
        .repartitionByRange(parts, "piece_cid", "_share")
        .sortWithinPartitions("piece_cid", "client", "provider")
        .select(*state.columns)
        .write.mode("errorifexists")
        .option("parquet.bloom.filter.enabled#client", "true")
        .option("parquet.bloom.filter.enabled#provider", "true")
        .parquet(path)
    )


def clustered_deal_write(spark: SparkSession, base: str) -> DataFrame:
    path = scratch_folder(spark, "deal-state-clustered")
    write_clustered(tables.deal_state(spark, base), path)
    return spark.read.parquet(path)


def store_report_once(report: DataFrame, folder: str, refresh: bool = False) -> bool:
    """Store ``report`` in ``folder`` unless a committed version is already there.

    Returns whether it wrote.  With ``refresh`` a new version is written
    beside the old ones; readers take the newest committed version
    (``read_report``), so a refresh never overwrites the table being read.
    """
    if latest_committed(report.sparkSession, folder) is not None and not refresh:
        return False
    commit_next(report, folder)
    return True


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    path = latest_committed(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no stored report under {folder}")
    return spark.read.parquet(path)


def materialize_report_once(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    """Store the per-piece duplicate report unless stored; a second run leaves it unchanged."""
    path = scratch_folder(spark, "reports") + "/duplicate_deals_per_cid"
    active = filters.active_deals(tables.deal_state(spark, base), as_of_epoch)
    store_report_once(reports.duplicate_deals_per_cid(active), path)
    # A month later the active deals differ; the stored table must not change.
    later = filters.active_deals(tables.deal_state(spark, base), as_of_epoch + 86_400)
    store_report_once(reports.duplicate_deals_per_cid(later), path)
    return read_report(spark, path)


def land_snapshots(members: DataFrame, landing_path: str, quarantine_path: str) -> None:
    """Write typed members partitioned by snapshot; a re-landed snapshot replaces its partition.

    A snapshot that now has no accepted (or no rejected) member gets an empty
    partition there, so nothing stays from an earlier landing.  Members are
    parsed once, for both tables and for finding how to deal them out.
    """
    landed = [r.snapshot_id for r in members.select("snapshot_id").distinct().collect()]  # one row per snapshot file
    classified = cached(deals.classify_members(members))
    accepted = classified.filter(F.col("reject_reason").isNull()).select(*deals.MEMBER_KEY, *deals.DEAL_COLUMNS)
    rejected = classified.filter(F.col("reject_reason").isNotNull()).select(
        *deals.MEMBER_KEY, "deal_key", "reject_reason"
    )
    for df, path in ((accepted, landing_path), (rejected, quarantine_path)):
        written = Observation()
        (
            df.repartitionByRange("snapshot_id", "seq")  # a large snapshot is written by several tasks
            .observe(written, F.collect_set("snapshot_id").alias("ids"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_id")
            .parquet(path)
        )
        for snapshot_id in sorted(set(landed) - set(written.get["ids"])):
            replace_partition(df.limit(0), path, "snapshot_id", snapshot_id)
    classified.unpersist()


def snapshot_landing_table(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_folder(spark, "landing")
    members = tables.snapshot_members(spark, base)
    land_snapshots(members, f"{root}/deals", f"{root}/quarantine")
    # Landing the last snapshot again replaces its partition instead of adding rows.
    last = members.agg(F.max("snapshot_id")).first()[0]
    if last is not None:
        land_snapshots(members.filter(F.col("snapshot_id") == last), f"{root}/deals", f"{root}/quarantine")
    landed = spark.read.parquet(f"{root}/deals")
    return landed.select(*deals.MEMBER_KEY, *deals.DEAL_COLUMNS)


def table_bootstrap(spark: SparkSession, base: str) -> DataFrame:
    """Create a store holding the current tables, then bootstrap it again: nothing changes."""
    store = Store(spark, scratch_folder(spark, "store"))
    store.bootstrap(tables.deal_state(spark, base), tables.client_mapping(spark, base))
    store.bootstrap()
    return store.read_state()


REPORTS = {
    "duplicate_deals_per_cid": reports.duplicate_deals_per_cid,
    "duplicate_deals_per_sp": reports.duplicate_deals_per_sp,
    "duplicate_deals_across_clients": reports.duplicate_deals_across_clients,
}


def refresh_reports(state: DataFrame, root: str, as_of_epoch: int, refresh: bool = False) -> DataFrame:
    """Build and store the three duplicate reports from one scan of active deals.

    The active deals are cached once and feed all three aggregations.
    Returns (report, path, rows, written) read back from the stored tables.
    """
    spark = state.sparkSession
    active = filters.active_deals(state, as_of_epoch).select(
        "deal_id", "piece_cid", "piece_size", "client", "provider"
    ).persist()
    summaries = []
    for name, build in REPORTS.items():
        path = f"{root.rstrip('/')}/{name}"
        wrote = store_report_once(build(active), path, refresh)
        summaries.append(
            read_report(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), "rows", F.lit(wrote).alias("written")
            )
        )
    active.unpersist()
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def refresh_duplicate_reports(spark: SparkSession, base: str, as_of_epoch: int = DEFAULT_AS_OF_EPOCH) -> DataFrame:
    return refresh_reports(tables.deal_state(spark, base), scratch_folder(spark, "reports"), as_of_epoch)
