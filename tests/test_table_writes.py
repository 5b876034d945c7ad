"""Stored tables read back exactly, with the layout and write rules they promise."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from table_rows import normalize

from pieceledger.operators import deals, filters, reports
from pieceledger.plans import stored_state, table_writes
from pieceledger.sources import tables
from pieceledger.sources.store import Store


def test_clustered_write_round_trip_and_layout(spark, tables_dir, tmp_path):
    state = tables.deal_state(spark, tables_dir)
    path = str(tmp_path / "clustered")
    table_writes.write_clustered(state, path, rows_per_file=200)
    assert normalize(spark.read.parquet(path).collect()) == normalize(state.collect())
    ranges = []
    for f in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        pieces = pq.read_table(f, columns=["piece_cid"]).column("piece_cid").to_pylist()
        if pieces:
            assert pieces == sorted(pieces)
            ranges.append((pieces[0], pieces[-1]))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_registered_clustered_write(spark, tables_dir):
    got = table_writes.clustered_deal_write(spark, tables_dir)
    assert normalize(got.collect()) == normalize(tables.deal_state(spark, tables_dir).collect())


def test_report_written_once(spark, tables_dir):
    got = normalize(table_writes.materialize_report_once(spark, tables_dir).collect())
    assert got == normalize(stored_state.duplicate_deals_per_cid(spark, tables_dir).collect())


def test_refresh_writes_new_version_only_on_request(spark, tables_dir, tmp_path):
    state = tables.deal_state(spark, tables_dir)
    root = str(tmp_path / "reports")
    first = {r.report: (r.rows, r.written) for r in table_writes.refresh_reports(state, root, 3_000_000).collect()}
    again = {r.report: (r.rows, r.written) for r in table_writes.refresh_reports(state, root, 3_000_000).collect()}
    later = {r.report: r.written for r in table_writes.refresh_reports(state, root, 2_990_000, refresh=True).collect()}
    active = filters.active_deals(state, 3_000_000)
    assert first["duplicate_deals_per_cid"][0] == reports.duplicate_deals_per_cid(active).count()
    assert first["duplicate_deals_per_sp"][0] == reports.duplicate_deals_per_sp(active).count()
    assert first["duplicate_deals_across_clients"][0] == reports.duplicate_deals_across_clients(active).count()
    assert all(w for _, w in first.values()) and not any(w for _, w in again.values())
    assert all(later.values())
    stored = table_writes.read_report(spark, f"{root}/duplicate_deals_per_cid")
    earlier = filters.active_deals(state, 2_990_000)
    assert normalize(stored.collect()) == normalize(reports.duplicate_deals_per_cid(earlier).collect())


def test_bootstrap_keeps_existing_and_creates_missing(spark, tables_dir, tmp_path):
    assert normalize(table_writes.table_bootstrap(spark, tables_dir).collect()) == normalize(
        tables.deal_state(spark, tables_dir).collect()
    )
    store = Store(spark, str(tmp_path / "empty-store"))
    store.bootstrap()
    store.bootstrap()
    assert store.read_state().count() == 0 and store.read_mapping().count() == 0
    assert store.latest_version() == 0


def test_half_written_version_is_never_read(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([(1,)], "x int")
    store.bootstrap()
    # A later folder with no commit marker stands for a write that stopped part way.
    rows.write.parquet(f"{store.state_dir}/v=5")
    os.remove(os.path.join(str(tmp_path / "store"), "state", "v=5", "_SUCCESS"))
    assert store.latest_version() == 0
    assert store.commit_state(store.read_state()) == 6


def test_quarantine_partition_replaced_on_rerun(spark, tables_dir, tmp_path):
    from pieceledger.plans import import_job

    store = Store(spark, str(tmp_path / "store"))
    store.bootstrap(tables.deal_state(spark, tables_dir))
    members = tables.snapshot_members(spark, tables_dir).filter(F.col("snapshot_id") == 6)
    import_job.apply_snapshot(store, members, 6)
    import_job.apply_snapshot(store, members, 6)
    quarantined = spark.read.parquet(store.quarantine_path).filter("snapshot_id = 6")
    want = deals.quarantine_deals(members)
    assert quarantined.count() == want.count()


def test_large_groups_are_written_by_several_tasks(spark, tables_dir, tmp_path):
    state = tables.deal_state(spark, tables_dir).withColumn("piece_cid", F.lit("one piece"))
    table_writes.write_clustered(state, str(tmp_path / "clustered"), rows_per_file=100)
    files = lambda path: spark.read.parquet(str(path)).select(F.input_file_name()).distinct().count()
    assert files(tmp_path / "clustered") > 1
    assert normalize(spark.read.parquet(str(tmp_path / "clustered")).collect()) == normalize(state.collect())

    members = tables.snapshot_members(spark, tables_dir).filter("snapshot_id = 2")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions stay apart
    try:
        table_writes.land_snapshots(members, str(tmp_path / "landing"), str(tmp_path / "quarantine"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert files(tmp_path / "landing") > 1


def test_corrected_snapshots_leave_no_old_rows(spark, tables_dir, tmp_path):
    """A snapshot that lost all its accepted, then all its rejected members."""
    from pieceledger.plans import import_job

    members = tables.snapshot_members(spark, tables_dir).filter("snapshot_id < 3")
    good = members.join(deals.validate_deals(members).select("snapshot_id", "seq"), ["snapshot_id", "seq"], "left_semi")
    bad = members.join(good, ["snapshot_id", "seq"], "left_anti")
    paths = str(tmp_path / "deals"), str(tmp_path / "quarantine")
    snapshots = lambda path: {r.snapshot_id for r in spark.read.parquet(path).select("snapshot_id").collect()}
    table_writes.land_snapshots(members, *paths)
    assert snapshots(paths[0]) == snapshots(paths[1]) == {1, 2}
    table_writes.land_snapshots(bad.filter("snapshot_id = 1"), *paths)
    assert snapshots(paths[0]) == {2} and snapshots(paths[1]) == {1, 2}
    table_writes.land_snapshots(good, *paths)
    assert snapshots(paths[0]) == {1, 2} and snapshots(paths[1]) == set()

    store = Store(spark, str(tmp_path / "store"))
    store.bootstrap()
    _, before = import_job.apply_snapshot(store, members.filter("snapshot_id = 1"), 1)
    _, after = import_job.apply_snapshot(store, good.filter("snapshot_id = 1"), 1)
    assert before["read"] > before["accepted"] == after["accepted"] == after["read"]
    assert spark.read.parquet(store.quarantine_path).count() == 0


def test_landing_reads_every_body_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(body: str) -> str:
        read.add(1)
        return body

    members = spark.range(40).select((F.col("id") % 2).alias("snapshot_id"), F.col("id").alias("seq"), F.col("id").cast("string").alias("deal_key"), F.lit("{}").alias("body"))
    table_writes.land_snapshots(members.withColumn("body", F.udf(count, "string")("deal_key")), str(tmp_path / "deals"), str(tmp_path / "quarantine"))
    assert read.value == 40
