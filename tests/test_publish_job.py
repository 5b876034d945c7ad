"""The regular run: the same result however often it is stopped, and small writes and reads."""

from __future__ import annotations

import contextlib
import glob
import json

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from table_rows import normalize

from pieceledger.operators import deals, filters, merge, reports
from pieceledger.plans import publish_job
from pieceledger.sources import tables
from pieceledger.sources.lookup_layout import LOOKUP_COLUMNS, lookup_key
from pieceledger.sources.ranged_state import RangedState
from pieceledger.sources.store import Store


class Stopped(Exception):
    pass


def _service():
    """Made-up addresses; clients whose id ends in 3 have none."""

    def answer(requests: pd.DataFrame) -> pd.DataFrame:
        replies = [(None, "not found") if c.endswith("3") else (f"f1{c}", None) for c in requests["client"]]
        return pd.DataFrame(replies, columns=["client_address", "error"])

    return answer


def _run(spark, base, root, stop_after=None, **options):
    """One run over two snapshots; with ``stop_after`` it fails after so many steps."""
    steps = []

    def finished(step):
        steps.append(step)
        if len(steps) == stop_after:
            raise Stopped

    members = tables.read_table(spark, base, "market_snapshot")
    store = Store(spark, root)
    found = publish_job.import_and_publish(
        store, [5, 4], lambda k: members.filter(F.col("snapshot_id") == k), "weekly", resolver=_service(), lookups_at_once=2,
        initial_state=tables.deal_state(spark, base), initial_mapping=tables.client_mapping(spark, base), finished=finished, **options,
    )
    state = RangedState(spark, f"{root}/ranged_state").read()
    return normalize(found.collect()), normalize(state.collect()), normalize(store.read_mapping().collect()), steps


def test_stopped_runs_end_like_a_clean_one(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    clean = _run(spark, base, str(tmp_path / "clean"))
    assert len(clean[3]) == 8
    for steps in range(1, 6):  # the last of these comes to an end
        with contextlib.suppress(Stopped):
            stopped = _run(spark, base, str(tmp_path / "stopped"), stop_after=steps)
    assert stopped[:3] == clean[:3]
    again = _run(spark, base, str(tmp_path / "stopped"))
    assert again[:3] == clean[:3] and again[3] == ["tables", "reports"]

    stored, members = tables.deal_state(spark, base), tables.snapshot_members(spark, base)
    for k in (5, 4):
        stored = merge.upsert_deals(stored, deals.collapse_repeated_keys(deals.validate_deals(members.filter(F.col("snapshot_id") == k))))
    assert clean[1] == normalize(stored.collect())
    active = filters.active_deals(stored, 3_000_000)
    for build in (reports.duplicate_deals_across_clients, reports.duplicate_deals_per_sp, reports.duplicate_deals_per_cid):
        assert sum(r[0] == build.__name__ for r in clean[0]) == build(active).count()


def test_reports_stay_until_a_refresh(spark, data_root, tmp_path):
    state = tables.deal_state(spark, f"{data_root}/sf0.01")
    run = lambda **options: publish_job.import_and_publish(Store(spark, str(tmp_path)), [], None, "monthly", initial_state=state, **options).count()
    first = run()
    assert first == publish_job.all_duplicate_reports(state, 3_000_000).count() > 0
    assert run(as_of_epoch=2**31 - 1) == first and run(as_of_epoch=2**31 - 1, refresh=True) == 0


def test_only_changed_ranges_are_written(spark, data_root, tmp_path):
    stored = tables.deal_state(spark, f"{data_root}/sf0.01")
    ids = stored.agg(F.min("deal_id"), F.max("deal_id")).first()
    width = (ids[1] - ids[0]) // 8 + 1
    state = RangedState(spark, str(tmp_path), ids_per_range=width)
    state.create(stored)
    same = stored.limit(50)
    assert state.apply(same, 1) == [] and state.applied() == [1]
    changed = stored.filter(F.col("deal_id") == ids[0]).withColumn("slash_epoch", F.lit(77))
    new = changed.withColumn("deal_id", F.lit(ids[1] + 20 * width).cast("long"))
    folders = lambda: set(glob.glob(f"{tmp_path}/parts/*/range=*"))
    before = folders()
    assert state.apply(changed.union(new).union(same.filter(F.col("deal_id") != ids[0])), 2) == [ids[0] // width, ids[1] // width + 20]
    assert len(folders() - before) == 2 and state.apply(changed, 2) == []
    want = merge.upsert_deals(stored, changed.union(new))
    assert normalize(state.read().collect()) == normalize(want.collect())
    # A write that was stopped before its version was committed leaves nothing to read.
    new.write.parquet(f"{tmp_path}/parts/write-x/range=1")
    assert state.read().count() == want.count()


def test_lookups_by_any_column_read_few_files(spark, data_root, tmp_path):
    stored = tables.deal_state(spark, f"{data_root}/sf0.1")
    stored.repartitionByRange(512, lookup_key(stored)).write.parquet(str(tmp_path / "deals"))
    files = [pq.read_table(f, columns=list(LOOKUP_COLUMNS)) for f in glob.glob(str(tmp_path / "deals" / "*.parquet"))]
    for column in LOOKUP_COLUMNS:
        ends = [(min(v), max(v)) for f in files if (v := f.column(column).to_pylist())]
        wanted = [r[0] for r in stored.select(column).distinct().orderBy(F.xxhash64(column)).limit(200).collect()]
        share = sum(a <= x <= b for x in wanted for a, b in ends) / len(wanted) / len(ends)
        assert share < 0.25, (column, share)


def test_the_place_of_a_row_reads_each_column_once(spark):
    """Comparing a text with many ranges must not convert it again for each."""
    rows = spark.createDataFrame([(f"piece{i}", f"client{i % 7}", f"provider{i % 5}") for i in range(50)], list(LOOKUP_COLUMNS))
    assert str(lookup_key(rows)).count("hex(") == len(LOOKUP_COLUMNS)


def test_a_small_snapshot_is_landed_in_few_files(spark, tmp_path):
    """However many partitions a shuffle may have."""
    # Made-up members: every third one has no proposal.
    proposal = {"PieceCID": {"/": "piece"}, "PieceSize": 8, "VerifiedDeal": True, "Client": "c", "Provider": "p", "Label": "", "StartEpoch": 1, "EndEpoch": 2,
                "StoragePricePerEpoch": "0", "ProviderCollateral": "0", "ClientCollateral": "0"}
    state = {"SectorStartEpoch": 1, "LastUpdatedEpoch": 1, "SlashEpoch": -1}
    rows = [(1, i, str(i), json.dumps({"State": state} | ({"Proposal": proposal} if i % 3 else {}))) for i in range(600)]
    members = spark.createDataFrame(rows, "snapshot_id bigint, seq bigint, deal_key string, body string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        landed, counts = publish_job.land_members(Store(spark, str(tmp_path)), members, 1)
        assert landed.count() == counts["accepted"] == 400
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for table in ("landed", "quarantine"):
        assert len(glob.glob(f"{tmp_path}/{table}/snapshot_id=1/*.parquet")) <= spark.sparkContext.defaultParallelism
