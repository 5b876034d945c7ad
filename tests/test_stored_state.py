"""Reports over the stored state, checked against plain SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest
from table_rows import normalize

from pieceledger.operators import filters, reports
from pieceledger.plans import  stored_state


T = 3_000_000

# (deal_id, piece, size, client, provider, verified, sector start, slash, end)
HAND_DEALS = [
    (1, "P", 10, "A", "X", True, 1, -1, T + 1),
    (2, "P", 10, "A", "X", True, 1, -1, T + 1),
    (3, "P", 20, "B", "X", True, 1, -1, T + 1),
    (4, "Q", 5, "A", "Y", True, 1, -1, T + 1),
    (5, "Q", 5, "B", "Y", True, 1, -1, T + 1),
    (6, "Q", 5, "C", "X", True, 1, -2, T + 1),
    (7, "R", 7, "A", "Y", True, 1, -1, T + 1),
    (8, "R", 7, "B", "Y", False, 1, -1, T + 1),
    (9, "R", 7, "B", "Y", True, 0, -1, T + 1),
    (10, "R", 7, "B", "Y", True, -1, -1, T + 1),
    (11, "R", 7, "B", "Y", True, 1, 0, T + 1),
    (12, "R", 7, "B", "Y", True, 1, -1, T),
]


@pytest.fixture(scope="module")
def hand_active(spark):
    rows = [
        (d, p, s, v, c, pr, "l", 0, e, 0, 0, 0, ss, 0, sl)
        for d, p, s, c, pr, v, ss, sl, e in HAND_DEALS
    ]
    schema = (
        "deal_id bigint, piece_cid string, piece_size bigint, verified_deal boolean, client string, "
        "provider string, label string, start_epoch int, end_epoch int, storage_price_per_epoch bigint, "
        "provider_collateral bigint, client_collateral bigint, sector_start_epoch int, "
        "last_updated_epoch int, slash_epoch int"
    )
    return filters.active_deals(spark.createDataFrame(rows, schema), T)


def test_hand_sized_pairs(hand_active):
    got = {(r.client1, r.client2): (int(r.total_piece_size), r.num_deals, r.distinct_piece_cids)
           for r in reports.duplicate_deals_across_clients(hand_active).collect()}
    assert got == {
        ("A", "B"): (45, 3, 2), ("B", "A"): (25, 3, 2), ("A", "C"): (5, 1, 1),
        ("C", "A"): (5, 1, 1), ("B", "C"): (5, 1, 1), ("C", "B"): (5, 1, 1),
    }


def test_hand_sized_per_provider(hand_active):
    got = [(r.provider, int(r.num_deals), int(r.total_piece_size), r.num_distinct_piece_cids)
           for r in reports.duplicate_deals_per_sp(hand_active).collect()]
    assert got == [("X", 3, 40, 1)]


def test_hand_sized_per_piece_in_order(hand_active):
    per_cid = reports.duplicate_deals_per_cid(hand_active)
    got = [(r.piece_cid, r.num_distinct_clients, int(r.total_piece_size), r.num_deals, r.num_distinct_providers)
           for r in per_cid.collect()]
    assert sorted(got) == [("P", 2, 40, 3, 1), ("Q", 3, 15, 3, 2)]
    ranked = [(r.rank, r.piece_cid) for r in reports.pieces_by_size(per_cid).collect()]
    assert ranked == [(1, "P"), (2, "Q")]


def test_rank_tie_break_by_piece(spark):
    per_cid = spark.createDataFrame(
        [("b", 5), ("a", 5), ("c", 9), ("d", 1)], "piece_cid string, total_piece_size int"
    ).selectExpr("piece_cid", "CAST(total_piece_size AS DECIMAL(38,0)) AS total_piece_size").repartition(3)
    got = [(r.rank, r.piece_cid) for r in reports.pieces_by_size(per_cid).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b"), (4, "d")]


def test_hot_piece_is_split_without_changing_pairs(spark, monkeypatch):
    # Many clients on one piece: the salted join must give every ordered pair once.
    rows = [(i, "HOT", 1, True, f"c{i % 7}", "p", "l", 0, T + 5, 0, 0, 0, 1, 0, -1) for i in range(60)]
    schema = (
        "deal_id bigint, piece_cid string, piece_size bigint, verified_deal boolean, client string, "
        "provider string, label string, start_epoch int, end_epoch int, storage_price_per_epoch bigint, "
        "provider_collateral bigint, client_collateral bigint, sector_start_epoch int, "
        "last_updated_epoch int, slash_epoch int"
    )
    active = spark.createDataFrame(rows, schema)
    monkeypatch.setattr(reports, "HOT_PIECE_PARTIES", 2)
    pairs = reports.cross_client_matches(active)
    assert pairs.count() == 60 * 60 - sum((60 // 7 + (1 if k < 60 % 7 else 0)) ** 2 for k in range(7))
    report = {(r.client1, r.client2): r.num_deals for r in reports.duplicate_deals_across_clients(active).collect()}
    assert len(report) == 42
    assert sum(report.values()) == pairs.count()


def test_epoch_conversions(spark):
    from pieceledger.functions.epochs import epoch_to_unix, timestamp_to_epoch

    df = spark.createDataFrame([(0,), (1,), (-1,), (36744320,), (-2,)], "e int")
    got = [r[0] for r in df.select(epoch_to_unix("e")).collect()]
    assert got == [1598306400, 1598306430, 0, 2700636000, 1598306340]
    base = dt.datetime(2020, 8, 24, 22, 0, 0, tzinfo=dt.timezone.utc)
    ts = spark.createDataFrame(
        [(base + dt.timedelta(seconds=29.4),), (base + dt.timedelta(seconds=29.6),), (base - dt.timedelta(seconds=45),)],
        "t timestamp",
    )
    assert [r[0] for r in ts.select(timestamp_to_epoch("t")).collect()] == [0, 1, -1]


def test_pair_report_equals_aggregated_deal_pairs(spark, tables_dir):
    from pyspark.sql import functions as F

    pairs = stored_state.cross_client_matches(spark, tables_dir)
    direct = pairs.groupBy("client1", "client2").agg(
        F.sum(F.col("piece_size2").cast("decimal(38,0)")).alias("total_piece_size"),
        F.count(F.lit(1)).alias("num_deals"),
        F.count_distinct("piece_cid").alias("distinct_piece_cids"),
    )
    report = stored_state.duplicate_deals_across_clients(spark, tables_dir)
    assert normalize(report.collect()) == normalize(direct.collect())


def test_renewals_take_the_latest_earlier_deal(spark):
    from pieceledger.operators.renewals import client_deal_renewals

    # (deal_id, client, provider, start, end)
    deals = [
        (1, "A", "X", 0, 100), (2, "A", "Y", 50, 100), (3, "A", "Y", 100, 200), (4, "A", "X", 210, 300), (5, "A", "X", 211, 300),
        (6, "B", "X", 100, 150), (7, "A", "X", 100, 100), (8, "A", "X", 199, 400),
        (9, "C", "X", 0, 95), (10, "C", "X", 97, 300), (11, "C", "X", 100, 100),
    ]
    rows = [(d, "P", 8, True, c, p, s, e, 1, -1) for d, c, p, s, e in deals]
    schema = (
        "deal_id bigint, piece_cid string, piece_size bigint, verified_deal boolean, client string, provider string, "
        "start_epoch int, end_epoch int, sector_start_epoch int, slash_epoch int"
    )
    found = client_deal_renewals(spark.createDataFrame(rows, schema), window=10).collect()
    assert {r.deal_id: (r.previous_deal_id, r.gap_epochs, r.same_provider) for r in found} == {
        3: (7, 0, False), 4: (3, 10, False), 7: (2, 0, False), 10: (9, 2, True), 11: (9, 5, True),
    }
