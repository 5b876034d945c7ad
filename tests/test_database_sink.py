"""The database merge rule and the refusal of text a database cannot store.

No database is started here; the statement text and the row split are
checked, and the write path needs a reachable database.
"""

from __future__ import annotations

from pieceledger.sinks import database


def test_merge_changes_only_state_columns():
    sql = database.merge_statement("deals", "deals_staging")
    update = sql.split("WHEN MATCHED THEN UPDATE SET ")[1].split(" WHEN NOT MATCHED")[0]
    assert [p.split(" = ")[0] for p in update.split(", ")] == [
        "sector_start_epoch", "last_updated_epoch", "slash_epoch"
    ]
    assert "INSERT (deal_id, piece_cid," in sql
    pg = database.merge_statement("deals", "deals_staging", "on_conflict")
    assert "ON CONFLICT (deal_id) DO UPDATE SET sector_start_epoch = EXCLUDED.sector_start_epoch" in pg


def test_nul_text_is_rejected(spark):
    schema = (
        "deal_id bigint, piece_cid string, piece_size bigint, verified_deal boolean, client string, "
        "provider string, label string, start_epoch int, end_epoch int, storage_price_per_epoch bigint, "
        "provider_collateral bigint, client_collateral bigint, sector_start_epoch int, "
        "last_updated_epoch int, slash_epoch int"
    )
    # Made-up rows: the second label holds a NUL character.
    rows = [(1, "p", 1, True, "c", "s", "fine", 0, 1, 0, 0, 0, 1, 1, -1),
            (2, "p", 1, True, "c", "s", "bad\x00label", 0, 1, 0, 0, 0, 1, 1, -1)]
    ok, rejected = database.split_storable(spark.createDataFrame(rows, schema))
    assert [r.deal_id for r in ok.collect()] == [1]
    assert [r.deal_id for r in rejected.collect()] == [2]
