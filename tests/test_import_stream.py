"""The streaming import applies announced snapshots in arrival order and resumes."""

from __future__ import annotations

import json

from pieceledger.sources.ranged_state import RangedState
from pieceledger.sources.store import Store
from pieceledger.streaming.import_stream import announce_snapshot, run_import_stream


def _body(label: str, updated: int) -> str:
    # A made-up deal body.
    return json.dumps({
        "Proposal": {"PieceCID": {"/": "baga"}, "PieceSize": 2048, "VerifiedDeal": True, "Client": "f0100",
                     "Provider": "f0200", "Label": label, "StartEpoch": 1, "EndEpoch": 9,
                     "StoragePricePerEpoch": "0", "ProviderCollateral": "5", "ClientCollateral": "0"},
        "State": {"SectorStartEpoch": 2, "LastUpdatedEpoch": updated, "SlashEpoch": -1},
    })


def test_arrival_order_and_resume(spark, tmp_path):
    root = str(tmp_path)
    for k, updated in ((1, 10), (2, 20)):
        rows = [(k, 0, "7", _body(f"from-{k}", updated)), (k, 1, "bad", "{")]
        spark.createDataFrame(rows, "snapshot_id bigint, seq bigint, deal_key string, body string").write.parquet(
            f"{root}/data/{k}"
        )
    store = Store(spark, f"{root}/store")
    # Snapshot 2 lands first, then the older snapshot 1: its state is applied last.
    announce_snapshot(spark, f"{root}/manifests", 2, f"{root}/data/2", 1_000_000)
    assert run_import_stream(spark, f"{root}/manifests", store, f"{root}/ckpt") == 1
    announce_snapshot(spark, f"{root}/manifests", 1, f"{root}/data/1", 2_000_000)
    assert run_import_stream(spark, f"{root}/manifests", store, f"{root}/ckpt") == 1
    assert run_import_stream(spark, f"{root}/manifests", store, f"{root}/ckpt") == 0
    (row,) = RangedState(spark, store.ranged_state_path).read().collect()
    assert (row.deal_id, row.label, row.last_updated_epoch) == (7, "from-2", 10)
    rejected = spark.read.parquet(store.quarantine_path).collect()
    assert sorted(r.snapshot_id for r in rejected) == [1, 2]
