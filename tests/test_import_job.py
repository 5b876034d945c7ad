"""The import asks for addresses in steps, keeps what earlier steps found, and rebuilds the report."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pieceledger.plans import import_job
from pieceledger.plans.table_writes import read_report
from pieceledger.sources import tables
from pieceledger.sources.store import Store


def _service():
    """Made-up addresses; clients whose id ends in 3 have none."""

    def answer(requests: pd.DataFrame) -> pd.DataFrame:
        replies = [(None, "not found") if client.endswith("3") else (f"f1{client}", None) for client in requests["client"]]
        return pd.DataFrame(replies, columns=["client_address", "error"])

    return answer


def test_lookups_in_steps(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(import_job, "LOOKUPS_PER_CALLER", 2)
    base = f"{data_root}/sf0.001"
    members = tables.snapshot_members(spark, base).filter("snapshot_id = 6")
    store = Store(spark, str(tmp_path / "store"))
    state = tables.deal_state(spark, base)
    report = import_job.import_snapshot(store, members, 6, _service(), initial_state=state, lookups_at_once=2, report_as_of_epoch=2_985_600)
    mapping = {r.client: r.client_address for r in store.read_mapping().collect()}
    assert report.clients_looked_up > 8 and len(mapping) == report.clients_resolved
    assert all(address == f"f1{client}" and client[-1] != "3" for client, address in mapping.items())
    assert read_report(spark, store.report_path("duplicate_deals_per_cid")).columns[0] == "piece_cid"
    # Only clients without an address are asked for again.
    asked, appended = import_job.resolve_addresses(store, store.read_state().filter(~F.col("client").endswith("3")), members.limit(0), _service())
    assert (asked, appended) == (0, 0)


def test_unknown_as_of_is_refused():
    with pytest.raises(SystemExit):
        import_job.main(["--members", "m", "--store", "s", "--snapshot-id", "1", "--as-of", "soon"])
