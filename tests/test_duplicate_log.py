"""The incremental duplicate report equals the full one after every snapshot, and snapshots can be withdrawn."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F
from table_rows import normalize

from pieceledger.operators import deals, filters, merge, reports
from pieceledger.plans.publish_job import land_members
from pieceledger.plans.withdraw_job import withdraw_snapshot
from pieceledger.sources import tables
from pieceledger.sources.duplicate_log import DuplicateLog
from pieceledger.sources.ranged_state import RangedState
from pieceledger.sources.store import Store

AS_OF = 3_000_000


@pytest.fixture(scope="module")
def applied(spark, data_root, tmp_path_factory):
    """A store that applied three snapshots, its log, and the state after each step by plain merges."""
    base, tmp_path = f"{data_root}/odd", tmp_path_factory.mktemp("store")
    store, log = Store(spark, str(tmp_path)), DuplicateLog(spark, str(tmp_path / "log"), AS_OF, parts=3, steps_between_bases=1)
    state = RangedState(spark, store.ranged_state_path)
    stored = tables.deal_state(spark, base)
    state.create(stored)
    log.start(state.read(), 0)
    states = [stored]
    for k in (5, 4, 6):
        members = tables.read_table(spark, base, "market_snapshot").filter(F.col("snapshot_id") == k)
        landed, _ = land_members(store, members, k)
        incoming = deals.collapse_repeated_keys(landed)
        if k == 4:  # this step is written, not committed, and repeated
            changed = states[-1].join(incoming.select("deal_id"), "deal_id", "semi")
            log.record(len(states), changed, merge.upsert_deals(changed, incoming), k)
        state.apply(incoming, k, follower=partial(log.record, snapshot_id=k))
        states.append(merge.upsert_deals(states[-1], incoming).persist())
    return store, log, states


def test_report_and_alerts_follow_the_state(applied):
    store, log, states = applied
    full = [reports.duplicate_deals_per_cid(filters.active_deals(s, AS_OF)).collect() for s in states]
    for step, want in enumerate(full):
        assert normalize(log.report(step).collect()) == normalize(want), step
    known, want = {r.piece_cid for r in full[0]}, []
    for step, k in enumerate((5, 4, 6), 1):
        clients = {}
        for r in filters.active_deals(states[step], AS_OF).select("piece_cid", "client").collect():
            clients.setdefault(r.piece_cid, set()).add(r.client)
        new = [r for r in full[step] if r.piece_cid not in known]
        want += [(r.piece_cid, k, tuple(sorted(clients[r.piece_cid])), r.num_deals, str(r.total_piece_size)) for r in new]
        known |= {r.piece_cid for r in new}
    assert want and normalize(log.alerts(3).collect()) == sorted(want, key=repr)
    assert log.follows(3) and not log.follows(4)


def test_withdrawn_snapshot_leaves_no_trace(spark, data_root, applied):
    store, log, states = applied
    assert withdraw_snapshot(store, 4) and withdraw_snapshot(store, 4) == [] and withdraw_snapshot(store, 99) == []
    want = states[0]
    landed = spark.read.parquet(store.landing_path)
    for k in (5, 6):
        want = merge.upsert_deals(want, deals.collapse_repeated_keys(landed.filter(F.col("snapshot_id") == k)))
    state = RangedState(spark, store.ranged_state_path)
    assert normalize(state.read().collect()) == normalize(want.collect())
    assert state.apply(landed.filter(F.col("snapshot_id") == 4), 4) == []
    # The log missed the withdrawal, so it counts the state anew.
    step = state.latest().step
    assert not log.follows(step)
    log.start(state.read(), step)
    assert normalize(log.report(step).collect()) == normalize(reports.duplicate_deals_per_cid(filters.active_deals(want, AS_OF)).collect())
