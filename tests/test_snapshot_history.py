"""Closed-form state over time, checked against applying snapshots one by one."""

from __future__ import annotations

import pytest
from table_rows import normalize
from pyspark.sql import functions as F

from pieceledger.config import DEAL_COLUMNS, STATE_COLUMNS
from pieceledger.functions.epochs import timestamp_to_epoch
from pieceledger.operators import deals, filters, merge, reports, storage
from pieceledger.plans import snapshot_history as h
from pieceledger.sources import tables


@pytest.fixture(scope="module")
def sequential(spark, tables_dir):
    """States after each snapshot, by id order and by arrival order, as Python dicts."""
    stored = tables.deal_state(spark, tables_dir)
    collapsed = deals.collapse_repeated_keys(deals.validate_deals(tables.snapshot_members(spark, tables_dir)))
    files = tables.snapshot_files(spark, tables_dir).orderBy("snapshot_id").collect()
    ids = [f.snapshot_id for f in files]
    arrival = [f.snapshot_id for f in sorted(files, key=lambda f: (f.arrived_at, f.snapshot_id))]
    rows = {}
    for k in ids:
        rows[k] = {r.deal_id: r for r in collapsed.filter(F.col("snapshot_id") == k).select(*DEAL_COLUMNS).collect()}
    base = {r.deal_id: tuple(r) for r in stored.collect()}
    state_idx = [DEAL_COLUMNS.index(c) for c in STATE_COLUMNS]

    def apply(order):
        state = dict(base)
        out = [dict(state)]
        for k in order:
            for d, r in rows[k].items():
                if d in state:
                    old = list(state[d])
                    for i in state_idx:
                        old[i] = r[i]
                    state[d] = tuple(old)
                else:
                    state[d] = tuple(r)
            out.append(dict(state))
        return out

    taken = {r.snapshot_id: r.e for r in tables.snapshot_files(spark, tables_dir).select(
        "snapshot_id", timestamp_to_epoch("taken_at").alias("e")).collect()}
    return {"by_id": apply(ids), "by_arrival": apply(arrival), "ids": ids, "arrival": arrival, "taken": taken}


def _as_rows(state: dict) -> list[tuple]:
    return normalize(tuple(v) for v in state.values())


def test_state_as_of_matches_sequential_merges(spark, tables_dir, sequential):
    for k in (0, 1, 3, 6):
        got = normalize(h.deal_state_as_of(spark, tables_dir, k).collect())
        assert got == _as_rows(sequential["by_id"][k]), k


def test_upsert_one_snapshot_and_replay(spark, tables_dir):
    stored = tables.deal_state(spark, tables_dir)
    members = tables.snapshot_members(spark, tables_dir).filter("snapshot_id = 6")
    incoming = deals.collapse_repeated_keys(deals.validate_deals(members))
    once = merge.upsert_deals(stored, incoming)
    twice = merge.upsert_deals(once, incoming)
    a, b = normalize(once.collect()), normalize(twice.collect())
    assert a == b
    assert normalize(h.upsert_deals(spark, tables_dir, 6).collect()) == a
    assert once.filter(" OR ".join(f"{c} IS NULL" for c in DEAL_COLUMNS)).count() == 0


def test_final_state_in_arrival_order(spark, tables_dir, sequential):
    got = normalize(h.merged_state_final(spark, tables_dir).collect())
    assert got == _as_rows(sequential["by_arrival"][-1])


def test_active_deals_by_snapshot(spark, tables_dir, sequential):
    want = []
    idx = {c: i for i, c in enumerate(DEAL_COLUMNS)}
    for step, k in enumerate(sequential["ids"], start=1):
        t = sequential["taken"][k]
        active = [
            r for r in sequential["by_id"][step].values()
            if r[idx["verified_deal"]] and r[idx["sector_start_epoch"]] > 0 and r[idx["slash_epoch"]] < 0
            and r[idx["end_epoch"]] > t
        ]
        want.append((k, len(active), sum(r[idx["piece_size"]] for r in active), len({r[idx["piece_cid"]] for r in active})))
    got = [(r.snapshot_id, r.active_deals, int(r.active_bytes), r.distinct_pieces)
           for r in h.active_deals_by_snapshot(spark, tables_dir).orderBy("snapshot_id").collect()]
    assert got == want


def test_history_versions(spark, tables_dir, sequential):
    idx = [DEAL_COLUMNS.index(c) for c in STATE_COLUMNS]
    want = []
    states = sequential["by_id"]
    deals_seen = set().union(*[s.keys() for s in states])
    for d in deals_seen:
        versions = []
        prev = None
        for k, s in enumerate(states):
            if d not in s:
                continue
            cur = tuple(s[d][i] for i in idx)
            if prev is None or cur != prev:
                versions.append((k, cur))
            prev = cur
        for j, (k, cur) in enumerate(versions):
            nxt = versions[j + 1][0] if j + 1 < len(versions) else None
            want.append((d, k, nxt, *cur))
    got = normalize(h.deal_state_history(spark, tables_dir).collect())
    assert got == normalize(want)


def test_state_regressions(spark, tables_dir, sequential):
    states = sequential["by_arrival"]
    i = DEAL_COLUMNS.index("last_updated_epoch")
    want = []
    for step, k in enumerate(sequential["arrival"], start=1):
        before, after = states[step - 1], states[step]
        for d, r in after.items():
            if d in before and r[i] < before[d][i]:
                want.append((k, d, before[d][i], r[i]))
    got = normalize(h.state_regressions(spark, tables_dir).collect())
    assert got == normalize(want)


def test_deal_state_versions_on_odd_rows(spark):
    # Two snapshots: deal 1 unchanged then changed, deal 2 only in the second.
    schema = ", ".join(
        ["snapshot_id bigint", "deal_id bigint"] + [f"{c} int" for c in STATE_COLUMNS]
    )
    collapsed = spark.createDataFrame([(1, 1, 5, 5, -1), (2, 1, 5, 6, -1), (2, 2, 1, 1, -1)], schema)
    stored = spark.createDataFrame([(1, 5, 5, -1)], ", ".join(["deal_id bigint"] + [f"{c} int" for c in STATE_COLUMNS]))
    order = spark.createDataFrame([(1, 1), (2, 2)], "snapshot_id bigint, step bigint")
    got = sorted(tuple(r) for r in merge.state_versions(stored, collapsed, order).collect())
    assert got == [(1, 0, 2, 5, 5, -1), (1, 2, None, 5, 6, -1), (2, 2, None, 1, 1, -1)]


def test_provider_active_bytes_by_snapshot(spark, tables_dir, sequential):
    idx = {c: i for i, c in enumerate(DEAL_COLUMNS)}
    want = {}
    for step, k in enumerate(sequential["ids"], start=1):
        t = sequential["taken"][k]
        for r in sequential["by_id"][step].values():
            if r[idx["verified_deal"]] and r[idx["sector_start_epoch"]] > 0 and r[idx["slash_epoch"]] < 0 \
                    and r[idx["end_epoch"]] > t:
                e = want.setdefault((k, r[idx["provider"]]), [0, 0, set()])
                e[0] += 1
                e[1] += r[idx["piece_size"]]
                e[2].add(r[idx["client"]])
    got = {(r.snapshot_id, r.provider): (r.active_deals, int(r.active_bytes), r.distinct_clients)
           for r in h.provider_active_bytes_by_snapshot(spark, tables_dir).collect()}
    assert got == {k: (e[0], e[1], len(e[2])) for k, e in want.items()}


def test_upsert_never_changes_stored_proposals(spark, tables_dir):
    stored = tables.deal_state(spark, tables_dir)
    merged = h.upsert_deals(spark, tables_dir, 6)
    proposal = [c for c in DEAL_COLUMNS if c not in STATE_COLUMNS]
    before = {r[0]: tuple(r[1:]) for r in stored.select(*proposal).collect()}
    after = {r[0]: tuple(r[1:]) for r in merged.select(*proposal).collect()}
    assert all(after[d] == p for d, p in before.items())


def test_reports_by_snapshot_equal_reports_on_that_state(spark, tables_dir):
    k = 3
    taken = {r.snapshot_id: r.taken_epoch for r in h.timestamp_to_epoch(spark, tables_dir).collect()}
    active = filters.active_deals(h.deal_state_as_of(spark, tables_dir, k), taken[k]).cache()
    pieces = h.duplicate_pieces_by_snapshot(spark, tables_dir).filter(F.col("snapshot_id") == k).drop("snapshot_id")
    assert normalize(pieces.collect()) == normalize(reports.duplicate_deals_per_cid(active).collect())
    columns = ["client", "active_deals", "active_bytes", "distinct_pieces"]
    clients = h.client_active_bytes_by_snapshot(spark, tables_dir).filter(F.col("snapshot_id") == k)
    assert normalize(clients.select(columns).collect()) == normalize(storage.client_active_storage(active).select(columns).collect())
