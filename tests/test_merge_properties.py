"""Random made-up snapshots: the closed-form merge equals applying them one by one."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pieceledger.config import DEAL_COLUMNS
from pieceledger.operators import deals, merge

SCHEMA = (
    "deal_id bigint, piece_cid string, piece_size bigint, verified_deal boolean, client string, "
    "provider string, label string, start_epoch int, end_epoch int, storage_price_per_epoch bigint, "
    "provider_collateral bigint, client_collateral bigint, sector_start_epoch int, "
    "last_updated_epoch int, slash_epoch int"
)


def _deal(d, tag, state):
    return (d, f"p{d % 3}", 10 + d, True, f"c{tag}", "f0", f"l{tag}", 1, 2, 0, 0, 0, *state)


rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=3),  # snapshot
        st.integers(min_value=0, max_value=6),  # deal id
        st.integers(min_value=0, max_value=20),  # seq
        st.tuples(st.integers(-1, 5), st.integers(-1, 5), st.integers(-1, 5)),
    ),
    max_size=25,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.lists(st.integers(min_value=0, max_value=6), unique=True, max_size=4), st.permutations([1, 2, 3]))
def test_closed_form_equals_sequence(spark, incoming, stored_ids, order):
    stored_rows = [_deal(d, "s", (9, 9, 9)) for d in stored_ids]
    # Keep one row per (snapshot, seq): the member table holds one member per position.
    seen, members = set(), []
    for k, d, seq, state in incoming:
        if (k, seq) not in seen:
            seen.add((k, seq))
            members.append((k, seq, *_deal(d, f"{k}-{seq}", state)))
    stored = spark.createDataFrame(stored_rows, SCHEMA)
    accepted = spark.createDataFrame(members, "snapshot_id bigint, seq bigint, " + SCHEMA)
    steps = spark.createDataFrame([(k, i + 1) for i, k in enumerate(order)], "snapshot_id bigint, step bigint")

    state = {r[0]: tuple(r) for r in stored_rows}
    for k in order:
        snap = sorted((m for m in members if m[0] == k), key=lambda m: m[1])
        first, last = {}, {}
        for m in snap:
            first.setdefault(m[2], m[2:])
            last[m[2]] = m[2:]
        for d in first:
            if d in state:
                state[d] = state[d][:12] + last[d][12:]
            else:
                state[d] = first[d][:12] + last[d][12:]
    want = sorted(state.values())
    got = sorted(tuple(r) for r in merge.merge_through(stored, accepted, steps, None).select(*DEAL_COLUMNS).collect())
    assert got == want
    collapsed = deals.collapse_repeated_keys(accepted)
    got2 = sorted(tuple(r) for r in merge.merge_through(stored, collapsed, steps, None).select(*DEAL_COLUMNS).collect())
    assert got2 == want
    by_step = merge.states_by_step(stored, accepted, len(order), order=steps).filter(f"step = {len(order)}").drop("step")
    assert sorted(tuple(r) for r in by_step.select(*DEAL_COLUMNS).collect()) == want
