"""Estimates checked against exact answers computed in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from pieceledger.operators import estimates
from pieceledger.plans import estimates as est
from pieceledger.plans import stored_state


@pytest.fixture(scope="module")
def active_rows(spark, tables_dir):
    return stored_state.active_deals(spark, tables_dir).collect()


def test_distinct_counts_per_piece(spark, tables_dir, active_rows):
    clients, providers, n, size = defaultdict(set), defaultdict(set), defaultdict(int), defaultdict(int)
    for r in active_rows:
        clients[r.piece_cid].add(r.client)
        providers[r.piece_cid].add(r.provider)
        n[r.piece_cid] += 1
        size[r.piece_cid] += r.piece_size
    got = {r.piece_cid: r for r in est.approx_distinct_counts_per_piece(spark, tables_dir).collect()}
    assert set(got) == set(n)
    for p, r in got.items():
        assert r.num_deals == n[p] and int(r.total_piece_size) == size[p]
        assert abs(r.est_clients - len(clients[p])) <= 0.05 * len(clients[p])
        assert abs(r.est_providers - len(providers[p])) <= 0.05 * len(providers[p])


def test_distinct_pieces_per_client(spark, tables_dir, active_rows):
    pieces, n = defaultdict(set), defaultdict(int)
    for r in active_rows:
        pieces[r.client].add(r.piece_cid)
        n[r.client] += 1
    got = {r.client: r for r in est.approx_distinct_pieces_per_client(spark, tables_dir).collect()}
    assert set(got) == set(n)
    for c, r in got.items():
        assert r.active_deals == n[c]
        assert abs(r.est_pieces - len(pieces[c])) <= 0.05 * len(pieces[c])


def test_median_within_rank_band(spark, tables_dir, active_rows):
    durations = defaultdict(list)
    for r in active_rows:
        durations[r.provider].append(r.end_epoch - r.start_epoch)
    got = {r.provider: r for r in est.approx_deal_duration_median(spark, tables_dir).collect()}
    assert set(got) == set(durations)
    for p, r in got.items():
        xs = sorted(durations[p])
        n = len(xs)
        assert r.active_deals == n
        band = max(1, 0.01 * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.est_median_duration]
        assert any(abs(k - math.ceil(n / 2)) <= band for k in ranks)


def test_top_pieces(spark, tables_dir, active_rows):
    phi = 0.001
    counts = defaultdict(int)
    for r in active_rows:
        counts[r.piece_cid] += 1
    total = len(active_rows)
    got = {r.piece_cid: r.est_deals for r in est.approx_top_pieces_by_copies(spark, tables_dir).collect()}
    for p, c in counts.items():
        if c >= phi * total:
            assert p in got
        if c < phi * total / 2:
            assert p not in got
    for p, e in got.items():
        assert abs(e - counts[p]) <= phi * total / 2


def _jaccard(active_rows):
    sets = defaultdict(set)
    for r in active_rows:
        sets[r.client].add(r.piece_cid)
    names = sorted(sets)
    out = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            inter = len(sets[a] & sets[b])
            out[(a, b)] = inter / len(sets[a] | sets[b])
    return out


def test_client_overlap_band(spark, tables_dir, active_rows):
    exact = _jaccard(active_rows)
    got = {(r.client1, r.client2): r.est_similarity for r in est.approx_client_overlap(spark, tables_dir).collect()}
    for pair, j in exact.items():
        if j >= 0.5:
            assert pair in got, (pair, j)
        if j < 0.3:
            assert pair not in got, (pair, j)
    for pair, e in got.items():
        assert pair[0] < pair[1]
        assert abs(e - exact[pair]) <= 0.1


def test_client_overlap_on_made_up_sets(spark):
    # Made-up clients: a and b share 9 of 11 pieces, c shares one piece with a.
    rows = [("a", f"p{i}") for i in range(10)] + [("b", f"p{i}") for i in range(1, 11)] + [("c", "p0"), ("c", "q")]
    active = spark.createDataFrame(rows, "client string, piece_cid string")
    got = {(r.client1, r.client2): r.est_similarity for r in estimates.approx_client_overlap(active).collect()}
    assert set(got) == {("a", "b")}
    assert abs(got[("a", "b")] - 9 / 11) <= 0.1


def test_components_against_union_find(spark, tables_dir, active_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_client = {}
    for r in active_rows:
        find(r.client)
        if r.piece_cid in first_client:
            a, b = find(first_client[r.piece_cid]), find(r.client)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_client[r.piece_cid] = r.client
    groups = defaultdict(list)
    for c in list(parent):
        groups[find(c)].append(c)
    want = sorted((c, min(g), len(g)) for g in groups.values() for c in g)
    got = sorted(tuple(r) for r in est.client_share_components(spark, tables_dir).collect())
    assert got == want


def test_components_on_a_chain(spark):
    # Made-up chain c0 - c1 - ... - c5 through pieces p0..p4, plus a loner.
    rows = [(f"c{i}", f"p{i}") for i in range(5)] + [(f"c{i + 1}", f"p{i}") for i in range(5)] + [("z", "solo")]
    active = spark.createDataFrame(rows, "client string, piece_cid string")
    got = sorted(tuple(r) for r in estimates.share_components(active).collect())
    assert got == [(f"c{i}", "c0", 6) for i in range(6)] + [("z", "z", 1)]


def test_components_on_a_long_chain(spark):
    # Made-up chain of 40 clients, listed so labels must travel the whole chain.
    n = 40
    rows = [(f"c{i:02d}", f"p{i}") for i in range(n - 1)] + [(f"c{i + 1:02d}", f"p{i}") for i in range(n - 1)]
    active = spark.createDataFrame(rows, "client string, piece_cid string")
    got = {tuple(r) for r in estimates.share_components(active).collect()}
    assert got == {(f"c{i:02d}", "c00", n) for i in range(n)}


def test_overlap_with_crowded_bucket_is_split(spark, monkeypatch):
    from pieceledger.operators import reports

    # Made-up: twelve clients holding the same three pieces all meet in one bucket per band.
    rows = [(f"c{i:02d}", p) for i in range(12) for p in ("a", "b", "c")] + [("z", "q")]
    active = spark.createDataFrame(rows, "client string, piece_cid string")
    monkeypatch.setattr(reports, "HOT_PIECE_PARTIES", 3)
    got = {(r.client1, r.client2): r.est_similarity for r in estimates.approx_client_overlap(active).collect()}
    assert set(got) == {(f"c{i:02d}", f"c{j:02d}") for i in range(12) for j in range(i + 1, 12)}
    assert set(got.values()) == {1.0}
