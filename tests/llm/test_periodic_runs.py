"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pieceledger.llm import document_jobs, periodic_runs
from pieceledger.llm.text_arrays import Words


def plain_runs(w: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(w) // 4 + 1):
        start = 0
        while start + q < len(w):
            end = start
            while end + q < len(w) and w[end] == w[end + q]:
                end += 1
            if end > start and end - start + q >= max(6, 4 * q):
                found.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def _sequences(count: int, seed: int):
    """Short sequences over few words, half of them with a periodic end."""
    rng = random.Random(seed)
    for _ in range(count):
        n, kinds = rng.randint(0, 60), rng.choice([1, 2, 2, 3, 4, 9])
        w = [rng.randrange(kinds) for _ in range(n)]
        period, start = rng.randint(1, 7), rng.randrange(n + 1)
        yield [x if i < start else w[start + (i - start) % period] for i, x in enumerate(w)] if rng.random() < 0.5 else w


def test_runs():
    for w in _sequences(3000, 1):
        assert periodic_runs.runs_of(w) == plain_runs(w)


def test_stretches_hold_every_run():
    texts = list(_sequences(300, 2))
    first = np.concatenate([[0], np.cumsum([len(w) for w in texts])])
    hashes = np.array([x for w in texts for x in w], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    start, end = periodic_runs.candidate_stretches(Words(None, None, hashes, first))
    for own, w in enumerate(texts):
        for s, n, _ in plain_runs(w):
            assert ((start <= first[own] + s) & (end >= first[own] + s + n)).any()


@pytest.fixture(scope="module")
def looping(spark, docs):
    """The odd documents and some with runs: nested, side by side, long, and told apart by case only."""
    texts = [" ".join(f"w{x}" for x in w) for w in _sequences(60, 3)]
    texts += ["a " * 7, "A a " * 5, "a a a a a a b " * 6 + "end", "x\t" * 3 + "\n" + "x\x00 " * 8, "é ü " * 4 + "é", " ".join(f"t{i % 9001}" for i in range(50_000))]
    rows = [(1000 + i, t, "en", "s0", "x", "y") for i, t in enumerate(texts)]
    return docs.union(spark.createDataFrame(rows, docs.schema))


def test_find_runs(looping):
    texts = {r.doc_id: r.text or "" for r in looping.collect()}
    found = periodic_runs.find_runs(looping).collect()
    assert len(found) == looping.count()
    for r in found:
        words = [w for w in texts[r.doc_id].replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [tuple(x) for x in r.runs]
        assert r.n_words == len(words) and runs == (plain_runs(words) if len(words) < 1000 else runs)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert [tuple(r.runs[0]) for r in found if r.n_words == 50_000] == [(0, 50_000, 9001)]


def test_empty_table_and_report(looping):
    assert periodic_runs.find_runs(looping.limit(0)).count() == 0
    report = {r.doc_id: r for r in document_jobs.repetition_report(looping).collect()}
    nested = report[1062]
    assert (nested.n_runs, nested.start, nested.length, nested.period, nested.exponent_milli) == (7, 0, 6, 1, 6000) and report[50].start is None
