"""Whitening against a plain eigenvalue decomposition, and on odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pieceledger.llm import document_jobs
from pieceledger.llm.embedding_whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, whiten_vectors

SCHEMA = "vec_id bigint, embedding array<float>, deviation string, whitened string"


def _check(spark, rows, folder):
    """Write the vectors and compare every column of the job with plain NumPy and Python integers."""
    spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    found = document_jobs.whitened_embeddings(spark, str(folder)).collect()
    kept = [(i, v) for i, v in rows if v and len(v) == 12 and all(c is not None and np.isfinite(c) for c in v)]
    x = np.array([[int(np.floor(1024 * float(np.float32(c)))) + 100_000 for c in v] for _, v in kept])
    n, total = len(x), x.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    variance, axes = variance[::-1], axes[:, ::-1]
    white = (x - total / n) @ axes / np.sqrt(np.maximum(variance, 1e-300))
    deviation = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, total)) for v in x]
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, k) for i, _ in kept for k in range(1, 9))
    by_component = {k: {r.vec_id: r for r in found if r.component == k} for k in range(1, 9)}
    for k, mine in by_component.items():
        sign = np.sign(mine[kept[0][0]].whitened * white[0, k - 1])
        for row, (i, _) in enumerate(kept):
            r = mine[i]
            assert r.n == n and r.deviation == deviation[row] and r.identity_error < 1e-9
            assert r.whitened == pytest.approx(sign * white[row, k - 1], abs=1e-7) and r.explained == pytest.approx(variance[k - 1] / variance.sum(), rel=1e-9)


def test_whitened_embeddings(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 12)) * np.linspace(0.1, 2, 12) @ rng.standard_normal((12, 12)) + 3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())]
    rows += [(900, None), (901, []), (902, [float("nan")] * 12), (903, [float("inf")] + [0.0] * 11), (904, [None] + [0.0] * 11), (905, [1.0] * 5)]
    _check(spark, rows, tmp_path)


def test_empty_and_constant_vectors(spark, tmp_path):
    vectors = spark.createDataFrame([(1, [1.0, 2.0], "x", "y"), (2, [1.0, 2.0], "x", "y")], SCHEMA)
    assert fit_whitening(vectors.limit(0)) is None
    model = fit_whitening(vectors)
    assert model.count == 2 and len(model.variances) == 0
    assert [(r.vec_id, r.deviation, r.whitened) for r in whiten_vectors(vectors, model).collect()] == [(1, 0, []), (2, 0, [])]
    vectors.limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert document_jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("rank", [1, 5, 9])
def test_factor_and_rotation(rank):
    """Few directions, and variances far apart, keep their precision."""
    rng = np.random.default_rng(rank)
    axes = np.linalg.qr(rng.standard_normal((9, 9)))[0][:, :rank]
    variance = 10.0 ** -np.arange(rank)
    matrix = axes * variance @ axes.T
    factor = pivoted_cholesky(matrix)
    rotated = orthogonal_columns(factor)
    assert factor.shape == (9, rank) and np.allclose(factor @ factor.T, matrix, atol=1e-15)
    assert sorted((rotated**2).sum(axis=0))[::-1] == pytest.approx(variance, rel=1e-6)
