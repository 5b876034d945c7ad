"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are put on a grid of whole numbers, so sums and products over all vectors
are exact however Spark groups them.  Two passes gather the column sums and then
the scatter around the mean.  What reaches the driver has the size of one
covariance matrix, whatever the number of vectors.

The centred scatter is factored by a pivoted Cholesky decomposition, and one-sided
Jacobi rotations make the columns of the triangular factor orthogonal.  The squared
norms of the rotated columns are the eigenvalues, the normalised columns the
components.  The covariance is never diagonalised itself, so small eigenvalues keep
their precision.

Vectors that are null, empty, or hold null or non-finite entries are left out, as
are vectors of another length than the most frequent one (of equally frequent ones
the longest).  Repeated rows count each time.  Directions without variance have no
component.  An entry of 2**15 or more is an error, as its products would not be exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pieceledger.llm.stored import with_fields

#: Grid steps from 0 to 1, and what the grid adds to every entry.
STEPS, OFFSET = 1024, 100_000
LARGEST = 2.0**15
EPS = np.finfo(np.float64).eps


class Whitening(NamedTuple):
    """``count`` vectors have the mean ``centre + rest / count`` on the grid; ``components`` are columns, largest variance first."""

    count: int
    centre: np.ndarray
    rest: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def grid_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the places of its usable vectors in the column, and their entries on the grid."""
    column = column.cast(pa.large_list(pa.float64()))
    size = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten().to_numpy(zero_copy_only=False)  # a null entry becomes NaN
    ends = np.cumsum(size)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
    usable = (size > 0) & (bad[ends] == bad[ends - size])
    for length in np.unique(size[usable]):
        places = np.flatnonzero(usable & (size == length))
        values = entries[(ends[places] - length)[:, None] + np.arange(length)]
        if np.abs(values).max() >= LARGEST:
            raise ValueError(f"an embedding entry is {LARGEST:.0f} or more")
        yield places, np.floor(values * STEPS).astype(np.int64) + OFFSET


def _added_up(vectors: DataFrame, totals) -> dict[tuple[int, int], int]:
    """``totals`` turns batches of rows into exact sums by (length, cell); Spark adds up those of all tasks."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, cells in totals(batch.column(0)):
                found[length] = found.get(length, 0) + cells.astype(object)  # Python integers have no upper end
        for length, cells in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(cells), length)), pa.array(np.arange(len(cells))), pa.array([Decimal(int(x)) for x in cells], pa.decimal128(38, 0))],
                names=["length", "cell", "value"],
            )

    sums = vectors.mapInArrow(own, "length bigint, cell bigint, value decimal(38,0)").groupBy("length", "cell").agg(F.sum("value").alias("value"))
    return {(r["length"], r["cell"]): int(r["value"]) for r in sums.collect()}


def _products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows in whole numbers; a block is small enough for floating point to stay exact."""
    at_once = max(1, int(2.0**53 // max(1.0, float(np.abs(rows).max()) ** 2)))
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    for at in range(0, len(rows), at_once):
        block = rows[at : at + at_once].astype(np.float64)
        total += (block.T @ block).astype(np.int64).astype(object)
    return total


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``: triangular up to the order of its rows, one column per direction with variance."""
    left, columns = np.diag(matrix).copy(), []
    least = len(matrix) * EPS * left.max(initial=0)
    factor = np.zeros((len(matrix), 0))
    while len(columns) < len(matrix) and left.max() > least:
        pivot = int(np.argmax(left))
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[columns] = 0
        factor = np.column_stack([factor, column])
        left -= column**2
        columns.append(pivot)
        left[columns] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The factor after Jacobi rotations of its columns; disjoint pairs turn together."""
    a = factor.copy()
    width = a.shape[1]
    players = np.arange(width + width % 2)
    worst = np.inf if width > 1 else 0.0
    while worst > len(a) * EPS:
        worst = 0.0
        for _ in range(len(players) - 1):
            p, q = players[: len(players) // 2], players[: len(players) // 2 - 1 : -1]
            both = (p < width) & (q < width)
            p, q = p[both], q[both]
            left, right = a[:, p], a[:, q]
            pp, qq, pq = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            cosine = np.abs(pq) / np.sqrt(pp * qq)
            worst = max(worst, float(cosine.max()))
            turn = cosine > EPS
            zeta = (qq - pp) / np.where(turn, 2 * pq, 1)
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            c = 1 / np.hypot(1, tangent)
            a[:, p], a[:, q] = c * left - c * tangent * right, c * tangent * left + c * right
            players = np.concatenate([players[:1], players[-1:], players[1:-1]])
    return a


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding") -> Whitening | None:
    """Learn the components from all usable vectors; None if there are none."""
    column = vectors.select(vector_column)

    def sums(entries: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        for _, x in grid_rows(entries):
            yield x.shape[1], np.append(x.sum(axis=0), len(x))

    found = _added_up(column, sums)
    if not found:
        return None
    n, length = max((value, length) for (length, cell), value in found.items() if cell == length)
    total = [found[length, i] for i in range(length)]
    centre = np.array([s // n for s in total], np.int64)
    rest = np.array([s % n for s in total], object)

    def scatter(entries: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        for _, x in grid_rows(entries):
            if x.shape[1] == length:
                yield length, _products(x - centre)[np.triu_indices(length)]

    cells = _added_up(column, scatter)
    covariance = np.zeros((length, length))
    for cell, (i, j) in enumerate(zip(*np.triu_indices(length))):
        covariance[i, j] = covariance[j, i] = (n * cells[length, cell] - rest[i] * rest[j]) / n**2
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (rotated**2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")
    components = rotated[:, order] / np.sqrt(variances[order])
    sign = np.sign(components[np.abs(components).argmax(axis=0), np.arange(len(order))]) if len(order) else 1
    return Whitening(n, centre, rest, variances[order], components * sign, float(np.trace(covariance)))


def _whitened(model: Whitening, x: np.ndarray, components: int) -> np.ndarray:
    centred = (x - model.centre) - (model.rest / model.count).astype(np.float64)
    return centred @ model.components[:, :components] / np.sqrt(model.variances[:components])


def identity_error(vectors: DataFrame, model: Whitening, vector_column: str = "embedding", components: int = 8) -> float:
    """How far the whitened vectors' covariance is from the identity: its largest entry that is not as it should be."""
    components = min(components, len(model.variances))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components))
        for batch in batches:
            for _, x in grid_rows(batch.column(0)):
                if x.shape[1] == len(model.centre):
                    white = _whitened(model, x, components)
                    total += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    rows = vectors.select(vector_column).mapInArrow(own, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((components + 1, components))
    for r in rows:
        total.flat[r["cell"]] = r["value"] / model.count
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(components)).max(initial=0))


def whiten_vectors(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 8) -> DataFrame:
    """id, deviation and whitened (one value per component) of every usable vector.

    ``deviation`` is the squared distance from the mean on the grid, times the
    squared number of vectors, which makes it a whole number; null from 2**63 on.
    """
    rest = model.rest.astype(np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in grid_rows(batch.column(1)):
                if x.shape[1] != len(model.centre):
                    continue
                away = x - model.centre
                rough = ((away - (model.rest / model.count).astype(np.float64)) ** 2).sum(axis=1) * float(model.count) ** 2
                exact = ((away * model.count - rest) ** 2).sum(axis=1)  # right modulo 2**64, so right where the rough value fits
                white = _whitened(model, x, components)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(places)), pa.array(exact, mask=rough > 2.0**63 * (1 - 1e-9)),
                    pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), white.shape[1]).cast(pa.list_(pa.float64())) if white.shape[1] else pa.array([[]] * len(x), pa.list_(pa.float64())),
                ], names=[id_column, "deviation", "whitened"])

    source = vectors.select(id_column, vector_column)
    return source.mapInArrow(rows, with_fields(source.select(id_column).schema, "deviation bigint, whitened array<double>"))
