"""Whitening: vectors on their leading principal components, scaled to unit variance.

The covariance is summed on the executors; its spectrum is sliced on the driver, where the
matrix of components by components fits whatever the number of vectors. The signs of the
pivots of LDLᵀ, after a shift, count the eigenvalues above that shift. Bisection on the
count isolates each leading eigenvalue, Rayleigh quotient iteration then converges to it,
and the counts on both sides certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

#: Components become the integers ``floor(SCALE * x) + OFFSET``.
SCALE, OFFSET = 64, 1_000_000


def _tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and squared second diagonal of a tridiagonal matrix with equal eigenvalues."""
    rest = matrix.copy()
    for k in range(len(rest) - 2):
        mirror = rest[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            rest[k + 1 :] -= 2 * np.outer(mirror, mirror @ rest[k + 1 :])
            rest[:, k + 1 :] -= 2 * np.outer(rest[:, k + 1 :] @ mirror, mirror)
    return np.diag(rest).tolist(), [0.0, *(np.diag(rest, 1) ** 2).tolist()]


class Spectrum:
    """The leading eigenvalues of a covariance matrix and their unit eigenvectors."""

    def __init__(self, matrix: np.ndarray, most: int) -> None:
        self.matrix, self.diagonals = matrix, _tridiagonal(matrix)
        self.size = float(np.abs(matrix).sum(axis=1).max(initial=0))
        self.close = 8 * np.finfo(float).eps * len(matrix) * max(self.size, 1e-100)
        self.values, self.vectors = np.zeros(0), np.zeros((len(matrix), 0))
        for number in range(1, min(most, len(matrix)) + 1):
            value, vector = self._pair(number)
            self.values, self.vectors = np.append(self.values, value), np.column_stack([self.vectors, vector])

    def above(self, shift: float) -> int:
        """How many eigenvalues exceed ``shift``: as many as LDLᵀ has positive pivots."""
        count, pivot, least = 0, 1.0, self.close * 1e-3
        for own, beside in zip(*self.diagonals):
            pivot = own - shift - beside / pivot
            if abs(pivot) < least:
                pivot = -least
            count += pivot > 0
        return count

    def _pair(self, number: int) -> tuple[float, np.ndarray]:
        low, high = -self.size - self.close, self.size + self.close
        while True:
            while high - low > self.close and (self.above(low), self.above(high)) != (number, number - 1):
                low, high = self._half(number, low, high)
            value, vector = self._iterate((low + high) / 2)
            certain = self.above(value + self.close) < number <= self.above(value - self.close)
            if certain or high - low <= self.close:
                return value, vector
            low, high = self._half(number, low, high)

    def _half(self, number: int, low: float, high: float) -> tuple[float, float]:
        middle = (low + high) / 2
        return (middle, high) if self.above(middle) >= number else (low, middle)

    def _iterate(self, shift: float) -> tuple[float, np.ndarray]:
        """Rayleigh quotient iteration at right angles to the vectors found so far."""
        vector = self._free(np.random.default_rng(self.vectors.shape[1]).normal(size=len(self.matrix)))
        for turn in range(30):
            off = self.matrix - (shift + self.close / 64) * np.eye(len(self.matrix))
            vector = self._free(np.linalg.solve(off, vector))
            value = float(vector @ self.matrix @ vector)
            if np.linalg.norm(self.matrix @ vector - value * vector) <= self.close:
                break
            shift = value if turn else shift  # the first two steps stay near the isolated eigenvalue
        return value, vector

    def _free(self, vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - self.vectors @ (self.vectors.T @ vector)
        return vector / np.linalg.norm(vector)


@dataclass
class Whitening:
    """How many vectors were fitted, their sums, and the leading components."""

    n: int
    sums: np.ndarray
    spectrum: Spectrum | None
    explained: list[float]


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(rows: DataFrame, column: str) -> np.ndarray:
    """The sum of every component, exact for integers."""
    totals = rows.select(F.posexplode(column).alias("place", "x")).groupBy("place").agg(F.sum("x").alias("total"))
    return np.array([row["total"] for row in sorted(totals.collect())])


def _covariance(rows: DataFrame, column: str, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean product of every two components, after centring."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                matrix = centred(_matrix(batch.column(0)))
                total = total + matrix.T @ matrix
        if np.ndim(total):
            row, place = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(place), pa.array(total[row, place])], names=["row", "place", "total"])

    sums = rows.select(column).mapInArrow(multiply, "row long, place long, total double").groupBy("row", "place").agg(F.sum("total").alias("total"))
    found = np.array(sums.collect()).reshape(-1, 3)  # one row per pair of components
    row, place = found[:, :2].astype(int).T
    matrix = np.zeros((row.max() + 1,) * 2)
    matrix[row, place] = matrix[place, row] = found[:, 2] / n
    return matrix


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the integer components of every usable vector, as a stored table.

    Vectors that are null or hold null or non-finite components are left out. Shorter
    vectors count as if filled up with zeros. Repeated rows all stay.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    kept = embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    dims = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    x = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE) + OFFSET)
    missing = F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(dims) - F.size("embedding"))
    return stored(kept.select("vec_id", F.concat(x, missing).alias("x")), "whole-vectors")


def fit_whitening(vectors: DataFrame, most: int = 32) -> Whitening:
    """Fit on the ``x`` of all ``vectors``; without any there are no components."""
    n, sums = vectors.count(), _sums(vectors, "x")
    if not len(sums):
        return Whitening(n, sums, None, [])
    covariance = _covariance(vectors, "x", n, lambda x: (x * n - sums) / n)
    spectrum = Spectrum(covariance, most)
    total = np.trace(covariance)
    return Whitening(n, sums, spectrum, (spectrum.values / total if total else spectrum.values).tolist())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id`` with ``deviation`` and ``whitened``, as a stored table.

    ``deviation`` is the exact sum of ``(n * x - sum of x) ** 2`` over the components; null
    if it exceeds 64 bits. ``whitened`` has one value per leading component; a component
    along which the vectors don't vary has nulls.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    n, sums = model.n, model.sums
    axes, varies = np.zeros((len(sums), 0)), np.zeros(0, dtype=bool)
    if model.spectrum:
        varies = model.spectrum.values > model.spectrum.close
        axes = model.spectrum.vectors / np.sqrt(np.where(varies, model.spectrum.values, 1))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = _matrix(batch.column(1)) * n - sums
            if len(sums) * float(np.abs(away).max(initial=0)) ** 2 >= 2.0**63:
                squares = [sum(int(x) ** 2 for x in row) for row in away]
                deviation = [square if square < 2**63 else None for square in squares]
            else:
                deviation = (away**2).sum(axis=1)
            scores = pa.array((away / n @ axes).ravel(), mask=np.tile(~varies, len(away)))
            offsets = pa.array(np.arange(len(away) + 1) * len(varies), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(offsets, scores)],
                names=["vec_id", "deviation", "whitened"])

    return stored(vectors.select("vec_id", "x").mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>"), "whitened")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    varying = whitened.select(F.filter("whitened", lambda x: x.isNotNull()).alias("whitened")).where(F.size("whitened") > 0)
    sums = _sums(varying, "whitened")
    if not len(sums):
        return 0.0
    covariance = _covariance(varying, "whitened", model.n, lambda x: x - sums / model.n)
    return float(np.abs(covariance - np.eye(len(sums))).max())
