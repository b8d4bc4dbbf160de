"""Whiten embeddings: project them on their leading principal components, each with unit variance.

The covariance is added up where the vectors are. Only a matrix as wide as a
vector reaches the driver, which finds the leading eigenvectors without solving
for the others: Householder reflections make the matrix tridiagonal, bisection
with Sturm counts narrows the leading eigenvalues, and inverse iteration gives
their vectors, made orthogonal again within clusters of close eigenvalues. The
projection goes back to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """An Arrow column of equally long lists, without NULLs, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def finite(vector: Column | str) -> Column:
    """Whether an array is there and holds no NULL and no non-finite number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def usual_length(vectors: DataFrame, column: str) -> tuple[int, int]:
    """The length that most arrays have, the shortest among equals, and how many have it."""
    found = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (found["size"], found["count"]) if found else (0, 0)


# The leading eigenvectors of a symmetric matrix ------------------------------


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit reflection vectors that led to it."""
    a, reflections = a.copy(), []
    for k in range(len(a) - 2):
        u = a[k + 1 :, k].copy()
        length = np.linalg.norm(u)
        if not np.any(u[1:]):
            continue
        u[0] += np.copysign(length, u[0])
        u /= np.linalg.norm(u)
        a[k + 1 :, k:] -= 2 * np.outer(u, u @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
        reflections.append((k + 1, u))
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def counts_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of ``at``: the negative pivots of the shifted matrix."""
    tiny = EPS * max(np.abs(off).max(initial=0), np.abs(diagonal).max(), 1e-300)
    pivot = diagonal[0] - at
    found = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = d - at - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot < 0
    return found


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, largest first, bisected until the interval can't shrink."""
    around = np.abs(np.r_[0, off]) + np.abs(np.r_[off, 0])
    rank = len(diagonal) - 1 - np.arange(k)  # so many eigenvalues are smaller
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max() * (1 + EPS) + 1e-300)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = counts_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix and their unit vectors, as rows."""
    diagonal, off, reflections = tridiagonal(a)
    values = leading_values(diagonal, off, k)
    shifted = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    scale, size = np.abs(values).max(initial=0) or 1.0, len(a)
    start, vectors = np.random.default_rng(7), np.zeros((k, size))
    for i, value in enumerate(values):
        cluster = vectors[:i][np.abs(values[:i] - value) < 1e-3 * scale]
        system = shifted - (value + (i + 1) * 4 * EPS * scale) * np.eye(size)  # a little off, so that it can be solved
        v = start.standard_normal(size)
        for _ in range(6):
            for _ in range(2):  # once more for what rounding left
                v = v - (v @ cluster.T) @ cluster
            v = np.linalg.solve(system, v / np.linalg.norm(v))
        for _ in range(2):
            v = v - (v @ cluster.T) @ cluster
        vectors[i] = v / np.linalg.norm(v)
    for begin, u in reversed(reflections):
        vectors[:, begin:] -= 2 * np.outer(vectors[:, begin:] @ u, u)
    return values, vectors


# Over tables -----------------------------------------------------------------


@dataclass
class Whitening:
    """What ``fit`` learned from ``n`` vectors. ``sums`` are exact if the vectors hold integers."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Rows centred, projected on the components and divided by their standard deviations."""
        return (vectors - self.mean) @ (self.components.T / np.sqrt(self.values))


def totals(parts: DataFrame, width: int, kind: type) -> np.ndarray:
    """Rows of (at, v) added up per place, as an array on the driver."""
    out = np.zeros(width, kind)
    for at, v in parts.groupBy("at").agg(F.sum("v").alias("v")).collect():
        out[at] = v
    return out


def scatter(vectors: DataFrame, model: Whitening | None, mean: np.ndarray) -> np.ndarray:
    """The sum over all vectors of the products of their coordinates, after ``mean`` is taken off and ``model`` applied."""
    width = len(mean) if model is None else len(model.values)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.column(0))
            rows = rows - mean if model is None else model.whiten(rows) - mean
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "v"])

    return totals(vectors.mapInArrow(products, "at long, v double"), width * width, np.float64).reshape(width, width)


def fit(vectors: DataFrame, column: str, components: int = 4) -> Whitening:
    """Learn the ``components`` leading principal components of all vectors.

    The vectors are arrays of one length, without NULLs and non-finite numbers.
    Every row counts once; the divisor is their number. There are fewer
    components if the vectors vary in fewer directions, and none without vectors.
    """
    rows = vectors.select(F.col(column).alias("v"))
    whole = rows.schema["v"].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    kind, name = (np.int64, "long") if whole else (np.float64, "double")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = matrix(batch.column(0), kind)
                total = np.r_[own.sum(axis=0), len(own)] + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(kind))], ["at", "v"])

    first = rows.first()
    if first is None:
        return Whitening(0, np.zeros(0, kind), np.zeros(0), np.zeros((0, 0)), 0.0)
    width = len(first["v"])
    *sums, n = totals(rows.mapInArrow(add_up, f"at long, v {name}"), width + 1, kind)
    covariance = scatter(rows, None, np.array(sums) / n) / n
    values, directions = eigenvectors(covariance, min(components, width))
    varied = values > 1e-12 * np.trace(covariance)
    return Whitening(int(n), np.array(sums), values[varied], directions[varied], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest absolute difference, measured over all vectors."""
    if not len(model.values):
        return 0.0
    rows = vectors.select(F.col(column).alias("v"))
    return float(np.abs(scatter(rows, model, np.zeros(len(model.values))) / model.n - np.eye(len(model.values))).max())


def whitened(vector: Column | str, model: Whitening) -> Column:
    """A vector's coordinates along the components, as an array of doubles."""

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        return pa.array(list(model.whiten(matrix(column))) if len(column) else [], pa.list_(pa.float64()))

    return project(vector)


def deviation(vector: Column | str, model: Whitening) -> Column:
    """The squared distance of ``n`` times an integer vector from the sum of all ``n``: exact, NULL if it takes more than 64 bits."""

    @F.arrow_udf("long")
    def distance(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.int64())
        rows = matrix(column, np.int64)
        most = (int(np.abs(rows).max()) * model.n + int(np.abs(model.sums).max())) ** 2 * rows.shape[1]
        away = rows.astype(np.int64 if most < 2**63 else object) * model.n - model.sums.astype(np.int64 if most < 2**63 else object)
        return pa.array([int(x) if x < 2**63 else None for x in (away * away).sum(axis=1)], pa.int64())

    return distance(vector)
