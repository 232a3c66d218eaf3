"""Whiten embeddings: uncorrelated components of variance 1, the strongest first.

Spark sums up the distinct vectors, centred, into one scatter matrix.  What remains is as
small as the matrix: a pivoted Cholesky factor of it, whose columns a one-sided Jacobi
method then rotates until they are orthogonal.  Their squared lengths are the eigenvalues
and their directions the components, so the eigenvalues keep their digits however much
they differ in size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollway.llm.frames import saved

#: Entries become whole numbers: this many steps to one, from this number on.
STEPS = 64
ZERO = 1_000_000

#: Larger entries count as this.
LARGEST = float(1 << 46)

#: Tasks that add up what all others found.
MERGED = 16

EPSILON = np.finfo(float).eps


@dataclass
class Whitening:
    """Distinct vectors and their sums per dimension, eigenvalues and components (a column each)."""

    count: int
    sums: list[int]
    trace: float
    values: np.ndarray
    components: np.ndarray
    error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        near, rest = self.centre()
        return (vectors - near) - rest / self.count

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as its nearest whole number and the rest, times the number of vectors."""
        near = [(2 * s + self.count) // (2 * self.count) for s in self.sums]
        return np.array(near, np.int64), np.array([s - self.count * x for s, x in zip(self.sums, near)], np.int64)

    def whitened(self, vectors: np.ndarray, most: int) -> np.ndarray:
        return self.centred(vectors) @ (self.components[:, :most] / np.sqrt(self.values[:most]))

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distance of each vector from the mean, both times `count`; null beyond 64 bits."""
        near, rest = self.centre()
        apart = vectors - near
        longest = self.count * (int(np.abs(apart).max(initial=0)) + 1)
        if longest * longest * max(1, vectors.shape[1]) < 1 << 63:
            return ((apart * self.count - rest) ** 2).sum(axis=1).tolist()
        exact = ((apart.astype(object) * self.count - rest.astype(object)) ** 2).sum(axis=1)
        return [int(x) if x < 1 << 63 else None for x in exact]


def whole_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`key` and `x`, the vector as whole numbers, of the rows that have a usable one.

    A vector that is null or empty, or holds null, infinite or undefined entries, is left
    out; so is one of another length than most.
    """
    usable = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    entry = lambda v: F.floor(F.greatest(F.least(v.cast("double") * STEPS, F.lit(LARGEST)), F.lit(-LARGEST))) + ZERO
    kept = rows.where((F.size(vector) > 0) & F.forall(vector, usable))
    length = kept.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.where(F.size(vector) == (length.length if length else 0)).select(key, F.transform(vector, entry).alias("x"))


def fit(vectors: DataFrame, most: int = 16) -> Whitening | None:
    """The whitening of the distinct vectors `x`, each counted once; null without any.

    `error` tells how far the covariance of the first `most` whitened components is from
    the identity, measured on those vectors.
    """
    distinct = saved(vectors.select("x").distinct())
    total = _summed(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(total):
        return None
    found = Whitening(int(total[-1]), total[:-1].tolist(), 0.0, np.zeros(0), np.zeros((len(total) - 1, 0)))
    near, rest = found.centre()
    # Whole numbers close to zero have exact products; the mean's fraction is taken off at the end.
    products = _summed(distinct, lambda x: _crossed((x - near).astype(float)), "double").reshape(len(near), -1)
    scatter = products - np.outer(rest, rest / found.count)
    found.trace = float(np.trace(scatter)) / found.count
    found.values, found.components = eigen(scatter / found.count)
    if used := min(most, len(found.values)):
        crossed = _summed(distinct, lambda x: _crossed(found.whitened(x, used)), "double").reshape(used, used)
        found.error = float(np.abs(crossed / found.count - np.eye(used)).max())
    return found


def whiten(vectors: DataFrame, whitening: Whitening | None, most: int = 16, key: str = "vec_id") -> DataFrame:
    """`key`, `deviation` and `whitened`, the first `most` components, of every row of `vectors`."""
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"])
            parts = [batch[key], pa.array(whitening.deviations(x), pa.int64()), pa.array(list(whitening.whitened(x, most)), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(parts, [key, "deviation", "whitened"])

    types = f"`{key}` {vectors.schema[key].dataType.simpleString()}, deviation long, whitened array<double>"
    return (vectors if whitening else vectors.limit(0)).mapInArrow(apply, types)


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor F with F F' = matrix, largest remaining pivot first; a column per unit of rank."""
    left, columns = matrix.copy(), []
    least = len(matrix) * EPSILON * max(np.diag(matrix).max(initial=0.0), 0.0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= least:
            break
        columns.append(left[:, pivot] / np.sqrt(left[pivot, pivot]))
        left -= np.outer(columns[-1], columns[-1])
        left[pivot, :] = left[:, pivot] = 0.0
    return np.array(columns).reshape(len(columns), len(matrix)).T


def eigen(matrix: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues, falling, and unit eigenvectors of a covariance matrix.

    Pairs of the Cholesky factor's columns are turned until all are orthogonal, half of the columns
    against the other half at a time.
    """
    columns = cholesky(matrix)
    count = columns.shape[1]
    order = np.arange(count + count % 2)  # the odd one out rests
    for _ in range(sweeps):
        turned = False
        for _ in range(len(order) - 1):
            a, b = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            both = (a < count) & (b < count)
            a, b = a[both], b[both]
            one, two = columns[:, a], columns[:, b]
            first, second, shared = (one * one).sum(axis=0), (two * two).sum(axis=0), (one * two).sum(axis=0)
            slanted = np.abs(shared) > len(matrix) * EPSILON * np.sqrt(first * second)
            if slanted.any():
                turned = True
                ratio = (second - first) / np.where(slanted, 2 * shared, 1.0)
                tangent = np.where(slanted, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
                cosine = 1 / np.hypot(1.0, tangent)
                columns[:, a], columns[:, b] = cosine * (one - tangent * two), cosine * (tangent * one + two)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    values = (columns * columns).sum(axis=0)
    falling = np.argsort(-values, kind="stable")
    return values[falling], columns[:, falling] / np.sqrt(values[falling])


def _crossed(x: np.ndarray) -> np.ndarray:
    return (x.T @ x).ravel()


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _summed(vectors: DataFrame, function: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of what `function` makes of all vectors `x`, added up in tasks and then in few of them."""
    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(function(_matrix(batch["x"])) for batch in batches if batch.num_rows)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(_matrix(batch["sums"]).sum(axis=0) for batch in batches if batch.num_rows)

    def total(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = None
        for part in parts:
            found = part if found is None else found + part
        if found is not None:
            yield pa.RecordBatch.from_pydict({"sums": [found]})

    sums = f"sums array<{kind}>"
    found = vectors.mapInArrow(partial, sums).repartition(MERGED).mapInArrow(merge, sums).toArrow()
    return _matrix(found["sums"].combine_chunks()).sum(axis=0) if found.num_rows else np.zeros(0)
