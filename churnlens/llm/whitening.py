"""Whitening of embeddings: leading principal components scaled to unit variance.

Vectors are put on a grid of whole numbers, so that sums over any number of rows are
exact and every run gives the same components.  Each different grid vector counts once.

The components come from slicing the spectrum of the covariance V.  The pivots of
V - s = L D L^T have as many positive signs as V has eigenvalues above s.  Such counts
halve intervals until each holds one of the leading eigenvalues; Rayleigh quotient
iteration, which converges cubically, finishes the pair; further counts on both sides
of the result certify its number.  Only the covariance, whose size depends on the
dimension alone, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlens.llm.storage import stored

#: Vectors with an entry of this size or more take no part, like those with an infinite one.
LARGEST_ENTRY = 2.0**40
_EPS = float(np.finfo(float).eps)
_LIMB = 16


def on_grid(vectors: DataFrame, vector_col: str = "embedding", steps: int = 64, offset: int = 0, grid_col: str = "grid") -> DataFrame:
    """Rows whose vector is complete and finite, with ``floor(steps * entry) + offset`` as ``grid_col``.

    Null vectors, empty ones and those that hold a null, NaN, infinite or huge entry drop out.
    """
    entry = lambda c: c.cast("double")
    usable = F.forall(vector_col, lambda c: F.coalesce(F.abs(entry(c)) < LARGEST_ENTRY, F.lit(False)))
    grid = F.transform(vector_col, lambda c: F.floor(entry(c) * steps) + F.lit(offset).cast("long"))
    return vectors.where(usable & (F.size(vector_col) > 0)).withColumn(grid_col, grid)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers as Python integers.

    Numbers are split into limbs of 16 bits, for which products in double precision are exact.
    """
    total = np.zeros((rows.shape[1],) * 2, object)
    for first in range(0, len(rows), 1 << 20):
        rest, limbs = rows[first : first + (1 << 20)], []
        while rest.min(initial=0) < -(1 << _LIMB) or rest.max(initial=0) > 1 << _LIMB:
            limbs.append((rest & ((1 << _LIMB) - 1)).astype(float))
            rest = rest >> _LIMB
        limbs.append(rest.astype(float))
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << _LIMB * (i + j)
    return total


def _summed(df: DataFrame, compute: Callable[[pa.Array], np.ndarray], kind: str) -> dict[tuple[int, int], object]:
    """The sum over all rows of the matrix that ``compute`` returns for a batch of vectors."""
    to_value = Decimal if kind.startswith("decimal") else float

    def run(batches: Iterable[pa.RecordBatch]):
        total = None
        for batch in batches:
            if batch.num_rows:
                own = compute(batch.column(0))
                total = own if total is None else total + own
        if total is not None:
            row, column = np.indices(total.shape, np.int32)
            values = pa.array([to_value(x) for x in total.ravel().tolist()], pa.decimal128(38, 0) if to_value is Decimal else pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(row.ravel()), pa.array(column.ravel()), values], names=["i", "j", "value"])

    parts = df.mapInArrow(run, f"i int, j int, value {kind}")
    return {(r["i"], r["j"]): r["value"] for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``v``."""
    a = v.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        length = np.linalg.norm(x)
        if length == abs(x[0]):
            continue
        x[0] += np.copysign(length, x[0])
        x /= np.linalg.norm(x)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ x
        p -= (x @ p) * x
        rest -= 2 * (np.outer(x, p) + np.outer(p, x))
        a[k + 1 :, k] -= 2 * x * (x @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie above each shift, from the signs of LDL^T pivots."""
    least = max(float(np.max(beside**2, initial=0)), 1.0) * np.finfo(float).tiny
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - shifts - b * b / np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot > 0
    return count


def leading_eigenpairs(v: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance in falling order, and their unit vectors as columns.

    At most ``most``, and none that rounding cannot tell from zero.  A vector's largest
    entry is positive.  Equal eigenvalues get orthogonal vectors of their common space.
    """
    size = len(v)
    diagonal, beside = tridiagonal(v)
    norm = float(np.abs(v).sum(axis=1).max(initial=0))
    slack = 8 * size * _EPS * norm
    above = lambda shifts: count_above(diagonal, beside, np.atleast_1d(np.asarray(shifts, float)))
    wanted = min(most, int(above(slack)[0])) if norm else 0
    number = np.arange(wanted)
    low, high = np.full(wanted, slack), np.full(wanted, norm * (1 + 1e-9))
    while wanted:
        alone = (above(low) == number + 1) & (above(high) == number)
        if (alone | (high - low <= slack)).all():
            break
        middle = (low + high) / 2
        enough = above(middle) > number
        low, high = np.where(enough, middle, low), np.where(enough, high, middle)
    values, vectors = np.zeros(wanted), np.zeros((size, wanted))
    rng, identity = np.random.default_rng(7), np.eye(size)
    for k in range(wanted):
        found, x = vectors[:, :k], rng.standard_normal(size)
        shift = middle = (low[k] + high[k]) / 2
        for _ in range(200):
            try:
                y = np.linalg.solve(v - shift * identity, x)
            except np.linalg.LinAlgError:
                shift += _EPS * norm
                continue
            for _ in range(2):
                y -= found @ (found.T @ y)
                y /= np.linalg.norm(y)
            x, value = y, float(y @ v @ y)
            if not low[k] - slack <= value <= high[k] + slack:
                # Another eigenvalue attracts it: halve the interval and start from its middle.
                if above(middle)[0] > k:
                    low[k] = middle
                else:
                    high[k] = middle
                shift = middle = (low[k] + high[k]) / 2
            elif np.linalg.norm(v @ y - value * y) <= slack / 8:
                break
            else:
                shift = value
        if above(value + slack)[0] > k or above(value - slack)[0] <= k:
            raise ArithmeticError(f"eigenvalue {k + 1} could not be certified")
        values[k], vectors[:, k] = value, x * np.sign(x[np.argmax(np.abs(x))])
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """Components of a set of grid vectors.

    ``rows`` different vectors have the sums ``sums``; ``variances`` and the columns of
    ``components`` are the leading eigenpairs of their covariance, ``total`` its trace.
    """

    rows: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total: float

    def centred(self, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors less the whole part of the mean, and what of the mean is left, times ``rows``."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        return grid - whole, np.array([s % self.rows for s in self.sums], np.int64)

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        moved, rest = self.centred(grid)
        return (moved - rest / self.rows) @ (self.components / np.sqrt(self.variances))

    def deviations(self, grid: np.ndarray) -> list[int]:
        """Exact sum over dimensions of ``(rows * x - sums) ** 2`` for each vector."""
        moved, rest = self.centred(grid)
        if np.abs(moved).max(initial=0) >= 1 << 24:
            moved = moved.astype(object)
        squares = (moved * moved).sum(axis=1).tolist()
        high, low = (moved @ (rest >> 20)).tolist(), (moved @ (rest & ((1 << 20) - 1))).tolist()
        n, fixed = self.rows, sum(r * r for r in rest.tolist())
        return [n * n * s - 2 * n * ((h << 20) + w) + fixed for s, h, w in zip(squares, high, low)]


def fit_whitening(vectors: DataFrame, most: int = 16, grid_col: str = "grid") -> tuple[Whitening, float]:
    """Leading components of the different vectors in ``grid_col``, and how far whitening them is from exact.

    The second value is the largest entry, in size, of the whitened vectors' covariance
    less the identity, measured on all of them.  Vectors must have one length; where they do not,
    only those of the most frequent length count, the longest of equally frequent ones.
    Without vectors, or with one alone, there are no components.
    """
    unique = stored(vectors.select(F.col(grid_col).alias("grid")).distinct(), "grid_vectors")
    lengths = unique.groupBy(F.size("grid").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0), 0.0
    n, size = lengths["count"], lengths["size"]
    unique = unique.where(F.size("grid") == size)
    # Batches are bounded, and so is an entry: these sums fit into 64 bits.
    found = _summed(unique, lambda c: _matrix(c, size).sum(axis=0, keepdims=True).astype(object), "decimal(38,0)")
    sums = [int(found[0, j]) for j in range(size)]
    centre = Whitening(n, sums, np.zeros(0), np.zeros((size, 0)), 0.0)
    found = _summed(unique, lambda c: exact_products(centre.centred(_matrix(c, size))[0]), "decimal(38,0)")
    rest = [s % n for s in sums]
    covariance = np.array([[float(Fraction(n * int(found[i, j]) - rest[i] * rest[j], n * n)) for j in range(size)] for i in range(size)])
    variances, components = leading_eigenpairs(covariance, most)
    fitted = Whitening(n, sums, variances, components, float(np.trace(covariance)))
    if not len(variances):
        return fitted, 0.0

    def products(column: pa.Array) -> np.ndarray:
        white = np.column_stack([fitted.whitened(_matrix(column, size)), np.ones(len(column))])
        return white.T @ white

    found, last = _summed(unique, products, "double"), len(variances)
    means = [found[i, last] / n for i in range(last)]
    error = max(abs(found[i, j] / n - means[i] * means[j] - (i == j)) for i in range(last) for j in range(last))
    return fitted, error


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", grid_col: str = "grid") -> DataFrame:
    """One row per vector and component: the id, ``component`` from 1, ``whitened`` and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, times the square of the
    number of fitted vectors.  Repeated rows stay.  Vectors of another length than the fitted ones drop out.
    """
    count = len(fitted.variances)
    schema = StructType([vectors.schema[id_col]] + StructType.fromDDL("component int, whitened double, deviation decimal(38,0)").fields)

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            grid = _matrix(batch.column(1), len(fitted.sums))
            owner = pa.array(np.repeat(np.arange(len(grid)), count))
            deviation = pa.array(list(map(Decimal, fitted.deviations(grid))), pa.decimal128(38, 0))
            component = pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(grid)))
            white = pa.array(fitted.whitened(grid).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), component, white, deviation.take(owner)], names=schema.names)

    own = vectors.select(id_col, grid_col).where(F.size(grid_col) == len(fitted.sums))
    return own.mapInArrow(run, schema)
