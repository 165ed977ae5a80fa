"""Whiten embeddings: project them on their leading principal axes and scale each to unit variance.

The covariance is summed up on Spark; what remains is a small symmetric matrix, as wide as one vector.
Its leading eigenvalues are found by spectrum slicing: an LDL^T factorisation of the matrix less a
shift has as many positive pivots as there are eigenvalues above the shift, so bisection
isolates each of them by counting. Rayleigh quotient iteration then converges
cubically, and counts on both sides of the result certify its number in the order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Above this size whole numbers are no longer exact in a double.
EXACT = 2.0**53
LARGEST_LONG = 2.0**63


def matrices(column: pa.Array, prepare: Callable | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, vectors) for each length of vector; null, empty and non-finite vectors are left out."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype("int64")
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        vectors = values[starts[rows][:, None] + np.arange(length)]
        usable = np.isfinite(vectors).all(axis=1)
        rows, vectors = rows[usable], vectors[usable]
        yield rows, prepare(vectors) if prepare else vectors


def positive_pivots(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed the shift, by the signs of D in LDL^T of the shifted matrix."""
    scale = max(float(np.abs(matrix).max()), np.finfo(float).tiny)
    while True:
        rest, count = matrix - shift * np.eye(len(matrix)), 0
        for k in range(len(rest)):
            pivot = rest[k, k]
            if abs(pivot) < 1e-13 * scale:
                break
            count += pivot > 0
            below = rest[k + 1:, k]
            rest[k + 1:, k + 1:] -= np.outer(below, below / pivot)
        else:
            return int(count)
        # A vanishing pivot says nothing about signs; an imperceptibly higher shift avoids it.
        shift += 3e-13 * scale


def refined(matrix: np.ndarray, low: float, high: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair between two shifts, orthogonal to those found, by Rayleigh quotient iteration."""
    def step(shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            return vector  # the shift is an eigenvalue to the last bit
        vector = vector - found.T @ (found @ vector)
        return vector / np.linalg.norm(vector)

    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    vector -= found.T @ (found @ vector)
    # A few steps with a fixed shift lead to the isolated eigenvalue, where the moving shift takes over.
    for _ in range(6):
        vector = step((low + high) / 2, vector)
    value = vector @ matrix @ vector
    for _ in range(12):
        vector = step(value, vector)
        before, value = value, vector @ matrix @ vector
        if abs(value - before) <= 4 * np.finfo(float).eps * abs(value):
            break
    return float(value), vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k greatest eigenvalues above rounding, falling, with unit eigenvectors as rows.

    Equal eigenvalues share a space, of which some orthonormal vectors come back.
    """
    trace = float(np.trace(matrix))
    tolerance = 1e-12 * trace
    counts: dict[float, int] = {tolerance: positive_pivots(matrix, tolerance), 1.001 * trace: 0} if trace > 0 else {}
    k = min(k, counts.get(tolerance, 0))
    values, vectors = np.zeros(k), np.zeros((k, len(matrix)))
    for i in range(k):
        while True:
            low = max(s for s, n in counts.items() if n > i)
            high = min(s for s, n in counts.items() if n <= i)
            alone = counts[low] == i + 1 and counts[high] == i
            if alone or high - low <= tolerance:
                value, vector = refined(matrix, low, high, vectors[:i])
                # Outside, another eigenvalue was nearer to the middle: a smaller interval mends that.
                slack = 0 if alone else tolerance
                if low - slack < value <= high + slack:
                    break
            if high - low <= 1e-15 * trace:
                raise ArithmeticError(f"eigenvalue {i + 1} cannot be isolated")
            middle = (low + high) / 2
            counts[middle] = positive_pivots(matrix, middle)
        if not positive_pivots(matrix, value - 2 * tolerance) > i >= positive_pivots(matrix, value + 2 * tolerance):
            # Only members of a cluster of equal eigenvalues may stand on either side.
            if counts[low] == i + 1:
                raise ArithmeticError(f"eigenvalue {i + 1} has another number in the order")
        values[i], vectors[i] = value, vector * np.sign(vector[np.abs(vector).argmax()])
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The share of the total variance on each axis."""
        return self.values / np.trace(self.covariance)

    @property
    def scaled(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)[:, None]

    @property
    def identity_error(self) -> float:
        """The greatest difference between the covariance of the whitened vectors and the identity."""
        if not len(self.values):
            return 0.0
        return float(np.abs(self.scaled @ self.covariance @ self.scaled.T - np.eye(len(self.values))).max())


def fit_whitening(df: DataFrame, column: str, k: int = 8, prepare: Callable | None = None) -> Whitening | None:
    """Fit on every usable vector of a column of number lists, null if there is none.

    Left out are null and empty vectors, those with null or non-finite entries, and those of another
    length than most (of equally frequent lengths the greater counts). `prepare` may
    change a matrix of vectors, one per row, before all else. Repeated rows count as often as
    they occur. A first pass sums the vectors, a second one their products about a centre of whole
    numbers next to the mean. So the sums of whole numbers stay exact and do not depend on the order
    of rows. Tasks hand over sums, never vectors.
    """
    def sums(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows, vectors in matrices(batch.column(0), prepare):
                more = np.append(vectors.sum(axis=0), len(rows))
                totals[len(more) - 1] = totals.get(len(more) - 1, 0) + more
        for length, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([length] * (length + 1), pa.int32()),
                                              pa.array(range(length + 1), pa.int32()), pa.array(total)], ["length", "i", "s"])

    vectors = df.select(column)
    summed = vectors.mapInArrow(sums, "length int, i int, s double").groupBy("length", "i").agg(F.sum("s").alias("s"))
    most = summed.where("i = length AND s > 0").orderBy(F.desc("s"), F.desc("length")).first()
    if most is None:
        return None
    length, n = most.length, int(most.s)
    total = np.array([r.s for r in summed.where((F.col("length") == length) & (F.col("i") < length)).orderBy("i").collect()])
    centre = np.round(total / n)

    def products(batches):
        square = np.zeros((length, length))
        for batch in batches:
            for _, vectors in matrices(batch.column(0), prepare):
                if vectors.shape[1] == length:
                    vectors = vectors - centre
                    square += vectors.T @ vectors
        i, j = np.triu_indices(length)
        yield pa.RecordBatch.from_arrays([pa.array(i.astype("int32")), pa.array(j.astype("int32")), pa.array(square[i, j])],
                                         ["i", "j", "s"])

    square = np.zeros((length, length))
    for i, j, s in vectors.mapInArrow(products, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s")).collect():
        square[i, j] = square[j, i] = s
    off = total / n - centre
    covariance = square / n - np.outer(off, off)
    return Whitening(n, total, covariance, *leading_eigenpairs(covariance, k))


def whiten(df: DataFrame, key: str, column: str, model: Whitening, prepare: Callable | None = None) -> DataFrame:
    """(key, whitened, spread) of every usable vector, as defined by :func:`fit_whitening`.

    `whitened` has one number for each axis, the strongest first. `spread` is the sum of squares of n * x - sums: n^2 times
    the squared distance from the mean. It is exact for whole numbers and null where a long cannot hold it.
    """
    length, axes, mean, n, sums = len(model.sums), model.scaled, model.sums / model.n, model.n, model.sums

    def project(batches):
        for batch in batches:
            for rows, vectors in matrices(batch.column(1), prepare):
                if vectors.shape[1] != length or not len(rows):
                    continue
                out = (vectors - mean) @ axes.T
                off = n * vectors - sums
                square = (off * off).sum(axis=1)
                # Doubles tell whether the sum fits; whole numbers then give it exactly.
                fits = (square < LARGEST_LONG * (1 - 1e-9)) & (np.abs(vectors).max(axis=1) * n < EXACT)
                whole = np.where(fits[:, None], off, 0).astype("int64")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, max(1, len(axes)))[:len(rows) + 1].astype("int32")
                                                       if len(axes) else np.zeros(len(rows) + 1, "int32")), pa.array(out.ravel())),
                     pa.array((whole * whole).sum(axis=1), pa.int64(), mask=~fits)], ["key", "whitened", "spread"])

    keys = df.select(F.col(key).alias("key"), F.col(column).alias("vector"))
    kind = keys.schema["key"].dataType.simpleString()
    return keys.mapInArrow(project, f"key {kind}, whitened array<double>, spread long").withColumnRenamed("key", key)
