"""Whitening of embeddings by their leading principal components.

Spark sums up the covariance of all vectors; only that matrix reaches the
driver. Its leading eigenvalues are found by slicing the spectrum: the signs in
an LDL' factorisation of the shifted matrix count the eigenvalues above the
shift, so bisection isolates each one. Rayleigh quotient iteration then
converges within a few steps, and the counts prove which eigenvalue it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPONENTS = 8
# A pivot is taken alone when it is at least this share of the largest entry; else two rows go together.
_SINGLE_PIVOT = (1 + 17**0.5) / 8


@dataclass
class Whitening:
    """What was learned from ``n`` vectors; ``components`` holds a unit vector per column."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def is_complete(vector: str) -> Column:
    """Whether a vector has entries, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _summed(vectors: DataFrame, size: int, add) -> np.ndarray:
    """The sum over all vectors of what ``add`` returns for a batch of them, one row per vector."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(add(_rows(batch.column(0), size)) for batch in batches)
        if np.ndim(total):
            cells = pa.array(np.arange(total.size))
            yield pa.RecordBatch.from_arrays([cells, pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.mapInArrow(gather, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(len(cells))
    for cell, value in cells:
        total[cell] = value
    return total


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def covariance(vectors: DataFrame, size: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums and covariance (divisor n) of ``n`` vectors of ``size`` numbers, centred before they are multiplied."""
    sums = _summed(vectors, size, lambda x: x.sum(axis=0))

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - sums / n
        return centred.T @ centred

    return sums, _summed(vectors, size, products).reshape(size, size) / n


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``: its positive pivots once shifted."""
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        sizes = np.abs(rest)
        one = int(sizes.diagonal().argmax())
        i, j = np.unravel_index(int(sizes.argmax()), sizes.shape)
        if not sizes[i, j]:
            break
        if sizes[one, one] >= _SINGLE_PIVOT * sizes[i, j]:
            chosen = [one]
            positive += int(rest[one, one] > 0)
        else:
            # Two rows with a large entry off the diagonal have one pivot of each sign.
            chosen = [i, j]
            positive += 1
        others = np.delete(np.arange(len(rest)), chosen)
        across = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(chosen, chosen)], across.T)
    return positive


def _inverse_step(matrix: np.ndarray, shift: float, vector: np.ndarray, scale: float) -> np.ndarray:
    """A step of inverse iteration, as a unit vector; a shift that is exactly an eigenvalue moves by a rounding error."""
    eye = np.eye(len(matrix))
    try:
        found = np.linalg.solve(matrix - shift * eye, vector)
    except np.linalg.LinAlgError:
        found = np.linalg.solve(matrix - (shift + 4e-16 * scale) * eye, vector)
    return found / np.linalg.norm(found)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out. Vectors of equal
    eigenvalues are perpendicular to each other.
    """
    size, scale = len(matrix), float(np.abs(matrix).sum(axis=1).max())
    if not scale:
        return np.zeros(0), np.zeros((size, 0))
    rounding = 1e-15 * size * scale
    above = {10 * rounding: count_above(matrix, 10 * rounding), 1.01 * scale: 0}
    count = min(count, above[10 * rounding])
    values, vectors = np.zeros(count), np.zeros((size, count))
    random = np.random.default_rng(0)
    for k in range(count):
        while True:
            low = max(shift for shift, more in above.items() if more > k)
            high = min(shift for shift, more in above.items() if more <= k)
            middle = (low + high) / 2
            # Equal eigenvalues cannot be told apart; any vectors that span their space will do.
            equal = high - low <= rounding
            if equal or (above[low] == k + 1 and above[high] == k):
                vector = random.standard_normal(size)
                for step in range(12):
                    # Two steps turn the vector towards this eigenvalue; then its own quotient is the better shift.
                    vector = _inverse_step(matrix, middle if equal or step < 2 else value, vector, scale)
                    vector -= vectors[:, :k] @ (vectors[:, :k].T @ vector)
                    vector /= np.linalg.norm(vector)
                    value = float(vector @ matrix @ vector)
                    if step > 2 and np.linalg.norm(matrix @ vector - value * vector) <= rounding:
                        break
                if equal or low <= value <= high:
                    break
            above[middle] = count_above(matrix, middle)
        values[k], vectors[:, k] = value, vector
    return values, vectors


def fit_whitening(vectors: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn to whiten the complete vectors of a column; None if there are none.

    All vectors must have one length. The driver receives sums and covariance only.
    """
    complete = vectors.filter(is_complete(vector)).select(F.col(vector).cast("array<double>"))
    n, size, least = complete.agg(F.count("*"), F.max(F.size(vector)), F.min(F.size(vector))).first()
    if not n:
        return None
    if size != least:
        raise ValueError(f"vectors of {least} and of {size} numbers cannot be whitened together")
    sums, spread = covariance(complete, size, n)
    variances, directions = leading_eigenvectors(spread, components)
    return Whitening(n, sums, directions, variances, float(np.trace(spread)))


def whiten(vectors: DataFrame, vector: str, fitted: Whitening, name: str = "whitened") -> DataFrame:
    """Add the whitened vector: centred, projected on each component and divided by its deviation.

    Over the vectors it was fitted to, the result has unit covariance. Rows
    whose vector is null or has entries that are null or not finite are dropped.
    """
    complete = vectors.filter(is_complete(vector))
    values = complete.select("*", F.col(vector).cast("array<double>").alias("the vector"))
    schema = T.StructType([*complete.schema.fields, T.StructField(name, T.ArrayType(T.DoubleType()))])
    mean, project = fitted.sums / fitted.n, fitted.components / np.sqrt(fitted.variances)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_rows(batch.column(batch.num_columns - 1), len(mean)) - mean) @ project
            ends = np.arange(0, found.size + 1, max(1, found.shape[1]), dtype=np.int32) if found.shape[1] else np.zeros(len(found) + 1, np.int32)
            made = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names=schema.fieldNames())

    return values.mapInArrow(work, schema)


def identity_error(vectors: DataFrame, whitened: str, fitted: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    size = len(fitted.variances)
    if not size:
        return 0.0
    _, spread = covariance(vectors.select(whitened), size, fitted.n)
    return float(np.abs(spread - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every embedding, in steps of 1/1024.

    One row per vector and component. ``deviation`` is the squared distance
    from the mean times n squared, exactly; null where a long cannot hold it.
    """
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").filter(is_complete("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = embeddings.select("vec_id", steps.alias("steps"))
    fitted = fit_whitening(vectors, "steps")
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    whitened = whiten(vectors, "steps", fitted)
    error = identity_error(whitened, "whitened", fitted)
    sums = F.array(*[F.lit(int(x)) for x in fitted.sums])
    apart = F.zip_with("steps", sums, lambda x, total: F.try_subtract(F.try_multiply(F.lit(fitted.n), x), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*[F.lit(float(x)) for x in fitted.explained])
    rows = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
