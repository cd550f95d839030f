"""Whitening embeddings with an exact covariance found by polarisation.

Entries become whole numbers and are centred on whole numbers near their means.
One pass over the vectors then sums the squares of every dimension and of every
sum of two dimensions. As 2xy = (x + y)² - x² - y², differences of these
variances are the covariances, without any rounding before the last division.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.llm.stages import settled
from skyledger.sources import table_path

#: Steps per unit of an entry, and the number that stands for 0.
SCALE, ZERO = 64, 1_000_000
#: Largest entry that is whitened; whole numbers made from it stay exact in double precision.
LARGEST = float(1 << 40)
#: Vectors whose squares a task adds up before it passes on exact sums.
ROWS_AT_ONCE = 4096


@dataclass
class Whitening:
    """How vectors of one length are whitened: centred on ``sums`` / ``n``, then times ``directions``."""

    n: int
    sums: list[int]
    centre: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def whitened(self, numbers: np.ndarray) -> np.ndarray:
        rest = np.array([(total - self.n * int(near)) / self.n for total, near in zip(self.sums, self.centre)])
        return ((numbers - self.centre).astype(np.float64) - rest) @ self.directions

    def deviations(self, numbers: np.ndarray) -> list[int]:
        """Exact sum of (n x - S)² over the dimensions of each vector."""
        rest = np.array([total - self.n * int(near) for total, near in zip(self.sums, self.centre)], dtype=object)
        near = numbers - self.centre
        if len(near) and (int(np.abs(near).max()) + 1) * self.n < math.isqrt((1 << 62) // near.shape[1]):
            return (((near * self.n) - rest.astype(np.int64)) ** 2).sum(axis=1).tolist()
        return [int(total) for total in ((near.astype(object) * self.n - rest) ** 2).sum(axis=1)]


def whole_numbers(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.floor(entries * SCALE).astype(np.int64) + ZERO


def by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The vectors of each length."""
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes).tolist():
        yield size, batch.filter(pa.array(sizes == size))


def summed(vectors: DataFrame, terms: Callable[[int, np.ndarray], tuple], number: str) -> dict[int, dict[tuple[int, int], object]]:
    """Sums over all vectors of each length, by length and position (i, j).

    ``terms`` gives i, j and sum for some vectors. Tasks add up their own vectors first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple] = {}
        for batch in batches:
            for size, same in by_size(batch):
                numbers = whole_numbers(same.column("embedding"))
                for start in range(0, len(numbers), ROWS_AT_ONCE):
                    i, j, total = terms(size, numbers[start:start + ROWS_AT_ONCE])
                    totals[size] = (i, j, totals[size][2] + total if size in totals else total)
        for size, (i, j, total) in totals.items():
            values = [str(int(x)) for x in total] if total.dtype == object else total.tolist()
            yield pa.record_batch({"size": pa.array([size] * len(values), pa.int32()), "i": pa.array(i, pa.int32()),
                                   "j": pa.array(j, pa.int32()), "total": pa.array(values)})

    kind = "double" if number == "double" else "string"
    parts = vectors.select("size", "embedding").mapInArrow(run, f"size int, i int, j int, total {kind}")
    found: dict[int, dict[tuple[int, int], object]] = {}
    for row in parts.groupBy("size", "i", "j").agg(F.sum(F.col("total").cast(number)).alias("total")).toLocalIterator():
        found.setdefault(row.size, {})[row.i, row.j] = row.total if number == "double" else int(row.total)
    return found


def dimension_sums(size: int, numbers: np.ndarray) -> tuple:
    return np.arange(size), np.zeros(size, int), numbers.sum(axis=0).astype(object)


def squared_sums(centres: dict[int, np.ndarray]) -> Callable:
    """Σ (y_i + y_j)² for all i <= j, y being the centred numbers."""
    def terms(size: int, numbers: np.ndarray) -> tuple:
        near = numbers - centres[size]
        if np.abs(near).max() >= 1 << 24:  # squares of larger numbers don't add up in 64 bits
            near = near.astype(object)
        totals = []
        for i in range(size):
            both = near[:, i:] + near[:, i:i + 1]
            totals.append((both * both).sum(axis=0).astype(object))
        return *np.triu_indices(size), np.concatenate(totals)

    return terms


def fit_whitening(n: int, sums: list[int], centre: np.ndarray, squares: dict[tuple[int, int], int], components: int) -> Whitening:
    """Directions of most variance, scaled to variance 1, from exact sums of squares.

    Directions without variance can't be whitened and are left out.
    """
    size = len(sums)
    rest = [total - n * int(near) for total, near in zip(sums, centre)]
    # n² times the variance of x_i + x_j
    spread = {(i, j): n * total - (rest[i] + rest[j]) ** 2 for (i, j), total in squares.items()}
    covariance = np.empty((size, size))
    for (i, j), both in spread.items():
        covariance[i, j] = covariance[j, i] = (4 * both - spread[i, i] - spread[j, j]) / (8 * n * n)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = int((values > values[0] * size * np.finfo(float).eps).sum()) if values[0] > 0 else 0
    values, vectors = values[:min(kept, components)], vectors[:, :min(kept, components)]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    trace = sum(spread[i, i] for i in range(size)) / (4 * n * n)
    return Whitening(n, sums, centre, vectors / np.sqrt(values), values / trace if kept else values)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each vector's uncorrelated components of variance 1: ``vec_id``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read.
    Rows whose vector is null or empty, or holds null, non-finite or absurdly
    large entries (over ``LARGEST``) are left out; every other row counts, also
    one that repeats a ``vec_id`` or has none. Vectors of different lengths have
    no common covariance, so each length is whitened on its own. ``whitened``
    and ``explained`` list up to ``components`` directions by falling variance,
    fewer if the vectors span less; ``identity_error`` is how far the measured
    covariance of ``whitened`` is from the identity. The sums that reach the
    driver grow with the square of a vector's length, not with the rows.
    """
    entries = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = settled(entries.filter("size(embedding) > 0").filter(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    ).select("vec_id", "embedding", F.size("embedding").alias("size")))
    counts = {row.size: row["count"] for row in usable.groupBy("size").count().collect()}
    totals = summed(usable, dimension_sums, "decimal(38,0)")
    sums = {size: [found[i, 0] for i in range(size)] for size, found in totals.items()}
    centres = {size: np.array([round(total / counts[size]) for total in found]) for size, found in sums.items()}
    squares = summed(usable, squared_sums(centres), "decimal(38,0)")
    fits = {size: fit_whitening(counts[size], sums[size], centres[size], squares[size], components) for size in counts}
    shared = vectors.sparkSession.sparkContext.broadcast(fits)

    def products(size: int, numbers: np.ndarray) -> tuple:
        found = shared.value[size].whitened(numbers)
        i, j = np.triu_indices(found.shape[1])
        return i, j, (found.T @ found)[i, j]

    measured = summed(usable, products, "double")
    errors = {size: max((abs(total / counts[size] - (i == j)) for (i, j), total in found.items()), default=0.0)
              for size, found in measured.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, same in by_size(batch):
                fit, numbers = shared.value[size], whole_numbers(same.column("embedding"))
                rows = len(numbers)
                yield pa.record_batch({
                    "vec_id": same.column("vec_id"), "n": pa.array([fit.n] * rows, pa.int64()),
                    "deviation": pa.array([str(total) for total in fit.deviations(numbers)]),
                    "whitened": pa.array(list(fit.whitened(numbers)), pa.list_(pa.float64())),
                    "explained": pa.array([fit.explained] * rows, pa.list_(pa.float64())),
                    "identity_error": pa.array([errors.get(size, 0.0)] * rows, pa.float64())})

    found = usable.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(
        run, "vec_id long, n long, deviation string, whitened array<double>, explained array<double>, identity_error double")
    return found.withColumn("deviation", F.expr("try_cast(deviation AS decimal(38,0))"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row for each.

    ``deviation`` is null where it doesn't fit a long.
    """
    found = whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
    return found.select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "component")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "component.whitened", "component.explained", "identity_error")
