"""Whitening of vectors: uncorrelated components of variance one.

Spark sums the vectors and then the products of their centred entries, a square matrix as wide as a vector.
Its pivoted Cholesky factor is triangular and shows how many directions vary at all.  Rotations turn pairs of the
factor's columns until all are orthogonal.  Then their squared lengths are the variances of the
components, and the columns point along them; the products themselves are never rotated, which keeps small variances exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.sources.tables import read_table

#: Components that are kept at most.
COMPONENTS = 32
#: Passes over all pairs of columns after which a factor counts as rotated.
SWEEPS = 60
ROUNDING = np.finfo(float).eps

#: The query's vectors hold whole numbers: entries in steps of 1/64, moved up by a million.
STEPS, OFFSET = 64, 1_000_000


def finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is not null and holds no null, NaN or infinity."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    # Other vectors become null first, so that no later step meets their entries, in whatever order Spark filters.
    return vectors.withColumn(column, F.when(finite, F.col(column))).filter(F.col(column).isNotNull())


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """One row for each vector."""
    return batch.column(0).flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, width)


def _summed(vectors: DataFrame, column: str, shape: tuple[int, int], part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of batches of vectors.

    Each task adds up its own and hands on one line of the matrix at a time; other tasks add those up.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(batch)
        yield pa.RecordBatch.from_pydict({"line": pa.array(range(shape[0]), pa.int32()), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = {}
        for batch in batches:
            for line, sums in zip(batch.column("line").to_pylist(), _matrix(batch.select(["sums"]), shape[1])):
                lines[line] = lines.get(line, 0) + sums
        yield pa.RecordBatch.from_pydict({"line": pa.array(lines, pa.int32()), "sums": pa.array(lines.values(), pa.list_(pa.float64()))})

    schema = "line int, sums array<double>"
    total = np.zeros(shape)
    for line, sums in vectors.select(column).mapInArrow(partial, schema).repartition("line").mapInArrow(whole, schema).collect():
        total[line] = sums
    return total


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor whose product with its transpose is the matrix; lines in the order of pivots form a triangle.

    It has as many columns as the matrix has directions that differ from zero by more than rounding.
    """
    left, columns = matrix.copy(), []
    smallest = len(matrix) * ROUNDING * max(matrix.diagonal(), default=0)
    while len(columns) < len(matrix):
        pivot = int(np.argmax(left.diagonal()))
        if left[pivot, pivot] <= smallest:
            break
        column = left[pivot] / np.sqrt(left[pivot, pivot])
        columns.append(column)
        left -= np.outer(column, column)
        left[pivot] = left[:, pivot] = 0
    return np.array(columns).reshape(len(columns), len(matrix)).T


def rotated(factor: np.ndarray) -> np.ndarray:
    """The factor times a rotation that makes its columns orthogonal, longest first.

    Every round turns disjoint pairs of columns at once, and all pairs meet in a sweep.
    """
    count = factor.shape[1]
    factor = np.hstack([factor, np.zeros((len(factor), count % 2))])
    order, half = np.arange(factor.shape[1]), factor.shape[1] // 2
    for _ in range(SWEEPS if count > 1 else 0):
        steepest = 0.0
        for _ in range(len(order) - 1):
            one, two = order[:half], order[half:][::-1]
            a, b = factor[:, one], factor[:, two]
            p, q, both = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            cosine = np.abs(both) / np.sqrt(np.where(p * q > 0, p * q, np.inf))
            steepest = max(steepest, cosine.max())
            turned = cosine > len(factor) * ROUNDING
            ratio = (q - p) / np.where(turned, 2 * both, 1)
            tangent = np.where(turned, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.sqrt(1 + ratio * ratio)), 0)
            cos = 1 / np.sqrt(1 + tangent * tangent)
            factor[:, one], factor[:, two] = cos * (a - tangent * b), cos * (tangent * a + b)
            order[1:] = np.roll(order[1:], 1)
        if steepest <= len(factor) * ROUNDING:
            break
    lengths = np.linalg.norm(factor, axis=0)
    return factor[:, np.argsort(-lengths, kind="stable")[:count]]


@dataclass
class Moments:
    """The number of vectors of one length, their sums and their covariance."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less their mean, whose whole part goes first so that large means cost no precision."""
        whole = np.rint(self.sums / self.count)
        return (vectors - whole) - (self.sums - self.count * whole) / self.count


def moments(vectors: DataFrame, column: str, width: int) -> Moments:
    """Moments of finite vectors with ``width`` entries; they are centred before they are multiplied."""
    sums = _summed(vectors, column, (1, width + 1), lambda batch: np.append(_matrix(batch, width).sum(axis=0), batch.num_rows)[None])[0]
    found = Moments(int(sums[-1]), sums[:-1], np.zeros((width, width)))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = found.centred(_matrix(batch, width))
        return centred.T @ centred

    if found.count and width:
        found.covariance = _summed(vectors, column, (width, width), products) / found.count
    return found


@dataclass
class Whitening:
    """Unit components by falling variance, and the moments that they come from."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.moments.centred(vectors) @ self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, column: str, width: int, most: int = COMPONENTS) -> Whitening:
    """Fit to all ``vectors``, which are finite and have ``width`` entries each.

    Directions in which they don't vary have no component, so there can be fewer than ``most``, or none.
    """
    found = moments(vectors, column, width)
    columns = rotated(pivoted_cholesky(found.covariance))[:, :most]
    lengths = np.linalg.norm(columns, axis=0)
    return Whitening(found, columns / lengths, lengths**2)


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """Add ``whitened``, the components of each vector; a column of that name is replaced.

    The vectors are finite and as long as those that were fitted.  Repeated rows each count.
    """
    vectors = vectors.drop("whitened")
    width = len(fitted.components)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = fitted.apply(_matrix(batch.select([column]), width))
            yield batch.append_column("whitened", pa.array(list(rows), pa.list_(pa.float64())))

    return vectors.mapInArrow(batches, vectors.withColumn("whitened", F.array().cast("array<double>")).schema)


def identity_error(whitened: DataFrame, count: int) -> float:
    """The largest difference between the covariance of the ``count`` components in ``whitened`` and the identity."""
    return float(np.abs(moments(whitened, "whitened", count).covariance - np.eye(count)).max(initial=0))


def whitened_components(vectors: DataFrame, column: str = "vector") -> DataFrame:
    """A row for each vector of whole numbers and each of its components, with how well the whitening went.

    ``deviation`` is the squared distance from the mean, times the squared number of vectors.  Vectors of
    different lengths have nothing in common, so those of each length are whitened by themselves.  Empty
    ones, and those without anything that varies, have no components and so no rows.
    """
    vectors = finite_vectors(vectors, column).filter(F.size(column) > 0).select("vec_id", F.col(column).cast("array<long>").alias("vector"))
    lengths = [r[0] for r in vectors.select(F.size("vector")).distinct().collect()]
    parts = []
    for width in lengths or [1]:
        rows = vectors.filter(F.size("vector") == width)
        fitted = fit_whitening(rows, "vector", width)
        n, whitened = fitted.moments.count, whiten(rows, "vector", fitted)
        explained = fitted.variances / max(np.trace(fitted.moments.covariance), np.finfo(float).tiny)
        sums = F.array(*[F.lit(int(s)) for s in fitted.moments.sums]).cast("array<long>")
        away = F.zip_with("vector", sums, lambda x, s: (x * n - s) * (x * n - s))
        parts.append(
            whitened.select("vec_id", "whitened", F.aggregate(away, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"))
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .withColumns(
                {
                    "component": (F.col("place") + 1).cast("int"),
                    "n": F.lit(n).cast("long"),
                    "explained": F.element_at(F.array(*map(F.lit, explained.tolist())).cast("array<double>"), F.col("component")),
                    "identity_error": F.lit(identity_error(whitened, len(explained))),
                }
            )
            .select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
        )
    return reduce(DataFrame.union, parts)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of all embeddings, whose entries are first made whole numbers."""
    vectors = finite_vectors(read_table(spark, folder, "embeddings"), "embedding")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS) + OFFSET)
    return whitened_components(vectors.select("vec_id", whole.alias("vector")))
