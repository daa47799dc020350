"""Whiten embeddings: centred, uncorrelated and of unit variance.

The principal components come from shifted CholeskyQR. Each pass over the centred rows
sums their Gram matrix; its Cholesky factor, by a triangular solve, makes their columns
more nearly orthogonal. The first factor is shifted, so that nearly dependent columns
don't stop it. The product of the factors is the R of a QR decomposition of all rows, and
the SVD of that small matrix gives the components. Unlike eigenvectors of a covariance
matrix, they keep full precision where variances differ by many orders of magnitude.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import stored
from strata.llm.integer_vectors import matrix

PASSES = 3
FLAT = 1e-20  # a component with less than this share of the largest variance is rounding error


@dataclass(frozen=True)
class Centre:
    """The mean of ``n`` integer vectors as ``whole + rest / n``, both exact."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def apart(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The sum of ``(n * x - sum of all) ** 2`` over each row; null where 64 bits can't hold it."""
        whole = x - self.whole
        if x.shape[1] * (self.n * (int(np.abs(whole).max(initial=0)) + 1)) ** 2 >= 1 << 63:
            whole = whole.astype(object)
        total = ((whole * self.n - self.rest) ** 2).sum(axis=1)
        return pa.array([t if t < 1 << 63 else None for t in total.tolist()], pa.int64())


def _centre(fit: DataFrame, width: int) -> Centre | None:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = matrix(batch.column("vector"), width).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total), pa.array(np.full(width, batch.num_rows))],
                                             names=["place", "total", "n"])

    summed = fit.mapInArrow(sums, "place long, total long, n long").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    rows = sorted(summed.collect())
    if not rows:
        return None
    n, totals = rows[0].n, [int(r.total) for r in rows]
    return Centre(n, np.array([t // n for t in totals]), np.array([t % n for t in totals]))


def _gram(fit: DataFrame, centre: Centre, size: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of the centred rows after ``change``, which leaves ``size`` columns.

    Every task sums its rows, and Spark the tasks' sums; the driver gets one matrix."""
    width, upper = len(centre.whole), np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = change(centre.apart(matrix(batch.column("vector"), width)))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], names=["cell", "product"])

    summed = fit.mapInArrow(products, "cell long, product double").groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    at, product = summed["cell"].to_numpy(), summed["product"].to_numpy()
    gram = np.zeros((size, size))
    gram[upper[0][at], upper[1][at]] = gram[upper[1][at], upper[0][at]] = product
    return gram


def _triangular(fit: DataFrame, centre: Centre) -> np.ndarray:
    """R of a QR decomposition of the centred rows; zero if all rows are equal."""
    width, exact = len(centre.whole), np.finfo(float).eps
    factors: list[np.ndarray] = []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        for r in factors:
            x = np.linalg.solve(r.T, x.T).T
        return x

    composed = np.eye(width)
    for turn in range(PASSES):
        gram = _gram(fit, centre, width, orthogonalised)
        largest = np.linalg.norm(gram, 2)
        if not largest:
            return gram
        shift = min(11 * width * (centre.n + width + 1) * exact, 0.01) if turn == 0 else width * exact
        factors.append(np.linalg.cholesky(gram + shift * largest * np.eye(width)).T)
        composed = factors[-1] @ composed
    return composed


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each vector's place along the first ``components`` principal components, in units of
    their standard deviations.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers (see
    ``rounded_down``). Mean and components come from each distinct vector once, so copies
    have no more weight than others. Returns one row for each vector and component:
    ``vec_id``; ``component``, from 1 by falling variance; ``n``, the distinct vectors;
    ``deviation``, the squared distance from the mean times ``n`` squared, exact, or null
    if it is beyond 64 bits; ``whitened``; ``explained``, the component's share of the
    whole variance; and ``identity_error``, the largest difference between the covariance
    of all whitened distinct vectors and the identity matrix.

    Null vectors are left out, and so are those that don't have the most frequent length
    (of equally frequent ones the shortest). Rows that repeat an id each give rows.
    Directions in which the vectors don't differ are no components, so an empty table, or
    one whose vectors are all equal, gives no rows. Other columns are ignored.
    """
    rows = vectors.select("vec_id", "vector").where("vector is not null")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = length.length
    rows = rows.where(F.size("vector") == width)
    fit = stored(rows.select("vector").distinct())
    centre = _centre(fit, width)
    _, size, axes = np.linalg.svd(_triangular(fit, centre))
    variance = size**2 / centre.n
    kept = int(np.count_nonzero(variance[:components] > FLAT * variance[0]))
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    explained, axes = variance[:kept] / variance.sum(), axes[:kept]
    axes = (axes * np.sign(axes[np.arange(kept), np.abs(axes).argmax(axis=1)])[:, None] / np.sqrt(variance[:kept])[:, None]).T
    error = float(np.abs(_gram(fit, centre, kept, lambda x: x @ axes) / centre.n - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"), width)
            row, place = np.repeat(np.arange(len(x)), kept), np.tile(np.arange(kept), len(x))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), pa.array(place + 1, pa.int32()), pa.array(np.full(len(row), centre.n)),
                 centre.deviation(x).take(pa.array(row)), pa.array((centre.apart(x) @ axes).ravel()), pa.array(explained[place]),
                 pa.array(np.full(len(row), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
