"""Whiten embeddings: uncorrelated components of variance 1.

Entries become whole numbers on a grid, so the covariance is summed exactly, whatever
the order of the rows.  Its eigenvectors are found in single precision and then
refined by the iteration of Ogita and Aishima, which needs matrix products only and
squares the error each time; eigenvalues that it can't tell apart are solved again
among themselves.  Only matrices of dimensions by dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries become ``floor(GRID * entry) + OFFSET``.
GRID, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Larger entries have no place on the grid and count as not finite.
LARGEST = 2.0 ** 56
#: Refinement squares the error each time: single precision needs three steps for the last digit.
STEPS = 12
#: Rows turned into results at once.
ROWS = 4096


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """The rows that can be whitened, and their number of dimensions.

    A null or empty vector, and one with a null or non-finite entry, can't.  If vectors
    differ in length, those of the most common length stay (of the longest such).
    """
    def finite(entry: Column) -> Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < LARGEST)

    rows = vectors.where(F.forall(column, finite) & (F.size(column) > 0))
    size = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = size["size"] if size else 0
    return rows.where(F.size(column) == dimensions), dimensions


def grid_points(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as whole numbers, without the offset."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(GRID * entries).astype(np.int64).reshape(-1, dimensions)


def exact_products(points: np.ndarray) -> np.ndarray:
    """``points.T @ points`` in whole numbers of any size."""
    largest = int(np.abs(points).max(initial=1)) or 1
    step = min(len(points), 2 ** 53 // largest ** 2)  # so many products add up exactly as doubles
    if step == 0:
        return points.astype(object).T @ points.astype(object)
    total = np.zeros((points.shape[1],) * 2, object)
    for start in range(0, len(points), step):
        part = points[start:start + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _summed(rows: DataFrame, column: str, shape: tuple[int, int], part: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the matrices that ``part`` makes of batches."""
    arrow = {"double": pa.float64(), "decimal(38,0)": pa.decimal128(38, 0)}[kind]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, object if kind != "double" else float)
        for batch in batches:
            total = total + part(batch.column(0))
        at = np.indices(shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel().tolist(), arrow)], ["i", "j", "part"])

    found = rows.select(column).mapInArrow(sums, f"i long, j long, part {kind}").groupBy("i", "j").agg(F.sum("part").alias("total"))
    total = np.zeros(shape, object if kind != "double" else float)
    for i, j, value in found.collect():
        total[i, j] = value if kind == "double" else int(value)
    return total


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix in extended precision."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    norm = np.sqrt((matrix ** 2).sum())
    for _ in range(STEPS):
        unit = np.eye(size) - vectors.T @ vectors
        product = vectors.T @ matrix @ vectors
        unit, product = (unit + unit.T) / 2, (product + product.T) / 2  # or close eigenvalues magnify the rounding
        values = np.diag(product) / (1 - np.diag(unit))
        off = product - np.diag(np.diag(product))
        unsure = 2 * (np.sqrt((off ** 2).sum()) + norm * np.sqrt((unit ** 2).sum()))
        gap = values[None, :] - values[:, None]
        alike = np.abs(gap) <= unsure
        change = np.where(alike, unit / 2, (product + unit * values[None, :]) / np.where(alike, 1, gap))
        vectors = vectors + vectors @ change
        # Neighbouring eigenvalues that can't be told apart yet span a small problem of their own.
        order = np.argsort(values)
        cuts = np.flatnonzero(np.diff(values[order]) > unsure) + 1
        for cluster in np.split(order, cuts):
            if len(cluster) > 1:
                part = vectors[:, cluster]
                inner = part.T @ (matrix @ part) - values[cluster].mean() * (part.T @ part)
                inner = inner / (np.abs(inner).max() or 1)
                vectors[:, cluster] = part @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1]
        if np.abs(change).max() < 1e-12:
            break
    vectors /= np.sqrt((vectors ** 2).sum(axis=0))
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors) * scale
    order = np.argsort(-values)
    return values[order], vectors[:, order]


def _extended(whole: np.ndarray) -> np.ndarray:
    """Whole numbers of any size in extended precision."""
    high = whole.astype(np.float64)
    low = whole - np.array([int(x) for x in high.ravel()], object).reshape(whole.shape)
    return high.astype(np.longdouble) + low.astype(np.float64)


class Whitening:
    """Mean, components and scales of a table of vectors."""

    def __init__(self, n: int, sums: np.ndarray, products: np.ndarray, centre: np.ndarray):
        """From ``n`` points less ``centre``: their sums, and the sums of their products."""
        self.n, self.centre, self.sums = n, centre, sums
        covariance = _extended(n * products - np.outer(sums, sums)) / np.longdouble(n) ** 2
        values, vectors = refined_eigenvectors(covariance)
        # Directions without any spread can't be scaled to variance 1.
        strong = np.flatnonzero(values[:COMPONENTS] > np.trace(covariance) * 1e-15)
        self.explained = (values[strong] / np.trace(covariance)).astype(np.float64)
        self.axes = (vectors[:, strong] / np.sqrt(values[strong])).astype(np.float64)
        self.mean = (_extended(sums) / n).astype(np.float64)

    def whitened(self, points: np.ndarray) -> np.ndarray:
        return (points - self.centre - self.mean) @ self.axes

    def deviations(self, points: np.ndarray) -> list[int | None]:
        """Squared distance to the mean times n squared; None where it doesn't fit a long."""
        points = points - self.centre
        largest = self.n * int(np.abs(points).max(initial=0)) + max(map(abs, self.sums.tolist()))
        if largest ** 2 * points.shape[1] < 2 ** 63:
            return ((self.n * points - self.sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * points.astype(object) - self.sums) ** 2).sum(axis=1)
        return [int(x) if x < 2 ** 63 else None for x in exact]


def fit_whitening(rows: DataFrame, dimensions: int, column: str = "embedding") -> Whitening:
    """Fit on all ``rows``, in two passes: sums first, then products of centred points."""
    n = rows.count()
    sums = _summed(rows, column, (1, dimensions), lambda v: grid_points(v, dimensions).astype(object).sum(axis=0, keepdims=True), "decimal(38,0)")[0]
    centre = np.array([round(int(s) / n) for s in sums], np.int64)
    products = _summed(rows, column, (dimensions,) * 2, lambda v: exact_products(grid_points(v, dimensions) - centre), "decimal(38,0)")
    return Whitening(n, sums - n * centre.astype(object), products, centre)


def component_rows(vectors: DataFrame) -> DataFrame:
    """Whitened ``vectors(vec_id, embedding)``: one row per vector and component.

    Returns ``vec_id, component`` (from 1, the strongest), ``n`` (vectors fitted on),
    ``deviation`` (squared distance to the mean on the grid, times n squared; null if it
    doesn't fit a long), ``whitened, explained`` (share of the variance) and
    ``identity_error`` (how far the covariance of the result is from the identity).

    Vectors that ``usable_vectors`` rules out have no rows, repeated rows each have theirs,
    and directions without spread are no components: equal vectors, a single one and an
    empty table give no rows.  Other columns are ignored.
    """
    rows, dimensions = usable_vectors(vectors.select("vec_id", "embedding"))
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if not dimensions:
        return vectors.sparkSession.createDataFrame([], schema)
    model = fit_whitening(rows, dimensions)
    count = len(model.explained)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def products(column: pa.Array) -> np.ndarray:
        part = shared.value.whitened(grid_points(column, dimensions))
        return part.T @ part

    error = float(np.abs(_summed(rows, "embedding", (count, count), products, "double") / model.n - np.eye(count)).max()) if count else 0.0

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start in range(0, len(batch) if count else 0, ROWS):
                part = batch.slice(start, ROWS)
                points, size = grid_points(part.column("embedding"), dimensions), len(part)
                owner = pa.array(np.repeat(np.arange(size), count))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(owner), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                     pa.array(np.full(size * count, model.n)), pa.array(model.deviations(points), pa.int64()).take(owner),
                     pa.array(model.whitened(points).ravel()), pa.array(np.tile(model.explained, size)), pa.array(np.full(size * count, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(transform, schema)
