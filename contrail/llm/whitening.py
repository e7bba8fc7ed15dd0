"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums the vectors and their centred products; only one square matrix, as
wide as a vector, reaches the driver. Its eigenvectors are first found in
single precision, which is fast, and then refined by matrix products in double
precision until they are right to that precision. Eigenvectors of eigenvalues
that lie too close together for the refinement are solved again by themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

REFINEMENTS = 20


def usable(vector: Column) -> Column:
    """Whether a vector and all its entries are present and finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def close_groups(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Positions of sorted ``values`` whose neighbours lie within ``gap``, in groups of two or more."""
    groups = np.split(np.arange(len(values)), np.flatnonzero(np.abs(np.diff(values)) > gap) + 1)
    return [group for group in groups if len(group) > 1]


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns.

    Each refinement of Ogita and Aishima measures how far the vectors are from
    orthogonal and from diagonalising the matrix, and corrects both at once; the
    error is squared each time. Vectors of a close group share a subspace that is
    already right, so a small eigenproblem inside it separates them.
    """
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix / scale
    vectors = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.float64)
    size = np.linalg.norm(a, 2)
    last = np.inf
    for _ in range(REFINEMENTS):
        overlap = np.eye(len(a)) - vectors.T @ vectors
        product = vectors.T @ a @ vectors
        values = np.diag(product) / (1 - np.diag(overlap))
        off = np.linalg.norm(product - np.diag(values), 2) + size * np.linalg.norm(overlap, 2)
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= 2 * off
        change = np.where(close, overlap / 2, (product + values[None, :] * overlap) / np.where(close, 1, gaps))
        vectors = vectors + vectors @ change
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[:, order]
        for group in close_groups(values, 2 * off):
            inside = np.linalg.qr(vectors[:, group])[0]
            vectors[:, group] = inside @ np.linalg.eigh(inside.T @ a @ inside)[1][:, ::-1]
        if off >= last / 2:
            break
        last = off
    # One step towards the nearest orthogonal vectors takes out what rounding left.
    vectors += vectors @ (np.eye(len(a)) - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            yield _rows(batch.column(0).slice(at, 4096), width)


def covariance(vectors: DataFrame, column: str, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of array column ``column``, centred before multiplying.

    Every task adds up one matrix; Spark then adds the tasks' entries by their
    place, so that the driver receives a single matrix.
    """
    width = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for rows in _batches(batches, width):
            centred = rows - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total))], ["i", "products"])

    parts = vectors.select(column).mapInArrow(products, "i int, products array<double>")
    entries = parts.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product"))
    result = np.zeros((width, width))
    for i, j, product in entries.toLocalIterator():
        result[i, j] = product / n
    return (result + result.T) / 2


@dataclass
class Whitening:
    """A fitted whitening. ``sums`` are exact for whole-numbered entries below 2**53 in total."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n

    def explained(self) -> np.ndarray:
        """Each component's share of the total variance; NaN where nothing varies."""
        total = self.variances.sum()
        return self.variances / total if total > 0 else np.full(len(self.variances), np.nan)

    def varying(self, components: int) -> int:
        """How many of the first ``components`` have a variance that rounding can't explain."""
        floor = self.variances.max(initial=0) * len(self.variances) * np.finfo(float).eps
        return int((self.variances[:components] > floor).sum())

    def transform(self, df: DataFrame, column: str, components: int, out: str = "whitened") -> DataFrame:
        """Replace array ``column`` of ``df`` by ``out``: its first ``components`` whitened values.

        Components without variance can't be scaled to one and are null.
        """
        width, used = len(self.sums), self.varying(components)
        mean, scaled = self.mean, self.axes[:, :used] / np.sqrt(self.variances[:used])
        missing = [None] * (min(components, width) - used)
        schema = df.drop(column).schema.add(out, ArrayType(DoubleType()))
        kept = [name for name in df.columns if name != column]

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = (_rows(batch.column(column), width) - mean) @ scaled
                values = pa.array([[*row, *missing] for row in rows.tolist()], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), values], [*kept, out])

        return df.select(*kept, column).mapInArrow(project, schema)


def vector_width(vectors: DataFrame, column: str) -> int:
    """The most frequent length of ``column`` (the longer one on a tie); 0 without rows."""
    widths = vectors.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    first = widths.first()
    return first["width"] if first else 0


def fit_whitening(vectors: DataFrame, column: str, solve: Callable = refined_eigenvectors) -> Whitening | None:
    """Fit on every row of array ``column``, whose rows are finite and equally long.

    Repeated vectors count each time. Without rows there is nothing to fit and
    the result is None.
    """
    places = vectors.select(F.posexplode(column).alias("place", "entry"))
    sums = places.groupBy("place").agg(F.count("*").alias("n"), F.sum("entry").alias("total")).orderBy("place").collect()
    if not sums:
        return None
    n, totals = sums[0]["n"], np.array([float(row["total"]) for row in sums])
    variances, axes = solve(covariance(vectors, column, n, totals / n))
    return Whitening(n, totals, variances, axes)
