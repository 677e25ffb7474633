"""Whiten embeddings along their main directions.

The covariance comes from variances alone.  For two dimensions a and b,
``Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b)``, so it is enough to total the
squares of every centred dimension and of every centred sum of two dimensions.
Entries are whole numbers on a fixed grid and the totals are exact, so the
result does not depend on how Spark deals out or repeats the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetring.llm.tables import free_name, without, written

# Steps of the grid in a unit of length.
GRID = 256
COMPONENTS = 4
# A direction with less of the largest variance than this is numerically flat.
FLAT = 1e-11

_LONG = 2**63


@dataclass(frozen=True)
class Whitening:
    """Directions of the largest variance, learned from distinct grid vectors.

    ``rows`` is their number, ``sums`` their total by dimension, ``axes`` has a
    unit vector in each column and ``variances`` its variance, the largest first.
    ``total`` is the variance of all dimensions together.
    """

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The grid point next to the mean, and what is left of the sums about it."""
        point = (2 * self.sums + self.rows) // (2 * max(self.rows, 1))
        return point, self.sums - self.rows * point


def on_grid(vector: Column) -> Column:
    """Each entry as the whole number of grid steps below it; null for a vector
    that is null or has a null, infinite or undefined entry."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _scaled(values: np.ndarray, factor: int, less: np.ndarray, terms: int) -> np.ndarray:
    """``factor * values - less`` in a type that holds the sum of ``terms`` of its squares."""
    largest = lambda a: max(abs(int(a.max())), abs(int(a.min()))) if a.size else 0
    kind = "i8" if terms * (factor * largest(values) + largest(less)) ** 2 < _LONG else object
    return factor * values.astype(kind) - less.astype(kind)


def _totals(grid: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The exact sum over all vectors of ``measure``, which gives ``size`` whole numbers.

    Each task sends one row for each number, whatever the number of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for batch in batches:
            if batch.num_rows:
                total = total + measure(_matrix(batch.column(0))).astype(object)
        amounts = pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), amounts], names=["place", "amount"])

    rows = grid.mapInArrow(add, "place long, amount decimal(38,0)").groupBy("place").agg(F.sum("amount").alias("amount"))
    total = np.zeros(size, object)
    for row in rows.collect():
        total[row.place] = int(row.amount)
    return total


def learn(grid: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the directions from a table of distinct grid vectors of one length.

    The table has the one column ``grid``.  Without vectors, or where all are
    alike, there are no directions.
    """
    rows = grid.count()
    first = grid.first()
    size = len(first[0]) if first else 0
    none = Whitening(rows, np.zeros(size, object), np.zeros((size, 0)), np.zeros(0), 0.0)
    if not size:
        return none
    sums = _totals(grid, size, lambda x: _scaled(x, 1, np.zeros(size, "i8"), len(x)).sum(0))
    point, left = Whitening(rows, sums, none.axes, none.variances, 0.0).centre()
    one, other = np.triu_indices(size)

    def squares(x: np.ndarray) -> np.ndarray:
        """Of every dimension and, beside it, of its sum with each later one."""
        x = _scaled(x, 1, point, 4 * len(x))
        sums = [np.c_[x[:, i], x[:, i : i + 1] + x[:, i + 1 :]] for i in range(size)]
        return np.concatenate([(s * s).sum(0) for s in sums])

    # Taken about the whole number next to the mean, the squares stay small; the
    # rest of the way to the mean is taken off exactly.
    about = np.where(one == other, left[one], left[one] + left[other])
    spread = np.zeros((size, size), object)
    spread[one, other] = rows * _totals(grid, len(one), squares) - about * about
    single = spread.diagonal().copy()
    shared = (spread - single[:, None] - single[None, :])[one, other]
    covariance = np.zeros((size, size))
    covariance[one, other] = [int(s) / (2 * rows * rows) for s in shared]
    covariance = covariance + covariance.T
    np.fill_diagonal(covariance, [int(s) / (rows * rows) for s in single])
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    steep = variances > max(FLAT * variances[0], 0)
    return Whitening(rows, sums, axes[:, steep], variances[steep], int(single.sum()) / (rows * rows))


def _apply(model: Whitening, rows: DataFrame, column: str) -> DataFrame:
    """Replace grid vectors in ``column`` by ``whitened`` and ``deviation``."""
    point, left = model.centre()
    kept = [c for c in rows.columns if c != column]
    scale = np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(column)) if batch.num_rows else np.zeros((0, len(point)), "i8")
            whitened = (_scaled(x, 1, point, 1).astype("f8") - (left / model.rows).astype("f8")) @ model.axes / scale
            far = _scaled(x, model.rows, model.sums, x.shape[1])
            far = [int(d) if d < _LONG else None for d in (far * far).sum(1)]
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype="i4") * len(scale), whitened.ravel())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], lists, pa.array(far, pa.int64())], names=[*kept, "whitened", "deviation"])

    fields = [f for f in rows.schema.fields if f.name != column]
    new = T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())
    return rows.mapInArrow(project, T.StructType([*fields, *new]))


def identity_error(model: Whitening, grid: DataFrame) -> float:
    """How far the covariance of the whitened vectors is from the identity."""
    size = len(model.variances)
    if not size:
        return 0.0
    whitened = _apply(model, grid, "grid")
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float]:
    """Project every vector on the directions of the largest variance, scaled to one.

    Returns the rows of ``vectors`` with ``whitened``, an entry for each
    direction, and ``deviation``, the squared distance from the mean in grid
    steps times the square of the number of distinct vectors (null beyond 64
    bits); then the directions, and the :func:`identity_error` measured.

    The directions come from each distinct grid vector once, so copies do not
    pull them.  Dropped are vectors that are null or have null, infinite or
    undefined entries, and those whose length is not the commonest one (the
    longest on a tie).  Columns named like the new ones are replaced.
    """
    vectors = without(vectors, "whitened", "deviation")
    grid = free_name(vectors, "grid")
    usable = vectors.withColumn(grid, on_grid(F.col(vector_col))).where(F.size(grid) > 0)
    lengths = usable.groupBy(F.size(grid).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).select("size").first()
    usable = usable.where(F.size(grid) == (common[0] if common else 0))
    distinct = written(usable.select(F.col(grid).alias("grid")).distinct(), "grid-vectors")
    model = learn(distinct, components)
    return _apply(model, usable, grid), model, identity_error(model, distinct)
