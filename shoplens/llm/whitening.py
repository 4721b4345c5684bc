"""Whitened embeddings: uncorrelated components of unit variance, strongest first.

Fixed-point vectors keep sums exact, so the mean doesn't depend on how Spark deals the rows.
The centred vectors are the rows of a tall matrix A = Q R. Each pass over them adds up the
small matrix Q'Q, whose Cholesky factor makes the columns of Q closer to orthonormal and is
multiplied into R (shifted CholeskyQR). The singular vectors of R are the principal
components. Only square matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved
from shoplens.llm.tokens import arrow_schema

# Fixed-point entries are floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
# Greater entries than this have no exact sums in 64 bits; their vectors are left out.
MAX_ENTRY = 2.0 ** 40
# Passes until Q is orthonormal to rounding: the first two shift the diagonal.
PASSES = 3
EPSILON = np.finfo(float).eps


def fixed_point(vector: Column) -> Column:
    """A vector's fixed-point entries; null if it, or one of its entries, is null or not finite."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < MAX_ENTRY, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET))


@dataclass(frozen=True)
class Whitening:
    """What whitening learnt from ``n`` distinct vectors.

    ``sums`` per dimension, ``components`` as columns, ``eigenvalues`` of the covariance,
    ``trace`` of it, and ``identity_error``: how far the covariance of the whitened vectors
    is from the identity at most.
    """
    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x minus the mean, rounded once: the difference is taken in whole numbers."""
    return (n * x - sums) / n


def _partial_sums(batches, matrix: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            part = matrix(_rows(batch.column(0)))
            total = part if total is None else total + part
    if total is not None:
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array([row.tobytes() for row in total], pa.binary())],
                              names=["i", "entries"])


def _summed(points: DataFrame, matrix: Callable[[np.ndarray], np.ndarray], dtype: type = np.float64) -> np.ndarray:
    """The sum over all vectors of a small matrix made from each block of them.

    Tasks add up their blocks, and Spark adds up the tasks' matrices row by row.
    """
    def add_rows(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row, dtype) for row in table.column("entries").to_pylist())
        return pa.table({"i": table.column("i")[:1], "entries": pa.array([total.tobytes()], pa.binary())})

    schema = "i int, entries binary"
    rows = (points.select("x").mapInArrow(partial(_partial_sums, matrix=matrix), schema)
            .groupBy("i").applyInArrow(add_rows, schema).collect())
    return np.array([np.frombuffer(row["entries"], dtype) for row in sorted(rows)])


def _gram(x: np.ndarray, n: int, sums: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Q'Q for a block of rows of Q = A factor^-1, found by a triangular solve."""
    q = np.linalg.solve(factor.T, _centred(x, n, sums).T)
    return q @ q.T


def _spread(x: np.ndarray, n: int, sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    whitened = _centred(x, n, sums) @ weights
    return whitened.T @ whitened


def fit(points: DataFrame, components: int) -> Whitening | None:
    """Learn from the distinct vectors in column ``x``, which are of one length.

    Directions in which the vectors don't differ give no component. None without vectors.
    """
    points = saved(points.select("x").distinct())
    totals = _summed(points, lambda x: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]), np.int64)
    if not totals.size:
        return None
    sums, n = totals[0], int(totals[1][0])
    d = len(sums)
    factor, trace = np.eye(d), None
    for left in reversed(range(PASSES)):
        gram = _summed(points, partial(_gram, n=n, sums=sums, factor=factor))
        trace = np.trace(gram) if trace is None else trace
        if not trace:
            return Whitening(n, sums, np.zeros((d, 0)), np.zeros(0), 0.0, 0.0)
        if left:
            shift = 10 * d * EPSILON * np.trace(gram)
            factor = np.linalg.cholesky(gram + shift * np.eye(d)).T @ factor
    # Q'Q now has eigenvalues of one, and of zero for directions without any spread.
    sizes, basis = np.linalg.eigh(gram)
    real = sizes > 0.5
    _, singular, directions = np.linalg.svd(np.sqrt(sizes[real])[:, None] * basis[:, real].T @ factor, full_matrices=False)
    chosen, eigenvalues = directions[:components].T, singular[:components] ** 2 / n
    chosen = chosen * np.sign(chosen[np.abs(chosen).argmax(axis=0), np.arange(chosen.shape[1])])
    spread = _summed(points, partial(_spread, n=n, sums=sums, weights=chosen / np.sqrt(eigenvalues))) / n
    return Whitening(n, sums, chosen, eigenvalues, trace / n, float(np.abs(spread - np.eye(len(spread))).max()))


def _apply(batches, model: Whitening, out: pa.Schema) -> Iterator[pa.RecordBatch]:
    k = len(model.eigenvalues)
    for batch in batches:
        rows = batch.num_rows
        if not rows or not k:
            continue
        x = _rows(batch.column(1))
        off = model.n * x - model.sums
        exact = np.square(off.astype(float)).sum(axis=1) < 2.0 ** 62
        deviation = pa.array(np.square(off).sum(axis=1), pa.int64(), mask=~exact)
        whitened = _centred(x, model.n, model.sums) @ (model.components / np.sqrt(model.eigenvalues))
        each = pa.array(np.repeat(np.arange(rows), k))
        yield pa.record_batch([batch.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                               pa.array(np.full(rows * k, model.n)), deviation.take(each), pa.array(whitened.ravel()),
                               pa.array(np.tile(model.eigenvalues / model.trace, rows)),
                               pa.array(np.full(rows * k, model.identity_error))], schema=out)


def whitened_vectors(vectors: DataFrame, components: int = 16, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component.

    Columns: the id, component (from 1), n (distinct vectors learnt from), deviation (the
    squared distance from the mean, times n squared; null beyond 62 bits), whitened, explained
    (the component's share of the variance) and identity_error (see ``Whitening``).

    Vectors that are null, hold a null or an entry that isn't finite, or have another length
    than most are left out. Equal vectors count once when learning and each get their rows.
    There are no rows if all vectors are equal.
    """
    points = vectors.select(F.col(id_col).alias("id"), fixed_point(F.col(vector_col)).alias("x")).where("size(x) > 0")
    usual = points.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    points = points.where(F.size("x") == (usual["d"] if usual else 0))
    schema = points.select(F.col("id").alias(id_col), F.lit(0).alias("component"), *[
        F.lit(0).cast(kind).alias(name) for name, kind in
        [("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]]).schema
    model = fit(points, components)
    if model is None:
        return points.sparkSession.createDataFrame([], schema)
    return points.mapInArrow(partial(_apply, model=model, out=arrow_schema(schema)), schema)
