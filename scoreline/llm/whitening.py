"""Whitening of embeddings: principal components of unit variance, by Golub-Kahan-Lanczos bidiagonalisation.

Vectors are put on a grid of 1/256, so that copies are found exactly and sums are whole numbers.
The components belong to the different vectors, each counted once. They come from alternating
products with the centred rows X: ``u = Xv`` and ``v = X'u``, each made orthogonal to all before
it. The long vectors ``u`` are never stored: each is X times a short combination, which tasks
apply again when they need it, so a lost executor costs only the tasks it was running. The small
bidiagonal matrix that is left has the singular values of X; its decomposition gives the
components and their deviations.

Rows without a vector, or with a null or non-finite entry, are dropped, and so are vectors that
don't have the most frequent length. Repeated rows and ids are rows of their own in the result.
An empty table gives no rows. Directions without any variance are no components, so fewer than
asked for may be found; a table of equal vectors has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.llm.shared import unused_name, written

GRID = 256
COMPONENTS = 4
TASKS = 2000  # at most so many tasks take part in a product, each returning a few numbers per dimension
PRECISION = 1e-13  # of a component, relative to the largest deviation
_BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """``components`` has a column for each component, ``variances`` their variances on the grid."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def on_grid(vector: Column) -> Column:
    """The vector in whole steps of the grid; null if it is missing or has an entry that is no number."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    steps = F.transform(vector, lambda c: F.floor(GRID * c.cast("double")).cast("long"))
    return F.when(vector.isNotNull() & ~bad & (F.size(vector) > 0), steps)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles or whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK):
            yield batch.slice(at, _BLOCK)


def _summed(grid: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray | None:
    """The sum of ``of(block)`` over all blocks of rows; None if there are no rows."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            part = of(_matrix(block.column("x")))
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64() if kind is int else pa.float64()))], names=["total"])

    rows = grid.coalesce(TASKS).mapInArrow(add, f"total array<{'long' if kind is int else 'double'}>").collect()
    return np.sum([r.total for r in rows], axis=0) if rows else None


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def bidiagonalise(grid: DataFrame, mean: np.ndarray, known: np.ndarray, count: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors of the centred rows that are orthogonal to ``known``, largest first, and their singular values.

    Stops when the first ``count`` are precise or the space is used up.
    """
    d = len(mean)
    right = np.zeros((d, 0))  # v_1, v_2, ...
    short = np.zeros((d, 0))  # u_k = X short_k
    back = np.zeros((d, 0))  # X'u_k
    diagonal, above = [], []

    def start() -> np.ndarray:
        v = _orthogonal(rng.standard_normal(d), np.hstack([known, right]))
        return v / np.linalg.norm(v)

    v = start()
    while True:
        def shares(x: np.ndarray, v=v, short=short) -> np.ndarray:
            x = x - mean
            return (x @ short).T @ (x @ v)

        right = np.column_stack([right, v])
        w = v - short @ _summed(grid, shares) if short.shape[1] else v

        def product(x: np.ndarray, w=w, short=short) -> np.ndarray:
            x = x - mean
            u = x @ w
            return np.concatenate([[u @ u], x.T @ u, (x @ short).T @ u])

        length, across, rest = np.split(_summed(grid, product), [1, d + 1])
        w, across, length = w - short @ rest, across - back @ rest, np.sqrt(max(0.0, length[0] - rest @ rest))
        scale = max([length, *diagonal])
        if length <= PRECISION * scale or not scale:
            length, w, across = 0.0, np.zeros(d), np.zeros(d)
        else:
            w, across = w / length, across / length
        diagonal.append(length)
        short, back = np.column_stack([short, w]), np.column_stack([back, across])

        k = len(diagonal)
        left, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        following = _orthogonal(across, np.hstack([known, right]))
        step = float(np.linalg.norm(following))
        done = k + known.shape[1] == d
        if done or (k >= count and step * np.abs(left[-1, :count]).max() <= PRECISION * values[0]):
            return right @ turned.T, values
        if step <= PRECISION * max(values[0], 1.0):
            step, v = 0.0, start()
        else:
            v = following / step
        above.append(step)


def fit(vectors: DataFrame, count: int = COMPONENTS, column: str = "embedding", seed: int = 0) -> Whitening | None:
    """The first ``count`` components of the different vectors; None if there are no vectors.

    The search starts again beside what it found until nothing larger turns up, so directions
    of equal variance are all found.
    """
    grid = written(vectors.select(on_grid(F.col(column)).alias("x")).where("x is not null").distinct(), "grid-vectors")
    lengths = grid.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if lengths is None:
        return None
    d, n = lengths
    grid = grid.where(F.size("x") == d)
    sums = _summed(grid, lambda x: x.sum(axis=0), int)
    mean = sums / n
    total = float(_summed(grid, lambda x: np.array([np.square(x - mean).sum()]))[0]) / n
    rng, found, values = np.random.default_rng(seed), np.zeros((d, 0)), np.zeros(0)
    while found.shape[1] < d:
        more, size = bidiagonalise(grid, mean, found, min(count, d - found.shape[1]), rng)
        new = len(values) < count or size[0] > values[count - 1]
        order = np.argsort(-np.append(values, size), kind="stable")
        all_found = found.shape[1] + more.shape[1] >= d
        found, values = np.hstack([found, more])[:, order][:, :count], np.append(values, size)[order][:count]
        if all_found or not new:
            break
    real = values > PRECISION * values[0]
    components, variances = found[:, real], np.square(values[real]) / n

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ components / np.sqrt(variances)
        return (y.T @ y).ravel()

    k = components.shape[1]
    error = float(np.abs(_summed(grid, products).reshape(k, k) / n - np.eye(k)).max()) if k else 0.0
    return Whitening(n, sums, components, variances, total, error)


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The rows that have a vector, with ``whitened``, its coordinate on each component, and
    ``deviation``, its exact squared distance from the mean in steps of ``1 / (GRID * n)``.

    A deviation that a long can't hold stops the job instead of wrapping round.
    """
    own = [c for c in vectors.columns if c.lower() not in ("whitened", "deviation")]
    d = len(model.sums)
    grid = unused_name(vectors, "grid")
    rows = vectors.select(*own, on_grid(F.col(column)).alias(grid)).where(F.size(grid) == d)
    schema = T.StructType([*vectors.select(*own).schema.fields, T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    mean, axes = model.sums / model.n, model.components / np.sqrt(model.variances)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            x = _matrix(block.column(grid))
            if np.square(model.n * x.astype(float) - model.sums).sum(axis=1).max() > 9e18:
                raise OverflowError("a squared distance is too large for a long")
            away = np.square(model.n * x - model.sums).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in own), pa.array(away),
                                              pa.array(((x - mean) @ axes).tolist(), pa.list_(pa.float64()))], names=[*own, "deviation", "whitened"])

    return rows.mapInArrow(project, schema)
