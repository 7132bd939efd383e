"""The strongest factors of a sparse matrix: a truncated singular value decomposition.

A block Krylov method multiplies a few random vectors by the matrix and its transpose for some rounds. The
space that the vectors of all rounds span together holds the strongest factors much sooner than the last
ones alone; its best vectors start the next rounds. A product is a join on the shared index and a grouped
sum, so vectors are as long as the matrix has rows or columns and never leave Spark. They are made orthogonal
by a QR decomposition of each task's rows; only triangles as wide as the number of vectors are combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.matrix import cells
from tally.runtime import checkpoint_root, written

# Vectors in a round, or k if that is more: as many equal values are found as there are vectors.
VECTORS = 10
# Rounds whose vectors are taken together.
ROUNDS = 8
# The values have settled when the last round adds no more than this share to any. Rounds taken together at
# least halve the error each, so about as much is still missing.
TOLERANCE = 1e-4
# Tasks that combine the triangles of all others.
COMBINING_TASKS = 16


class Factors(NamedTuple):
    """``values`` in descending order; ``left`` and ``right`` hold ``i`` or ``j`` and a ``vector`` with one
    number per value. ``squares`` is the sum of all squared cells."""

    values: list[float]
    squares: float
    left: DataFrame
    right: DataFrame


def _columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith("x")]


def _numbers(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in names], axis=1)


def _times(m: DataFrame, vectors: DataFrame, shared: str, kept: str) -> DataFrame:
    """The product of a matrix, or of its transpose, with vectors that are known by ``shared``."""
    sums = [F.sum(F.col("v") * F.col(name)).alias(name) for name in _columns(vectors)]
    return m.join(vectors, shared).groupBy(kept).agg(*sums)


def _triangle(vectors: DataFrame) -> np.ndarray:
    """R of the QR decomposition of a table with one row per index."""
    names = _columns(vectors)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, len(names)))
        for batch in batches:
            triangle = np.linalg.qr(np.concatenate([triangle, _numbers(batch, names)]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in triangle.T], names)

    schema = ", ".join(f"{name} double" for name in names)
    few = vectors.select(*names).mapInArrow(reduce, schema).repartition(COMBINING_TASKS).mapInArrow(reduce, schema)
    rows = [tuple(row) for row in few.collect()]
    return np.linalg.qr(np.array(rows).reshape(-1, len(names)), mode="r")


def _turned(vectors: DataFrame, key: str, turn: np.ndarray) -> DataFrame:
    """Each row times the matrix ``turn``."""
    names, new = _columns(vectors), [f"x{i}" for i in range(turn.shape[1])]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product = _numbers(batch, names) @ turn
            yield pa.RecordBatch.from_arrays([batch.column(key), *(pa.array(column) for column in product.T)], [key, *new])

    return vectors.select(key, *names).mapInArrow(multiply, ", ".join([f"{key} long", *(f"{name} double" for name in new)]))


def _axes(triangle: np.ndarray, cut: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the axes that a table with this triangle spans, longest first, and the turn onto them."""
    _, sizes, turn = np.linalg.svd(triangle, full_matrices=False)
    sizes = sizes[sizes > sizes[0] * cut]
    return sizes, turn[: len(sizes)].T


def _orthonormal(vectors: DataFrame, key: str) -> DataFrame:
    sizes, turn = _axes(_triangle(vectors))
    return _turned(vectors, key, turn / sizes)


def _side_by_side(tables: list[DataFrame], key: str) -> DataFrame:
    """One row per index with the vectors of all tables, which have the same indexes."""
    renamed, width = [], 0
    for table in tables:
        names = _columns(table)
        renamed.append(table.select(key, *(F.col(name).alias(f"x{width + i}") for i, name in enumerate(names))))
        width += len(names)
    return reduce(lambda one, other: one.join(other, key), renamed)


def _strongest(right: np.ndarray, left: np.ndarray, cut: float) -> tuple[np.ndarray, np.ndarray]:
    """Values of the matrix within the space of some vectors, and the turn from these onto the values' own,
    by the triangles of the vectors and of their products with the matrix."""
    sizes, turn = _axes(right, cut)
    values, own = _axes(left @ (turn / sizes))
    return values, turn / sizes @ own


def strongest_factors(m: DataFrame, k: int = 10) -> Factors:
    """The k largest singular values of the matrix ``i, j, v`` with their vectors.

    Fewer, if the matrix has fewer that are not 0; none for an empty one. Cells listed more than once are
    summed. ``k < 1`` raises ``ValueError``.
    """
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError(f"k must be an integer of at least 1, got {k!r}")
    checkpoint_root(m.sparkSession)
    m = written(cells(m).where("v != 0").select("i", "j", F.col("v").cast("double").alias("v")))
    squares = m.agg(F.sum(F.col("v") * F.col("v"))).first()[0] or 0.0
    width = max(k, VECTORS)
    start = [(F.xxhash64("j", F.lit(c)) / F.lit(float(1 << 63))).alias(f"x{c}") for c in range(width)]
    right = written(m.select("j").distinct().select("j", *start))
    values, settled = np.zeros(0), False
    while squares:
        rights = [_orthonormal(right, "j")]
        lefts = [written(_times(m, rights[0], "j", "i"))]
        spread, turn = _axes(_triangle(lefts[0]))
        if settled:
            values, turn = spread[:k], turn[:, :k]
            left, right = _turned(lefts[0], "i", turn / values), _turned(rights[0], "j", turn)
            break
        while len(rights) < ROUNDS:
            right = written(_times(m, _turned(lefts[-1], "i", turn / spread), "i", "j"))
            rights.append(_orthonormal(right, "j"))
            lefts.append(written(_times(m, rights[-1], "j", "i")))
            spread, turn = _axes(_triangle(lefts[-1]))
        together = written(_side_by_side(rights, "j"))
        triangles = _triangle(together), _triangle(_side_by_side(lefts, "i"))
        # Directions that the rounds hardly tell apart would only add the rounding errors of the largest value.
        cut = min(1e-10 * spread[0] / spread[-1], 1e-2)
        found, turn = _strongest(*triangles, cut)
        before, _ = _strongest(*(triangle[:, : -len(_columns(rights[-1]))] for triangle in triangles), cut)
        settled = len(found[:k]) == len(before[:k]) and (found[:k] <= before[:k] * (1 + TOLERANCE)).all()
        right = written(_turned(together, "j", turn[:, :width]))
    else:
        left, right = m.select("i", F.lit(0.0).alias("x0")), m.select("j", F.lit(0.0).alias("x0"))
    vectors = [side.select(key, F.array(*_columns(side)).alias("vector")) for key, side in (("i", left), ("j", right))]
    return Factors(values.tolist(), squares, *vectors)
