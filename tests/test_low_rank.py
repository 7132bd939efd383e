"""Truncated singular value decomposition against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tally.operators import low_rank
from tally.operators.low_rank import strongest_factors

SCHEMA = "i long, j long, v long"


def _sparse(dense: np.ndarray) -> list[tuple]:
    return [(int(i) * 7 - 3, int(j) + 10**12, int(dense[i, j])) for i, j in zip(*np.nonzero(dense), strict=True)]


# The second scale has values above 2^31 beside small ones.
@pytest.mark.parametrize("largest", [9, 3 * 10**9])
def test_values_and_vectors_equal_the_exact_ones(spark, largest):
    rng = np.random.default_rng(3)
    dense = rng.integers(-9, 10, size=(30, 20)) * (rng.random((30, 20)) < 0.3)
    dense[0, 0] = largest
    cells = _sparse(dense)
    cells = [(i, j, v - 1) for i, j, v in cells] + [(i, j, 1) for i, j, _ in cells]  # listed twice: they add up
    found = strongest_factors(spark.createDataFrame(cells, SCHEMA), k=5)
    exact = np.linalg.svd(dense.astype(float), compute_uv=False)
    assert np.allclose(found.values, exact[:5], rtol=1e-3)
    left = {row["i"]: np.array(row["vector"]) for row in found.left.collect()}
    right = {row["j"]: np.array(row["vector"]) for row in found.right.collect()}
    for side in (left, right):
        stacked = np.stack(list(side.values()))
        assert np.allclose(stacked.T @ stacked, np.eye(5), atol=1e-5)
    for i, u in list(left.items())[:5]:  # A v = sigma u
        product = sum(np.float64(v) * right[j] for row, j, v in _sparse(dense) if row == i)
        assert np.allclose(product / found.values, u, atol=1e-5)


def test_close_values_need_few_products(spark, monkeypatch):
    """Each vector that is multiplied crosses the network, so their number is what a large matrix costs."""
    multiplied, times = [], low_rank._times

    def counted(m, vectors, shared, kept):
        multiplied.append(len(low_rank._columns(vectors)))
        return times(m, vectors, shared, kept)

    monkeypatch.setattr(low_rank, "_times", counted)
    diagonal = spark.createDataFrame([(i, i, 1000 - 3 * i) for i in range(300)], SCHEMA)
    assert np.allclose(strongest_factors(diagonal).values, np.arange(1000, 970, -3), rtol=1e-3)
    assert sum(multiplied) <= 700


def test_matrices_of_low_rank_have_fewer_values(spark):
    table = spark.createDataFrame([(1, 1, 3), (2, 2, 3), (3, 3, 0), (4, 4, 5), (4, 4, -5)], SCHEMA)
    assert np.allclose(strongest_factors(table, k=10).values, [3, 3])
    nothing = strongest_factors(table.where("v = 0"))
    assert nothing.values == [] and nothing.left.collect() == nothing.right.collect() == []
    with pytest.raises(ValueError):
        strongest_factors(table, k=0)
