"""Exact k-means with a pivot table, held against measuring every distance."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tally.llm.pivot_clusters import nearest, pivot_clusters, spread_pivots, squared_distances


def plain_clusters(rows: list[tuple], k: int, rounds: int) -> dict:
    """Cluster, distance, inertias and digest by measuring all distances in every round."""
    vectors = np.array([np.floor(64.0 * np.array(vector)) for _, vector in rows]).astype(int)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), vectors[i].tolist()))
    centroids = vectors[order[:k]]
    for turn in range(rounds + 1):
        distances = squared_distances(vectors, centroids)
        cluster = distances.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([
                vectors[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c]
                for c in range(len(centroids))
            ])
    best = distances.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {
        row[0]: (int(c), int(d), int(best[cluster == c].sum()), int(best.sum()), digests[c])
        for row, c, d in zip(rows, cluster, best, strict=True)
    }


@pytest.mark.parametrize("size", [3, 200])
def test_clusters_equal_measuring_every_distance(spark, size):
    rng = np.random.default_rng(size)
    rows = [(i, (rng.normal(size=8) * 3).astype(np.float32).astype(float).tolist()) for i in range(size)]
    rows += [(size + i, list(vector)) for i, (_, vector) in enumerate(rows[:3])]  # equal vectors tie
    # Made-up vectors that take no part: null, of another length, or not finite.
    odd = [None, [], [1.0] * 7, [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [1.0] * 7 + [-math.inf]]
    table = spark.createDataFrame(
        [(i, vector, i) for i, vector in rows] + [(1000 + i, vector, i) for i, vector in enumerate(odd)],
        "vec_id long, embedding array<float>, cluster int",
    )
    found = {row[0]: tuple(row[1:]) for row in pivot_clusters(table, k=5, dimensions=8).collect()}
    assert found == plain_clusters(rows, 5, 3)


def test_pivots_spare_most_distances_among_separate_clusters():
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, size=(20, 16))
    vectors = np.concatenate([centre + rng.integers(-20, 20, size=(100, 16)) for centre in centres])
    pivots = spread_pivots(centres, 8)
    best, distance, measured = nearest(vectors, np.sqrt(squared_distances(vectors, pivots)), centres + 1, pivots)
    every = squared_distances(vectors, centres + 1)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert measured < 0.2 * every.size


def test_empty_table_and_repeated_ids(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25])] * 3, "vec_id long, embedding array<double>")
    assert pivot_clusters(table.where("false"), dimensions=2).collect() == []
    assert [tuple(row[:5]) for row in pivot_clusters(table, k=2, dimensions=2).collect()] == [(1, 0, 0, 0, 0)] * 3
