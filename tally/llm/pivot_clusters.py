"""K-means over integer vectors, exact to the last bit, with a table of distances to pivots.

The distance of every vector to a few fixed pivots is computed once and stored beside it (the LAESA
table). In each round the triangle inequality bounds its distance to every centroid from below: it is at
least the difference of their distances to any pivot. Only centroids whose bound does not exceed the best
distance found get an exact distance, in integers. Tasks add up their own vectors of each cluster before
anything is shuffled; only one row per centroid reaches the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.runtime import checkpoint_root

# Vectors whose distances a worker holds at once.
VECTORS_AT_ONCE = 4096
# Bounds come from rounded square roots; this much slack keeps them below the true distances.
SLACK = 1e-9


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every point, one column per point."""
    return np.stack([np.square(vectors - point).sum(axis=1) for point in points], axis=1)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid, of equals the first, and how many
    exact distances that took. ``to_pivots`` holds the vectors' distances to ``pivots``."""
    from_pivots = np.sqrt(squared_distances(centroids, pivots))
    bounds = np.zeros((len(vectors), len(centroids)))
    for pivot in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, pivot, None] - from_pivots[:, pivot]), out=bounds)
    rows, first = np.arange(len(vectors)), bounds.argmin(axis=1)
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    distances[rows, first] = np.square(vectors - centroids[first]).sum(axis=1)
    survives = bounds * (1 - SLACK) <= np.sqrt(distances[rows, first])[:, None] * (1 + SLACK)
    survives[rows, first] = False
    row, column = np.nonzero(survives)
    distances[row, column] = np.square(vectors[row] - centroids[column]).sum(axis=1)
    best = distances.argmin(axis=1)
    return best, distances[rows, best], len(vectors) + len(row)


def spread_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points, each as far as possible from those chosen before it."""
    chosen = [0]
    apart = squared_distances(points, points)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(apart[chosen].min(axis=0).argmax()))
    return points[chosen]


def pivot_clusters(
    df: DataFrame,
    k: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: float = 64.0,
    pivots: int = 8,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``id_col, cluster, distance, cluster_inertia, inertia, centroid_sha256`` per clustered vector.

    Vectors of exactly ``dimensions`` numbers take part, none of them null, NaN or infinite; each number x
    becomes the integer ``floor(scale * x)``, which must stay below 2^28. The first centroids are the k
    vectors whose ``<seed>:<id>`` has the smallest SHA-256, in that order (fewer, if there are fewer
    vectors; rows that share an id are taken in order of their numbers). Each round assigns every vector
    to its nearest centroid, of equals the first, and moves each centroid to the floor of the mean of its
    vectors; a centroid without vectors stays. A last assignment follows. ``distance`` is squared, and the
    inertias sum it over the cluster and over all vectors. An empty table gives an empty one.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    vectors = (
        df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where((F.size("vector") == dimensions) & F.forall("vector", lambda x: F.abs(x) < math.inf))
        .select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    )
    order = F.sha2(F.concat_ws(":", F.lit(seed), "id"), 256)
    centroids = np.array([row["vector"] for row in vectors.orderBy(order, "vector").limit(k).collect()], np.int64)
    if not len(centroids):
        centroids = np.zeros((1, dimensions), np.int64)
    fixed = spread_pivots(centroids, pivots)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = batch.slice(start, VECTORS_AT_ONCE)
                data = np.frombuffer(b"".join(part.column("vector").to_pylist()), np.int32).reshape(-1, dimensions)
                to_pivots = np.frombuffer(b"".join(part.column("to_pivots").to_pylist()), np.float64)
                yield part.column("id"), data.astype(np.int64), to_pivots.reshape(len(data), -1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
            if len(data) and np.abs(data).max() >= 1 << 28:
                raise ValueError("a scaled component is 2^28 or more; use a smaller scale")
            to_pivots = np.sqrt(squared_distances(data, fixed))
            packed = [pa.array([row.tobytes() for row in part]) for part in (data.astype(np.int32), to_pivots)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *packed], ["id", "vector", "to_pivots"])

    table = vectors.mapInArrow(measure, "id long, vector binary, to_pivots binary").checkpoint()

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for _, data, to_pivots in read(batches):
                cluster, _, _ = nearest(data, to_pivots, centroids, fixed)
                counts += np.bincount(cluster, minlength=len(centroids))
                for number in np.unique(cluster):
                    sums[number] += data[cluster == number].sum(axis=0)
            filled = np.flatnonzero(counts)
            columns = [filled, counts[filled], *sums[filled].T]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

        axes = [f"x{axis}" for axis in range(dimensions)]
        names = ["cluster", "n", *axes]
        parts = table.mapInArrow(add_up, ", ".join(f"{name} long" for name in names))
        centroids = centroids.copy()
        for row in parts.groupBy("cluster").agg(F.sum("n"), *(F.sum(axis) for axis in axes)).collect():
            centroids[row[0]] = np.array(row[2:], np.int64) // row[1]
        return centroids

    for _ in range(rounds):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, to_pivots in read(batches):
            cluster, distance, _ = nearest(data, to_pivots, centroids, fixed)
            columns = [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    assigned = table.mapInArrow(assign, "id long, cluster int, distance long").checkpoint()
    inertia = {row[0]: row[1] for row in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    facts = [(number, inertia.get(number, 0), sum(inertia.values()), digest) for number, digest in enumerate(digests)]
    per_cluster = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
