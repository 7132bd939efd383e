"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations are learned on a bounded sample so that the signs of the rotated vector are balanced bits
that keep angles well (iterative quantisation, Gong and Lazebnik 2011). Every vector is then filed in
several tables, each keyed by some of its bits; near vectors agree in all bits of at least one table
with high probability. How many tables that takes is measured on pairs at the very threshold. Vectors that meet are compared by a small sketch first and, cluster by cluster,
by the cosine of the original vectors in double precision, so no reported link is false.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.clusters import Columns, clusters, compare, connected, nominated_links, small
from tally.runtime import checkpoint_root

# Vectors the rotation is learned on, chosen by hash.
SAMPLE = 20_000
ROTATION_ROUNDS = 50
# Share of the links at the very threshold that the tables should find; nearer vectors are found more often.
RECALL = 0.99
# Bits to choose from: short vectors get several rotations, so that tables do not share most of their bits.
BITS = 512
# Where so many tables find too few links, keys get shorter.
MOST_TABLES = 128
# Pairs at the threshold that recall is measured on.
PAIRS = 4000
# Largest error of a cosine computed from two sketches.
SKETCH_ERROR = 0.03


class Quantiser(NamedTuple):
    """Mean and rotation to bits, and for each table the bits it is keyed by."""

    mean: np.ndarray
    rotation: np.ndarray
    tables: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One key per vector and table."""
        bits = (vectors - self.mean) @ self.rotation > 0
        keys = np.zeros((len(vectors), len(self.tables)), np.int64)
        for place in range(self.tables.shape[1]):
            keys = 2 * keys + bits[:, self.tables[:, place]]
        return keys * len(self.tables) + np.arange(len(self.tables))


def pairs_at(cosine: float, unit: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors at this cosine: one of ``unit``, the other off towards a second one or anywhere."""
    one, other = unit[rng.integers(0, len(unit), (2, PAIRS))]
    noise = rng.normal(size=one.shape)
    aside = np.where(np.arange(PAIRS)[:, None] % 2, noise, other + 1e-6 * noise)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = cosine * one + math.sqrt(max(0.0, 1 - cosine**2)) * aside
    return one, near / np.linalg.norm(near, axis=1, keepdims=True)


def fit_quantiser(sample: np.ndarray, n_vectors: int, cosine: float) -> Quantiser:
    """Learn the rotations, and choose tables that find ``RECALL`` of the pairs at the threshold.

    Keys are sized for ``n_vectors``, so that each holds few unrelated ones.
    """
    # Bits fit the vectors they were learned on too well, so recall is measured on others.
    held_out = sample[::4]
    learned = np.delete(sample, np.s_[::4], axis=0) if len(sample) > 1 else sample
    mean = learned.mean(axis=0)
    centred = learned - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    projected = centred @ axes
    rng = np.random.default_rng(0)
    rotations = []
    for _ in range(math.ceil(BITS / len(axes)) if len(axes) > 1 else 1):
        rotation, _ = np.linalg.qr(rng.normal(size=axes.shape))
        for _ in range(ROTATION_ROUNDS):
            signs = np.where(projected @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(projected.T @ signs)
            rotation = left @ right
        rotations.append(axes @ rotation)
    rotation = np.concatenate(rotations, axis=1)
    one, near = pairs_at(cosine, held_out, rng)
    agree = ((one - mean) @ rotation > 0) == ((near - mean) @ rotation > 0)
    width = min(rotation.shape[1], max(8, math.ceil(math.log2(max(n_vectors, 2)))), 40)
    while True:
        tables, found = [], np.zeros(PAIRS, bool)
        while len(tables) < MOST_TABLES and min(found[::2].mean(), found[1::2].mean()) < RECALL:
            tables.append(rng.permutation(rotation.shape[1])[:width])
            found |= agree[:, tables[-1]].all(axis=1)
        if min(found[::2].mean(), found[1::2].mean()) >= RECALL:
            return Quantiser(mean, rotation, np.stack(tables))
        width -= 1


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = np.array(column.to_pylist(), np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nominated(vectors: DataFrame, quantiser: Quantiser, cosine: float) -> DataFrame:
    """Links that may hold between ``id, vector`` rows of one length."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, 1000):
                batch = whole_batch.slice(at, 1000)
                unit = _unit_vectors(batch.column("vector"))
                keys = quantiser.keys(unit)
                small_numbers = np.rint(unit * (127 / np.abs(unit).max(axis=1, keepdims=True))).astype(np.int8)
                sketches = pa.array([row.tobytes() for row in small_numbers], pa.binary())
                repeat = pa.array(np.repeat(np.arange(len(keys)), keys.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), batch.column("id").take(repeat), sketches.take(repeat)], ["key", "id", "sketch"]
                )

    def may_link(a: Columns, b: Columns) -> np.ndarray:
        left, right = (side["sketch"].astype(np.float32) for side in (a, b))
        left, right = (side / np.linalg.norm(side, axis=-1, keepdims=True) for side in (left, right))
        if left.ndim == 3:  # all pairs of one key
            return left[:, 0] @ right[0].T >= cosine - SKETCH_ERROR
        return (left * right).sum(axis=-1) >= cosine - SKETCH_ERROR

    return nominated_links(vectors.mapInArrow(entries, "key long, id long, sketch binary"), may_link)


def embedding_links(
    vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``id_col, n_links, component_id, kept`` per vector.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``, ``component_id`` is the
    smallest id reachable by such links, and ``kept`` marks the vector that bears it. Vectors that are
    null, empty or zero, or hold null or non-finite components, are linked with nothing. Only vectors of
    the same length can be linked; each length gets an index of its own. Ids should not repeat:
    rows that share an id and a vector count as each other's links, and different vectors of one id may be
    taken for one.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    )
    whole = rows.where(usable & F.col("id").isNotNull())
    # Equal vectors form a class, for which its smallest id stands.
    classes = whole.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")).checkpoint()
    lengths = classes.groupBy(F.size("vector").alias("length")).agg(F.sum("weight").alias("n"), F.count(F.lit(1)).alias("n_classes"))
    nominated = classes.select(F.col("id").alias("src"), F.col("id").alias("dst")).where("false")
    for length, n in sorted(lengths.where("n_classes > 1").select("length", "n").collect()):
        comparable = classes.where(F.size("vector") == length)
        sample = comparable.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
        quantiser = fit_quantiser(_unit_vectors(sample.column(0)), n, cosine)
        nominated = nominated.union(_nominated(comparable, quantiser, cosine).select("src", "dst"))

    def links_of(group: pa.Table) -> np.ndarray:
        unit = _unit_vectors(group.column("vector"))
        return unit @ unit.T >= cosine

    found = clusters(nominated)
    met = compare(classes.join(small(found), "id").select("id", "cluster", "blocks", "weight", "vector"), links_of)
    links = met.where("id != first").select(F.col("first").alias("src"), F.col("id").alias("dst"))
    components = connected(links).select("id", "component")
    counts = met.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    judged = small(
        classes.join(counts, "id", "left")
        .join(components, "id", "left")
        .select(
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        rows.join(judged, "vector", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            "component_id",
            (F.col("id") == F.col("component_id")).alias("kept"),
        )
    )
