"""Clusters of rows that may be linked, and the exact comparison of the rows of each cluster.

A similarity join indexes every row under some keys, so that linked rows share one. ``nominated_links``
turns these entries into links that may hold, without listing the pairs of a key, and ``clusters`` into
groups such that rows of different groups cannot be linked; ``compare`` then brings the rows of a group
together, in blocks of bounded size. Where only components matter, ``still_apart`` leaves out what
confirmed links have joined already, so that a large group of near copies does not meet itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.graph import connected_components
from tally.runtime import written

# Entries of one key whose pairs are looked at; more are taken to belong together.
ENTRIES_IN_PAIRS = 4096
# Rows per block of a large cluster.
BLOCK = 1000
# Tables of numbers are broadcast up to this size; beyond it, and for all others, Spark picks the join.
BROADCAST_BYTES = 64 << 20

Columns = dict[str, np.ndarray]


def small(df: DataFrame) -> DataFrame:
    """A table written to the shared folder, marked for broadcast if it holds only numbers and is small enough."""
    df = written(df)
    if any(kind not in ("bigint", "int", "boolean", "double") for _, kind in df.dtypes):
        return df
    return F.broadcast(df) if df.count() * 8 * (2 + len(df.columns)) <= BROADCAST_BYTES else df


def component_labels(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix of links, the lowest row number in each row's component."""
    labels = np.full(len(linked), -1)
    for row in range(len(linked)):
        if labels[row] < 0:
            reached = linked[row].copy()
            reached[row] = True
            new = reached
            while new.any():
                wider = reached | linked[new].any(axis=0)
                new = wider & ~reached
                reached = wider
            labels[reached] = row
    return labels


def _edges(entries: Columns, may_link: Callable[[Columns, Columns], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Edges that connect all rows of a key that may be linked, for entries sorted by key."""
    key, row = entries["key"], entries["id"]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    length = np.diff(np.append(first, len(key)))
    few = np.repeat(length <= 8, length)
    pairs = []
    for step in range(1, 8):
        a = np.flatnonzero((key[step:] == key[:-step]) & few[step:])
        b = a + step
        possible = may_link({k: v[a] for k, v in entries.items()}, {k: v[b] for k, v in entries.items()})
        pairs.append((row[a[possible]], row[b[possible]]))
    for at, n in zip(first[length > 8], length[length > 8], strict=True):
        own = {name: column[at : at + n] for name, column in entries.items()}
        if n > ENTRIES_IN_PAIRS:
            pairs.append((np.full(n - 1, own["id"][0]), own["id"][1:]))
            continue
        left, right = ({k: np.expand_dims(v, axis) for k, v in own.items()} for axis in (1, 0))
        labels = component_labels(may_link(left, right))
        inner = labels != np.arange(n)
        pairs.append((own["id"][labels[inner]], own["id"][inner]))
    both = np.sort(np.stack([np.concatenate(side) for side in zip(*pairs, strict=True)]), axis=0)
    both, often = np.unique(both, axis=1, return_counts=True)
    if both.size:
        yield pa.RecordBatch.from_arrays([*map(pa.array, both), pa.array(often)], ["src", "dst", "n_keys"])


def nominated_links(entries: DataFrame, may_link: Callable[[Columns, Columns], np.ndarray]) -> DataFrame:
    """``src, dst, n_keys``: links that connect all rows which may be linked, with the keys that say so.

    ``src`` is the smaller id. ``entries`` has ``key, id`` and columns that ``may_link`` judges, all numbers or binary sketches of one
    length; it gets two sets of columns that broadcast against each other.
    """
    sketches = [name for name, kind in entries.dtypes if kind == "binary"]

    def read(batch: pa.RecordBatch) -> Columns:
        columns = {}
        for name in batch.schema.names:
            if name in sketches:
                width = len(batch.column(name)[0].as_py()) if batch.num_rows else 0
                joined = b"".join(batch.column(name).to_pylist())
                columns[name] = np.frombuffer(joined, np.int8).reshape(batch.num_rows, width)
            else:
                columns[name] = batch.column(name).to_numpy(zero_copy_only=False)
        return columns

    def nominate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Columns | None = None  # entries of the last key, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            new = read(batch)
            held = {name: np.concatenate([held[name], new[name]]) for name in new} if held else new
            cut = np.searchsorted(held["key"], held["key"][-1])
            if cut:
                yield from _edges({name: column[:cut] for name, column in held.items()}, may_link)
                held = {name: column[cut:] for name, column in held.items()}
            if len(held["key"]) > 2 * ENTRIES_IN_PAIRS:
                # All rows of so common a key belong together; a few go on to stand for them.
                yield from _edges(held, may_link)
                held = {name: column[: ENTRIES_IN_PAIRS + 1] for name, column in held.items()}
        if held:
            yield from _edges(held, may_link)

    return (
        entries.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(nominate, "src long, dst long, n_keys long")
        .groupBy("src", "dst")
        .agg(F.sum("n_keys").alias("n_keys"))
        .checkpoint()
    )


def clusters(nominated: DataFrame) -> DataFrame:
    """``id, cluster, blocks`` of the ends of nominated links; links between clusters are impossible."""
    return connected(nominated).select(
        "id", F.col("component").alias("cluster"), F.ceil(F.col("component_size") / BLOCK).cast("int").alias("blocks")
    )


def connected(links: DataFrame) -> DataFrame:
    """``id, component, component_size`` of the ends of checkpointed ``src, dst`` links."""
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    return connected_components(ends, links)


def still_apart(members: DataFrame, confirmed: DataFrame) -> DataFrame:
    """``id, cluster, blocks, first_blocks`` of the rows that ``compare`` has to see for whole components.

    ``members`` has ``id, cluster``; ``confirmed`` has ``src, dst`` links that hold, all within clusters. In
    each cluster, the largest group that they join comes last in the blocks, and its rows need not meet each
    other: only the rows of the ``first_blocks`` meet all. A cluster that is one group is left out.
    """
    joined = written(
        members.join(connected(confirmed).select("id", "component"), "id", "left").select(
            "id", "cluster", F.coalesce("component", "id").alias("component")
        )
    )
    sizes = joined.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("cluster").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n")
    )
    blocks = main.where("n > n_main").select(
        "cluster", "main", F.ceil((F.col("n") - F.col("n_main")) / BLOCK).cast("int").alias("first_blocks"),
        F.ceil(F.col("n_main") / BLOCK).cast("int").alias("last_blocks"),
    )
    place = F.xxhash64("id")
    last = F.col("first_blocks") + F.pmod(place, F.col("last_blocks"))
    return joined.join(small(blocks), "cluster").select(
        "id", "cluster", (F.col("first_blocks") + F.col("last_blocks")).alias("blocks"), "first_blocks",
        F.when(F.col("component") == F.col("main"), last).otherwise(F.pmod(place, F.col("first_blocks"))).cast("int").alias("block"),
    )


def compare(rows: DataFrame, links_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """``id, first, n_links`` from the exact links within each cluster.

    ``rows`` has ``id, cluster, blocks, weight`` and what ``links_of`` needs to give the boolean matrix of
    links of some rows. ``first`` is a row of the same component and ``n_links`` the weight of the rows
    linked directly; a row of a large cluster has several such rows, one for each block it met. With
    ``block, first_blocks`` from ``still_apart``, only pairs of blocks with one of the first blocks meet.
    """

    def run(group: pa.Table) -> pa.Table:
        ids, block = group.column("id").to_numpy(), group.column("block").to_numpy()
        linked = links_of(group)
        np.fill_diagonal(linked, False)
        if group.column("low")[0] != group.column("high")[0]:
            linked &= block[:, None] != block[None, :]  # pairs of one block meet in a group of their own
        first = ids[component_labels(linked)]
        return pa.table({"id": ids, "first": first, "n_links": linked @ group.column("weight").to_numpy()})

    if "first_blocks" not in rows.columns:
        own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        rows = rows.withColumn("block", own).withColumn("first_blocks", F.col("blocks"))
    met = F.when(F.col("block") < F.col("first_blocks"), F.col("blocks")).otherwise(F.col("first_blocks"))
    return (
        rows.withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .groupBy("cluster", "low", "high")
        .applyInArrow(run, "id long, first long, n_links long")
        .checkpoint()
    )
