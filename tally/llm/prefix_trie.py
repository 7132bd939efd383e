"""The trie of conversation prefixes, with totals of every subtree by parallel tree contraction.

A node is a distinct sequence of first turns. Each turn carries two hashes salted with its place, and a
node is known by the exclusive or of those on its way from the root, so all nodes come from one running
aggregate and one grouping, without a pass per depth and without moving texts.

Subtree totals cannot come from one grouping, and a pass per depth would take as many rounds as the
longest conversation has turns. Instead the tree shrinks: ``compress`` takes out whole chains of nodes with
one child, by doubling pointers along them, and ``rake`` takes out all leaves and hands their totals to
their parents. About log(n) rounds leave nothing. Then the chains are put back in reverse order, each node
with its share of the chain plus the total of the node below the chain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.rank import with_position
from tally.runtime import checkpoint_root, written

# Turns of one conversation that a window holds; the hashes of longer ones are carried over between windows.
TURNS_PER_BLOCK = 4096
# Ids that are joined into one text before the texts of a node meet.
IDS_PER_PIECE = 4096


def numbered_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``conv_id, place, bytes, h1, h2``: each turn's place from 1, the length of its text and two hashes.

    ``turns`` has ``turn, role, text``. Turns are ordered by ``turn``, null first, those of equal number by
    role and the start of the text; a null role or text is empty. Rows without an id are left out. One
    conversation may hold most of the rows: they are sorted over all tasks, and no text is moved.
    """
    content = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    hashes = [F.conv(F.substring("hash", start, 15), 16, 10).cast("long").alias(name) for start, name in ((1, "h1"), (16, "h2"))]
    rows = (
        turns.select(
            F.col(id_col).cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
        )
        .where("conv_id IS NOT NULL")
        .select(
            "conv_id", "turn", "role", F.substring("text", 1, 32).alias("start"),
            F.octet_length("text").cast("long").alias("bytes"), content.alias("hash"),
        )
        .select("conv_id", "turn", "role", "start", "bytes", *hashes)
    )
    placed = with_position(rows, ["conv_id", "turn", "role", "start", "h1", "h2"])
    first = placed.groupBy("conv_id").agg(F.min("position").alias("first"))
    return placed.join(first, "conv_id").select(
        "conv_id", (F.col("position") - F.col("first") + 1).alias("place"), "bytes", "h1", "h2"
    )


def _paths(turns: DataFrame) -> DataFrame:
    """``conv_id, place, bytes, n1, n2, p1, p2``: the node that each turn leads to and the one it leaves.

    Every conversation also has a row of place 0, which leads to the root.
    """
    nothing = F.lit(0).cast("long")
    starts = turns.select("conv_id").distinct().select("conv_id", *(nothing.alias(name) for name in ("place", "bytes", "k1", "k2")))
    keys = [F.xxhash64("place", "h1", "h2").alias("k1"), F.xxhash64("h2", "h1", "place").alias("k2")]
    salted = starts.union(turns.where("place IS NOT NULL").select("conv_id", "place", "bytes", *keys))
    blocks = salted.withColumn("block", F.floor(F.col("place") / TURNS_PER_BLOCK))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        blocks.groupBy("conv_id", "block")
        .agg(F.bit_xor("k1").alias("k1"), F.bit_xor("k2").alias("k2"))
        .select("conv_id", "block", F.bit_xor("k1").over(earlier).alias("c1"), F.bit_xor("k2").over(earlier).alias("c2"))
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)

    def node(number: int) -> Column:
        return F.bit_xor(f"k{number}").over(so_far).bitwiseXOR(F.coalesce(f"c{number}", nothing))

    return (
        blocks.join(carried, ["conv_id", "block"])
        .select("conv_id", "place", "bytes", "k1", "k2", node(1).alias("n1"), node(2).alias("n2"))
        .select("conv_id", "place", "bytes", "n1", "n2", F.expr("n1 ^ k1").alias("p1"), F.expr("n2 ^ k2").alias("p2"))
    )


def _id_digests(ends: DataFrame) -> DataFrame:
    """``place, n1, n2, ends_sha256``: digest of the ascending, comma-joined ids of each node.

    A digest reads its input in order. So that one node with most of the ids does not send them one by
    one to a task, ids are sorted over all tasks and joined into long pieces there; only pieces meet.
    """
    node = ["place", "n1", "n2"]

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch.column(name).to_pylist() for name in (*node, "conv_id")), strict=True))
            starts = [i for i, row in enumerate(rows) if not i or row[:3] != rows[i - 1][:3]]
            cuts = sorted({at for a, b in zip(starts, [*starts[1:], len(rows)], strict=True) for at in range(a, b, IDS_PER_PIECE)})
            pieces = [(*rows[a], ",".join(str(row[3]) for row in rows[a:b])) for a, b in zip(cuts, [*cuts[1:], len(rows)], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([piece[i] for piece in pieces], pa.int64()) for i in range(4)), pa.array([piece[4] for piece in pieces], pa.string())],
                [*node, "conv_id", "ids"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(pa.array([value]) for value in key), pa.array([state.hexdigest()])], [*node, "ends_sha256"])

        for batch in batches:
            for *new, ids in zip(*(batch.column(name).to_pylist() for name in (*node, "ids")), strict=True):
                if new == key:
                    state.update(b",")
                else:
                    if key:
                        yield finished()
                    key, state = new, hashlib.sha256()
                state.update(ids.encode())
        if key:
            yield finished()

    pieces = (
        ends.repartitionByRange(*node, "conv_id")
        .sortWithinPartitions(*node, "conv_id")
        .mapInArrow(join_up, "place long, n1 long, n2 long, conv_id long, ids string")
    )
    return (
        pieces.repartition(*node)
        .sortWithinPartitions(*node, "conv_id")
        .mapInArrow(digest, "place long, n1 long, n2 long, ends_sha256 string")
    )


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node, *values``: for every node, the sums of the numbers ``values`` over its subtree, itself included.

    ``tree`` has ``node, parent`` (null for a root) and the numbers; each node has one row.
    """
    checkpoint_root(tree.sparkSession)
    kids = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
    kids = kids.agg(F.count(F.lit(1)).alias("n_kids"), F.max("node").alias("kid"))
    alive = tree.join(kids, "node", "left").select("node", "parent", *values, F.coalesce("n_kids", F.lit(0)).alias("n_kids"), "kid")
    alive = written(alive)
    rounds: list[tuple[DataFrame, DataFrame]] = []
    while not alive.isEmpty():
        chains = _compressed(alive, values)
        steps = [F.col(value).alias(f"above_{value}") for value in values]
        # The first node of a chain has come the furthest; what is below the chain takes its place.
        tops = chains.groupBy(F.col("below").alias("node")).agg(F.max_by(F.struct("parent", *steps), "length").alias("top"))
        passed = [F.coalesce(F.col("top")[f"above_{value}"], F.lit(0)).alias(f"above_{value}") for value in values]
        parent = F.when(F.col("top").isNotNull(), F.col("top.parent")).otherwise(F.col("parent"))
        rest = alive.where("n_kids != 1").join(tops, "node", "left").select("node", parent.alias("parent"), "n_kids", *values, *passed)
        rest = written(rest)
        leaf = F.col("n_kids") == 0
        rounds.append((chains, rest.where(leaf).select("node", *values)))
        gains = [F.sum(F.col(f"above_{value}") + F.when(leaf, F.col(value)).otherwise(0)).alias(f"above_{value}") for value in values]
        raked = rest.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            *gains, F.count_if(~leaf).alias("n_kids"), F.max(F.when(~leaf, F.col("node"))).alias("kid")
        )
        sums = [(F.col(value) + F.col(f"above_{value}")).alias(value) for value in values]
        inner = rest.where(~leaf).select("node", "parent", *values)
        alive = written(inner.join(raked, "node").select("node", "parent", *sums, "n_kids", "kid"))
    totals = tree.select("node", *values).where("false")
    for chains, leaves in reversed(rounds):
        totals = totals.union(leaves)
        below = totals.select(F.col("node").alias("below"), *(F.col(value).alias(f"below_{value}") for value in values))
        sums = [(F.col(value) + F.col(f"below_{value}")).alias(value) for value in values]
        totals = written(totals.union(chains.join(below, "below").select("node", *sums)))
    return totals


def _compressed(alive: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node, parent, below, length, *values`` of the nodes with one child: the first node below their
    chain that has none or several, with the nodes on the way to it and the sums over them."""
    chains = alive.where("n_kids = 1").select("node", "parent", F.col("kid").alias("below"), F.lit(1).cast("long").alias("length"), *values)
    sums = ["length", *values]
    while True:
        ahead = chains.select(F.col("node").alias("below"), F.col("below").alias("beyond"), *(F.col(name).alias(f"next_{name}") for name in sums))
        further = chains.join(ahead, "below", "left").select(
            "node", "parent", F.coalesce("beyond", "below").alias("below"),
            *((F.col(name) + F.coalesce(f"next_{name}", F.lit(0))).alias(name) for name in sums),
            F.col("beyond").isNotNull().alias("moved"),
        )
        chains = written(further)
        if chains.where("moved").isEmpty():
            return chains.drop("moved")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of conversations: each distinct sequence of first turns, and the root.

    ``turns`` comes from ``numbered_turns``; a row with a null place stands for a conversation without
    turns. The result names a node by its smallest member ``conv_id`` and its ``depth`` in turns:

    ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that start with it), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (bytes of text in its subtree that
    sharing prefixes saves) and ``ends_sha256`` (digest of the ascending, comma-joined ids of the
    conversations that end there). Without conversations there is no node, not even the root.
    """
    checkpoint_root(turns.sparkSession)
    node = ["place", "n1", "n2"]
    paths = _paths(turns).checkpoint()
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*node)).alias("end")).select("end.*", "conv_id").checkpoint()
    found = (
        paths.groupBy(*node)
        .agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
            *(F.max(name).alias(name) for name in ("bytes", "p1", "p2")),
        )
        .join(_id_digests(last), node, "left")
    )
    nodes = with_position(found, ["place", "conv_id"], "node")
    parents = nodes.select(
        (F.col("place") + 1).alias("place"), F.col("n1").alias("p1"), F.col("n2").alias("p2"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    nodes = written(nodes.join(parents, ["place", "p1", "p2"], "left").select(
        "node", "parent", "conv_id", F.col("place").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    ))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.select("node", "parent", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    return nodes.join(subtree_totals(own, ["n_leaves", "saved_tokens"]), "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
