"""Iterative graph algorithms over DataFrames of nodes and edges.

Each round is a join and a grouped aggregate; rounds end with a reliable ``checkpoint()`` or a table in
the session's shared checkpoint folder, which cuts the lineage (a lost executor recomputes at most one
round) and keeps plans small. Only scalars (node count, convergence measures) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.rank import with_position
from tally.runtime import checkpoint_root, written

# Links out of one node that travel in one row.
TARGETS_PER_ROW = 10_000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    max_rounds: int = 200,
) -> DataFrame:
    """PageRank scores ``id, score`` summing to 1.

    ``nodes`` has column ``id``; ``edges`` has ``src, dst`` (distinct, both ends among the nodes).
    The mass of nodes without out-edges is spread evenly over all nodes. Rounds stop when no score
    changes by more than ``tolerance`` relative to itself.

    Nodes are numbered first, and the links out of a node travel as one list of numbers (several, if there
    are more than ``TARGETS_PER_ROW``). A round shuffles these lists and the contributions to each target,
    which are partially added up, so a popular target costs one row per task.
    """
    checkpoint_root(nodes.sparkSession)
    numbered = written(with_position(nodes.select("id"), ["id"], "node"))
    n = numbered.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("score")).where(F.lit(False))
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    sources = written(numbered.join(out_degree, F.col("id") == F.col("src"), "left").select("id", "node", "degree"))
    part = F.pmod(F.xxhash64("target"), F.ceil(F.col("degree") / TARGETS_PER_ROW))
    links = written(
        edges.join(numbered.select(F.col("id").alias("dst"), F.col("node").alias("target")), "dst")
        .join(sources.withColumnRenamed("id", "src"), "src")
        .groupBy("node", "degree", part.alias("part"))
        .agg(F.collect_list("target").alias("targets"))
        .drop("part")
    )
    ranks = sources.select("node", F.col("degree").isNotNull().alias("has_out"), F.lit(1.0 / n).alias("score"))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        contributions = (
            links.join(ranks.select("node", "score"), "node")
            .select(F.explode("targets").alias("node"), (F.col("score") / F.col("degree")).alias("share"))
            .groupBy("node")
            .agg(F.sum("share").alias("received"))
        )
        new_score = F.lit(base) + F.lit(damping) * (F.coalesce("received", F.lit(0.0)) + F.lit(dangling / n))
        ranks = written(
            ranks.join(contributions, "node", "left")
            .select("node", "has_out", new_score.alias("score"), F.col("score").alias("previous"))
        )
        stats = ranks.agg(
            F.max(F.abs(F.col("score") - F.col("previous")) / F.col("score")).alias("change"),
            F.sum(F.when(~F.col("has_out"), F.col("score"))).alias("dangling"),
        ).first()
        dangling = stats["dangling"] or 0.0
        if stats["change"] is None or stats["change"] <= tolerance:
            break
    return numbered.join(ranks, "node").select("id", "score")


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as ``a < b`` pairs, self loops and repeats removed."""
    return (
        edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("a", "b") % F.lit(1 << 40)).alias("h"),
    ).first()
    return (row["n"], row["h"])


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component, component_size``: each node's component named by its smallest id.

    Alternates the large-star and small-star steps of Kiveris et al. (Connected Components in
    MapReduce and Beyond, 2014), which turn every component into a star around its smallest node
    in O(log^2 n) rounds, until nothing changes. Each step joins the edges to one row per node, its
    smallest neighbour. These rows are written first: Spark then broadcasts them if they are few, and
    otherwise adaptive execution can split the edges of a hub over several tasks. Nodes
    without edges are their own component.
    """
    checkpoint_root(nodes.sparkSession)
    pairs = written(_undirected(edges))
    previous = _fingerprint(pairs)
    while previous[0]:
        # Large star: every neighbour larger than u links to the smallest node around u.
        both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        low = written(both.groupBy("u").agg(F.min("v").alias("_m")))
        large = (
            both.where(F.col("v") > F.col("u"))
            .join(low, "u")
            .select(F.col("v").alias("src"), F.least("u", "_m").alias("dst"))
        )
        pairs = written(_undirected(large))
        # Small star: u and every smaller neighbour link to the smallest of them.
        down = pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
        low = written(down.groupBy("u").agg(F.min("v").alias("_m")))
        small = down.join(low, "u").select(F.col("v").alias("src"), F.col("_m").alias("dst")).unionByName(
            low.select(F.col("u").alias("src"), F.col("_m").alias("dst"))
        )
        pairs = written(_undirected(small))
        current = _fingerprint(pairs)
        if current == previous:
            break
        previous = current
    # Converged: each component is a star whose centre is its smallest node.
    leaf_of = pairs.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component"))
    labelled = (
        nodes.select("id")
        .join(leaf_of, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
    sizes = written(labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")))
    return labelled.join(sizes, "component").select("id", "component", "component_size")


def triangle_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, n_neighbours, n_triangles`` of every node, ignoring the direction of the edges.

    Every link is directed from the end with fewer neighbours to the one with more (of equals, from the
    smaller id). A hub then has few links that lead out of it, at most the square root of twice all links, and a
    triangle is found once: at its first node, as two links out of it whose ends are linked.
    """
    checkpoint_root(nodes.sparkSession)
    pairs = written(_undirected(edges))
    degrees = written(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_neighbours"))
    )
    rank = F.struct("n_neighbours", "id")
    links = written(
        pairs.join(degrees.select(F.col("id").alias("a"), rank.alias("ra")), "a")
        .join(degrees.select(F.col("id").alias("b"), rank.alias("rb")), "b")
        .select(F.least("ra", "rb").alias("low"), F.greatest("ra", "rb").alias("high"))
    )
    first = links.select("low", F.col("high").alias("second"))
    wedges = first.join(links.select("low", F.col("high").alias("third")), "low").where("second < third")
    closing = links.select(F.col("low").alias("second"), F.col("high").alias("third"))
    corners = wedges.join(closing, ["second", "third"]).select(F.explode(F.array("low.id", "second.id", "third.id")).alias("id"))
    triangles = corners.groupBy("id").agg(F.count(F.lit(1)).alias("n_triangles"))
    return (
        nodes.select("id").join(degrees, "id", "left").join(triangles, "id", "left")
        .select("id", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_neighbours", "n_triangles")))
    )
