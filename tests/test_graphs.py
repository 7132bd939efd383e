"""Graph jobs checked against straightforward single-machine computations of the same quantity."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from conftest import assert_same, duck

from tally.operators import graph
from tally.operators.graph import connected_components, pagerank, triangle_counts
from tally.plans import graphs as G
from tally.plans import videos as V


def _edges(tables_dir):
    con = duck(tables_dir)
    return con.execute(f"SELECT src, dst FROM ({V.RELATED_VIDEO_EDGES_SQL}) WHERE dst_known").fetchall()


def _nodes(tables_dir):
    return [r[0] for r in duck(tables_dir).execute("SELECT DISTINCT video_id FROM videos").fetchall()]


def _power_iteration(nodes, edges, d=0.85, rounds=300):
    n = len(nodes)
    out = defaultdict(list)
    for s, t in edges:
        out[s].append(t)
    score = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(score[v] for v in nodes if not out[v])
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for s, targets in list(out.items()):
            if not targets:
                continue
            share = d * score[s] / len(targets)
            for t in targets:
                nxt[t] += share
        score = nxt
    return score


def _components(nodes, edges):
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in edges:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_pagerank_matches_power_iteration(spark, request, which):
    d = request.getfixturevalue(which)
    expected = _power_iteration(_nodes(d), _edges(d))
    got = {r[0]: r[1] for r in G.related_video_pagerank(spark, d).collect()}
    assert got.keys() == expected.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[v] - expected[v]) / expected[v] for v in expected) < 1e-3


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_components_match_union_find(spark, request, which):
    d = request.getfixturevalue(which)
    expected = _components(_nodes(d), _edges(d))
    got = {r[0]: (r[1], r[2]) for r in G.related_video_components(spark, d).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    ids = [f"n{k:04d}" for k in range(200)]
    nodes = spark.createDataFrame([(i,) for i in ids] + [("lonely",)], "id STRING")
    chain = [(ids[k + 1], ids[k]) for k in range(len(ids) - 1)]
    edges = spark.createDataFrame(chain, "src STRING, dst STRING")
    got = {r[0]: (r[1], r[2]) for r in connected_components(nodes, edges).collect()}
    assert all(got[i] == ("n0000", 200) for i in ids)
    assert got["lonely"] == ("lonely", 1)


def test_pagerank_with_dangling_nodes(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "id STRING")
    edges = spark.createDataFrame([("a", "b")], "src STRING, dst STRING")
    got = {r[0]: r[1] for r in pagerank(nodes, edges, tolerance=1e-9).collect()}
    expected = _power_iteration(["a", "b", "c"], [("a", "b")])
    assert max(abs(got[v] - expected[v]) / expected[v] for v in expected) < 1e-6


def test_triangles_equal_trying_all_triples(spark):
    rng = random.Random(6)
    edges = {(rng.randrange(25), rng.randrange(25)) for _ in range(90)} | {(30, i) for i in range(25)}  # 30 is a hub
    near = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    nodes = [*range(25), 30, 40]
    found = triangle_counts(
        spark.createDataFrame([(i,) for i in nodes], "id long"), spark.createDataFrame([*edges, *edges], "src long, dst long")
    )
    expected = {i: [sum(i in edge for edge in near), 0] for i in nodes}
    for triple in combinations(nodes, 3):
        if all(frozenset(pair) in near for pair in combinations(triple, 2)):
            for i in triple:
                expected[i][1] += 1
    assert {row["id"]: [row["n_neighbours"], row["n_triangles"]] for row in found.collect()} == expected


def test_clustering_matches_its_statement(spark, odd_dir):
    assert_same(G.related_video_clustering(spark, odd_dir), duck(odd_dir), G.RELATED_VIDEO_CLUSTERING_SQL)


def test_pagerank_splits_long_lists_of_links(spark, monkeypatch):
    monkeypatch.setattr(graph, "TARGETS_PER_ROW", 4)
    nodes = spark.createDataFrame([(f"n{i}",) for i in range(20)], "id string")
    edges = spark.createDataFrame([("n0", f"n{i}") for i in range(1, 20)] + [("n1", "n0")], "src string, dst string")
    scores = {row["id"]: row["score"] for row in graph.pagerank(nodes, edges).collect()}
    assert abs(sum(scores.values()) - 1) < 1e-6
    # Nodes 2 to 19 have no links and only that from n0, so they score alike; n1 does too.
    assert max(abs(scores[f"n{i}"] - scores["n1"]) for i in range(2, 20)) < 1e-12
    assert scores["n0"] > scores["n1"]
