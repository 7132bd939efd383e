"""Similarity joins held against comparing all pairs."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import clusters, jaccard_join
from tally.llm.embedding_links import embedding_links, fit_quantiser
from tally.llm.jaccard_join import index_keys, jaccard_components


def word_sets(text: str | None, width: int) -> set:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def smallest_reachable(ids: list, linked) -> dict:
    """Component of every id, by comparing all pairs."""
    component = {i: i for i in ids}
    changed = True
    pairs = [(a, b) for a in ids for b in ids if a < b and linked(a, b)]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(component[a], component[b])
            if component[a] != low or component[b] != low:
                component[a] = component[b] = low
                changed = True
    return component


def made_up_texts() -> list[tuple[int, str | None]]:
    """Groups of copies with a few words changed, texts that share a passage, and odd ones."""
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "two words", "two  words", "Él é", "él é"]
    for length in (4, 12, 30, 80, 300):
        base = words(length)
        for edits in (0, 0, 1, 1, 2, 4, 8, length // 20, length // 15):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(length)] = rng.choice(words(3))
            texts.append(" ".join(copy))
    passage = words(60)
    texts += [" ".join(words(60) + passage) for _ in range(30)]
    texts += ["x " * 20_000, "x " * 9_000]
    return list(enumerate(texts, 1))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_equal_all_pairs(spark, width, percent):
    rows = made_up_texts()
    sets = {i: word_sets(text, width) for i, text in rows}

    def linked(a, b):
        union = len(sets[a] | sets[b])
        return bool(sets[a]) and bool(sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * union

    expected = smallest_reachable(list(sets), linked)
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("cluster", F.lit("clashing name"))
    found = {row["doc_id"]: row for row in jaccard_components(documents, width, percent).collect()}
    assert {i: row["component_id"] for i, row in found.items()} == expected
    assert {i: row["n_shingles"] for i, row in found.items()} == {i: len(s) for i, s in sets.items()}


def test_large_cluster_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BLOCK", 7)
    rng = random.Random(5)
    base = [f"w{k}" for k in range(60)]
    rows = []
    for i in range(40):
        copy = list(base)
        copy[rng.randrange(60)] = f"x{i}"
        rows.append((i, " ".join(copy)))
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    sets = {i: word_sets(text, 3) for i, text in rows}
    expected = smallest_reachable(
        list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    )
    assert {row["doc_id"]: row["component_id"] for row in found} == expected


def test_linked_sets_share_an_index_key():
    rng = np.random.default_rng(0)
    for percent in (80, 90):
        for _ in range(2000):
            size = int(rng.integers(1, 150))
            a = rng.integers(0, 1 << 63, size).astype(np.uint64)
            changed = int(rng.integers(0, jaccard_join._most_different(percent, size) + 2))
            dropped = int(rng.integers(0, changed + 1))
            b = np.concatenate([a[dropped:], rng.integers(0, 1 << 63, changed - dropped).astype(np.uint64)])
            a, b = np.unique(a), np.unique(b)
            common = len(np.intersect1d(a, b))
            if len(b) and 100 * common >= percent * (len(a) + len(b) - common):
                assert len(np.intersect1d(index_keys(a, percent), index_keys(b, percent)))


def test_long_texts_with_a_passage_in_common_are_told_apart(spark, monkeypatch):
    rng = np.random.default_rng(4)
    passage = " ".join(f"p{i}" for i in range(600))  # made up, as are all words here
    texts = [f"{passage} " + " ".join(f"w{word}" for word in rng.integers(0, 10**9, 2400)) for _ in range(12)]
    near = texts[0].split()
    near[50::60] = ["x"] * len(near[50::60])  # 50 changed words keep over four fifths of the shingles
    compared = []

    def spy(rows, links_of):
        compared.append(rows.count())
        return clusters.compare(rows, links_of)

    monkeypatch.setattr(jaccard_join, "compare", spy)
    table = spark.createDataFrame(list(enumerate([*texts, " ".join(near)])), "doc_id long, text string")
    found = {row["doc_id"]: row["component_id"] for row in jaccard_components(table).collect()}
    assert found == {**{i: i for i in range(12)}, 12: 0}
    assert compared == [0]


@pytest.mark.parametrize("words", [4, 8])
def test_sketches_let_linked_sets_of_every_size_pass(words):
    rng = np.random.default_rng(6)
    for size in (20, 300, 900, 3000, 20000):
        for _ in range(50):
            changed = size // 10  # of this many elements each set has its own: 9 / 11 of the union are common
            common, a, b = (rng.integers(0, 1 << 63, n).astype(np.uint64) * 2 for n in (size - changed, changed, changed))
            sides = []
            band = jaccard_join._bands(80, size)[0]
            share = jaccard_join._sampled_share(80, band, words)
            for own in (a, b):
                parity = jaccard_join._parity(np.sort(np.append(common, own)), words, share)
                columns = {"size": size, "share": share} | {f"parity_{k}": bits for k, bits in enumerate(parity)}
                sides.append({name: np.array([value]) for name, value in columns.items()})
            assert jaccard_join._may_link(80, words)(*sides).all()


def test_empty_table_and_repeated_rows(spark):
    documents = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert jaccard_components(documents.where("false")).collect() == []
    found = jaccard_components(documents).collect()
    assert sorted((row["doc_id"] or 0, row["component_id"]) for row in found if row["doc_id"]) == [(1, 1), (1, 1)]
    assert [row["component_id"] for row in found if row["doc_id"] is None] == [None]


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    vectors = np.concatenate([centres + rng.normal(scale=s, size=centres.shape) for s in (0, 0.1, 0.2, 0.25, 0.3, 0)])
    vectors = vectors.astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    found = {r["vec_id"]: r for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    counted = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (counted <= near.sum(axis=1)).all()
    assert counted.sum() >= 0.9 * near.sum()
    assert all(row["kept"] == (row["component_id"] == i) for i, row in found.items())


def test_every_length_of_vectors_is_compared(spark):
    rng = np.random.default_rng(2)
    rows = []
    for length, pairs in ((32, 60), (24, 20), (5, 1), (1, 1)):
        for vector in rng.normal(size=(pairs, length)):
            rows += [(len(rows), vector.tolist()), (len(rows) + 1, (2 * vector + 1e-3).tolist())]
    found = {r["vec_id"]: r for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["component_id"] == i - i % 2 and found[i]["n_links"] == 1 for i in found)


@pytest.mark.parametrize("common", [0.0, 0.7])
def test_tables_find_links_at_the_threshold_of_a_large_table(common):
    rng = np.random.default_rng(5)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    vectors = math.sqrt(1 - common**2) * unit(rng.normal(size=(6000, 64)))
    vectors[:, 0] += common
    vectors = unit(vectors)
    quantiser = fit_quantiser(vectors[:4000], 1_000_000, 0.95)
    one, aside = vectors[4000:], rng.normal(size=(2000, 64))
    aside = unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    near = 0.95 * one + math.sqrt(1 - 0.95**2) * aside
    assert (quantiser.keys(one) == quantiser.keys(near)).any(axis=1).mean() > 0.975


def test_vectors_without_direction_are_linked_with_nothing(spark):
    rows = [
        (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
        (7, [1.0, 2.0]), (8, [2.0, 4.0]), (9, [1.0, 2.0]), (10, [1.0, 2.0, 3.0]),
    ]
    found = {r["vec_id"]: r for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert {i: row["n_links"] for i, row in found.items()} == {i: 2 if i in (7, 8, 9) else 0 for i in range(1, 11)}
    assert [found[i]["component_id"] for i in (7, 8, 9)] == [7, 7, 7]
    assert embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
