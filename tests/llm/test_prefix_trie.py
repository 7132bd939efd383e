"""The trie of conversation prefixes and its subtree totals, held against walking every conversation."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tally.llm import prefix_trie as module
from tally.llm.prefix_trie import numbered_turns, prefix_trie, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, bytes int"


def plain_trie(rows: list[tuple]) -> dict:
    """Every node by its smallest member and depth, from sets of whole prefixes."""
    conversations = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in conversations.items():
        turns = tuple(turn[2:] for turn in sorted(turns))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, depth == len(turns)))
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    totals, found = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[prefix]]
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        totals[prefix] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    for prefix, convs in members.items():
        ends = ",".join(str(conv) for conv, end in sorted(convs) if end)
        parent = min(members[prefix[:-1]])[0] if prefix else None
        found[min(convs)[0], len(prefix)] = (
            parent, len(convs), len(children[prefix]), *totals[prefix], hashlib.sha256(ends.encode()).hexdigest()
        )
    return found


def made_up_conversations() -> list[tuple]:
    """Made-up chat turns: shared starts, a long conversation, nulls, repeated turns and many equal ones."""
    rng = random.Random(4)
    rows = []
    for conv in range(80):
        rows += [(conv, turn, rng.choice(["user", "assistant"]), rng.choice(["hi", "é", "why", ""]), 1) for turn in range(rng.randrange(1, 7))]
    rows += [(conv, turn, "user", f"same {turn}", 1) for conv in range(100, 140) for turn in range(3)]
    rows += [(7000, turn, "user", f"long {turn}", 1) for turn in range(60)]
    rows += [(8000, None, None, "x", 1), (8000, 1, "user", None, 1), (8000, 1, "user", None, 1), (8000, 1, None, "b", 1), (None, 1, "user", "x", 1)]
    return rows


@pytest.mark.parametrize("small_blocks", [False, True])
def test_trie_equals_walking_every_conversation(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(module, "TURNS_PER_BLOCK", 7)
        monkeypatch.setattr(module, "IDS_PER_PIECE", 3)
    rows = made_up_conversations()
    found = prefix_trie(numbered_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    expected = plain_trie(rows)
    assert len(found) == len(expected)
    assert {(row[0], row[1]): tuple(row[2:]) for row in found} == expected


@pytest.mark.parametrize("shape", ["chain", "star", "binary", "random"])
def test_contraction_totals_equal_adding_up(spark, shape):
    rng = random.Random(1)
    parent = {
        "chain": lambda i: i - 1, "star": lambda i: 0, "binary": lambda i: (i - 1) // 2, "random": lambda i: rng.randrange(max(0, i - 5), i)
    }[shape]
    rows = [(i, parent(i) if i else None, rng.randrange(-9, 9), 1) for i in range(150)] + [(500, None, 5, 1)]
    totals = {i: [a, b] for i, _, a, b in rows}
    for i, up, _, _ in sorted(rows, reverse=True):
        if up is not None:
            totals[up] = [x + y for x, y in zip(totals[up], totals[i], strict=True)]
    found = subtree_totals(spark.createDataFrame(rows, "node long, parent long, a long, b long"), ["a", "b"])
    assert sorted([row[0], [row[1], row[2]]] for row in found.collect()) == sorted([k, v] for k, v in totals.items())


def test_no_conversations_and_one_without_turns(spark):
    turns = numbered_turns(spark.createDataFrame([], SCHEMA))
    assert prefix_trie(turns).collect() == []
    row = spark.createDataFrame([(5, None, None, None, None)], "conv_id long, place long, bytes long, h1 long, h2 long")
    assert [tuple(r)[:7] for r in prefix_trie(row).collect()] == [(5, 0, None, 1, 0, 1, 0)]
