"""The trie of conversations' beginnings, against a plain version."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from playlog.llm import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_trie(conversations):
    """Nodes from a dictionary of prefixes; conversations are lists of turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        inner = {p[:-1] for p in members if p}
        rows.add(
            (
                min(convs),
                len(prefix),
                min(members[prefix[:-1]]) if prefix else None,
                len(convs),
                sum(len(p) == len(prefix) + 1 for p in below),
                sum(p not in inner for p in below),
                sum((len(members[p]) - 1) * len(WORD.findall(p[-1][1])) for p in below if p),
                hashlib.sha256(",".join(map(str, sorted(ends[prefix]))).encode()).hexdigest(),
            )
        )
    return rows


def made_up(rng, n):
    """Conversations (made up) that often repeat each other's beginnings."""
    found = {}
    for conv in range(n):
        start = list(found.get(int(rng.integers(0, max(conv, 1))), []))[: int(rng.integers(0, 5))]
        more = [(str(rng.choice(["user", "assistant", ""])), " ".join(["w"] * int(rng.integers(0, 4)))) for _ in range(rng.integers(0, 4))]
        found[conv * 3] = start + more
    return found


@pytest.fixture()
def small_ranges(spark):
    """Keep the ranges of sorted conversations from being put together."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("seed", range(4))
def test_trie_equals_a_plain_version(spark, small_ranges, monkeypatch, seed):
    monkeypatch.setattr(prefix_trie, "BLOCK_BITS", 3)
    rng = np.random.default_rng(seed)
    conversations = made_up(rng, 120)
    # A long conversation that others break off or leave.
    long = [("user", f"turn {i}") for i in range(40)]
    conversations |= {5000 + i: long[:i] + [("user", "bye")] * (i % 2) for i in range(0, 40, 3)}
    conversations |= {6000 + i: long[:7] for i in range(50)}
    rows = [(conv, t, role, text, 9) for conv, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows = [(int(c), int(t), r or None, x or None, int(e)) for c, t, r, x, e in rows]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long")
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, named).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (None, 0, "user", "lost"), (2, 5, "user", "first"), (2, 7, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    same = [("user", "first"), ("", "")]
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns).collect()} == plain_trie({1: same, 2: same})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    only = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns.limit(0), only).collect()} == plain_trie({3: [], 4: []})


def test_tree_stays_balanced():
    tree = prefix_trie.SearchTree()
    tree.insert_sorted([[i] for i in range(1000)])

    def height(node):
        return 0 if node < 0 else 1 + max(height(tree.smaller[node]), height(tree.larger[node]))

    assert height(tree.below[0]) == 10
    assert sorted(tree.walk()) == list(range(1001))
