"""The transition rank equals the exact stationary solution, found here by a
dense linear solve of the same equations."""

from __future__ import annotations

import numpy as np
import pytest

from playlog.operators import graph, sessions
from playlog.sources.tables import read_play_log


def exact_scores(edges, damping=0.85):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges}, key=repr)
    index = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for a, b, w in edges:
        weights[index[a], index[b]] += w
    out = weights.sum(axis=1)
    transition = np.zeros((n, n))
    for i in range(n):
        transition[i] = weights[i] / out[i] if out[i] > 0 else 1.0 / n
    # r = (1 - d)/n + d * transition^T r, with sum(r) = 1
    system = np.eye(n) - damping * transition.T
    r = np.linalg.solve(system, np.full(n, (1 - damping) / n))
    return {node: r[index[node]] / r.sum() for node in nodes}


def check(df, edges):
    expected = exact_scores(edges)
    got = {(r[0], r[1]): r[2] for r in df.collect()}
    assert got.keys() == expected.keys()
    for node, value in expected.items():
        assert got[node] == pytest.approx(value, rel=1e-4)


def test_small_graph_with_dangling_and_null_names(spark):
    # Made-up songs: a cycle, a self-loop, a sink and null names.
    edges = [
        (("A", "1"), ("B", "2"), 3),
        (("B", "2"), ("A", "1"), 1),
        (("B", "2"), ("C", None), 2),
        ((None, "x"), ("A", "1"), 5),
        (("A", "1"), ("A", "1"), 1),
    ]
    rows = [(a[0], a[1], b[0], b[1], w) for a, b, w in edges]
    df = spark.createDataFrame(
        rows, "from_artist string, from_track string, to_artist string, to_track string, transitions long"
    )
    check(graph.transition_rank(df), edges)


def test_rank_of_real_transitions(spark, tables):
    plays = read_play_log(spark, tables["sf0.001"])
    transitions = sessions.song_transitions(plays)
    edges = [((r[0], r[1]), (r[2], r[3]), r[4]) for r in transitions.collect()]
    check(graph.transition_rank(transitions), edges)


def test_few_steps_settle_a_song_with_a_high_score(spark, monkeypatch):
    # Made-up songs: 300 lead to one hub, which leads back to all of them.
    edges = [((f"A{i}", "x"), ("hub", "x"), 1) for i in range(300)] + [(("hub", "x"), (f"A{i}", "x"), 1 + i % 3) for i in range(300)]
    edges += [((f"A{i}", "x"), (f"A{(i * 7 + 1) % 300}", "x"), 1) for i in range(300)]
    steps = []
    step = graph._step
    monkeypatch.setattr(graph, "_step", lambda *args: steps.append(1) or step(*args))
    rows = [(*a, *b, w) for a, b, w in edges]
    df = spark.createDataFrame(rows, "from_artist string, from_track string, to_artist string, to_track string, transitions long")
    check(graph.transition_rank(df), edges)
    assert len(steps) <= 60
