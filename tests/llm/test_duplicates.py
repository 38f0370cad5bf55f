"""Near-duplicate documents, repeated passages and near copies of vectors
against brute force over small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from playlog.operators.components import connected_components
from playlog.llm.repeats import remove_repeated_passages, repeated_passages
from playlog.llm import setsketch
from playlog.llm.setsketch import near_duplicates
from playlog.llm.vectors import near_copies, nearest_neighbours
from pyspark.sql import functions as F


def roots(n, links):
    """Smallest reachable node of each of n nodes."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (200, 199)]
    found = {r["node"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}, 199: 199, 200: 199}


def random_words(rng, n):
    return ["".join(rng.choice(list("abcdefghij"), 4)) for _ in range(n)]


def edited(rng, words, share):
    return [w if rng.random() > share else random_words(rng, 1)[0] for w in words]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width):
    rng = np.random.default_rng(width)
    texts = [None, "", " \n", "one", "One", "one two", "Same text here", "same  TEXT here"]
    for _ in range(12):
        base = random_words(rng, int(rng.integers(30, 200)))
        texts += [" ".join(edited(rng, base, share)) for share in (0, 0, 0.01, 0.02, 0.03, 0.05, 0.1)]
    base = random_words(rng, 150)  # one large group of near copies
    texts += [" ".join(edited(rng, base, rng.choice([0.01, 0.03, 0.05]))) for _ in range(120)]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())

    sets = [shingles(t) for t in texts]
    links = [
        (i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    rows = [(i, t, 1.0) for i, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id double"), width).collect()
    assert len(found) == len(texts)
    expected = roots(len(texts), links)
    for row in found:
        assert row["n_shingles"] == len(sets[row["doc_id"]])
        assert row["component_id"] == expected[row["doc_id"]]
        assert row["kept"] == (row["doc_id"] == row["component_id"])


@pytest.mark.parametrize("chunk", [16, 1024])
def test_a_group_of_near_copies_is_compared_once_for_all_buckets(spark, monkeypatch, chunk):
    """Texts similar to a large group, but not linked with it, leave many of its
    buckets open. The group's texts must not be read again for each of them."""
    rng = np.random.default_rng(3)
    base = random_words(rng, 150)
    texts = [edited(rng, base, 0.005) for _ in range(150)] + [edited(rng, base, share) for share in [0.04] * 15 + [0.08] * 15]
    sets = [set(zip(t, t[1:])) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]

    compared, largest = [], []
    deal = setsketch.by_key

    def counted(rows, *keys):
        if "text" in rows.columns:
            sizes = [r["count"] for r in rows.groupBy(*keys).count().collect()]
            compared.append(sum(sizes))
            largest.append(max(sizes))
        return deal(rows, *keys)

    monkeypatch.setattr(setsketch, "by_key", counted)
    monkeypatch.setattr(setsketch, "CHUNK", chunk)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(roots(len(texts), links)))
    assert len(set(roots(len(texts), links))) > 1
    if chunk > len(texts):
        assert 0 < sum(compared) <= 2 * len(texts)
    else:
        assert max(largest) <= 4 * chunk


def test_repeated_passages_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    shared = [random_words(rng, n) for n in (49, 50, 51, 80, 300)]
    texts = [None, "", "short"]
    for i in range(60):
        words = random_words(rng, int(rng.integers(0, 120)))
        for passage in rng.choice(len(shared), 2):
            cut = slice(int(rng.integers(0, 3)), None) if rng.random() < 0.3 else slice(None)
            words += shared[passage][cut] + random_words(rng, int(rng.integers(0, 9)))
        texts.append("  ".join(words) + ("\n" if i % 2 else ""))
    texts += ["again " * 200, "again " * 120]
    for _ in range(10):  # a passage of one text, twice within a longer paragraph of the next
        passage = random_words(rng, 60)
        paragraph = random_words(rng, 40) + passage + random_words(rng, 40)
        texts += [" ".join(passage), " ".join(paragraph * 2)]
    owner, expected = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected[i] = set()
        for k in range(len(words) - 49):
            window = tuple(words[k : k + 50])
            if owner.setdefault(window, i) != i:
                expected[i] |= set(range(k, k + 50))
    documents = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = repeated_passages(documents).collect()
    assert sum(r["n_words"] for r in found) == sum(map(len, expected.values()))
    for row in found:
        assert texts[row["doc_id"]].encode()[row["start"] : row["end"]].decode() == row["passage"]
        assert row["other_id"] < row["doc_id"]
    kept = {r["doc_id"]: r["text"] for r in remove_repeated_passages(documents).collect()}
    for i, text in enumerate(texts):
        left = [w for k, w in enumerate((text or "").split()) if k not in expected[i]]
        assert (kept[i] or "").split() == left
        assert expected[i] or kept[i] == text
    assert remove_repeated_passages(documents).columns == documents.columns


def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 16))
    for i in range(0, 120, 3):
        x[i + 1] = x[i] + 0.05 * rng.normal(size=16)
        x[i + 2] = x[i] * 3
    x[200:230] = x[200] + 0.15 * rng.normal(size=(30, 16))
    x[240:260] = x[240]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf")] * 16, [1.0]]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>, owner int")


def test_near_copies_equal_brute_force(spark):
    x, table = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    expected = roots(len(x), np.argwhere(near).tolist())
    found = {r["vec_id"]: r for r in near_copies(table).collect()}
    assert len(found) == 306
    assert [found[i]["n_links"] for i in range(300)] == near.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(300)] == expected
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(300, 306))
    assert near_copies(table.limit(0)).count() == 0


def test_neighbours_have_high_recall_and_exact_scores(spark):
    x, table = vectors(spark)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 5 == 0, k=10).collect()
    hits = 0
    for q in range(0, 300, 5):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(-r["score"], r["vec_id"]) for r in own] == sorted((-r["score"], r["vec_id"]) for r in own)
        assert np.allclose([r["score"] for r in own], [x[q] @ x[r["vec_id"]] for r in own], atol=1e-12)
        scores = x @ x[q]
        scores[q] = -9
        hits += len(set(np.argsort(-scores)[:10].tolist()) & {r["vec_id"] for r in own})
    assert hits >= 0.9 * 600


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(i, [float(i + 1), 1.0, -float(i)]) for i in range(6)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") == 0, k=20).collect()
    assert sorted(r["vec_id"] for r in found) == [1, 2, 3, 4, 5]


def test_vectors_are_compared_with_those_of_their_length(spark):
    rng = np.random.default_rng(6)
    rows = [[1.0], [-2.0], [3.0], [1.0, 0.0], [0.9, 0.1], [0.0, 1.0], *rng.normal(size=(20, 5)).tolist(), [1.0] * 70]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") >= 0, k=30).collect()
    mates = {i: {j for j, other in enumerate(rows) if j != i and len(other) == len(v)} for i, v in enumerate(rows)}
    assert {i: {r["vec_id"] for r in found if r["query_id"] == i} for i in mates} == mates
    copies = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_copies(table).collect()}
    assert [copies[i] for i in range(6)] == [(1, 0), (0, 1), (1, 0), (1, 3), (1, 3), (0, 5)]
    assert len(copies) == len(rows) and copies[26] == (0, 26)
