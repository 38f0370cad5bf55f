"""Relations between songs and between listeners, against plain versions over
the stored log and over small made-up ones."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from playlog.operators import canonical, taste
from playlog.operators.sessions import session_plays, session_spans
from playlog.plans import batch, merge
from playlog.schema import PLAY_LOG_SCHEMA
from playlog.sources.tables import read_play_log, read_play_stream


def fold(name):
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def plain_canonical(rows):
    """Groups by repeated merging of sets; rows are (artist, track, track_id)."""
    counts, marks = Counter(), defaultdict(set)
    for artist, track, track_id in rows:
        song = (artist, track)
        counts[song] += 1
        if artist is not None and track is not None:
            marks["name", fold(artist), fold(track)].add(song)
            if track_id is not None:
                marks["id", track_id].add(song)
    group = {song: {song} for song in counts}
    for members in marks.values():
        merged = set().union(*(group[s] for s in members))
        for s in merged:
            group[s] = merged
    result = set()
    for song, n in counts.items():
        best = min(group[song], key=lambda s: (-counts[s], *((x is not None, (x or "").encode()) for x in s)))
        result.add((*song, n, *best, sum(counts[s] for s in group[song])))
    return result


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_canonical_songs_equal_a_plain_version(spark, tables, table_set):
    log = read_play_log(spark, tables[table_set])
    rows = [tuple(r) for r in log.select("artist_name", "track_name", "track_id").collect()]
    found = [tuple(r) for r in canonical.canonical_songs(log).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_canonical(rows)


def log_of(spark, rows):
    """A log from (user, seconds, artist, track)."""
    typed = [(u, None if t is None else np.datetime64(10**9 + t, "s").astype(object), None, a, None, s) for u, t, a, s in rows]
    return spark.createDataFrame(typed, PLAY_LOG_SCHEMA)


def test_taste_groups_are_settled_and_tight(spark, tables):
    log = read_play_log(spark, tables["sf0.01"])
    group = {r["user_id"]: r["group_no"] for r in taste.listener_taste_groups(log).collect()}
    counts = defaultdict(Counter)
    for r in log.collect():
        counts[r["user_id"]][r["artist_name"]] += 1
    artists = {a: i for i, a in enumerate({a for c in counts.values() for a in c})}
    profiles = np.zeros((len(counts), len(artists)))
    for i, c in enumerate(counts.values()):
        for a, n in c.items():
            profiles[i, artists[a]] = n
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    mine = np.array([group[u] for u in counts])
    assert sorted(set(mine)) == list(range(1, 9))
    centres = np.array([profiles[mine == g].mean(axis=0) for g in range(1, 9)])
    distance = np.linalg.norm(profiles[:, None] - centres, axis=2)
    own = distance[np.arange(len(mine)), mine - 1]
    assert (own <= 1.001 * distance.min(axis=1)).mean() >= 0.99

    best = np.inf
    rng = np.random.default_rng(0)
    for _ in range(60):
        c = profiles[rng.choice(len(profiles), 8, replace=False)]
        for _ in range(30):
            nearest = np.linalg.norm(profiles[:, None] - c, axis=2).argmin(axis=1)
            c = np.array([profiles[nearest == g].mean(axis=0) if (nearest == g).any() else c[g] for g in range(8)])
        best = min(best, (np.linalg.norm(profiles[:, None] - c, axis=2).min(axis=1) ** 2).sum())
    assert (own**2).sum() <= 1.25 * best


def test_few_different_tastes(spark):
    rows = [("a", 0, "x", "s"), ("a", 0, "y", "s"), ("b", 0, "x", "s"), ("b", 0, "x", "t"), ("b", 0, "y", "s"), ("b", 0, "y", "s"), ("c", 0, None, "s")]
    found = {r[0]: r[1] for r in taste.listener_taste_groups(log_of(spark, rows)).collect()}
    assert found["a"] == found["b"] != found["c"] and set(found.values()) == {1, 2}
    assert taste.listener_taste_groups(log_of(spark, [])).count() == 0


def test_merging_again_adds_nothing(spark, tables, tmp_out):
    folder = tables["odd"]
    first = batch.merge_stream_into_log(spark, folder, f"{tmp_out}/log").count()
    assert first > read_play_log(spark, folder).count()
    assert batch.merge_stream_into_log(spark, folder, f"{tmp_out}/log").count() == first
    # Submissions that come in two lots add the same plays.
    submissions = read_play_stream(spark, folder)
    merge.create_play_table(read_play_log(spark, folder), f"{tmp_out}/lots")
    for lot in ("event_id % 2 = 0", "event_id % 2 = 1"):
        merge.merge_submissions(spark, f"{tmp_out}/lots", submissions.where(lot))
    assert merge.read_play_table(spark, f"{tmp_out}/lots").count() == first


def test_plays_without_a_user_are_one_users(spark):
    # Made-up log: a session over two hour buckets, plays without a user.
    rows = [(None, 600 * i, "a", f"t{i}") for i in range(12)] + [("u", 0, None, None), ("u", 0, None, None), ("u", 0, "b", "t"), ("u", 1201, "b", "t")]
    log = log_of(spark, rows)
    spans = {(r["user_id"], r["session_no"]): r["play_count"] for r in session_spans(log).collect()}
    assert spans == {(None, 1): 12, ("u", 1): 3, ("u", 2): 1}
    places = sorted((r["user_id"] or "", r["session_no"], r["position"], r["track_name"] or "") for r in session_plays(log).collect())
    assert places == [("", 1, i + 1, f"t{i}") for i in range(12)] + [("u", 1, 1, ""), ("u", 1, 2, ""), ("u", 1, 3, "t"), ("u", 2, 1, "t")]
