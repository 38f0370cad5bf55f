"""Recommendations never repeat a played song, fill every user's list while
unplayed songs remain, and find held-out plays far better than chance."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from playlog.operators import recommend
from playlog.operators.recommend import dense_ids, song_recommendations
from playlog.sources.tables import read_play_log


def test_heavy_listener_gets_every_remaining_song(spark):
    # Made-up catalogue of 30 songs; "heavy" played 28 of them.
    rows = [("heavy", f"artist {i % 5}", f"song {i}") for i in range(28)]
    rows += [(f"user {u}", f"artist {i % 5}", f"song {i}") for u in range(6) for i in range(u, 30, 3)]
    plays = spark.createDataFrame(rows, "user_id string, artist_name string, track_name string").withColumn(
        "played_on", F.lit(dt.datetime(2009, 1, 1))
    )
    recs = song_recommendations(plays, n=5, margin=1).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    heard = {}
    for user, artist, track in rows:
        heard.setdefault(user, set()).add((artist, track))
    for user, songs_heard in heard.items():
        got = by_user.get(user, [])
        assert len(got) == min(5, 30 - len(songs_heard))
        assert sorted(r["rank"] for r in got) == list(range(1, len(got) + 1))
        assert not {(r["artist_name"], r["track_name"]) for r in got} & songs_heard


def test_held_out_plays_beat_chance(spark, tables):
    log = read_play_log(spark, tables["sf0.01"]).where(F.col("played_on").isNotNull())
    cut = F.lit(dt.datetime(2009, 1, 1))
    train, later = log.where(F.col("played_on") < cut), log.where(F.col("played_on") >= cut)
    n = 20
    recs = song_recommendations(train, n=n).select("user_id", "artist_name", "track_name")
    seen = train.select("user_id", "artist_name", "track_name").distinct()
    fresh = later.select("user_id", "artist_name", "track_name").distinct().join(seen, ["user_id", "artist_name", "track_name"], "left_anti")
    hits = recs.join(fresh, ["user_id", "artist_name", "track_name"]).count()
    songs = train.select("artist_name", "track_name").distinct().count()
    users = recs.select("user_id").distinct().count()
    fresh_per_user = fresh.join(recs.select("user_id").distinct(), "user_id").count() / max(users, 1)
    chance = users * n * fresh_per_user / songs
    assert hits > 3 * chance


def test_dense_ids_are_contiguous(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") % 1234).cast("string").alias("key"))
    ids = sorted(r["uid"] for r in dense_ids(df, "uid").collect())
    assert ids == list(range(1234))


def test_each_part_passes_on_few_songs_and_the_best_are_found(spark, monkeypatch):
    monkeypatch.setattr(recommend, "CHUNK", 7)
    monkeypatch.setattr(recommend, "BLOCK", 40)
    passed_on = []
    ranked = recommend.top_n_per_group
    monkeypatch.setattr(recommend, "top_n_per_group", lambda best, *rest: passed_on.append(best.count()) or ranked(best, *rest))
    rng = np.random.default_rng(4)
    # Small whole numbers, so that many scores are equal.
    users, songs = rng.integers(-2, 3, (20, 3)), rng.integers(-2, 3, (150, 3))
    heard = {(u, s) for u in range(20) for s in rng.choice(150, 8 * u - (u == 19) * 4, replace=False).tolist()}
    factors = [
        spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x.astype(float))], f"{name} int, features array<float>")
        for name, x in (("uid", users), ("sid", songs))
    ]
    found = recommend._best_unplayed(*factors, spark.createDataFrame(sorted(heard), "uid int, sid int"), 5).collect()
    scores = users @ songs.T
    for u in range(20):
        expected = sorted((-int(scores[u, s]), s) for s in range(150) if (u, s) not in heard)[:5]
        assert [(-r["score"], r["sid"]) for r in sorted(found, key=lambda r: r["rank"]) if r["uid"] == u] == expected
    assert passed_on[0] <= 20 * 4 * 5
