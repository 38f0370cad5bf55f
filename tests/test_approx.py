"""Approximate queries stay within their stated error bounds of the exact
answers computed by the exact operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from playlog.operators import approx, calendar, sessions, songs
from playlog.operators.ranking import session_start_hour_profile
from playlog.sources.tables import read_play_log


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark, tables):
    if request.param not in tables:
        pytest.skip("no such tables")
    return read_play_log(spark, tables[request.param])


def within(estimate, exact, rel=0.05):
    return math.floor(exact * (1 - rel)) <= estimate <= math.ceil(exact * (1 + rel))


def test_distinct_songs_within_five_percent(log):
    exact = {r["user_id"]: r["distinct_songs"] for r in songs.distinct_songs_by_user(log).collect()}
    estimated = {r["user_id"]: r["estimated_songs"] for r in approx.approx_distinct_songs_by_user(log).collect()}
    assert estimated.keys() == exact.keys()
    for user, value in exact.items():
        assert estimated[user] >= 1
        assert within(estimated[user], value), (user, estimated[user], value)


def test_daily_active_users_within_five_percent(log):
    exact = {r["day"]: (r["active_users"], r["plays"]) for r in calendar.daily_play_counts(log).collect()}
    got = {r["day"]: (r["estimated_users"], r["plays"]) for r in approx.approx_daily_active_users(log).collect()}
    assert got.keys() == exact.keys()
    for day, (users, plays) in exact.items():
        assert got[day][1] == plays
        assert within(got[day][0], users)


@pytest.mark.parametrize("tracked", [None, 256])
def test_popular_songs_bounds(log, tracked):
    n = 20
    counts = {(r[0], r[1]): r[2] for r in songs.song_play_counts(log).collect()}
    total = sum(counts.values())
    slack = total * 3.5 / (tracked or 16_384)
    ranked = sorted(counts.values(), reverse=True)
    nth = ranked[min(n, len(ranked)) - 1]
    got = approx.approx_popular_songs(log, n, tracked=tracked).collect()
    assert len(got) == min(n, len(counts))
    assert len({(r[0], r[1]) for r in got}) == len(got)
    returned = set()
    for artist, track, estimate in got:
        exact = counts[(artist, track)]
        returned.add((artist, track))
        assert exact <= estimate <= exact + slack
        assert exact >= nth - 2 * slack
    for song, exact in counts.items():
        if exact > nth + 2 * slack:
            assert song in returned


def test_duration_quantiles_rank_bounds(log):
    durations = sorted(r["duration_ms"] for r in sessions.sessionize(log).select("duration_ms").collect())
    total = len(durations)
    rows = approx.approx_session_duration_quantiles(log).collect()
    assert [r["p"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r["sessions"] == total
        value, p = r["duration_ms"], r["p"]
        assert value in durations
        at_most = sum(1 for d in durations if d <= value)
        at_least = sum(1 for d in durations if d >= value)
        assert at_most >= (p - 0.01) * total
        assert at_least >= (1 - p - 0.01) * total


def test_song_key_round_trip(spark):
    # Names made up for the test, including nulls, empties and separators.
    rows = [("a:b", "c"), ("a", ":bc"), (None, "x"), ("x", None), ("", ""), (None, None), ("日本", "語:")]
    df = spark.createDataFrame(rows, "artist_name string, track_name string")
    keyed = df.select("*", approx.song_key().alias("key"))
    artist, track = approx.decode_song_key("key")
    back = keyed.select("artist_name", "track_name", artist.alias("a"), track.alias("t")).collect()
    for r in back:
        assert (r["a"], r["t"]) == (r["artist_name"], r["track_name"])
    assert keyed.select("key").distinct().count() == len(rows)


def test_popular_songs_with_near_uniform_counts(spark):
    # Made-up log: 3000 songs played once or twice, more than the sketch tells apart.
    rows = [("u", f"artist {i % 7}", f"song {i}") for i in range(3000)] + [("u", "artist 0", "song 0")] * 3
    plays = spark.createDataFrame(rows, "user_id string, artist_name string, track_name string").repartition(4)
    counts = {(r[1], r[2]): 0 for r in rows}
    for r in rows:
        counts[(r[1], r[2])] += 1
    tracked, n = 128, 20
    slack = len(rows) * 3.5 / tracked
    got = approx.approx_popular_songs(plays, n, tracked=tracked).collect()
    assert len(got) == n
    assert len({(r[0], r[1]) for r in got}) == n
    for artist, track, estimate in got:
        assert counts[(artist, track)] <= estimate <= counts[(artist, track)] + slack


def test_session_start_hour_profile(log):
    spans = sessions.session_spans(log).select("session_start", "play_count", "duration_ms").collect()
    by_hour = {}
    for r in spans:
        start = r["session_start"]
        by_hour.setdefault(start.hour if start.tzinfo is None else start.astimezone(dt.timezone.utc).hour, []).append(r)
    got = {r["hour"]: r for r in session_start_hour_profile(log).collect()}
    assert got.keys() == by_hour.keys()
    for hour, rows in by_hour.items():
        durations = sorted(r["duration_ms"] for r in rows)
        assert got[hour]["sessions"] == len(rows)
        assert got[hour]["plays"] == sum(r["play_count"] for r in rows)
        median = got[hour]["median_duration_ms"]
        assert median in durations
        assert sum(1 for d in durations if d <= median) >= (0.5 - 0.01) * len(durations)
        assert sum(1 for d in durations if d >= median) >= (0.5 - 0.01) * len(durations)
