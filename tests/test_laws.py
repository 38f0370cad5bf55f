"""Laws the reports must keep on the stored tables and on edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from playlog.operators import calendar, ranking, sessions, songs
from playlog.sources.tables import read_play_log


def test_transitions_sum_to_plays_minus_sessions(spark, tables):
    for name in ("sf0.01", "odd"):
        log = read_play_log(spark, tables[name])
        timed = log.where(F.col("played_on").isNotNull()).count()
        total = sessions.song_transitions(log).agg(F.sum("transitions")).first()[0]
        assert total == timed - sessions.session_spans(log).count()


def test_play_counts_and_discovery_laws(spark, tables):
    log = read_play_log(spark, tables["odd"])
    assert songs.song_play_counts(log).agg(F.sum("play_count")).first()[0] == log.count()
    per_user = {r["user_id"]: r["n"] for r in songs.user_song_play_counts(log).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    distinct = {r["user_id"]: r["distinct_songs"] for r in songs.distinct_songs_by_user(log).collect()}
    assert per_user == distinct
    timed = log.where(F.col("played_on").isNotNull())
    found = {r["user_id"]: r["new"] for r in calendar.monthly_song_discovery(log).groupBy("user_id").agg(
        F.sum("new_songs").alias("new")).collect()}
    assert found == {r["user_id"]: r["distinct_songs"] for r in songs.distinct_songs_by_user(timed).collect()}


def test_summary_of_user_without_timed_plays(spark):
    # Made-up log: one user with only untimed plays, one with two sessions.
    rows = [
        ("nobody", None, "A", "1"),
        ("nobody", None, "A", "2"),
        ("someone", dt.datetime(2009, 1, 1, 10, 0), "A", "1"),
        ("someone", dt.datetime(2009, 1, 1, 10, 20), None, "1"),
        ("someone", dt.datetime(2009, 1, 1, 12, 0), "B", None),
    ]
    plays = spark.createDataFrame(rows, "user_id string, played_on timestamp, artist_name string, track_name string")
    got = {r["user_id"]: r for r in ranking.user_listening_summary(plays).collect()}
    assert got["nobody"]["plays"] == 2 and got["nobody"]["sessions"] == 0
    assert got["nobody"]["first_play"] is None and got["nobody"]["longest_session_ms"] == 0
    assert got["someone"]["sessions"] == 2
    assert got["someone"]["longest_session_ms"] == 20 * 60 * 1000
    assert got["someone"]["total_session_ms"] == 20 * 60 * 1000
    assert got["someone"]["distinct_songs"] == 3 and got["someone"]["distinct_artists"] == 3
