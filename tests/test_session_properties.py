"""Laws of the sessionizer on generated plays, checked against a plain
Python sessionizer: every play is in exactly one session, gaps inside a
session are within the limit and gaps between sessions exceed it, and the
result does not depend on the input order, the partitioning or the bucket
width."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlog.operators import sessions

GAP = 20 * 60 * 1_000_000
STEPS = [0, 1, 1_000_000, GAP - 1, GAP, GAP + 1, 3 * GAP, 5 * 3_600_000_000, 30 * 3_600_000_000]


def brute_force(rows, gap=GAP):
    """Session bounds and play counts per user by walking sorted times."""
    out = []
    for user in sorted({r[0] for r in rows}):
        times = sorted(r[1] for r in rows if r[0] == user)
        start = prev = times[0]
        count = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((user, start, prev, count))
                start, count = t, 0
            count += 1
            prev = t
        out.append((user, start, prev, count))
    return sorted(out)


plays_strategy = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.lists(st.sampled_from(STEPS), min_size=1, max_size=12)),
    min_size=1,
    max_size=4,
)


def build_rows(spec):
    rows = []
    for user, steps in spec:
        t = 1_230_000_000_000_000
        for step in steps:
            t += step
            rows.append((user, t))
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec=plays_strategy, bucket_hours=st.sampled_from([1, 7, 24]), parts=st.integers(1, 4))
def test_sessions_match_brute_force(spark, spec, bucket_hours, parts):
    rows = build_rows(spec)
    df = spark.createDataFrame([(u, t, "a", "t") for u, t in rows], "user_id string, us long, artist_name string, track_name string")
    plays = df.select("user_id", F.timestamp_micros("us").alias("played_on"), "artist_name", "track_name")
    plays = plays.repartition(parts)
    got = sessions.sessionize(plays, bucket_us=bucket_hours * 3_600_000_000).collect()
    as_tuples = sorted(
        (r["user_id"], _us(r["session_start"]), _us(r["session_end"]), r["play_count"]) for r in got
    )
    assert as_tuples == brute_force(rows)
    numbers = {}
    for r in got:
        numbers.setdefault(r["user_id"], []).append((r["session_start"], r["session_no"]))
    for user_sessions in numbers.values():
        ordered = [no for _, no in sorted(user_sessions)]
        assert ordered == list(range(1, len(ordered) + 1))


def _us(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def test_session_window_agrees(spark):
    rows = build_rows([("u1", STEPS * 3), ("u2", list(reversed(STEPS)) * 2)])
    df = spark.createDataFrame(rows, "user_id string, us long").select(
        "user_id", F.timestamp_micros("us").alias("played_on"), F.lit("a").alias("artist_name"), F.lit("t").alias("track_name")
    )
    ours = sorted((r[0], r[1], r[2], r[3]) for r in sessions.sessionize(df).select(
        "user_id", "session_start", "session_end", "play_count").collect())
    windowed = df.groupBy("user_id", F.session_window("played_on", "20 minutes")).agg(
        F.min("played_on"), F.max("played_on"), F.count(F.lit(1))
    ).drop("session_window")
    theirs = sorted(tuple(r) for r in windowed.collect())
    assert ours == theirs


def test_sessions_see_plays_that_land_later(spark, tmp_path):
    path = str(tmp_path / "log")
    plays = "select 'ida' user_id, timestamp_seconds({}) played_on, 'Quarry' artist_name, 'Ledge' track_name"
    for landed, seconds in enumerate((100, 200), 1):
        spark.sql(plays.format(seconds)).write.mode("append").parquet(path)
        found = sessions.session_spans(spark.read.parquet(path)).collect()
        assert [r["play_count"] for r in found] == [landed]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
