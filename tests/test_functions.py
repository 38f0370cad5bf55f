"""Column functions: strict time parsing, UTC rendering, buckets and track
rendering, and the look-ahead window across bucket edges."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from playlog.functions.columns import (
    iso_millis_text,
    parse_log_time,
    plain_timestamp_text,
    render_tracks,
    utc_week_start,
)
from playlog.operators.sessions import lookahead_end, time_bucket

UTC = dt.timezone.utc

TIMES = [
    ("2009-05-04T13:42:11Z", dt.datetime(2009, 5, 4, 13, 42, 11, tzinfo=UTC)),
    ("2009-05-04T13:42:11+0530", dt.datetime(2009, 5, 4, 8, 12, 11, tzinfo=UTC)),
    ("2009-05-04T13:42:11-02", dt.datetime(2009, 5, 4, 15, 42, 11, tzinfo=UTC)),
    ("2008-02-29T00:00:00Z", dt.datetime(2008, 2, 29, tzinfo=UTC)),
    ("2009-02-29T00:00:00Z", None),
    ("2009-05-04T13:42:11+05:30", None),
    ("2009-05-04T13:42:11", None),
    ("2009-05-04 13:42:11Z", None),
    ("2009-05-04T24:00:00Z", None),
    ("2009-05-04T13:60:00Z", None),
    ("2009-05-04T13:42:11Z ", None),
    ("2009-05-04T13:42:11z", None),
    ("1241444531", None),
    ("", None),
    (None, None),
]


def test_parse_log_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r[0] for r in df.select(parse_log_time("t")).collect()]
    for (text, want), value in zip(TIMES, got):
        value = value.replace(tzinfo=UTC) if value is not None and value.tzinfo is None else value
        assert value == want, text


@pytest.mark.parametrize(
    "micros, iso, plain",
    [
        (1241444531000000, "2009-05-04T13:42:11.000Z", "2009-05-04 13:42:11.0"),
        (1241444531120000, "2009-05-04T13:42:11.120Z", "2009-05-04 13:42:11.12"),
        (1241444531000001, "2009-05-04T13:42:11.000Z", "2009-05-04 13:42:11.000001"),
        (0, "1970-01-01T00:00:00.000Z", "1970-01-01 00:00:00.0"),
        (-1, "1969-12-31T23:59:59.999Z", "1969-12-31 23:59:59.999999"),
    ],
)
def test_utc_text(spark, micros, iso, plain):
    df = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("t"))
    row = df.select(iso_millis_text("t"), plain_timestamp_text("t")).first()
    assert tuple(row) == (iso, plain)


def test_week_start_and_buckets(spark):
    df = spark.createDataFrame([(1241444531000000,), (-1,), (0,)], "us long").select(
        F.timestamp_micros("us").alias("t"), "us"
    )
    rows = df.select(utc_week_start("t").alias("w"), time_bucket(F.col("us"), 3_600_000_000).alias("b")).collect()
    assert [r["w"] for r in rows] == [dt.date(2009, 5, 4), dt.date(1969, 12, 29), dt.date(1969, 12, 29)]
    assert [r["b"] for r in rows] == [344845, -1, 0]


def test_render_tracks(spark):
    df = spark.createDataFrame(
        [([("A", "1"), (None, "x, y"), ("B", None)],), ([],)],
        "tracks array<struct<artist_name:string,track_name:string>>",
    )
    got = [r[0] for r in df.select(render_tracks("tracks")).collect()]
    assert got == ["([A,1], [null,x, y], [B,null])", "()"]


def test_lookahead_matches_brute_force_across_bucket_edges(spark):
    rng = random.Random(7)
    minute = 60_000_000
    gap = 20 * minute
    # Made-up plays clustered around hour edges, with repeats of one instant.
    rows = []
    for user in ("u1", "u2"):
        for _ in range(150):
            hour = rng.randrange(0, 30)
            offset = rng.choice([-gap - 1, -gap, -gap + 1, -1, 0, 1, gap - 1, gap, gap + 1, rng.randrange(0, 60 * minute)])
            rows.append((user, hour * 60 * minute + offset + 10**15))
    df = spark.createDataFrame(rows, "user_id string, us long").select(
        "user_id", F.timestamp_micros("us").alias("played_on"), F.lit("a").alias("artist_name"), F.lit("t").alias("track_name")
    )
    got = sorted((r["user_id"], r["played_on"], r["window_end"]) for r in lookahead_end(df, gap).collect())
    by_user = {}
    for user, us in rows:
        by_user.setdefault(user, []).append(us)
    expected = sorted(
        (user, us, max(v for v in by_user[user] if us <= v <= us + gap)) for user, us in rows
    )
    as_us = [(u, _us(p), _us(w)) for u, p, w in got]
    assert as_us == expected


def _us(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
