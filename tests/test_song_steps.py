"""Steps from one song to the next against a walk over the sorted plays."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlog.operators import sessions

MINUTE = 60_000_000
START = 1_230_768_000_000_000  # a full hour


@pytest.mark.parametrize("bucket_minutes", [7, 20, 60, 1440])
def test_steps_match_a_walk_over_the_plays(spark, bucket_minutes):
    # Made-up plays: at and around full hours and the longest gap, some twice,
    # some without a user, a time or names.
    minutes = [0, 0, 19, 39, 40, 59, 60, 79, 99, 120, 141, 160, 180, 200, 221, 1439, 1440, 1460]
    rows = [(u, START + m * MINUTE, None if i % 4 == 0 else f"a{i % 3}", None if i % 5 == 0 else "t")
            for u in ("u1", "u2", None) for i, m in enumerate(minutes)]
    rows += rows[3:9] + [("u1", None, "a", "t"), ("u3", START - 1, "a", "t"), ("u3", START + 20 * MINUTE - 1, "b", "t"), ("u3", START + 40 * MINUTE, "c", "t")]
    plays = spark.createDataFrame(rows, "user_id string, us long, artist_name string, track_name string")
    plays = plays.select("user_id", F.timestamp_micros("us").alias("played_on"), "artist_name", "track_name")

    expected = Counter()
    for user in {r[0] for r in rows}:
        own = sorted((r[1:] for r in rows if r[0] == user and r[1] is not None), key=lambda p: (p[0], p[1] or "", p[2] or ""))
        expected.update((a[1], a[2], b[1], b[2], b[0]) for a, b in zip(own, own[1:]) if b[0] - a[0] <= sessions.SESSION_GAP_US)
    found = sessions.song_steps(plays, bucket_us=bucket_minutes * MINUTE)
    assert Counter(tuple(r) for r in found.select(*sessions.FROM_SONG, *sessions.TO_SONG, "at_us").collect()) == expected
