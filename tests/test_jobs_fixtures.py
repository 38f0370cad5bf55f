"""The three jobs on small made-up inputs: from file to file, by rule, and at
the edges of what a session is."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from playlog.functions.columns import render_tracks
from playlog.operators import ranking, sessions, songs
from playlog.plans import batch, jobs
from playlog.sources.sinks import csv_lines, text_lines

# A log made up for these tests: one song under two users, a name with an accent
# and brackets, and a play that is 84 minutes after the one before.
LOG_LINES = [
    "ben\t2008-03-02T07:05:00Z\t\tNorth Pier\t\tTide Table",
    "ana\t2008-03-01T21:40:00Z\t\tNorth Pier\t\tTide Table",
    "ana\t2008-03-01T20:15:30Z\t\tÉcole du Soir\t\tLanterne (acoustique)",
    "ana\t2008-03-01T20:00:00Z\t11111111-2222-3333-4444-555555555555\tNorth Pier\t\tTide Table",
]


def plays_of(spark, rows):
    """Plays from (user, epoch ms or None, artist, track) tuples."""
    df = spark.createDataFrame(rows, "user_id string, ms long, artist_name string, track_name string")
    return df.select("user_id", F.timestamp_millis("ms").alias("played_on"), "artist_name", "track_name")


def output_lines(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines.extend(line.rstrip("\n") for line in handle if line.strip("\n"))
    return sorted(lines)


@pytest.fixture()
def log_file(tmp_path):
    path = tmp_path / "log.tsv"
    path.write_text("\n".join(LOG_LINES), encoding="utf-8")
    return str(path)


@pytest.mark.parametrize("validated", [False, True])
def test_distinct_songs_job_on_a_file(spark, log_file, tmp_path, validated):
    out = str(tmp_path / "out")
    jobs.distinct_songs_by_user_job(spark, log_file, out, validated=validated)
    assert output_lines(out) == ["ana,2", "ben,1"]


@pytest.mark.parametrize("validated", [False, True])
def test_popular_songs_job_on_a_file(spark, log_file, tmp_path, validated):
    out = str(tmp_path / "out")
    jobs.popular_songs_job(spark, log_file, out, n=1, validated=validated)
    assert output_lines(out) == ["North Pier,Tide Table,3"]


def test_longest_sessions_job_on_a_file_csv(spark, log_file, tmp_path):
    out = str(tmp_path / "out")
    jobs.longest_sessions_job(spark, log_file, out, n=1)
    assert output_lines(out) == [
        'ana,2008-03-01T20:00:00.000Z,2008-03-01T20:15:30.000Z,'
        '"([North Pier,Tide Table], [École du Soir,Lanterne (acoustique)])"'
    ]


def test_longest_sessions_job_on_a_file_text(spark, log_file, tmp_path):
    out = str(tmp_path / "out")
    jobs.longest_sessions_job(spark, log_file, out, n=1, validated=True)
    assert output_lines(out) == [
        "ana,2008-03-01 20:00:00.0,2008-03-01 20:15:30.0,"
        "([North Pier,Tide Table], [École du Soir,Lanterne (acoustique)])"
    ]


def test_job_refuses_existing_output(spark, log_file, tmp_path):
    out = tmp_path / "out"
    out.mkdir()
    (out / "keep.txt").write_text("untouched")
    with pytest.raises(Exception):
        jobs.popular_songs_job(spark, log_file, str(out), n=1)
    assert sorted(os.listdir(out)) == ["keep.txt"]
    assert (out / "keep.txt").read_text() == "untouched"


def test_distinct_songs_count_artist_and_title(spark):
    # Made up: the same title by two artists, one play repeated, one untimed.
    plays = plays_of(
        spark,
        [
            ("eva", 70, "Quarry", "Opening"),
            ("eva", 80, "Quarry", "Opening"),
            ("eva", 90, "Mill Race", "Opening"),
            ("eva", None, "Mill Race", "Closing"),
            ("fay", 75, "Quarry", "Opening"),
        ],
    )
    assert sorted(tuple(r) for r in songs.distinct_songs_by_user(plays).collect()) == [("eva", 3), ("fay", 1)]


def test_popular_songs_count_all_users(spark):
    # Made up: four plays of one song, two of another, one of a third.
    heard = {("Quarry", "Opening"): "eefg", ("Mill Race", "Sluice"): "ff", ("Mill Race", "Weir"): "g"}
    plays = plays_of(spark, [(user, i, *song) for song, users in heard.items() for i, user in enumerate(users)])
    got = [tuple(r) for r in songs.popular_songs(plays, 2).collect()]
    assert got == [("Quarry", "Opening", 4), ("Mill Race", "Sluice", 2)]


# Made-up plays. kim's second play comes exactly 20 minutes after the first and
# the third one 20 minutes and 1 ms after that; lou's lie within 7 ms; max plays
# one song at a time; nia's last play misses the session by 1 ms.
SESSION_ROWS = [
    ("kim", 1_000_000, "Quarry", "Opening"),
    ("kim", 2_200_000, "Quarry", "Ledge"),
    ("kim", 3_400_001, "Mill Race", "Weir"),
    ("kim", 3_700_001, "Quarry", "Opening"),
    ("lou", 500, "Mill Race", "Weir"),
    ("lou", 503, "Mill Race", "Weir"),
    ("lou", 507, "Mill Race", "Sluice"),
    ("max", 9_000_000, "Quarry", "Ledge"),
    ("max", 20_000_000, "Quarry", "Ledge"),
    ("nia", 10_000, "Quarry", "Ledge"),
    ("nia", 910_000, "Mill Race", "Sluice"),
    ("nia", 2_010_000, "Quarry", "Opening"),
    ("nia", 3_210_001, "Mill Race", "Weir"),
]

ALL_SESSIONS = [
    ("nia", 10_000, 2_010_000, "([Quarry,Ledge], [Mill Race,Sluice], [Quarry,Opening])"),
    ("kim", 1_000_000, 2_200_000, "([Quarry,Opening], [Quarry,Ledge])"),
    ("kim", 3_400_001, 3_700_001, "([Mill Race,Weir], [Quarry,Opening])"),
    ("lou", 500, 507, "([Mill Race,Weir], [Mill Race,Weir], [Mill Race,Sluice])"),
    ("max", 9_000_000, 9_000_000, "([Quarry,Ledge])"),
    ("max", 20_000_000, 20_000_000, "([Quarry,Ledge])"),
    ("nia", 3_210_001, 3_210_001, "([Mill Race,Weir])"),
]


def as_millis(df):
    return [
        (r["user_id"], int(r["session_start"].timestamp() * 1000), int(r["session_end"].timestamp() * 1000), r["tracks"])
        for r in df.collect()
    ]


@pytest.mark.parametrize("bucket_us", [1_000, 3_600_000_000, 86_400_000_000])
def test_session_fixture_all_sessions(spark, bucket_us):
    plays = plays_of(spark, list(reversed(SESSION_ROWS))).repartition(3)
    full = sessions.sessions_with_tracks(plays, bucket_us=bucket_us)
    got = full.orderBy(F.col("duration_ms").desc(), "user_id", "session_start").select(
        "user_id", "session_start", "session_end", render_tracks("tracks").alias("tracks")
    )
    assert as_millis(got) == ALL_SESSIONS


@pytest.mark.parametrize("n", [0, 1, 3, 7, 20])
def test_longest_sessions_fixture(spark, n):
    plays = plays_of(spark, SESSION_ROWS)
    assert as_millis(ranking.longest_sessions(plays, n)) == ALL_SESSIONS[:n]


def test_longest_spanning_sessions_drop_instants(spark):
    plays = plays_of(spark, SESSION_ROWS)
    assert as_millis(ranking.longest_spanning_sessions(plays, 10)) == ALL_SESSIONS[:4]


def test_negative_n_is_an_error(spark):
    plays = plays_of(spark, SESSION_ROWS)
    with pytest.raises(ValueError):
        ranking.longest_sessions(plays, -1)
    with pytest.raises(ValueError):
        songs.popular_songs(plays, -1)


def test_longest_sessions_without_broadcast(spark):
    plays = plays_of(spark, SESSION_ROWS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert as_millis(ranking.longest_sessions(plays, 5)) == ALL_SESSIONS[:5]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


WRITING_QUERIES = {
    "distinct_songs_by_user": csv_lines, "popular_songs": csv_lines, "longest_sessions": csv_lines,
    "longest_spanning_sessions": csv_lines, "distinct_songs_by_user_validated": text_lines,
    "popular_songs_validated": text_lines, "longest_sessions_validated": text_lines,
    "sink_csv": lambda lines: lines, "sink_text": lambda lines: lines,
}


@pytest.mark.parametrize("name", WRITING_QUERIES)
def test_queries_write_the_rows_they_return(spark, tables, tmp_path, name):
    query, out = getattr(batch, name), str(tmp_path / "out")
    returned = query(spark, tables["sf0.001"], output_path=out)
    lines = output_lines(out)
    assert lines and lines == sorted(r["line"] for r in WRITING_QUERIES[name](returned).collect())
    with pytest.raises(Exception):
        query(spark, tables["sf0.001"], output_path=out)
    assert output_lines(out) == lines


def test_jobs_read_parquet_logs(spark, tables, tmp_path):
    log = f"{tables['sf0.001']}/play_log.parquet"
    out = str(tmp_path / "out")
    jobs.longest_sessions_job(spark, log, out, n=3, input_format="parquet")
    expected = sorted(r["line"] for r in csv_lines(batch.longest_sessions(spark, tables["sf0.001"], 3)).collect())
    assert output_lines(out) == expected
