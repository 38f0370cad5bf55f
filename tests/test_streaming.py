"""Stream jobs survive a stop and restart, replaying a micro-batch changes
nothing, and the incremental session merge equals sessions built in one go."""

from __future__ import annotations

import random

import pytest
from frames import assert_same_rows, rows_of_spark
from pyspark.sql import Window
from pyspark.sql import functions as F

from playlog.operators import sessions
from playlog.sources.tables import read_play_stream
from playlog.streaming import jobs
from playlog.streaming import tables as stored


def slices(df, parts):
    """Consecutive slices of arrival time, oldest first."""
    ordered = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy("arrived_at", "event_id")))
    return [ordered.where(F.col("_slice") == k).drop("_slice") for k in range(1, parts + 1)]


def land(df, folder, parts):
    for k, rows in enumerate(slices(df, parts)):
        rows.write.parquet(f"{folder}/part-{k:04d}")


def first_copies(stream):
    return stream.groupBy("event_id").agg(
        F.min_by(F.struct("user_id", "played_on", "artist_name", "track_name"), "arrived_at").alias("r")
    ).select("r.*")


def test_sessions_stream_restart_equals_batch(spark, tables, tmp_path):
    stream = read_play_stream(spark, tables["sf0.001"])
    landing, table, progress = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "progress")
    early = stream.where(F.col("arrived_at") < "2009-12-01")
    late = stream.where(F.col("arrived_at") >= "2009-12-01")
    land(early, f"{landing}/a", 3)
    jobs.create_session_table(spark, table)
    jobs.start_sessions(jobs.read_submission_stream(spark, landing), table, progress).awaitTermination()
    land(late, f"{landing}/b", 3)
    jobs.start_sessions(jobs.read_submission_stream(spark, landing), table, progress).awaitTermination()
    expected = sessions.session_table(first_copies(stream))
    assert_same_rows(rows_of_spark(jobs.read_sessions(spark, table)), rows_of_spark(expected))


def test_replayed_batch_changes_nothing(spark, tables, tmp_path):
    stream = read_play_stream(spark, tables["sf0.001"])
    table = str(tmp_path / "table")
    jobs.create_session_table(spark, table)
    merge = jobs.session_merger(table)
    batch = first_copies(stream)
    merge(batch, 0)
    once = rows_of_spark(jobs.read_sessions(spark, table))
    merge(batch, 0)
    assert stored.committed_versions(spark, table) == [0, 1]
    assert_same_rows(rows_of_spark(jobs.read_sessions(spark, table)), once)


def test_sessions_in_parts(spark, tmp_path, monkeypatch):
    """Batches write only the parts they change, sessions may last from one part
    into others, and a part can lose its only session."""
    monkeypatch.setattr(stored, "WHOLE_EVERY", 4)
    minute, day = 60_000_000, 86_400_000_000
    edge = 10 * jobs.PART_US
    # Made-up plays around the edge between two parts, and one far from it.
    batches = [
        [("u1", edge - 25 * minute), ("u1", edge + 5 * minute), (None, edge - minute), ("u2", edge + 50 * day)],
        [("u1", edge - 10 * minute), (None, edge + minute)],
        [("u1", edge + 20 * minute)],
        [("u2", edge + 50 * day + minute), ("u3", None)],
        [("u3", None)],
        [("u1", edge - 40 * minute)],
    ]
    table = str(tmp_path / "table")
    jobs.create_session_table(spark, table)
    merge, seen, parts = jobs.session_merger(table), [], []
    for k, rows in enumerate(batches):
        seen += rows
        frames = [
            spark.createDataFrame([(*row, "a", "t") for row in r], "user_id string, us long, artist_name string, track_name string")
            .withColumn("played_on", F.timestamp_micros("us"))
            for r in (rows, seen)
        ]
        merge(frames[0], k)
        assert_same_rows(rows_of_spark(jobs.read_sessions(spark, table)), rows_of_spark(sessions.session_table(frames[1])))
        parts.append([n for n in stored.list_children(spark, stored.version_path(table, k + 1)) if n.startswith("part=")])
    assert parts == [["part=10", "part=11", "part=9"], ["part=10", "part=9"], ["part=10", "part=9"], ["part=10", "part=11", "part=9"], [], ["part=9"]]
    assert stored.committed_versions(spark, table) == [0, 4, 5, 6]
    assert stored.superseded_versions(spark, table) == [stored.version_path(table, 0)]


def test_session_table_that_is_not_in_parts_is_refused(spark, tmp_path):
    table = str(tmp_path / "table")
    stored.write_snapshot(spark.createDataFrame([], jobs.SESSION_SCHEMA), table, 0)
    with pytest.raises(RuntimeError):
        jobs.read_sessions(spark, table)


def test_dedupe_and_counts_restart(spark, tables, tmp_path):
    stream = read_play_stream(spark, tables["sf0.001"])
    landing = str(tmp_path / "landing")
    land(stream.where(F.col("arrived_at") < "2009-12-01"), f"{landing}/a", 2)
    for half in ("a", "b"):
        if half == "b":
            land(stream.where(F.col("arrived_at") >= "2009-12-01"), f"{landing}/b", 2)
        source = jobs.read_submission_stream(spark, landing)
        jobs.start_dedupe_submissions(source, str(tmp_path / "dedupe"), str(tmp_path / "p1")).awaitTermination()
        source = jobs.read_submission_stream(spark, landing)
        jobs.start_song_play_counts(source, str(tmp_path / "counts"), str(tmp_path / "p2")).awaitTermination()
    deduped = jobs.read_deduped_submissions(spark, str(tmp_path / "dedupe"))
    expected = stream.groupBy("event_id").agg(F.min("arrived_at").alias("arrived_at"))
    assert_same_rows(rows_of_spark(deduped.select("event_id", "arrived_at")), rows_of_spark(expected))
    counts = jobs.read_song_play_counts(spark, str(tmp_path / "counts"))
    want = first_copies(stream).groupBy("artist_name", "track_name").agg(F.count(F.lit(1)).alias("play_count"))
    assert_same_rows(rows_of_spark(counts), rows_of_spark(want))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merge_equals_one_batch(spark, seed):
    rng = random.Random(seed)
    minute = 60_000_000
    # Made-up plays: three users, gaps around the 20-minute limit, repeats of one instant.
    rows = []
    for user in ("u1", "u2", None):
        t = 0
        for _ in range(40):
            t += rng.choice([0, 5 * minute, 20 * minute, 20 * minute + 1, 45 * minute, 26 * 60 * minute])
            rows.append((user, t, "a", "t"))
    df = spark.createDataFrame(rows, "user_id string, us long, artist_name string, track_name string").select(
        "user_id", F.timestamp_micros("us").alias("played_on"), "artist_name", "track_name"
    )
    old, new = df.randomSplit([0.7, 0.3], seed=seed)
    merged = sessions.merge_sessions(sessions.session_table(old), new)
    assert_same_rows(rows_of_spark(merged), rows_of_spark(sessions.session_table(df)))


@pytest.mark.parametrize("files", [1, 40])
def test_watermarked_sessions_are_batch_sessions(spark, tables, tmp_path, files):
    # Submissions re-timed to arrive exactly when played, so none is late.
    stream = read_play_stream(spark, tables["sf0.001"]).withColumn("arrived_at", F.col("played_on"))
    landing = str(tmp_path / "landing")
    for k, rows in enumerate(slices(stream, 4)):
        rows.repartition(files).write.parquet(f"{landing}/part-{k}")
        source = jobs.read_submission_stream(spark, landing)
        query = jobs.start_sessions_with_watermark(source, str(tmp_path / "out"), str(tmp_path / "p"), lateness="1 hour")
        query.awaitTermination()
    closed = spark.read.parquet(str(tmp_path / "out"))
    # A session closes once the newest play is the gap and an hour past its end.
    newest = stream.agg(F.max("played_on")).first()[0]
    ended = F.col("session_end") < F.lit(newest) - F.expr("INTERVAL 80 MINUTES")
    expected = sessions.session_table(first_copies(stream)).where(ended)
    assert_same_rows(rows_of_spark(closed.select(expected.columns)), rows_of_spark(expected))


def test_new_checkpoint_on_a_used_table_is_refused(spark, tables, tmp_path):
    landing, table, counts = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "counts")
    land(read_play_stream(spark, tables["sf0.001"]).limit(50), landing, 1)
    source = jobs.read_submission_stream(spark, landing)
    jobs.create_session_table(spark, table)
    jobs.start_sessions(source, table, str(tmp_path / "p1")).awaitTermination()
    jobs.start_song_play_counts(source, counts, str(tmp_path / "p2")).awaitTermination()
    with pytest.raises(RuntimeError):
        jobs.start_sessions(source, table, str(tmp_path / "new1"))
    with pytest.raises(RuntimeError):
        jobs.start_song_play_counts(source, counts, str(tmp_path / "new2"))


def test_counts_with_bounded_state(spark, tables, tmp_path):
    stream = read_play_stream(spark, tables["sf0.001"])
    landing = str(tmp_path / "landing")
    land(stream, landing, 3)
    source = jobs.read_submission_stream(spark, landing)
    jobs.start_song_play_counts(
        source, str(tmp_path / "counts"), str(tmp_path / "p"), state_horizon="30 days"
    ).awaitTermination()
    counts = jobs.read_song_play_counts(spark, str(tmp_path / "counts"))
    want = first_copies(stream).groupBy("artist_name", "track_name").agg(F.count(F.lit(1)).alias("play_count"))
    assert_same_rows(rows_of_spark(counts), rows_of_spark(want))
