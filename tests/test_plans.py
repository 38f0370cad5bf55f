"""Physical plans of the core jobs: columns pruned at the scan, partial
aggregation before every shuffle, top-n without a global sort, no Python in
the hot path, and no shuffle that sends a whole user to one task when
numbering sessions."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from playlog.operators.sessions import DEFAULT_BUCKET_US, bucketed_plays, session_spans, song_steps
from playlog.operators import ranking, songs
from playlog.plans import batch
from playlog.sources.tables import read_play_log


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_popular_songs_plan(spark, tables):
    plan = plan_of(songs.popular_songs(read_play_log(spark, tables["sf0.01"]), 100))
    assert read_schemas(plan) == ["struct<artist_name:string,track_name:string>"]
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan


def test_distinct_songs_plan(spark, tables):
    plan = plan_of(songs.distinct_songs_by_user(read_play_log(spark, tables["sf0.01"])))
    assert read_schemas(plan) == ["struct<user_id:string,artist_name:string,track_name:string>"]
    assert "Exchange hashpartitioning(user_id#" in plan
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+, artist_name#\d+, track_name#\d+", plan)
    assert "partial_count" in plan
    assert "EvalPython" not in plan


def test_sessions_shuffle_plays_by_user_and_bucket(spark, tables):
    plan = plan_of(batch.top_by_duration(spark, tables["sf0.01"]))
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+, _bucket#\d+L", plan)
    assert read_schemas(plan) and all(schema == "struct<user_id:string,played_on:timestamp>" for schema in read_schemas(plan))


def test_session_numbers_shuffle_the_play_time_once(spark, tables):
    plan = plan_of(batch.assign_sessions(spark, tables["sf0.01"]))
    shuffled = re.findall(r"Exchange hashpartitioning\(user_id#\d+, _bucket#\d+L.*\n.*?Project \[(.*)\]", plan)
    assert any("track_name" in columns for columns in shuffled), plan
    assert not any("played_on#" in columns.split("cast(")[0] for columns in shuffled), plan


def test_song_steps_take_one_scan_and_one_shuffle(spark, tables):
    plan = plan_of(song_steps(read_play_log(spark, tables["sf0.01"])))
    assert len(read_schemas(plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 1
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "from_artist" not in before_shuffle, before_shuffle


def test_track_fetch_broadcasts_few_winners(spark, tables):
    plan = plan_of(ranking.longest_sessions(read_play_log(spark, tables["sf0.01"]), 10))
    assert re.search(r"BroadcastHashJoin \[user_id#\d+, _day#\d+L\], \[user_id#\d+, _day#\d+L\]", plan)
    assert "struct<user_id:string,played_on:timestamp,artist_name:string,track_name:string>" in read_schemas(plan)
    assert "EvalPython" not in plan


def test_time_filters_reach_the_scan(spark, tables):
    plan = plan_of(batch.daily_play_counts(spark, tables["sf0.01"]))
    assert "PushedFilters: [IsNotNull(played_on)]" in plan


LAZY_QUERIES = [
    "assign_sessions",
    "sessionize", "session_tracks", "session_report", "sessions_by_user", "explode_sessions", "lookahead_end",
    "drop_isolated_plays", "longest_session_per_user", "busiest_sessions", "session_length_histogram",
    "session_gap_sensitivity", "song_transitions", "song_play_counts", "user_song_play_counts",
    "song_listener_counts", "top_artists", "top_songs_per_user", "monthly_top_songs", "user_listening_summary",
    "daily_play_counts", "hourly_listening_profile", "monthly_song_discovery", "song_name_collisions",
    "songs_with_several_ids", "dedupe_plays", "play_log_quality_report", "sink_csv", "sink_text", "scan_tsv",
    "scan_tsv_validated", "filter_malformed_lines", "filter_bad_timestamps", "quarantine_rejected_lines",
    "approx_distinct_songs_by_user", "approx_session_duration_quantiles", "approx_daily_active_users",
    "late_arrival_report", "weekly_session_report", "artist_transitions", "session_start_hour_profile",
]


def test_heavy_user_is_spread_over_tasks(spark):
    # Made-up log: one user holds a third of 30,000 plays spread over 60 days.
    hot = spark.range(10_000).select(
        F.lit("hot").alias("user_id"), F.timestamp_micros(F.col("id") * 518_400_000 + 10**15).alias("played_on")
    )
    others = spark.range(20_000).select(
        F.concat(F.lit("u"), (F.col("id") % 500).cast("string")).alias("user_id"),
        F.timestamp_micros(F.col("id") * 259_200_000 + 10**15).alias("played_on"),
    )
    plays = hot.unionByName(others).select("*", F.lit("a").alias("artist_name"), F.lit("t").alias("track_name"))
    spread = bucketed_plays(plays, DEFAULT_BUCKET_US).repartition(16, "user_id", "_bucket")
    sizes = [r["n"] for r in spread.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert max(sizes) < 10_000 / 4
    assert session_spans(plays).agg(F.sum("play_count")).first()[0] == 30_000


def test_whole_rows_are_grouped_after_the_shuffle_only(spark, tables):
    for query in (batch.dedupe_plays, batch.play_log_quality_report):
        plan = plan_of(query(spark, tables["sf0.01"]))
        before_shuffle = plan.split("Exchange hashpartitioning(user_id#")[-1]
        assert "Exchange hashpartitioning(user_id#" in plan
        assert "Aggregate" not in before_shuffle, before_shuffle
