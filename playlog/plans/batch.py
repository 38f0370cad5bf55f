"""Batch queries over a folder of tables.

Every function takes a session and the folder holding ``play_log.parquet``,
``play_lines.parquet`` and ``play_stream.parquet`` and returns a DataFrame.

Jobs and exports also write their answer as text files to ``output_path``, a
folder that must not exist yet; without one they take a fresh folder below
``spark.checkpoint.dir``. They, the ranking by transitions, the approximate
song ranking, the recommendations, similar and canonical songs, the test of
suggestions, the taste groups, the load of raw lines and the merge of submissions
run when called; all other queries run once the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.functions.columns import render_tracks
from playlog.operators import approx, audience, calendar, canonical, graph, quality, ranking, recommend, sessions, similar, songs, suggestions, taste
from playlog.schema import DEFAULT_TOP_SESSIONS, DEFAULT_TOP_SONGS, PLAY_COLUMNS
from playlog.plans import ingest, merge
from playlog.plans.jobs import write_answer
from playlog.session import checkpoint_dir, scratch_path
from playlog.sources import lines as raw
from playlog.sources import sinks
from playlog.sources.tables import read_play_lines, read_play_log, read_play_stream


# Jobs over the typed play log.


def distinct_songs_by_user(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Per user, the number of different songs played."""
    answer = songs.distinct_songs_by_user(read_play_log(spark, tables_dir))
    return write_answer(answer, output_path or scratch_path(spark, "distinct_songs_by_user"), sinks.write_csv)


def popular_songs(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_SONGS, output_path: str | None = None
) -> DataFrame:
    """The ``n`` most played songs with their play counts."""
    answer = songs.popular_songs(read_play_log(spark, tables_dir), n)
    return write_answer(answer, output_path or scratch_path(spark, "popular_songs"), sinks.write_csv)


def longest_sessions(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_SESSIONS, output_path: str | None = None
) -> DataFrame:
    """The ``n`` longest sessions with their songs in play order."""
    answer = ranking.longest_sessions(read_play_log(spark, tables_dir), n)
    return write_answer(answer, output_path or scratch_path(spark, "longest_sessions"), sinks.write_csv)


def longest_spanning_sessions(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_SESSIONS, output_path: str | None = None
) -> DataFrame:
    """The ``n`` longest sessions that span some time."""
    answer = ranking.longest_spanning_sessions(read_play_log(spark, tables_dir), n)
    return write_answer(answer, output_path or scratch_path(spark, "longest_spanning_sessions"), sinks.write_csv)


# Session building blocks.


def assign_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed play labelled with its session number."""
    return sessions.assign_sessions(read_play_log(spark, tables_dir))


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session with bounds, plays and elapsed time."""
    return sessions.sessionize(read_play_log(spark, tables_dir))


def session_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session with its songs in play order."""
    return sessions.session_tracks(read_play_log(spark, tables_dir))


def session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session as user, bounds and rendered songs."""
    full = sessions.sessions_with_tracks(read_play_log(spark, tables_dir))
    return full.select("user_id", "session_start", "session_end", render_tracks("tracks").alias("tracks"))


def sessions_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions nested in one row, in time order."""
    return sessions.sessions_by_user(read_play_log(spark, tables_dir))


def explode_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session as user, bounds and songs: what unnesting the rows of
    :func:`sessions_by_user` gives, without ever building a row per user."""
    full = sessions.sessions_with_tracks(read_play_log(spark, tables_dir))
    return full.select("user_id", "session_start", "session_end", "tracks")


def session_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play of every session with its place in the session."""
    return sessions.session_plays(read_play_log(spark, tables_dir))


def lookahead_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed play with the user's latest play time in the next 20 minutes."""
    return sessions.lookahead_end(read_play_log(spark, tables_dir))


def drop_isolated_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that span some time."""
    return sessions.drop_isolated_plays(sessions.sessionize(read_play_log(spark, tables_dir)))


def longest_session_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's single longest session."""
    return ranking.longest_session_per_user(read_play_log(spark, tables_dir))


def busiest_sessions(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_SESSIONS) -> DataFrame:
    """The ``n`` sessions with the most plays."""
    return ranking.busiest_sessions(read_play_log(spark, tables_dir), n)


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and plays per ten-minute band of elapsed time."""
    return ranking.session_length_histogram(read_play_log(spark, tables_dir))


def session_gap_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session statistics for gaps of 5, 20, 60 and 360 minutes."""
    return ranking.session_gap_sensitivity(read_play_log(spark, tables_dir))


def song_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one song follows another inside a session."""
    return sessions.song_transitions(read_play_log(spark, tables_dir))


# Song, artist and user aggregates.


def song_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per song over all rows, the table behind the popularity ranking."""
    return songs.song_play_counts(read_play_log(spark, tables_dir))


def user_song_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, song): plays and first and last play time."""
    return songs.user_song_play_counts(read_play_log(spark, tables_dir))


def song_listener_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song: distinct listeners and plays."""
    return songs.song_listener_counts(read_play_log(spark, tables_dir))


def top_artists(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_SONGS) -> DataFrame:
    """The ``n`` most played artists with plays and distinct listeners."""
    return songs.top_artists(read_play_log(spark, tables_dir), n)


def top_songs_per_user(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each user's ``n`` most played songs, ranked."""
    return ranking.top_songs_per_user(read_play_log(spark, tables_dir), n)


def monthly_top_songs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most played songs of every UTC calendar month, ranked."""
    return ranking.monthly_top_songs(read_play_log(spark, tables_dir), n)


def user_listening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per user: plays, distinct songs and artists, span and session totals."""
    return ranking.user_listening_summary(read_play_log(spark, tables_dir))


def daily_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, active users and distinct songs per UTC day."""
    return calendar.daily_play_counts(read_play_log(spark, tables_dir))


def hourly_listening_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per user and UTC hour of the day."""
    return calendar.hourly_listening_profile(read_play_log(spark, tables_dir))


def monthly_song_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC month: plays and songs heard for the first time."""
    return calendar.monthly_song_discovery(read_play_log(spark, tables_dir))


def song_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact songs whose names differ only in case, white space or Unicode form."""
    return songs.song_name_collisions(read_play_log(spark, tables_dir))


def songs_with_several_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs that appear under two or more track IDs."""
    return songs.songs_with_several_ids(read_play_log(spark, tables_dir))


def dedupe_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of every distinct play log row."""
    return songs.dedupe_plays(read_play_log(spark, tables_dir))


def play_log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing rows and their share for each data-quality check of the log."""
    return quality.play_log_quality_report(read_play_log(spark, tables_dir))


# Exports of the typed play log; the lines written are returned.


def sink_csv(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The play log as headerless CSV lines."""
    lines = sinks.csv_lines(read_play_log(spark, tables_dir))
    return write_answer(lines, output_path or scratch_path(spark, "sink_csv"), sinks.write_lines)


def sink_text(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The play log as plain comma-joined lines."""
    lines = sinks.text_lines(read_play_log(spark, tables_dir))
    return write_answer(lines, output_path or scratch_path(spark, "sink_text"), sinks.write_lines)


# Ingest of raw landed lines.


def scan_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permissive typed scan of the landed lines."""
    return raw.scan_tsv(read_play_lines(spark, tables_dir))


def scan_tsv_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid plays of the landed lines; every other line left out."""
    return raw.scan_tsv_validated(read_play_lines(spark, tables_dir))


def filter_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with exactly six fields, as untyped text fields."""
    return raw.filter_malformed_lines(read_play_lines(spark, tables_dir))


def filter_bad_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-field lines whose time parses strictly, with the parsed instant."""
    return raw.filter_bad_timestamps(raw.filter_malformed_lines(read_play_lines(spark, tables_dir)))


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line validating ingest rejects, with the reason."""
    return raw.quarantine_rejected_lines(read_play_lines(spark, tables_dir))


def distinct_songs_by_user_validated(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Distinct songs per user from raw lines through validating ingest."""
    answer = songs.distinct_songs_by_user(raw.scan_tsv_validated(read_play_lines(spark, tables_dir)))
    return write_answer(answer, output_path or scratch_path(spark, "distinct_songs_by_user_validated"), sinks.write_text)


def popular_songs_validated(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_SONGS, output_path: str | None = None
) -> DataFrame:
    """The ``n`` most played songs from raw lines through validating ingest."""
    answer = songs.popular_songs(raw.scan_tsv_validated(read_play_lines(spark, tables_dir)), n)
    return write_answer(answer, output_path or scratch_path(spark, "popular_songs_validated"), sinks.write_text)


def longest_sessions_validated(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_SESSIONS, output_path: str | None = None
) -> DataFrame:
    """The ``n`` longest sessions from raw lines through validating ingest."""
    answer = ranking.longest_sessions(raw.scan_tsv_validated(read_play_lines(spark, tables_dir)), n)
    return write_answer(answer, output_path or scratch_path(spark, "longest_sessions_validated"), sinks.write_text)


# Approximate answers with bounded memory.


def approx_distinct_songs_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct songs per user, from mergeable HLL sketches."""
    return approx.approx_distinct_songs_by_user(read_play_log(spark, tables_dir))


def approx_popular_songs(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_SONGS) -> DataFrame:
    """The ``n`` most played songs from Misra-Gries summaries."""
    return approx.approx_popular_songs(read_play_log(spark, tables_dir), n)


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of session length."""
    return approx.approx_session_duration_quantiles(read_play_log(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listeners and exact plays per UTC day."""
    return approx.approx_daily_active_users(read_play_log(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, how late scrobble submissions arrive."""
    return quality.late_arrival_report(read_play_stream(spark, tables_dir))


def song_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary random-walk score of every song in the transition graph."""
    return graph.transition_rank(sessions.song_transitions(read_play_log(spark, tables_dir)))


def load_play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed lines into plays and quarantine tables; per-file counts."""
    return ingest.load_play_lines_table(spark, tables_dir)


def song_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per user, ``n`` unplayed songs from an implicit-feedback ALS model."""
    checkpoint_dir(spark)
    return recommend.song_recommendations(read_play_log(spark, tables_dir), n)


# Building blocks of the core jobs, each as its own query.


def project_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four play columns of the log: user_id, played_on, artist_name, track_name."""
    return read_play_log(spark, tables_dir).select(*PLAY_COLUMNS)


def distinct_user_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct (user, song) pairs; repeat listens removed."""
    return songs.distinct_user_songs(read_play_log(spark, tables_dir))


def count_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per user, counted as a partial and a final aggregate."""
    return songs.count_by_user(read_play_log(spark, tables_dir))


def top_by_play_count(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_SONGS) -> DataFrame:
    """The ``n`` songs with the most plays, as a plain top-n of the counts."""
    return songs.popular_songs(read_play_log(spark, tables_dir), n)


def top_by_duration(spark: SparkSession, tables_dir: str, n: int = DEFAULT_TOP_SESSIONS) -> DataFrame:
    """The ``n`` longest sessions by bounds alone, without their songs."""
    return ranking.top_by_duration(sessions.sessionize(read_play_log(spark, tables_dir)), n)


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session with its elapsed time in milliseconds."""
    return sessions.session_spans(read_play_log(spark, tables_dir)).select(
        "user_id", "session_start", "session_end", "duration_ms"
    )


# Further reports.


def weekly_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, plays and single-play share per ISO week of session start."""
    return ranking.weekly_session_report(read_play_log(spark, tables_dir))


def artist_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist-to-artist flow inside sessions."""
    return sessions.artist_transitions(read_play_log(spark, tables_dir))


def session_start_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, plays and median session length per UTC hour of session start."""
    return ranking.session_start_hour_profile(read_play_log(spark, tables_dir))


# The audience.


def peak_concurrent_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the most users listening at one instant, and when."""
    return audience.peak_concurrent_listeners(read_play_log(spark, tables_dir))


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the users who started in each month, the share still playing later."""
    return audience.listener_retention(read_play_log(spark, tables_dir))


def listener_taste_groups(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Every user's group of listeners with the same taste in artists."""
    return taste.listener_taste_groups(read_play_log(spark, tables_dir), k)


# Relations between songs.


def similar_songs_approx(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each song about the ``n`` songs whose listeners overlap most with its own."""
    return similar.similar_songs(read_play_log(spark, tables_dir), n)


def canonical_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every song with the spelling that stands for it, and that song's plays in all spellings."""
    return canonical.canonical_songs(read_play_log(spark, tables_dir))


def next_song_accuracy(spark: SparkSession, tables_dir: str, split: str = suggestions.SPLIT) -> DataFrame:
    """How often suggestions learned before ``split`` name the song played next."""
    return suggestions.next_song_accuracy(read_play_log(spark, tables_dir), split)


def merge_stream_into_log(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """The play log with the streamed plays that it lacks, kept as a table at
    ``table_path``; a table that exists takes what is new to it."""
    path = table_path or scratch_path(spark, "merged_log")
    merge.create_play_table(read_play_log(spark, tables_dir), path)
    merge.merge_submissions(spark, path, read_play_stream(spark, tables_dir))
    return merge.read_play_table(spark, path)
