"""Session rankings and session statistics.

The longest-sessions report ranks on session bounds alone -- cheap partial
aggregates -- and only then fetches the songs of the ``n`` winners, so the
song lists of all other sessions are never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.columns import duration_ms, render_tracks, utc_hour, utc_month, utc_week_start
from playlog.operators.sessions import (
    drop_isolated_plays,
    keyed_user,
    named_user,
    number_sessions,
    ordered_tracks,
    session_spans,
    time_bucket,
    timed_plays,
)
from playlog.operators.topk import check_n, top_n, top_n_per_group
from playlog.schema import ARTIST, DEFAULT_BUCKET_US, PLAYED_ON, SESSION_GAP_US, TRACK, USER

DAY_US = 86_400_000_000


def longest_order() -> tuple:
    """Sessions by elapsed time descending, then user and start ascending."""
    return (F.col("duration_ms").desc(), F.col(USER).asc(), F.col("session_start").asc())


def with_tracks(plays: DataFrame, ranked: DataFrame) -> DataFrame:
    """Attach to each ranked session (user_id, session_start, session_end,
    ...) the songs it holds, in play order, as ``tracks``.

    A user's plays inside a session's bounds are exactly that session's plays.
    Each session is listed under every day it touches and joined with the plays
    on (user, day), so a heavy user's plays are spread over many tasks. The
    sessions come from a top n, whose size Spark knows: it broadcasts them when
    they are below its threshold and shuffles them otherwise."""
    keys = ranked.columns
    days = F.sequence(
        time_bucket(F.unix_micros("session_start"), DAY_US), time_bucket(F.unix_micros("session_end"), DAY_US)
    )
    top = ranked.withColumn(USER, keyed_user()).withColumn("_day", F.explode(days)).alias("r")
    timed = timed_plays(plays).withColumn(USER, keyed_user()).withColumn("_day", time_bucket(F.unix_micros(PLAYED_ON), DAY_US)).alias("p")
    played = F.col(f"p.{PLAYED_ON}")
    same_day = (F.col(f"p.{USER}") == F.col(f"r.{USER}")) & (F.col("p._day") == F.col("r._day"))
    inside = (played >= F.col("r.session_start")) & (played <= F.col("r.session_end"))
    members = top.join(timed, same_day & inside).select(
        *[F.col(f"r.{c}").alias(c) for c in keys],
        *[F.col(f"p.{c}").alias(c) for c in (PLAYED_ON, ARTIST, TRACK)],
    )
    return members.groupBy(*keys).agg(ordered_tracks().alias("tracks")).withColumn(USER, named_user())


def _report(plays: DataFrame, sessions: DataFrame, n: int) -> DataFrame:
    rendered = with_tracks(plays, top_n(sessions, n, longest_order())).select(
        USER, "session_start", "session_end", render_tracks("tracks").alias("tracks"), "duration_ms"
    )
    return rendered.orderBy(*longest_order()).drop("duration_ms")


def longest_sessions(plays: DataFrame, n: int, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """The ``n`` longest sessions by elapsed time with their songs rendered:
    user_id, session_start, session_end, tracks."""
    check_n(n)
    return _report(plays, session_spans(plays, gap_us), n)


def longest_spanning_sessions(plays: DataFrame, n: int, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """As :func:`longest_sessions`, leaving out sessions whose plays all share
    one instant."""
    check_n(n)
    return _report(plays, drop_isolated_plays(session_spans(plays, gap_us)), n)


def top_by_duration(sessions: DataFrame, n: int) -> DataFrame:
    """The ``n`` sessions with the longest elapsed time, ties by user and
    start, as the session rows themselves."""
    return top_n(sessions, n, longest_order())


def busiest_sessions(plays: DataFrame, n: int, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """The ``n`` sessions with the most plays."""
    check_n(n)
    order = (
        F.col("play_count").desc(),
        F.col("duration_ms").desc(),
        F.col(USER).asc(),
        F.col("session_start").asc(),
    )
    top = top_n(session_spans(plays, gap_us), n, order)
    return top.select(USER, "session_start", "session_end", "play_count", "duration_ms")


def longest_session_per_user(plays: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Each user's longest session, ties to the earliest start.

    A ``max`` over a (duration, -start) struct is a partial aggregate, so a
    user with millions of sessions is reduced in every task first."""
    sessions = session_spans(plays, gap_us)
    best = F.max(
        F.struct(
            F.col("duration_ms"),
            (-F.unix_micros("session_start")).alias("_neg_start"),
            F.col("session_start"),
            F.col("session_end"),
            F.col("play_count"),
        )
    ).alias("_best")
    picked = sessions.groupBy(USER).agg(best)
    return picked.select(
        USER,
        F.col("_best.session_start").alias("session_start"),
        F.col("_best.session_end").alias("session_end"),
        F.col("_best.duration_ms").alias("duration_ms"),
        F.col("_best.play_count").alias("play_count"),
    )


def session_length_histogram(plays: DataFrame, gap_us: int = SESSION_GAP_US, bucket_minutes: int = 10) -> DataFrame:
    """Sessions and plays per ``bucket_minutes``-wide band of elapsed time."""
    width_ms = bucket_minutes * 60_000
    sessions = session_spans(plays, gap_us)
    band = (F.floor(F.col("duration_ms") / F.lit(width_ms)) * F.lit(bucket_minutes)).cast("long")
    return sessions.groupBy(band.alias("bucket_start_minutes")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("play_count").cast("long").alias("plays"),
    )


def session_gap_sensitivity(plays: DataFrame, gap_minutes: tuple[int, ...] = (5, 20, 60, 360)) -> DataFrame:
    """Per candidate gap: sessions, single-play sessions, largest play count
    and largest elapsed time.

    All gaps share one sort of the plays; each play is then unpivoted into
    one (gap, session) row per gap and reduced by partial aggregates."""
    gaps = {f"_s{g}": g * 60_000_000 for g in gap_minutes}
    bucket_us = max(DEFAULT_BUCKET_US, max(gaps.values()))
    labelled = number_sessions(plays, gaps, bucket_us)
    pairs = ", ".join(f"{g}, {name}" for g, name in zip(gap_minutes, gaps))
    unpivoted = labelled.selectExpr(USER, PLAYED_ON, f"stack({len(gaps)}, {pairs}) AS (gap_minutes, session_no)")
    sessions = unpivoted.groupBy("gap_minutes", USER, "session_no").agg(
        F.min(PLAYED_ON).alias("session_start"),
        F.max(PLAYED_ON).alias("session_end"),
        F.count(F.lit(1)).alias("play_count"),
    )
    sessions = sessions.withColumn("duration_ms", duration_ms("session_start", "session_end"))
    return sessions.groupBy(F.col("gap_minutes").cast("int").alias("gap_minutes")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("play_count") == 1, 1)).alias("single_play_sessions"),
        F.max("play_count").alias("max_plays"),
        F.max("duration_ms").alias("max_duration_ms"),
    )


def user_listening_summary(plays: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """One profile row per user: plays, distinct songs and artists, first and
    last play, and session totals (0 when the user has no timed play).

    The plays are reduced to one row per (user, song) -- a partial aggregate
    shuffled on the triple, so a heavy user is spread over all tasks -- and
    plays, songs and bounds per user are read off those rows; the per-user
    results (one row per user) are joined on user_id."""
    triples = plays.groupBy(USER, ARTIST, TRACK).agg(
        F.count(F.lit(1)).alias("_plays"),
        F.min(PLAYED_ON).alias("_first"),
        F.max(PLAYED_ON).alias("_last"),
    )
    basics = triples.groupBy(USER).agg(
        F.sum("_plays").cast("long").alias("plays"),
        F.count(F.lit(1)).alias("distinct_songs"),
        F.min("_first").alias("first_play"),
        F.max("_last").alias("last_play"),
    )
    # Catalyst plans this as its own pre-aggregated pass on (user, artist):
    # two narrow columns, reduced in every task before a small shuffle.
    artists = triples.select(USER, ARTIST).distinct().groupBy(USER).agg(F.count(F.lit(1)).alias("distinct_artists"))
    sessions = session_spans(plays, gap_us).groupBy(USER).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max("duration_ms").alias("longest_session_ms"),
        F.sum("duration_ms").cast("long").alias("total_session_ms"),
    )
    out = basics.join(artists, USER).join(sessions, USER, "left")
    return out.select(
        USER,
        "plays",
        "distinct_songs",
        "distinct_artists",
        "first_play",
        "last_play",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("longest_session_ms", F.lit(0)).cast("long").alias("longest_session_ms"),
        F.coalesce("total_session_ms", F.lit(0)).cast("long").alias("total_session_ms"),
    )


def song_rank_order() -> tuple:
    """Songs by play count descending, then artist and track, nulls first."""
    return (F.col("play_count").desc(), F.col(ARTIST).asc_nulls_first(), F.col(TRACK).asc_nulls_first())


def top_songs_per_user(plays: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` most played songs, ranked 1, 2, ... without gaps."""
    counts = plays.groupBy(USER, ARTIST, TRACK).agg(F.count(F.lit(1)).alias("play_count"))
    ranked = top_n_per_group(counts, [USER], n, song_rank_order())
    return ranked.select(USER, F.col("rank").cast("int").alias("rank"), ARTIST, TRACK, "play_count")


def monthly_top_songs(plays: DataFrame, n: int) -> DataFrame:
    """The ``n`` most played songs of every UTC calendar month."""
    timed = plays.where(F.col(PLAYED_ON).isNotNull()).select(utc_month(PLAYED_ON).alias("month"), ARTIST, TRACK)
    counts = timed.groupBy("month", ARTIST, TRACK).agg(F.count(F.lit(1)).alias("play_count"))
    ranked = top_n_per_group(counts, ["month"], n, song_rank_order())
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), ARTIST, TRACK, "play_count")



def weekly_session_report(plays: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Per ISO week (Monday, UTC) in which sessions start: sessions, their
    plays, and the share of sessions with a single play."""
    starts = session_spans(plays, gap_us).select(
        utc_week_start("session_start").alias("week_start"), "play_count"
    )
    return starts.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("play_count").cast("long").alias("plays"),
        (F.count(F.when(F.col("play_count") == 1, 1)) / F.count(F.lit(1))).cast("double").alias("single_play_share"),
    )


def session_start_hour_profile(plays: DataFrame, gap_us: int = SESSION_GAP_US, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of the day in which sessions start: sessions, plays and
    the median session length in milliseconds (from a mergeable quantile
    sketch, rank error at most 1/accuracy), to plan capacity by time of day."""
    spans = session_spans(plays, gap_us).select(
        utc_hour("session_start").alias("hour"), "play_count", "duration_ms"
    )
    return spans.groupBy("hour").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("play_count").cast("long").alias("plays"),
        F.percentile_approx("duration_ms", 0.5, accuracy).cast("long").alias("median_duration_ms"),
    )
