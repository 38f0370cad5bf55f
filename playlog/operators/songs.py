"""Song- and artist-level aggregates over plays.

All counts are built as partial aggregates: each task counts its own rows per
key before the shuffle, so a hot song or a hot user sends one row per task
instead of every play. Distinct counts are done as a distinct on the
(user, song) triple followed by a count per user, so the triple, not the user,
is the shuffle key of the heavy step and a user with a huge history is spread
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.text import fold_name
from playlog.operators.topk import check_n, top_n
from playlog.schema import ARTIST, PLAYED_ON, TRACK, TRACK_ID, USER

def song_order() -> tuple:
    """Songs in ascending binary order of artist then track, nulls first."""
    return (F.col(ARTIST).asc_nulls_first(), F.col(TRACK).asc_nulls_first())


def song_play_counts(plays: DataFrame) -> DataFrame:
    """Plays per song: artist_name, track_name, play_count."""
    return plays.groupBy(ARTIST, TRACK).agg(F.count(F.lit(1)).alias("play_count"))


def popular_songs(plays: DataFrame, n: int) -> DataFrame:
    """The ``n`` most played songs, ties broken by artist then track name."""
    check_n(n)
    return top_n(song_play_counts(plays), n, (F.col("play_count").desc(), *song_order()))


def distinct_user_songs(plays: DataFrame) -> DataFrame:
    """The distinct (user, artist, track) triples; nulls are values."""
    return plays.select(USER, ARTIST, TRACK).distinct()


def distinct_songs_by_user(plays: DataFrame) -> DataFrame:
    """Number of different songs per user: user_id, distinct_songs."""
    return distinct_user_songs(plays).groupBy(USER).agg(F.count(F.lit(1)).alias("distinct_songs"))


def user_song_play_counts(plays: DataFrame) -> DataFrame:
    """Per (user, song): play_count and first and last non-null play time."""
    return plays.groupBy(USER, ARTIST, TRACK).agg(
        F.count(F.lit(1)).alias("play_count"),
        F.min(PLAYED_ON).alias("first_played"),
        F.max(PLAYED_ON).alias("last_played"),
    )


def song_listener_counts(plays: DataFrame) -> DataFrame:
    """Per song: distinct listeners and plays.

    Counted from the (user, song) play counts, so the distinct step is the
    same partial aggregate as the play count and needs one shuffle on the
    triple and one on the song.
    """
    per_user = plays.groupBy(USER, ARTIST, TRACK).agg(F.count(F.lit(1)).alias("plays"))
    return per_user.groupBy(ARTIST, TRACK).agg(
        F.count(F.lit(1)).alias("listeners"),
        F.sum("plays").cast("long").alias("play_count"),
    )


def top_artists(plays: DataFrame, n: int) -> DataFrame:
    """The ``n`` most played artists with plays and distinct listeners."""
    check_n(n)
    per_user = plays.groupBy(ARTIST, USER).agg(F.count(F.lit(1)).alias("plays"))
    artists = per_user.groupBy(ARTIST).agg(
        F.sum("plays").cast("long").alias("play_count"),
        F.count(F.lit(1)).alias("listeners"),
    )
    return top_n(artists, n, (F.col("play_count").desc(), F.col(ARTIST).asc_nulls_first()))


def songs_with_several_ids(plays: DataFrame) -> DataFrame:
    """Songs whose rows carry two or more distinct non-null track IDs."""
    per_id = plays.groupBy(ARTIST, TRACK, TRACK_ID).agg(F.count(F.lit(1)).alias("plays"))
    songs = per_id.groupBy(ARTIST, TRACK).agg(
        F.sort_array(F.collect_list(TRACK_ID)).alias("track_ids"),
        F.sum("plays").cast("long").alias("play_count"),
    )
    return songs.where(F.size("track_ids") >= 2)


def song_name_collisions(plays: DataFrame) -> DataFrame:
    """Exact songs whose folded names (NFC, lower case, white space squeezed)
    coincide with another exact song's.

    Folding runs once per distinct song, after the play counts are reduced.
    """
    counts = song_play_counts(plays.where(F.col(ARTIST).isNotNull() & F.col(TRACK).isNotNull()))
    folded = counts.select(
        fold_name(ARTIST).alias("folded_artist"),
        fold_name(TRACK).alias("folded_track"),
        ARTIST,
        TRACK,
        "play_count",
    )
    alike = Window.partitionBy("folded_artist", "folded_track")
    return folded.withColumn("_songs", F.count(F.lit(1)).over(alike)).where(F.col("_songs") >= 2).drop("_songs")


def dealt_by_row(log: DataFrame) -> DataFrame:
    """The log with equal rows in one partition, for grouping by whole rows.

    Few rows repeat, so grouping before the shuffle hardly saves any and would
    hold all rows of a compressed file split in memory at once."""
    return log.repartition(*log.columns)


def dedupe_plays(log: DataFrame) -> DataFrame:
    """One copy of every distinct log row, all six columns compared, nulls equal."""
    return dealt_by_row(log).distinct()


def count_by_user(plays: DataFrame) -> DataFrame:
    """Rows per user: user_id, rows."""
    return plays.groupBy(USER).agg(F.count(F.lit(1)).alias("rows"))
