"""Listening volume over calendar time, always in UTC.

Distinct counts per day are computed as a distinct on (day, key) followed by
a count per day, each a partial aggregate, and the per-day results -- one row
per day -- are joined on the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.columns import utc_date, utc_hour, utc_month
from playlog.schema import ARTIST, PLAYED_ON, TRACK, USER


def _timed(plays: DataFrame) -> DataFrame:
    return plays.where(F.col(PLAYED_ON).isNotNull())


def daily_play_counts(plays: DataFrame) -> DataFrame:
    """Per UTC day: plays, active users and distinct songs."""
    days = _timed(plays).select(utc_date(PLAYED_ON).alias("day"), USER, ARTIST, TRACK)
    per_user = days.groupBy("day", USER).agg(F.count(F.lit(1)).alias("plays"))
    volume = per_user.groupBy("day").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.count(F.lit(1)).alias("active_users"),
    )
    songs = days.select("day", ARTIST, TRACK).distinct().groupBy("day").agg(F.count(F.lit(1)).alias("distinct_songs"))
    return volume.join(songs, "day").select("day", "plays", "active_users", "distinct_songs")


def hourly_listening_profile(plays: DataFrame) -> DataFrame:
    """Plays per user and UTC hour of the day."""
    hours = _timed(plays).select(USER, utc_hour(PLAYED_ON).alias("hour"))
    return hours.groupBy(USER, "hour").agg(F.count(F.lit(1)).alias("plays"))


def monthly_song_discovery(plays: DataFrame) -> DataFrame:
    """Per user and UTC month: plays, and songs heard for the first time."""
    timed = _timed(plays)
    volume = timed.groupBy(USER, utc_month(PLAYED_ON).alias("month")).agg(F.count(F.lit(1)).alias("plays"))
    first = timed.groupBy(USER, ARTIST, TRACK).agg(F.min(PLAYED_ON).alias("_first"))
    new = first.groupBy(USER, utc_month("_first").alias("month")).agg(F.count(F.lit(1)).alias("new_songs"))
    out = volume.join(new, [USER, "month"], "left")
    return out.select(USER, "month", "plays", F.coalesce("new_songs", F.lit(0)).cast("long").alias("new_songs"))
