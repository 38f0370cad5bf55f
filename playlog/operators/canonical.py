"""One canonical song for all spellings of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.text import fold_name
from playlog.operators.components import connected_components
from playlog.schema import ARTIST, TRACK, TRACK_ID
from playlog.session import saved


def canonical_songs(log: DataFrame) -> DataFrame:
    """Every song with its canonical spelling: artist_name, track_name,
    play_count, canonical_artist, canonical_track, group_plays.

    Songs are linked when their folded names agree or when they occur with the
    same track ID, and all songs that links lead to form a group. The one
    played most stands for it, ties by artist, then track name. A song without
    an artist or a track name stands for itself.

    Names are folded once per song. All songs of one spelling or ID are linked
    with the first of them only, so a popular title costs a row per song, not
    one per pair."""
    songs = log.groupBy(ARTIST, TRACK).agg(F.count(F.lit(1)).alias("play_count"), F.collect_set(TRACK_ID).alias("ids"))
    songs = saved(songs.select(F.monotonically_increasing_id().alias("song"), "*"), "songs")
    named = songs.where(F.col(ARTIST).isNotNull() & F.col(TRACK).isNotNull())

    spellings = named.select("song", F.lit("name").alias("kind"), fold_name(ARTIST).alias("a"), fold_name(TRACK).alias("t"))
    by_id = named.select("song", F.lit("id").alias("kind"), F.explode("ids").alias("a"), F.lit("").alias("t"))
    marks = saved(spellings.unionByName(by_id), "song-marks")
    first = marks.groupBy("kind", "a", "t").agg(F.min("song").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = marks.join(first, ["kind", "a", "t"]).select("song", "first")
    groups = connected_components(links).withColumnRenamed("node", "song")

    grouped = songs.join(groups, "song", "left").select(
        ARTIST, TRACK, "play_count", F.coalesce("component_id", "song").alias("group")
    )
    # The least of these is the most played song.
    rank = F.struct((-F.col("play_count")).alias("n"), ARTIST, TRACK)
    chosen = grouped.groupBy("group").agg(F.min(rank).alias("chosen"), F.sum("play_count").cast("long").alias("group_plays"))
    return grouped.join(chosen, "group").select(
        ARTIST,
        TRACK,
        "play_count",
        F.col(f"chosen.{ARTIST}").alias("canonical_artist"),
        F.col(f"chosen.{TRACK}").alias("canonical_track"),
        "group_plays",
    )
