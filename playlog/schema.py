"""Schemas, column names and fixed parameters shared by every job.

A play is one user hearing one song at one instant. A song is the pair
(artist_name, track_name), compared exactly: case, white space, Unicode form
and nulls all matter. The artist and track IDs never identify a song.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER = "user_id"
PLAYED_ON = "played_on"
ARTIST_ID = "artist_id"
ARTIST = "artist_name"
TRACK_ID = "track_id"
TRACK = "track_name"

SONG = (ARTIST, TRACK)

# The six columns of the play log, in file order.
LOG_COLUMNS = (USER, PLAYED_ON, ARTIST_ID, ARTIST, TRACK_ID, TRACK)

# The four columns every play-level operator works on.
PLAY_COLUMNS = (USER, PLAYED_ON, ARTIST, TRACK)

PLAY_LOG_SCHEMA = T.StructType(
    [
        T.StructField(USER, T.StringType(), True),
        T.StructField(PLAYED_ON, T.TimestampType(), True),
        T.StructField(ARTIST_ID, T.StringType(), True),
        T.StructField(ARTIST, T.StringType(), True),
        T.StructField(TRACK_ID, T.StringType(), True),
        T.StructField(TRACK, T.StringType(), True),
    ]
)

PLAY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

PLAY_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField(USER, T.StringType(), True),
        T.StructField(PLAYED_ON, T.TimestampType(), True),
        T.StructField(ARTIST_ID, T.StringType(), True),
        T.StructField(ARTIST, T.StringType(), True),
        T.StructField(TRACK_ID, T.StringType(), True),
        T.StructField(TRACK, T.StringType(), True),
    ]
)

SONG_STRUCT = T.StructType(
    [
        T.StructField(ARTIST, T.StringType(), True),
        T.StructField(TRACK, T.StringType(), True),
    ]
)

# A session continues while the gap to the previous play is at most twenty
# minutes, inclusive; expressed in microseconds, the precision of TIMESTAMP.
SESSION_GAP_US = 20 * 60 * 1_000_000

# Plays are cut into per-user time buckets of this width before sessions are
# stitched together, so that no single task ever holds a whole user history.
DEFAULT_BUCKET_US = 60 * 60 * 1_000_000

# Default result sizes of the ranking jobs.
DEFAULT_TOP_SONGS = 100
DEFAULT_TOP_SESSIONS = 10
