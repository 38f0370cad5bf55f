"""Approximate answers with bounded memory and mergeable sketches.

* Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
  the per-task sketches merge exactly, so a hot user or a busy day is reduced
  in every task before the shuffle, and a sketch stored per day can be merged
  across days and sources with ``hll_union_agg``.
* Quantiles of session length use ``percentile_approx``, whose answer is
  always one of the input values, with rank error 1/accuracy.
* Heavy hitters use the DataSketches frequent-items sketch (``approx_top_k``),
  which holds a bounded number of songs and merges across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.columns import utc_date
from playlog.session import checkpoint_dir
from playlog.operators.sessions import session_spans
from playlog.operators.songs import song_play_counts
from playlog.operators.topk import check_n
from playlog.schema import ARTIST, PLAYED_ON, SESSION_GAP_US, TRACK, USER

# log2 of the number of HLL buckets; 2^14 buckets give about 0.8% relative
# standard error, so a 5% bound holds with a wide margin.
HLL_LG_K = 14


def song_key(artist: str = ARTIST, track: str = TRACK) -> Column:
    """An injective text key of a song: the lengths of both names (-1 for
    null) followed by the names, so no two songs share a key."""
    a, t = F.col(artist), F.col(track)
    return F.concat(
        F.coalesce(F.length(a), F.lit(-1)).cast("string"),
        F.lit(":"),
        F.coalesce(F.length(t), F.lit(-1)).cast("string"),
        F.lit(":"),
        F.coalesce(a, F.lit("")),
        F.coalesce(t, F.lit("")),
    )


def _estimate(sketch: Column) -> Column:
    return F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("long")


def approx_distinct_songs_by_user(plays: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of different songs per user."""
    sketches = plays.groupBy(USER).agg(F.hll_sketch_agg(song_key(), lg_k).alias("_sketch"))
    return sketches.select(USER, _estimate(F.col("_sketch")).alias("estimated_songs"))


def daily_listener_sketches(plays: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC day: an HLL sketch of the listeners and the exact play count.
    Sketches of one day from several sources merge with ``hll_union_agg``."""
    timed = plays.where(F.col(PLAYED_ON).isNotNull())
    return timed.groupBy(utc_date(PLAYED_ON).alias("day")).agg(
        F.hll_sketch_agg(USER, lg_k).alias("listeners_sketch"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_daily_active_users(plays: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC day: estimated distinct listeners and exact plays."""
    days = daily_listener_sketches(plays, lg_k)
    return days.select("day", _estimate(F.col("listeners_sketch")).alias("estimated_users"), "plays")


def approx_session_duration_quantiles(
    plays: DataFrame,
    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
    gap_us: int = SESSION_GAP_US,
) -> DataFrame:
    """Per probability p: a session duration at the p-th quantile (rank error
    at most 1/accuracy) and the exact number of sessions."""
    sessions = session_spans(plays, gap_us)
    summary = sessions.agg(
        F.percentile_approx("duration_ms", list(probabilities), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("sessions"),
    )
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    pairs = summary.select(F.arrays_zip(probs.alias("p"), F.col("_q").alias("duration_ms")).alias("_z"), "sessions")
    return pairs.select(F.inline("_z"), "sessions").select(
        F.col("p").cast("double").alias("p"), F.col("duration_ms").cast("long").alias("duration_ms"), "sessions"
    )


def decode_song_key(key: str = "key") -> tuple[Column, Column]:
    """Invert :func:`song_key` into (artist_name, track_name)."""
    parts = F.split(F.col(key), ":", 3)
    artist_len = parts.getItem(0).cast("int")
    track_len = parts.getItem(1).cast("int")
    names = parts.getItem(2)
    artist = F.when(artist_len >= 0, F.substring(names, F.lit(1), artist_len))
    start = F.greatest(artist_len, F.lit(0)) + 1
    track = F.when(track_len >= 0, F.substring(names, start, track_len))
    return artist, track


def approx_popular_songs(plays: DataFrame, n: int, tracked: int | None = None) -> DataFrame:
    """The ``n`` songs with the largest estimated play counts.

    Spark's frequent-items sketch keeps at most ``tracked`` songs per task,
    whatever their number, and the sketches merge. An estimate is never below the
    true count and above it by at most 3.5/``tracked`` of all plays: 0.02% with
    the default of 16,384 (more for a very large ``n``).

    The sketch names only songs that are surely more frequent than its error. If
    these are fewer than ``n``, as when all songs are played about equally often,
    no summary of bounded size can tell the songs apart, and they are counted.
    """
    check_n(n)
    tracked = tracked or min(max(16_384, 4 * n), 1_000_000)
    sketch = plays.select(song_key().alias("key")).agg(F.expr(f"approx_top_k(key, {n}, {tracked})").alias("top"))
    # At most n rows, saved so that looking at their number costs no second pass.
    checkpoint_dir(plays.sparkSession)
    top = sketch.select(F.inline("top")).checkpoint(eager=True)
    if top.count() < n:
        return song_play_counts(plays).orderBy(F.desc("play_count"), ARTIST, TRACK).limit(n).withColumnRenamed("play_count", "estimated_count")
    artist, track = decode_song_key("item")
    return top.select(artist.alias(ARTIST), track.alias(TRACK), F.col("count").alias("estimated_count"))
