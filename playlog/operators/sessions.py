"""Listening sessions.

Per user, plays in time order; a session starts at the user's first play and
at every play more than ``gap_us`` microseconds after the previous play. A gap
of exactly ``gap_us`` continues the session and a session has no length cap.

Skew-safe sessions
------------------
A plain ``Window.partitionBy(user).orderBy(time)`` sends a user's whole
history to one task, which fails on an account holding a large share of the
log. Plays are therefore shuffled and sorted per (user, time bucket) only:

* :func:`session_spans` splits each bucket's plays into fragments at gaps
  above the limit and chains the fragments along the user's time line, which
  gives the sessions and their numbers. :func:`session_plays` also counts the
  plays in front of each fragment, which gives every play its place in its
  session.
* :func:`number_sessions` labels every play: one summary row per non-empty
  (user, bucket) -- first and last play time and the number of sessions
  opened inside -- decides whether a bucket's first play opens a session and
  turns the per-bucket counts into a running offset.

Windows over per-bucket rows hold, per user, at most a few rows per active
bucket: their size is bounded by the user's active time span, not by the
number of plays. The bucket width only changes how the work is cut, never
the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.columns import duration_ms, epoch_micros, song
from playlog.schema import (
    ARTIST,
    DEFAULT_BUCKET_US,
    PLAY_COLUMNS,
    PLAYED_ON,
    SESSION_GAP_US,
    TRACK,
    USER,
)

_US = "_us"
_BUCKET = "_bucket"

# Stands for a missing user while plays are joined and sorted, so that these
# plays count as one user's.
NO_USER = "\0"


def timed_plays(plays: DataFrame) -> DataFrame:
    """The four play columns of the rows whose play time is known."""
    return plays.select(*PLAY_COLUMNS).where(F.col(PLAYED_ON).isNotNull())


def time_bucket(micros: Column, bucket_us: int) -> Column:
    """The number of the ``bucket_us``-wide time bucket holding an instant,
    counted from the epoch and rounded down, in exact integer arithmetic."""
    width = F.lit(bucket_us).cast("long")
    floored = micros - F.pmod(micros, width)
    return (floored.cast("decimal(20,0)") / width).cast("long")


def keyed_user() -> Column:
    """The user as a value that is never null, see ``NO_USER``."""
    return F.coalesce(F.col(USER), F.lit(NO_USER)).alias(USER)


def named_user() -> Column:
    """The user again as the log has it."""
    return F.nullif(F.col(USER), F.lit(NO_USER)).alias(USER)


def bucketed_plays(plays: DataFrame, bucket_us: int) -> DataFrame:
    """Timed plays with their epoch microseconds and time bucket, and with
    :func:`keyed_user` for the user.

    The explicit not-null filter is the one Spark would infer for a join on
    the bucket; stating it up front gives every branch that starts here the
    same scan, so branches reading the same columns share one shuffle."""
    timed = timed_plays(plays).withColumn(USER, keyed_user()).withColumn(_US, epoch_micros(PLAYED_ON))
    timed = timed.withColumn(_BUCKET, time_bucket(F.col(_US), bucket_us))
    return timed.where(F.col(_BUCKET).isNotNull())


def _check_widths(gaps: Mapping[str, int], bucket_us: int) -> None:
    if bucket_us <= 0:
        raise ValueError("bucket_us must be positive")
    for name, gap in gaps.items():
        if gap < 0:
            raise ValueError(f"gap {name} must not be negative")


def number_sessions(
    plays: DataFrame,
    gaps: Mapping[str, int],
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Add one session-number column per entry of ``gaps`` (column -> gap in
    microseconds) to the timed plays; plays of a user at one instant always
    share a number. All gaps share one sort of the plays."""
    _check_widths(gaps, bucket_us)
    # The play time is shuffled once, as microseconds, and restored at the end.
    timed = bucketed_plays(plays, bucket_us).drop(PLAYED_ON)

    in_bucket = Window.partitionBy(USER, _BUCKET).orderBy(_US)
    prev_us = F.lag(_US).over(in_bucket)
    marked = timed.withColumn("_prev_us", prev_us)
    for name, gap in gaps.items():
        opens = (F.col("_prev_us").isNotNull() & (F.col(_US) - F.col("_prev_us") > F.lit(gap))).cast("long")
        marked = marked.withColumn(f"_open_{name}", opens)
    for name in gaps:
        marked = marked.withColumn(f"_local_{name}", F.sum(f"_open_{name}").over(in_bucket))

    summary = marked.groupBy(USER, _BUCKET).agg(
        F.min(_US).alias("_first_us"),
        F.max(_US).alias("_last_us"),
        *[F.sum(f"_open_{name}").alias(f"_inner_{name}") for name in gaps],
    )
    by_bucket = Window.partitionBy(USER).orderBy(_BUCKET)
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prev_last_us", F.lag("_last_us").over(by_bucket))
    offsets = [USER, _BUCKET]
    for name, gap in gaps.items():
        first_opens = (
            F.col("_prev_last_us").isNull() | (F.col("_first_us") - F.col("_prev_last_us") > F.lit(gap))
        ).cast("long")
        summary = summary.withColumn(f"_first_{name}", first_opens)
        opened = F.col(f"_first_{name}") + F.col(f"_inner_{name}")
        summary = summary.withColumn(f"_opened_{name}", opened)
        summary = summary.withColumn(
            f"_base_{name}",
            F.coalesce(F.sum(f"_opened_{name}").over(before), F.lit(0)) + F.col(f"_first_{name}"),
        )
        offsets.append(f"_base_{name}")

    labelled = marked.join(summary.select(*offsets), [USER, _BUCKET])
    out = labelled
    for name in gaps:
        out = out.withColumn(name, (F.col(f"_base_{name}") + F.col(f"_local_{name}")).cast("long"))
    out = out.withColumn(USER, named_user()).withColumn(PLAYED_ON, F.timestamp_micros(_US))
    return out.select(*PLAY_COLUMNS, *gaps.keys())


def assign_sessions(
    plays: DataFrame,
    gap_us: int = SESSION_GAP_US,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Every timed play with ``session_no``: 1 for the user's first session,
    one more at each new session."""
    return number_sessions(plays, {"session_no": gap_us}, bucket_us)


def session_bounds(labelled: DataFrame, session_col: str = "session_no") -> DataFrame:
    """One row per (user, session): bounds, plays and elapsed milliseconds.

    Min, max and count are partial aggregates, so a long session is reduced
    inside every task before the shuffle."""
    sessions = labelled.groupBy(USER, session_col).agg(
        F.min(PLAYED_ON).alias("session_start"),
        F.max(PLAYED_ON).alias("session_end"),
        F.count(F.lit(1)).alias("play_count"),
    )
    return sessions.withColumn("duration_ms", duration_ms("session_start", "session_end"))


def _fragments(timed: DataFrame, gap_us: int, *order: Column) -> tuple[DataFrame, DataFrame]:
    """Plays with ``_frag``, the number of their fragment in its (user, bucket),
    and ``_row``, their number there; and one row per fragment with the number
    of the session that it belongs to.

    A fragment is a stretch of plays without a gap above the limit. A user has
    few of them in a bucket, so chaining them along the user's time line is
    bounded by the active time span, not by the number of plays."""
    in_bucket = Window.partitionBy(USER, _BUCKET).orderBy(_US, *order)
    prev_us = F.lag(_US).over(in_bucket)
    opens = (prev_us.isNull() | (F.col(_US) - prev_us > F.lit(gap_us))).cast("long")
    marked = timed.withColumn("_opens", opens).withColumn("_row", F.row_number().over(in_bucket))
    marked = marked.withColumn("_frag", F.sum("_opens").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    fragments = marked.groupBy(USER, _BUCKET, "_frag").agg(
        F.min(_US).alias("_first"),
        F.max(_US).alias("_last"),
        F.count(F.lit(1)).alias("_plays"),
        F.min("_row").alias("_first_row"),
    )
    along = Window.partitionBy(USER).orderBy("_first")
    prev_last = F.lag("_last").over(along)
    starts = (prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap_us))).cast("long")
    chained = fragments.withColumn("_starts", starts)
    number = F.sum("_starts").over(along.rowsBetween(Window.unboundedPreceding, 0))
    return marked, chained.withColumn("session_no", number)


def session_spans(
    plays: DataFrame,
    gap_us: int = SESSION_GAP_US,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """One row per session: user_id, session_no, session_start, session_end,
    play_count, duration_ms. A user's sessions are numbered 1, 2, 3 in time
    order.

    The plays are shuffled and sorted once, on (user, bucket), and reduced to
    fragments before anything is done per user."""
    _check_widths({"gap": gap_us}, bucket_us)
    timed = bucketed_plays(plays, bucket_us).select(USER, _BUCKET, _US)
    _, fragments = _fragments(timed, gap_us)
    spans = fragments.groupBy(USER, "session_no").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_plays").cast("long").alias("play_count")
    )
    return spans.select(
        named_user(),
        "session_no",
        F.timestamp_micros("_first").alias("session_start"),
        F.timestamp_micros("_last").alias("session_end"),
        "play_count",
        (F.floor(F.col("_last") / 1000) - F.floor(F.col("_first") / 1000)).cast("long").alias("duration_ms"),
    )


sessionize = session_spans


def session_plays(
    plays: DataFrame,
    gap_us: int = SESSION_GAP_US,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Every timed play with its place in its session: user_id, session_no,
    position, played_on, artist_name, track_name.

    ``position`` counts 1, 2, 3 in time order, plays at one instant by artist
    then track name, nulls first. It is a play's number in its (user, bucket)
    shifted by the plays of the session in earlier buckets, so neither a
    session nor a user has to fit in a task."""
    _check_widths({"gap": gap_us}, bucket_us)
    # Both branches below read these columns and so share one shuffle.
    timed = bucketed_plays(plays, bucket_us).select(USER, _BUCKET, _US, ARTIST, TRACK)
    marked, fragments = _fragments(timed, gap_us, F.col(ARTIST).asc_nulls_first(), F.col(TRACK).asc_nulls_first())
    earlier = Window.partitionBy(USER, "session_no").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_plays").over(earlier), F.lit(0)) - F.col("_first_row") + 1
    placed = fragments.select(USER, _BUCKET, "_frag", "session_no", shift.alias("_shift"))
    return marked.join(placed, [USER, _BUCKET, "_frag"]).select(
        named_user(),
        "session_no",
        (F.col("_row") + F.col("_shift")).cast("long").alias("position"),
        F.timestamp_micros(_US).alias(PLAYED_ON),
        ARTIST,
        TRACK,
    )


def drop_isolated_plays(sessions: DataFrame) -> DataFrame:
    """Only the sessions that span some time; numbering is kept as it is."""
    return sessions.where(F.col("session_end") > F.col("session_start"))


def ordered_tracks(time_col: str | Column = PLAYED_ON) -> Column:
    """Aggregate: the songs of a group in play order, plays at one instant by
    artist then track name with nulls first, repeats kept."""
    keyed = F.struct(
        F.unix_micros(F.col(time_col) if isinstance(time_col, str) else time_col).alias("t"),
        F.col(ARTIST).alias(ARTIST),
        F.col(TRACK).alias(TRACK),
    )
    ordered = F.array_sort(F.collect_list(keyed))
    return F.transform(ordered, lambda e: song(e[ARTIST], e[TRACK]))


def session_tracks(
    plays: DataFrame,
    gap_us: int = SESSION_GAP_US,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """One row per session with its songs in play order: user_id, session_no,
    tracks."""
    labelled = assign_sessions(plays, gap_us, bucket_us)
    return labelled.groupBy(USER, "session_no").agg(ordered_tracks().alias("tracks"))


def sessions_with_tracks(
    plays: DataFrame,
    gap_us: int = SESSION_GAP_US,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Every session with its bounds, plays and ordered songs."""
    labelled = assign_sessions(plays, gap_us, bucket_us)
    sessions = labelled.groupBy(USER, "session_no").agg(
        F.min(PLAYED_ON).alias("session_start"),
        F.max(PLAYED_ON).alias("session_end"),
        F.count(F.lit(1)).alias("play_count"),
        ordered_tracks().alias("tracks"),
    )
    return sessions.withColumn("duration_ms", duration_ms("session_start", "session_end"))


def sessions_by_user(
    plays: DataFrame,
    gap_us: int = SESSION_GAP_US,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """One row per user holding the user's sessions in time order, each with
    its bounds and songs."""
    sessions = sessions_with_tracks(plays, gap_us, bucket_us)
    element = F.struct("session_start", "session_end", "tracks")
    return sessions.groupBy(USER).agg(F.array_sort(F.collect_list(element)).alias("sessions"))


def explode_sessions(nested: DataFrame) -> DataFrame:
    """Undo ``sessions_by_user``: one row per array element, fields as columns.
    A user with an empty or null array gives no row."""
    return nested.select(USER, F.inline("sessions"))


def lookahead_end(
    plays: DataFrame,
    gap_us: int = SESSION_GAP_US,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """For every timed play, the latest play time of the same user in the
    closed range [played_on, played_on + gap] as ``window_end``.

    Each play is also copied, as a look-ahead row only, into the previous
    bucket when it lies within ``gap_us`` of its own bucket's start. Every
    range then fits inside one (user, bucket) partition, so the frame is
    computed without sending a user's history to one task.
    """
    if bucket_us < gap_us:
        raise ValueError("bucket_us must be at least gap_us")
    timed = bucketed_plays(plays, bucket_us)
    own = timed.withColumn("_own", F.lit(True))
    spill = (
        timed.where(F.col(_US) - F.col(_BUCKET) * F.lit(bucket_us) <= F.lit(gap_us))
        .withColumn(_BUCKET, F.col(_BUCKET) - 1)
        .withColumn("_own", F.lit(False))
    )
    ahead = Window.partitionBy(USER, _BUCKET).orderBy(_US).rangeBetween(0, gap_us)
    ends = own.unionByName(spill).withColumn("window_end", F.max(PLAYED_ON).over(ahead))
    return ends.where(F.col("_own")).withColumn(USER, named_user()).select(*PLAY_COLUMNS, "window_end")


FROM_SONG = ("from_artist", "from_track")
TO_SONG = ("to_artist", "to_track")


def song_steps(
    plays: DataFrame,
    gap_us: int = SESSION_GAP_US,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Every step from one play to the next of its session: both songs, and
    ``at_us``, the second play's time in microseconds.

    Two consecutive plays of a user are in one session exactly when their gap
    is within the limit, so no session numbers are needed. Plays that lie within
    ``gap_us`` of their bucket's start are also listed in the previous bucket, so
    that its last play finds the next one there.
    """
    _check_widths({"gap": gap_us}, bucket_us)
    # No step may reach beyond the next bucket.
    bucket_us = max(bucket_us, gap_us)
    timed = bucketed_plays(plays, bucket_us)
    since_start = F.col(_US) - F.col(_BUCKET) * F.lit(bucket_us)
    buckets = F.when(since_start <= F.lit(gap_us), F.array(F.col(_BUCKET), F.col(_BUCKET) - 1)).otherwise(F.array(_BUCKET))
    listed = timed.select(USER, ARTIST, TRACK, _US, F.explode(buckets).alias(_BUCKET))
    order = (F.col(_US), F.col(ARTIST).asc_nulls_first(), F.col(TRACK).asc_nulls_first())
    in_bucket = Window.partitionBy(USER, _BUCKET).orderBy(*order)
    followed = (
        listed.withColumn("to_artist", F.lead(ARTIST).over(in_bucket))
        .withColumn("to_track", F.lead(TRACK).over(in_bucket))
        .withColumn("at_us", F.lead(_US).over(in_bucket))
    )
    steps = followed.where((since_start < F.lit(bucket_us)) & (F.col("at_us") - F.col(_US) <= F.lit(gap_us)))
    # Renamed only here, or the songs would be shuffled under both names.
    return steps.select(F.col(ARTIST).alias("from_artist"), F.col(TRACK).alias("from_track"), *TO_SONG, "at_us")


def song_transitions(
    plays: DataFrame,
    gap_us: int = SESSION_GAP_US,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Counts of consecutive song pairs inside sessions."""
    return song_steps(plays, gap_us, bucket_us).groupBy(*FROM_SONG, *TO_SONG).agg(F.count(F.lit(1)).alias("transitions"))


SESSION_TABLE_COLUMNS = ("user_id", "session_start", "session_end", "play_count", "duration_ms")


def session_table(plays: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Sessions keyed by (user_id, session_start): bounds, plays, duration."""
    return session_spans(plays, gap_us).select(*SESSION_TABLE_COLUMNS)


def merge_sessions(
    sessions: DataFrame,
    plays: DataFrame,
    gap_us: int = SESSION_GAP_US,
    bucket_us: int = 86_400_000_000,
) -> DataFrame:
    """Fold new timed plays into a session table, as if all plays had been
    sessionized together: a new play may extend a session, start one or join
    several into one.

    The new plays are first reduced to their own sessions by
    :func:`session_spans`. Only old sessions within ``gap_us`` of a new
    span can change; they are found with an equi-join on (user, day bucket),
    each side listed under every day its reach touches, followed by the exact
    overlap test. The touched sessions and the new spans are merged as
    intervals per user, so that window holds a few rows per user and batch;
    untouched sessions are carried over unchanged.
    """
    new = session_spans(plays, gap_us).select(
        USER,
        F.unix_micros("session_start").alias("_start"),
        F.unix_micros("session_end").alias("_end"),
        F.col("play_count").alias("_plays"),
    )
    # Plays without a user are one listener's, so users are compared null-safely.
    same_user = F.col(USER).eqNullSafe(F.col("_user"))
    users = new.select(F.col(USER).alias("_user")).distinct()
    candidates = sessions.join(users, same_user, "left_semi").select(
        USER,
        "session_start",
        (F.unix_micros("session_start") - F.lit(gap_us)).alias("_lo"),
        (F.unix_micros("session_end") + F.lit(gap_us)).alias("_hi"),
    )

    def days(lo: str, hi: str) -> Column:
        return F.explode(F.sequence(time_bucket(F.col(lo), bucket_us), time_bucket(F.col(hi), bucket_us)))

    reach = candidates.withColumn(_BUCKET, days("_lo", "_hi"))
    spread = new.select(F.col(USER).alias("_user"), "_start", "_end").withColumn("_day", days("_start", "_end"))
    touched = (
        reach.join(spread, same_user & (F.col(_BUCKET) == F.col("_day")))
        .where((F.col("_start") <= F.col("_hi")) & (F.col("_end") >= F.col("_lo")))
        .select("_user", F.col("session_start").alias("_touched"))
        .distinct()
    )
    is_touched = same_user & (F.col("session_start") == F.col("_touched"))
    kept = sessions.join(touched, is_touched, "left_anti")
    changed = sessions.join(touched, is_touched, "left_semi")

    intervals = changed.select(
        USER,
        F.unix_micros("session_start").alias("_start"),
        F.unix_micros("session_end").alias("_end"),
        F.col("play_count").cast("long").alias("_plays"),
    ).unionByName(new)
    order = Window.partitionBy(USER).orderBy("_start", "_end")
    reach_before = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "_opens", (reach_before.isNull() | (F.col("_start") - reach_before > F.lit(gap_us))).cast("long")
    )
    grouped = flagged.withColumn("_group", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = grouped.groupBy(USER, "_group").agg(
        F.timestamp_micros(F.min("_start")).alias("session_start"),
        F.timestamp_micros(F.max("_end")).alias("session_end"),
        F.sum("_plays").cast("long").alias("play_count"),
    )
    merged = merged.withColumn("duration_ms", duration_ms("session_start", "session_end"))
    return kept.select(*SESSION_TABLE_COLUMNS).unionByName(merged.select(*SESSION_TABLE_COLUMNS))


def artist_transitions(
    plays: DataFrame,
    gap_us: int = SESSION_GAP_US,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """How often one artist's song is followed by another artist's (or the
    same artist's) song inside a session: from_artist, to_artist,
    transitions."""
    songs = song_transitions(plays, gap_us, bucket_us)
    return songs.groupBy("from_artist", "to_artist").agg(F.sum("transitions").cast("long").alias("transitions"))
