"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Times are rendered and bucketed in UTC whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlog.schema import ARTIST, PLAYED_ON, TRACK

# A valid log time: yyyy-MM-ddTHH:mm:ss followed by Z, +HH/-HH or +HHMM/-HHMM
# and nothing else.
LOG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)$"
LOG_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def song(artist: str | Column = ARTIST, track: str | Column = TRACK) -> Column:
    """The song of a play as a struct, the unit every song operator compares."""
    return F.struct(col(artist).alias(ARTIST), col(track).alias(TRACK))


def parse_log_time(text: str | Column) -> Column:
    """Strictly parse a log time field into a UTC instant, or null.

    The calendar must be real (no February 30, hour 25 or second 60), the zone
    must be Z, +HH or +HHMM, and nothing may follow it.
    """
    text = col(text)
    return F.when(
        text.rlike(LOG_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)),
    )


def epoch_micros(ts: str | Column = PLAYED_ON) -> Column:
    return F.unix_micros(col(ts))


def epoch_millis(ts: str | Column) -> Column:
    """Milliseconds since the epoch, rounded down like Spark's unix_millis."""
    return F.unix_millis(col(ts))


def duration_ms(start: str | Column, end: str | Column) -> Column:
    return epoch_millis(end) - epoch_millis(start)


def utc_date(ts: str | Column = PLAYED_ON) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column = PLAYED_ON) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return F.floor(F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_month(ts: str | Column = PLAYED_ON) -> Column:
    """The UTC year and month as yyyy-MM."""
    return F.substring(utc_date(ts).cast("string"), 1, 7)


def utc_week_start(ts: str | Column = PLAYED_ON) -> Column:
    """The Monday starting the ISO week of an instant's UTC date."""
    day = utc_date(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def _utc_clock(ts: str | Column) -> tuple[Column, Column]:
    """UTC time of day as HH:mm:ss text, and the microseconds of the second."""
    us = epoch_micros(ts)
    of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    hours = F.floor(of_day / F.lit(MICROS_PER_HOUR))
    minutes = F.pmod(F.floor(of_day / F.lit(60_000_000)), F.lit(60))
    seconds = F.pmod(F.floor(of_day / F.lit(1_000_000)), F.lit(60))
    clock = F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0") for part in (hours, minutes, seconds)])
    return clock, F.pmod(us, F.lit(1_000_000))


def iso_millis_text(ts: str | Column) -> Column:
    """UTC time like 2009-05-04T13:42:11.000Z, as the CSV export writes it.
    Built from the epoch value, so the session time zone plays no part."""
    clock, micros = _utc_clock(ts)
    millis = F.lpad(F.floor(micros / F.lit(1000)).cast("string"), 3, "0")
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), clock, F.lit("."), millis, F.lit("Z"))


def plain_timestamp_text(ts: str | Column) -> Column:
    """UTC time like 2009-05-04 13:32:44.0: the fraction of a second without
    trailing zeros but with at least one digit, as the text export writes it."""
    clock, micros = _utc_clock(ts)
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), r"(\d*?[0-9])0+$", "$1")
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), clock, F.lit("."), fraction)


def render_tracks(tracks: str | Column) -> Column:
    """Render an array of (artist_name, track_name) as ([a1,t1], [a2,t2]).

    No space inside a pair, ', ' between pairs, nothing escaped and a null name
    written as null.
    """
    pairs = F.transform(
        col(tracks),
        lambda t: F.concat(
            F.lit("["),
            F.coalesce(t[ARTIST], F.lit("null")),
            F.lit(","),
            F.coalesce(t[TRACK], F.lit("null")),
            F.lit("]"),
        ),
    )
    return F.concat(F.lit("("), F.array_join(pairs, ", "), F.lit(")"))


def null_safe_text(c: str | Column) -> Column:
    """A value as text, with null written as nothing."""
    return F.coalesce(col(c).cast("string"), F.lit(""))
