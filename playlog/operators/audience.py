"""Reports on the audience as a whole: peaks, and how many listeners stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, utc_date
from playlog.operators.sessions import session_spans, time_bucket
from playlog.schema import PLAYED_ON, SESSION_GAP_US, USER


def peak_concurrent_listeners(plays: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Per UTC day with a play: the most users listening at one instant, and
    the earliest such instant: day, peak_listeners, peak_at.

    A user listens from the first to the last play of a session, both included.
    Session starts add one listener and the instants after their ends take one
    off. Changes are summed per instant, then within each hour, and every hour
    starts from the sum of the hours before it, so no task sees the whole time
    line but as one row per hour."""
    spans = session_spans(plays, gap_us).select(
        F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end")
    )

    def change(at, listeners: int):
        return F.struct(at.cast("long").alias("at"), F.lit(listeners).alias("change"))

    days = F.sequence(time_bucket(F.col("start"), MICROS_PER_DAY), time_bucket(F.col("end"), MICROS_PER_DAY))
    # Who listens over midnight counts from the first instant of the new day.
    midnights = F.transform(days, lambda day: change(day * MICROS_PER_DAY, 0))
    changes = spans.select(F.inline(F.concat(F.array(change(F.col("start"), 1), change(F.col("end") + 1, -1)), midnights)))
    instants = changes.groupBy("at").agg(F.sum("change").alias("change"))
    instants = instants.withColumn("hour", time_bucket(F.col("at"), MICROS_PER_HOUR))

    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("hour").agg(F.sum("change").alias("change"))
    carried = hours.select("hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    levels = instants.select("hour", "at", so_far.alias("level")).join(carried, "hour")
    highest = F.max(F.struct((F.col("carried") + F.col("level")).alias("listeners"), (-F.col("at")).alias("before")))
    peaks = levels.groupBy(time_bucket(F.col("at"), MICROS_PER_DAY).cast("int").alias("day")).agg(highest.alias("peak"))
    # A session that ends with the day's last instant changes the next day's
    # first one, though nobody may listen then.
    return peaks.where("peak.listeners > 0").select(
        F.date_from_unix_date("day").alias("day"),
        F.col("peak.listeners").cast("long").alias("peak_listeners"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
    )


# Times before this day come from clocks that were not set.
FIRST_DAY = "2002-01-01"


def listener_retention(plays: DataFrame, first_day: str = FIRST_DAY) -> DataFrame:
    """For the users who started in each UTC month, how many still play in each
    later month: cohort_month, months_since, cohort_size, active_users,
    retention. Plays before ``first_day`` are left out.

    Plays are first reduced to the months in which a user was active, so a
    user's rows are as few as the months of the log."""
    day = utc_date(PLAYED_ON)
    month = (F.year(day) * 12 + F.month(day) - 1).cast("int")
    since = F.unix_date(F.lit(first_day).cast("date")).cast("long") * MICROS_PER_DAY
    active = plays.where(epoch_micros(PLAYED_ON) >= since).select(USER, month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy(USER))
    counts = (
        active.withColumn("cohort", first)
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # All users of a cohort play in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return counts.select(
        name.alias("cohort_month"), "months_since", size.alias("cohort_size"), "active_users"
    ).withColumn("retention", F.col("active_users") / F.col("cohort_size"))
