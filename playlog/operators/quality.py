"""Data-quality summaries of the play log and of the scrobble stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.songs import dealt_by_row
from playlog.schema import ARTIST, ARTIST_ID, PLAYED_ON, TRACK, TRACK_ID, USER

# Plays before this instant are implausible for the service.
EARLIEST_PLAUSIBLE = "2002-01-01T00:00:00Z"

QUALITY_CHECKS = (
    "null_played_on",
    "null_artist_name",
    "null_track_name",
    "null_artist_id",
    "null_track_id",
    "repeated_row",
    "before_2002",
)


def play_log_quality_report(log: DataFrame) -> DataFrame:
    """One row per check with the number and share of failing rows.

    Rows are first reduced to groups of identical rows (all six columns, nulls
    equal); every check is then one weighted sum over the groups, so the log is
    read and shuffled once."""
    earliest = F.to_timestamp(F.lit(EARLIEST_PLAUSIBLE), "yyyy-MM-dd'T'HH:mm:ssX")
    groups = dealt_by_row(log).groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_copies"))

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_copies")).otherwise(F.lit(0))), F.lit(0)).cast("long")

    counts = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("_rows"),
        weighted(F.col(PLAYED_ON).isNull()).alias("null_played_on"),
        weighted(F.col(ARTIST).isNull()).alias("null_artist_name"),
        weighted(F.col(TRACK).isNull()).alias("null_track_name"),
        weighted(F.col(ARTIST_ID).isNull()).alias("null_artist_id"),
        weighted(F.col(TRACK_ID).isNull()).alias("null_track_id"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("repeated_row"),
        weighted(F.col(PLAYED_ON) < earliest).alias("before_2002"),
    )
    pairs = ", ".join(f"'{name}', `{name}`" for name in QUALITY_CHECKS)
    rows = counts.selectExpr("_rows", f"stack({len(QUALITY_CHECKS)}, {pairs}) AS (check, rows)")
    share = F.when(F.col("_rows") > 0, F.col("rows") / F.col("_rows")).otherwise(F.lit(0.0))
    return rows.select("check", F.col("rows").cast("long").alias("rows"), share.cast("double").alias("share"))


def late_arrival_report(submissions: DataFrame) -> DataFrame:
    """Per user: submissions (one per event_id at its earliest arrival), those
    more than an hour late, those ahead of their play time, and the largest
    delay in whole seconds rounded down."""
    first = submissions.groupBy("event_id").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.min_by(USER, "arrived_at").alias(USER),
        F.min_by(PLAYED_ON, "arrived_at").alias(PLAYED_ON),
    )
    delay_us = F.unix_micros("arrived_at") - F.unix_micros(PLAYED_ON)
    timed = first.withColumn("_delay_us", delay_us)
    return timed.groupBy(USER).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count(F.when(F.col("_delay_us") > F.lit(3_600_000_000), 1)).alias("late_over_1h"),
        F.count(F.when(F.col("_delay_us") < 0, 1)).alias("ahead"),
        F.floor(F.max("_delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )
