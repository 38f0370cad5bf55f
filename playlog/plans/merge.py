"""The long-term play log as a table that takes newly arrived scrobbles.

The table is a folder of parts: the log it started from and what each merge
added. A part counts once Spark has committed it, so a merge that failed adds
nothing, and merging the same submissions again finds all their plays in the
table. One merge may run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.schema import ARTIST, ARTIST_ID, LOG_COLUMNS, PLAY_LOG_SCHEMA, PLAYED_ON, TRACK, TRACK_ID, USER
from playlog.streaming import tables

PLAY = (USER, PLAYED_ON, ARTIST, TRACK)


def missing_plays(log: DataFrame, submissions: DataFrame) -> DataFrame:
    """Plays among ``submissions`` that ``log`` lacks, one row each.

    A play is its user, second, artist and track, compared exactly, nulls
    included. Its IDs come from the submission that arrived first, then has the
    smallest event_id. The log is read for the submissions' time span only."""
    second = F.date_trunc("second", PLAYED_ON).alias(PLAYED_ON)
    first = F.min_by(F.struct(ARTIST_ID, TRACK_ID), F.struct("arrived_at", "event_id")).alias("ids")
    streamed = submissions.groupBy(USER, second, ARTIST, TRACK).agg(first)
    lo, hi = streamed.agg(F.min(PLAYED_ON), F.max(PLAYED_ON)).first()
    held = log.where(F.col(PLAYED_ON).isNull() | F.col(PLAYED_ON).between(F.lit(lo), F.lit(hi))).alias("log")
    new = streamed.alias("new")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"log.{c}")) for c in PLAY]
    added = new.join(held, same, "left_anti")
    return added.select(USER, PLAYED_ON, f"ids.{ARTIST_ID}", ARTIST, f"ids.{TRACK_ID}", TRACK)


def create_play_table(log: DataFrame, path: str) -> None:
    """Start a table from a log; an existing table is left as it is."""
    if not tables.committed_versions(log.sparkSession, path):
        tables.write_snapshot(log.select(*LOG_COLUMNS), path, 0)


def read_play_table(spark: SparkSession, path: str) -> DataFrame:
    """All plays of the table."""
    parts = tables.committed_versions(spark, path)
    if not parts:
        raise FileNotFoundError(path)
    return spark.read.schema(PLAY_LOG_SCHEMA).parquet(*[tables.version_path(path, part) for part in parts])


def merge_submissions(spark: SparkSession, path: str, submissions: DataFrame) -> None:
    """Add the plays of ``submissions`` that the table lacks."""
    part = tables.committed_versions(spark, path)[-1] + 1
    tables.write_snapshot(missing_plays(read_play_table(spark, path), submissions), path, part)
