"""Landing of raw log files: validated plays and rejected lines in one table,
per-file counts as the job's answer.

Each load writes its own ``load=N`` folder, whatever number of files it takes,
in a single pass over the lines; valid and rejected lines lie apart below it. A
file's rows are those of its newest load. So loading a file again replaces its
plays and its rejects, and a load that failed counts for nothing: Spark moves
its files into place only when it succeeds.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.schema import ARTIST, PLAYED_ON, TRACK, USER
from playlog.session import scratch_path
from playlog.sources import lines as raw
from playlog.sources.tables import read_play_lines

LOADED_SCHEMA = (
    f"{raw.LINE_ID} long, {raw.FILE_NAME} string, {USER} string, {PLAYED_ON} timestamp, {ARTIST} string, "
    f"{TRACK} string, {raw.LINE} string, reason string, accepted boolean"
)


def load_play_log(lines: DataFrame, table_path: str) -> DataFrame:
    """Load raw lines (line_id, file_name, line) and return, per file, the
    number of lines, accepted plays and rejected lines."""
    accepted = F.col("reason").isNull()
    fields = {USER: F.get("_fields", F.lit(0)), PLAYED_ON: F.col(PLAYED_ON), ARTIST: F.get("_fields", F.lit(3)), TRACK: F.get("_fields", F.lit(5))}
    rows = raw.classify_lines(lines).select(
        raw.LINE_ID,
        raw.FILE_NAME,
        *[F.when(accepted, value).alias(name) for name, value in fields.items()],
        F.when(~accepted, F.col(raw.LINE)).alias(raw.LINE),
        "reason",
        accepted.alias("accepted"),
    )
    folder = f"{table_path}/load={time.time_ns()}"
    rows.write.partitionBy("accepted").parquet(folder)
    written = lines.sparkSession.read.schema(LOADED_SCHEMA).parquet(folder)
    return written.groupBy(raw.FILE_NAME).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
    )


def _newest(spark: SparkSession, table_path: str, accepted: bool) -> DataFrame:
    table = spark.read.schema(f"{LOADED_SCHEMA}, load long").parquet(table_path)
    newest = table.groupBy(F.col(raw.FILE_NAME).alias("_file")).agg(F.max("load").alias("_load"))
    same = F.col(raw.FILE_NAME).eqNullSafe(F.col("_file")) & (F.col("load") == F.col("_load"))
    return table.where(F.col("accepted") == accepted).join(newest, same, "left_semi")


def read_loaded_plays(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed plays written by :func:`load_play_log`."""
    return _newest(spark, table_path, True).select(raw.LINE_ID, raw.FILE_NAME, USER, PLAYED_ON, ARTIST, TRACK)


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The rejected lines written by :func:`load_play_log`, with the reason."""
    return _newest(spark, table_path, False).select(raw.LINE_ID, raw.FILE_NAME, raw.LINE, "reason")


def load_play_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the ``play_lines`` table into a fresh table below the shared
    checkpoint folder and return the per-file counts."""
    return load_play_log(read_play_lines(spark, tables_dir), scratch_path(spark, "load_play_log"))
