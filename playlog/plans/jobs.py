"""File-to-file jobs: read a play log, answer one question, write the answer.

Each job comes in two flavours that differ only at the edges:

* the typed flavour reads the log with the fixed six-column schema -- a
  Parquet table, or headerless TSV files read permissively -- and writes
  headerless CSV part files;
* the validated flavour reads raw TSV lines through validating ingest,
  silently leaving out malformed lines, and writes plain comma-joined text.

Every writer refuses an existing output folder, so a job never overwrites a
previous answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import ranking, songs
from playlog.schema import DEFAULT_TOP_SESSIONS, DEFAULT_TOP_SONGS
from playlog.session import checkpoint_dir
from playlog.sources import lines as raw
from playlog.sources.sinks import write_csv, write_text
from playlog.sources.tables import PLAY_LOG_SCHEMA, conform
from playlog.streaming.tables import path_exists


def read_typed_log(spark: SparkSession, path: str, input_format: str = "tsv") -> DataFrame:
    """The six-column log from headerless TSV files (permissive) or Parquet."""
    if input_format == "parquet":
        return conform(spark.read.parquet(path), PLAY_LOG_SCHEMA)
    if input_format == "tsv":
        lines = spark.read.text(path).withColumnRenamed("value", raw.LINE)
        return raw.scan_tsv(lines, keep=())
    raise ValueError(f"unknown input format {input_format!r}")


def read_validated_plays(spark: SparkSession, path: str) -> DataFrame:
    """Valid plays (user_id, played_on, artist_name, track_name) of raw TSV files."""
    lines = spark.read.text(path).withColumnRenamed("value", raw.LINE)
    return raw.scan_tsv_validated(lines, keep=())


def write_answer(answer: DataFrame, output_path: str, write: Callable[[DataFrame, str], None]) -> DataFrame:
    """Write ``answer`` to the new folder ``output_path`` and return the rows
    written. They are computed once and saved in the shared checkpoint folder.
    An existing output folder is refused before anything runs."""
    spark = answer.sparkSession
    if path_exists(spark, output_path):
        raise FileExistsError(output_path)
    checkpoint_dir(spark)
    saved = answer.checkpoint()
    write(saved, output_path)
    return saved


def _run(result: DataFrame, output_path: str, validated: bool) -> DataFrame:
    return write_answer(result, output_path, write_text if validated else write_csv)


def _plays(spark: SparkSession, input_path: str, validated: bool, input_format: str) -> DataFrame:
    if validated:
        return read_validated_plays(spark, input_path)
    return read_typed_log(spark, input_path, input_format)


def distinct_songs_by_user_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    validated: bool = False,
    input_format: str = "tsv",
) -> DataFrame:
    """Write user_id,distinct_songs for every user."""
    result = songs.distinct_songs_by_user(_plays(spark, input_path, validated, input_format))
    return _run(result, output_path, validated)


def popular_songs_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    n: int = DEFAULT_TOP_SONGS,
    validated: bool = False,
    input_format: str = "tsv",
) -> DataFrame:
    """Write artist_name,track_name,play_count for the ``n`` most played songs."""
    result = songs.popular_songs(_plays(spark, input_path, validated, input_format), n)
    return _run(result, output_path, validated)


def longest_sessions_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    n: int = DEFAULT_TOP_SESSIONS,
    validated: bool = False,
    input_format: str = "tsv",
    spanning_only: bool = False,
) -> DataFrame:
    """Write user_id,session_start,session_end,tracks for the ``n`` longest
    sessions; with ``spanning_only`` sessions of one instant are left out."""
    plays = _plays(spark, input_path, validated, input_format)
    if spanning_only:
        result = ranking.longest_spanning_sessions(plays, n)
    else:
        result = ranking.longest_sessions(plays, n)
    return _run(result, output_path, validated)
