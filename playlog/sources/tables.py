"""Readers for the stored tables: the typed play log, landed log lines and the
scrobble stream.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. Every reader binds the table to its fixed schema by name,
so extra columns are pruned at the scan and a missing or retyped column fails
early instead of shifting data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.schema import PLAY_LINES_SCHEMA, PLAY_LOG_SCHEMA, PLAY_STREAM_SCHEMA

__all__ = [
    "PLAY_LINES_SCHEMA",
    "PLAY_LOG_SCHEMA",
    "PLAY_STREAM_SCHEMA",
    "conform",
    "read_play_lines",
    "read_play_log",
    "read_play_stream",
    "table_path",
]

PLAY_LOG = "play_log"
PLAY_LINES = "play_lines"
PLAY_STREAM = "play_stream"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: columns by name, in schema order, cast."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed play log with its six columns in file order."""
    return conform(spark.read.parquet(table_path(tables_dir, PLAY_LOG)), PLAY_LOG_SCHEMA)


def read_play_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed lines: line_id, file_name, line."""
    return conform(spark.read.parquet(table_path(tables_dir, PLAY_LINES)), PLAY_LINES_SCHEMA)


def read_play_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrobble submissions as a batch table, in no particular order."""
    return conform(spark.read.parquet(table_path(tables_dir, PLAY_STREAM)), PLAY_STREAM_SCHEMA)
