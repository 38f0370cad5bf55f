"""Writers: headerless CSV and plain comma-joined text.

Both render every row to one text line with built-in expressions and write it
with Spark's text writer, which produces one part file per task and refuses
an existing output folder (``errorifexists``), so nothing is overwritten.

CSV lines read back to the same rows with :func:`read_csv_lines`. Plain text
lines follow the text flavour of the jobs: nothing quoted or escaped, which
cannot be parsed back once a value holds a comma.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions.columns import iso_millis_text, plain_timestamp_text

# Characters that force a CSV value into double quotes.
CSV_SPECIAL = r'[,"\\\r\n]'


def _csv_value(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.TimestampType):
        return F.coalesce(iso_millis_text(c), F.lit(""))
    text = c.cast("string")
    needs_quotes = text.rlike(CSV_SPECIAL) | text.startswith(" ") | text.endswith(" ") | (text == "")
    escaped = F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), '"', r'\\"')
    quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_lines(df: DataFrame) -> DataFrame:
    """One CSV line per row, columns in order, in column ``line``.

    A null is written as nothing and an empty string as "". A value holding a
    comma, double quote, backslash, carriage return or line feed, or starting
    or ending with a space, is wrapped in double quotes with each inner quote
    and backslash preceded by a backslash. Times are UTC like
    2009-05-04T13:42:11.000Z.
    """
    values = [_csv_value(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *values).alias("line"))


def _text_value(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.TimestampType):
        return F.coalesce(plain_timestamp_text(c), F.lit(""))
    return F.coalesce(c.cast("string"), F.lit(""))


def text_lines(df: DataFrame) -> DataFrame:
    """One plain line per row: values joined by single commas, nothing quoted,
    a null written as nothing in its place, times like 2009-05-04 13:32:44.0."""
    values = [_text_value(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *values).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column frame of lines as text part files to a new folder."""
    lines.write.mode("errorifexists").text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV part files to a new folder."""
    write_lines(csv_lines(df), path)


def write_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as plain comma-joined text part files to a new folder."""
    write_lines(text_lines(df), path)


def read_csv_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_csv` back into typed rows: an
    unquoted empty field is null and a quoted empty field the empty string.
    (The null marker is set to a NUL character, which names never hold.)"""
    return (
        spark.read.schema(schema)
        .option("nullValue", "\u0000")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", "\\")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .option("timeZone", "UTC")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
