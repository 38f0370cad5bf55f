"""Exports: CSV lines read back to the very rows written, nulls, empty
strings, spaces, commas, quotes and backslashes included; text lines keep
every value in place, unquoted."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import assert_same_rows, rows_of_spark

from playlog.schema import PLAY_LOG_SCHEMA
from playlog.sources import sinks
from playlog.sources.tables import read_play_log

UTC = dt.timezone.utc

# Made-up rows with every character the CSV rules treat specially.
ODD_ROWS = [
    ("u1", dt.datetime(2009, 5, 4, 13, 42, 11, tzinfo=UTC), None, "A, B", "", 'say "hi"'),
    ("u2", None, "id", " lead", "trail ", "back\\slash"),
    ("u3", dt.datetime(1970, 1, 1, tzinfo=UTC), "", "line\nfeed", "cr\rreturn", "plain"),
    (None, None, None, None, None, None),
]


@pytest.mark.parametrize("source", ["rows", "sf0.01", "odd"])
def test_csv_round_trip(spark, tables, tmp_path, source):
    if source == "rows":
        df = spark.createDataFrame(ODD_ROWS, PLAY_LOG_SCHEMA)
    elif source in tables:
        df = read_play_log(spark, tables[source])
    else:
        pytest.skip("no such tables")
    out = str(tmp_path / "csv")
    sinks.write_csv(df, out)
    back = sinks.read_csv_lines(spark, out, PLAY_LOG_SCHEMA)
    assert_same_rows(rows_of_spark(back), rows_of_spark(df))


def test_csv_and_text_lines(spark):
    df = spark.createDataFrame(ODD_ROWS[:2], PLAY_LOG_SCHEMA)
    csv = [r["line"] for r in sinks.csv_lines(df).collect()]
    assert csv[0] == 'u1,2009-05-04T13:42:11.000Z,,"A, B","","say \\"hi\\""'
    assert csv[1] == 'u2,,id," lead","trail ","back\\\\slash"'
    text = [r["line"] for r in sinks.text_lines(df).collect()]
    assert text[0] == 'u1,2009-05-04 13:42:11.0,,A, B,,say "hi"'
    assert text[1] == "u2,,id, lead,trail ,back\\slash"


def test_writers_refuse_existing_folder(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS[:1], PLAY_LOG_SCHEMA)
    out = tmp_path / "exists"
    out.mkdir()
    with pytest.raises(Exception):
        sinks.write_text(df, str(out))
    assert list(out.iterdir()) == []
