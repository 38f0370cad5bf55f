"""Time-dependent queries give UTC answers whatever the session time zone,
including across a daylight-saving gap."""

from __future__ import annotations

import pytest
from frames import assert_same_rows, rows_of_duckdb, rows_of_spark

from playlog.plans import batch
from playlog.plans.sql import duckdb_statements

NAMES = ["sink_csv", "sink_text", "daily_play_counts", "hourly_listening_profile", "monthly_top_songs", "weekly_session_report"]


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", NAMES)
def test_answers_are_utc_in_any_session_zone(new_york, tables, name):
    folder = tables["sf0.01"]
    df = getattr(batch, name)(new_york, folder)
    columns, expected = rows_of_duckdb(duckdb_statements()[name], folder)
    assert df.columns == columns
    assert_same_rows(rows_of_spark(df), expected)
