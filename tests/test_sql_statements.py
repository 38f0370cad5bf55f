"""Each query with a DuckDB statement returns exactly what DuckDB
returns for that statement over the same tables."""

from __future__ import annotations

import pytest
from frames import assert_same_rows, rows_of_duckdb, rows_of_spark

from playlog.plans import batch
from playlog.plans.sql import duckdb_statements

NAMES = sorted(duckdb_statements())


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_its_statement(spark, tables, name, table_set):
    if table_set not in tables:
        pytest.skip(f"no {table_set} tables")
    folder = tables[table_set]
    df = getattr(batch, name)(spark, folder)
    columns, expected = rows_of_duckdb(duckdb_statements()[name], folder)
    assert df.columns == columns
    assert_same_rows(rows_of_spark(df), expected)
