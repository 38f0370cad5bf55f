"""DuckDB statements stating what many of the batch queries return.

Each ``<query>.sql`` file is written against views named after the tables
(``play_log``, ``play_lines``, ``play_stream``) and is used by the tests to
check the Spark query of the same name.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).resolve().parent


@cache
def duckdb_statements() -> dict[str, str]:
    """Map of query name to its DuckDB statement text."""
    return {path.stem: path.read_text() for path in sorted(_HERE.glob("*.sql"))}
