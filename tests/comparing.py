"""Compare Spark results with DuckDB reference queries over the same landing tables."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

TOLERANCE = 1e-9


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``actual`` matches the query result on its columns, ignoring row order."""
    relation = connection.sql(sql)
    expected = sorted(relation.fetchall(), key=_sort_key)
    values = (
        [_normalize_value(value) for value in actual[name].to_pylist()]
        for name in relation.columns
    )
    rows = sorted(zip(*values), key=_sort_key)
    assert len(rows) == len(expected), f"{len(rows)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(rows, expected):
        mismatches = {
            name: pair
            for name, pair in zip(relation.columns, zip(actual_row, expected_row))
            if not _values_match(name, *pair)
        }
        assert not mismatches, f"{mismatches} in the row that starts {actual_row[:3]}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float | list)]


def _values_match(column: str, actual, expected) -> bool:
    if isinstance(actual, list):
        pairs = zip(actual, expected, strict=True)
        return all(_values_match(column, *pair) for pair in pairs)
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return type(actual) is type(expected) and actual == expected
    if column == "lon":
        return abs((actual - expected + 180) % 360 - 180) < TOLERANCE
    return math.isclose(actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
