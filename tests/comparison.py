"""Helpers for comparing a job's result with its SQL definition or with expected Python rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from saleday.definitions import prepend_dependencies
from saleday.sources.schemas import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def run_query(data_dir: str, query: str) -> list[tuple]:
    """Run a query and the SQL definitions it depends on over the input tables; return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_dependencies(query)).fetchall()


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type)


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert the rows are equal as multisets. Doubles use a tolerance; other values are exact."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the query result. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        spark_types = [
            _to_spark_type(str(dtype).lower().replace(" ", ""))
            for dtype in expected.types
        ]
        columns = list(zip(expected.columns, spark_types, strict=True))
        assert (
            result_df.dtypes == columns
        ), f"got {result_df.dtypes}, expected {columns}"
        expected_rows = expected.fetchall()
    assert_same_rows(result_df, expected_rows)
    return len(expected_rows)
