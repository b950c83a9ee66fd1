"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == [
            (name, _to_spark_type(str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-10,
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats are compared with relative ``tolerance``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row!r} where {expected_row!r} was expected"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows where {len(expected)} were expected"


def _to_spark_type(name: str) -> str:
    return (
        f"array<{_to_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else _SPARK_TYPES.get(name, name.lower())
    )


def _row_sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [f"{value:.6e}" if isinstance(value, float) else "" for value in row]
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-14) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
