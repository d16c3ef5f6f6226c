"""Helpers to compare a report's rows with the result of its reference SQL query in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ridelake.crosscheck import prepend_shared_ctes

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a query, which may reference the library's shared CTEs, and return its sorted rows."""
    with connect_duckdb(data_dir) as connection:
        return sorted(connection.sql(prepend_shared_ctes(sql)).fetchall())


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars if there is only one column."""
    rows = collect_rows(df.select(*columns))
    return [value for (value,) in rows] if len(columns) == 1 else rows


def list_data_files(directory: str) -> dict[Path, int]:
    """Map each data file under ``directory`` to its modification time."""
    paths = (path for path in Path(directory).rglob("part-*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in sorted(paths)}


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding errors."""
    for one, other in zip(sort_rows(actual), sort_rows(expected)):
        assert one == other or (
            len(one) == len(other) and all(map(_values_match, one, other))
        ), f"{one} != {other}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as the query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        expected_dtypes = [
            (name, _to_spark_type(str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(collect_rows(df), result.fetchall())


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _to_spark_type(dtype: str) -> str:
    return (
        f"array<{_to_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype.lower())
    )
