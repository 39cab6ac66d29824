"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.is_file() or any(path.glob("*.parquet")):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
    return connection


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(value: object) -> str:
    if isinstance(value, tuple):
        return "|".join(map(_sort_key, value))
    return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)


def _values_match(left: object, right: object) -> bool:
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return False


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def _assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches a DuckDB query's columns, types and rows, in any row order, with doubles within 1e-9."""
    with connect_duckdb(data_dir) as connection:
        _assert_same_tables(df.toArrow(), pa.table(connection.sql(query)))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    _assert_same_tables(actual.toArrow(), expected.toArrow())


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples in ascending order, nulls first, with timestamps as naive UTC."""
    selected_df = df.select(*columns) if columns else df
    return [
        _normalize_value(row)
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]
