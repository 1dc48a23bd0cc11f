"""Helpers for comparing query results with expected rows, ignoring row order and using a float tolerance."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from switchback.schemas import INPUT_TABLES


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps converted to naive UTC."""
    return [normalize_timestamps(row) for row in df.toArrow().to_pylist()]


def run_duckdb_query(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the input tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return [
            normalize_timestamps(row)
            for row in connection.sql(sql).to_arrow_table().to_pylist()
        ]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return run_duckdb_query(f"SELECT * FROM {table_name}", data_dir)


def normalize_timestamps(row: dict) -> dict:
    tz_aware = {
        name: value
        for name, value in row.items()
        if isinstance(value, datetime) and value.tzinfo
    }
    return {
        **row,
        **{
            name: timestamp.astimezone(timezone.utc).replace(tzinfo=None)
            for name, timestamp in tz_aware.items()
        },
    }


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column as a list, sorted by the `order_by` columns if given."""
    return [
        row[column] for row in collect_rows(df.orderBy(*order_by) if order_by else df)
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same columns and rows. Column order matters; row order does not."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, other in zip(actual_rows, expected_rows):
        assert list(row) == list(other), f"columns {list(row)}, expected {list(other)}"
        assert all(
            _values_match(row[name], other[name]) for name in row
        ), f"\n   found {row}\nexpected {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _row_sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row.values() if isinstance(value, float)]


def _values_match(value, other) -> bool:
    if isinstance(value, list) and isinstance(other, list):
        return len(value) == len(other) and all(map(_values_match, value, other))
    if isinstance(value, float) and isinstance(other, (float, int)):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-7)
    return value == other


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    """Select the given columns from each row, in the order listed."""
    return [{name: row[name] for name in columns} for row in rows]
