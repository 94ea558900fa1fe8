"""Helpers for comparing Spark results against DuckDB."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from techtide.plans.catalog import expand_sql
from techtide.schemas import TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Expand shared SQL fragments and run the query in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(expand_sql(sql)).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(zip(*columns, strict=True), key=sort_key)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
