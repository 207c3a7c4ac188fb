"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from loanstream.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(result_df, expected):
    """Assert that column names, order and types match, and that rows match including duplicates."""
    actual = result_df.toArrow()
    assert get_column_types(actual) == get_column_types(expected)
    actual_rows = get_sorted_rows(actual)
    expected_rows = get_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(approximately, expected_row))


def get_column_types(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


def get_sorted_rows(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def approximately(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
