"""Helpers for comparing job output with a DuckDB reference query on the same tables."""

import math
from pathlib import Path

import duckdb


def connect(data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'")
    return connection


def _sort_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [repr(cell) for cell in row if not isinstance(cell, float)],
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
