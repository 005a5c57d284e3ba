"""Helpers for comparing query results against DuckDB reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _sort_rows_by_exact_columns(table: pa.Table) -> list[tuple]:
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sort_rows_by_exact_columns(actual), _sort_rows_by_exact_columns(expected)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
