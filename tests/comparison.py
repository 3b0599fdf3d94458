"""Test helpers for comparing DataFrames with each other and with DuckDB query results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: Path | str, unstated: tuple[str, ...] = ()
) -> None:
    """Assert that `df` has the same columns, types and rows as the query result, ignoring the `unstated` columns."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(query)
        expected_types = {
            column: SPARK_TYPES[str(dtype)]
            for column, dtype in zip(result.columns, result.types)
        }
        expected_rows = result.fetchall()
    assert {
        column: dtype for column, dtype in df.dtypes if column not in unstated
    } == expected_types
    assert_same_rows(
        [tuple(row[column] for column in expected_types) for row in df.collect()],
        expected_rows,
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error doesn't affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)
