"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over views of the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, comparing floats with a small tolerance and all other values exactly."""
    actual_rows = rows_of(actual)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} against {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the result of the DuckDB query."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert_rows(actual_table, rows_of(expected_table), ordered)


def assert_within_rank_error(
    estimate: float, values: Iterable[float], p: float, error: float = 0.001
) -> None:
    sorted_values = sorted(values)
    min_rank = math.floor((p - error) * len(sorted_values))
    max_rank = math.ceil((p + error) * len(sorted_values)) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, len(sorted_values)) - 1]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]
