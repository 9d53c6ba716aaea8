"""Helpers for comparing a Spark DataFrame with another DataFrame or an equivalent DuckDB query."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldtally.schemas import INPUT_TABLES


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return value.timestamp() if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-8, abs_tol=1e-9)
    return found == expected


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list<{dtype.value_type}>"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(column.name, format_type(column.type)) for column in table.schema]


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query with each Parquet input table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def _assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert _column_types(found) == _column_types(
        expected
    ), f"{found.schema} != {expected.schema}"
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_equal, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows instead of {expected.num_rows}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    _assert_tables_equal(result.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(found: DataFrame, expected: DataFrame) -> None:
    _assert_tables_equal(found.toArrow(), expected.toArrow())


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
