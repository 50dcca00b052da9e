"""Helpers for comparing Spark results against reference SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.plans.sql import build_statement, prepend_shared_ctes
from footfall.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC."""
    return _sorted_rows(_strip_timezones(df.toArrow()))


def run_named_query(data_dir: str, name: str) -> list[tuple]:
    return _sorted_rows(connect(data_dir).sql(build_statement(name)).to_arrow_table())


def run_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query that may reference the shared CTEs, such as `access_lines`."""
    return _sorted_rows(
        connect(data_dir).sql(prepend_shared_ctes(sql)).to_arrow_table()
    )


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> int:
    return assert_matches_statement(df, data_dir, build_statement(name))


def assert_matches_statement(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual = _strip_timezones(df.toArrow())
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    # Compare timestamps as integers: a window may start before year 1, which Python cannot represent.
    assert_same_rows(
        *[
            _sorted_rows(_cast_timestamps(table, pa.int64()))
            for table in (actual, expected)
        ]
    )
    return len(actual)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted


def _strip_timezones(table: pa.Table) -> pa.Table:
    return _cast_timestamps(table, pa.timestamp("us"))


def _cast_timestamps(table: pa.Table, target_type: pa.DataType) -> pa.Table:
    dtypes = [
        target_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, dtypes)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | list)
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)
