"""Helpers for comparing Spark results against DuckDB reference queries."""

import math
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa

from swipewatch.catalog import JOBS
from tests.building import sort_nulls_first


def _load_reference_sql() -> dict[str, str]:
    modules = {name: f"{job.__module__}_sql" for name, job in JOBS.items()}
    sql_by_job = {
        name: getattr(import_module(module), name.upper(), None)
        for name, module in modules.items()
        if find_spec(module)
    }
    return {name: sql for name, sql in sql_by_job.items() if sql}


# Reference query for each job whose full result can be expressed in SQL.
REFERENCE_SQL = _load_reference_sql()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def fetch_rows(sql: str, data_dir: str) -> list[dict]:
    return run_sql(sql, data_dir).to_pylist(maps_as_pydicts="strict")


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64())
    if pa.types.is_date(column.type):
        return column.cast(pa.int32())
    return column


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sort_nulls_first(
        zip(*(_normalize_column(column).to_pylist() for column in columns_floats_last))
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-9)
    return found == expected


def _assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    assert found.column_names == expected.column_names
    assert [_normalize_column(column).type for column in found] == [
        _normalize_column(column).type for column in expected
    ]
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert found.num_rows == expected.num_rows


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` matches the query's columns, types and rows, ignoring row order."""
    _assert_same_rows(result, run_sql(sql, data_dir))


def assert_matches_sql_columns(result: pa.Table, sql: str, data_dir: str) -> None:
    """Like `assert_matches_sql`, but compare only the columns that the query returns."""
    expected = run_sql(sql, data_dir)
    _assert_same_rows(result.select(expected.column_names), expected)
