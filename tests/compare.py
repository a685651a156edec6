"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from txnflow import sql_specs
from txnflow.sources.tables import SCHEMAS


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL spec in DuckDB and return its rows."""
    return run_duckdb_sql(data_dir, sql_specs.load(name)).to_pylist()


def rows_of(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def column(frame: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by `order_by` or, by default, the column itself."""
    return frame.orderBy(*(order_by or [name])).toArrow()[name].to_pylist()


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> None:
    actual = frame.toArrow()
    expected = run_duckdb_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert multiset equality, with a float tolerance for differences in summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        matches = got.keys() == wanted.keys() and all(
            _values_match(got[k], wanted[k]) for k in wanted
        )
        assert matches, f"got {got}\nwanted {wanted}"
    assert len(actual) == len(expected)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-8)
    return actual == expected


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_keys = [
        "" if isinstance(value, float) else f"{value is None}{value}"
        for value in values
    ]
    return exact_keys, [value for value in values if isinstance(value, float)]
