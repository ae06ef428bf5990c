"""Helpers for order-insensitive row comparison with floating-point tolerance."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each value of the unique ``key`` column to its row, or to its ``columns`` values if given."""
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows), f"{key} is not unique"
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {
        row[key]: tuple(map(row.__getitem__, columns)) if columns else row
        for row in rows
    }


def query_duckdb(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{table_path.stem}\b", query):
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.sql(
                    f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that both lists contain the same rows, ignoring row and column order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert got.keys() == want.keys(), f"columns differ: {got.keys() ^ want.keys()}"
        mismatches = {
            c: (got[c], want[c])
            for c in got
            if not _values_equal(got[c], want[c], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {want}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_values = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_values, [
        round(value, 7) for value in values if isinstance(value, float)
    ]


def _values_equal(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
