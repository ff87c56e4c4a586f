"""Comparing a job's result with what its plain SQL gives in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Scores are rounded to six decimals, where the two engines may fall on either side of a half.
ABSOLUTE_TOLERANCE = 1.1e-6
RELATIVE_TOLERANCE = 1e-9


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process database with each table of a folder as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """The result has the columns and the rows that the SQL gives."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def assert_same_rows(actual: Iterable | DataFrame, expected: Iterable) -> None:
    """Both hold the same rows equally often, in any order, with floats compared approximately."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    different = [
        pair for pair in zip(actual, expected, strict=False) if not _is_close(*pair)
    ]
    assert (
        not different
    ), f"{len(different)} rows differ; (actual, expected): {different[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    exact = [
        repr(_normalize_decimal(value)) for value in row if not isinstance(value, float)
    ]
    floats = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return exact, [round(value + math.pi * 1e-7, 5) for value in floats]


def _normalize_decimal(value):
    return value.normalize() + 0 if hasattr(value, "normalize") else value


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        if math.isnan(actual) and math.isnan(expected):
            return True
        return math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected
