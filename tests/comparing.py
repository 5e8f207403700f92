"""Comparing results with each other, with DuckDB and with pandas."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from gradeloom.sources.schemas import TABLES

DUCKDB_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def read_pandas_table(folder: str, name: str) -> pd.DataFrame:
    """A table with nullable columns, so that 64-bit ids survive next to nulls."""
    return pd.read_parquet(
        Path(folder, f"{name}.parquet"), dtype_backend="numpy_nullable"
    )


def read_scored_grades_pandas(folder: str, valid_only: bool = False) -> pd.DataFrame:
    """The grades that have both marks, or both on the scale, with their exam score as ``score``."""
    grades = read_pandas_table(folder, "grades").dropna(
        subset=["midterm", "final_exam"]
    )
    if valid_only:
        grades = grades[
            grades.midterm.between(0, 100) & grades.final_exam.between(0, 100)
        ]
    return grades.assign(
        score=(
            4 * grades.midterm.astype("int64") + 6 * grades.final_exam.astype("int64")
        )
        / 10
    )


def collect_sorted_rows(frame: DataFrame) -> list[tuple]:
    """The frame's rows as tuples, in a fixed order."""
    columns = [column.to_pylist() for column in frame.toArrow().columns]
    return sort_rows(zip(*columns))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Rows sorted by their exact values first, so that float noise cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact, [
            (1, value) if isinstance(value, float) else (0, 0) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(frame: DataFrame, expected: Iterable[Sequence]) -> None:
    """The frame holds these rows in any order; doubles may differ in their last digits."""
    actual = collect_sorted_rows(frame)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:10]}"
    for got, wanted in zip(actual, expected):
        same = (
            got == wanted
            or len(got) == len(wanted)
            and all(map(_values_match, got, wanted))
        )
        assert same, f"got {got}, expected {wanted}"


def assert_matches_sql(frame: DataFrame, sql: str, folder: str) -> None:
    """The frame has the column names, types and rows that DuckDB gives for the SQL."""
    with connect_duckdb(folder) as connection:
        result = connection.sql(sql)
        types = [str(column_type).lower() for column_type in result.types]
        expected_columns = [
            (name, DUCKDB_TYPES.get(kind, kind))
            for name, kind in zip(result.columns, types)
        ]
        assert (
            frame.dtypes == expected_columns
        ), f"got {frame.dtypes}, expected {expected_columns}"
        assert_rows(frame, result.fetchall())
