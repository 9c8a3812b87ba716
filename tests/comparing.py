"""Helpers for comparing Spark results with DuckDB or plain Python results."""

from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "raw_observations",
    "api_responses",
    "city_geo",
    "tracked_cities",
    "daily_runs",
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(row: tuple) -> tuple[list[str], list[float]]:
    string_values = [
        repr(value) if isinstance(value, str) else str(value) for value in row
    ]
    float_mask = [isinstance(value, float) for value in row]
    return (
        ["" if is_float else text for text, is_float in zip(string_values, float_mask)],
        [value for value, is_float in zip(row, float_mask) if is_float],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order and allowing a small tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns and rows as a DuckDB query over `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def collect_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect `df` into a dict mapping `key_col` to `value_col`."""
    return {row[key_col]: row[value_col] for row in df.collect()}


def collect_sorted(df: DataFrame, sort_col: str, value_col: str) -> list:
    """Collect the values of `value_col`, sorted by `sort_col`."""
    return [
        row[value_col] for row in sorted(df.collect(), key=lambda row: row[sort_col])
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())
