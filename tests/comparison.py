"""Helpers for comparing Spark results with equivalent reference SQL queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hiremart.plain_sql import load_sql_files, build_standalone_query
from hiremart.sources.layout import EXTRACT_COLUMNS

SQL_FILES = load_sql_files()
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(
    query_name: str, extracts_dir: str, sql_files: Mapping[str, str] = SQL_FILES
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query over the extracts in DuckDB and return its schema, as (name, Spark type) pairs, and its rows."""
    with duckdb.connect() as conn:
        for extract in EXTRACT_COLUMNS:
            path = Path(extracts_dir, f"{extract}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(extract)
        result = conn.sql(build_standalone_query(query_name, sql_files))
        types = [str(data_type).lower() for data_type in result.types]
        return [
            (column, SPARK_TYPES.get(dtype, dtype))
            for column, dtype in zip(result.columns, types)
        ], result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values."""

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
        return left == right

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return dict(df.select(key_col, value_col).collect())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_metrics(df: DataFrame, node_name: str, metric: str) -> list[int]:
    """Return `metric` for each plan node whose name starts with `node_name`. `df` must already have been collected."""
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name.startswith(node_name):
            values.append(node.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        stack += (
            [node.plan()]
            if name.endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
    return values


def assert_matches_sql(
    df: DataFrame,
    query_name: str,
    extracts_dir: str,
    sql_files: Mapping[str, str] = SQL_FILES,
) -> None:
    expected_dtypes, expected_rows = run_sql(query_name, extracts_dir, sql_files)
    assert (
        df.dtypes == expected_dtypes
    ), f"found {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)
