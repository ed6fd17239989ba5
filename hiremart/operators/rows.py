"""Helpers for unioning DataFrames and building small sets of literal rows for reports."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.parsing import quote_identifier


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.sql("VALUES (0)").select()


def literal_array(rows: Iterable[Mapping[str, object]], schema: str) -> Column:
    """Build a constant array of structs from a few rows. Missing fields are null."""
    return F.from_json(
        F.lit(json.dumps(list(rows), default=str)),
        f"array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    rows = list(rows)
    df = single_row_df(spark).select(F.inline(literal_array(rows, schema)))
    return df if rows else df.where("false")


def get_schema_ddl(rows: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in rows.dtypes
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps plan analysis time from growing quadratically with the number of DataFrames.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def append_row(rows: DataFrame, **values: object) -> DataFrame:
    """Append one literal row. Unspecified columns are null."""
    new_row_df = single_row_df(rows.sparkSession).withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    return union_by_name([rows, new_row_df])
