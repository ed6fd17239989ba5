"""Lookup joins that neither drop nor duplicate rows, and that stay balanced under key skew.

Nothing here forces a broadcast. Spark broadcasts a side that it has measured to be small, and
otherwise shuffles both sides and splits the skewed partitions of the left one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.functions.keys import coalesce_unknown_key


def resolve_key(
    df: DataFrame,
    source_column: str,
    dim_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column`: the `surrogate_key` whose `natural_key` equals `source_column`, or -1 if unmatched."""
    lookup_df = dim_df.selectExpr(
        f"{natural_key} AS {source_column}", f"{surrogate_key} AS {output_column}"
    )
    return df.join(lookup_df, source_column, "left").withColumn(
        output_column, coalesce_unknown_key(output_column)
    )


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for use as the right side of a join whose left side may be skewed.

    Spark splits a skewed join only if both sides come straight from a shuffle, but the join would
    reuse a plain aggregate's partitioning instead. Also grouping by the keys' hash
    prevents that without changing the groups.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("_hash")).agg(*aggregates).drop("_hash")
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of `df`, preserving skew join optimisation as in `aggregate_per_key`."""
    return df.select(*keys, F.hash(*keys).alias("_hash")).distinct().drop("_hash")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def with_scalar_columns(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame, such as a grand total, to every row."""
    with_struct_df = df.withColumn(
        "_constants", scalars_df.select(F.struct(*scalars_df.columns)).scalar()
    )
    return with_struct_df.select(*df.columns, "_constants.*")
