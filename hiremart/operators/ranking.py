"""Row numbering and top-N selection within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremart.operators.lookups import join_null_safe
from hiremart.session import checkpoint_to_shared_dir


def with_group_rank(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add each row's 1-based `position` within its group and the `group_size`, for groups of any size.

    A window would sort each group in one task. This uses a distributed sort instead: each partition
    numbers its own rows, and only the per-partition counts are combined to compute offsets. The
    sorted rows are checkpointed, because both steps must see the same partitions.
    """
    sorted_df = checkpoint_to_shared_dir(
        df.orderBy(*group_keys, *order).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*group_keys)
    offsets_df = (
        sorted_df.groupBy(*group_keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            *group_keys,
            "_slice",
            (
                F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last")
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return join_null_safe(sorted_df, offsets_df, [*group_keys, "_slice"]).select(
        *df.columns,
        (F.col("_serial") + F.col("_shift")).alias("position"),
        "group_size",
    )


def top(
    df: DataFrame, limit: int, group_keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `position`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= limit)
