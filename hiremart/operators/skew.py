"""Hot key detection and skew-aware joins that do not rely on adaptive query execution."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hiremart.operators.rows import literal_rows, get_schema_ddl

# A key with more rows than this is too large for a single task.
HOT_KEY_THRESHOLD = 100_000
# A key outside the top 1,000 holds under 0.1% of the rows and is treated as a regular key.
MAX_HOT_KEYS = 1_000
# Expected number of sampled rows for a key at the threshold.
SAMPLE_HITS_AT_THRESHOLD = 100
# Salts hash to arbitrary tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 8
# Maximum size of a key table that may be broadcast.
BROADCAST_LIMIT_BYTES = 64 * 2**20

# Transforms a DataFrame partitioned by the given columns. A grouping that includes them needs no extra shuffle.
PreJoinTransform = Callable[[DataFrame, Sequence[str]], DataFrame]


def crowded_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int = HOT_KEY_THRESHOLD
) -> list[Row]:
    """Return the hot keys, estimated from a sample to have more than `threshold` rows.

    Callers use this only to choose between equivalent plans, so a bad estimate affects performance, not correctness.
    """
    fraction = min(1.0, SAMPLE_HITS_AT_THRESHOLD / threshold)
    sample_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_key_counts = sample_counts.where(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    return hot_key_counts.select(*keys).take(MAX_HOT_KEYS)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and reads no data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcast(table: DataFrame) -> bool:
    """Return whether the table is small enough for Spark to broadcast it without a hint."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def fits_in_broadcast(integer_df: DataFrame, row_count: int) -> bool:
    """Return whether broadcasts are enabled and a table of integer columns fits within the broadcast limit."""
    broadcast_enabled = not integer_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        broadcast_enabled
        and row_count * 8 * (len(integer_df.columns) + 1) <= BROADCAST_LIMIT_BYTES
    )


def skew_aware_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    crowded: Sequence[Row],
    pre_join_transform: PreJoinTransform | None = None,
) -> DataFrame:
    """Left join to a table with one row per key, salting the hot keys in `crowded`, including null, across all tasks.

    `pre_join_transform` runs after `rows` is shuffled and before the join, when rows with the same keys and `spread_by`
    value are in the same partition.
    """
    if not crowded:
        return _left_join(rows, table, keys, pre_join_transform)
    is_hot_key = reduce(
        and_,
        (
            F.col(key).isin([row[key] for row in crowded]) | F.isnull(key)
            for key in keys
        ),
    )
    num_salts = SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return _salted_left_join(
        rows,
        table,
        keys,
        spread_by,
        F.when(is_hot_key, num_salts).otherwise(1),
        pre_join_transform,
    )


def skew_aware_filter(
    rows: DataFrame,
    key: str,
    key_filter: Callable[[DataFrame], DataFrame],
    crowded: Sequence[Row],
) -> DataFrame:
    """Apply a join-based filter that depends only on `key`, without shuffling the rows of the hot keys in `crowded`.

    `key_filter` is evaluated once for each hot key and for null. Their rows are then filtered in their current partitions.
    """
    if not crowded:
        return key_filter(rows)
    hot_keys = dict.fromkeys([None, *(value for (value,) in crowded)])
    hot_keys_df = literal_rows(
        rows.sparkSession,
        ({key: value} for value in hot_keys),
        get_schema_ddl(rows.select(key)),
    )
    matched_keys = [row[key] for row in key_filter(hot_keys_df).collect()]
    return key_filter(rows.where(~_is_in_null_safe(key, hot_keys))).unionByName(
        rows.where(_is_in_null_safe(key, matched_keys))
    )


def skew_aware_semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi join on an integer `key`, broadcasting `keys_df` if it fits and otherwise leaving hot keys unshuffled."""
    if is_auto_broadcast(keys_df):
        return rows.join(keys_df, key, "left_semi")
    if fits_in_broadcast(keys_df, keys_df.count()):
        return rows.join(F.broadcast(keys_df), key, "left_semi")
    return skew_aware_filter(
        rows,
        key,
        lambda df: df.join(keys_df, key, "left_semi"),
        crowded_keys(rows, [key]),
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, ways: int
) -> DataFrame:
    """Left join with `ways` salts for every key. Intended for streams, where hot keys are not known in advance."""
    return _salted_left_join(rows, table, [key], spread_by, F.lit(ways))


def _is_in_null_safe(key: str, values: Collection[object]) -> Column:
    is_in_values = F.col(key).isin([value for value in values if value is not None])
    return is_in_values | F.isnull(key) if None in values else is_in_values


def _left_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    step: PreJoinTransform | None,
) -> DataFrame:
    return (step(rows.repartition(*keys), keys) if step else rows).join(
        table, list(keys), "left"
    )


def _salted_left_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    num_salts: Column,
    step: PreJoinTransform | None = None,
) -> DataFrame:
    """Left join on salted keys. The salt is a hash of `spread_by`, so partitioning is deterministic across task retries."""
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    return _left_join(salted_df, replicated_df, [*keys, "_salt"], step).drop("_salt")
