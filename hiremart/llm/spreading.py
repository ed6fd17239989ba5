"""Join strategies that keep partitions balanced when join keys are skewed.

Salts are deterministic row hashes, so a retried task sends its rows to the same partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from hiremart.llm.scratch import ScratchDir

ROWS_PER_SALT = 128
# Any key ranked below this many hot keys holds under 0.01% of the rows, and is joined without salting.
MAX_SALTED_KEYS = 10_000
MOST_BROADCAST_BYTES = 8 * 2**20
MOST_HASHED_BYTES = 32 * 2**20


def measure_table_bytes(table: DataFrame) -> int:
    """Estimate the size of a table's values in bytes. Materialise the table first, or this action recomputes it."""
    column_sizes = (
        _value_size_bytes(table[field.name], field.dataType) for field in table.schema
    )
    return table.agg(F.sum(sum(column_sizes))).first()[0] or 0


def is_broadcastable(table: DataFrame) -> bool:
    """Measure the table and return whether it is small enough to broadcast."""
    return measure_table_bytes(table) <= MOST_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table `is_broadcastable`; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(table) if is_broadcastable(table) else table


def hash_join(
    docs: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join on a unique key with a shuffle hash join, which avoids sorting full documents.

    The build side cannot spill, so the partition count is raised until each partition of `table` fits in memory.
    Pass an upper bound on its size as `table_bytes` when that is cheaper than measuring it.
    """
    num_partitions = math.ceil(
        (measure_table_bytes(table) if table_bytes is None else table_bytes)
        / MOST_HASHED_BYTES
    )
    if num_partitions > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        docs = docs.repartition(num_partitions, key)
        table = table.repartition(num_partitions, key)
    return docs.join(table.hint("shuffle_hash"), key, how)


def salted(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` to both sides, splitting hot keys in `rows` across salts and replicating their `table` rows.

    Pass `counts` if the per-key `count` of `rows` is already available.
    """
    counts = rows.groupBy(*join_keys).count() if counts is None else counts
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        counts.where(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *join_keys)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(4 * num_partitions)
    )
    salt_counts = F.broadcast(hot_keys.select(*join_keys, num_salts.alias("ways")))
    return (
        rows.join(salt_counts, list(join_keys), "left").select(
            *rows.columns, _hash_salt(rows, "ways").alias("salt")
        ),
        table.join(salt_counts, list(join_keys), "left").select(
            *table.columns, _explode_salts("ways").alias("salt")
        ),
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join with hot keys salted across tasks, for a `table` that grows with the corpus."""
    salted_rows, replicated_table = salted(rows, table, join_keys, counts)
    return salted_rows.join(replicated_table, [*join_keys, "salt"], how).drop("salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if `table` is small enough, or fall back to `salted_join`. Suits tables that are often small."""
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(join_keys), how)
    return salted_join(rows, table, join_keys, how, counts)


def assign_blocks(
    rows: DataFrame, key: str, block_size: int, scratch: ScratchDir
) -> DataFrame:
    """Hash each key's rows into blocks of about `block_size`, adding the block count `blocks` and index `block`."""
    block_counts = (
        rows.groupBy(key)
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .where("blocks > 1")
    )
    return rows.join(
        broadcast_if_small(scratch.store(block_counts)), key, "left"
    ).select(
        *rows.columns,
        _parts("blocks").alias("blocks"),
        _hash_salt(rows, "blocks").alias("block"),
    )


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    block_size: int,
    scratch: ScratchDir,
    weight: str = "1",
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides across tiles so that each left/right pair with the same key shares exactly one `tile`.

    However skewed the key, a tile holds up to about `block_size` rows per side, or that much total `weight`.
    """
    weights = left.selectExpr(key, f"{weight} AS height", "0 AS width").union(
        right.selectExpr(key, "0", weight)
    )
    grids = weights.groupBy(key).agg(
        *(F.ceil(F.sum(axis) / block_size).alias(axis) for axis in ("height", "width"))
    )
    multi_tile_grids = broadcast_if_small(
        scratch.store(grids.where("height * width > 1"))
    )
    tile = (F.col("down") * _parts("width").cast("long") + F.col("across")).alias(
        "tile"
    )
    salted_left = left.join(multi_tile_grids, key, "left").withColumn(
        "down", _hash_salt(left, "height")
    )
    salted_right = right.join(multi_tile_grids, key, "left").withColumn(
        "across", _hash_salt(right, "width")
    )
    return (
        salted_left.withColumn("across", _explode_salts("width")).select(
            *left.columns, tile
        ),
        salted_right.withColumn("down", _explode_salts("height")).select(
            *right.columns, tile
        ),
    )


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate size as 8 bytes per number, including in structs and arrays, and 8 plus length for strings and binary."""
    if isinstance(data_type, StructType):
        return sum(
            _value_size_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        fields_per_element = (
            len(data_type.elementType)
            if isinstance(data_type.elementType, StructType)
            else 1
        )
        return 8 + 8 * fields_per_element * F.zeroifnull(F.array_size(value)).cast(
            "long"
        )
    return (
        8 + F.zeroifnull(F.octet_length(value))
        if isinstance(data_type, StringType | BinaryType)
        else F.lit(8)
    )


def _parts(num_salts_col: str) -> Column:
    return F.coalesce(F.col(num_salts_col), F.lit(1)).cast("int")


def _hash_salt(rows: DataFrame, num_salts_col: str) -> Column:
    return F.when(F.col(num_salts_col).isNull(), 0).otherwise(
        F.pmod(F.xxhash64(*rows.columns), F.col(num_salts_col)).cast("int")
    )


def _explode_salts(num_salts_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), _parts(num_salts_col) - 1))
