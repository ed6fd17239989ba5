"""A lookup join for tables that are too large to broadcast and that match few input rows.

A Bloom filter of the table's keys is broadcast instead, and only the rows that pass it are shuffled.
The filter is itself a DataFrame: each key sets a few bits in one 64-bit word of one block.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.operators.rows import union_by_name
from hiremart.operators.skew import (
    skew_aware_lookup,
    crowded_keys,
    fits_in_broadcast,
    is_auto_broadcast,
)

WORDS_PER_BLOCK = 16
# At 16 bits per key, the false positive rate is about 0.5%.
KEYS_PER_BLOCK = 64
# This many blocks use under 50 MB on an executor. More keys only raise the false positive rate.
MOST_BLOCKS = 2**18
# Above this many keys per block, most rows pass, and the filter no longer justifies scanning them twice.
SATURATION_THRESHOLD = 512

# Offsets of the 6-bit hash fields that determine which bits a key sets.
_HASH_BIT_OFFSETS = (36, 42, 48, 54)


def sparse_lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join to a table of integers using the cheapest strategy for its size. All strategies give the same rows.

    When a shuffle is needed, rows with a skewed key are distributed across all tasks by `spread_by`.
    """
    if is_auto_broadcast(table):
        return rows.join(table, key, "left")
    num_keys = table.count()
    if fits_in_broadcast(table, num_keys):
        return rows.join(F.broadcast(table), key, "left")
    skewed_keys = crowded_keys(rows, [key])
    if num_keys > MOST_BLOCKS * SATURATION_THRESHOLD:
        return skew_aware_lookup(rows, table, [key], spread_by, skewed_keys)
    possible_matches_df, unmatched_df = split_by_bloom_filter(
        rows, table, key, min(math.ceil(num_keys / KEYS_PER_BLOCK) or 1, MOST_BLOCKS)
    )
    return union_by_name(
        [
            skew_aware_lookup(
                possible_matches_df, table, [key], spread_by, skewed_keys
            ),
            unmatched_df,
        ]
    )


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str, num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on an integer key, without shuffling them."""
    key_hash = f"xxhash64(bigint({key}))"
    block_index = f"int(pmod({key_hash}, {num_blocks}))"
    word_index = f"int(pmod(shiftright({key_hash}, 32), {WORDS_PER_BLOCK}))"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in _HASH_BIT_OFFSETS
    )

    word_exprs = ", ".join(
        f"bit_or(IF(word = {i}, bits, 0L))" for i in range(WORDS_PER_BLOCK)
    )
    key_bits_df = table.selectExpr(
        f"{block_index} AS _block", f"{word_index} AS word", f"{bitmask} AS bits"
    )
    bloom_df = key_bits_df.groupBy("_block").agg(
        F.expr(f"array({word_exprs}) AS _words")
    )

    joined_df = rows.join(
        F.broadcast(bloom_df), F.expr(f"_block = {block_index}"), "left"
    )
    might_match = F.expr(f"(({bitmask}) & ~coalesce(_words[{word_index}], 0L)) = 0")
    return joined_df.where(might_match).drop(*bloom_df.columns), joined_df.where(
        ~might_match
    ).drop(*bloom_df.columns)
