"""Shared helpers for exact Jaccard similarity joins: token ordering, prefix filtering and verification.

When all sets use one global token order, similar sets must share tokens in their prefixes. Any order gives
the same matches. Sorting rare tokens first only reduces the number of candidates, so frequencies can be
approximated with a table of hashed counters whose size is independent of the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.llm.arrays import (
    counts_to_offsets,
    list_array,
    ragged_indices,
    run_starts,
    iter_text_chunks,
)
from hiremart.llm.scratch import ScratchDir
from hiremart.llm.spreading import ROWS_PER_SALT, salted_join
from hiremart.llm.words import Tokens

RARITY_BITS = 22
_NUM_SHARDS = 256
# Large sets often share one token by chance, so require an extra prefix match per 50 tokens of minimum overlap.
_OVERLAP_PER_WITNESS = 50


@dataclass(frozen=True)
class JaccardThreshold:
    """The threshold `100 * intersection >= percent * union` and its derived bounds, in integer arithmetic."""

    percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent.")

    def prefixes(self, sets: Tokens) -> Tokens:
        """Return each set's prefix, sized so that similar sets share the number of tokens given by `witnesses`."""
        scaled_sizes = self.percent * sets.counts
        lengths = (
            sets.counts
            - (scaled_sizes + 99) // 100
            + 1
            + scaled_sizes // (100 * _OVERLAP_PER_WITNESS)
        )
        lengths = np.minimum(lengths, sets.counts)
        set_idx, position = ragged_indices(lengths)
        return Tokens(
            sets.keys[counts_to_offsets(sets.counts)[set_idx] + position], lengths
        )

    def witnesses(self, size: Column) -> Column:
        """Return the minimum number of prefix tokens a set of this size shares with a similar set at least as large."""
        return 1 + F.floor(
            size.cast("long") * self.percent / (100 * _OVERLAP_PER_WITNESS)
        )

    def postings(self, sets: DataFrame, *columns: str) -> DataFrame:
        """Explode each `prefix` into one row per `token`, with `reach`, the overlap upper bound for positional filtering."""
        exploded = sets.select(
            *columns, "size", F.posexplode("prefix").alias("position", "token")
        )
        max_overlap = (
            F.col("size") - F.col("position") - 1 + self.witnesses(F.col("size"))
        )
        return exploded.withColumn("reach", max_overlap)

    def met_by(
        self, overlap: Column | np.ndarray, combined_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether `overlap` meets the threshold for two sets whose sizes sum to `combined_size`."""
        return overlap * (100 + self.percent) >= combined_size * self.percent

    def verified(
        self, pairs: DataFrame, sets: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        """Return the candidate id pairs (`a`, `b`) that meet the threshold. `sets` holds each `id` and its `tokens`."""
        counts = (
            pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").count()
        )
        joined = pairs
        counts = scratch.store(counts.where(F.col("count") > ROWS_PER_SALT))
        for side in ("b", "a"):
            joined = salted_join(
                joined,
                sets.toDF(side, f"{side}_tokens"),
                [side],
                counts=counts.toDF(side, "count"),
            )
        overlap = F.size(F.array_intersect("a_tokens", "b_tokens")).cast("long")
        return joined.where(
            self.met_by(overlap, F.size("a_tokens").cast("long") + F.size("b_tokens"))
        ).select("a", "b")


def compute_token_rarity(
    corpus: DataFrame, tokenise: Callable[[pa.Array], Tokens], bits: int = RARITY_BITS
) -> Broadcast:
    """Count tokens in `2**bits` hash buckets and broadcast a one-byte frequency level per bucket (lower is rarer)."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(2**bits, np.uint32)
        for chunk in iter_text_chunks(batches):
            np.add.at(
                counters,
                tokenise(chunk["text"]).keys & (len(counters) - 1),
                np.uint32(1),
            )
        shards = {
            shard: counts
            for shard, counts in enumerate(counters.reshape(_NUM_SHARDS, -1))
            if counts.any()
        }
        if shards:
            compressed = [
                pa.compress(counts, "zstd", asbytes=True) for counts in shards.values()
            ]
            yield pa.record_batch({"shard": list(shards), "counters": compressed})

    def merge_counters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_size = 2**bits // _NUM_SHARDS
        totals = defaultdict(lambda: np.zeros(shard_size, np.int64))
        for batch in batches:
            for shard, compressed in zip(batch["shard"].to_pylist(), batch["counters"]):
                totals[shard] += np.frombuffer(
                    pa.decompress(compressed.as_buffer(), 4 * shard_size, "zstd"),
                    np.uint32,
                )
        for shard, total in totals.items():
            # The median is the noise floor from rare-token collisions. Only counts above it distinguish tokens.
            levels = np.minimum(
                6 * np.log2(1 + np.maximum(total - np.median(total), 0)), 255
            )
            yield pa.record_batch(
                {"shard": [shard], "levels": [levels.astype(np.uint8).tobytes()]}
            )

    partial_counts = (
        corpus.select("text")
        .mapInArrow(count_tokens, "shard long, counters binary")
        .repartition("shard")
    )
    rarity = np.zeros((_NUM_SHARDS, 2**bits // _NUM_SHARDS), np.uint8)
    for shard, levels in partial_counts.mapInArrow(
        merge_counters, "shard long, levels binary"
    ).collect():
        rarity[shard] = np.frombuffer(levels, np.uint8)
    return corpus.sparkSession.sparkContext.broadcast(rarity.ravel())


def build_ordered_sets(tokens: Tokens, rarity: np.ndarray) -> Tokens:
    """Deduplicate each text's tokens and sort them rarest first. A token's top byte is replaced by its frequency level."""
    levels = rarity[tokens.keys & (len(rarity) - 1)].astype(np.int64) - 128
    keys = (levels << 56) | (tokens.keys & (2**56 - 1))
    by_key = np.argsort(keys)
    by_text = np.sort((tokens.owners()[by_key] << 32) | np.arange(len(keys)))
    text_idx = by_text >> 32
    keys = keys[by_key][by_text & (2**32 - 1)]
    is_first = run_starts(text_idx, keys)
    return Tokens(
        keys[is_first], np.bincount(text_idx[is_first], minlength=len(tokens.counts))
    )


def to_list_array(sets: Tokens) -> pa.Array:
    return list_array(sets.keys, counts_to_offsets(sets.counts))


def hash_sets(sets: Tokens) -> pa.Array:
    """Return a 128-bit digest of each ordered set."""
    data = memoryview(sets.keys.tobytes())
    offsets = (8 * counts_to_offsets(sets.counts)).tolist()
    return pa.array(
        [xxhash.xxh3_128_digest(data[start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )
