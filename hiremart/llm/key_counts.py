"""Count keys, such as words, across a corpus and sum per-key values for each document.

A bounded number of the most frequent keys are broadcast and looked up map-side. The rest are resolved with a join,
which gives the same result, so a model can be far larger than any single machine's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.llm.arrays import counts_to_offsets, list_array, iter_text_chunks
from hiremart.llm.scratch import ScratchDir, stored
from hiremart.llm.spreading import salted_join
from hiremart.llm.words import Tokens

MAX_BROADCAST_KEYS = 2**19
_MAX_BUFFERED_KEYS = 2**20

KeyExtractor = Callable[[pa.Array], Tokens]


def count_keys(corpus: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each `key` in the corpus with its `count`. Counts are pre-aggregated map-side before the shuffle."""

    def merge_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(buffer)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"}).to_batches()

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_text_chunks(batches):
            buffer.append(
                pa.record_batch(
                    list(np.unique_counts(extract_keys(chunk["text"]).keys)),
                    ["key", "count"],
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_KEYS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = corpus.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def filter_most_frequent(counts: DataFrame, max_keys: int) -> DataFrame:
    """Keep the rows whose `count` meets the lowest power-of-two threshold that leaves at most `max_keys` rows."""
    bit_length = F.length(F.bin("count"))
    total_keys = 0
    for n_bits, n_keys in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        total_keys += n_keys
        if total_keys > max_keys:
            return counts.where(bit_length > n_bits)
    return counts


def sum_by_document(
    corpus: DataFrame,
    extract_keys: KeyExtractor,
    frequent_df: DataFrame,
    lookup_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each `doc_id` with its `n_keys`, the number known to the model (`n_known`) and the `total` of all values.

    `frequent_df` holds the `value` of a bounded number of known keys. `lookup_values` takes a DataFrame of the
    remaining keys and returns each with its `value` and a `known` flag.
    """
    spark = corpus.sparkSession
    lookup = spark.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_df.select("key", "value").toArrow()]
    )

    def sum_frequent_values(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(lookup.value[0])
        values = np.append(lookup.value[1], 0.0)
        for chunk in iter_text_chunks(batches):
            tokens = extract_keys(chunk["text"])
            positions = index.get_indexer(tokens.keys)
            offsets = counts_to_offsets(tokens.counts)
            totals = np.add.reduceat(values[np.append(positions, -1)], offsets[:-1])
            misses = np.flatnonzero(positions < 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_keys": tokens.counts,
                    "total": np.where(tokens.counts > 0, totals, 0.0),
                    "rare": list_array(
                        tokens.keys[misses], np.searchsorted(misses, offsets)
                    ),
                }
            )

    partial_df = corpus.mapInArrow(
        sum_frequent_values, "doc_id long, n_keys long, total double, rare array<long>"
    )
    with ScratchDir(spark) as scratch:
        partial_df = scratch.store(partial_df)
        rare_df = partial_df.select("doc_id", F.explode("rare").alias("key"))
        rare_counts = scratch.store(rare_df.groupBy("key").count())
        joined_df = salted_join(
            rare_df,
            scratch.store(lookup_values(rare_counts.select("key"))),
            ["key"],
            counts=rare_counts,
        )
        combined_df = partial_df.selectExpr(
            "doc_id", "n_keys", "n_keys - size(rare) AS n_known", "total"
        ).union(joined_df.selectExpr("doc_id", "0", "bigint(known)", "value"))
        sums = [F.sum(name).alias(name) for name in ("n_keys", "n_known", "total")]
        return stored(combined_df.groupBy("doc_id").agg(*sums), "scores")
