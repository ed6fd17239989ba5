"""Shuffle large numbers of narrow numeric rows as compressed blocks, packing thousands into each Spark row.

A table is a two-dimensional array of 64-bit integers with shape (columns, rows).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from hiremart.llm.arrays import run_starts

PACKED_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "width": pa.int64(),
        "length": pa.int64(),
        "data": pa.binary(),
    }
)


def pack_by_bucket(table: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack the rows into one compressed block per bucket. Bucket ids must fit in 32 bits."""
    sorted_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    bucket_starts = np.flatnonzero(run_starts(sorted_keys >> 32))
    bucket_tables = np.split(
        table.take(sorted_keys & (2**32 - 1), axis=1), bucket_starts[1:], axis=1
    )
    return pa.RecordBatch.from_pylist(
        list(
            map(_pack_block, (sorted_keys[bucket_starts] >> 32).tolist(), bucket_tables)
        ),
        PACKED_BLOCK_SCHEMA,
    )


def apply_by_bucket(
    blocks: DataFrame,
    func: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Shuffle the blocks by bucket and call `func` with each bucket id and a table of all its rows."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bucket, bucket_blocks in groupby(rows, key=lambda row: row["bucket"]):
            yield func(bucket, np.hstack(list(map(_unpack_block, bucket_blocks))))

    return (
        blocks.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(process_partition, from_arrow_schema(schema))
    )


def _pack_block(bucket: int, table: np.ndarray) -> dict:
    """Compress a table into a block, grouping bytes of equal significance first to improve compression."""
    byte_planes = np.ascontiguousarray(
        np.ascontiguousarray(table, "<i8").view(np.uint8).reshape(-1, 8).T
    )
    data = pa.compress(byte_planes.ravel(), "zstd", asbytes=True)
    return {
        "bucket": bucket,
        "width": table.shape[0],
        "length": table.shape[1],
        "data": data,
    }


def _unpack_block(parcel: dict) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(parcel["data"], 8 * parcel["width"] * parcel["length"], "zstd"),
        np.uint8,
    )
    return (
        np.stack(byte_planes.reshape(8, -1), axis=1)
        .view("<i8")
        .reshape(parcel["width"], -1)
    )
