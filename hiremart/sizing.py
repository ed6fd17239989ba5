"""Scale partition counts with input size, so that more data produces more tasks rather than larger ones."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from hiremart.session import configured, new_work_dir

# Compressed data expands roughly 20x when a task sorts or aggregates it.
BYTES_PER_PARTITION = 8 * 2**20
ROWS_PER_PARTITION = 500_000
BYTES_PER_SCAN = 32 * 2**20
MOST_PARTITIONS = 100_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = RLock()
_active_context_counts: Counter[SparkSession] = Counter()
_conf_overrides: dict[SparkSession, ExitStack] = {}


def estimate_partitions(rows: DataFrame) -> int:
    """Estimate a partition count from input file sizes, without scanning data. Inputs of unknown size are ignored."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    file_relations = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    sizes = (leaf.relation().sizeInBytes() for leaf in file_relations)
    return min(
        math.ceil(
            sum(size for size in sizes if size < unknown_size) / BYTES_PER_PARTITION
        ),
        MOST_PARTITIONS,
    )


@contextmanager
def sized_for(rows: DataFrame, streamed_rows: int = 0) -> Iterator[None]:
    """Temporarily tune partition settings for `rows` and enable shuffle file cleanup as jobs finish.

    Settings that already give smaller partitions are preserved. Contexts may overlap, including across threads: the
    highest partition count applies, and the original settings are restored when the last context exits. A micro-batch
    has no input files to estimate from, so pass its row count as `streamed_rows`.
    """
    spark = rows.sparkSession
    num_partitions = min(
        estimate_partitions(rows) + streamed_rows // ROWS_PER_PARTITION, MOST_PARTITIONS
    )
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with ExitStack() as stack:
        with _lock:
            keys_to_cap = (
                key
                for key in _PARTITION_SIZE_KEYS
                if parse_bytes(spark.conf.get(key)) > BYTES_PER_SCAN
            )
            settings = {
                **dict.fromkeys(keys_to_cap, str(BYTES_PER_SCAN)),
                _SHUFFLE_CLEANUP_KEY: "true",
            }
            if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
                settings[_SHUFFLE_PARTITIONS_KEY] = str(num_partitions)
            stack.enter_context(adjusted(spark, settings))
        yield


@contextmanager
def adjusted(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings until this context and all overlapping contexts, in any thread, have exited."""
    with _lock:
        _conf_overrides.setdefault(spark, ExitStack()).enter_context(
            configured(spark, settings)
        )
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _conf_overrides.pop(spark).close()


def materialise_if_large(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialise `rows` to Parquet under `sized_for` if its input needs more shuffle partitions than configured.

    Otherwise, return `rows` unchanged.
    """
    spark = rows.sparkSession
    if estimate_partitions(rows) <= int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
        return rows
    with sized_for(rows):
        rows.write.parquet(path := new_work_dir(spark, prefix))
    return spark.read.schema(rows.schema).parquet(path)
