"""Read a source as a stream and apply each micro-batch to a stored table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hiremart.session import configured
from hiremart.sources.batches import BatchTable
from hiremart.sources.layout import get_extract_schema

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and state partitioning options for a streaming query.

    `every` is the trigger interval, such as '1 minute'. If unset, the query processes the available data and stops.
    `state_partitions` defaults to the session's shuffle partitions and cannot change after the first run.
    """

    every: str | None = None
    state_partitions: int | None = None


CATCH_UP_CONFIG = StreamConfig()


def read_stream(
    spark: SparkSession, input_dir: str, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source's Parquet extracts from a directory, using the source's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(get_extract_schema(source))
        .options(**options)
        .parquet(input_dir)
    )


def start(
    df: DataFrame,
    table: BatchTable,
    apply_batch: Callable[[DataFrame, int], None],
    config: StreamConfig,
) -> StreamingQuery:
    """Start or resume a streaming query. `apply_batch` must record the batch ID in `table.notes` as `batch_id`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes.get("batch_id", -1):
            apply_batch(batch_df, batch_id)
        else:
            # The query stopped between the table commit and the checkpoint commit. Replay only to update the state store.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(config.state_partitions)}
        if config.state_partitions
        else {}
    )
    # A query copies the session config on start, so the caller's config can be restored afterwards.
    with configured(df.sparkSession, {**ROCKSDB_STATE_STORE_CONF, **partition_conf}):
        return writer.start(checkpointLocation=f"{table.path}/_stream")
