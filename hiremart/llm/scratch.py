"""Intermediate tables materialised to shared storage, so they survive executor loss."""

from __future__ import annotations

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hiremart.session import configured, new_work_dir

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Shuffle files are not needed once a table is written, so clean them up immediately to free disk space.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    _ARROW_BATCH_BYTES_KEY: "8m",
}
# With no byte limit, Spark skips the per-row batch size check, which costs more than processing a narrow row.
_NARROW_ROW_WRITE_CONF = {**_WRITE_CONF, _ARROW_BATCH_BYTES_KEY: str(2**31 - 1)}
# Most columns are hashes, which don't benefit from dictionary encoding.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 * 2**20),
    "parquet.enable.dictionary": "false",
}


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, including the caller's own writes.

    An executor holds three off-heap copies of each batch and retains the buffers of the largest one.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise `df` to a new work directory and read it back. The files are left in place for the caller."""
    return _write_and_reload(df, new_work_dir(df.sparkSession, purpose), _WRITE_CONF)


class ScratchDir:
    """Temporary directory for one operator's intermediate tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_work_dir(spark, "scratch")

    def store(self, df: DataFrame, narrow: bool = False) -> DataFrame:
        """Materialise `df` and read it back. Set `narrow` if only a few numeric columns are sent to Python."""
        return _write_and_reload(
            df,
            f"{self._folder}/{uuid.uuid4().hex}",
            _NARROW_ROW_WRITE_CONF if narrow else _WRITE_CONF,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_reload(df: DataFrame, path: str, conf: dict[str, str]) -> DataFrame:
    with configured(df.sparkSession, conf):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
