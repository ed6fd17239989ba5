"""Read and write bucketed Parquet tables, so that Spark can avoid shuffling on the bucket column.

Spark reads bucketing metadata only from its catalog. Each table is therefore registered temporarily as an external
table with a unique name, so no persistent metastore is needed. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from hiremart.functions.parsing import quote_identifier
from hiremart.sources.storage import Folder


class BucketSpec(NamedTuple):
    """A table's bucket column and bucket count. Rows with the same `column` value share a bucket."""

    column: str
    number: int

    def write(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write a bucketed table. Input with `number` partitions hashed on `column` produces one file per bucket."""
        with _temp_catalog_table(spark) as table_name:
            writer.bucketBy(self.number, self.column).saveAsTable(
                table_name, "parquet", path=Folder(spark, path).qualified()
            )

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        columns_ddl = ", ".join(
            f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schema
        )
        bucket_clause = (
            f"CLUSTERED BY ({quote_identifier(self.column)}) INTO {self.number} BUCKETS"
        )
        location = (
            Folder(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name).withMetadata(
                self.column, schema[self.column].metadata
            )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.hiremart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
