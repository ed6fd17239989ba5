"""A merge-on-read table that is updated in incremental batches.

Each batch writes only its new and changed rows, as a release that also references the earlier releases.
The data and the job's offset are committed by the same marker file, so batches are atomic and an
interrupted job can tell whether its batch was applied.

Keyed tables are hash-bucketed, so a batch reads only the buckets that contain its keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremart.operators.lookups import distinct_keys
from hiremart.operators.rows import literal_rows, union_by_name
from hiremart.sources.releases import (
    PARTS_DIR,
    find_latest_release,
    begin_release_after,
)
from hiremart.sources.storage import Folder

# Boolean tombstone column that marks the keys to delete in a batch for a keyed table.
DELETED_COLUMN = "_deleted"
# Above this many parts, the small recent ones are compacted so that readers open fewer files.
COMPACT_AFTER = 24

_ROWS = "rows"


class BatchTable:
    """A table that upserts batches by `key`, or is append-only if no key is given.

    Rows are bucketed and looked up by `bucket_by`, an immutable column that defaults to the first key column.
    The bucket count is fixed at creation: `spark.hiremart.buckets` if set, otherwise the default parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = (
            f"{schema}, {DELETED_COLUMN} boolean, _release int, _bucket int"
            if key
            else schema
        )
        self._release = find_latest_release(spark, path)
        self._bucket_by = bucket_by or next(iter(key), None)
        num_buckets = self.notes.get("buckets") or spark.conf.get(
            "spark.hiremart.buckets", None
        )
        self._buckets = int(num_buckets or spark.sparkContext.defaultParallelism)

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata accumulated across batches, such as source offsets."""
        return self._release.notes if self._release else {}

    def read(self) -> DataFrame:
        """Return the current snapshot of the table.

        The oldest part usually holds most of the data, so it skips deduplication and is only anti-joined to later keys.
        """
        if not self.key:
            return self._versions(self._parts)
        df = self._versions(self._parts[:1])
        if delta_parts := self._parts[1:]:
            changes_df = self._versions(delta_parts)
            df = union_by_name(
                [
                    df.join(
                        changes_df,
                        _null_safe_conditions(df, changes_df, self.key),
                        "left_anti",
                    ),
                    self._newest(changes_df),
                ]
            )
        return self._live(df)

    def matching(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the current rows that match `rows` on `join_keys`, which must be immutable and include `bucket_by`."""
        versions_df = self._versions(self._parts)
        if self._parts:
            versions_df = self._in_buckets_of(rows)
            lookup_df = distinct_keys(rows, join_keys)
            versions_df = versions_df.join(
                lookup_df,
                _null_safe_conditions(versions_df, lookup_df, join_keys),
                "left_semi",
            )
        return self._live(self._newest(versions_df))

    def history(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return all stored row versions, including superseded ones, without a shuffle.

        `keys_df` optionally filters by key. It is broadcast, so it should be small, and it may contain duplicates.
        """
        versions_df = self._versions(self._parts)
        if self._parts and keys_df is not None:
            versions_df = self._in_buckets_of(keys_df)
            lookup_df = F.broadcast(keys_df.select(*self.key))
            versions_df = versions_df.join(
                lookup_df,
                _null_safe_conditions(versions_df, lookup_df, self.key),
                "left_semi",
            )
        return self._live(versions_df)

    def commit(
        self, rows: DataFrame, combine_files: bool = True, **metadata: Any
    ) -> None:
        """Commit a batch of inserts, updates and deletes. Callable `metadata` values are evaluated after the write.

        `combine_files` requires a shuffle and can be disabled if the batch already has large partitions.
        """
        self._publish(rows, self._parts, metadata, combine_files)
        if len(self._parts) > COMPACT_AFTER:
            self._compact()

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        """Replace the contents of the table with `rows`."""
        self._publish(rows, [], metadata)

    @property
    def _parts(self) -> list[str]:
        return self.notes.get(PARTS_DIR, [])

    @property
    def _bucket(self) -> Column:
        """The bucket ID expression. Values are cast to string so that the hash is independent of integer width."""
        return F.pmod(
            F.hash(F.col(self._bucket_by).cast("string")), F.lit(self._buckets)
        )

    def _in_buckets_of(self, rows: DataFrame) -> DataFrame:
        bucket_ids = [
            bucket_id for (bucket_id,) in rows.select(self._bucket).distinct().collect()
        ]
        # Unbucketed parts can contain any key, so they cannot be pruned.
        return self._versions(self._parts).where(
            F.col("_bucket").isin(bucket_ids) | F.isnull("_bucket")
        )

    def _publish(
        self,
        rows: DataFrame,
        retained_parts: list[str],
        metadata: dict[str, Any],
        combine_files: bool = True,
    ) -> None:
        release = begin_release_after(self.spark, self.path, self._release)
        write_options = {}
        if self.key:
            is_deleted = (
                F.col(DELETED_COLUMN)
                if DELETED_COLUMN in rows.columns
                else F.lit(False)
            )
            rows = rows.withColumns(
                {
                    DELETED_COLUMN: is_deleted,
                    "_release": F.lit(release.number),
                    "_bucket": self._bucket,
                }
            )
            rows = rows.hint("rebalance", "_bucket") if combine_files else rows
            write_options = {"partitionBy": "_bucket"}
            metadata = {**metadata, "buckets": self._buckets}
        release.write(_ROWS, rows.to(StructType.fromDDL(self._schema)), **write_options)
        metadata = {
            name: value() if callable(value) else value
            for name, value in metadata.items()
        }
        self._release = release.publish(
            **{**self.notes, **metadata, PARTS_DIR: [*retained_parts, release.name]}
        )

    def _compact(self) -> None:
        """Compact recent parts into one.

        Old parts larger than all later parts combined are skipped, so small batches never rewrite a large table.
        """
        sizes = [
            Folder(self.spark, f"{self.path}/{part}").size() for part in self._parts
        ]
        num_retained = 0
        while num_retained < len(sizes) - 2 and sizes[num_retained] > sum(
            sizes[num_retained + 1 :]
        ):
            num_retained += 1
        recent_df = self._versions(self._parts[num_retained:])
        self._publish(
            self._newest(recent_df) if self.key else recent_df,
            self._parts[:num_retained],
            {},
        )

    def _versions(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return literal_rows(self.spark, [], self._schema)
        reader = self.spark.read.schema(self._schema)
        return union_by_name(
            reader.parquet(f"{self.path}/{part}/{_ROWS}") for part in parts
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version of each key. Window partitions stay small, as a key has at most one row per part."""
        latest_release = F.max("_release").over(Window.partitionBy(*self.key))
        return (
            versions_df.withColumn("_last", latest_release)
            .where("_release = _last")
            .drop("_last")
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return df.where(~F.col(DELETED_COLUMN)).drop(
            DELETED_COLUMN, "_release", "_bucket"
        )


def _null_safe_conditions(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> list[Column]:
    return [left_df[name].eqNullSafe(right_df[name]) for name in join_keys]
