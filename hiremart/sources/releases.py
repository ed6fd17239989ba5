"""Atomically replace a set of Parquet tables using versioned releases.

Overwriting in place destroys the last good tables before the new ones exist. Instead, each build
writes to a new directory and then adds a small commit marker, and readers use the latest marker:

    gold/00000002-3fa81c07/fact_placement/part-*.parquet
    gold/_releases/00000002.json

A failed build writes no marker and is never visible. Earlier directories are retained for readers
that still use them. `list_superseded_folders` lists them for external cleanup.

External readers are unaware of markers, so exports are also published at a fixed path:

    published/current/fact_placement/part-*.parquet
    published/superseded/00000001-9b2e44d0/fact_placement/part-*.parquet
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hiremart.sources.buckets import BucketSpec
from hiremart.sources.storage import Folder
from hiremart.tables import YEAR, Reader

MARKERS_DIR = "_releases"
CURRENT, SUPERSEDED = "current", "superseded"
# File that records a release's name while the release is stored at the fixed path.
_NAME_FILE = "_name"
# Metadata key that lists the release directories holding a release's table data.
PARTS_DIR = "parts"
# Spark setting that lets a task write to multiple partition directories without first sorting by partition column.
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass
class Release:
    """The tables and metadata (`notes`) of one build. `homes` maps tables stored elsewhere to their directories."""

    spark: SparkSession
    folder: Folder
    number: int
    name: str
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    homes: dict[str, str] = field(default_factory=dict)
    buckets: dict[str, BucketSpec] = field(default_factory=dict)

    def location(self, table: str) -> str:
        return self.folder / f"{self.homes.get(table, self.name)}/{table}"

    def write(
        self,
        table: str,
        rows: DataFrame,
        by_date: str | None = None,
        buckets: BucketSpec | None = None,
        derived_cols: Mapping[str, Column] | None = None,
        **options: str,
    ) -> None:
        """Write a table, optionally bucketed. If the date key `by_date` is given, partition by year and sort by month.

        `derived_cols` are computed from the other columns after the sort, to reduce the amount of data sorted.
        """
        if by_date:
            rows, options["partitionBy"] = sort_partitions_by_month(rows, by_date), YEAR
        if derived_cols:
            rows = rows.withColumns(dict(derived_cols))
        # The release marker already signals completion, so skip the per-table _SUCCESS file.
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        if buckets:
            buckets.write(self.spark, writer.options(**options), self.location(table))
            self.buckets[table] = buckets
        else:
            writer.save(self.location(table), "parquet", **options)
        self.schemas[table] = rows.schema.jsonValue()

    def keep(self, table: str, previous: Release) -> None:
        """Reference a table from a previous release without copying its data."""
        self.schemas[table], self.homes[table] = previous.schemas[
            table
        ], previous.homes.get(table, previous.name)

    def read(self, table: str) -> DataFrame:
        schema = StructType.fromJson(self.schemas[table])
        if table in self.buckets:
            return BucketSpec(*self.buckets[table]).read(
                self.spark, schema, self.location(table)
            )
        return self.spark.read.schema(schema).parquet(self.location(table))

    def readers(self) -> dict[str, Reader]:
        return {table: partial(self.read, table) for table in list(self.schemas)}

    def publish(self, **metadata: Any) -> Release:
        """Commit this as the current release. Fails if another writer has published since it was started."""
        self.notes.update(metadata)
        marker = {
            name: getattr(self, name)
            for name in ("number", "name", "schemas", "notes", "homes", "buckets")
        }
        self.folder.create_text(
            f"{MARKERS_DIR}/{self.number:08d}.json", json.dumps(marker)
        )
        return self

    def at_fixed_path(self) -> Release:
        """Move this published release to `CURRENT`, archiving the previous one intact under `SUPERSEDED`.

        All tables switch together, but the swap takes two renames and the fixed path does not exist between them.
        On object stores each rename is a copy, so that gap can be long. The operation is idempotent: if it is
        interrupted at any point, call it again to finish.
        """
        folder = self.folder
        if folder.has(self.name):
            if not folder.has(f"{self.name}/{_NAME_FILE}"):
                folder.create_text(f"{self.name}/{_NAME_FILE}", self.name)
            if folder.has(f"{CURRENT}/{_NAME_FILE}"):
                folder.rename(
                    CURRENT,
                    f"{SUPERSEDED}/{folder.read_text(f'{CURRENT}/{_NAME_FILE}')}",
                )
            folder.rename(self.name, CURRENT)
        return self.wherever_it_stands()

    def wherever_it_stands(self) -> Release:
        """Return this release, resolving its tables to the fixed path if it has been moved there."""
        return (
            self
            if self.folder.has(self.name)
            else replace(self, homes=dict.fromkeys(self.schemas, CURRENT))
        )


def sort_partitions_by_month(rows: DataFrame, date_key: str) -> DataFrame:
    """Add the `YEAR` column and sort each partition by month.

    Related rows stay together within a month and compress well. Spark can radix sort on a single integer, so the
    year is only included in the sort key when the writer requires it.
    """
    month = F.expr(f"{date_key} DIV 100")
    sort_cols = (
        [month]
        if int(rows.sparkSession.conf.get(MAX_FILE_WRITERS_CONF))
        else [YEAR, month]
    )
    return rows.selectExpr(
        "*", f"int({date_key} DIV 10000) AS {YEAR}"
    ).sortWithinPartitions(*sort_cols)


def find_latest_release(spark: SparkSession, path: str) -> Release | None:
    """Return the latest release under `path`, or None if nothing has been published."""
    folder = Folder(spark, path)
    marker_path = folder.last_matching(f"{MARKERS_DIR}/*.json")
    return (
        Release(spark, folder, **json.loads(folder.read_text(marker_path)))
        if marker_path
        else None
    )


def get_current_release(spark: SparkSession, path: str) -> Release:
    """Return the current release under `path`, raising FileNotFoundError if there is none."""
    release = find_latest_release(spark, path)
    if release is None:
        raise FileNotFoundError(f"Nothing has been published in {path}.")
    return release


def begin_release_after(
    spark: SparkSession, path: str, previous: Release | None
) -> Release:
    """Create an empty, unpublished release that can only be published as the successor of `previous`."""
    release_number = previous.number + 1 if previous else 1
    return Release(
        spark,
        Folder(spark, path),
        release_number,
        f"{release_number:08d}-{uuid.uuid4().hex[:8]}",
    )


def begin_release(spark: SparkSession, path: str) -> Release:
    """Create an empty release that replaces the current one when published."""
    return begin_release_after(spark, path, find_latest_release(spark, path))


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the directories no longer needed by the current release or any in-progress build."""
    current = get_current_release(spark, path)
    referenced_dirs = {
        current.name,
        *current.notes.get(PARTS_DIR, ()),
        *current.homes.values(),
    }
    candidate_dirs = [
        name
        for name in current.folder.matching("[0-9]" * 8 + "-*")
        if int(name[:8]) <= current.number
    ]
    candidate_dirs += [
        f"{SUPERSEDED}/{name}" for name in current.folder.matching(f"{SUPERSEDED}/*")
    ]
    return [
        current.folder / name for name in candidate_dirs if name not in referenced_dirs
    ]
