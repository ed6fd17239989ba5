"""Build the bronze, silver and gold warehouse layers. Each build replaces its layer atomically."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hiremart.cleaning.definitions import SOURCE_BY_CLEAN_TABLE
from hiremart.cleaning.lanes import (
    HISTORY_TABLE,
    choose_bucket_count,
    partition_events_by_lane,
)
from hiremart.errors import naming_bad_data
from hiremart.functions.keys import application_id
from hiremart.session import run_concurrently, new_work_dir
from hiremart.sizing import adjusted, sized_for
from hiremart.sources.buckets import BucketSpec
from hiremart.sources.csv_exports import read_csv_export
from hiremart.sources.files import find_exports, read_document
from hiremart.sources.layout import DOCUMENT_SOURCES, SOURCES
from hiremart.sources.releases import (
    MAX_FILE_WRITERS_CONF,
    Release,
    begin_release,
    find_latest_release,
    begin_release_after,
)
from hiremart.star.definitions import (
    FACT_APPLICATION,
    FACT_DATE_KEYS,
    FACT_APPLICATION_LINE,
    STAR_TABLES,
)
from hiremart.tables import LANE, Tables
from hiremart.warehouse import BRONZE, GOLD, SILVER

log = logging.getLogger(__name__)

# Load status of a source: export loaded, previous table carried forward because there is no export, or neither exists.
LOADED, KEPT, ABSENT = "loaded", "kept", "absent"

# Ids and timestamps are mostly increasing, so they benefit from Parquet v2 delta encoding.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}
# Maximum year partitions of a fact that a task writes concurrently. Spark sorts any remaining rows by partition.
MAX_OPEN_YEAR_PARTITIONS = 16


@naming_bad_data()
def load_bronze(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    locations: Mapping[str, str] | None = None,
    **notes: Any,
) -> Release:
    """Ingest every export as raw text, without casting, trimming, filtering or deduplicating.

    A source with no export keeps its previously loaded table, or is skipped if it has none. Both cases are
    logged, and `outcomes` in the release's notes records the load status of each source.
    """
    exports = find_exports(spark, source_dir, locations)
    previous = find_latest_release(spark, f"{warehouse_dir}/{BRONZE}")
    release = begin_release_after(spark, f"{warehouse_dir}/{BRONZE}", previous)

    def ingest_source(source: str) -> None:
        reader = read_document if source in DOCUMENT_SOURCES else read_csv_export
        if (df := reader(spark, exports[source])) is not None:
            release.write(source, df, **COMPACT_PARQUET_OPTIONS)

    run_concurrently(spark, ingest_source, exports)
    outcomes = {
        source: LOADED if source in release.schemas else ABSENT for source in SOURCES
    }
    for source in previous.schemas.keys() - release.schemas.keys() if previous else ():
        release.keep(source, previous)
        outcomes[source] = KEPT
    if missing := [
        f"{source} ({outcome})"
        for source, outcome in outcomes.items()
        if outcome != LOADED
    ]:
        log.warning("No export in %s for: %s", source_dir, ", ".join(missing))
    return release.publish(outcomes=outcomes, **notes)


def build_silver(sources: Tables, warehouse_dir: str, **notes: Any) -> Release:
    """Write the 17 cleaned tables. Writing evaluates every value, so parse errors surface here.

    The event log is shuffled once into buckets, which the star schema build and data checks reuse without reshuffling.
    """
    release = begin_release(sources.spark, f"{warehouse_dir}/{SILVER}")
    return _write_tables(sources, list(SOURCE_BY_CLEAN_TABLE), release).publish(**notes)


def build_gold(
    cleaned: Tables, warehouse_dir: str, only: Sequence[str] = STAR_TABLES, **notes: Any
) -> Release:
    """Write the 15 star schema tables and the vacancy keys shared by four of the fact tables.

    Fact tables are partitioned by year and sorted by month, so reports can skip months outside their date range.
    """
    release = begin_release(cleaned.spark, f"{warehouse_dir}/{GOLD}")
    return _write_tables(cleaned, ["vacancy_keys", *only], release).publish(**notes)


def materialise_facts(tables: Tables, *facts: str) -> Tables:
    """Return `tables` with the given facts materialised, writing them to a working directory if needed."""
    if all(map(tables.is_stored, facts)):
        return tables
    return tables.with_stored(
        build_gold(tables, new_work_dir(tables.spark, "warehouse"), facts).readers()
    )


def materialise_layers(tables: Tables) -> Tables:
    """Return `tables` with the silver and gold layers materialised, writing them to a working directory if needed.

    Useful for jobs that read most tables several times.
    """
    for names, build_layer in (
        (SOURCE_BY_CLEAN_TABLE, build_silver),
        (STAR_TABLES, build_gold),
    ):
        if not all(map(tables.is_stored, names)):
            tables = tables.with_stored(
                build_layer(tables, new_work_dir(tables.spark, "warehouse")).readers()
            )
    return tables


@naming_bad_data()
def _write_tables(tables: Tables, names: Sequence[str], release: Release) -> Release:
    """Write tables concurrently. Each table waits for its dependencies and reads their materialised output."""
    locks = {name: Lock() for name in names}

    def read_materialised(name: str) -> DataFrame:
        write_if_missing(name)
        return release.read(name)

    def write_if_missing(name: str) -> None:
        with locks[name]:
            if name not in release.schemas:
                _write_table(
                    tables.building(
                        name,
                        {other: partial(read_materialised, other) for other in names},
                    ),
                    name,
                    release,
                )

    with adjusted(tables.spark, {MAX_FILE_WRITERS_CONF: str(MAX_OPEN_YEAR_PARTITIONS)}):
        run_concurrently(tables.spark, write_if_missing, names)
    return release


def _write_table(tables: Tables, name: str, release: Release) -> None:
    if (
        name == HISTORY_TABLE
        and (
            events := partition_events_by_lane(
                tables, num_buckets := choose_bucket_count(tables)
            )
        )
        is not None
    ):
        df = events.distinct()
        layout = {"buckets": BucketSpec(LANE, num_buckets)}
    else:
        df = tables.get(name)
        layout = {"by_date": FACT_DATE_KEYS.get(name)}
    if name in (FACT_APPLICATION, FACT_APPLICATION_LINE):
        layout["computed_last"] = {"application_id": application_id()}
    with sized_for(df):
        release.write(name, df, **layout, **COMPACT_PARQUET_OPTIONS)
