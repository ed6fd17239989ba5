"""Open the firm's tables at any pipeline stage, from raw exports to the final star schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hiremart.cleaning import definitions as cleaning
from hiremart.operators.rows import literal_rows
from hiremart.settings import Settings
from hiremart.sources.layout import (
    SOURCES,
    get_extract_name,
    build_extract_readers,
    get_extract_schema,
)
from hiremart.sources.releases import (
    MARKERS_DIR,
    Release,
    get_current_release,
    find_latest_release,
)
from hiremart.sources.storage import Folder
from hiremart.star import definitions as star
from hiremart.tables import Reader, Tables

# Warehouse layers: raw sources as text (bronze), typed tables (silver) and the star schema (gold).
BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
# Subdirectory of a warehouse or export that holds the star schema's monthly totals.
TOTALS_DIR = "totals"

DEFINITIONS = {**cleaning.DEFINITIONS, **star.DEFINITIONS}


def tables_from_readers(
    spark: SparkSession, readers: Mapping[str, Reader], settings: Settings | None = None
) -> Tables:
    """Build a catalog of the tables in `readers` and those derived from them. Settings default to the session's."""
    return Tables(spark, readers, DEFINITIONS, settings or Settings.of(spark))


def from_dataframes(
    spark: SparkSession,
    dataframes: Mapping[str, DataFrame],
    settings: Settings | None = None,
) -> Tables:
    """Build a catalog from arbitrary DataFrames, keyed by source, cleaned or star schema table name."""
    return tables_from_readers(
        spark, {name: partial(dataframes.get, name) for name in dataframes}, settings
    )


def open_warehouse(
    spark: SparkSession, path: str, settings: Settings | None = None, up_to: str = GOLD
) -> Tables:
    """Open the current release of each warehouse layer, up to and including `up_to`.

    A source that has never been loaded is read as an empty table.
    """
    readers: dict[str, Reader] = {}
    for layer in LAYERS[: LAYERS.index(up_to) + 1]:
        if release := find_latest_release(spark, f"{path}/{layer}"):
            if layer == BRONZE:
                readers = {
                    name: partial(
                        literal_rows,
                        spark,
                        [],
                        get_extract_schema(get_extract_name(name)),
                    )
                    for name in SOURCES
                }
            readers.update(release.readers())
    if not readers:
        raise FileNotFoundError(
            f"No warehouse layer up to {up_to} has been built in {path}."
        )
    tables = tables_from_readers(spark, readers, settings)
    return _with_totals(tables, path, release) if release and up_to == GOLD else tables


def load_exported_tables(release: Release, settings: Settings | None = None) -> Tables:
    """Load an export's tables, mapping display labels back to warehouse column names."""

    def read_table(name: str) -> DataFrame:
        return release.read(name).toDF(*release.notes["columns"][name])

    return tables_from_readers(
        release.spark,
        {name: partial(read_table, name) for name in release.schemas},
        settings,
    )


def open_export(
    spark: SparkSession, path: str, settings: Settings | None = None
) -> Tables:
    """Open the star schema most recently published to an export directory."""
    release = get_current_release(spark, path)
    return _with_totals(
        load_exported_tables(release.wherever_it_stands(), settings), path, release
    )


def open_star(
    spark: SparkSession, path: str, settings: Settings | None = None
) -> tuple[Release, Tables]:
    """Return the current star schema release of an export or warehouse, and its tables without precomputed totals."""
    if export_release := find_latest_release(spark, path):
        return export_release, load_exported_tables(
            export_release.wherever_it_stands(), settings
        )
    gold_release = get_current_release(spark, f"{path}/{GOLD}")
    return gold_release, tables_from_readers(spark, gold_release.readers(), settings)


def get_totals_fingerprint(star_release: Release, settings: Settings) -> list:
    """Return the inputs that determine the monthly totals: the release name and the status codes."""
    return [star_release.name, *settings.codes]


def open_tables(
    spark: SparkSession, path: str, settings: Settings | None = None
) -> Tables:
    """Open the tables in a directory containing a published export, a warehouse or Parquet source extracts."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"There is no folder {path}.")
    if folder.has(MARKERS_DIR):
        return open_export(spark, path, settings)
    if any(map(folder.has, LAYERS)):
        return open_warehouse(spark, path, settings)
    return tables_from_readers(spark, build_extract_readers(spark, path), settings)


def _with_totals(tables: Tables, path: str, star_release: Release) -> Tables:
    totals_release = find_latest_release(tables.spark, f"{path}/{TOTALS_DIR}")
    is_current = totals_release and totals_release.notes[
        "stamp"
    ] == get_totals_fingerprint(star_release, tables.settings)
    return tables.with_summaries(totals_release.readers()) if is_current else tables
