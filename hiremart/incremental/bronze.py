"""Incrementally load bronze tables, using a high watermark per source."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hiremart.cleaning.schemas import parse_audit_time, filter_modified_after
from hiremart.operators.rows import get_schema_ddl
from hiremart.session import run_concurrently
from hiremart.sources.batches import BatchTable


class LoadResult(NamedTuple):
    """Load metrics for one source. `loaded_until` is its watermark: the latest stored audit time, in ISO format."""

    source: str
    appended_rows: int
    stored_rows: int
    loaded_until: str | None


def get_bronze_table(export_df: DataFrame, source: str, store_dir: str) -> BatchTable:
    """Return the bronze table for a source, with the same schema as its export."""
    return BatchTable(
        export_df.sparkSession, f"{store_dir}/{source}", get_schema_ddl(export_df)
    )


def append_modified(export_df: DataFrame, source: str, store_dir: str) -> LoadResult:
    """Append the raw rows whose audit time is later than the stored watermark.

    Filtering on audit time rather than business date picks up late-arriving records.
    """
    table = get_bronze_table(export_df, source, store_dir)
    audit_time = parse_audit_time(export_df, source)
    watermark = table.notes.get("loaded_until")
    stored_count = table.notes.get("stored_rows", 0)
    modified_df = (
        filter_modified_after(export_df, source, watermark) if watermark else export_df
    )
    observation = Observation()
    table.commit(
        modified_df.observe(
            observation,
            F.count("*").alias("rows"),
            F.max(audit_time).cast("string").alias("until"),
        ),
        loaded_until=lambda: observation.get["until"] or watermark,
        stored_rows=lambda: stored_count + observation.get["rows"],
    )
    return LoadResult(
        source,
        observation.get["rows"],
        table.notes["stored_rows"],
        table.notes["loaded_until"],
    )


def load_modified(
    spark: SparkSession, exports: Mapping[str, DataFrame], store_dir: str
) -> list[LoadResult]:
    """Load several sources concurrently, each from its own watermark."""
    results = run_concurrently(
        spark,
        lambda source: append_modified(exports[source], source, store_dir),
        exports,
    )
    return list(results.values())
