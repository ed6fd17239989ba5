"""Skew-aware partitioning of the status log, shared by all per-application and per-candidate steps.

The partition key (`LANE`) is normally the candidate id. Skewed candidates use a hash of the application key instead,
so that no single task receives all their events. Once the log is partitioned, deduplication, aggregation by
application, event ordering and candidate lookups need no further shuffle of it. The cleaned log is bucketed by this key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.cleaning.records import HISTORY_COLUMNS
from hiremart.functions.keys import APPLICATION_KEY
from hiremart.operators.skew import crowded_keys, estimate_size_bytes
from hiremart.sizing import estimate_partitions
from hiremart.tables import LANE, Tables

HISTORY_TABLE = "clean_status_history"
# A log up to this size fits in a single task, so skew detection is skipped.
BYTES_PER_TASK = 64 * 2**20
LEAST_BYTES_PER_BUCKET = 2**19
# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000

# Skewed candidate ids are kept in the `LANE` column's metadata, so they are persisted with the table.
_SKEWED_CANDIDATES = "busy_candidates"
# Maps each column to the one it usually duplicates, in the order they must be restored after the shuffle.
_REDUNDANT_COLUMNS = {
    "candidate_id": LANE,
    "source_candidate_id": "candidate_id",
    "modified_at": "event_at",
}


def application_keys(events: DataFrame) -> list[str]:
    """Return the grouping keys for events. Including `LANE` leaves the groups unchanged but avoids a shuffle."""
    return [LANE, *APPLICATION_KEY] if LANE in events.columns else list(APPLICATION_KEY)


def with_stored_lanes(tables: Tables, log_table: str, *columns: str) -> DataFrame:
    """Return the status log, or selected columns of it, preferring the stored history if that includes `LANE`."""
    if tables.is_stored_with(HISTORY_TABLE, LANE):
        return tables.get(HISTORY_TABLE, *(columns or HISTORY_COLUMNS), LANE)
    return tables.get(log_table, *columns)


def partition_events_by_lane(
    tables: Tables, num_partitions: int | None = None
) -> DataFrame | None:
    """Return the status events partitioned by `LANE`, or None if a single application would skew its partition."""
    if tables.is_stored_with(HISTORY_TABLE, LANE):
        return with_stored_lanes(tables, HISTORY_TABLE)
    events = tables.get("status_events")
    candidate_id = F.col("candidate_id")
    skewed_ids = []
    if _estimate_log_bytes(tables) > BYTES_PER_TASK:
        skewed_ids = sorted(
            key
            for (key,) in crowded_keys(
                events.where(candidate_id.isNotNull()), ["candidate_id"]
            )
        )
    if skewed_ids and crowded_keys(
        events.where(candidate_id.isin(skewed_ids)), APPLICATION_KEY
    ):
        return None
    partition_key = F.when(
        candidate_id.isin(skewed_ids), F.xxhash64(*APPLICATION_KEY)
    ).otherwise(candidate_id)
    keyed_events = events.select(
        "*", partition_key.alias(LANE, metadata={_SKEWED_CANDIDATES: skewed_ids})
    )
    return _repartition_by_lane(keyed_events, num_partitions)


def choose_bucket_count(tables: Tables) -> int:
    """Return the session's shuffle partition count as the bucket count, adjusted for very small or large logs."""
    num_partitions = max(
        int(tables.spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_partitions(_get_status_log(tables)),
    )
    return min(
        math.ceil(_estimate_log_bytes(tables) / LEAST_BYTES_PER_BUCKET) or 1,
        num_partitions,
        MAX_BUCKETS,
    )


def with_candidate_column(
    rows: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Left join a candidate column. Skewed candidates are broadcast, so rows partitioned by `LANE` are not shuffled."""
    lookup_df = candidates.select("candidate_id", column)
    if LANE not in rows.columns:
        return rows.join(lookup_df, "candidate_id", "left")
    joined_df = rows.join(lookup_df.toDF(LANE, column), LANE, "left")
    if not (skewed_ids := rows.schema[LANE].metadata[_SKEWED_CANDIDATES]):
        return joined_df
    is_skewed = F.col("candidate_id").isin(skewed_ids)
    joined_df = joined_df.join(
        F.broadcast(lookup_df.where(is_skewed).toDF("candidate_id", "_of_busy")),
        "candidate_id",
        "left",
    )
    return joined_df.withColumn(
        column, F.when(is_skewed, F.col("_of_busy")).otherwise(F.col(column))
    ).drop("_of_busy")


def _repartition_by_lane(events: DataFrame, num_partitions: int | None) -> DataFrame:
    """Repartition by `LANE`, encoding values that duplicate another column as flags to reduce shuffle size."""
    dtypes = dict(events.dtypes)
    redundant = {
        name: other
        for name, other in _REDUNDANT_COLUMNS.items()
        if name in dtypes and dtypes[name] == dtypes.get(other)
    }
    flags = {name: f"_repeats_{name}" for name in redundant}
    rows = events.withColumns(
        {
            flags[name]: F.col(name).eqNullSafe(F.col(other))
            for name, other in redundant.items()
        }
    )
    rows = rows.withColumns(
        {name: F.when(~F.col(flags[name]), F.col(name)) for name in redundant}
    )
    rows = (
        rows.repartition(num_partitions, LANE)
        if num_partitions
        else rows.repartition(LANE)
    )
    for name, other in redundant.items():
        rows = rows.withColumn(
            name, F.when(F.col(flags[name]), F.col(other)).otherwise(F.col(name))
        )
    return rows.drop(*flags.values())


def _get_status_log(tables: Tables) -> DataFrame:
    return tables.get(
        HISTORY_TABLE if tables.is_stored(HISTORY_TABLE) else "crm_status_history"
    )


def _estimate_log_bytes(tables: Tables) -> int:
    return estimate_size_bytes(_get_status_log(tables))
