"""Incrementally update the application snapshot from status changes and candidate merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.cleaning.records import drop_merged_candidates, status_events
from hiremart.cleaning.schemas import conform
from hiremart.functions.keys import APPLICATION_KEY
from hiremart.operators.lookups import distinct_keys
from hiremart.operators.rows import union_by_name
from hiremart.session import checkpoint_to_shared_dir
from hiremart.settings import DEFAULT_SETTINGS, FunnelCodes
from hiremart.sources.batches import DELETED_COLUMN, BatchTable
from hiremart.star.funnel import (
    MILESTONE_DATES,
    MILESTONE_KEYS,
    aggregate_events,
    merge_states,
    with_funnel_columns,
)

_APPLICATION_KEY_SCHEMA = "candidate_id bigint, joborder_id bigint"


class ApplicationSnapshot:
    """An accumulating snapshot with one row per application, updated from batches of status changes.

    Each row holds enough state to merge any later event, including back-dated and duplicate ones, so
    earlier batches are never reread.
    """

    SCHEMA = (
        f"{_APPLICATION_KEY_SCHEMA}, {', '.join(f'{name} date' for name in MILESTONE_DATES)}, "
        "latest struct<event_at: timestamp_ntz, history_id: bigint, status_to: int>, first_batch int, last_batch int"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        codes: FunnelCodes = DEFAULT_SETTINGS.codes,
    ) -> None:
        self.table = BatchTable(spark, path, self.SCHEMA, APPLICATION_KEY)
        self.codes = codes

    def merge(self, raw_history: DataFrame, merges: DataFrame, batch: int) -> bool:
        """Merge raw status log rows as batch number `batch`. Return False if that batch was already committed.

        Only applications affected by the batch are written.
        """
        committed_batches = self.table.notes.get("batches", [])
        if batch in committed_batches:
            return False
        batch_col = F.lit(batch)
        incoming_df = aggregate_events(status_events(raw_history, merges), self.codes)
        incoming_df = incoming_df.withColumns(
            {"first_batch": batch_col, "last_batch": batch_col}
        )
        merged_df = merge_states(
            union_by_name(
                [incoming_df, self.table.matching(incoming_df, APPLICATION_KEY)]
            ),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
        self.table.commit(merged_df, batches=[*committed_batches, batch])
        return True

    def read(self) -> DataFrame:
        funnel_cols = (*MILESTONE_KEYS, "is_open", "current_status")
        return with_funnel_columns(self.table.read(), *funnel_cols).select(
            *APPLICATION_KEY, *funnel_cols, "first_batch", "last_batch"
        )


class RestatedSnapshot:
    """A stored snapshot that is restated when late-arriving merges identify duplicate candidates."""

    VALUES = ("event_count", *MILESTONE_KEYS)
    SCHEMA = f"{_APPLICATION_KEY_SCHEMA}, event_count bigint, {', '.join(f'{name} int' for name in MILESTONE_KEYS)}"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        codes: FunnelCodes = DEFAULT_SETTINGS.codes,
    ) -> None:
        self.table = BatchTable(spark, path, self.SCHEMA, APPLICATION_KEY)
        self.codes = codes

    def build(self, raw_history: DataFrame, merges: DataFrame) -> None:
        """Build and store the snapshot from the full status log and the merges known so far."""
        self.table.replace(self._fold(status_events(raw_history, merges)))

    def restate(
        self, raw_history: DataFrame, merges: DataFrame, late_merges: DataFrame
    ) -> DataFrame:
        """Apply `late_merges`, which `merges` must already include, and return the changed rows.

        A merge only moves events between its two candidates, so only those are re-aggregated.
        Each row has an `action`; deletes carry the stored values, inserts and updates the new ones.
        """
        candidate_ids_df = late_merges.selectExpr(
            "explode(array(old_candidate_id, new_candidate_id)) AS candidate_id"
        )
        affected_df = distinct_keys(candidate_ids_df, ["candidate_id"])
        merge_map_df = merges.selectExpr(
            "new_candidate_id AS source_candidate_id",
            "old_candidate_id AS candidate_id",
        )
        survivors_df = drop_merged_candidates(affected_df, merges).withColumn(
            "source_candidate_id", F.col("candidate_id")
        )
        id_map_df = union_by_name(
            [survivors_df, merge_map_df.join(affected_df, "candidate_id", "left_semi")]
        )
        events_df = conform(raw_history, "crm_status_history").join(
            id_map_df, "source_candidate_id"
        )
        after_df = self._fold(events_df).select(
            *APPLICATION_KEY, F.struct(*self.VALUES).alias("after")
        )
        existing_df = self.table.matching(candidate_ids_df, ["candidate_id"])
        before_df = existing_df.select(
            *APPLICATION_KEY, F.struct(*self.VALUES).alias("before")
        )
        action = (
            F.when(F.isnull("after"), "delete")
            .when(F.isnull("before"), "insert")
            .otherwise("update")
        )
        changes_df = checkpoint_to_shared_dir(
            before_df.join(after_df, APPLICATION_KEY, "full")
            .where("NOT before <=> after")
            .select(
                *APPLICATION_KEY,
                action.alias("action"),
                F.coalesce("after", "before").alias("shown"),
            )
            .select(*APPLICATION_KEY, "action", "shown.*")
        )
        self.table.commit(
            changes_df.withColumn(DELETED_COLUMN, F.col("action") == "delete")
        )
        return changes_df

    def read(self) -> DataFrame:
        return self.table.read()

    def _fold(self, events_df: DataFrame) -> DataFrame:
        deduplicated_df = events_df.select(
            "history_id", *APPLICATION_KEY, "event_at", "status_to"
        ).distinct()
        aggregated_df = aggregate_events(
            deduplicated_df, self.codes, F.count("*").alias("event_count")
        )
        return with_funnel_columns(aggregated_df, *MILESTONE_KEYS).select(
            *APPLICATION_KEY, *self.VALUES
        )
