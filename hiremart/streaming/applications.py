"""Maintain each application's current status from late, duplicate or out-of-order status events.

The stream is stateless. Each micro-batch drops events whose IDs were already processed and merges the rest with
the stored rows. Parallelism can therefore scale with the batch size, and a restart has no state to load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hiremart.cleaning.records import status_events
from hiremart.cleaning.schemas import conform
from hiremart.functions.keys import APPLICATION_KEY, indicator
from hiremart.operators.rows import union_by_name
from hiremart.operators.skew import crowded_keys
from hiremart.sizing import sized_for
from hiremart.sources.batches import BatchTable
from hiremart.star.funnel import event_sort_key
from hiremart.streaming import runner
from hiremart.streaming.runner import CATCH_UP_CONFIG, StreamConfig
from hiremart.tables import Tables

# Batches up to this row count filter the stored table by their keys, so only matching rows are shuffled.
SMALL_BATCH = 500_000

# IDs are stored as bitmaps, with 64 consecutive IDs per word. Null IDs map to a reserved word index.
_BITMAP_EXPRS = (
    f"coalesce(shiftright(history_id, 6), {2**62}L) AS word",
    "coalesce(shiftleft(1L, int(history_id & 63)), 1L) AS bit",
)


class ApplicationStateTable:
    """A stored table with one row per application. Each micro-batch upserts only the rows it changed."""

    SCHEMA = (
        "candidate_id bigint, joborder_id bigint, event_count bigint, first_event_at timestamp_ntz, "
        "last_event_at timestamp_ntz, current_status int, furthest_status int, is_open int"
    )

    def __init__(self, tables: Tables, path: str) -> None:
        # Each row also tracks the event that set its current status. That timestamp is null if it equals `last_event_at`.
        storage_schema = (
            f"{self.SCHEMA}, latest_history_id bigint, latest_event_at timestamp_ntz"
        )
        self.tables = tables
        self.table = BatchTable(tables.spark, path, storage_schema, APPLICATION_KEY)
        self.ids = BatchTable(
            tables.spark,
            f"{path}/ids",
            "word bigint, bits bigint, arrivals bigint, batch_id bigint",
        )

    def follow(
        self, raw_history: DataFrame, config: StreamConfig = CATCH_UP_CONFIG
    ) -> StreamingQuery:
        """Start or resume the streaming query over raw status history rows."""
        if self.table.notes.get("batch_id", -1) > self.ids.notes.get("batch_id", -1):
            raise ValueError(
                f"{self.table.path} lacks the ids of its events. Follow the log into a new folder."
            )
        return runner.start(raw_history, self.table, self._merge, config)

    def read(self) -> DataFrame:
        return self.table.read().drop("latest_history_id", "latest_event_at")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record the batch's event IDs, then merge its new events. A retried batch ignores the IDs it recorded itself."""
        typed_df = conform(batch_df, "crm_status_history")
        if batch_id > self.ids.notes.get("batch_id", -1):
            self._record_ids(typed_df, batch_id)
        ids = self.ids.read()
        batch_id_col = F.col("batch_id")
        current_ids = ids.where(batch_id_col == batch_id)
        row_count, min_word, max_word = current_ids.selectExpr(
            "zeroifnull(sum(arrivals))", "min(word)", "max(word)"
        ).first()
        previous_ids = ids.where(
            (batch_id_col < batch_id) & F.col("word").between(min_word, max_word)
        )

        events = status_events(batch_df, self.tables.get("clean_merges"))
        is_small_batch = row_count <= SMALL_BATCH
        is_skewed = not is_small_batch and bool(
            crowded_keys(typed_df, ["source_candidate_id", "joborder_id"])
        )
        stored_df = self.table.history(events if is_small_batch else None)
        updates_df = self._changed_states(
            _deduplicate_new_events(events, previous_ids), stored_df, is_skewed
        )
        with sized_for(updates_df, row_count):
            self.table.commit(
                updates_df, combine_files=is_small_batch, batch_id=batch_id
            )

    def _record_ids(self, events: DataFrame, batch_id: int) -> None:
        by_word = events.selectExpr(*_BITMAP_EXPRS).groupBy("word")
        bitmaps_df = by_word.agg(
            F.bit_or("bit").alias("bits"), F.count("*").alias("arrivals")
        )
        self.ids.commit(
            bitmaps_df.withColumn("batch_id", F.lit(batch_id)).sortWithinPartitions(
                "word"
            ),
            batch_id=batch_id,
        )

    def _changed_states(
        self, events: DataFrame, stored_df: DataFrame, is_skewed: bool
    ) -> DataFrame:
        """Return the updated state of each application that has new events.

        Stored row versions are cumulative, so older versions do not affect the result. Events are smaller than
        their partial aggregates, so they are shuffled without map-side aggregation unless the batch is skewed.
        """
        codes = self.tables.settings.codes
        status = F.col("current_status")
        is_new_event = F.isnull("event_count")
        incoming_df = events.selectExpr(
            *APPLICATION_KEY,
            "event_at AS last_event_at",
            "status_to AS current_status",
            "history_id AS latest_history_id",
        )
        df = union_by_name([incoming_df, stored_df])
        df = df if is_skewed else df.repartition(*APPLICATION_KEY)
        event_columns = {
            "first_event_at": F.col("last_event_at"),
            "furthest_status": F.when(status.isin(*codes), status),
            "is_open": indicator(
                status.isin(codes.submitted, codes.interview, codes.offer)
            ),
        }
        df = df.withColumns(
            {
                name: F.when(is_new_event, expr).otherwise(F.col(name))
                for name, expr in event_columns.items()
            }
        )
        df = df.withColumn(
            "latest_event_at", F.coalesce("latest_event_at", "last_event_at")
        )
        agg_exprs = (
            "count_if(event_count IS NULL) AS added",
            "count_if(event_count IS NULL) + zeroifnull(max(event_count)) AS event_count",
            "min(first_event_at) AS first_event_at",
            "max(last_event_at) AS last_event_at",
            "max_by(current_status, position) AS current_status",
            "max(furthest_status) AS furthest_status",
            "min(is_open) AS is_open",
            "max_by(latest_history_id, position) AS latest_history_id",
            "nullif(max(nvl2(latest_history_id, latest_event_at, NULL)), max(last_event_at)) AS latest_event_at",
        )
        states_df = (
            df.withColumn("position", event_sort_key("latest_"))
            .groupBy(*APPLICATION_KEY)
            .agg(*map(F.expr, agg_exprs))
        )
        return states_df.where("added > 0")


def _deduplicate_new_events(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one event per ID not already in the bitmaps. The join and the deduplication share a single shuffle."""
    seen_df = ids.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    by_word = events.selectExpr(
        "history_id", *APPLICATION_KEY, "event_at", "status_to", _BITMAP_EXPRS[0]
    ).repartition("word")
    unseen_df = (
        by_word.join(seen_df, "word", "left")
        .selectExpr("*", _BITMAP_EXPRS[1])
        .where("(zeroifnull(bits) & bit) = 0")
    )
    return unseen_df.dropDuplicates(["word", "history_id"])
