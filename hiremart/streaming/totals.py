"""Streaming aggregates: weekly funnel activity and monthly income against target.

The stream itself only deduplicates. Each micro-batch is pre-aggregated before the lookup join, which
reduces a skewed vacancy or placement key to a few rows, and is then added to the stored totals. Only
changed totals are written, and the lookup tables are materialised once per run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hiremart.cleaning.records import clean_finance_documents
from hiremart.cleaning.schemas import conform
from hiremart.functions.keys import coalesce_unknown_label
from hiremart.functions.money import safe_divide
from hiremart.model import Model, summarise
from hiremart.model.measures import merge_partial_sums
from hiremart.operators.lookups import join_null_safe
from hiremart.operators.rows import union_by_name
from hiremart.session import checkpoint_to_shared_dir
from hiremart.settings import UNKNOWN
from hiremart.sources.batches import BatchTable
from hiremart.star.finance import with_net_amount_gbp
from hiremart.streaming import runner
from hiremart.streaming.runner import CATCH_UP_CONFIG, StreamConfig
from hiremart.tables import Tables


class WeeklyActivityTable:
    """A stored table of status change counts per event-time week and owning office."""

    KEY = ("week_start", "office")
    COUNTS = (
        "cv_events",
        "interview_events",
        "offer_events",
        "placed_events",
        "other_events",
    )
    SCHEMA = f"week_start date, office string, {', '.join(f'{name} bigint' for name in COUNTS)}"

    def __init__(self, tables: Tables, path: str) -> None:
        self.tables, self.table = tables, BatchTable(
            tables.spark, path, self.SCHEMA, self.KEY
        )

    def follow(
        self, raw_history: DataFrame, config: StreamConfig = CATCH_UP_CONFIG
    ) -> StreamingQuery:
        """Start or resume the streaming query over raw status history rows."""
        events = conform(raw_history, "crm_status_history").select(
            "history_id", "joborder_id", "event_at", "status_to"
        )
        return runner.start(
            events.dropDuplicates(["history_id"]), self.table, self._add, config
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @cached_property
    def _offices(self) -> DataFrame:
        return checkpoint_to_shared_dir(
            self.tables.get("clean_job_orders", "joborder_id", "owning_office")
        )

    def _add(self, events: DataFrame, batch_id: int) -> None:
        codes = self.tables.settings.codes
        status = F.col("status_to")
        conditions = [*(status == code for code in codes), ~status.isin(*codes)]
        sum_exprs = [F.sum(name).alias(name) for name in self.COUNTS]
        batch_totals = checkpoint_to_shared_dir(
            events.groupBy(
                "joborder_id", F.trunc("event_at", "week").alias("week_start")
            )
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for condition, name in zip(conditions, self.COUNTS)
                )
            )
            .join(self._offices, "joborder_id", "left")
            .groupBy(
                "week_start", coalesce_unknown_label("owning_office").alias("office")
            )
            .agg(*sum_exprs)
        )
        grouped = union_by_name(
            [self.table.matching(batch_totals, self.KEY), batch_totals]
        ).groupBy(*self.KEY)
        self.table.commit(grouped.agg(*sum_exprs), batch_id=batch_id)


class TeamIncomeTable:
    """A stored table of net fee income against target per team and month."""

    KEY = ("team", "month_start")
    SCHEMA = (
        "team string, month_start date, documents bigint, income_gbp decimal(28,2), target_gbp decimal(28,2), "
        "income_vs_target double"
    )

    def __init__(self, tables: Tables, path: str) -> None:
        self.model, self.table = Model(tables), BatchTable(
            tables.spark, path, self.SCHEMA, self.KEY
        )

    def follow(
        self, raw_documents: DataFrame, config: StreamConfig = CATCH_UP_CONFIG
    ) -> StreamingQuery:
        """Start or resume the streaming query over raw invoices and credit notes."""
        documents = clean_finance_documents(raw_documents).drop("modified_at")
        return runner.start(
            documents.dropDuplicates(["doc_no"]), self.table, self._add, config
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @cached_property
    def _targets(self) -> DataFrame:
        team_targets = summarise(
            self.model, ["target_gbp"], ["team", "month_start_date"]
        )
        return checkpoint_to_shared_dir(team_targets.toDF(*self.KEY, "target_gbp"))

    @cached_property
    def _rates(self) -> DataFrame:
        return checkpoint_to_shared_dir(self.model.tables.get("fx_monthly_rates"))

    @cached_property
    def _teams(self) -> DataFrame:
        placements = self.model.tables.get(
            "fact_placement", "placement_ref", "consultant_key"
        )
        return checkpoint_to_shared_dir(self.model.label(placements, ["team"]))

    def _add(self, documents: DataFrame, batch_id: int) -> None:
        sum_exprs = merge_partial_sums(["documents", "income_gbp"])
        batch_totals = checkpoint_to_shared_dir(
            with_net_amount_gbp(documents, self._rates)
            .groupBy(
                "placement_ref", F.trunc("document_date", "month").alias("month_start")
            )
            .agg(
                F.count("*").alias("documents"),
                F.sum("net_amount_gbp").alias("income_gbp"),
            )
            .join(self._teams, "placement_ref", "left")
            .withColumn(
                "team",
                F.when(F.isnull("consultant_key"), UNKNOWN).otherwise(F.col("team")),
            )
            .groupBy(*self.KEY)
            .agg(*sum_exprs)
        )
        grouped = union_by_name(
            [self.table.matching(batch_totals, self.KEY), batch_totals]
        ).groupBy(*self.KEY)
        updates_df = join_null_safe(
            grouped.agg(*sum_exprs), self._targets, self.KEY, "left"
        )
        self.table.commit(
            updates_df.withColumn(
                "income_vs_target", safe_divide("income_gbp", "target_gbp")
            ),
            batch_id=batch_id,
        )
