"""Entry points for incremental jobs that only require a folder of extracts or a built warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.incremental.applications import RestatedSnapshot
from hiremart.session import new_work_dir
from hiremart.warehouse import open_tables


def late_merge_restatement(
    spark: SparkSession, folder: str, recorded_from: date = date(2025, 4, 1)
) -> DataFrame:
    """Return the applications to delete, insert or update due to merges recorded on or after `recorded_from`.

    The snapshot is built from the earlier merges only, then restated with the late ones.
    """
    tables = open_tables(spark, folder)
    history_df = tables.get("crm_status_history")
    merges_df = tables.get("clean_merges")
    is_late = F.to_date("modified_at") >= F.lit(recorded_from)
    snapshot = RestatedSnapshot(
        spark, new_work_dir(spark, "applications"), tables.settings.codes
    )
    snapshot.build(history_df, merges_df.where(~is_late))
    return snapshot.restate(history_df, merges_df, merges_df.where(is_late))
