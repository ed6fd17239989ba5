"""Funnel drop-off by stage and exit reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremart.cleaning.lanes import with_stored_lanes
from hiremart.functions.dates import first_of_month_key
from hiremart.functions.money import safe_divide
from hiremart.star.calendar import with_date_attributes
from hiremart.star.funnel import event_sort_key, aggregate_events, with_funnel_columns
from hiremart.star.keys import with_stage_key
from hiremart.tables import Tables

_STATUS_COLUMNS = ("status_from", "status_to")


def exit_reasons(tables: Tables) -> DataFrame:
    """Count funnel exits by fiscal year of submission, stage exited and exit status.

    Each application is counted once, at its first transition to a non-funnel status, even if it was later placed or
    reopened. `share_of_stage` is relative to the year's exits from the same status, and `share_of_cvs` to all of the
    year's applications.
    """
    codes = tables.settings.codes
    exit_sort_key = F.when(~F.col("status_to").isin(*codes), event_sort_key())
    first_exit_aggs = (
        F.min_by(status_col, exit_sort_key).alias(status_col)
        for status_col in _STATUS_COLUMNS
    )
    applications = aggregate_events(
        with_stored_lanes(tables, "status_events"), codes, *first_exit_aggs
    )
    monthly_totals = (
        with_funnel_columns(applications, "submitted_date_key", "is_exited")
        .groupBy(
            first_of_month_key("submitted_date_key").alias("date_key"),
            "is_exited",
            *_STATUS_COLUMNS,
        )
        .agg(
            F.count("*").alias("applications"),
            F.sum(F.datediff("exit_date", "submitted_date")).alias("days"),
        )
    )
    for status_col in _STATUS_COLUMNS:
        monthly_totals = with_stage_key(
            monthly_totals, status_col, tables, f"{status_col}_key"
        )

    keys = ["fiscal_year", "status_from_key", "status_to_key"]
    stages = tables.get("dim_stage")
    year_window = Window.partitionBy("fiscal_year")
    stage_window = Window.partitionBy(*keys[:2], "is_exited")
    metrics = {
        "share_of_stage": safe_divide(
            "applications", F.sum("applications").over(stage_window)
        ),
        "share_of_cvs": safe_divide(
            "applications", F.sum("applications").over(year_window)
        ),
        "avg_days_to_exit": safe_divide("days", "applications"),
    }
    return (
        with_date_attributes(monthly_totals, ["fiscal_year"], tables.settings)
        .groupBy(*keys, "is_exited")
        .agg(*(F.sum(name).alias(name) for name in ("applications", "days")))
        .withColumns(metrics)
        .where("is_exited = 1")
        .join(
            stages.selectExpr(
                "stage_key AS status_from_key", "funnel_stage AS stage_left"
            ),
            "status_from_key",
        )
        .join(
            stages.selectExpr(
                "stage_key AS status_to_key", "status_name AS exit_status"
            ),
            "status_to_key",
        )
        .select(*keys, "stage_left", "exit_status", "applications", *metrics)
    )
