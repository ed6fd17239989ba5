"""Vacancy fill rate, status and time to fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremart.functions.keys import APPLICATION_KEY, coalesce_unknown_label
from hiremart.functions.money import safe_divide
from hiremart.model import Model, drill
from hiremart.operators.grouping import aggregate_grouping_sets, levels
from hiremart.star.finance import with_fill_dates
from hiremart.tables import Tables


def _jobs_with_placements(tables: Tables) -> DataFrame:
    """Return vacancies with their `age` in days on the as-of date and their `placements` count."""
    placement_counts = (
        tables.get("clean_placements", "joborder_id").groupBy("joborder_id").count()
    )
    age = F.datediff(F.lit(tables.settings.as_of), "created_at")
    jobs = tables.get("clean_job_orders").join(placement_counts, "joborder_id", "left")
    return jobs.withColumns({"placements": F.zeroifnull("count"), "age": age})


def fill_rate(tables: Tables, mature_after_days: int = 120) -> DataFrame:
    """Return the share of vacancies with a placement by discipline, among those old enough to have been filled."""
    jobs = _jobs_with_placements(tables).where(F.col("age") >= mature_after_days)
    return aggregate_grouping_sets(
        jobs.select(
            coalesce_unknown_label("discipline").alias("discipline"), "placements"
        ),
        levels("discipline"),
        "level",
        F.count("placements").alias("mature_jobs"),
        F.count_if(F.col("placements") > 0).alias("filled_jobs"),
        always_total=True,
    ).withColumn("fill_rate", safe_divide("filled_jobs", "mature_jobs"))


def vacancy_status(tables: Tables, active_for_days: int = 75) -> DataFrame:
    """Derive each vacancy's status from its placements and age, and compare it with the CRM status.

    The data cannot distinguish closed vacancies from those on hold, so both match a derived status of 'Closed'.
    """
    derived_status = (
        F.when(F.col("placements") >= F.col("openings"), "Full")
        .when(F.col("age") < active_for_days, "Active")
        .otherwise("Closed")
    )
    crm_status = F.col("job_status")
    return _jobs_with_placements(tables).select(
        "joborder_id",
        "openings",
        "placements",
        derived_status.alias("derived_status"),
        crm_status.alias("recorded_status"),
        F.when(crm_status == "OnHold", "Closed")
        .otherwise(crm_status)
        .eqNullSafe(derived_status)
        .alias("agrees"),
    )


def time_to_offer(model: Model) -> DataFrame:
    """Return average days from vacancy opening to the hire's first offer, by work arrangement and discipline."""
    grouping_sets = levels("work_arrangement", "vacancy_discipline", total=False)
    return drill(
        model, ["placements", "count_days_to_fill", "avg_days_to_fill"], grouping_sets
    ).withColumnsRenamed(
        {
            "vacancy_discipline": "discipline",
            "count_days_to_fill": "measured",
            "avg_days_to_fill": "avg_days_to_offer",
        }
    )


def working_days_to_fill(
    tables: Tables, visible_tables: Tables | None = None
) -> DataFrame:
    """Return each placement's time to fill in working days, from the opening date (exclusive) to the offer date.

    The date dimension has one row per day regardless of data volume, so its running count of working days is
    computed in a single partition and broadcast. Each duration is then the difference of two running counts.
    `visible_tables` restricts the placements but not their dates, which may come from another team's vacancy.
    """
    running_count = F.sum(F.col("is_working_day").cast("int")).over(
        Window.orderBy("calendar_date")
    )
    calendar = F.broadcast(
        tables.get("dim_date", "calendar_date", "is_working_day").select(
            "calendar_date", running_count
        )
    )
    elapsed = F.col("until_offer") - F.col("until_created")
    return (
        with_fill_dates(
            (visible_tables or tables).get(
                "clean_placements", "placement_ref", *APPLICATION_KEY
            ),
            tables,
        )
        .join(calendar.toDF("created_date", "until_created"), "created_date", "left")
        .join(calendar.toDF("offer_date", "until_offer"), "offer_date", "left")
        .select(
            "placement_ref",
            "created_date",
            "offer_date",
            F.datediff("offer_date", "created_date").alias("calendar_days"),
            F.when(elapsed < 0, 0).otherwise(elapsed).cast("int").alias("working_days"),
        )
    )
