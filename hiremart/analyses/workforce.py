"""Headcount, seniority, productivity and reporting lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremart.functions.dates import tenure_months
from hiremart.functions.keys import coalesce_unknown_label
from hiremart.functions.money import TOTAL_TYPE, safe_divide
from hiremart.model import Model, summarise
from hiremart.model.measures import merge_partial_sums
from hiremart.operators.chains import aggregate_subtrees
from hiremart.operators.grouping import aggregate_grouping_sets, levels
from hiremart.operators.rows import literal_array, union_by_name
from hiremart.settings import UNKNOWN_KEY
from hiremart.tables import Tables

DAYS_PER_YEAR = 365

# Maps each grade to its exclusive upper bound in years of service.
GRADES = {"Associate Consultant": 1, "Consultant": 3, "Senior Consultant": 5}
TOP_GRADE = "Principal Consultant"
MANAGER_GRADE = "Team Manager"

# Pairs of (exclusive upper bound in months of service, expected share of full output).
RAMP_UP_SCHEDULE = ((6, 0.3), (12, 0.7))


def ramp_factor(
    months: Column, schedule: Sequence[tuple[int, float]] = RAMP_UP_SCHEDULE
) -> Column:
    return F.coalesce(
        *(F.when(months < upper_bound, factor) for upper_bound, factor in schedule),
        F.lit(1.0),
    )


def get_consultant_tenures(tables: Tables, *columns: str) -> DataFrame:
    """Return consultants, excluding the unknown member, with `start_date` and `last_day`.

    `last_day` is the earlier of the leave date and the as-of date.
    """
    consultants = tables.get(
        "dim_consultant", "consultant_key", "start_date", "leave_date", *columns
    )
    last_day = F.least("leave_date", F.lit(tables.settings.as_of))
    return consultants.where(F.col("consultant_key") != UNKNOWN_KEY).withColumn(
        "last_day", last_day
    )


def monthly_report_dates(start: date, end: date) -> list[date]:
    """Return the first day of each month in [`start`, `end`), followed by `end`."""
    month_starts = (
        date(year, month, 1)
        for year in range(start.year, end.year + 1)
        for month in range(1, 13)
    )
    return [day for day in month_starts if start <= day < end] + [end]


def headcount(tables: Tables, report_dates: Sequence[date] | None = None) -> DataFrame:
    """Return headcount and cumulative leavers per office on each report date. Headcount drops on the leave date.

    Hires and exits are netted per office and day and then accumulated as a running total, so the cost does not
    multiply with the number of report dates.
    """
    dates = report_dates or monthly_report_dates(
        tables.settings.records_start, tables.settings.as_of
    )
    consultants = get_consultant_tenures(tables, "consultant_office").withColumn(
        "office", coalesce_unknown_label("consultant_office")
    )
    deltas = consultants.selectExpr(
        "office",
        """stack(3,
            start_date, 1, 0,
            nvl2(leave_date, greatest(start_date, leave_date), NULL), -1, 0,
            leave_date, 0, 1) AS (report_date, joined, departed)""",
    ).where("report_date IS NOT NULL")
    date_spine = literal_array(
        ({"report_date": day, "shown": True} for day in dates),
        "report_date date, shown boolean",
    )
    running_window = Window.partitionBy("office").orderBy("report_date")
    return (
        union_by_name(
            [
                deltas,
                consultants.select("office")
                .distinct()
                .select("office", F.inline(date_spine)),
            ]
        )
        .groupBy("report_date", "office")
        .agg(
            F.zeroifnull(F.sum(F.sum("joined")).over(running_window)).alias(
                "headcount"
            ),
            F.zeroifnull(F.sum(F.sum("departed")).over(running_window)).alias(
                "leavers_to_date"
            ),
            F.max("shown").alias("is_reported"),
        )
        .where("is_reported")
        .drop("is_reported")
    )


def tenure_bands(tables: Tables) -> DataFrame:
    """Derive each consultant's grade and ramp-up factor from tenure rather than job title."""
    days = F.datediff("last_day", "start_date")
    months = tenure_months("start_date", "last_day")
    grade_cases = [
        F.when(days < years * DAYS_PER_YEAR, grade) for grade, years in GRADES.items()
    ]
    return get_consultant_tenures(tables, "is_manager").select(
        "consultant_key",
        days.alias("tenure_days"),
        F.coalesce(
            F.when(F.col("is_manager"), MANAGER_GRADE), *grade_cases, F.lit(TOP_GRADE)
        ).alias("grade"),
        months.alias("tenure_months"),
        ramp_factor(months).alias("ramp_factor"),
    )


def settled_productivity(
    tables: Tables, settled_after_days: int = DAYS_PER_YEAR
) -> DataFrame:
    """Return annualised placements by team for non-managers past `settled_after_days` of service.

    Days of service and placements are measured over the same date range.
    """
    first_day = F.greatest(
        F.date_add("start_date", settled_after_days),
        F.lit(tables.settings.reporting_start),
    )
    periods = (
        get_consultant_tenures(tables, "team", "is_manager")
        .withColumn("first_day", first_day)
        .where("NOT is_manager AND last_day > first_day")
        .select("consultant_key", "team", "first_day", "last_day")
    )
    daily_placements = (
        tables.get("clean_placements", "consultant_user_id", "placed_date")
        .groupBy(F.col("consultant_user_id").alias("consultant_key"), "placed_date")
        .agg(F.count("*").alias("placements"))
    )
    placements = daily_placements.join(periods, "consultant_key").where(
        "placed_date BETWEEN first_day AND last_day"
    )
    service_days = periods.selectExpr(
        "team", "1 AS consultants", "datediff(last_day, first_day) AS settled_days"
    )
    aggs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("consultants", "settled_days", "placements")
    ]
    combined = union_by_name([service_days, placements.select("team", "placements")])
    by_team = aggregate_grouping_sets(
        combined, levels("team"), "level", *aggs, always_total=True
    )
    return by_team.withColumn(
        "placements_per_year",
        safe_divide(F.col("placements") * DAYS_PER_YEAR, "settled_days"),
    )


def ramp_up_curve(tables: Tables, settled_from_month: int = 12) -> DataFrame:
    """Return non-manager output by completed months of service, with the placement rate relative to established staff.

    Output is counted only for days within the reporting period on which the consultant was employed.
    """
    first_day = F.greatest("start_date", F.lit(tables.settings.reporting_start))
    period_cols = ["start_date", "first_day", "last_day"]
    consultants = get_consultant_tenures(tables, "is_manager").withColumn(
        "first_day", first_day
    )
    consultants = consultants.where("NOT is_manager AND first_day <= last_day").select(
        "consultant_key", *period_cols
    )
    service_month = (
        F.floor(tenure_months("start_date", "calendar_date"))
        .cast("int")
        .alias("service_month")
    )

    # Group identical employment periods before exploding, so the row count is bounded by the calendar, not headcount.
    service_days = (
        consultants.groupBy(*period_cols)
        .agg(F.count("*").alias("people"))
        .withColumn("calendar_date", F.explode(F.sequence("first_day", "last_day")))
        .groupBy(*period_cols, service_month)
        .agg(
            F.max("people").alias("consultants"),
            F.sum("people").alias("consultant_days"),
        )
    )
    measures = ["cvs_sent", "placements", "income_gbp"]
    daily = summarise(
        Model(tables), measures, ["consultant_key", "calendar_date"]
    ).join(consultants, "consultant_key")
    output = daily.where("calendar_date BETWEEN first_day AND last_day").select(
        service_month, *measures
    )
    staffing_aggs = [
        F.sum(name).alias(name) for name in ("consultants", "consultant_days")
    ]
    by_month = (
        union_by_name([service_days, output])
        .groupBy("service_month")
        .agg(*staffing_aggs, *merge_partial_sums(measures))
        .fillna(0, measures)
    )

    def sum_established(name: str) -> Column:
        return F.sum(
            F.when(F.col("service_month") >= settled_from_month, F.col(name))
        ).over(Window.partitionBy())

    rate = safe_divide(F.col("placements") * DAYS_PER_YEAR, "consultant_days")
    established_rate = safe_divide(
        sum_established("placements") * DAYS_PER_YEAR,
        sum_established("consultant_days"),
    )
    return by_month.withColumns(
        {
            "placements_per_year": rate,
            "share_of_settled": safe_divide(rate, established_rate),
        }
    )


def reporting_line_income(model: Model) -> DataFrame:
    """Return each consultant's own income and the total rolled up over their direct and indirect reports."""
    nodes = (
        model.members("consultant", "consultant_key", "manager_key")
        .where(F.col("consultant_key") != UNKNOWN_KEY)
        .join(
            summarise(model, ["income_gbp"], ["consultant_key"]),
            "consultant_key",
            "left",
        )
        .selectExpr(
            "consultant_key AS node",
            "manager_key AS parent",
            "zeroifnull(income_gbp) AS amount",
        )
    )
    return aggregate_subtrees(nodes).selectExpr(
        "node AS consultant_key",
        "size AS line_size",
        "int(depth) AS line_depth",
        "amount AS own_income_gbp",
        f"CAST(total AS {TOTAL_TYPE}) AS line_income_gbp",
    )
