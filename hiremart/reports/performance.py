"""KPI reports for executives and managers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.dates import FiscalCalendar
from hiremart.model import Model, drill, summarise
from hiremart.model.measures import (
    FUNNEL_METRICS,
    merge_partial_sums,
    evaluate_measures,
    get_base_measures,
)
from hiremart.operators.rows import literal_array, single_row_df, union_by_name

ALL_YEARS = "All"

TARGET_MEASURES = ("income_gbp", "target_gbp", "income_vs_target")
FIRM_MEASURES = (
    *FUNNEL_METRICS.values(),
    "cv_to_interview",
    "avg_days_to_interview",
    "avg_days_to_offer",
    "avg_days_to_placed",
    "avg_days_in_stage",
    "placements",
    "avg_days_to_fill",
    "fall_off_rate",
    *TARGET_MEASURES,
)


def per_year_and_overall(
    model: Model, measures: Sequence[str], *by: str, always_total: bool = False
) -> DataFrame:
    """Aggregate measures per fiscal year, plus a total across all years labelled 'All'."""
    df = drill(
        model,
        measures,
        {"year": ["fiscal_year", *by], ALL_YEARS: by},
        "span",
        always_total,
    )
    year_label = F.when(F.col("span") == ALL_YEARS, ALL_YEARS).otherwise(
        F.col("fiscal_year")
    )
    return df.withColumn("fiscal_year", year_label).drop("span")


def firm_measures(model: Model) -> DataFrame:
    """Return a single row with the main measures from all five fact tables."""
    return summarise(model, FIRM_MEASURES)


def performance_kpis(model: Model) -> DataFrame:
    """The five headline figures. Each fact counts on its own date, and targets are not pro-rated."""
    measures = (
        "income_gbp",
        "placements",
        "cv_to_interview",
        "income_vs_target",
        "avg_days_to_fill",
    )
    return per_year_and_overall(model, measures, always_total=True)


def income_vs_target_by_period(model: Model) -> DataFrame:
    """Compare income with target per fiscal period. A partial month is compared with its full target."""
    return per_year_and_overall(model, TARGET_MEASURES, "fiscal_period")


def team_kpis(model: Model) -> DataFrame:
    """Return KPIs per team and fiscal year. A consultant's history is attributed to their current team."""
    measures = (*TARGET_MEASURES, "placements", "fall_off_rate", "avg_days_to_fill")
    return summarise(model, measures, ["team", "fiscal_year"])


def days_to_fill_by_team(model: Model) -> DataFrame:
    """Return each team's average days from opening a vacancy to the placed candidate's first offer."""
    return summarise(model, ["placements", "avg_days_to_fill"], ["team"])


def consultant_scorecard(model: Model) -> DataFrame:
    """Return income, target, placements and fall-off per consultant key, so duplicate names are not merged."""
    measures = (*TARGET_MEASURES, "placements", "fall_off_rate")
    return summarise(model, measures, ["consultant_key", "consultant_name", "team"])


def drill_across_industry(model: Model) -> DataFrame:
    """Aggregate all five fact tables by fiscal year and industry. Each industry is compared with the overall target."""
    measures = ["cvs_sent", "status_changes", "placements", *TARGET_MEASURES]
    return summarise(model, measures, ["fiscal_year", "industry"]).dropna(
        how="all", subset=measures
    )


def relative_date_ranges(
    as_of: date, calendar: FiscalCalendar
) -> dict[str, tuple[date, date]]:
    """Return the inclusive start and end dates of each standard range, relative to `as_of`."""
    end_of_last_month = as_of.replace(day=1) - timedelta(days=1)
    return {
        **{
            f"last_{days}_days": (as_of - timedelta(days=days - 1), as_of)
            for days in (7, 30, 365)
        },
        "month_to_date": (as_of.replace(day=1), as_of),
        "fiscal_year_to_date": (
            calendar.first_day(calendar.year_containing(as_of)),
            as_of,
        ),
        "previous_month": (end_of_last_month.replace(day=1), end_of_last_month),
    }


def relative_date_window(model: Model, reporting_day: date | None = None) -> DataFrame:
    """Compute KPIs for overlapping date ranges from a single daily aggregation of the facts.

    Targets are dated on the first of the month, so a range that excludes that day has no target.
    """
    settings = model.settings
    ranges = relative_date_ranges(
        reporting_day or settings.as_of, FiscalCalendar(settings.fiscal_start_month)
    )
    windows = literal_array(
        [
            {"window_name": name, "first_day": start, "last_day": end}
            for name, (start, end) in ranges.items()
        ],
        "window_name string, first_day date, last_day date",
    )
    measures = ("cvs_sent", "cv_to_interview", "placements", *TARGET_MEASURES)
    base_measures = list(get_base_measures(measures))
    start_dates, end_dates = zip(*ranges.values())
    daily_df = summarise(
        model.between(min(start_dates), max(end_dates)),
        base_measures,
        ["calendar_date"],
    )
    in_range_df = daily_df.select("*", F.inline(windows)).where(
        "calendar_date BETWEEN first_day AND last_day"
    )
    all_windows_df = single_row_df(daily_df.sparkSession).select(F.inline(windows))
    keys = all_windows_df.columns
    return (
        union_by_name([in_range_df, all_windows_df])
        .groupBy(*keys)
        .agg(*merge_partial_sums(base_measures))
        .select(*keys, *evaluate_measures(measures))
    )
