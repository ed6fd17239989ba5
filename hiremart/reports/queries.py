"""Entry points for the reports. `folder` holds a published export, a warehouse or Parquet extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hiremart.model import Model, open_model
from hiremart.plans.layers import materialise_layers
from hiremart.reports import access, detail, funnel, income, performance, slicers
from hiremart.reports.funnel import MetricChoice
from hiremart.reports.requests import QueryRequest, execute_request
from hiremart.reports.serving import Page, build_report_pack
from hiremart.warehouse import open_tables

# Default report parameters.
DEFAULT_SELECTION = {
    "region": "Isles",
    "industry": "Transport",
    "work_arrangement": ("Hybrid", "Remote"),
}
DEFAULT_SIGN_INS = ("ceo@example.com", "Isles.Lead@Example.com", "stranger@example.com")
DEFAULT_REQUEST = QueryRequest(
    measures=(
        "cvs_sent",
        "cv_to_interview",
        "placements",
        "income_gbp",
        "target_gbp",
        "income_vs_target",
    ),
    by=("fiscal_year", "region"),
    filters={"work_arrangement": ("Hybrid", "Remote")},
    roles=("original_invoice_date_key",),
    viewer="ceo@example.com",
)
DEFAULT_YEAR_FILTER = {"fiscal_year": "FY25/26"}
DEFAULT_REPORT_PACK = (
    Page("team_kpis", ("team", "fiscal_year"), "income_gbp", DEFAULT_YEAR_FILTER),
    Page(
        "metric_by_industry",
        ("level", "industry", "sub_sector"),
        "metric_value",
        DEFAULT_YEAR_FILTER,
        "Reached Offer",
    ),
    Page("stage_bottleneck", ("funnel_stage",), "transitions", DEFAULT_YEAR_FILTER),
    Page("fill_rate", ("level", "discipline"), "filled_jobs"),
    Page("rebate_audit", ("placement_ref",), "difference_local"),
    Page("headcount", ("report_date", "office"), "headcount"),
)


def performance_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return firm-wide income, placements, interview rate, target attainment and time to fill by fiscal year."""
    return performance.performance_kpis(open_model(spark, folder))


def income_vs_target_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return target attainment per fiscal month. Rows labelled 'All' aggregate across years to show seasonality."""
    return performance.income_vs_target_by_period(open_model(spark, folder))


def team_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return target attainment, placements, fall-off rate and time to fill per team and fiscal year."""
    return performance.team_kpis(open_model(spark, folder))


def days_to_fill_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's all-time average time to fill."""
    return performance.days_to_fill_by_team(open_model(spark, folder))


def consultant_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each consultant's all-time income against target, placements and fall-off rate."""
    return performance.consultant_scorecard(open_model(spark, folder))


def drill_across_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each industry's yearly activity, income and contribution to the firm-wide target."""
    return performance.drill_across_industry(open_model(spark, folder))


def relative_date_window(
    spark: SparkSession, folder: str, reporting_day: date | None = None
) -> DataFrame:
    """Return KPIs for six date ranges relative to the reporting day."""
    return performance.relative_date_window(open_model(spark, folder), reporting_day)


def metric_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six funnel metrics by fiscal year, quarter and period of CV submission."""
    return funnel.metric_trend(open_model(spark, folder))


def metric_by_team(
    spark: SparkSession, folder: str, metric: MetricChoice = "Reached Interview"
) -> DataFrame:
    """Roll up a funnel metric by consultant office, team and consultant."""
    return funnel.metric_by_hierarchy(open_model(spark, folder), "team", metric)


def metric_by_industry(
    spark: SparkSession, folder: str, metric: MetricChoice = "Placed"
) -> DataFrame:
    """Roll up a funnel metric by industry and sub-sector."""
    return funnel.metric_by_hierarchy(open_model(spark, folder), "industry", metric)


def metric_by_vacancy_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Rank disciplines and work arrangements by each funnel metric."""
    return funnel.metric_by_vacancy_attribute(open_model(spark, folder))


def stage_bottleneck(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average days that applications spend in each funnel stage before leaving it."""
    return funnel.stage_bottleneck(open_model(spark, folder))


def funnel_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count at each step from CV to placement, with the conversion rate from the previous step."""
    return funnel.funnel_steps(open_model(spark, folder))


def cohort_vs_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly funnel counts for every date role, to explain differences between reports."""
    return funnel.cohort_vs_activity(open_model(spark, folder))


def income_ledger_vs_attributed(spark: SparkSession, folder: str) -> DataFrame:
    """Return income per period with refunds attributed by issue date and by original invoice date."""
    return income.ledger_vs_attributed(open_model(spark, folder))


def booked_invoiced_net(spark: SparkSession, folder: str) -> DataFrame:
    """Return booked fees, invoiced amounts and net income per team, with the salary-weighted fee rate."""
    return income.booked_invoiced_net(open_model(spark, folder))


def top_clients(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top clients by income, per fiscal year and overall, with their placement counts."""
    return income.top_clients(open_model(spark, folder), count)


def income_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every office, industry and consultant by income."""
    return income.income_ranking(open_model(spark, folder))


def year_on_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each office's income with the previous fiscal year, flagging partial years."""
    return income.year_on_year(open_model(spark, folder))


def income_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up income by calendar year, quarter, month and day."""
    return income.income_by_calendar(open_model(spark, folder))


def income_by_office(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up income, target and placements by region, office and city."""
    return income.income_by_office(open_model(spark, folder))


def income_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up CVs, placements and income by client industry, sub-sector and client."""
    return income.income_by_client(open_model(spark, folder))


def application_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the funnel detail table: outcomes and durations per job, client and consultant."""
    return detail.application_detail(open_model(spark, folder))


def drill_through(
    spark: SparkSession,
    folder: str,
    metric: MetricChoice = "Reached Offer",
    selection: Mapping[str, object] = DEFAULT_SELECTION,
) -> DataFrame:
    """Return the detail rows for the given chart selection and metric."""
    return detail.drill_through(open_model(spark, folder), metric, **selection)


def placement_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the income detail table: one row per placement, with keys resolved to names."""
    return detail.placement_detail(open_model(spark, folder))


def secured_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact totals visible to each user on the access list."""
    return access.secured_totals(open_model(spark, folder))


def secured_scorecard(
    spark: SparkSession, folder: str, emails: Sequence[str] = DEFAULT_SIGN_INS
) -> DataFrame:
    """Return the scorecard rows that each given user is authorised to read."""
    return access.secured_scorecard(open_model(spark, folder), emails)


def viewer_report_pack(
    spark: SparkSession,
    folder: str,
    pages: Sequence[Page] = DEFAULT_REPORT_PACK,
    emails: Sequence[str] = DEFAULT_SIGN_INS,
) -> DataFrame:
    """The headline figures of a pack of reports and analyses, as each of some people is allowed to see them.

    The tables are stored once for all readers. Analyses read cleaned tables, so an export alone will not do.
    """
    return build_report_pack(
        Model(materialise_layers(open_tables(spark, folder))), pages, emails
    )


def filter_options(
    spark: SparkSession, folder: str, team_search: str = "harrow"
) -> DataFrame:
    """Return the slicer options in display order."""
    return slicers.filter_options(open_model(spark, folder), team_search)


def adhoc_star_query(
    spark: SparkSession, folder: str, request: QueryRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Run an ad hoc query with any measures, grouping attributes, filters, date roles and viewer.

    The default request runs as the CEO and shows the contribution of hybrid and remote work to each
    region's overall target, with refunds attributed to the original invoice date.
    """
    return execute_request(open_model(spark, folder), request)
