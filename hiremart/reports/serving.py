"""Serve reports and analyses by name, applying row-level security, slicer filters and metric selection."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.analyses import (
    activity,
    billing,
    conversion,
    exits,
    refunds,
    targets,
    vacancies,
    workforce,
)
from hiremart.functions.money import TOTAL_TYPE
from hiremart.model import Model, subjects
from hiremart.model.attributes import attribute, get_link_columns
from hiremart.model.security import apply_row_level_security
from hiremart.model.subjects import Subject, get_filtered_tables
from hiremart.operators.rows import union_by_name
from hiremart.reports import detail, funnel, income, performance, slicers
from hiremart.reports.funnel import MetricChoice
from hiremart.session import run_concurrently
from hiremart.star.definitions import (
    FACT_APPLICATION,
    FACT_FEE_TRANSACTION,
    FACT_APPLICATION_LINE,
    FACT_PLACEMENT,
    FACT_TARGET,
)

MAX_PACK_KEYS = 3


@dataclass(frozen=True)
class Report:
    """A report definition.

    Slicers apply to `subject` if set, otherwise to `facts`. Only reports with a default `metric` accept an override.
    """

    run: Callable[..., DataFrame]
    facts: tuple[str, ...] = ()
    metric: str | None = None
    subject: Subject | None = None

    @property
    def links(self) -> Collection[str]:
        return (
            self.subject.links
            if self.subject
            else {link for fact in self.facts for link in get_link_columns(fact)}
        )


def _subject_report(subject: Subject, analysis: Callable[..., DataFrame]) -> Report:
    return Report(
        lambda model: analysis(get_filtered_tables(model, subject)), subject=subject
    )


def _working_days_to_fill(model: Model) -> DataFrame:
    return vacancies.working_days_to_fill(
        model.tables, get_filtered_tables(model, subjects.BOOKINGS)
    )


def _drilldown_report(hierarchy: str, metric: str) -> Report:
    return Report(
        lambda model, selected_metric: funnel.metric_by_hierarchy(
            model, hierarchy, selected_metric
        ),
        (FACT_APPLICATION,),
        metric,
    )


_FINANCIAL_FACTS = (FACT_PLACEMENT, FACT_FEE_TRANSACTION, FACT_TARGET)

REPORTS = {
    "performance_kpis": Report(
        performance.performance_kpis, (FACT_APPLICATION, *_FINANCIAL_FACTS)
    ),
    "income_vs_target_by_period": Report(
        performance.income_vs_target_by_period, (FACT_FEE_TRANSACTION, FACT_TARGET)
    ),
    "team_kpis": Report(performance.team_kpis, _FINANCIAL_FACTS),
    "days_to_fill_by_team": Report(performance.days_to_fill_by_team, (FACT_PLACEMENT,)),
    "consultant_scorecard": Report(performance.consultant_scorecard, _FINANCIAL_FACTS),
    "drill_across_industry": Report(
        performance.drill_across_industry,
        (FACT_APPLICATION, FACT_APPLICATION_LINE, *_FINANCIAL_FACTS),
    ),
    "relative_date_window": Report(
        performance.relative_date_window, (FACT_APPLICATION, *_FINANCIAL_FACTS)
    ),
    "model_measures": Report(
        performance.firm_measures,
        (FACT_APPLICATION, FACT_APPLICATION_LINE, *_FINANCIAL_FACTS),
    ),
    "metric_trend": Report(funnel.metric_trend, (FACT_APPLICATION,)),
    "metric_by_team": _drilldown_report("team", "Reached Interview"),
    "metric_by_industry": _drilldown_report("industry", "Placed"),
    "metric_by_vacancy_attribute": Report(
        funnel.metric_by_vacancy_attribute, (FACT_APPLICATION,)
    ),
    "stage_bottleneck": Report(funnel.stage_bottleneck, (FACT_APPLICATION_LINE,)),
    "funnel_steps": Report(funnel.funnel_steps, (FACT_APPLICATION, FACT_PLACEMENT)),
    "cohort_vs_activity": Report(
        funnel.cohort_vs_activity,
        (FACT_APPLICATION, FACT_APPLICATION_LINE, FACT_PLACEMENT),
    ),
    "income_ledger_vs_attributed": Report(
        income.ledger_vs_attributed, (FACT_FEE_TRANSACTION,)
    ),
    "booked_invoiced_net": Report(
        income.booked_invoiced_net, (FACT_PLACEMENT, FACT_FEE_TRANSACTION)
    ),
    "top_clients": Report(income.top_clients, (FACT_PLACEMENT, FACT_FEE_TRANSACTION)),
    "income_ranking": Report(income.income_ranking, (FACT_FEE_TRANSACTION,)),
    "year_on_year": Report(income.year_on_year, (FACT_FEE_TRANSACTION,)),
    "income_by_calendar": Report(income.income_by_calendar, (FACT_FEE_TRANSACTION,)),
    "income_by_office": Report(income.income_by_office, _FINANCIAL_FACTS),
    "income_by_client": Report(
        income.income_by_client,
        (FACT_APPLICATION, FACT_PLACEMENT, FACT_FEE_TRANSACTION),
    ),
    "application_detail": Report(detail.application_detail, (FACT_APPLICATION,)),
    "drill_through": Report(detail.drill_through, (FACT_APPLICATION,), "Reached Offer"),
    "placement_detail": Report(detail.placement_detail, (FACT_PLACEMENT,)),
    "filter_options": Report(
        lambda model: slicers.filter_options(model, team_search=""), (FACT_APPLICATION,)
    ),
    "cohort_conversion": Report(conversion.cohort_conversion, (FACT_APPLICATION,)),
    "client_conversion": Report(conversion.client_conversion, (FACT_APPLICATION,)),
    "relocation_conversion": Report(
        conversion.relocation_conversion, (FACT_APPLICATION,)
    ),
    "time_to_offer": Report(vacancies.time_to_offer, (FACT_PLACEMENT,)),
    "matured_fall_off": Report(refunds.matured_fall_off, (FACT_PLACEMENT,)),
    "approx_stage_dwell": Report(activity.stage_dwell, (FACT_APPLICATION_LINE,)),
    "attainment_distribution": Report(
        targets.attainment_distribution, (FACT_FEE_TRANSACTION, FACT_TARGET)
    ),
    "reporting_line_income": Report(
        workforce.reporting_line_income, (FACT_FEE_TRANSACTION,)
    ),
    "ramp_up_curve": _subject_report(subjects.STAFF, workforce.ramp_up_curve),
    "exit_reasons": _subject_report(subjects.WHOLE_APPLICATIONS, exits.exit_reasons),
    "fill_rate": _subject_report(subjects.VACANCIES, vacancies.fill_rate),
    "vacancy_status": _subject_report(subjects.VACANCIES, vacancies.vacancy_status),
    "working_days_to_fill": Report(_working_days_to_fill, subject=subjects.BOOKINGS),
    "rebate_audit": _subject_report(subjects.BOOKINGS, refunds.rebate_audit),
    "billing_audit": _subject_report(subjects.BOOKED_FEES, billing.billing_audit),
    "refund_fx_residue": _subject_report(subjects.DOCUMENTS, refunds.refund_fx_residue),
    "headcount": _subject_report(subjects.STAFF, workforce.headcount),
    "tenure_bands": _subject_report(subjects.STAFF, workforce.tenure_bands),
    "settled_productivity": _subject_report(
        subjects.STAFF, workforce.settled_productivity
    ),
    "plan_targets": _subject_report(subjects.STAFF, targets.plan_targets),
    "application_backlog": _subject_report(
        subjects.WHOLE_APPLICATIONS, activity.application_backlog
    ),
    "approx_candidate_reach": _subject_report(
        subjects.STATUS_CHANGES, activity.candidate_reach
    ),
    "last_activity": Report(
        lambda model: activity.last_activity(apply_row_level_security(model))
    ),
}


@dataclass(frozen=True)
class Page:
    """One report in a report pack: its key columns, headline measure (`figure`), slicer selections and metric."""

    report: str
    keys: tuple[str, ...]
    figure: str
    slicers: Mapping[str, object] = field(default_factory=dict, hash=False)
    metric: str | None = None


def serve_report(
    model: Model,
    name: str,
    viewer: str | None = None,
    choices: Mapping[str, object] | None = None,
    metric: MetricChoice = None,
) -> DataFrame:
    """Return all columns of the named report, filtered by `viewer`'s row-level security and the slicer `choices`.

    Raises ValueError if the report cannot apply the given viewer, slicer or metric.
    """
    if name not in REPORTS:
        raise ValueError(
            f"{name!r} cannot be limited to a viewer, sliced or given a metric."
        )
    report, choices = REPORTS[name], choices or {}
    if unsupported_slicers := [
        slicer for slicer in choices if attribute(slicer).link not in report.links
    ]:
        raise ValueError(
            f"{name} cannot be sliced by {', '.join(unsupported_slicers)}."
        )
    if metric and not report.metric:
        raise ValueError(f"{name} has no choice of metric.")
    model = (model if viewer is None else model.for_viewer(viewer)).where(**choices)
    return (
        report.run(model, metric or report.metric)
        if report.metric
        else report.run(model)
    )


def build_report_pack(
    model: Model, pages: Sequence[Page], viewers: Sequence[str]
) -> DataFrame:
    """Return the headline measure of every report row for each viewer, with up to three keys cast to strings."""

    def build_page_summary(request: tuple[str, Page]) -> DataFrame:
        viewer, page = request
        key_cols = [
            *map(F.col, page.keys),
            *[F.lit(None)] * (MAX_PACK_KEYS - len(page.keys)),
        ]
        return serve_report(
            model, page.report, viewer, page.slicers, page.metric
        ).select(
            F.lit(viewer).alias("viewer"),
            F.lit(page.report).alias("report"),
            *(
                key.cast("string").alias(f"key_{index}")
                for index, key in enumerate(key_cols, start=1)
            ),
            F.col(page.figure).cast(TOTAL_TYPE).alias("figure"),
        )

    requests = [(viewer.lower(), page) for viewer in viewers for page in pages]
    return union_by_name(
        run_concurrently(model.tables.spark, build_page_summary, requests).values()
    )
