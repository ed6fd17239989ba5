"""Measure definitions. Each is a sum over one fact table or a ratio of two such sums.

Sums are additive and can be aggregated in stages. Ratios are computed last, so they are correct at every
level of a report. A measure over no rows is null, as is a ratio with a zero denominator.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremart.functions.money import CREDIT_NOTE, INVOICE, TOTAL_TYPE, safe_divide
from hiremart.settings import Settings
from hiremart.star.definitions import (
    FACT_APPLICATION,
    FACT_COLUMNS,
    FACT_FEE_TRANSACTION,
    FACT_APPLICATION_LINE,
    FACT_PLACEMENT,
    FACT_TARGET,
)


@dataclass(frozen=True)
class SumMeasure:
    """The sum of a SQL expression over a fact table. `roles` are role-playing keys that override the active keys."""

    fact: str
    value: str = "1"
    roles: tuple[str, ...] = ()
    data_type: str = "bigint"

    @property
    def columns(self) -> list[str]:
        return [
            token
            for token in re.findall(r"\w+", self.value)
            if token in FACT_COLUMNS[self.fact]
        ]

    def sql(self, settings: Settings) -> str:
        return self.value.format(codes=settings.codes)


@dataclass(frozen=True)
class RatioMeasure:
    top: str
    bottom: str


def _money_measure(fact: str, expression: str, *roles: str) -> SumMeasure:
    return SumMeasure(fact, expression, roles, TOTAL_TYPE)


def _count_measure(fact: str, column: str, *roles: str) -> SumMeasure:
    return SumMeasure(fact, f"int({column} IS NOT NULL)", roles)


def _count_by_date_role(fact: str, date_key: str) -> SumMeasure:
    return _count_measure(fact, date_key, date_key)


def _mean_measures(
    name: str, fact: str, column: str, *roles: str
) -> dict[str, SumMeasure | RatioMeasure]:
    return {
        f"sum_{name}": SumMeasure(fact, column, roles),
        f"count_{name}": _count_measure(fact, column, *roles),
        f"avg_{name}": RatioMeasure(f"sum_{name}", f"count_{name}"),
    }


MEASURES: dict[str, SumMeasure | RatioMeasure] = {
    # Cohort funnel: each application is counted on the date its CV was sent.
    "cvs_sent": SumMeasure(FACT_APPLICATION),
    "reached_interview": SumMeasure(FACT_APPLICATION, "reached_interview"),
    "reached_offer": SumMeasure(FACT_APPLICATION, "reached_offer"),
    "placed": SumMeasure(FACT_APPLICATION, "is_placed"),
    "did_not_progress": SumMeasure(FACT_APPLICATION, "is_exited"),
    "still_open": SumMeasure(FACT_APPLICATION, "is_open"),
    "interviewed_and_offered": SumMeasure(
        FACT_APPLICATION, "reached_interview * reached_offer"
    ),
    "cv_to_interview": RatioMeasure("reached_interview", "cvs_sent"),
    "interview_to_offer": RatioMeasure("reached_offer", "reached_interview"),
    "offer_to_placed": RatioMeasure("placed", "reached_offer"),
    **_mean_measures("days_to_interview", FACT_APPLICATION, "days_to_interview"),
    **_mean_measures("days_to_offer", FACT_APPLICATION, "days_to_offer"),
    **_mean_measures("days_to_placed", FACT_APPLICATION, "days_to_placed"),
    # Activity funnel: each event is counted on the date it occurred.
    "first_interviews": _count_by_date_role(FACT_APPLICATION, "interview_date_key"),
    "first_offers": _count_by_date_role(FACT_APPLICATION, "offer_date_key"),
    "first_placed": _count_by_date_role(FACT_APPLICATION, "placed_date_key"),
    "first_exits": _count_by_date_role(FACT_APPLICATION, "exit_date_key"),
    "status_changes": SumMeasure(FACT_APPLICATION_LINE),
    "interview_events": SumMeasure(
        FACT_APPLICATION_LINE, "int(status_to = {codes.interview})"
    ),
    # Time in stage is attributed to the stage being exited.
    **_mean_measures(
        "days_in_stage",
        FACT_APPLICATION_LINE,
        "days_in_previous_stage",
        "status_from_key",
    ),
    # Placements, as booked by finance.
    "placements": SumMeasure(FACT_PLACEMENT),
    "fall_offs": SumMeasure(FACT_PLACEMENT, "is_fall_off"),
    "fall_off_rate": RatioMeasure("fall_offs", "placements"),
    "starts": _count_by_date_role(FACT_PLACEMENT, "start_date_key"),
    "early_leavers": _count_by_date_role(FACT_PLACEMENT, "leave_date_key"),
    **_mean_measures("days_to_fill", FACT_PLACEMENT, "days_to_fill"),
    "salary_gbp": _money_measure(FACT_PLACEMENT, "salary_gbp"),
    "booked_fee_gbp": _money_measure(FACT_PLACEMENT, "booked_fee_gbp"),
    "weighted_fee_rate": RatioMeasure("booked_fee_gbp", "salary_gbp"),
    # Net fee income. `attributed_gbp` backdates each refund to its original invoice date.
    "documents": SumMeasure(FACT_FEE_TRANSACTION),
    "income_gbp": _money_measure(FACT_FEE_TRANSACTION, "net_amount_gbp"),
    "attributed_gbp": _money_measure(
        FACT_FEE_TRANSACTION, "net_amount_gbp", "original_invoice_date_key"
    ),
    "invoiced_gbp": _money_measure(
        FACT_FEE_TRANSACTION, f"IF(doc_type = '{INVOICE}', net_amount_gbp, NULL)"
    ),
    "credited_gbp": _money_measure(
        FACT_FEE_TRANSACTION, f"IF(doc_type = '{CREDIT_NOTE}', net_amount_gbp, NULL)"
    ),
    "target_gbp": _money_measure(FACT_TARGET, "target_gbp"),
    "income_vs_target": RatioMeasure("income_gbp", "target_gbp"),
}

# Selectable metrics for the funnel reports, keyed by label, in display order.
FUNNEL_METRICS = {
    "CVs Sent": "cvs_sent",
    "Reached Interview": "reached_interview",
    "Reached Offer": "reached_offer",
    "Placed": "placed",
    "Did Not Progress": "did_not_progress",
    "Open": "still_open",
}
DEFAULT_METRIC = "CVs Sent"


def resolve_metric(selection: str | Iterable[str] | None) -> str:
    """Return the selected funnel metric's label, or `DEFAULT_METRIC` if none or several are selected."""
    labels = {selection} if isinstance(selection, str) else set(selection or ())
    if unknown := labels - set(FUNNEL_METRICS):
        raise ValueError(
            f"Unknown metric {sorted(unknown)}. Choose from: {', '.join(FUNNEL_METRICS)}"
        )
    return labels.pop() if len(labels) == 1 else DEFAULT_METRIC


def get_base_measures(measures: Iterable[str]) -> dict[str, SumMeasure]:
    """Return the additive base measures needed to compute `measures`, keyed by name."""
    base_measures: dict[str, SumMeasure] = {}
    for name in measures:
        if name not in MEASURES:
            raise ValueError(
                f"Unknown measure {name!r}. Choose from: {', '.join(MEASURES)}"
            )
        measure = MEASURES[name]
        base_measures.update(
            get_base_measures([measure.top, measure.bottom])
            if isinstance(measure, RatioMeasure)
            else {name: measure}
        )
    return base_measures


def merge_partial_sums(base_measures: Iterable[str]) -> list[Column]:
    """Return aggregate expressions that merge partial sums, preserving their names and types."""
    return [
        F.expr(f"CAST(sum({name}) AS {MEASURES[name].data_type}) AS {name}")
        for name in base_measures
    ]


def evaluate_measures(measures: Iterable[str]) -> list[Column | str]:
    """Return expressions that compute the final measures from their aggregated base measure columns."""
    definitions = {name: MEASURES[name] for name in measures}
    return [
        (
            safe_divide(measure.top, measure.bottom).alias(name)
            if isinstance(measure, RatioMeasure)
            else name
        )
        for name, measure in definitions.items()
    ]
