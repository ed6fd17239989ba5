"""Detail and drill-through tables for the report charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.dates import key_to_date
from hiremart.model import FUNNEL_METRICS, Model, summarise
from hiremart.model.measures import resolve_metric
from hiremart.reports.funnel import MetricChoice

DETAIL_ATTRIBUTES = (
    "job_title job_status work_arrangement expected_start_date discipline client_name industry sub_sector "
    "can_relocate consultant_name team consultant_office"
).split()
DETAIL_MEASURES = (
    "reached_interview reached_offer placed did_not_progress still_open "
    "avg_days_to_interview avg_days_to_offer avg_days_to_placed"
).split()


def application_detail(model: Model) -> DataFrame:
    """Aggregate funnel counts and durations by display attributes. Jobs with identical attributes share a row."""
    return summarise(model, DETAIL_MEASURES, DETAIL_ATTRIBUTES)


def drill_through(
    model: Model, metric: MetricChoice = None, **selection: object
) -> DataFrame:
    """Return the detail rows for a chart selection where the chosen metric is above zero.

    The selection can filter on any attribute, such as `office_name`, `region`, `office_city`,
    `country_name`, `team`, `consultant_office`, `industry`, `sub_sector`, `discipline` or
    `work_arrangement`. Nulls never match.
    """
    filtered_model = model.where(**selection).where(
        **dict.fromkeys(selection, F.isnotnull)
    )
    df = summarise(filtered_model, ["cvs_sent", *DETAIL_MEASURES], DETAIL_ATTRIBUTES)
    return df.where(F.col(FUNNEL_METRICS[resolve_metric(metric)]) > 0).drop("cvs_sent")


def placement_detail(model: Model) -> DataFrame:
    """Return every placement with its client and the consultant credited by finance."""
    value_columns = ("booked_fee_gbp", "is_fall_off")
    df = model.fact(
        "fact_placement",
        "placement_ref",
        "client_key",
        "consultant_key",
        "placed_date_key",
        *value_columns,
    )
    return model.label(df, ["client_name", "consultant_name"]).select(
        "placement_ref",
        "client_name",
        "consultant_name",
        key_to_date("placed_date_key").alias("placed_date"),
        *value_columns,
    )
