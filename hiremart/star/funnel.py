"""Aggregation of the status log into per-application state.

The state uses only min and max aggregates, so it is unaffected by event order or duplicates,
supports partial aggregation before the shuffle, and can be merged with other states. The full
build, the batch upsert and the streaming job all rely on these properties.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.cleaning.lanes import application_keys
from hiremart.functions.dates import date_key, integer_divide
from hiremart.functions.keys import APPLICATION_KEY, indicator, coalesce_unknown_key
from hiremart.settings import FunnelCodes

MILESTONES = ("submitted", "interview", "offer", "placed", "exit")
MILESTONE_DATES = tuple(f"{milestone}_date" for milestone in MILESTONES)
MILESTONE_KEYS = tuple(f"{milestone}_date_key" for milestone in MILESTONES)


def milestone_date_aggs(codes: FunnelCodes) -> list[Column]:
    """Return aggregate expressions for the date each milestone was first reached."""
    conditions = [f"status_to = {code}" for code in codes] + [
        f"status_to NOT IN {tuple(codes)}"
    ]
    return [
        F.expr(f"min(CASE WHEN {condition} THEN to_date(event_at) END) AS {name}")
        for condition, name in zip(conditions, MILESTONE_DATES)
    ]


def event_sort_key(prefix: str = "") -> Column:
    """Pack event time and history id into one numeric sort key, as a struct would force a sort-based aggregation."""
    since_epoch = F.col(f"{prefix}event_at") - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    micros = integer_divide(since_epoch, F.expr("INTERVAL '0.000001' SECOND"))
    return micros.cast("decimal(18,0)") * F.lit(Decimal(2**64)) + F.col(
        f"{prefix}history_id"
    )


def latest_event_agg(prefix: str = "") -> Column:
    """Return an aggregate for the latest event, breaking ties by highest history id. `prefix` qualifies the inputs."""
    event_at, history_id, status = (
        F.col(prefix + name) for name in ("event_at", "history_id", "status_to")
    )
    sort_key = event_sort_key(prefix)
    return F.struct(
        F.max(event_at).alias("event_at"),
        F.max_by(history_id, sort_key).alias("history_id"),
        F.max_by(status, sort_key).alias("status_to"),
    ).alias("latest")


def aggregate_events(
    events: DataFrame, codes: FunnelCodes, *extra_aggs: Column
) -> DataFrame:
    """Return one row per application with its milestone dates, `latest` event and any extra aggregates."""
    return events.groupBy(*application_keys(events)).agg(
        *milestone_date_aggs(codes), latest_event_agg(), *extra_aggs
    )


def merge_states(states: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial results of `aggregate_events`. Equivalent to aggregating all their events at once."""
    min_date_aggs = [F.min(name).alias(name) for name in MILESTONE_DATES]
    return states.groupBy(*APPLICATION_KEY).agg(
        *min_date_aggs, latest_event_agg("latest."), *extra_aggs
    )


def _make_flag_builder(condition: str) -> Callable[[], Column]:
    return lambda: indicator(F.expr(condition))


# Columns derived from the application state. The flags are independent: a stage can be skipped, and
# an exit can follow a placement. Every application should have been submitted, so only a missing
# submission date maps to Unknown rather than null.
FUNNEL_COLUMN_BUILDERS: dict[str, Callable[[], Column]] = {
    **{
        key: partial(date_key, date_col)
        for key, date_col in zip(MILESTONE_KEYS, MILESTONE_DATES)
    },
    "submitted_date_key": lambda: coalesce_unknown_key(date_key("submitted_date")),
    "reached_interview": _make_flag_builder("interview_date IS NOT NULL"),
    "reached_offer": _make_flag_builder("offer_date IS NOT NULL"),
    "is_placed": _make_flag_builder("placed_date IS NOT NULL"),
    "is_exited": _make_flag_builder("exit_date IS NOT NULL"),
    "is_open": _make_flag_builder("placed_date IS NULL AND exit_date IS NULL"),
    "days_to_interview": partial(F.datediff, "interview_date", "submitted_date"),
    "days_to_offer": partial(F.datediff, "offer_date", "submitted_date"),
    "days_to_placed": partial(F.datediff, "placed_date", "submitted_date"),
    "current_status": partial(F.col, "latest.status_to"),
}


def with_funnel_columns(states: DataFrame, *names: str) -> DataFrame:
    return states.withColumns({name: FUNNEL_COLUMN_BUILDERS[name]() for name in names})
