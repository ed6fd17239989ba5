"""The two CRM fact tables.

Applications are dated by CV submission, for cohort analysis. Application lines are dated by their
event, for activity analysis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hiremart.cleaning.lanes import (
    application_keys,
    partition_events_by_lane,
    with_stored_lanes,
)
from hiremart.functions.dates import date_key
from hiremart.functions.keys import APPLICATION_KEY, application_id
from hiremart.operators.sequences import days_since_previous
from hiremart.operators.skew import HOT_KEY_THRESHOLD, crowded_keys, is_auto_broadcast
from hiremart.star.funnel import (
    FUNNEL_COLUMN_BUILDERS,
    MILESTONE_KEYS,
    aggregate_events,
    with_funnel_columns,
)
from hiremart.star.keys import (
    DIMENSION_KEYS,
    can_broadcast_vacancy_keys,
    shuffle_join_vacancy_keys,
    get_relocation_flags,
    with_relocation_flag,
    with_stage_key,
    with_vacancy_keys,
)
from hiremart.tables import LANE, RequiredColumns, Tables

APPLICATION_COLUMNS = (
    "application_id",
    *APPLICATION_KEY,
    *DIMENSION_KEYS,
    "current_stage_key",
    *MILESTONE_KEYS,
    "reached_interview",
    "reached_offer",
    "is_placed",
    "is_exited",
    "is_open",
    "days_to_interview",
    "days_to_offer",
    "days_to_placed",
    "can_relocate",
)
LINE_COLUMNS = (
    "history_id",
    "application_id",
    *APPLICATION_KEY,
    *DIMENSION_KEYS,
    "status_to_key",
    "status_from_key",
    "event_date_key",
    "event_at",
    "days_in_previous_stage",
    "status_to",
)


def fact_application(tables: Tables, needs: RequiredColumns) -> DataFrame:
    """Build one row per candidate and vacancy, with milestone dates, funnel flags, current stage and durations."""
    # If the candidates are too large to broadcast, share one partitioning between the aggregation and the lookup.
    partition_by_candidate = needs("can_relocate") and not is_auto_broadcast(
        get_relocation_flags(tables)
    )
    partitioned_events = (
        partition_events_by_lane(tables) if partition_by_candidate else None
    )
    df = aggregate_events(
        (
            with_stored_lanes(tables, "status_events")
            if partitioned_events is None
            else partitioned_events
        ),
        tables.settings.codes,
    )
    if needs("current_stage_key"):
        df = with_funnel_columns(df, "current_status")
        df = with_stage_key(df, "current_status", tables, "current_stage_key")
    if needs("can_relocate"):
        df = with_relocation_flag(df, tables)
    df = with_vacancy_keys(
        df, needs.among(DIMENSION_KEYS), tables, spread_by="candidate_id"
    )
    return needs.finish(
        df, APPLICATION_COLUMNS, application_id=application_id, **FUNNEL_COLUMN_BUILDERS
    )


def fact_application_line(tables: Tables, needs: RequiredColumns) -> DataFrame:
    """Build one row per status change, with the days spent in the previous stage.

    The from-stage is taken as recorded, even if it disagrees with the previous event. `status_to`
    preserves the raw code, because unmapped codes all resolve to the Unknown key.
    """
    event_columns = [
        "history_id",
        "joborder_id",
        "event_at",
        "status_from",
        "status_to",
    ]
    dimension_keys = needs.among(DIMENSION_KEYS)
    if needs("days_in_previous_stage"):
        df = _with_days_in_previous_stage(
            with_stored_lanes(tables, "status_events", *event_columns, "candidate_id"),
            dimension_keys,
            tables,
        )
    elif needs("candidate_id", "application_id"):
        df = tables.get("clean_status_history", *event_columns, "candidate_id")
    else:
        df = tables.get("clean_status_history", *event_columns)
    for status_col in ("status_to", "status_from"):
        if needs(f"{status_col}_key"):
            df = with_stage_key(df, status_col, tables, f"{status_col}_key")
    df = with_vacancy_keys(
        df,
        [key for key in dimension_keys if key not in df.columns],
        tables,
        "history_id",
    )
    return needs.finish(
        df,
        LINE_COLUMNS,
        application_id=application_id,
        event_date_key=lambda: date_key("event_at"),
    )


def _with_days_in_previous_stage(
    events: DataFrame, dimension_keys: Sequence[str], tables: Tables
) -> DataFrame:
    """Deduplicate events and add `days_in_previous_stage`.

    If looking up `dimension_keys` requires a shuffle join, reuse that shuffle to order the events and add the keys too.
    """

    def with_stage_duration(
        df: DataFrame,
        partition_keys: Sequence[str],
        hot_key_threshold: int | None = None,
    ) -> DataFrame:
        keys = list(dict.fromkeys([*partition_keys, *APPLICATION_KEY]))
        return days_since_previous(
            df,
            keys,
            "event_at",
            "history_id",
            "days_in_previous_stage",
            hot_key_threshold,
        )

    # The log is only stored bucketed by `LANE` if every application fits in a single task.
    is_bucketed = LANE in events.columns
    if (
        dimension_keys
        and not can_broadcast_vacancy_keys(tables, dimension_keys)
        and (is_bucketed or not crowded_keys(events, APPLICATION_KEY))
    ):
        return shuffle_join_vacancy_keys(
            events.drop(LANE), dimension_keys, tables, with_stage_duration
        )
    return with_stage_duration(
        events, application_keys(events), None if is_bucketed else HOT_KEY_THRESHOLD
    )
