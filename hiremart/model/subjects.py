"""Slicers for analyses that read tables rather than measures.

Each analysis has one subject entity, and slicers filter only that entity's table. Related tables are not sliced.
A placement from last year is therefore still audited against this year's invoice, and a selected application
keeps all its events.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from hiremart.functions.dates import date_key
from hiremart.functions.keys import APPLICATION_KEY
from hiremart.model.attributes import get_link_columns
from hiremart.model.security import OWNER_KEY, apply_row_level_security
from hiremart.model.selection import Model
from hiremart.operators.lookups import distinct_keys
from hiremart.star.definitions import (
    FACT_APPLICATION,
    FACT_FEE_TRANSACTION,
    FACT_APPLICATION_LINE,
    FACT_PLACEMENT,
)
from hiremart.star.keys import DIMENSION_KEYS, with_vacancy_keys
from hiremart.tables import RequiredColumns, Tables
from hiremart.warehouse import DEFINITIONS


@dataclass(frozen=True)
class Subject:
    """A `table` and the `links` through which slicers filter it.

    `narrow` filters the rows using the columns in `reads`. Fact tables need neither, because the model filters them.
    """

    table: str
    links: Collection[str]
    reads: tuple[str, ...] = ()
    narrow: Callable[[DataFrame, Model], DataFrame] | None = None


def get_filtered_tables(model: Model, subject: Subject) -> Tables:
    """Apply row-level security to all tables, and the model's filters to the subject's table only."""
    secured = apply_row_level_security(model)
    if not model.filters:
        return secured

    def get_table(name: str, _: Tables, required: RequiredColumns) -> DataFrame:
        if name != subject.table:
            return secured.get(name, *required.columns)
        if subject.narrow is None:
            return model.fact(name, *required.columns)
        columns = required.columns or secured.get(name).columns
        return subject.narrow(
            secured.get(name, *columns, *subject.reads), replace(model, viewers=())
        ).select(*columns)

    return Tables(
        secured.spark,
        {},
        {name: partial(get_table, name) for name in DEFINITIONS},
        secured.settings,
    )


def _filter_by_selected_vacancies(
    rows: DataFrame, model: Model, spread_by: str | None = None
) -> DataFrame:
    links = [link for link in model.filtered_links if link in DIMENSION_KEYS]
    return model.restrict(
        with_vacancy_keys(rows, links, model.tables, spread_by), links
    )


def _filter_vacancies(jobs: DataFrame, model: Model) -> DataFrame:
    opened_in_period_df = model.restrict(
        jobs.withColumn("date_key", date_key("created_at")), ["date_key"]
    )
    return _filter_by_selected_vacancies(opened_in_period_df, model)


def _filter_by_fact(
    fact: str, key: Sequence[str], rows: DataFrame, model: Model
) -> DataFrame:
    return rows.join(distinct_keys(model.fact(fact, *key), key), list(key), "left_semi")


def _filter_events(
    fact: str, key: Sequence[str], events: DataFrame, model: Model
) -> DataFrame:
    """Filter the event log, avoiding a join to an equally large fact when all filters depend only on the vacancy."""
    if set(model.filtered_links) <= set(DIMENSION_KEYS):
        return _filter_by_selected_vacancies(events, model, spread_by="history_id")
    return _filter_by_fact(fact, key, events, model)


_EVENT_COLUMNS = ("history_id", *APPLICATION_KEY)

STAFF = Subject(
    "dim_consultant",
    [OWNER_KEY],
    (OWNER_KEY,),
    lambda df, model: model.restrict(df, [OWNER_KEY]),
)
# Date filters use the opening date for vacancies, and the corresponding fact's date for the other subjects.
VACANCIES = Subject(
    "clean_job_orders",
    ["date_key", *DIMENSION_KEYS],
    ("joborder_id", "created_at"),
    _filter_vacancies,
)
WHOLE_APPLICATIONS = Subject(
    "status_events",
    get_link_columns(FACT_APPLICATION),
    _EVENT_COLUMNS,
    partial(_filter_events, FACT_APPLICATION, APPLICATION_KEY),
)
STATUS_CHANGES = Subject(
    "clean_status_history",
    get_link_columns(FACT_APPLICATION_LINE),
    _EVENT_COLUMNS,
    partial(_filter_events, FACT_APPLICATION_LINE, ["history_id"]),
)
BOOKINGS = Subject(
    "clean_placements",
    get_link_columns(FACT_PLACEMENT),
    ("placement_ref",),
    partial(_filter_by_fact, FACT_PLACEMENT, ["placement_ref"]),
)
BOOKED_FEES = Subject(FACT_PLACEMENT, get_link_columns(FACT_PLACEMENT))
DOCUMENTS = Subject(FACT_FEE_TRANSACTION, get_link_columns(FACT_FEE_TRANSACTION))
