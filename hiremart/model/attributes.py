"""Attributes that reports can group and filter by, and the join keys that link them to each fact table."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from hiremart.functions.dates import FiscalCalendar
from hiremart.operators.grouping import levels
from hiremart.settings import DEFAULT_SETTINGS
from hiremart.star.calendar import HOLIDAY_ATTRIBUTES
from hiremart.star.definitions import (
    FACT_APPLICATION,
    FACT_COLUMNS,
    FACT_DATE_KEYS,
    FACT_FEE_TRANSACTION,
    FACT_APPLICATION_LINE,
    FACT_PLACEMENT,
    FACT_TARGET,
    get_dimension_for_key,
)
from hiremart.star.dimensions import CONSULTANT_COLUMNS, UNKNOWN_STAGE, VACANCY_COLUMNS
from hiremart.star.keys import DIMENSION_KEYS, STAFF_KEYS


class Attribute(NamedTuple):
    """A dimension column or, if `dimension` is None, a degenerate dimension stored on the fact table."""

    dimension: str | None
    column: str

    @property
    def link(self) -> str:
        """The logical join key for this attribute, or the column itself for a degenerate dimension."""
        return f"{self.dimension}_key" if self.dimension else self.column


def _dimension_attributes(
    dimension: str | None, columns: Iterable[str], prefix: str = ""
) -> dict[str, Attribute]:
    return {prefix + column: Attribute(dimension, column) for column in columns}


_VALIDITY_COLUMNS = ("valid_from", "valid_to")

# Column names shared by two dimensions are prefixed with the dimension name.
ATTRIBUTES: dict[str, Attribute] = {
    **_dimension_attributes(
        "date",
        (
            "date_key",
            *FiscalCalendar(DEFAULT_SETTINGS.fiscal_start_month).attributes(),
            *HOLIDAY_ATTRIBUTES,
        ),
    ),
    **_dimension_attributes("consultant", CONSULTANT_COLUMNS),
    **_dimension_attributes(
        "vacancy", (column for column in VACANCY_COLUMNS if column != "discipline")
    ),
    **_dimension_attributes("vacancy", ["discipline"], "vacancy_"),
    **_dimension_attributes(
        "client",
        "client_key client_name client_city client_country client_industry client_sub_sector".split(),
    ),
    **_dimension_attributes("client", ["client_since_date"]),
    **_dimension_attributes(
        "office",
        "office_key office_name office_city office_country country_name office_currency".split(),
    ),
    **_dimension_attributes("office", ["region", "region_sort_order"]),
    **_dimension_attributes(
        "industry", ["industry_key", "sub_sector", "industry", "industry_sort_order"]
    ),
    **_dimension_attributes("industry", _VALIDITY_COLUMNS, "industry_"),
    **_dimension_attributes("discipline", ["discipline_key", "discipline"]),
    **_dimension_attributes("discipline", _VALIDITY_COLUMNS, "discipline_"),
    **_dimension_attributes("stage", ("stage_key", *UNKNOWN_STAGE)),
    **_dimension_attributes(
        None, ["can_relocate", "currency", "doc_no", "doc_type", "placement_ref"]
    ),
}

# Attributes whose cardinality stays low as the business grows: manually maintained reference data and coded columns.
LOW_CARDINALITY_ATTRIBUTES = frozenset(
    {
        name
        for name, (dimension, _) in ATTRIBUTES.items()
        if dimension in ("office", "industry", "discipline", "stage")
    }
    | {
        "work_arrangement",
        "job_status",
        "vacancy_discipline",
        "owning_office",
        "country",
        "salary_currency",
    }
    | {
        "client_country",
        "client_industry",
        "client_sub_sector",
        "can_relocate",
        "currency",
        "doc_type",
    }
)

# Each fact's default join keys for filtering and grouping, besides its date key. Role-playing keys override them.
ACTIVE_KEYS = {
    FACT_APPLICATION: ("current_stage_key", *DIMENSION_KEYS),
    FACT_APPLICATION_LINE: ("status_to_key", *DIMENSION_KEYS),
    FACT_PLACEMENT: DIMENSION_KEYS,
    FACT_FEE_TRANSACTION: DIMENSION_KEYS,
    FACT_TARGET: STAFF_KEYS,
}

# Drill-down paths. Names are not unique, so the consultant and client leaf levels include the key.
HIERARCHIES = {
    "fiscal": levels("fiscal_year", "fiscal_quarter", "fiscal_period"),
    "calendar": levels(
        "calendar_year",
        "calendar_quarter",
        ("month_number", "month_name"),
        "calendar_date",
    ),
    "office": levels("region", "office_name", "office_city"),
    "team": levels("consultant_office", "team", ("consultant_key", "consultant_name")),
    "industry": levels("industry", "sub_sector"),
    "client": levels(
        "client_industry", "client_sub_sector", ("client_key", "client_name")
    ),
}

# Labels that are sorted by another attribute rather than alphabetically.
SORT_BY_COLUMNS = {
    "day_name": "day_of_week_number",
    "day_name_short": "day_of_week_number",
    "month_name": "month_number",
    "month_name_short": "month_number",
    "year_month": "year_month_key",
    "fiscal_quarter": "fiscal_quarter_number",
    "fiscal_period": "fiscal_period_number",
    "region": "region_sort_order",
    "industry": "industry_sort_order",
    "funnel_stage": "funnel_stage_order",
}


def attribute(name: str) -> Attribute:
    if name not in ATTRIBUTES:
        raise ValueError(
            f"Unknown attribute {name!r}. Choose from: {', '.join(sorted(ATTRIBUTES))}"
        )
    return ATTRIBUTES[name]


def get_link_columns(fact: str, roles: Iterable[str] = ()) -> dict[str, str]:
    """Map each `Attribute.link` that a fact table supports to its physical column.

    `roles` are role-playing keys that override the active keys. Any that the fact table lacks are ignored.
    """
    columns = FACT_COLUMNS[fact]
    join_keys = [
        FACT_DATE_KEYS[fact],
        *ACTIVE_KEYS[fact],
        *(role for role in roles if role in columns),
    ]
    degenerate_columns = [
        column
        for dimension, column in ATTRIBUTES.values()
        if dimension is None and column in columns
    ]
    return {
        **{f"{get_dimension_for_key(key)}_key": key for key in join_keys},
        **dict(zip(degenerate_columns, degenerate_columns)),
    }
