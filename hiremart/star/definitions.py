"""Star schema table definitions and their dependencies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hiremart.star import applications, calendar, dimensions, finance, keys, rates
from hiremart.tables import Definition

FACT_APPLICATION = "fact_application"
FACT_APPLICATION_LINE = "fact_application_line"
FACT_PLACEMENT = "fact_placement"
FACT_FEE_TRANSACTION = "fact_fee_transaction"
FACT_TARGET = "fact_target"

FACT_COLUMNS = {
    FACT_APPLICATION: applications.APPLICATION_COLUMNS,
    FACT_APPLICATION_LINE: applications.LINE_COLUMNS,
    FACT_PLACEMENT: finance.PLACEMENT_COLUMNS,
    FACT_FEE_TRANSACTION: finance.FEE_COLUMNS,
    FACT_TARGET: finance.TARGET_COLUMNS,
}
# The default date key for each fact table. Reports can override it.
FACT_DATE_KEYS = {
    FACT_APPLICATION: "submitted_date_key",
    FACT_APPLICATION_LINE: "event_date_key",
    FACT_PLACEMENT: "placed_date_key",
    FACT_FEE_TRANSACTION: "document_date_key",
    FACT_TARGET: "date_key",
}
# Amount columns whose totals must reconcile between the warehouse and the report.
CONTROL_TOTAL_COLUMNS = {
    FACT_PLACEMENT: "booked_fee_gbp",
    FACT_FEE_TRANSACTION: "net_amount_gbp",
    FACT_TARGET: "target_gbp",
}
# Dimension `x` is the table `dim_x`, with the key `x_key`.
DIMENSIONS = (
    "date",
    "office",
    "industry",
    "discipline",
    "stage",
    "consultant",
    "client",
    "vacancy",
)

STAR_TABLES = (
    *FACT_COLUMNS,
    *(f"dim_{name}" for name in DIMENSIONS),
    "fx_monthly_rates",
    "access_list",
)


def get_dimension_for_key(key: str) -> str:
    """Return the dimension referenced by a fact table's foreign key column."""
    if key.endswith("date_key"):
        return "date"
    if key.startswith("status_") or key.endswith("stage_key"):
        return "stage"
    return key.removesuffix("_key")


def _make_definition(
    builder: Callable[..., DataFrame], *input_tables: str
) -> Definition:
    return lambda tables, needs: builder(*map(tables.get, input_tables))


DEFINITIONS: dict[str, Definition] = {
    "dim_date": lambda tables, needs: calendar.dim_date(
        tables.get("bank_holidays"), tables.settings
    ),
    "dim_office": _make_definition(dimensions.dim_office, "clean_offices"),
    "dim_industry": _make_definition(dimensions.dim_industry, "clean_industries"),
    "dim_discipline": _make_definition(dimensions.dim_discipline, "clean_disciplines"),
    "dim_stage": _make_definition(
        dimensions.dim_stage, "clean_statuses", "clean_funnel_stages"
    ),
    "dim_client": _make_definition(dimensions.dim_client, "clean_companies"),
    "dim_consultant": dimensions.dim_consultant,
    "dim_vacancy": dimensions.dim_vacancy,
    "fx_monthly_rates": lambda tables, needs: rates.fx_monthly_rates(
        tables.get("fx_daily_rates"), tables.settings.base_currency
    ),
    "access_list": lambda tables, needs: tables.get(
        "clean_grants", "email", "team", "role_description"
    ),
    "vacancy_keys": keys.vacancy_keys,
    FACT_APPLICATION: applications.fact_application,
    FACT_APPLICATION_LINE: applications.fact_application_line,
    FACT_PLACEMENT: finance.fact_placement,
    FACT_FEE_TRANSACTION: finance.fact_fee_transaction,
    FACT_TARGET: finance.fact_target,
}
