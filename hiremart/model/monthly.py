"""Monthly aggregate tables that serve common reports without scanning the fact tables.

Every measure is a sum or a ratio of sums, so facts can be pre-aggregated by month and a few dimension keys.
An aggregate table is used only when it gives identical results; other queries fall back to the fact tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.model.attributes import attribute, get_link_columns
from hiremart.model.measures import SumMeasure
from hiremart.model.selection import Model
from hiremart.star.calendar import MONTH_ATTRIBUTES

# The grouping keys of each aggregate table in addition to the month, smallest table first.
GRAINS = {
    "monthly_by_market": ("industry_key", "discipline_key", "office_key"),
    "monthly_by_consultant": ("consultant_key", "office_key"),
}
# The column that identifies an aggregate row's source fact table and date key.
BASIS = "basis"


def basis_of(total: SumMeasure) -> str:
    return f"{total.fact}.{get_link_columns(total.fact, total.roles)['date_key']}"


def find_aggregate_table(
    model: Model,
    fact: str,
    base_measures: Mapping[str, SumMeasure],
    group_by: Sequence[str],
) -> DataFrame | None:
    """Return the rows for `fact` from the smallest aggregate table that covers the query, or None if none does."""
    attribute_names = {
        name
        for name in (*group_by, *(name for name, _ in model.filters))
        if name not in MONTH_ATTRIBUTES
    }
    required_keys = {
        attribute(name).link for name in attribute_names
    } & get_link_columns(fact).keys()
    if model.viewers:
        required_keys.add("consultant_key")
    for table, grain in GRAINS.items():
        if (
            not model.roles
            and required_keys.issubset(grain)
            and (aggregate_df := model.tables.summary(table)) is not None
        ):
            return aggregate_df.where(
                F.col(BASIS).isin(*map(basis_of, base_measures.values()))
            )
    return None
