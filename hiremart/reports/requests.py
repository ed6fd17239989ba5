"""Ad hoc queries against the reporting model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.model import Model, summarise
from hiremart.model.attributes import SORT_BY_COLUMNS, attribute


@dataclass(frozen=True)
class QueryRequest:
    """Specification of an ad hoc query against the model.

    `filters` maps attributes to a value or a list of values, where None matches null. `roles` names the fact keys
    used to join the date or stage dimension. `largest_first` names a measure to sort descending before the attributes.
    """

    measures: Sequence[str]
    by: Sequence[str] = ()
    filters: Mapping[str, object] = field(default_factory=dict)
    roles: Sequence[str] = ()
    viewer: str | None = None
    largest_first: str | None = None


def execute_request(model: Model, request: QueryRequest) -> DataFrame:
    """Execute the request and return rows in display order, dropping groups whose measures are all null."""
    if not request.measures:
        raise ValueError("A request needs at least one measure.")
    if request.largest_first not in (None, *request.measures):
        raise ValueError(
            f"{request.largest_first!r} is not among the requested measures."
        )
    model = model.where(**request.filters).using(*request.roles)
    if request.viewer is not None:
        model = model.for_viewer(request.viewer)
    df = summarise(model, request.measures, request.by)
    if not request.by:
        return df
    return _sort_for_display(
        model, df.dropna(how="all", subset=list(request.measures)), request
    )


def _sort_for_display(model: Model, df: DataFrame, request: QueryRequest) -> DataFrame:
    """Sort by `largest_first`, if set, then by each attribute: months chronologically and regions in the firm's order."""
    order_by = (
        [F.desc_nulls_last(request.largest_first)] if request.largest_first else []
    )
    sortable_df = df
    for name in request.by:
        if name in SORT_BY_COLUMNS:
            members = model.tables.get(
                f"dim_{attribute(name).dimension}", name, SORT_BY_COLUMNS[name]
            )
            ordinals = members.groupBy(name).agg(
                F.min(SORT_BY_COLUMNS[name]).alias(f"_order_{name}")
            )
            sortable_df = sortable_df.join(ordinals, name, "left")
            order_by.append(F.asc_nulls_last(f"_order_{name}"))
        order_by.append(F.asc_nulls_last(name))
    return sortable_df.orderBy(*order_by).select(*df.columns)
