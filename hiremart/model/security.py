"""Row-level security for analyses that read tables rather than measures."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from hiremart.functions.keys import coalesce_unknown_key
from hiremart.model.selection import Model
from hiremart.operators.lookups import distinct_keys
from hiremart.operators.skew import skew_aware_semi_join
from hiremart.star.definitions import FACT_COLUMNS, FACT_PLACEMENT
from hiremart.star.finance import with_credited_consultant, with_placement_columns
from hiremart.star.keys import with_vacancy_keys
from hiremart.tables import RequiredColumns, Tables

OWNER_KEY = "consultant_key"


def _with_job_owner(
    rows: DataFrame, tables: Tables, spread_by: str | None = None
) -> DataFrame:
    return with_vacancy_keys(rows, [OWNER_KEY], tables, spread_by)


def _with_placement_owner(rows: DataFrame, tables: Tables) -> DataFrame:
    owners_df = tables.get(FACT_PLACEMENT, "placement_ref", OWNER_KEY)
    return with_placement_columns(rows, owners_df, tables).withColumn(
        OWNER_KEY, coalesce_unknown_key(OWNER_KEY)
    )


# For each consultant-owned table: the columns needed to resolve a row's owner, and the function that adds its key.
_OWNED_TABLES: dict[
    str, tuple[tuple[str, ...], Callable[[DataFrame, Tables], DataFrame]]
] = {
    **dict.fromkeys(
        (*FACT_COLUMNS, "dim_consultant", "vacancy_keys"),
        ((OWNER_KEY,), lambda rows, tables: rows),
    ),
    **dict.fromkeys(
        ("status_events", "clean_status_history"),
        (
            ("joborder_id", "history_id"),
            partial(_with_job_owner, spread_by="history_id"),
        ),
    ),
    "clean_job_orders": (("joborder_id",), _with_job_owner),
    "clean_placements": (
        ("consultant_user_id", "placement_ref"),
        with_credited_consultant,
    ),
    "clean_transactions": (("placement_ref", "doc_no"), _with_placement_owner),
}
# Candidates and clients have no owner. Each is visible if a visible row in another table references its key.
_SHARED_TABLES = {
    "clean_candidates": ("status_events", "candidate_id"),
    "clean_companies": ("clean_job_orders", "company_id"),
}
# Reference tables that contain no consultant data.
_PUBLIC_TABLES = ("dim_date", "dim_stage", "fx_monthly_rates")


def apply_row_level_security(model: Model) -> Tables:
    """Return the tables filtered to the rows the model's viewers may see, omitting any that cannot be secured.

    Each table is derived from firm-wide data before filtering, so a row has the same values for every viewer.
    """
    source_tables = model.tables
    if not model.viewers:
        return source_tables
    viewer_model = Model(source_tables, viewers=model.viewers)
    visible_consultants_df = viewer_model.members("consultant", OWNER_KEY)

    def get_secured_table(
        name: str, secured_tables: Tables, required: RequiredColumns
    ) -> DataFrame:
        rows = source_tables.get(name, *required.columns)
        if name in _PUBLIC_TABLES:
            return rows
        if name in _SHARED_TABLES:
            referencing_table, key = _SHARED_TABLES[name]
            keys_df = distinct_keys(secured_tables.get(referencing_table, key), [key])
            return (
                source_tables.get(name, *rows.columns, key)
                .join(keys_df, key, "left_semi")
                .select(*rows.columns)
            )
        link_columns, with_owner = _OWNED_TABLES[name]
        owned_df = with_owner(
            source_tables.get(name, *rows.columns, *link_columns), source_tables
        )
        if name in FACT_COLUMNS and source_tables.is_stored(name):
            owned_df = owned_df.where(viewer_model.near_selected_consultants)
        return skew_aware_semi_join(owned_df, visible_consultants_df, OWNER_KEY).select(
            *rows.columns
        )

    definitions = {
        name: partial(get_secured_table, name)
        for name in (*_OWNED_TABLES, *_SHARED_TABLES, *_PUBLIC_TABLES)
    }
    return Tables(source_tables.spark, {}, definitions, source_tables.settings)
