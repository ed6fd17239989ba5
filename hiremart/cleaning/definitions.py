"""Definitions of the cleaned tables and their source mappings."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.cleaning import documents, records
from hiremart.cleaning.lanes import HISTORY_TABLE, application_keys, with_stored_lanes
from hiremart.cleaning.schemas import conform
from hiremart.tables import LANE, Definition, RequiredColumns, Tables

SOURCE_BY_CLEAN_TABLE = {
    "clean_status_history": "crm_status_history",
    "clean_candidates": "crm_candidate",
    "clean_job_orders": "crm_joborder",
    "clean_merges": "crm_candidate_duplicates",
    "clean_companies": "crm_company",
    "clean_users": "crm_user",
    "clean_placements": "fin_placements",
    "clean_transactions": "fin_transactions",
    "clean_targets": "fin_targets",
    "clean_grants": "sec_user_team",
    "clean_offices": "ref_office",
    "clean_industries": "ref_industry",
    "clean_disciplines": "ref_discipline",
    "clean_statuses": "ref_status",
    "clean_funnel_stages": "ref_funnel_stage",
    "fx_daily_rates": "api_fx_rates",
    "bank_holidays": "api_bank_holidays",
}


def _build_status_events(tables: Tables, needs: RequiredColumns) -> DataFrame:
    """Return the status log for jobs that are unaffected by duplicates, avoiding the deduplication shuffle."""
    if tables.is_stored("clean_status_history"):
        return tables.get("clean_status_history")
    raw = tables.get("crm_status_history")
    if needs("candidate_id"):
        return records.status_events(raw, tables.get("clean_merges"))
    return conform(raw, "crm_status_history")


def _build_status_history(tables: Tables, needs: RequiredColumns) -> DataFrame:
    """Deduplicate the status log. Conflicting rows with the same id are kept for the quality checks to report.

    Deduplication runs before candidate merges are resolved. In the reverse order, Spark would reuse the
    join's partitioning and deduplicate all events of a skewed candidate in a single task.
    """
    typed_df = conform(tables.get("crm_status_history"), "crm_status_history")
    dedup_columns = dict.fromkeys(
        ["history_id", "source_candidate_id", *needs.among(typed_df.columns)]
    )
    deduped_df = typed_df.selectExpr(*dedup_columns).distinct()
    if needs("candidate_id"):
        deduped_df = records.resolve_candidate_merges(
            deduped_df, tables.get("clean_merges"), "history_id"
        )
    return needs.finish(deduped_df, records.HISTORY_COLUMNS)


def _build_logged_applications(tables: Tables, needs: RequiredColumns) -> DataFrame:
    """Count the logged `events` per candidate and vacancy, for reconciliation with the fact tables."""
    events = with_stored_lanes(tables, HISTORY_TABLE)
    return (
        events.groupBy(*application_keys(events))
        .agg(F.count("*").alias("events"))
        .drop(LANE)
    )


def _build_transactions(tables: Tables, needs: RequiredColumns) -> DataFrame:
    """Deduplicate transactions. Conflicting rows with the same document number are kept for the key check to report."""
    signed_df = records.clean_finance_documents(tables.get("fin_transactions"))
    return (
        signed_df if needs("modified_at") else signed_df.drop("modified_at")
    ).distinct()


def _build_candidates(tables: Tables, needs: RequiredColumns) -> DataFrame:
    typed_df = conform(tables.get("crm_candidate"), "crm_candidate")
    if needs("modified_at"):
        # Spark would drop merged records before casting them. Observing the counts forces every value to be parsed.
        typed_df = typed_df.observe(
            f"candidates_{uuid4().hex}", *(F.count(name) for name in typed_df.columns)
        )
    return records.drop_merged_candidates(typed_df, tables.get("clean_merges"))


def _build_placements(tables: Tables, needs: RequiredColumns) -> DataFrame:
    raw = tables.get("fin_placements")
    if needs("candidate_id"):
        return records.clean_placements(raw, tables.get("clean_merges"))
    return conform(raw, "fin_placements")


def _make_standalone_definition(table_name: str) -> Definition:
    """Define a table that depends only on its own source. It is planned once, whichever columns are requested."""
    source = SOURCE_BY_CLEAN_TABLE[table_name]
    cleaner = _CUSTOM_CLEANERS.get(table_name, partial(conform, source=source))
    return lambda tables, needs: (
        tables.get(table_name) if needs.columns else cleaner(tables.get(source))
    )


_CUSTOM_CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "clean_job_orders": records.clean_job_orders,
    "clean_users": records.clean_users,
    "clean_grants": records.clean_grants,
    "fx_daily_rates": documents.flatten_rates,
    "bank_holidays": documents.flatten_holidays,
}

DEFINITIONS: dict[str, Definition] = {
    **{name: _make_standalone_definition(name) for name in SOURCE_BY_CLEAN_TABLE},
    "status_events": _build_status_events,
    "clean_status_history": _build_status_history,
    "logged_applications": _build_logged_applications,
    "clean_candidates": _build_candidates,
    "clean_placements": _build_placements,
    "clean_transactions": _build_transactions,
}
