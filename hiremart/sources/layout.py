"""Schemas and readers for the 17 sources, stored as a directory of Parquet extracts.

Each source's prefix identifies its source system: `crm`, `fin` (finance), `sec` (the access list),
`ref` (lookup lists) and `api` (downloaded documents).
"""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from hiremart.tables import Reader

# The columns of each extract. All are strings, except for the IDs in ID_COLUMNS.
EXTRACT_COLUMNS = {
    "crm_status_history": "candidate_joborder_status_history_id candidate_id joborder_id event_date "
    "status_from status_to date_modified",
    "crm_candidate": "candidate_id can_relocate date_created date_modified",
    "crm_joborder": "joborder_id company_id recruiter owner title job_type salary status city country "
    "openings start_date date_created date_modified discipline work_arrangement owning_office",
    "crm_candidate_duplicates": "old_candidate_id new_candidate_id date_modified",
    "crm_company": "company_id name city country owner date_created date_modified industry sub_sector",
    "crm_user": "user_id first_name last_name email title date_created office team manager_user_id "
    "date_left date_modified",
    "fin_placements": "placement_ref joborder_id candidate_id consultant_user_id booking_office "
    "date_placed start_date leave_date salary fee_pct currency modified_at",
    "fin_transactions": "doc_no doc_type placement_ref doc_date net_amount currency modified_at",
    "fin_targets": "user_id target_month target_nfi_gbp modified_at",
    "sec_user_team": "user_email team role_description last_updated",
    "ref_lists": "entry_id list_name entry city country_code country_name region region_sort_order "
    "currency_code industry_id industry valid_from valid_to short_description funnel_stage "
    "funnel_stage_order stage_type exit_by last_updated",
    "api_documents": "filename content",
}
ID_COLUMNS = frozenset(
    "candidate_joborder_status_history_id candidate_id joborder_id company_id recruiter owner "
    "old_candidate_id new_candidate_id user_id manager_user_id consultant_user_id entry_id".split()
)

# Sources that grow with business volume, largest first.
RECORD_SOURCES = tuple(
    name for name in EXTRACT_COLUMNS if name not in ("ref_lists", "api_documents")
)
# Manually maintained lookup lists, mapped to their `list_name` in the `ref_lists` extract.
LIST_SOURCES = {
    f"ref_{name}": name
    for name in ("office", "industry", "discipline", "status", "funnel_stage")
}
# Downloaded JSON documents, mapped to their `filename` in the `api_documents` extract.
DOCUMENT_SOURCES = {
    "api_fx_rates": "fx_rates.json",
    "api_bank_holidays": "bank_holidays.json",
}

SOURCES = (*RECORD_SOURCES, *LIST_SOURCES, *DOCUMENT_SOURCES)


def get_extract_name(source: str) -> str:
    """Return the name of the extract that contains `source`."""
    return (
        "ref_lists"
        if source in LIST_SOURCES
        else "api_documents" if source in DOCUMENT_SOURCES else source
    )


def get_extract_schema(extract: str) -> str:
    columns = EXTRACT_COLUMNS[extract].split()
    return ", ".join(
        f"{name} {'bigint' if name in ID_COLUMNS else 'string'}" for name in columns
    )


def read_extract(spark: SparkSession, folder: str, extract: str) -> DataFrame:
    """Read `<folder>/<extract>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(get_extract_schema(extract)).parquet(
        f"{folder}/{extract}.parquet"
    )


def build_extract_readers(spark: SparkSession, folder: str) -> dict[str, Reader]:
    """Build a lazy reader for each of the 17 sources. Each extract is opened on first use."""
    read_extract_cached = cache(partial(read_extract, spark, folder))

    def read_source(source: str) -> DataFrame:
        df = read_extract_cached(get_extract_name(source))
        if source in LIST_SOURCES:
            return df.where(f"list_name = '{LIST_SOURCES[source]}'")
        if source in DOCUMENT_SOURCES:
            return df.where(f"filename = '{DOCUMENT_SOURCES[source]}'")
        return df

    return {source: partial(read_source, source) for source in SOURCES}
