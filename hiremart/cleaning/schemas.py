"""Declared schemas for all tabular sources.

Casting is strict and does not repair data: nulls and anomalous values are preserved, and an unparseable
value fails the job. Each source system's audit column is renamed to `modified_at`.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.errors import UnreadableSource
from hiremart.functions.parsing import (
    DAY_FIRST_DATE,
    DAY_FIRST_TIME,
    FLAG,
    ID,
    ISO_DATE,
    ISO_TIME,
    MONEY,
    NUMBER,
    PERCENT,
    TEXT,
    YEAR_MONTH,
    ValueFormat,
    read,
)


class Field(NamedTuple):
    """A typed column and its accepted source headers, most specific first."""

    name: str
    style: ValueFormat
    headers: tuple[str, ...]

    def header_in(self, source: str, columns: Collection[str]) -> str:
        for header in self.headers:
            if header in columns:
                return header
        raise UnreadableSource(f"{source} has no column {' or '.join(self.headers)}.")


def _field(name: str, value_format: ValueFormat = TEXT, *headers: str) -> Field:
    return Field(name, value_format, headers or (name,))


_CREATED_AT = _field("created_at", ISO_TIME, "date_created")
_MODIFIED_AT = _field("modified_at", ISO_TIME, "date_modified", "last_updated")
_FINANCE_MODIFIED_AT = _field("modified_at", DAY_FIRST_TIME)

SCHEMAS: dict[str, tuple[Field, ...]] = {
    "crm_status_history": (
        _field("history_id", ID, "candidate_joborder_status_history_id"),
        _field("source_candidate_id", ID, "candidate_id"),
        _field("joborder_id", ID),
        _field("event_at", ISO_TIME, "event_date", "date"),
        _field("status_from", NUMBER),
        _field("status_to", NUMBER),
        _MODIFIED_AT,
    ),
    "crm_candidate": (
        _field("candidate_id", ID),
        _field("can_relocate", FLAG),
        _CREATED_AT,
        _MODIFIED_AT,
    ),
    "crm_candidate_duplicates": (
        _field("old_candidate_id", ID),
        _field("new_candidate_id", ID),
        _MODIFIED_AT,
    ),
    "crm_joborder": (
        _field("joborder_id", ID),
        _field("company_id", ID),
        _field("recruiter_id", ID, "recruiter"),
        _field("owner_id", ID, "owner"),
        _field("title"),
        _field("job_status", TEXT, "status"),
        _field("discipline"),
        _field("work_arrangement"),
        _field("owning_office"),
        _field("city"),
        _field("country"),
        _field("openings", NUMBER),
        _field("salary_text", TEXT, "salary"),
        _field("expected_start_at", ISO_TIME, "start_date"),
        _CREATED_AT,
        _MODIFIED_AT,
    ),
    "crm_company": (
        _field("company_id", ID),
        _field("company_name", TEXT, "name"),
        _field("city"),
        _field("country"),
        _field("owner_id", ID, "owner"),
        _field("industry"),
        _field("sub_sector"),
        _CREATED_AT,
        _MODIFIED_AT,
    ),
    "crm_user": (
        _field("user_id", ID),
        _field("first_name"),
        _field("last_name"),
        _field("email"),
        _field("title"),
        _field("office"),
        _field("team"),
        _field("manager_user_id", ID),
        _field("hired_at", ISO_TIME, "date_created"),
        _field("left_at", ISO_TIME, "date_left"),
        _MODIFIED_AT,
    ),
    "fin_placements": (
        _field("placement_ref"),
        _field("joborder_id", ID),
        _field("source_candidate_id", ID, "candidate_id"),
        _field("consultant_user_id", ID),
        _field("booking_office"),
        _field("placed_date", DAY_FIRST_DATE, "date_placed"),
        _field("start_date", DAY_FIRST_DATE),
        _field("leave_date", DAY_FIRST_DATE),
        _field("salary", MONEY),
        _field("fee_pct", PERCENT),
        _field("currency"),
        _FINANCE_MODIFIED_AT,
    ),
    "fin_transactions": (
        _field("doc_no"),
        _field("doc_type"),
        _field("placement_ref"),
        _field("document_date", DAY_FIRST_DATE, "doc_date"),
        _field("net_amount_local", MONEY, "net_amount"),
        _field("currency"),
        _FINANCE_MODIFIED_AT,
    ),
    "fin_targets": (
        _field("user_id", ID),
        _field("month_start", YEAR_MONTH, "target_month", "month"),
        _field("target_gbp", MONEY, "target_nfi_gbp"),
        _FINANCE_MODIFIED_AT,
    ),
    "sec_user_team": (
        _field("email", TEXT, "user_email"),
        _field("team"),
        _field("role_description"),
        _MODIFIED_AT,
    ),
    "ref_office": (
        _field("office_name", TEXT, "office_name", "entry"),
        _field("city"),
        _field("country_code"),
        _field("country_name"),
        _field("region"),
        _field("region_sort_order", NUMBER),
        _field("currency_code"),
        _MODIFIED_AT,
    ),
    "ref_industry": (
        _field("sub_sector_id", ID, "sub_sector_id", "entry_id"),
        _field("sub_sector", TEXT, "sub_sector", "entry"),
        _field("industry_id", NUMBER),
        _field("industry"),
        _field("valid_from", ISO_DATE),
        _field("valid_to", ISO_DATE),
        _MODIFIED_AT,
    ),
    "ref_discipline": (
        _field("discipline_id", ID, "discipline_id", "entry_id"),
        _field("discipline", TEXT, "discipline", "entry"),
        _field("valid_from", ISO_DATE),
        _field("valid_to", ISO_DATE),
        _MODIFIED_AT,
    ),
    "ref_status": (
        _field("status_code", NUMBER, "candidate_joborder_status_id", "entry"),
        _field("status_name", TEXT, "short_description"),
        _MODIFIED_AT,
    ),
    "ref_funnel_stage": (
        _field("status_code", NUMBER, "status_code", "entry"),
        _field("funnel_stage"),
        _field("funnel_stage_order", NUMBER),
        _field("stage_type"),
        _MODIFIED_AT,
    ),
}


def get_field(source: str, name: str) -> Field:
    return next(field for field in SCHEMAS[source] if field.name == name)


def parse_audit_time(raw: DataFrame, source: str) -> Column:
    """Parse each raw row's last-modified timestamp, using the source's audit column and format."""
    field = get_field(source, "modified_at")
    header = field.header_in(source, raw.columns)
    return read(header, field.style, f"{source}.{header}")


def filter_modified_after(raw: DataFrame, source: str, iso_timestamp: str) -> DataFrame:
    """Return raw rows modified after `iso_timestamp`. ISO timestamps sort as strings, which enables file skipping."""
    field = get_field(source, "modified_at")
    if field.style is ISO_TIME:
        raw = raw.where(raw[field.header_in(source, raw.columns)] > iso_timestamp)
    return raw.where(
        parse_audit_time(raw, source) > F.lit(iso_timestamp).cast("timestamp_ntz")
    )


def conform(raw: DataFrame, source: str) -> DataFrame:
    """Select, rename and cast a source's columns to its declared schema. Supports batch and streaming input."""
    raw_dtypes = dict(raw.dtypes)
    expressions = []
    for field in SCHEMAS[source]:
        header = field.header_in(source, raw_dtypes)
        column_sql = f"`{header}`"
        if raw_dtypes[header] != field.style.data_type:
            column_sql = field.style.strict_sql(column_sql, f"{source}.{header}")
        expressions.append(f"{column_sql} AS {field.name}")
    return raw.selectExpr(*expressions)
