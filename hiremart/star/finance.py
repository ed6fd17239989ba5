"""The three finance fact tables: placements, fee transactions (invoices and refunds) and targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hiremart.cleaning.crowds import get_skewed_keys
from hiremart.cleaning.lanes import application_keys, with_stored_lanes
from hiremart.functions.dates import date_key, weeks_worked
from hiremart.functions.keys import (
    APPLICATION_KEY,
    application_id,
    indicator,
    coalesce_unknown_key,
)
from hiremart.functions.money import INVOICE, percent_of, round_money
from hiremart.operators.lookups import aggregate_per_key
from hiremart.operators.rows import union_by_name
from hiremart.operators.skew import skew_aware_lookup
from hiremart.star.keys import (
    DIMENSION_KEYS,
    JOB_KEYS,
    STAFF_KEYS,
    get_keys_by_job,
    get_relocation_flags,
    with_consultant_key,
    with_office_key,
)
from hiremart.star.rates import convert_currency
from hiremart.tables import LANE, RequiredColumns, Tables

PLACEMENT_COLUMNS = (
    "placement_ref",
    "application_id",
    *APPLICATION_KEY,
    *DIMENSION_KEYS,
    "placed_date_key",
    "start_date_key",
    "leave_date_key",
    "currency",
    "salary_local",
    "fee_pct",
    "booked_fee_local",
    "salary_gbp",
    "booked_fee_gbp",
    "is_fall_off",
    "weeks_worked",
    "days_to_fill",
    "can_relocate",
)
FEE_COLUMNS = (
    "doc_no",
    "doc_type",
    "placement_ref",
    "application_id",
    *APPLICATION_KEY,
    *DIMENSION_KEYS,
    "document_date_key",
    "original_invoice_date_key",
    "currency",
    "net_amount_local",
    "net_amount_gbp",
)
TARGET_COLUMNS = (*STAFF_KEYS, "date_key", "target_gbp")

_BOOKING_COLUMNS = (
    "placement_ref joborder_id consultant_user_id booking_office placed_date start_date leave_date "
    "salary fee_pct currency"
).split()


def _join_placement_lookup(
    placements: DataFrame, lookup_df: DataFrame, tables: Tables, *join_keys: str
) -> DataFrame:
    """Left join a lookup to placements, handling skew from evergreen vacancies, house accounts or repeat bookings."""
    return skew_aware_lookup(
        placements,
        lookup_df,
        join_keys,
        "placement_ref",
        get_skewed_keys(tables, "clean_placements", *join_keys),
    )


def with_credited_consultant(placements: DataFrame, tables: Tables) -> DataFrame:
    """Add the `consultant_key` of the consultant that finance credited with each placement."""
    return with_consultant_key(
        placements, "consultant_user_id", tables, "clean_placements", "placement_ref"
    )


def with_placement_columns(
    documents: DataFrame, placements: DataFrame, tables: Tables
) -> DataFrame:
    """Left join ledger documents to one row per `placement_ref`, handling skewed and null join keys."""
    return skew_aware_lookup(
        documents,
        placements,
        ["placement_ref"],
        "doc_no",
        _find_skewed_placement_refs(tables),
    )


def _find_skewed_placement_refs(tables: Tables) -> list[Row]:
    return get_skewed_keys(tables, "clean_transactions", "placement_ref")


def with_fill_dates(placements: DataFrame, tables: Tables) -> DataFrame:
    """Add `created_date` (when the vacancy opened) and `offer_date` (the application's first offer)."""
    offers = with_stored_lanes(tables, "status_events").where(
        F.col("status_to") == tables.settings.codes.offer
    )
    first_offers = aggregate_per_key(
        offers,
        application_keys(offers),
        F.min(F.to_date("event_at")).alias("offer_date"),
    )
    vacancy_dates = tables.get("clean_job_orders").selectExpr(
        "joborder_id", "to_date(created_at) AS created_date"
    )
    placements_with_offers = _join_placement_lookup(
        placements, first_offers.drop(LANE), tables, *APPLICATION_KEY
    )
    return _join_placement_lookup(
        placements_with_offers, vacancy_dates, tables, "joborder_id"
    )


def fact_placement(tables: Tables, needs: RequiredColumns) -> DataFrame:
    """Build one row per placement. Consultant and office come from the finance booking, not the job order."""
    needs_candidate_id = needs(
        "candidate_id", "application_id", "days_to_fill", "can_relocate"
    )
    df = tables.get(
        "clean_placements",
        *_BOOKING_COLUMNS,
        *(["candidate_id"] if needs_candidate_id else []),
    )
    if needs("days_to_fill"):
        df = with_fill_dates(df, tables).withColumn(
            "days_to_fill", F.datediff("offer_date", "created_date")
        )
    if needs("can_relocate"):
        df = _join_placement_lookup(
            df, get_relocation_flags(tables), tables, "candidate_id"
        )
    if needs("consultant_key"):
        df = with_credited_consultant(df, tables)
    if needs("office_key"):
        df = with_office_key(df, "booking_office", tables)
    if needs(*JOB_KEYS):
        df = _join_placement_lookup(
            df, get_keys_by_job(tables, needs.among(JOB_KEYS)), tables, "joborder_id"
        )
    df = df.withColumns(
        {key: coalesce_unknown_key(key) for key in needs.among(JOB_KEYS)}
    )
    if needs("salary_gbp", "booked_fee_gbp"):
        amounts = {"salary_gbp": F.col("salary"), "booked_fee_gbp": _unrounded_fee()}
        df = convert_currency(
            df, tables.get("fx_monthly_rates"), "placed_date", amounts
        )
    return needs.finish(
        df,
        PLACEMENT_COLUMNS,
        application_id=application_id,
        placed_date_key=lambda: date_key("placed_date"),
        start_date_key=lambda: date_key("start_date"),
        leave_date_key=lambda: date_key("leave_date"),
        salary_local=lambda: F.col("salary"),
        booked_fee_local=lambda: round_money(_unrounded_fee()),
        is_fall_off=lambda: indicator(F.isnotnull("leave_date")),
        weeks_worked=lambda: weeks_worked("start_date", "leave_date"),
    )


def _unrounded_fee() -> Column:
    """Return the fee before rounding. The local and GBP fees both derive from it to avoid double rounding."""
    return percent_of(F.col("salary"), F.col("fee_pct"))


def with_original_invoice(
    documents: DataFrame, *placement_lookups: DataFrame, crowded: Sequence[Row] = ()
) -> DataFrame:
    """Add `original_invoice_date_key`, so that a refund can be backdated to the income it reverses.

    Invoices use their own `document_date_key`. Other documents use that of their placement's
    earliest invoice, or -1. Columns from `placement_lookups` are added in the same join on `placement_ref`.
    """
    is_invoice = F.col("doc_type") == INVOICE
    output_col = "original_invoice_date_key"
    lookup_df = union_by_name(
        [
            documents.where(is_invoice).selectExpr(
                "placement_ref", f"document_date_key AS {output_col}"
            ),
            *placement_lookups,
        ]
    )
    per_placement = aggregate_per_key(
        lookup_df,
        ["placement_ref"],
        *(F.min(name).alias(name) for name in lookup_df.columns[1:]),
    )
    invoice_date_key = F.when(is_invoice, F.col("document_date_key")).otherwise(
        coalesce_unknown_key(output_col)
    )
    return skew_aware_lookup(
        documents, per_placement, ["placement_ref"], "doc_no", crowded
    ).withColumn(output_col, invoice_date_key)


def with_net_amount_gbp(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `net_amount_gbp`, converted at the exchange rate for the document's month."""
    return convert_currency(
        documents, rates, "document_date", {"net_amount_gbp": F.col("net_amount_local")}
    )


def fact_fee_transaction(tables: Tables, needs: RequiredColumns) -> DataFrame:
    """Build the fee ledger. Documents without a placement are kept with Unknown keys, so that totals reconcile."""
    ledger_columns = (
        "doc_no",
        "doc_type",
        "placement_ref",
        "document_date",
        "currency",
        "net_amount_local",
    )
    df = tables.get("clean_transactions", *ledger_columns).withColumn(
        "document_date_key", date_key("document_date")
    )
    placement_columns = needs.among(
        ("application_id", *APPLICATION_KEY, *DIMENSION_KEYS)
    )
    placement_lookups = (
        [tables.get("fact_placement", "placement_ref", *placement_columns)]
        if placement_columns
        else []
    )
    if needs("original_invoice_date_key"):
        df = with_original_invoice(
            df, *placement_lookups, crowded=_find_skewed_placement_refs(tables)
        )
    elif placement_columns:
        df = with_placement_columns(df, *placement_lookups, tables)
    df = df.withColumns(
        {key: coalesce_unknown_key(key) for key in needs.among(DIMENSION_KEYS)}
    )
    if needs("net_amount_gbp"):
        df = with_net_amount_gbp(df, tables.get("fx_monthly_rates"))
    return needs.finish(df, FEE_COLUMNS)


def fact_target(tables: Tables, needs: RequiredColumns) -> DataFrame:
    """Build monthly targets, dated the first of the month and attributed to the consultant's current office."""
    df = tables.get("clean_targets").withColumn("date_key", date_key("month_start"))
    if needs(*STAFF_KEYS):
        users = tables.get("clean_users").selectExpr(
            "user_id", "user_id AS consultant_key", "office"
        )
        if needs("office_key"):
            users = with_office_key(users, "office", tables)
        df = df.join(users, "user_id", "left")
        df = df.withColumns(
            {key: coalesce_unknown_key(key) for key in needs.among(STAFF_KEYS)}
        )
    return needs.finish(df, TARGET_COLUMNS)
