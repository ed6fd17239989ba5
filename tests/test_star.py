"""Test the star schema built from the small firm dataset against hand-calculated values."""

from __future__ import annotations

from datetime import date

import pytest

from hiremart.settings import Settings
from hiremart.star.definitions import DIMENSIONS
from hiremart.warehouse import from_dataframes, open_tables
from tests.comparison import collect_as_dict, collect_sorted_rows
from tests.firm import make_small_firm


@pytest.fixture(scope="module")
def tables(spark, small_folder):
    return open_tables(spark, small_folder)


def test_monthly_fx_rates_are_unweighted_averages(tables):
    assert collect_sorted_rows(
        tables.get("fx_monthly_rates"),
        "year_month_key",
        "currency",
        "rate_per_gbp",
        "days_used",
    ) == [
        (202503, "EUR", 1.25, 2),
        (202503, "GBP", 1.0, None),
        (202504, "EUR", 1.0, 1),
        (202504, "GBP", 1.0, None),
    ]


def test_events_aggregate_to_one_row_per_application(tables):
    flag_columns = ("is_placed", "is_exited", "is_open")
    duration_columns = ("days_to_interview", "days_to_offer", "days_to_placed")
    columns = (
        "candidate_id",
        "current_stage_key",
        "discipline_key",
        *flag_columns,
        *duration_columns,
        "can_relocate",
    )
    assert collect_sorted_rows(tables.get("fact_application"), *columns) == [
        (1, 800, -1, 1, 0, 0, 1, 21, 56, True),
        (2, -1, -1, 0, 1, 0, None, None, None, False),
        (3, 400, -1, 0, 0, 1, None, None, None, None),
    ]


def test_latest_event_is_selected_by_wall_clock_time_then_full_id(spark, tmp_path):
    """The session time zone's DST gap (02:00 to 03:00 on this date) must not affect event ordering."""
    firm = make_small_firm().event(2**63 - 1, 3, 10, "2025-03-09 02:30:00", 400, 500)
    firm.event(2**63 - 2, 3, 10, "2025-03-09 03:15:00", 500, 600).event(
        2**63 - 3, 3, 10, "2025-03-09 03:15:00", 0, 700
    )
    applications_df = open_tables(spark, firm.write_extracts(tmp_path)).get(
        "fact_application"
    )
    assert (
        collect_as_dict(applications_df, "candidate_id", "current_stage_key")[3] == 600
    )


def test_days_in_previous_stage_counts_calendar_days(tables):
    days_by_history_id = collect_as_dict(
        tables.get("fact_application_line"), "history_id", "days_in_previous_stage"
    )
    assert days_by_history_id == {1: None, 2: 1, 3: 20, 4: 35, 5: None, 6: 0, 7: None}


def test_placement_is_converted_at_monthly_fx_rate(tables):
    amount_columns = ("booked_fee_local", "salary_gbp", "booked_fee_gbp")
    columns = (
        "candidate_id",
        "office_key",
        *amount_columns,
        "is_fall_off",
        "weeks_worked",
        "days_to_fill",
    )
    assert collect_sorted_rows(tables.get("fact_placement"), *columns) == [
        (1, 2, 20000, 80000, 16000, 1, 5, 25)
    ]


def test_fee_transactions_use_per_document_fx_rate_and_retain_orphans(tables):
    columns = (
        "doc_no",
        "consultant_key",
        "original_invoice_date_key",
        "net_amount_gbp",
    )
    assert collect_sorted_rows(tables.get("fact_fee_transaction"), *columns) == [
        ("C1", 2, 20250314, -10000),
        ("C2", -1, -1, -500),
        ("I1", 2, 20250314, 16000),
    ]


def test_application_id_is_consistent_across_fact_tables(tables):
    for fact_name in (
        "fact_application",
        "fact_application_line",
        "fact_placement",
        "fact_fee_transaction",
    ):
        assert (
            collect_as_dict(tables.get(fact_name), "candidate_id", "application_id")[1]
            == 10**19 + 10
        )


@pytest.mark.parametrize("name", DIMENSIONS)
def test_dimension_has_exactly_one_unknown_member(tables, name):
    assert tables.get(f"dim_{name}").where(f"{name}_key = -1").count() == 1


def test_date_dimension_respects_settings(spark, small_folder):
    day = date(2025, 1, 6)
    settings = Settings(
        fiscal_start_month=1,
        calendar_start=day,
        calendar_end=day,
        holiday_division="scotland",
    )
    dim_date_df = open_tables(spark, small_folder, settings).get("dim_date")
    assert collect_sorted_rows(
        dim_date_df, "date_key", "fiscal_period", "is_working_day"
    ) == [
        (-1, "Unknown", None),
        (20250106, "P01", True),
    ]


def test_table_requires_only_sources_of_requested_columns(spark):
    ledger_only = from_dataframes(
        spark, {"fin_transactions": make_small_firm().frame(spark, "fin_transactions")}
    )
    assert (
        ledger_only.get(
            "fact_fee_transaction", "doc_no", "original_invoice_date_key"
        ).count()
        == 3
    )
    with pytest.raises(LookupError, match="fin_placements"):
        ledger_only.get("fact_fee_transaction", "consultant_key")
