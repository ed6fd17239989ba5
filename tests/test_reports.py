"""Test reports against hand-calculated rows, using a firm with a ranking tie, a year without income and a null fee."""

from __future__ import annotations

from datetime import date

import pytest

from hiremart.analyses import activity, conversion, refunds, vacancies
from hiremart.model import Model
from hiremart.plans.layers import materialise_layers
from hiremart.quality import reconciliation, rules
from hiremart.reports import detail, funnel, income, performance, slicers
from hiremart.warehouse import open_tables
from tests.comparison import collect_as_dict, collect_sorted_rows
from tests.firm import make_small_firm


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Extend the small firm (6,000 for Bo and Railco) with Cy billing Milkco 2,000 in FY22/23 and 4,000 in FY24/25."""
    firm = make_small_firm().add(
        "crm_company", 5, "Milkco", industry="Food", sub_sector="Dairy"
    )
    vacancy_fields = {
        "discipline": "Rail Signalling",
        "work_arrangement": "Remote",
        "owning_office": "Southport",
    }
    firm.add(
        "crm_joborder",
        100_010,
        5,
        3,
        date_created="2023-02-01 09:00:00",
        **vacancy_fields,
    )
    firm.event(8, 1, 100_010, "2023-02-02 10:00:00", 0, 400).event(
        9, 1, 100_010, "2023-02-12 10:00:00", 400, 500
    )
    firm.event(10, 1, 100_010, "2023-02-16 10:00:00", 500, 600).event(
        10, 1, 100_010, "2023-02-16 10:00:00", 500, 600
    )
    for ref, fee in (("P2", "10"), ("P3", None)):
        firm.add(
            "fin_placements",
            ref,
            100_010,
            1,
            3,
            "Northgate",
            "1/3/2023",
            "1/4/2023",
            None,
            "60000",
            fee,
            "GBP",
        )
    firm.add("fin_transactions", "I2", "INV", "P2", "31/3/2023", "2000", "GBP")
    firm.add("fin_transactions", "I3", "INV", "P2", "31/3/2025", "4000", "GBP").add(
        "fin_targets", 1, "2025-05", "0"
    )
    eur_rates = {"2023-03-01": 1, "2025-03-03": 1.2, "2025-03-04": 1.3, "2025-04-01": 1}
    firm.document(
        "fx_rates.json",
        {"rates": {day: {"EUR": rate} for day, rate in eur_rates.items()}},
    )
    return Model(
        materialise_layers(
            open_tables(spark, firm.write_extracts(tmp_path_factory.mktemp("reports")))
        )
    )


def test_team_kpis(model):
    assert collect_sorted_rows(performance.team_kpis(model)) == [
        ("A", "FY24/25", 16000, 20000, 0.8, 1, 1.0, 25.0),
        ("A", "FY25/26", -10000, 0, None, None, None, None),
        ("B", "FY22/23", 2000, None, None, 2, 0.0, 15.0),
        ("B", "FY24/25", 4000, None, None, None, None, None),
        ("Unknown", "FY25/26", -500, None, None, None, None, None),
    ]
    assert collect_sorted_rows(performance.days_to_fill_by_team(model)) == [
        ("A", 1, 25.0),
        ("B", 2, 15.0),
    ]


def test_consultant_scorecard(model):
    ada = (1, "Ada Ash", "A", None, 0, None, None, None)
    bo = (2, "Bo Birch", "A", 6000, 20000, 0.3, 1, 1.0)
    assert collect_sorted_rows(performance.consultant_scorecard(model)) == [
        (-1, "Unknown", "Unknown", -500, None, None, None, None),
        ada,
        bo,
        (3, "Cy Cedar", "B", 6000, None, None, 2, 0.0),
    ]
    assert collect_sorted_rows(
        performance.consultant_scorecard(model.for_viewer("a@example.com"))
    ) == [ada, bo]


def test_income_vs_target_by_period(model):
    assert collect_sorted_rows(performance.income_vs_target_by_period(model)) == [
        ("All", "P01", -10500, None, None),
        ("All", "P02", None, 0, None),
        ("All", "P12", 22000, 20000, 1.1),
        ("FY22/23", "P12", 2000, None, None),
        ("FY24/25", "P12", 20000, 20000, 1.0),
        ("FY25/26", "P01", -10500, None, None),
        ("FY25/26", "P02", None, 0, None),
    ]


def test_each_industry_is_compared_with_total_target(model):
    assert collect_sorted_rows(
        performance.drill_across_industry(model)
        .where("fiscal_year = 'FY24/25'")
        .drop("fiscal_year")
    ) == [
        ("Food", None, None, None, 4000, 20000, 0.2),
        ("Transport", 3, 7, 1, 16000, 20000, 0.8),
        ("Unknown", None, None, None, None, 20000, None),
    ]


def test_metric_shares_and_ranks_are_computed_per_group(model):
    trend_df = funnel.metric_trend(model).where(
        "level = 3 AND metric = 'Reached Offer'"
    )
    assert collect_sorted_rows(
        trend_df,
        "fiscal_year",
        "fiscal_quarter",
        "fiscal_period",
        "metric_value",
        "share_of_cvs",
    ) == [
        ("FY22/23", "FQ4", "P11", 1, 1.0),
        ("FY24/25", "FQ4", "P10", 1, 1 / 3),
    ]
    top_ranked_df = funnel.metric_by_vacancy_attribute(model).where(
        "attribute = 'discipline' AND position = 1"
    )
    top_disciplines = collect_as_dict(top_ranked_df, "metric", "label")
    assert (top_disciplines["CVs Sent"], top_disciplines["Reached Offer"]) == (
        "Unknown",
        "Rail Signalling",
    )


def test_salary_total_includes_placement_with_null_fee(model):
    assert collect_sorted_rows(income.booked_invoiced_net(model)) == [
        ("A", 1, 80000, 16000, 0.2, 16000, -10000, 6000),
        ("B", 2, 120000, 6000, 0.05, 6000, None, 6000),
        ("Unknown", None, None, None, None, None, -500, -500),
    ]


def test_ranking_breaks_ties_by_lowest_key(model):
    top_clients_df = income.top_clients(model, count=1)
    assert collect_sorted_rows(
        top_clients_df, "fiscal_year", "client_name", "income_gbp", "placements"
    ) == [
        ("All", "Milkco", 6000, 2),
        ("FY22/23", "Milkco", 2000, 2),
        ("FY24/25", "Railco", 16000, 1),
        ("FY25/26", "Unknown", -500, None),
    ]
    assert collect_sorted_rows(
        income.income_ranking(model).where("position < 3"),
        "ranking",
        "position",
        "member_name",
    ) == [
        ("consultant", 1, "Bo Birch"),
        ("consultant", 2, "Cy Cedar"),
        ("industry", 1, "Rail"),
        ("industry", 2, "Dairy"),
        ("office", 1, "Northgate"),
        ("office", 2, "Southport"),
    ]


def test_year_on_year_compares_only_consecutive_years(model):
    assert collect_sorted_rows(income.year_on_year(model).where("office_key > 0")) == [
        (1, 2022, 2000, None, None, None, True, True),
        (1, 2024, 4000, None, None, None, False, False),
        (2, 2024, 16000, None, None, None, False, False),
        (2, 2025, -10000, 16000, -26000, -1.625, False, False),
    ]


def test_income_drills_down(model):
    daily_df = income.income_by_calendar(model).where(
        "level = 4 AND calendar_year = 2025"
    )
    assert collect_sorted_rows(daily_df, "calendar_date", "income_gbp", "position") == [
        (date(2025, 3, 14), 16000, 1),
        (date(2025, 3, 31), 4000, 2),
        (date(2025, 4, 20), -10000, 1),
        (date(2025, 4, 22), -500, 2),
    ]
    assert collect_sorted_rows(
        income.income_by_office(model).where("level = 3"),
        "region",
        "city",
        "income_gbp",
        "target_gbp",
    ) == [
        ("Isles", "Nord", 6000, 20000),
        ("Mainland", "Sud", 6000, None),
        ("Unknown", "Unknown", -500, None),
    ]
    assert collect_sorted_rows(
        income.income_by_client(model).where("level = 3"),
        "client_name",
        "cvs_sent",
        "placements",
    ) == [
        ("Milkco", 1, 2),
        ("Railco", 3, 1),
        ("Unknown", None, None),
    ]


def test_placement_detail(model):
    assert collect_sorted_rows(detail.placement_detail(model)) == [
        ("P1", "Railco", "Bo Birch", date(2025, 3, 3), 16000, 1),
        ("P2", "Milkco", "Cy Cedar", date(2023, 3, 1), 6000, 0),
        ("P3", "Milkco", "Cy Cedar", date(2023, 3, 1), None, 0),
    ]


def test_slicers_list_only_values_with_cvs(model):
    options_df = slicers.filter_options(model, "b").where(
        "slicer IN ('fiscal_period', 'team', 'team_search')"
    )
    assert collect_sorted_rows(
        options_df, "slicer", "position", "choice", "cvs_sent"
    ) == [
        ("fiscal_period", 1, "P10", 3),
        ("fiscal_period", 2, "P11", 1),
        ("team", 1, "A", 3),
        ("team", 2, "B", 1),
        ("team_search", 1, "B", 1),
    ]


def test_conversion(model):
    conversion_df = conversion.client_conversion(model)
    assert collect_sorted_rows(conversion_df) == [
        (5, "Milkco", 1, 1, 1, 1.0, 1.0),
        (7, "Railco", 3, 1, 1, 1.0, 1.0),
    ]
    assert collect_sorted_rows(conversion.relocation_conversion(model)) == [
        (False, True, 1, 1, 1.0),
        (True, True, 1, 1, 1.0),
    ]


def test_time_to_offer_and_stage_dwell(model):
    assert collect_sorted_rows(
        vacancies.time_to_offer(model).where("level = 2").drop("level")
    ) == [
        ("Hybrid", "Unknown", 1, 1, 25.0),
        ("Remote", "Rail Signalling", 2, 2, 15.0),
    ]
    assert collect_sorted_rows(
        activity.stage_dwell(model)
        .where("status_from_key = 400")
        .drop("status_from_key")
    ) == [
        ("FY22/23", 1, 10, 10, 10, 10),
        ("FY24/25", 2, 1, 0, 1, 1),
    ]


def test_last_activity_resolves_merged_candidates_and_job_clients(model):
    assert collect_sorted_rows(
        activity.last_activity(model.tables),
        "entity",
        "entity_id",
        "event_count",
        "idle_days",
    ) == [
        ("candidate", 1, 7, 558),
        ("candidate", 2, 2, 612),
        ("candidate", 3, 1, 611),
        ("client", 5, 3, 1304),
        ("client", 7, 7, 558),
        ("job", 10, 7, 558),
        ("job", 100_010, 3, 1304),
    ]


def test_refund_at_later_exchange_rate_leaves_fx_residue(model):
    assert collect_sorted_rows(refunds.refund_fx_residue(model.tables)) == [
        ("C1", "EUR", -10000, -10000, -8000, -2000)
    ]


def test_data_quality_detail_reports(model):
    assert collect_sorted_rows(rules.duplicate_keys(model.tables)) == [
        ("history_id", "10", None, 2),
        ("invoice", "P2", None, 2),
        ("placement", "1", "100010", 2),
    ]
    assert collect_sorted_rows(rules.application_ids(model.tables)) == [
        (1, 10, 100_010, True, 1),
        (1, 100_010, 200_010, False, 2),
        (2, 10, 200_010, True, 2),
        (3, 10, 300_010, True, 1),
    ]
    outcomes = collect_as_dict(
        reconciliation.reconcile_crm_finance(model.tables), "joborder_id", "outcome"
    )
    assert outcomes == {10: "office_differs", 100_010: "finance_only"}
