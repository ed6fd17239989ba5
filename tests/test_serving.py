"""Test serving named reports and analyses to a single viewer."""

from __future__ import annotations

import pytest
from hiremart.model import Model
from hiremart.model.security import apply_row_level_security
from hiremart.plans.layers import materialise_layers
from hiremart.reports.serving import serve_report
from hiremart.warehouse import open_tables
from tests.comparison import collect_as_dict, collect_sorted_rows
from tests.firm import make_small_firm

MANAGER = "A@Example.com"
STRANGER = "stranger@example.com"


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Extend the small firm with a team B vacancy whose placement is attributed to team A in the finance data."""
    firm = make_small_firm().add("crm_joborder", 11, 7, 3, owning_office="Southport")
    firm.add("sec_user_team", "b@example.com", "B").event(
        8, 2, 11, "2025-01-03 10:00:00", 0, 600
    )
    firm.add(
        "fin_placements",
        "P2",
        11,
        2,
        2,
        "Southport",
        "4/3/2025",
        "5/3/2025",
        None,
        "1000",
        "10",
        "GBP",
    )
    return Model(
        materialise_layers(
            open_tables(spark, firm.write_extracts(tmp_path_factory.mktemp("served")))
        )
    )


def test_rows_are_restricted_to_owning_team(model):
    assert collect_sorted_rows(
        serve_report(model, "vacancy_status", MANAGER), "joborder_id"
    ) == [(10,)]
    assert collect_sorted_rows(
        serve_report(model, "tenure_bands", MANAGER), "consultant_key"
    ) == [(1,), (2,)]
    assert collect_as_dict(
        serve_report(model, "billing_audit", MANAGER), "placement_ref", "invoices"
    ) == {"P1": 1, "P2": 0}
    assert collect_as_dict(
        serve_report(model, "working_days_to_fill", MANAGER),
        "placement_ref",
        "calendar_days",
    ) == {"P1": 25, "P2": 1}
    assert serve_report(model, "fill_rate", "b@example.com").where(
        "level = 0"
    ).collect() == [(0, None, 1, 0, 0.0)]


def test_last_activity_counts_only_events_visible_to_viewer(model):
    def collect_activity(viewer: str) -> list[tuple]:
        return collect_sorted_rows(
            serve_report(model, "last_activity", viewer),
            "entity",
            "entity_id",
            "event_count",
        )

    assert collect_activity("b@example.com") == [
        ("candidate", 2, 1),
        ("client", 7, 1),
        ("job", 11, 1),
    ]
    candidate_rows = [("candidate", 1, 4), ("candidate", 2, 2), ("candidate", 3, 1)]
    assert collect_activity(MANAGER) == [
        *candidate_rows,
        ("client", 7, 7),
        ("job", 10, 7),
    ]


def test_audit_includes_later_documents_of_selected_placement(model):
    march = {"month_name": "March"}
    april = {"month_name": "April"}
    assert collect_sorted_rows(
        serve_report(model, "rebate_audit", choices=march), "credited_local", "verdict"
    ) == [(10000, "ok")]
    assert collect_sorted_rows(serve_report(model, "rebate_audit", choices=april)) == []
    assert collect_sorted_rows(
        serve_report(model, "refund_fx_residue", choices=april), "doc_no"
    ) == [("C1",)]
    assert collect_sorted_rows(
        serve_report(model, "billing_audit", choices={"currency": "GBP"}),
        "placement_ref",
    ) == [("P2",)]


def test_selected_vacancy_counts_all_placements_visible_to_viewer(model):
    def collect_placement_counts(viewer: str | None) -> dict:
        filters = {"team": "B", "month_name": "January"}
        return collect_as_dict(
            serve_report(model, "vacancy_status", viewer, filters),
            "joborder_id",
            "placements",
        )

    assert (
        collect_placement_counts(None),
        collect_placement_counts("b@example.com"),
        collect_placement_counts(MANAGER),
    ) == ({11: 1}, {11: 0}, {})


def test_selected_application_keeps_all_events(model):
    backlog_df = serve_report(
        model,
        "application_backlog",
        choices={"day_name": "Monday", "month_name": "January"},
    )
    assert [
        (day.month, status)
        for day, status in collect_sorted_rows(
            backlog_df, "report_date", "current_status"
        )
    ] == [
        (2, 600),
        (3, 600),
    ]
    reach_df = serve_report(
        model, "approx_candidate_reach", choices={"day_name": "Monday"}
    ).where("breakdown = 'all'")
    assert collect_sorted_rows(reach_df, "event_count", "candidates") == [(3, 1)]


def test_slicers_and_metric_are_applied(model):
    def get_total(**kwargs):
        return (
            serve_report(model, "metric_by_team", MANAGER, **kwargs)
            .where("level = 0")
            .first()
            .metric_value
        )

    assert (
        get_total(),
        get_total(metric="CVs Sent"),
        get_total(metric="CVs Sent", choices={"day_name": "Monday"}),
    ) == (1, 3, 1)


@pytest.mark.parametrize(
    ("name", "asked", "complaint"),
    [
        ("merge_chain_closure", {"viewer": MANAGER}, "cannot be limited"),
        ("last_activity", {"choices": {"team": "A"}}, "cannot be sliced by team"),
        (
            "fill_rate",
            {"choices": {"funnel_stage": "Offer"}},
            "cannot be sliced by funnel_stage",
        ),
        (
            "headcount",
            {"choices": {"fiscal_year": "FY24/25"}},
            "cannot be sliced by fiscal_year",
        ),
        (
            "team_kpis",
            {"choices": {"funnel_stage": "Offer"}},
            "cannot be sliced by funnel_stage",
        ),
        ("team_kpis", {"metric": "Open"}, "no choice of metric"),
    ],
)
def test_rejects_unsupported_report_options(model, name, asked, complaint):
    with pytest.raises(ValueError, match=complaint):
        serve_report(model, name, **asked)


def test_table_without_row_level_security_is_not_exposed(model):
    with pytest.raises(LookupError, match="fin_transactions"):
        apply_row_level_security(model.for_viewer(MANAGER)).get("fin_transactions")
