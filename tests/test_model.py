"""Test measures, filters, date roles and row-level security on the small firm against hand-calculated values."""

from __future__ import annotations

from datetime import date

import pytest

from hiremart.model import ATTRIBUTES, HIERARCHIES, MEASURES, Model, drill, summarise
from hiremart.model.measures import resolve_metric
from hiremart.plans.layers import materialise_layers
from hiremart.reports import detail, funnel, performance
from hiremart.reports.requests import QueryRequest, execute_request
from hiremart.star.definitions import DIMENSIONS, FACT_COLUMNS
from hiremart.warehouse import open_tables
from tests.comparison import collect_as_dict, collect_sorted_rows
from tests.firm import make_small_firm


@pytest.fixture(scope="module")
def model(spark, small_folder):
    return Model(materialise_layers(open_tables(spark, small_folder)))


def by(model, measure, attribute):
    return collect_as_dict(summarise(model, [measure], [attribute]), attribute, measure)


def total(model, *measures):
    return tuple(summarise(model, measures).first())


def test_income_and_attributed_income_have_same_total(model):
    assert by(model, "income_gbp", "fiscal_year") == {
        "FY24/25": 16000,
        "FY25/26": -10500,
    }
    assert by(model, "attributed_gbp", "fiscal_year") == {
        "FY24/25": 6000,
        "Unknown": -500,
    }
    assert total(model, "income_gbp", "attributed_gbp") == (5500, 5500)


def test_cross_fact_ratio_uses_sums_at_each_level(model):
    assert by(model, "income_vs_target", "month_name") == {"March": 0.8, "April": None}
    assert total(model, "income_vs_target") == (0.275,)


def test_days_in_stage_are_attributed_to_previous_stage(model):
    avg_days_by_stage = collect_as_dict(
        funnel.stage_bottleneck(model), "funnel_stage", "avg_days_in_stage"
    )
    assert avg_days_by_stage == {"CV Sent": 0.5, "Interview": 20, "Offer": 35}


def test_filter_uses_foreign_key_of_each_measure(model):
    assert total(
        model.where(fiscal_year="FY24/25"), "income_gbp", "attributed_gbp"
    ) == (16000, 6000)
    assert total(
        model.where(fiscal_year="Unknown"), "income_gbp", "attributed_gbp"
    ) == (None, -500)
    assert total(
        model.where(funnel_stage="CV Sent"),
        "cvs_sent",
        "status_changes",
        "avg_days_in_stage",
    ) == (1, 3, 0.5)


def test_filters_combine_and_support_any_attribute(model):
    assert total(model.where(is_bank_holiday=True), "status_changes") == (1,)
    assert total(
        model.where(day_name=["Monday", "Tuesday"], month_number=1), "status_changes"
    ) == (3,)
    assert total(model.where(team="A").where(team="B"), "cvs_sent") == (None,)
    assert total(model.where(fiscal_year="FY80/81"), "cvs_sent") == (None,)
    assert total(
        model.where(can_relocate=lambda flag: flag.isNull()), "cvs_sent", "documents"
    ) == (1, 3)
    assert total(
        model.where(client_name=lambda name: name.startswith("Rail"), doc_type="CRN"),
        "documents",
    ) == (1,)


def test_date_role_switches_fact_date_key(model):
    assert by(model, "placed", "month_name") == {"January": 1}
    assert by(model.using("placed_date_key"), "placed", "month_name") == {
        "March": 1,
        None: 0,
    }
    assert (
        model.using("leave_date_key")
        .between(date(2025, 4, 1))
        .fact("fact_placement")
        .count()
        == 1
    )


def test_fact_ignores_filter_on_unrelated_dimension(model):
    assert total(model.where(industry="Food"), "income_gbp", "target_gbp") == (
        None,
        20000,
    )


def test_target_repeats_across_unrelated_dimensions(model):
    measures = ["income_gbp", "target_gbp"]
    two_industries = model.where(industry=["Food", "Transport"])
    assert by(two_industries, "target_gbp", "sub_sector") == {
        "Dairy": 20000,
        "Rail": 20000,
    }
    assert collect_sorted_rows(summarise(model, measures, ["client_name"])) == [
        ("Railco", 6000, 20000),
        ("Unknown", -500, 20000),
    ]
    assert collect_sorted_rows(summarise(model, measures, ["client_name", "team"])) == [
        ("Railco", "A", 6000, 20000),
        ("Unknown", "Unknown", -500, None),
    ]
    assert {
        row.target_gbp
        for row in drill(model, measures, HIERARCHIES["industry"]).collect()
    } == {20000}


def test_total_repeats_when_attribute_is_unrelated_to_all_measures(model):
    assert by(model, "target_gbp", "work_arrangement") == {
        "Hybrid": 20000,
        "Unknown": 20000,
    }
    assert by(model, "target_gbp", "client_name") == {"Railco": 20000, "Unknown": 20000}
    assert by(model, "income_gbp", "can_relocate") == {
        True: 5500,
        False: 5500,
        None: 5500,
    }


def test_target_only_month_is_kept_without_cross_joining_clients(model):
    group_by = ["month_name", "client_name"]
    march_row = ("March", None, None, 20000)
    assert collect_sorted_rows(
        summarise(model, ["cvs_sent", "target_gbp"], group_by)
    ) == [("January", "Railco", 3, None), march_row]
    assert collect_sorted_rows(summarise(model, ["target_gbp"], group_by)) == [
        ("March", None, 20000)
    ]
    assert collect_sorted_rows(
        summarise(
            model.where(month_number=3), ["cvs_sent", "target_gbp"], ["client_name"]
        )
    ) == [march_row[1:]]


@pytest.mark.parametrize(
    ("attribute", "value", "cvs"),
    [
        ("fiscal_year", "FY21/22", 1),
        ("month_name", "March", 1),
        ("calendar_date", date(2022, 3, 1), 1),
        ("is_working_day", None, 1),
        ("can_relocate", None, 2),
        ("client_name", None, 1),
    ],
)
def test_filter_on_attribute_matches_group_by(spark, tmp_path, attribute, value, cvs):
    """The extra CV predates the date dimension and references a client missing from the CRM."""
    firm = (
        make_small_firm()
        .add("crm_joborder", 11, 404)
        .event(8, 3, 11, "2022-03-01 10:00:00", 0, 400)
    )
    early_cv_model = Model(open_tables(spark, firm.write_extracts(tmp_path)))
    assert (
        total(early_cv_model.where(**{attribute: [value]}), "cvs_sent")[0]
        == by(early_cv_model, "cvs_sent", attribute)[value]
        == cvs
    )


def test_date_range_without_month_start_excludes_monthly_target(model):
    targets = collect_as_dict(
        performance.relative_date_window(model, date(2025, 3, 14)),
        "window_name",
        "target_gbp",
    )
    assert (targets["last_7_days"], targets["month_to_date"], len(targets)) == (
        None,
        20000,
        6,
    )


@pytest.mark.parametrize(
    ("email", "income", "consultants"),
    [
        ("ceo@example.com", 5500, 4),
        ("A@Example.com", 6000, 2),
        ("stranger@example.com", None, 0),
    ],
)
def test_viewer_sees_only_granted_teams(model, email, income, consultants):
    secured_model = model.for_viewer(email)
    assert total(secured_model, "income_gbp") == (income,)
    assert secured_model.members("consultant", "consultant_key").count() == consultants


@pytest.mark.parametrize("fact", FACT_COLUMNS)
def test_viewer_without_grants_sees_no_facts_and_cannot_escalate_access(model, fact):
    assert (
        model.for_viewer("stranger@example.com")
        .for_viewer("ceo@example.com")
        .fact(fact)
        .count()
        == 0
    )


def test_metric_defaults_to_cvs_sent_unless_exactly_one_is_selected(model):
    assert [
        resolve_metric(selection) for selection in (None, ["Open", "Placed"], ["Open"])
    ] == ["CVs Sent"] * 2 + ["Open"]
    for selection, expected in ((None, 3), ("Did Not Progress", 1)):
        assert (
            collect_as_dict(
                funnel.metric_by_hierarchy(model, "team", selection),
                "level",
                "metric_value",
            )[3]
            == expected
        )


def test_drill_through_applies_filters(model):
    assert (
        detail.drill_through(model, "Placed", office_city="Nord", team="A").count() == 1
    )
    assert detail.drill_through(model, "CVs Sent", region="Isles").count() == 3
    assert detail.drill_through(model, "CVs Sent", region="Mainland").count() == 0
    assert detail.drill_through(model, "CVs Sent", country_name=None).count() == 0


def test_results_are_sorted_in_display_order(model):
    def collect_first_column(request):
        return [row[0] for row in execute_request(model, request).collect()]

    assert collect_first_column(
        QueryRequest(["documents", "cvs_sent"], ["month_name"])
    ) == ["January", "March", "April"]
    assert collect_first_column(
        QueryRequest(["documents", "cvs_sent"], ["region"])
    ) == ["Mainland", "Isles", "Unknown"]
    assert collect_first_column(
        QueryRequest(["income_gbp"], ["doc_no"], largest_first="income_gbp")
    ) == ["I1", "C2", "C1"]
    assert collect_first_column(
        QueryRequest(["avg_days_in_stage"], ["funnel_stage"])
    ) == ["CV Sent", "Interview", "Offer"]


def test_every_measure_can_be_evaluated(model):
    assert None not in total(model, *MEASURES)


@pytest.mark.parametrize("dimension", DIMENSIONS)
def test_group_by_supports_every_dimension_column(model, dimension):
    attributes = {
        name: column
        for name, (dimension_name, column) in ATTRIBUTES.items()
        if dimension_name == dimension
    }
    assert set(attributes.values()) == set(model.tables.get(f"dim_{dimension}").columns)
    assert (
        sum(
            row.cvs_sent
            for row in summarise(model, ["cvs_sent"], list(attributes)).collect()
        )
        == 3
    )


def test_rejects_invalid_requests(model):
    for request, expected_error in (
        (QueryRequest(["profit"]), "Unknown measure"),
        (QueryRequest([]), "at least one measure"),
        (QueryRequest(["cvs_sent"], ["colour"]), "Unknown attribute"),
        (QueryRequest(["cvs_sent"], roles=["birthday_key"]), "No fact has"),
        (QueryRequest(["cvs_sent"], ["team"], largest_first="placed"), "not among"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            execute_request(model, request)
