from __future__ import annotations

from datetime import date

from hiremart.analyses import activity, billing, refunds, targets, vacancies, workforce
from hiremart.model import open_model
from hiremart.operators.rows import literal_rows
from hiremart.warehouse import open_tables
from tests.comparison import collect_as_dict, collect_sorted_rows
from tests.firm import FirmDataset


def test_rebate_audit_applies_sliding_refund_scale(spark, tmp_path):
    firm = FirmDataset()
    cases = {
        "ok": ("28/1/2025", "100"),
        "under": ("29/1/2025", "49.99"),
        "over": ("26/2/2025", "50"),
    }
    for ref, (leave_date, credited) in {
        **cases,
        "missing": ("25/2/2025", None),
        "goodwill": (None, "5"),
    }.items():
        firm.add(
            "fin_placements",
            ref,
            1,
            1,
            None,
            None,
            "1/12/2024",
            "1/1/2025",
            leave_date,
            currency="GBP",
        )
        firm.add("fin_transactions", f"I-{ref}", "INV", ref, "1/1/2025", "100", "GBP")
        if credited:
            firm.add(
                "fin_transactions", f"C-{ref}", "CRN", ref, "1/3/2025", credited, "GBP"
            )
    audit = refunds.rebate_audit(open_tables(spark, firm.write_extracts(tmp_path)))
    assert collect_sorted_rows(
        audit, "placement_ref", "weeks_worked", "refund_pct", "verdict"
    ) == [
        ("goodwill", None, 0, "over"),
        ("missing", 8, 50, "missing"),
        ("ok", 4, 100, "ok"),
        ("over", 9, 25, "over"),
        ("under", 5, 50, "under"),
    ]


def test_working_days_skip_weekends_and_holidays(spark, small_folder):
    days_to_fill = vacancies.working_days_to_fill(open_tables(spark, small_folder))
    assert collect_sorted_rows(days_to_fill, "calendar_days", "working_days") == [
        (25, 16)
    ]


def test_headcount_excludes_leave_date(spark, tmp_path):
    firm = FirmDataset().add(
        "crm_user",
        1,
        date_created="2025-01-02 23:00:00",
        date_left="2025-01-04 01:00:00",
    )
    days = [date(2025, 1, day) for day in (1, 2, 3, 4)]
    counts = workforce.headcount(
        open_tables(spark, firm.write_extracts(tmp_path)), days
    )
    assert [row[2:] for row in collect_sorted_rows(counts)] == [
        (0, 0),
        (1, 0),
        (1, 0),
        (0, 1),
    ]


def test_targets_follow_planning_assumptions(spark, small_folder):
    neutral_factors = {
        "stretch": 1,
        "kept_after_refunds": 1,
        "yearly_growth": 0,
        "seasonality": (1,) * 12,
    }
    plan = targets.PlanningAssumptions(
        12, manager_output=0.5, salary_gbp=10_000, fee_rate=0.25, **neutral_factors
    )
    salaries = literal_rows(
        spark, [{"team": "B", "salary_gbp": 20_000}], "team string, salary_gbp double"
    )
    targets_df = targets.plan_targets(open_tables(spark, small_folder), plan, salaries)
    assert collect_as_dict(targets_df, "consultant_key", "target_gbp") == {
        1: 1250,
        2: 2500,
        3: 5000,
    }


def test_vacancy_matures_on_day_120_and_becomes_inactive_on_day_75(spark, tmp_path):
    firm = FirmDataset().add(
        "fin_placements", "P", 1, 1, date_placed="1/6/2026", currency="GBP"
    )
    for job_id, created in enumerate(
        ["05-15 23:59:59", "05-16 00:00:00", "06-29 23:59:59", "06-30 00:00:00"],
        start=1,
    ):
        firm.add(
            "crm_joborder",
            job_id,
            status="OnHold",
            openings="1",
            date_created=f"2026-{created}",
        )
    tables = open_tables(spark, firm.write_extracts(tmp_path))
    assert collect_sorted_rows(vacancies.fill_rate(tables)) == [
        (0, None, 1, 1, 1.0),
        (1, "Unknown", 1, 1, 1.0),
    ]
    assert collect_sorted_rows(
        vacancies.vacancy_status(tables), "joborder_id", "derived_status", "agrees"
    ) == [
        (1, "Full", False),
        (2, "Closed", True),
        (3, "Closed", True),
        (4, "Active", False),
    ]


def test_placement_matures_after_fifteen_weeks(spark, tmp_path):
    firm = FirmDataset()
    periods = [
        ("30/5/2026", "1/6/2026"),
        ("1/1/2026", None),
        ("31/5/2026", "1/6/2026"),
        (None, None),
    ]
    for ref, dates in enumerate(periods):
        firm.add(
            "fin_placements",
            str(ref),
            1,
            1,
            None,
            None,
            "1/1/2026",
            *dates,
            currency="GBP",
        )
    rates = refunds.matured_fall_off(open_model(spark, firm.write_extracts(tmp_path)))
    assert collect_sorted_rows(rates.where("breakdown = 'all'")) == [
        ("all", None, 2, 1, 0.5)
    ]


def test_consultants_are_promoted_and_fully_ramped_after_365_days(spark, tmp_path):
    firm = FirmDataset()
    for user_id, hire_date in enumerate(
        ["2025-09-13", "2025-09-12", "2025-09-02", "2021-09-13"], start=1
    ):
        firm.add(
            "crm_user",
            user_id,
            team=f"T{user_id}",
            date_created=f"{hire_date} 09:00:00",
        )
    for day in (1, 2, 12, 13):
        firm.add(
            "fin_placements", f"P{day}", 1, 1, 3, None, f"{day}/9/2026", currency="GBP"
        )
    tables = open_tables(spark, firm.write_extracts(tmp_path))
    assert collect_sorted_rows(
        workforce.tenure_bands(tables),
        "consultant_key",
        "tenure_days",
        "grade",
        "ramp_factor",
    ) == [
        (1, 364, "Associate Consultant", 0.7),
        (2, 365, "Consultant", 1.0),
        (3, 375, "Consultant", 1.0),
        (4, 1825, "Principal Consultant", 1.0),
    ]
    teams = workforce.settled_productivity(tables).where("level = 1")
    assert collect_sorted_rows(teams) == [
        (1, "T3", 1, 10, 2, 73.0),
        (1, "T4", 1, 1260, 0, 0.0),
    ]


def test_attainment_applies_20000_target_and_450_day_tenure_thresholds(spark, tmp_path):
    firm = FirmDataset().document(
        "fx_rates.json", {"rates": {"2025-06-02": {"EUR": 1}}}
    )
    cases = [
        ("07", "40000", "34000"),
        ("08", "40000", "44000"),
        ("07", "40000", "44000.40"),
        ("07", "20000", "1"),
    ]
    for user_id, (hire_day, target, income) in enumerate(cases, start=1):
        firm.add("crm_user", user_id, date_created=f"2024-01-{hire_day} 09:00:00").add(
            "fin_targets", user_id, "2025-06", target
        )
        firm.add(
            "fin_placements",
            f"P{user_id}",
            1,
            1,
            user_id,
            None,
            "1/6/2025",
            currency="GBP",
        )
        firm.add(
            "fin_transactions",
            f"I{user_id}",
            "INV",
            f"P{user_id}",
            "2/6/2025",
            income,
            "GBP",
        )
    assert collect_sorted_rows(
        targets.attainment_distribution(
            open_model(spark, firm.write_extracts(tmp_path))
        )
    ) == [
        ("all", 3, 0.85, 1.1, 1.1, 2 / 3),
        ("settled", 2, 0.85, 0.85, 0.85, 0.5),
    ]


def test_invoice_is_due_seven_days_after_start_date(spark, tmp_path):
    cases = {
        "no_start": (None, "10"),
        "not_due": ("5/9/2026", "10"),
        "unbilled": ("4/9/2026", "10"),
        "unknown": ("1/6/2026", None, ("1/6/2026", "100")),
        "under": ("1/6/2026", "10", ("1/7/2026", "99.99")),
        "over": ("1/6/2026", "10", ("1/6/2026", "100.01")),
        "late": ("1/6/2026", "10", ("9/6/2026", "100")),
        "ok": (
            "1/6/2026",
            "10",
            ("8/6/2026", "60"),
            ("8/6/2026", "60"),
            ("1/8/2026", "40"),
        ),
    }
    firm = FirmDataset()
    for ref, (start_date, fee_pct, *invoices) in cases.items():
        firm.add(
            "fin_placements",
            ref,
            1,
            1,
            None,
            None,
            "1/5/2026",
            start_date,
            None,
            "1000",
            fee_pct,
            "GBP",
        )
        firm.add("fin_transactions", f"C-{ref}", "CRN", ref, "1/5/2026", "5", "GBP")
        for day, amount in invoices:
            firm.add(
                "fin_transactions", f"I-{ref}-{day}", "INV", ref, day, amount, "GBP"
            )
    audit = billing.billing_audit(open_tables(spark, firm.write_extracts(tmp_path)))
    assert collect_as_dict(audit, "placement_ref", "verdict") == dict(zip(cases, cases))
    assert audit.where("verdict = 'ok'").collect() == [
        ("ok", "GBP", 100, 2, 100, 0, 7, "ok")
    ]


def test_backlog_includes_report_date_events_and_never_reopens_applications(
    spark, tmp_path
):
    firm = (
        FirmDataset()
        .event(1, 1, 1, "2026-07-01 23:59:59", 0, 400)
        .event(2, 1, 1, "2026-09-02 00:00:00", 400, 500)
    )
    firm.event(3, 2, 1, "2026-07-22 10:00:00", 0, 400).event(
        4, 2, 1, "2026-09-01 10:00:00", 400, 700
    )
    firm.event(5, 2, 1, "2026-09-03 10:00:00", 700, 500).event(
        6, 1, 1, "2026-09-13 00:00:00", 500, 700
    )
    backlog = activity.application_backlog(
        open_tables(spark, firm.write_extracts(tmp_path))
    )
    assert backlog.orderBy("report_date").collect() == [
        (date(2026, 7, 1), "Unknown", 400, 1, 0.0, 0),
        (date(2026, 8, 1), "Unknown", 400, 2, 20.5, 31),
        (date(2026, 9, 1), "Unknown", 400, 1, 62.0, 62),
        (date(2026, 9, 12), "Unknown", 500, 1, 10.0, 10),
    ]


def test_ramp_up_curve_counts_only_days_of_service(spark, tmp_path):
    firm = FirmDataset().add(
        "crm_user",
        1,
        date_created="2026-06-01 09:00:00",
        date_left="2026-07-10 09:00:00",
    )
    firm.add(
        "crm_user",
        2,
        date_created="2022-04-01 09:00:00",
        date_left="2023-04-05 09:00:00",
    )
    for user_id, day in (
        (1, "31/5/2026"),
        (1, "10/7/2026"),
        (1, "11/7/2026"),
        (2, "31/3/2023"),
        (2, "1/4/2023"),
    ):
        firm.add("fin_placements", day, 1, 1, user_id, None, day, currency="GBP")
    curve = workforce.ramp_up_curve(open_tables(spark, firm.write_extracts(tmp_path)))
    assert curve.orderBy("service_month").collect() == [
        (0, 1, 30, 0, 0, 0, 0.0, 0.0),
        (1, 1, 10, 0, 1, 0, 36.5, 0.5),
        (12, 1, 5, 0, 1, 0, 73.0, 1.0),
    ]
