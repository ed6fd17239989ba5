"""Test which queries read monthly aggregates instead of fact tables, and that the results are identical."""

from __future__ import annotations

from datetime import date

import pytest

from hiremart.cli import SUCCESS, main
from hiremart.model import MEASURES, Model, open_model, summarise
from hiremart.plans.layers import build_gold
from hiremart.reports.serving import serve_report
from hiremart.session import run_concurrently
from hiremart.warehouse import open_star
from tests.comparison import assert_same_rows

QUERIES_USING_TOTALS = {
    "headline figures": lambda model: serve_report(model, "performance_kpis"),
    "a manager's year": lambda model: serve_report(
        model, "team_kpis", "a@example.com", {"fiscal_year": "FY24/25"}
    ),
    "every measure": lambda model: summarise(
        model, list(MEASURES), ["year_month", "region"]
    ),
    "blanks": lambda model: summarise(
        model.where(fiscal_year=[None, "Unknown"]), ["first_offers", "placed"], ["team"]
    ),
    "unrelated targets": lambda model: summarise(
        model.where(industry="Transport"), ["income_vs_target"]
    ),
}
QUERIES_USING_FACTS = {
    "part of a month": lambda model: summarise(
        model.between(date(2025, 3, 10)), ["income_gbp"]
    ),
    "weekdays": lambda model: summarise(model, ["cvs_sent"], ["day_name"]),
    "another date": lambda model: summarise(
        model.using("offer_date_key"), ["cvs_sent"], ["fiscal_year"]
    ),
    "both grains": lambda model: summarise(
        model.for_viewer("a@example.com"), ["placements"], ["industry"]
    ),
}


@pytest.fixture(scope="module")
def warehouse(spark, awkward_folder, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("totals"))
    build_gold(open_model(spark, awkward_folder).tables, folder)
    assert main(["totals", folder]) == SUCCESS
    return folder


def reads_fact_table(df) -> bool:
    return any("/fact_" in file for file in df.inputFiles())


def test_queries_use_aggregates_exactly_when_equivalent_to_facts(spark, warehouse):
    def check_query(name: str) -> bool:
        query = (QUERIES_USING_TOTALS | QUERIES_USING_FACTS)[name]
        actual_df = query(open_model(spark, warehouse))
        expected_df = query(Model(open_star(spark, warehouse)[1]))
        assert actual_df.dtypes == expected_df.dtypes and reads_fact_table(expected_df)
        assert_same_rows(actual_df.collect(), expected_df.collect())
        return reads_fact_table(actual_df)

    reads_facts_by_query = run_concurrently(
        spark, check_query, QUERIES_USING_TOTALS | QUERIES_USING_FACTS
    )
    assert reads_facts_by_query == dict.fromkeys(
        QUERIES_USING_TOTALS, False
    ) | dict.fromkeys(QUERIES_USING_FACTS, True)
