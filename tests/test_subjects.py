"""Compare analyses filtered by slicers with their reference SQL restricted to the same rows."""

from __future__ import annotations

import re

import pytest

from hiremart.model import Model
from hiremart.plans.layers import materialise_layers
from hiremart.reports.serving import REPORTS, serve_report
from hiremart.session import run_concurrently
from hiremart.warehouse import open_tables
from tests.comparison import (
    SQL_FILES,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    run_sql,
)

SUBJECT_REPORTS = [name for name, report in REPORTS.items() if report.subject]
LAST_YEAR = {"fiscal_year": "FY25/26"}
KEYS_OF_LAST_YEAR = "BETWEEN 20250401 AND 20260331"
PLACED_LAST_YEAR_SQL = f"SELECT placement_ref FROM fact_placement WHERE placed_date_key {KEYS_OF_LAST_YEAR}"
POSTED_LAST_YEAR_SQL = f"SELECT doc_no FROM fact_fee_transaction WHERE document_date_key {KEYS_OF_LAST_YEAR}"
OPENED_LAST_YEAR_SQL = "SELECT joborder_id FROM clean_job_orders WHERE year(created_at - INTERVAL 3 MONTH) = 2025"

# For analyses with one row per subject: the key column and the SQL for last fiscal year's key values.
EXPECTED_ID_QUERIES = {
    "vacancy_status": ("joborder_id", OPENED_LAST_YEAR_SQL),
    "working_days_to_fill": ("placement_ref", PLACED_LAST_YEAR_SQL),
    "rebate_audit": ("placement_ref", PLACED_LAST_YEAR_SQL),
    "billing_audit": ("placement_ref", PLACED_LAST_YEAR_SQL),
    "refund_fx_residue": ("doc_no", POSTED_LAST_YEAR_SQL),
    "exit_reasons": ("fiscal_year", "'FY25/26'"),
}


@pytest.fixture(scope="module")
def model(spark, sample_folder) -> Model:
    return Model(materialise_layers(open_tables(spark, sample_folder)))


def test_slicer_filters_rows_without_changing_values(spark, model, sample_folder):
    def check_report(name: str) -> None:
        key_column, keys_sql = EXPECTED_ID_QUERIES[name]
        sql_files = {
            **SQL_FILES,
            "sliced": f"SELECT * FROM {name} WHERE {key_column} IN ({keys_sql})",
        }
        assert (
            0
            < len(run_sql("sliced", sample_folder, sql_files)[1])
            < len(run_sql(name, sample_folder)[1])
        )
        assert_matches_sql(
            serve_report(model, name, choices=LAST_YEAR),
            "sliced",
            sample_folder,
            sql_files,
        )

    run_concurrently(spark, check_report, EXPECTED_ID_QUERIES)


def test_match_all_slicer_leaves_results_unchanged(spark, model):
    def check_report(name: str) -> None:
        filtered_df = serve_report(
            model,
            name,
            choices={"team": lambda team: team.isNull() | (team != "No such team")},
        )
        assert_same_rows(
            filtered_df.drop("candidates").collect(),
            serve_report(model, name).drop("candidates").collect(),
        )

    run_concurrently(spark, check_report, SUBJECT_REPORTS)


def test_slicer_exposes_no_rows_to_unknown_viewer(spark, model):
    def collect_visible_rows(name: str) -> list:
        df = serve_report(model, name, "stranger@example.com", {"is_manager": False})
        return (df.where("level > 0") if "level" in df.columns else df).collect()

    assert not any(
        run_concurrently(spark, collect_visible_rows, SUBJECT_REPORTS).values()
    )


def test_vacancy_slicers_do_not_scan_fact_tables(model):
    hybrid_filter = {"work_arrangement": "Hybrid"}
    vacancy_filtered_df = serve_report(model, "exit_reasons", choices=hybrid_filter)
    fact_filtered_df = serve_report(
        model,
        "exit_reasons",
        choices={**hybrid_filter, "can_relocate": [True, False, None]},
    )
    assert [
        "can_relocate" in get_executed_plan(df)
        for df in (vacancy_filtered_df, fact_filtered_df)
    ] == [False, True]
    assert not any("/fact_" in file for file in vacancy_filtered_df.inputFiles())
    assert_same_rows(vacancy_filtered_df.collect(), fact_filtered_df.collect())
    assert (
        0
        < sum(row.applications for row in vacancy_filtered_df.collect())
        < model.fact("fact_application").count()
    )
