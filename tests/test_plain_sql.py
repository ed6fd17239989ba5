"""Test that queries with a reference SQL statement return the same results as that statement."""

from __future__ import annotations

import pytest

from hiremart.analyses.queries import approx_candidate_reach
from hiremart.cli import discover_queries
from tests.comparison import SQL_FILES, run_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if name in SQL_FILES
}
FOLDER_FIXTURES = ("sample_folder", "awkward_folder", "empty_folder")


def test_candidate_reach_is_within_five_percent(spark, data_dir, awkward_folder):
    for folder in (f"{data_dir}/sf0.1", awkward_folder):
        expected_dtypes, expected_rows = run_sql("exact_candidate_reach", folder)
        exact_counts = {row[:4]: row[4] for row in expected_rows}
        result_df = approx_candidate_reach(spark, folder)
        approx_counts = {row[:4]: row[4] for row in result_df.collect()}
        assert result_df.dtypes == expected_dtypes
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
