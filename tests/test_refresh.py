"""Test the refresh from export files to a published star schema. The corrupt exports are synthetic."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hiremart.model import open_model, summarise
from hiremart.plans.layers import build_gold
from hiremart.reports import queries as reports
from hiremart.warehouse import open_tables
from tests.comparison import assert_matches_sql, get_executed_plan


def read_total_income(spark, folder):
    return summarise(open_model(spark, str(folder)), ["income_gbp"]).first()[0]


def test_facts_are_partitioned_by_year_and_pruned_by_date_filter(
    spark, configure, awkward_folder, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    gold = build_gold(open_tables(spark, awkward_folder), str(tmp_path))
    partitions = {
        folder.name for folder in Path(gold.location("fact_application")).glob("year=*")
    }
    assert partitions == {"year=0", "year=2025", "year=2026", "year=2029"}
    assert_matches_sql(
        reports.cohort_vs_activity(spark, str(tmp_path)),
        "cohort_vs_activity",
        awkward_folder,
    )
    assert (
        open_model(spark, str(tmp_path))
        .between(date(2029, 1, 1))
        .fact("fact_application")
        .count()
        == 1
    )

    # Corrupt the other years' files so the query fails unless their partitions are pruned.
    for file in Path(gold.location("fact_application")).glob("year=202[56]/*.parquet"):
        file.write_bytes(b"ruined")
    cvs_sent_df = summarise(
        open_model(spark, str(tmp_path)).where(fiscal_year="FY29/30"), ["cvs_sent"]
    )
    assert cvs_sent_df.collect() == [(1,)]
    assert re.search(r"PartitionFilters: \[[^]]*year", get_executed_plan(cvs_sent_df))
