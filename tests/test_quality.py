"""Test that each type of data quality check fails on invalid input. The defects are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from hiremart.plans.layers import materialise_layers
from hiremart.quality.catalogue import CHECK_FAMILIES
from hiremart.quality.tallies import build_bitmap_words
from hiremart.warehouse import open_tables
from tests.comparison import get_executed_plan


@pytest.fixture(scope="module")
def good(spark, small_folder):
    return materialise_layers(open_tables(spark, small_folder))


def failures(quality_report, severity):
    return {
        result.check_name: result.failures for result in quality_report.failed(severity)
    }


def test_check_families_share_one_scan_per_table_and_one_shuffle(configure, good):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_executed_plan(
        build_bitmap_words(
            good,
            [
                probe
                for checks in CHECK_FAMILIES.values()
                for check in checks
                for probe in check.probes
            ],
        )
    )
    scan_counts = Counter(re.findall(r"Location: [^]]*/(\w+)]", plan))
    assert (
        scan_counts.pop("clean_status_history") == 2
    ), "Its applications are counted apart, within its buckets."
    assert len(scan_counts) == 30 and set(scan_counts.values()) == {1}
    assert plan.count("Exchange") == 1
