"""Test that data layout minimises downstream shuffles and scans. The skewed event logs are synthetic."""

from __future__ import annotations

import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiremart.cleaning import lanes
from hiremart.cleaning.lanes import HISTORY_TABLE
from hiremart.cleaning.records import resolve_candidate_merges
from hiremart.operators import bloom
from hiremart.operators.ranges import covering_ranges
from hiremart.plans.layers import build_silver
from hiremart.tables import LANE
from hiremart.warehouse import open_tables
from tests.comparison import assert_matches_sql, get_plan_metrics, get_executed_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_keys(df) -> list[str]:
    """Return the first partitioning column of each hash exchange in the executed plan, sorted by name."""
    return sorted(
        re.findall(r"Exchange hashpartitioning\((\w+)", get_executed_plan(df))
    )


def make_firm_with_large_log(spark, folder, candidate_expr: str, job_expr: str):
    """Return tables with 600,000 events keyed by the given SQL expressions. Candidates with odd IDs can relocate."""
    audit_col = "'2025-01-01 09:00:00' AS date_modified"
    id_cols = (
        "id AS candidate_joborder_status_history_id",
        f"{candidate_expr} AS candidate_id",
        f"{job_expr} AS joborder_id",
    )
    events = spark.range(600_000).selectExpr(
        *id_cols, audit_col, "'0' AS status_from", "'400' AS status_to"
    )
    candidates = spark.range(200_000).selectExpr(
        "id AS candidate_id", "string(id % 2) AS can_relocate", audit_col
    )
    sources = {
        "crm_status_history": lambda: events.selectExpr(
            "*", "date_modified AS event_date"
        ),
        "crm_candidate": lambda: candidates.selectExpr(
            "*", "date_modified AS date_created"
        ),
    }
    return open_tables(spark, folder).with_stored(sources)


@pytest.mark.parametrize(
    ("most_blocks", "most_shuffled"), [(2**18, 0.03), (16, 0.2), (1, 1)]
)
def test_bloom_filter_avoids_shuffling_events_of_unmerged_candidates(
    spark, configure, monkeypatch, most_blocks, most_shuffled
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(bloom, "MOST_BLOCKS", most_blocks)
    events = spark.range(200_000).selectExpr(
        "id", "nullif(id * 999983, 999983) AS source_candidate_id"
    )
    merges = spark.range(0, 200_000, 50).selectExpr(
        "id * 999983 AS new_candidate_id", "-id AS old_candidate_id"
    )
    predicate = "candidate_id <=> IF(id % 50 = 0, -id, source_candidate_id)"
    counts_df = resolve_candidate_merges(events, merges, "id").selectExpr(
        "count(*)", f"count_if({predicate})"
    )
    assert counts_df.collect() == [(200_000, 200_000)]
    assert (
        max(get_plan_metrics(counts_df, "Exchange", "shuffleRecordsWritten"))
        <= most_shuffled * 200_000
    )


def test_downstream_steps_do_not_shuffle_stored_event_log(
    spark, configure, data_dir, tmp_path
):
    folder = f"{data_dir}/sf0.01"
    warehouse = f"{tmp_path}/o'clock 100%"
    build_silver(open_tables(spark, folder), warehouse)
    configure(NO_BROADCAST_CONF)
    tables = open_tables(spark, warehouse)
    assert (
        get_shuffle_keys(tables.get("fact_application", "candidate_id", "is_open"))
        == []
    )
    assert (
        get_shuffle_keys(
            tables.get("fact_application_line", "history_id", "days_in_previous_stage")
        )
        == []
    )
    assert get_shuffle_keys(tables.get("logged_applications")) == []
    assert LANE not in get_shuffle_keys(tables.get("fact_placement", "days_to_fill"))

    fact_df = tables.get("fact_application", "candidate_id", "can_relocate")
    fact_df.collect()
    assert (
        max(get_plan_metrics(fact_df, "Exchange", "shuffleRecordsWritten"))
        <= tables.get("clean_candidates").count()
    )
    assert_matches_sql(tables.get(HISTORY_TABLE), HISTORY_TABLE, folder)
    assert_matches_sql(
        tables.get("fact_application").drop("application_id"),
        "fact_application",
        folder,
    )
    assert [
        table.name for table in spark.catalog.listTables() if not table.isTemporary
    ] == []


@pytest.mark.parametrize("stored", [False, True], ids=["derived", "stored"])
def test_skewed_candidate_is_split_across_partitions(
    spark, configure, monkeypatch, small_folder, tmp_path, stored
):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(lanes, "BYTES_PER_TASK", 0)
    tables = make_firm_with_large_log(
        spark, small_folder, "IF(id % 3 = 0, 11, 100 + id DIV 4)", "id DIV 2"
    )
    if stored:
        tables = tables.with_stored(build_silver(tables, str(tmp_path)).readers())
    fact_df = tables.get("fact_application", "candidate_id", "can_relocate")
    assert get_shuffle_keys(fact_df).count(LANE) == 1 and not re.search(
        r"partitioning\(.*joborder", get_executed_plan(fact_df)
    )
    agg_exprs = F.count("*"), F.expr("count_if(can_relocate = (candidate_id % 2 = 1))")
    _, row_counts, valid_counts = zip(
        *fact_df.groupBy(F.spark_partition_id()).agg(*agg_exprs).collect()
    )
    assert (
        row_counts == valid_counts
        and sum(row_counts) == 500_000
        and max(row_counts) < 0.2 * 500_000
    )


def test_lane_partitioning_is_skipped_for_skewed_application(
    spark, monkeypatch, small_folder
):
    monkeypatch.setattr(lanes, "BYTES_PER_TASK", 0)
    assert (
        lanes.partition_events_by_lane(
            make_firm_with_large_log(
                spark, small_folder, "IF(id % 3 = 0, 11, id)", "10L"
            )
        )
        is None
    )


@settings(deadline=None, derandomize=True)
@given(st.sets(st.integers(-30, 30), min_size=1, max_size=9), st.integers(1, 4))
def test_covering_ranges_include_all_keys_with_minimal_total_width(keys, max_ranges):
    ranges, keys = covering_ranges(keys, max_ranges), sorted(keys)
    covered_keys = {key for first, last in ranges for key in range(first, last + 1)}
    possible_splits = (
        cuts
        for count in range(max_ranges)
        for cuts in combinations(range(1, len(keys)), count)
    )
    min_width = min(
        sum(keys[b - 1] - keys[a] + 1 for a, b in pairwise([0, *cuts, len(keys)]))
        for cuts in possible_splits
    )
    assert (
        covered_keys.issuperset(keys)
        and len(covered_keys) == min_width
        and len(ranges) <= max_ranges
    )


def test_lane_partitioning_reduces_shuffle_bytes_for_repeated_values(spark, data_dir):
    def get_shuffle_bytes(df) -> int:
        return max(get_plan_metrics(df, "Exchange", "shuffleBytesWritten"))

    tables = open_tables(spark, f"{data_dir}/sf0.01")
    baseline_df = (
        tables.get("status_events")
        .withColumn(LANE, F.col("candidate_id"))
        .repartition(4, LANE)
    )
    partitioned_df = lanes.partition_events_by_lane(tables, 4)
    assert sorted(partitioned_df.collect(), key=repr) == sorted(
        baseline_df.collect(), key=repr
    )
    assert get_shuffle_bytes(partitioned_df) < 0.9 * get_shuffle_bytes(baseline_df)
