"""Test the query plan properties required to scale the same code to a thousand executors."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.cleaning.schemas import filter_modified_after
from hiremart.cli import discover_queries
from hiremart.model import Model, summarise
from hiremart.operators import skew
from hiremart.operators.sequences import days_since_previous
from hiremart.warehouse import from_dataframes, open_tables
from tests.comparison import get_plan_metrics, get_executed_plan

# Simulate large tables: disable automatic broadcast joins and lower the AQE size thresholds to 1 KB.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def largest_task_share(df: DataFrame) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_report_prunes_unused_columns(spark, configure, sample_folder):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        discover_queries()["cohort_conversion"](spark, sample_folder)
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "candidate_id:bigint,joborder_id:bigint,event_date:string,status_to:string",
        "old_candidate_id:bigint,new_candidate_id:bigint",
    ]


def test_date_attribute_filter_is_pushed_down_to_scan(
    spark, configure, sample_folder, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    tables = open_tables(spark, sample_folder)
    tables.get("fact_target").write.parquet(f"{tmp_path}/targets")
    model = Model(
        tables.with_stored(
            {"fact_target": lambda: spark.read.parquet(f"{tmp_path}/targets")}
        )
    )
    plan = get_executed_plan(
        summarise(model.where(fiscal_year="FY24/25"), ["target_gbp"])
    )
    assert (
        "And(GreaterThanOrEqual(date_key,20240401),LessThanOrEqual(date_key,20250331))"
        in plan
    )


def test_fact_application_avoids_sort_aggregate(spark, sample_folder):
    assert "SortAggregate" not in get_executed_plan(
        discover_queries()["fact_application"](spark, sample_folder)
    )


@pytest.mark.parametrize(
    ("query", "column", "scans"),
    [("fact_fee_transaction", "doc_no", 2), ("last_activity", "event_date", 1)],
)
def test_large_source_has_no_redundant_scans(
    spark, sample_folder, query, column, scans
):
    plan = get_executed_plan(discover_queries()[query](spark, sample_folder))
    assert len(re.findall(rf"FileScan parquet \[[^]]*{column}#", plan)) == scans


def test_incremental_load_pushes_down_string_timestamp_filter(
    spark, configure, sample_folder
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    events_df = open_tables(spark, sample_folder).get("crm_status_history")
    plan = get_executed_plan(
        filter_modified_after(events_df, "crm_status_history", "2026-01-01 00:00:00")
    )
    assert "GreaterThan(date_modified,2026-01-01 00:00:00)" in plan


def test_top_clients_are_limited_before_shuffle(spark, sample_folder):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(discover_queries()["top_clients"](spark, sample_folder)),
    )


def test_applications_of_skewed_vacancy_are_split_across_partitions(
    spark, configure, data_dir
):
    configure(LARGE_SCALE_CONF)
    tables = open_tables(spark, f"{data_dir}/sf0.01")
    skewed_df = tables.get("crm_status_history").withColumn(
        "joborder_id", F.expr("IF(candidate_id % 3 = 0, 1, joborder_id)")
    )
    fact_df = tables.with_stored({"crm_status_history": lambda: skewed_df}).get(
        "fact_application", "candidate_id", "client_key"
    )
    assert largest_task_share(fact_df) < 0.1


@pytest.mark.parametrize("fact", ["fact_application", "fact_application_line"])
def test_skewed_vacancy_is_salted_when_lookup_exceeds_broadcast_limit(
    spark, configure, monkeypatch, fact
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "1",
        }
    )
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 1000)
    events_df = spark.range(600_000).selectExpr(
        "id AS history_id",
        "id AS candidate_id",
        "IF(id % 3 = 0, 1, id DIV 100) AS joborder_id",
        "TIMESTAMP_NTZ '2025-01-01 09:00:00' AS event_at",
        "0 AS status_from",
        "400 AS status_to",
    )
    vacancy_keys_df = spark.range(5000).selectExpr(
        "id AS vacancy_key", "id * 10 AS client_key"
    )
    tables = from_dataframes(
        spark, {"clean_status_history": events_df, "vacancy_keys": vacancy_keys_df}
    )
    fact_df = tables.get(fact, "joborder_id", "client_key")
    has_expected_key = F.expr(
        "client_key = IF(joborder_id < 5000, joborder_id * 10, -1)"
    )
    partition_counts = [
        count
        for _, count in fact_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(has_expected_key))
        .collect()
    ]
    assert "Broadcast" not in get_executed_plan(fact_df)
    assert sum(partition_counts) == 600_000 and max(partition_counts) < 0.2 * 600_000


def test_credit_notes_of_skewed_placement_are_split_across_partitions(spark, configure):
    configure(LARGE_SCALE_CONF)
    transactions_df = spark.range(0, 30_000, 1, 16).selectExpr(
        "string(id) AS doc_no",
        "IF(id % 10 = 0, 'INV', 'CRN') AS doc_type",
        "string(IF(id % 3 = 0, 0, id DIV 10)) AS placement_ref",
        "DATE '2025-03-01' AS document_date",
        "'GBP' AS currency",
        "1.0 AS net_amount_local",
    )
    tables = from_dataframes(spark, {"clean_transactions": transactions_df})
    assert (
        largest_task_share(
            tables.get("fact_fee_transaction", "doc_no", "original_invoice_date_key")
        )
        < 0.1
    )


@pytest.mark.parametrize("days", [1, 500])
def test_events_of_skewed_application_are_split_across_partitions(
    spark, configure, days
):
    configure(LARGE_SCALE_CONF)
    events_df = spark.range(0, 30_000, 1, 16).selectExpr(
        "id",
        "IF(id % 3 = 0, -1, id DIV 4) AS key",
        f"CAST(DATE '2024-01-01' + int(id % {days}) AS timestamp_ntz) AS at",
    )
    assert (
        largest_task_share(
            days_since_previous(
                events_df, ["key"], "at", "id", "gap", crowded_above=1000
            )
        )
        < 0.1
    )


@pytest.mark.parametrize("standing_job", ["10", "id DIV 20"], ids=["salted", "even"])
def test_stage_durations_and_vacancy_lookup_share_one_event_shuffle(
    spark, configure, standing_job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Each application has four events, two days apart. The first 1,000 events are duplicated.
    events_df = (
        spark.range(300_000)
        .union(spark.range(1000))
        .selectExpr(
            "id AS history_id",
            "id DIV 4 AS candidate_id",
            f"IF(id < 200000, {standing_job}, id DIV 20) AS joborder_id",
            "CAST(DATE '2025-01-01' + int(id % 4 * 2) AS timestamp_ntz) AS event_at",
            "0 AS status_from",
            "400 AS status_to",
        )
    )
    vacancy_keys_df = spark.range(12_000).selectExpr(
        "id AS vacancy_key", "id * 10 AS client_key"
    )
    tables = from_dataframes(
        spark, {"status_events": events_df, "vacancy_keys": vacancy_keys_df}
    )
    lines_df = tables.get(
        "fact_application_line",
        "history_id",
        "joborder_id",
        "client_key",
        "days_in_previous_stage",
    )
    counts_df = lines_df.selectExpr(
        "count(*)",
        "count_if(client_key = IF(joborder_id < 12000, joborder_id * 10, -1))",
        "count_if(days_in_previous_stage <=> IF(history_id % 4 = 0, NULL, 2))",
    )
    assert counts_df.collect() == [(300_000,) * 3]
    assert [
        row_count
        for row_count in get_plan_metrics(
            counts_df, "Exchange", "shuffleRecordsWritten"
        )
        if row_count > 20_000
    ] == [301_000]
