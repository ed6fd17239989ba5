"""Test that incrementally loaded tables match a full build, regardless of how the input is batched."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hiremart.incremental.applications import ApplicationSnapshot, RestatedSnapshot
from hiremart.incremental.bronze import append_modified, get_bronze_table
from hiremart.incremental.finance import FeeLedger, PlacementStore
from hiremart.sources.releases import Release
from hiremart.star.funnel import MILESTONE_KEYS
from hiremart.warehouse import from_dataframes, open_tables
from tests.comparison import collect_as_dict, collect_sorted_rows
from tests.firm import FirmDataset, make_edge_case_firm, make_small_firm


def split_round_robin(rows, num_batches=3):
    rows = random.Random(5).sample(rows, len(rows))
    return [rows[start::num_batches] for start in range(num_batches)]


def test_incremental_snapshot_matches_full_build(spark, awkward_folder, tmp_path):
    firm = make_edge_case_firm()
    tables = open_tables(spark, awkward_folder)
    batches = split_round_robin(firm.rows["crm_status_history"])
    for batch_id, rows in enumerate([*batches, batches[0], []]):
        batch_df = spark.createDataFrame(firm.arrow("crm_status_history", rows))
        assert ApplicationSnapshot(spark, str(tmp_path)).merge(
            batch_df, tables.get("clean_merges"), batch_id
        )
    columns = ("candidate_id", "joborder_id", *MILESTONE_KEYS, "is_open")
    snapshot_df = ApplicationSnapshot(spark, str(tmp_path)).read()
    assert collect_sorted_rows(snapshot_df, *columns) == collect_sorted_rows(
        tables.get("fact_application"), *columns
    )


def test_late_arriving_event_rewrites_only_affected_application(
    spark, small_folder, tmp_path
):
    tables = open_tables(spark, small_folder)
    snapshot = ApplicationSnapshot(spark, str(tmp_path))
    late_df = (
        FirmDataset()
        .event(8, 3, 10, "2024-12-30 10:00:00", 0, 100)
        .frame(spark, "crm_status_history")
    )
    snapshot.merge(tables.get("crm_status_history"), tables.get("clean_merges"), 1)
    assert snapshot.merge(late_df, tables.get("clean_merges"), 2)
    assert not snapshot.merge(late_df, tables.get("clean_merges"), 2)
    assert collect_sorted_rows(
        snapshot.read(),
        "candidate_id",
        "exit_date_key",
        "current_status",
        "first_batch",
        "last_batch",
    ) == [
        (1, None, 800, 1, 1),
        (2, 20250108, 999, 1, 1),
        (3, 20241230, 400, 1, 2),
    ]
    assert spark.read.parquet(f"{tmp_path}/00000002-*/rows").count() == 1


def test_restated_snapshot_matches_full_build_with_all_merges(
    spark, awkward_folder, tmp_path
):
    tables = open_tables(spark, awkward_folder)
    snapshot = RestatedSnapshot(spark, str(tmp_path))
    history = tables.get("crm_status_history")
    merges = tables.get("clean_merges")
    snapshot.build(history, merges.where("new_candidate_id = 23"))
    changes = snapshot.restate(history, merges, merges.where("new_candidate_id <> 23"))
    assert {row.action for row in changes.collect()} == {"delete", "insert", "update"}
    columns = ("candidate_id", "joborder_id", *MILESTONE_KEYS)
    assert collect_sorted_rows(snapshot.read(), *columns) == collect_sorted_rows(
        tables.get("fact_application"), *columns
    )
    assert snapshot.restate(history, merges, merges).count() == 0


def test_ledger_matches_full_build_after_every_batch(spark, awkward_folder, tmp_path):
    firm = make_edge_case_firm()
    rates = open_tables(spark, awkward_folder).get("fx_monthly_rates")
    columns = ("doc_no", "original_invoice_date_key", "net_amount_gbp")
    cumulative_rows = []
    batches = split_round_robin(firm.rows["fin_transactions"])
    for batch_id, rows in enumerate([*batches, batches[0]]):
        ledger = FeeLedger(spark, str(tmp_path))
        ledger.merge(
            spark.createDataFrame(firm.arrow("fin_transactions", rows)), rates, batch_id
        )
        cumulative_rows += rows
        cumulative_df = spark.createDataFrame(
            firm.arrow("fin_transactions", cumulative_rows)
        )
        full_build = from_dataframes(
            spark, {"fin_transactions": cumulative_df, "fx_monthly_rates": rates}
        )
        assert collect_sorted_rows(ledger.read(), *columns) == collect_sorted_rows(
            full_build.get("fact_fee_transaction", *columns)
        )


def test_late_arriving_invoice_restates_credit_note(spark, small_folder, tmp_path):
    tables = open_tables(spark, small_folder)
    ledger = FeeLedger(spark, str(tmp_path))
    for batch_id, doc_type in enumerate(["CRN", "INV"]):
        batch_df = tables.get("fin_transactions").where(F.col("doc_type") == doc_type)
        ledger.merge(batch_df, tables.get("fx_monthly_rates"), batch_id)
    assert collect_as_dict(ledger.read(), "doc_no", "restated") == {
        "C1": True,
        "C2": False,
        "I1": False,
    }


def test_placement_upsert_ignores_stale_versions(spark, tmp_path):
    def make_batch(*versions):
        firm = FirmDataset()
        for ref, salary, modified_at in versions:
            firm.add(
                "fin_placements",
                ref,
                1,
                1,
                date_placed="1/1/2025",
                salary=salary,
                modified_at=modified_at,
            )
        return firm.frame(spark, "fin_placements")

    store = PlacementStore(spark, str(tmp_path))
    initial_df = make_batch(
        ("P1", "1", "31/01/2025 09:00"), ("P2", "1", "31/01/2025 09:00")
    )
    updates_df = make_batch(
        ("P1", "2", "1/2/2025 09:00"),
        ("P1", "3", "1/2/2025 09:01"),
        ("P2", "9", "31/01/2025 09:00"),
    )
    upsert_counts = [
        store.upsert(batch_df)
        for batch_df in (initial_df, updates_df, initial_df, make_batch())
    ]
    assert upsert_counts == [(2, 0, 0), (0, 1, 2), (0, 0, 2), (0, 0, 0)]
    assert collect_as_dict(store.read(), "placement_ref", "salary") == {
        "P1": 3,
        "P2": 1,
    }


def test_interrupted_incremental_load_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    source = "fin_transactions"
    store_dir = str(tmp_path)
    firm = make_small_firm()
    assert append_modified(firm.frame(spark, source), source, store_dir)[1:] == (
        3,
        3,
        "2025-01-02 09:00:00",
    )
    for _ in range(2):
        firm.add(
            source, "I9", "INV", "P1", "01/10/2022", "1", "GBP", "01/02/2025 08:00"
        )
    source_df = firm.frame(spark, source)

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "publish", raise_interrupted)
        append_modified(source_df, source, store_dir)
    assert append_modified(source_df, source, store_dir)[1:] == (
        2,
        5,
        "2025-02-01 08:00:00",
    )
    assert append_modified(source_df, source, store_dir)[1:] == (
        0,
        5,
        "2025-02-01 08:00:00",
    )
    assert collect_sorted_rows(
        get_bronze_table(source_df, source, store_dir).read()
    ) == collect_sorted_rows(source_df)
