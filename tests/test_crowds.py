"""Test that lookup joins stay balanced without AQE, using synthetic data with a third of the rows on one key."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hiremart.cleaning import crowds
from hiremart.cleaning.records import resolve_candidate_merges
from hiremart.incremental import finance
from hiremart.model import Model
from hiremart.model.security import apply_row_level_security
from hiremart.operators import bloom, skew
from hiremart.session import run_concurrently
from hiremart.warehouse import from_dataframes, open_tables
from tests.comparison import assert_same_rows, get_executed_plan

ROW_COUNT = 600_000


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(crowds, "BYTES_PER_TASK", 0)


def every_key(rows: DataFrame, keys: list[str]) -> list[Row]:
    return rows.select(*keys).distinct().collect()


def assert_correct_and_balanced(
    rows: DataFrame, predicate: str, expected_count: int = ROW_COUNT
) -> None:
    partition_stats = rows.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if(F.expr(predicate))
    )
    _, row_counts, valid_counts = zip(*partition_stats.collect())
    assert (
        row_counts == valid_counts
        and sum(row_counts) == expected_count
        and max(row_counts) < 0.2 * ROW_COUNT
    )


@pytest.mark.parametrize("client", ["1", "NULL"])
def test_vacancy_keys_stay_balanced_with_skewed_or_null_client(
    spark, as_if_large, client
):
    unused_cols = "'' AS discipline", "0 AS recruiter_id", "'' AS owning_office"
    key_expr = f"IF(id % 3 = 0, {client}, id DIV 10)"
    frames = {
        "clean_job_orders": spark.range(ROW_COUNT).selectExpr(
            "id AS joborder_id", f"{key_expr} AS company_id", *unused_cols
        ),
        "clean_companies": spark.range(50_000).selectExpr(
            "id AS company_id", "string(id % 7) AS sub_sector"
        ),
        "clean_industries": F.broadcast(
            spark.range(7).selectExpr("string(id) AS sub_sector", "id AS sub_sector_id")
        ),
    }
    keys_df = from_dataframes(spark, frames).get(
        "vacancy_keys", "client_key", "industry_key"
    )
    assert_correct_and_balanced(
        keys_df, "industry_key = IF(client_key BETWEEN 0 AND 49999, client_key % 7, -1)"
    )


@pytest.mark.parametrize("recruiter", ["1", "NULL"])
def test_vacancy_keys_stay_balanced_with_skewed_or_null_recruiter(
    spark, as_if_large, recruiter
):
    unused_cols = "'' AS discipline", "0 AS company_id", "'' AS owning_office"
    key_expr = f"IF(id % 3 = 0, {recruiter}, id DIV 10)"
    frames = {
        "clean_job_orders": spark.range(ROW_COUNT).selectExpr(
            "id AS joborder_id", f"{key_expr} AS recruiter_id", *unused_cols
        ),
        "clean_users": spark.range(50_000).selectExpr("id AS user_id"),
    }
    keys_df = from_dataframes(spark, frames).get(
        "vacancy_keys", "vacancy_key", "consultant_key"
    )
    assert_correct_and_balanced(
        keys_df.toDF("id", "found"), f"found = IF({key_expr} < 50000, {key_expr}, -1)"
    )


@pytest.mark.parametrize("route", ["slicer", "viewer", "analysis"])
def test_filtered_fact_stays_balanced_with_skewed_consultant(spark, as_if_large, route):
    targets = spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "IF(id % 3 = 0, 2, id DIV 10) AS consultant_key"
    )
    frames = {
        "fact_target": targets,
        "dim_consultant": spark.range(50_000).selectExpr(
            "id AS consultant_key", "string(id % 2) AS team"
        ),
        "access_list": spark.range(1).selectExpr(
            "'a@example.com' AS email", "'0' AS team"
        ),
    }
    model = Model(from_dataframes(spark, frames))
    model = (
        model.where(team="0")
        if route == "slicer"
        else model.for_viewer("a@example.com")
    )
    read_fact = (
        apply_row_level_security(model).get if route == "analysis" else model.fact
    )
    predicate = "consultant_key % 2 = 0 AND consultant_key < 50000"
    assert_correct_and_balanced(
        read_fact("fact_target", "consultant_key"),
        predicate,
        targets.where(predicate).count(),
    )


@pytest.mark.parametrize(
    ("teams", "chosen"),
    [
        (["A"], [1, 1, 3]),
        ([None], [8, 9, None]),
        (["B", None], [2, 8, 9, None]),
        ([], []),
    ],
)
def test_skewed_keys_do_not_change_filter_results(
    spark, as_if_large, monkeypatch, teams, chosen
):
    monkeypatch.setattr(crowds, "crowded_keys", lambda rows, keys: [(1,), (2,), (9,)])
    frames = {
        "fact_target": spark.sql("VALUES 1, 1, 2, 3, 8, 9, NULL").toDF(
            "consultant_key"
        ),
        "dim_consultant": spark.sql("VALUES (1, 'A'), (2, 'B'), (3, 'A')").toDF(
            "consultant_key", "team"
        ),
    }
    filtered_df = (
        Model(from_dataframes(spark, frames))
        .where(team=teams)
        .fact("fact_target", "consultant_key")
    )
    assert_same_rows(filtered_df.collect(), zip(chosen))


def test_semi_join_broadcasts_small_key_set_from_large_table(spark):
    keys_df = spark.range(10**7).where("id < 3")
    joined_df = skew.skew_aware_semi_join(spark.range(10**7), keys_df, "id")
    assert (
        not skew.is_auto_broadcast(keys_df)
        and "BroadcastHashJoin" in get_executed_plan(joined_df)
        and joined_df.count() == 3
    )


def test_ledger_batch_with_skewed_placements_matches_full_build(
    spark, monkeypatch, small_folder, tmp_path
):
    monkeypatch.setattr(finance, "crowded_keys", every_key)
    tables = open_tables(spark, small_folder)
    ledger = finance.FeeLedger(spark, str(tmp_path))
    ledger.merge(tables.get("fin_transactions"), tables.get("fx_monthly_rates"), 1)
    columns = ("doc_no", "original_invoice_date_key", "net_amount_gbp")
    assert_same_rows(
        ledger.read().select(*columns).collect(),
        tables.get("fact_fee_transaction", *columns).collect(),
    )


@pytest.mark.parametrize("ref", ["3", "NULL"])
@pytest.mark.parametrize(
    "columns", [[], ["original_invoice_date_key"]], ids=["keys", "dated"]
)
def test_fee_transactions_stay_balanced_with_skewed_or_null_placement(
    spark, as_if_large, ref, columns
):
    transactions = spark.range(ROW_COUNT).selectExpr(
        "string(id) AS doc_no",
        "IF(id % 10 = 0, 'INV', 'CRN') AS doc_type",
        f"string(IF(id % 3 = 0, {ref}, id DIV 10)) AS placement_ref",
        "DATE '2025-03-01' AS document_date",
        "'GBP' AS currency",
        "1.0 AS net_amount_local",
    )
    placements = spark.range(50_000).selectExpr(
        "string(id) AS placement_ref", "id * 10 AS client_key"
    )
    tables = from_dataframes(
        spark, {"clean_transactions": transactions, "fact_placement": placements}
    )
    ledger = tables.get("fact_fee_transaction", "placement_ref", "client_key", *columns)
    assert_correct_and_balanced(
        ledger,
        "client_key = IF(int(placement_ref) < 50000, int(placement_ref) * 10, -1)",
    )


@pytest.mark.parametrize("key", ["client_key", "consultant_key"])
def test_placements_stay_balanced_with_skewed_vacancy_or_consultant(
    spark, as_if_large, key
):
    unused_cols = "booking_office placed_date start_date leave_date salary fee_pct currency".split()
    key_exprs = (
        f"IF(id % 3 = 0, 1, id DIV 10) AS {name}"
        for name in ("joborder_id", "consultant_user_id")
    )
    placements = spark.range(ROW_COUNT).selectExpr(
        "string(id) AS placement_ref",
        *key_exprs,
        *(f"0 AS {name}" for name in unused_cols),
    )
    frames = {
        "clean_placements": placements,
        "vacancy_keys": spark.range(50_000).selectExpr(
            "id AS vacancy_key", "id AS client_key"
        ),
        "clean_users": spark.range(50_000).selectExpr("id AS user_id"),
    }
    fact_df = from_dataframes(spark, frames).get("fact_placement", "joborder_id", key)
    assert_correct_and_balanced(
        fact_df, f"{key} = IF(joborder_id < 50000, joborder_id, -1)"
    )


@pytest.mark.parametrize(
    "most_blocks", [bloom.MOST_BLOCKS, 1], ids=["filtered", "saturated"]
)
def test_merge_resolution_stays_balanced_with_skewed_candidate(
    spark, as_if_large, monkeypatch, most_blocks
):
    monkeypatch.setattr(bloom, "MOST_BLOCKS", most_blocks)
    events = spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 50, id) AS source_candidate_id"
    )
    merges = spark.range(0, ROW_COUNT, 50).selectExpr(
        "id AS new_candidate_id", "-id AS old_candidate_id"
    )
    predicate = (
        "candidate_id = source_candidate_id * IF(source_candidate_id % 50 = 0, -1, 1)"
    )
    assert_correct_and_balanced(
        resolve_candidate_merges(events, merges, "id"), predicate
    )


def test_salting_every_key_preserves_results(spark, monkeypatch, awkward_folder):
    table_names = ("vacancy_keys", "fact_placement", "fact_fee_transaction")
    unsalted = dict(
        zip(table_names, map(open_tables(spark, awkward_folder).get, table_names))
    )
    monkeypatch.setattr(crowds, "BYTES_PER_TASK", 0)
    monkeypatch.setattr(
        crowds,
        "crowded_keys",
        lambda rows, keys: skew.crowded_keys(rows.union(rows), keys, 1),
    )
    salted = open_tables(spark, awkward_folder)

    def assert_salted_matches_unsalted(name: str) -> None:
        assert [
            "_salt#" in get_executed_plan(df)
            for df in (unsalted[name], salted.get(name))
        ] == [False, True]
        assert_same_rows(salted.get(name).collect(), unsalted[name].collect())

    run_concurrently(spark, assert_salted_matches_unsalted, table_names)
