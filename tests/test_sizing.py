"""Larger inputs must increase task count rather than task size, and keep disk usage low."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hiremart import sizing
from hiremart.analyses.queries import last_activity
from hiremart.cleaning import lanes
from hiremart.plans.layers import build_gold, build_silver, load_bronze
from hiremart.quality.queries import check_unique
from hiremart.quality.reconciliation import reconcile_facts
from hiremart.sizing import estimate_partitions, sized_for, materialise_if_large
from hiremart.sources import releases
from hiremart.star.definitions import FACT_APPLICATION_LINE
from hiremart.warehouse import open_tables
from tests.comparison import assert_matches_sql, get_executed_plan, collect_sorted_rows

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@pytest.fixture
def raised(monkeypatch) -> list[int]:
    """Treat every file as large and record the shuffle partition counts applied to jobs."""
    partition_counts = []
    original_configured = sizing.configured

    def record_partition_counts(spark, settings):
        partition_counts.extend(
            int(value)
            for name, value in settings.items()
            if name == SHUFFLE_PARTITIONS_CONF
        )
        return original_configured(spark, settings)

    monkeypatch.setattr(sizing, "BYTES_PER_PARTITION", 1)
    monkeypatch.setattr(sizing, "MOST_PARTITIONS", 11)
    monkeypatch.setattr(sizing, "configured", record_partition_counts)
    return partition_counts


def test_conf_is_restored_after_last_overlapping_context_exits(
    spark, raised, small_folder
):
    history_df = spark.read.parquet(f"{small_folder}/crm_status_history.parquet")
    original_conf = spark.conf.getAll
    large_context = sized_for(history_df)
    small_context = sized_for(spark.range(1))
    large_context.__enter__()
    with pytest.raises(ZeroDivisionError), small_context:
        large_context.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == "11"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
    assert collect_sorted_rows(
        materialise_if_large(history_df, "log")
    ) == collect_sorted_rows(history_df) and raised == [11, 11]


def test_input_of_unknown_size_uses_session_defaults(spark, raised):
    df = spark.createDataFrame([(1,)], "id long")
    assert estimate_partitions(df) == 0 and materialise_if_large(df, "rows") is df


def get_compression_codecs(folder: Path) -> set[str]:
    footers = map(pq.read_metadata, folder.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_gold_build_uses_zstd_and_leaves_no_event_log_shuffle_files(
    spark, raised, sample_folder, tmp_path
):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    build_gold(
        open_tables(spark, sample_folder), str(tmp_path), [FACT_APPLICATION_LINE]
    )
    # Only the count queries used for plan selection may leave shuffle files behind.
    assert (
        sum(
            file.stat().st_size
            for file in list_shuffle_files() - existing_files
            if file.exists()
        )
        < 2000
    )
    assert get_compression_codecs(tmp_path) == {"ZSTD"} and set(raised) == {11}


def test_bronze_tables_use_zstd_compression(spark, tmp_path):
    (tmp_path / "fin_targets.csv").write_text("user_id,target_month\n1,2025-01\n")
    bronze_df = load_bronze(spark, str(tmp_path), f"{tmp_path}/warehouse").read(
        "fin_targets"
    )
    assert collect_sorted_rows(bronze_df) == [
        ("1", "2025-01")
    ] and get_compression_codecs(tmp_path) == {"ZSTD"}


@pytest.fixture(scope="module")
def warehouse(spark, small_folder, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("warehouse"))
    build_silver(open_tables(spark, small_folder), folder)
    build_gold(open_tables(spark, folder), folder)
    return folder


def test_bucket_count_exceeds_session_partitions_for_large_event_log(
    spark, monkeypatch, raised, small_folder
):
    monkeypatch.setattr(lanes, "LEAST_BYTES_PER_BUCKET", 1)
    assert lanes.choose_bucket_count(open_tables(spark, small_folder)) == 11


def test_last_activity_increases_shuffle_partitions_for_large_event_log(
    spark, raised, awkward_folder
):
    assert_matches_sql(
        last_activity(spark, awkward_folder), "last_activity", awkward_folder
    )
    assert raised == [11]


def test_fact_write_sorts_by_single_key_before_adding_application_id(
    spark, monkeypatch, sample_folder, tmp_path
):
    plans, dataframe_cls = [], type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(get_executed_plan(df)) or get_writer(df)),
    )
    tables = open_tables(spark, sample_folder)
    gold = build_gold(tables, str(tmp_path), [FACT_APPLICATION_LINE])
    post_sort_plan, sort_keys, pre_sort_plan = re.split(
        r"Sort \[(.*)\]", plans[-1], maxsplit=1
    )
    assert (
        sort_keys.count("ASC") == 1
        and "application_id" in post_sort_plan
        and "application_id" not in pre_sort_plan
    )
    assert spark.conf.get(releases.MAX_FILE_WRITERS_CONF) == "0"

    assert collect_sorted_rows(
        gold.read(FACT_APPLICATION_LINE).drop("year")
    ) == collect_sorted_rows(tables.get(FACT_APPLICATION_LINE))
    for file in Path(gold.location(FACT_APPLICATION_LINE)).rglob("part-*.parquet"):
        months = [
            date_key // 100
            for date_key in pq.read_table(file)["event_date_key"].to_pylist()
        ]
        assert months == sorted(months)
