"""Streaming results must match a batch build despite duplicates, out-of-order events and failures around commits."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hiremart.model import Model, summarise
from hiremart.sources.releases import Release
from hiremart.streaming import applications as streamed
from hiremart.streaming.applications import ApplicationStateTable
from hiremart.streaming.runner import (
    ROCKSDB_STATE_STORE_CONF,
    StreamConfig,
    read_stream,
)
from hiremart.streaming.totals import TeamIncomeTable, WeeklyActivityTable
from hiremart.warehouse import open_tables
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.firm import FirmDataset, make_edge_case_firm

PROGRESS_STATUS_CODES = (400, 500, 600, 800)


@pytest.fixture
def tables(spark, awkward_folder):
    return open_tables(spark, awkward_folder)


@pytest.fixture
def stream(spark, tables, tmp_path, monkeypatch):
    """Return a runner that streams overlapping input files, failing once just before a commit and once just after."""

    def run_job(job_cls, source):
        firm = make_edge_case_firm()
        input_dir = tmp_path / "inbox"
        table_path = f"{tmp_path}/table"
        rows = random.Random(2).sample(firm.rows[source], len(firm.rows[source]))
        input_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                firm.arrow(source, rows[batch_id::3] + rows[:2]),
                input_dir / f"{batch_id}.parquet",
            )

        original_publish = Release.publish
        failure_points = iter([None, "before", "after"])

        def publish_with_failures(release, **metadata):
            failure_point = next(failure_points, None)
            if failure_point != "before":
                original_publish(release, **metadata)
            if failure_point:
                raise InterruptedError
            return release

        def run_query():
            stream_df = read_stream(spark, str(input_dir), source, files_per_batch=1)
            job_cls(tables, table_path).follow(
                stream_df, StreamConfig(state_partitions=2)
            ).awaitTermination()

        monkeypatch.setattr(Release, "publish", publish_with_failures)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run_query()
        run_query()
        assert job_cls(tables, table_path).table.notes["batch_id"] == 2
        assert all(
            spark.conf.get(name, None) is None for name in ROCKSDB_STATE_STORE_CONF
        )
        return job_cls(tables, table_path).read().collect()

    return run_job


def test_application_states(stream, tables):
    events_by_application = {}
    for event in (
        tables.get("clean_status_history").orderBy("event_at", "history_id").collect()
    ):
        events_by_application.setdefault(
            (event.candidate_id, event.joborder_id), []
        ).append(event)
    expected = []
    for application_key, events in events_by_application.items():
        statuses = [event.status_to for event in events]
        furthest_status = max(set(statuses) & set(PROGRESS_STATUS_CODES), default=None)
        is_open = set(statuses) <= set(PROGRESS_STATUS_CODES[:3])
        first_event_at = events[0].event_at
        last_event_at = events[-1].event_at
        expected.append(
            (
                *application_key,
                len(events),
                first_event_at,
                last_event_at,
                statuses[-1],
                furthest_status,
                int(is_open),
            )
        )
    assert_same_rows(stream(ApplicationStateTable, "crm_status_history"), expected)


def test_weekly_activity(stream, tables):
    office_by_job_order = dict(
        tables.get("clean_job_orders", "joborder_id", "owning_office").collect()
    )
    weekly_counts = {}
    for event in tables.get("clean_status_history").collect():
        week_start = event.event_at.date() - timedelta(days=event.event_at.weekday())
        counts = weekly_counts.setdefault(
            (week_start, office_by_job_order.get(event.joborder_id) or "Unknown"),
            Counter(),
        )
        counts[
            event.status_to if event.status_to in PROGRESS_STATUS_CODES else "other"
        ] += 1
    expected = [
        (*group_key, *(counts[code] for code in (*PROGRESS_STATUS_CODES, "other")))
        for group_key, counts in weekly_counts.items()
    ]
    assert_same_rows(stream(WeeklyActivityTable, "crm_status_history"), expected)


def test_team_income(stream, tables):
    measures = ["documents", "income_gbp", "target_gbp", "income_vs_target"]
    expected_df = summarise(
        Model(tables), measures, ["team", "month_start_date"]
    ).where("documents > 0")
    assert_same_rows(stream(TeamIncomeTable, "fin_transactions"), expected_df.collect())


def test_micro_batch_writes_only_changed_aggregates(spark, tables, tmp_path):
    firm = make_edge_case_firm()
    source = "crm_status_history"
    input_dir = tmp_path / "inbox"
    table_path = f"{tmp_path}/table"
    input_dir.mkdir()
    for name, rows in (
        ("first", firm.rows[source][:-1]),
        ("second", firm.rows[source][-1:]),
    ):
        pq.write_table(firm.arrow(source, rows), input_dir / f"{name}.parquet")
        job = WeeklyActivityTable(tables, table_path)
        job.follow(
            read_stream(spark, str(input_dir), source), StreamConfig(state_partitions=2)
        ).awaitTermination()
    assert (
        spark.read.parquet(f"{table_path}/00000002-*/rows").count()
        == 1
        < job.read().count()
    )


@pytest.mark.parametrize("batches", ["small", "large", "crowded"])
def test_application_states_recover_from_failures_without_state_store(
    spark, tables, tmp_path, monkeypatch, batches
):
    if batches != "small":
        monkeypatch.setattr(streamed, "SMALL_BATCH", 0)
    if batches == "crowded":
        monkeypatch.setattr(streamed, "crowded_keys", lambda df, keys: [(701, 5)])
    # (history ID, candidate ID, day, status). IDs repeat within and across batches and span bitmap word boundaries.
    input_batches = [
        [
            (64, 701, 3, 600),
            (-1, 701, 1, 400),
            (-1, 701, 1, 400),
            (2**63 - 1, 702, 1, 400),
        ],
        [
            (63, 701, 3, 700),
            (64, 701, 3, 600),
            (0, 701, 2, 500),
            (2**63 - 1, 702, 1, 400),
        ],
    ]
    source = "crm_status_history"
    input_dir = tmp_path / "inbox"
    table_path = f"{tmp_path}/table"
    input_dir.mkdir()

    def process_batch(batch_id: int):
        firm = FirmDataset()
        for history_id, candidate_id, day, status in input_batches[batch_id]:
            firm.event(
                history_id, candidate_id, 5, f"2025-01-0{day} 09:00:00", 0, status
            )
        pq.write_table(firm.arrow(source), input_dir / f"{batch_id}.parquet")
        query = ApplicationStateTable(tables, table_path).follow(
            read_stream(spark, str(input_dir), source)
        )
        query.awaitTermination()
        return query

    assert process_batch(0).lastProgress["stateOperators"] == []
    original_publish = Release.publish
    failure_points = iter(["before", "after"])

    def publish_with_failures(release, **metadata):
        failure_point = (
            next(failure_points) if release.folder.path == table_path else None
        )
        if failure_point != "before":
            original_publish(release, **metadata)
        if failure_point:
            raise InterruptedError
        return release

    monkeypatch.setattr(Release, "publish", publish_with_failures)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            process_batch(1)
    process_batch(1)
    columns = (
        "candidate_id",
        "event_count",
        "current_status",
        "furthest_status",
        "is_open",
    )
    assert collect_sorted_rows(
        ApplicationStateTable(tables, table_path).read(), *columns
    ) == [(701, 4, 600, 600, 0), (702, 1, 400, 400, 1)]
    assert (
        spark.read.parquet(
            f"{table_path}/{ApplicationStateTable(tables, table_path).table.notes['parts'][1]}/rows"
        ).count()
        == 1
    )
