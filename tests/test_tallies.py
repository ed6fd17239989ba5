"""Test batched metric computation for data quality checks, using synthetic duplicate and orphan keys."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from hiremart.quality import tallies
from hiremart.quality.checks import References, Unique
from hiremart.quality.tallies import compute_probe_metrics, build_bitmap_words
from hiremart.warehouse import from_dataframes
from tests.comparison import get_plan_metrics, get_executed_plan

KEYS = [("number",), ("code",), ("name",), ("code", "number"), ("name", "code")]
UNIQUE_ID_PROBE = Unique("ids", "children", ("id",)).probes[0]
FOREIGN_KEY_PROBE = References(
    "listed", "children", ("id",), "parents", ("id",)
).probes[0]


def generate_skewed_records(rng: random.Random, count: int) -> list[dict]:
    """Generate records with frequently repeated keys, including values around zero, int64 limits and nulls."""
    numbers = [*range(-70, 200), 2**63 - 1, 2**63 - 2, -(2**63), None]
    values_by_column = {
        "number": numbers,
        "code": [-1, 0, 63, 64, None],
        "name": ["", " ", "null", "a,b", *"abcdefg", None],
    }
    return [
        {name: rng.choice(values) for name, values in values_by_column.items()}
        for _ in range(count)
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_bitmap_counts_match_python_reference(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rows_by_table = {
        "children": generate_skewed_records(random.Random(1), 600),
        "parents": generate_skewed_records(random.Random(2), 60),
    }
    schema = "number long, code int, name string"
    tables = from_dataframes(
        spark,
        {
            name: spark.createDataFrame(rows_by_table[name], schema).coalesce(2)
            for name in rows_by_table
        },
    )
    expected = {}
    for key in KEYS:
        child_counts, parent_counts = (
            Counter(tuple(map(row.get, key)) for row in rows)
            for rows in rows_by_table.values()
        )
        child_counts = {
            value: count for value, count in child_counts.items() if None not in value
        }
        totals = (sum(child_counts.values()), len(child_counts))
        orphan_counts = [
            count for value, count in child_counts.items() if value not in parent_counts
        ]
        expected[Unique("", "children", key).probes[0]] = (
            *totals,
            sum(count > 1 for count in child_counts.values()),
        )
        expected[References("", "children", key, "parents", key).probes[0]] = (
            *totals,
            sum(orphan_counts),
            len(orphan_counts),
        )
    actual = compute_probe_metrics(tables, expected)
    assert {
        probe: actual[probe][: len(metrics)] for probe, metrics in expected.items()
    } == expected


def test_dense_ids_shuffle_one_row_per_64_ids_without_sorting(spark):
    bitmap_df = build_bitmap_words(
        from_dataframes(spark, {"children": spark.range(0, 640_000, 1, 4)}),
        [UNIQUE_ID_PROBE],
    )
    assert len(bitmap_df.collect()) == 10_000
    assert get_plan_metrics(bitmap_df, "Exchange", "shuffleRecordsWritten") == [10_000]
    assert not re.search("Sort|Join|Window", get_executed_plan(bitmap_df))


def test_recounts_values_only_for_ambiguous_bitmaps(spark, monkeypatch):
    recount_calls = []
    original_recount = tallies._failures_in_doubt
    monkeypatch.setattr(
        tallies,
        "_failures_in_doubt",
        lambda *args: recount_calls.append(args[1:]) or original_recount(*args),
    )

    def count_failures(*extra_ids: int) -> list[int]:
        children_df = spark.range(10_000).union(
            spark.sql(f"SELECT explode(array{extra_ids})")
        )
        tables = from_dataframes(
            spark,
            {"children": children_df, "parents": spark.range(10_000).where("id <> 70")},
        )
        return [
            metrics.failures
            for metrics in compute_probe_metrics(
                tables, [UNIQUE_ID_PROBE, FOREIGN_KEY_PROBE]
            ).values()
        ]

    assert count_failures(5, 20_000, 20_000, 20_000) == [2, 4] and recount_calls == []
    assert count_failures(5, 70, 70, 71) == [3, 3] and dict(recount_calls) == {
        UNIQUE_ID_PROBE: 1,
        FOREIGN_KEY_PROBE: 1,
    }


def test_shared_parent_keys_are_shuffled_once(spark):
    key = ("a", "b")
    parents_df = spark.range(0, 5000, 1, 2).selectExpr("id AS a", "id * 1000 AS b")
    dataframes = {
        "parents": parents_df,
        "sons": parents_df.where("a < 10"),
        "daughters": parents_df.where("a < 5").toDF("b", "a"),
    }
    foreign_key_probes = [
        References("", name, key, "parents", key).probes[0]
        for name in ("sons", "daughters")
    ]
    tables = from_dataframes(spark, dataframes)
    probes = [*foreign_key_probes, Unique("", "parents", key).probes[0]]
    bitmap_df = build_bitmap_words(tables, probes)
    bitmap_df.collect()
    assert get_plan_metrics(bitmap_df, "Exchange", "shuffleRecordsWritten") == [5015]
    assert [
        metrics[:3] for metrics in compute_probe_metrics(tables, probes).values()
    ] == [(10, 10, 0), (5, 5, 4), (5000, 5000, 0)]
