"""Test the generic operators against brute-force implementations in plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from hiremart.operators.chains import resolve_roots, aggregate_subtrees
from hiremart.operators.grouping import aggregate_grouping_sets, levels
from hiremart.operators.ranking import with_group_rank
from hiremart.operators.rows import literal_rows
from hiremart.operators.sequences import days_since_previous
from hiremart.operators.skew import skew_aware_lookup, salted_lookup
from tests.comparison import assert_same_rows


def make_cyclic_parent_links() -> dict[int, int | None]:
    """Build a parent map with a long chain, a star, a self-loop, and cycles of several lengths with random subtrees."""
    rng = random.Random(7)
    parents: dict[int, int | None] = {node: node + 1 for node in range(70)}
    parents |= {70: None, 71: 71, 72: 9999, **dict.fromkeys(range(100, 140), 5)}
    for start_id, length in ((200, 2), (300, 3), (400, 13)):
        cycle = rng.sample(range(start_id, start_id + length), length)
        parents |= dict(zip(cycle, cycle[1:] + cycle[:1]))
        for node in range(start_id + length, start_id + 40):
            parents[node] = (
                node - 1 if rng.random() < 0.6 else rng.randrange(start_id, node)
            )
    return parents


def get_ancestor_path(node: int | None, parents: dict[int, int | None]) -> list[int]:
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents.get(node)
    return path


def test_resolve_roots_finds_roots_and_detects_cycles(spark):
    parents = {
        node: parent
        for node, parent in make_cyclic_parent_links().items()
        if parent is not None
    }
    edges_df = literal_rows(
        spark,
        [{"node": n, "parent": p} for n, p in parents.items()],
        "node bigint, parent bigint",
    )
    paths = {node: get_ancestor_path(node, parents) for node in parents}
    expected = [
        (
            node,
            parents[node],
            *((None, None) if path[-1] in parents else (path[-1], len(path) - 1)),
        )
        for node, path in paths.items()
    ]
    assert_same_rows(resolve_roots(edges_df).collect(), expected)


def test_aggregate_subtrees_counts_each_descendant_once(spark):
    parents = make_cyclic_parent_links()
    rows = [
        {"node": node, "parent": parent, "amount": node % 17 - 3}
        for node, parent in parents.items()
    ]
    paths = [get_ancestor_path(node, parents) for node in parents]
    expected = []
    for node in parents:
        subtree_paths = [path for path in paths if node in path]
        depth = max(path.index(node) for path in subtree_paths)
        expected.append(
            (
                node,
                len(subtree_paths),
                depth,
                sum(path[0] % 17 - 3 for path in subtree_paths),
            )
        )
    totals_df = aggregate_subtrees(
        literal_rows(spark, rows, "node bigint, parent bigint, amount bigint")
    )
    assert_same_rows(
        totals_df.select("node", "size", "depth", "total").collect(), expected
    )


def test_group_rank_is_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_key_expr = "IF(id % 9 = 0, NULL, id % 10 DIV 9) AS part"
    df = spark.range(3000).selectExpr(
        skewed_key_expr, "nullif(id * 7 % 5, 0) AS n", "id"
    )
    sorted_rows = sorted(
        df.collect(),
        key=lambda row: (repr(row.part), row.n is None, -(row.n or 0), row.id),
    )
    groups = [
        list(members) for _, members in groupby(sorted_rows, key=lambda row: row.part)
    ]
    expected = [
        (*row, rank, len(group))
        for group in groups
        for rank, row in enumerate(group, start=1)
    ]
    assert_same_rows(
        with_group_rank(df, ["part"], [F.desc_nulls_last("n"), F.asc("id")]).collect(),
        expected,
    )


@pytest.mark.parametrize("crowded_above", [1, 40, 100_000])
def test_days_since_previous_is_consistent_for_skewed_and_regular_keys(
    spark, crowded_above
):
    rng = random.Random(3)
    start = datetime(2025, 3, 1, 23, 59)
    events = [
        (
            0 if event_id % 3 == 0 else rng.randint(1, 60),
            start + timedelta(hours=12 * rng.randint(0, 50)),
            event_id,
        )
        for event_id in range(300)
    ]
    expected = []
    for _, group in groupby(sorted(events), key=lambda event: event[0]):
        previous_at = None
        for key, event_at, event_id in group:
            expected.append(
                (
                    key,
                    event_at,
                    event_id,
                    previous_at and (event_at.date() - previous_at.date()).days,
                )
            )
            previous_at = event_at
    input_rows = [
        dict(zip(("key", "at", "id"), event))
        for event in events + events[:50] + events[1:2] * 60
    ]
    events_df = literal_rows(
        spark, input_rows, "key bigint, at timestamp_ntz, id bigint"
    ).repartition(4)
    gaps_df = days_since_previous(events_df, ["key"], "at", "id", "gap", crowded_above)
    assert_same_rows(gaps_df.select("key", "at", "id", "gap").collect(), expected)


@pytest.mark.parametrize("crowded_above", [1, 1000])
def test_distinct_events_with_same_id_are_kept_for_skewed_and_regular_keys(
    spark, crowded_above
):
    events = [
        ("01", 7, "a"),
        ("01", 7, "b"),
        ("01", 7, "a"),
        ("04", 7, None),
        ("04", 7, None),
        ("09", 8, "c"),
    ]
    input_rows = [
        {"key": 1, "at": f"2025-01-{day}T09:00:00", "id": event_id, "to": status}
        for day, event_id, status in events
    ]
    events_df = literal_rows(
        spark, input_rows, "key bigint, at timestamp_ntz, id bigint, to string"
    )
    gaps_df = days_since_previous(events_df, ["key"], "at", "id", "gap", crowded_above)
    assert_same_rows(
        gaps_df.select("to", "gap").collect(),
        [("a", None), ("b", 0), (None, 3), ("c", 5)],
    )


def test_grouping_sets_distinguish_null_group_from_grand_total(spark):
    input_df = literal_rows(
        spark, [{"team": "A", "n": 1}, {"n": 2}], "team string, n int"
    )

    def collect_totals(df):
        return aggregate_grouping_sets(
            df, levels("team"), "level", F.sum("n").alias("n"), always_total=True
        ).collect()

    assert_same_rows(
        collect_totals(input_df), [(0, None, 3), (1, "A", 1), (1, None, 2)]
    )
    assert_same_rows(
        collect_totals(input_df.where("team = 'A'")), [(0, None, 1), (1, "A", 1)]
    )
    assert_same_rows(collect_totals(input_df.where("n > 5")), [(0, None, None)])


@pytest.mark.parametrize("only", [None, [], [1, 6], [None]])
def test_salted_lookup_matches_left_join(spark, only):
    skewed_df = spark.range(200).selectExpr(
        "id", "nullif(IF(id < 100, 1, id % 7), 0) AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    if only is None:
        joined_df = salted_lookup(skewed_df, lookup_df, "key", "id", ways=4)
    else:
        joined_df = skew_aware_lookup(
            skewed_df, lookup_df, ["key"], "id", [Row(key=key) for key in only]
        )
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", "left").collect()
    )
