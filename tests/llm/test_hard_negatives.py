from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiremart.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.comparison import assert_same_rows


def make_labelled_df(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id long, vector array<long>, label int"
    ).coalesce(2)
    return df.withColumns(
        dict.fromkeys(["score", "tile", "negative", "anchor_id", "a.b"], F.lit("extra"))
    )


def brute_force_hard_negatives(
    anchors: list[tuple], rows: list[tuple], config: MiningConfig
) -> list[tuple]:
    triplets = []
    for anchor_id, anchor_vector, anchor_label in anchors:
        scored = [
            (sum(map(int.__mul__, anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            row[:2] for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ]
        for positive_score, positive_id in positives[: config.positives]:
            window = range(
                config.least_percent * positive_score,
                config.most_percent * positive_score + 1,
            )
            negatives = [
                row[:2]
                for row in scored
                if row[2] != anchor_label and 100 * row[0] in window
            ]
            for rank, (score, vec_id) in enumerate(negatives[: config.negatives], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return triplets


@given(st.integers(-(2**63), 2**63 - 1), st.integers(0, 49), st.integers(50, 100))
def test_score_window_matches_percentage_bounds_exactly(
    score, min_percent, max_percent
):
    min_score, max_score = MiningConfig(
        least_percent=min_percent, most_percent=max_percent
    ).window(score)
    assert 100 * (min_score - 1) < min_percent * score <= 100 * min_score
    assert 100 * max_score <= max_percent * score < 100 * (max_score + 1)


@pytest.mark.parametrize(
    "spread, rules",
    [
        (200, MiningConfig(rows_per_tile=64)),
        (1, MiningConfig(40, 3, least_percent=0, most_percent=100, rows_per_tile=25)),
    ],
    ids=["varied", "ties"],
)
def test_matches_brute_force_with_skewed_labels_and_duplicate_vectors(
    spark, spread, rules
):
    rng = random.Random(spread)
    vectors = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(400)]
    rows = [
        (
            i * 2**33 - 2**40,
            vectors[i if i % 3 else 0],
            rng.choice([0, 0, 0, 1, 2, 3, 4, 5]),
        )
        for i in range(400)
    ]
    expected = brute_force_hard_negatives(rows[::7], rows, rules)
    assert len(expected) > 1000
    assert_same_rows(
        mine_hard_negatives(
            make_labelled_df(spark, rows[::7]), make_labelled_df(spark, rows), rules
        ).collect(),
        expected,
    )


def test_handles_score_window_boundaries_and_edge_case_rows(spark):
    positives = [(9, [100], 0), (8, [0, 5], 0), (7, [-100], 0)]
    negatives = [
        (vec_id, [score], 1) for vec_id, score in enumerate([91, 90, 30, 29, -50], 20)
    ]
    long_and_empty = [(2, [60] + [1] * 50_000, 2), (3, [], 2)]
    invalid_rows = [
        (None, [50], 1),
        (40, None, 1),
        (41, [50, None], 1),
        (42, [50], None),
    ]
    anchors = [(1, [1], 0), (1, [1], 0), (5, [1], 7), *invalid_rows]
    corpus_df = make_labelled_df(
        spark, anchors + positives + negatives * 2 + long_and_empty
    )
    assert sorted(
        mine_hard_negatives(make_labelled_df(spark, anchors), corpus_df).collect()
    ) == [
        (1, 8, 1, 3, 0, 0),
        (1, 9, 1, 21, 100, 90),
        (1, 9, 2, 2, 100, 60),
        (1, 9, 3, 22, 100, 30),
    ]


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = make_labelled_df(spark, [(1, [1], 0)])
    empty_df = make_labelled_df(spark, [])
    assert (
        mine_hard_negatives(non_empty_df, empty_df).collect()
        == mine_hard_negatives(empty_df, non_empty_df).collect()
        == []
    )


def test_config_rejects_percentage_above_100():
    with pytest.raises(ValueError, match="between 0 and 100"):
        MiningConfig(most_percent=110)
