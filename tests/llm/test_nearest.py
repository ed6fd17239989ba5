from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from hiremart.llm import nearest, queries
from hiremart.llm.nearest import PartitioningConfig, top_inner_products
from hiremart.llm.vectors import quantise
from tests.comparison import SQL_FILES, assert_same_rows, collect_as_dict

SMALL_TILES = PartitioningConfig(rows_per_tile=25)


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, vector array<long>").coalesce(
        2
    )
    return df.withColumns(
        dict.fromkeys(["score", "cell", "group", "rank"], F.lit("extra"))
    )


def brute_force_top_k(query_rows, corpus_rows, k, skip_own_id=True):
    results = []
    for query_id, query in query_rows:
        candidates = [
            row for row in corpus_rows if not skip_own_id or row[0] != query_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return results


def test_search_is_exact_and_prunes_distant_clusters(spark, monkeypatch):
    rng = np.random.default_rng(2)
    points = (
        np.repeat(np.eye(6), 100, axis=0) * 1000 + rng.normal(0, 3, (600, 6))
    ).astype(int)
    corpus_rows = list(enumerate(points.tolist()))
    group_sizes = []
    original_routed = nearest._routed

    def record_group_sizes(*args):
        queries_df, candidates_df = original_routed(*args)
        group_sizes.extend(
            collect_as_dict(
                candidates_df.groupBy("group").count(), "group", "count"
            ).values()
        )
        return queries_df, candidates_df

    monkeypatch.setattr(nearest, "_routed", record_group_sizes)
    result_df = top_inner_products(
        make_vectors_df(spark, corpus_rows[::4]),
        make_vectors_df(spark, corpus_rows),
        5,
        sizes=SMALL_TILES,
    )
    assert_same_rows(
        result_df.collect(), brute_force_top_k(corpus_rows[::4], corpus_rows, 5)
    )
    assert len(group_sizes) > 3 and max(group_sizes) <= 300


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_handles_ties_duplicates_zero_vectors_and_mixed_dimensions(spark, skip_own_id):
    rng = np.random.default_rng(5)
    points = (
        rng.integers(-2, 3, (200, 3)) * rng.choice([1, 1, 40], (200, 1))
    ).tolist() + [[2, 2, 1]] * 100
    corpus_rows = list(
        enumerate([*points, [0, 0, 0], [], [7], [2**30, 2**30 + 1, 1, 1]], start=-20)
    )
    query_rows = corpus_rows[::5] + corpus_rows[-3:]
    ignored_rows = [
        (None, [9, 9, 9]),
        (900, None),
        (901, [99, None, 99]),
        corpus_rows[0],
    ]
    input_dfs = (
        make_vectors_df(spark, rows + ignored_rows)
        for rows in (query_rows, corpus_rows)
    )
    result_df = top_inner_products(*input_dfs, 4, skip_own_id, SMALL_TILES)
    assert_same_rows(
        result_df.collect(), brute_force_top_k(query_rows, corpus_rows, 4, skip_own_id)
    )


def test_small_corpus_returns_fewer_than_k_neighbours_and_scores_saturate_on_overflow(
    spark,
):
    corpus_df = make_vectors_df(spark, [(1, [2**62, 1]), (2, [2**62, 0]), (3, [0, -1])])
    result_df = top_inner_products(corpus_df.where("vec_id = 1"), corpus_df, 5)
    assert sorted(result_df.collect()) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -1)]


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(non_empty_df, empty_df, 5).collect()
        == top_inner_products(empty_df, non_empty_df, 5).collect()
        == []
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = enumerate([[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf]])
    result_df = spark.createDataFrame(rows, "id int, x array<float>").withColumn(
        "x", quantise(F.col("x"))
    )
    assert collect_as_dict(result_df, "id", "x") == {
        0: [128, -1],
        1: None,
        2: None,
        3: None,
        4: None,
    }


def test_nearest_embeddings_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/sf0.1/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = conn.sql(SQL_FILES["nearest_embeddings"]).fetchall()
    result_df = queries.nearest_embeddings(spark, f"{data_dir}/sf0.1")
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df.collect(), expected)
