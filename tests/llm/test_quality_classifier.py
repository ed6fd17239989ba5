from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiremart.llm import queries
from hiremart.llm.additive import BoostingParams, fit_additive_model
from hiremart.llm.quality_classifier import (
    classify_quality,
    explain_quality,
    train_quality_classifier,
)
from tests.llm.samples import (
    collect_by_id,
    frame,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
)


def make_examples_df(spark, start_id: int, rule: str):
    """Build examples labelled by `rule`, with three independent features in [0, 1). `z` is often null."""
    feature_exprs = (
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}" for name in "xyz"
    )
    df = spark.range(start_id, start_id + 3000, 1, 2).selectExpr("id", *feature_exprs)
    df = df.withColumn("z", F.expr("IF(z < 0.2, NULL, z)"))
    return df.selectExpr("id", "struct(x, y, z) AS features", f"{rule} AS label")


def compute_holdout_accuracy(spark, model, rule: str) -> float:
    is_correct = (model.probability(F.col("features")) > 0.5) == F.col("label")
    return (
        make_examples_df(spark, 10**6, rule)
        .select(F.avg(is_correct.cast("int")))
        .first()[0]
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").withColumn(
        "text", F.lit("extra")
    )


def test_main_effects_learn_value_range_and_missing_values(spark):
    rule = "x BETWEEN 0.3 AND 0.6 OR z IS NULL"
    model = fit_additive_model(
        make_examples_df(spark, 0, rule), BoostingParams(pairs=0)
    )
    assert compute_holdout_accuracy(spark, model, rule) > 0.98
    shapes = model.shapes(spark)
    assert (
        shapes.where("feature = 'z'").orderBy(F.desc("log_odds")).first().up_to is None
    )
    assert (
        0.3
        < shapes.where("feature = 'x'").orderBy(F.desc("log_odds")).first().up_to
        < 0.61
    )


def test_pairwise_term_learns_interaction_missed_by_main_effects(spark):
    rule = "(x < 0.5) = (y < 0.5)"
    base_model, pairwise_model = (
        fit_additive_model(
            make_examples_df(spark, 0, rule), BoostingParams(pairs=pairs)
        )
        for pairs in (0, 1)
    )
    assert pairwise_model.interactions() == [("x", "y")]
    assert (
        compute_holdout_accuracy(spark, base_model, rule) < 0.6
        and compute_holdout_accuracy(spark, pairwise_model, rule) > 0.97
    )


def test_training_respects_row_limit_and_is_order_independent(spark):
    examples = make_examples_df(spark, 0, "x < y")
    params = BoostingParams(most_rows=40)
    first, second = (
        fit_additive_model(df, params)
        for df in (examples, examples.orderBy(F.desc("id")).repartition(5))
    )
    assert max(map(len, first.edges)) <= 40
    np.testing.assert_equal(first.tables, second.tables)


def test_separates_junk_from_prose_and_scores_edge_case_rows(spark):
    # The low-quality texts are synthetic and intentionally corrupted.
    rng, transforms = random.Random(3), [
        str,
        str,
        str.upper,
        "{}###".format,
        lambda word: "spam",
    ]
    rows = [
        (n, " ".join(map(transforms[n % 5], generate_words(rng, rng.randint(60, 200)))))
        for n in range(600)
    ]
    labels = [(n, int(n % 5 < 2)) for n in range(400)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (10**9, 0),
    ]
    docs = frame(spark, [*rows, *rows[:9], *make_edge_case_rows(1000)])
    results = classify_quality(
        docs, train_quality_classifier(docs, make_labels_df(spark, labels))
    ).collect()
    assert len(results) == docs.count() and all(0 <= row.score <= 1 for row in results)
    scores = {row.doc_id: row for row in results}
    assert [scores[n].predicted for n in range(400, 600)] == [
        int(n % 5 < 2) for n in range(400, 600)
    ]
    assert scores[1000].score == scores[1001].score


def test_contributions_reproduce_score_and_identify_main_fault(spark):
    # The texts are synthetic, and every other one is intentionally uppercased.
    rng = random.Random(4)
    rows = [
        (n, " ".join(map(str.upper if n % 2 else str, generate_words(rng, 80))))
        for n in range(200)
    ]
    docs = frame(spark, [*rows, (200, None), (201, "")])
    model = train_quality_classifier(
        docs, make_labels_df(spark, [(n, 1 - n % 2) for n in range(200)])
    )
    scores = collect_by_id(classify_quality(docs, model))
    explanations = collect_by_id(explain_quality(docs, model))
    for doc_id, row in scores.items():
        log_odds = model.intercept + sum(explanations[doc_id].contributions.values())
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(row.score)
    assert {explanations[n].main_fault for n in range(1, 200, 2)} == {"capitals"}

    edge_cases = frame(spark, make_edge_case_rows(1000))
    untrained = train_quality_classifier(docs, make_labels_df(spark, []))
    assert [
        row.main_fault for row in explain_quality(edge_cases, untrained).collect()
    ] == [None] * edge_cases.count()
    assert explain_quality(frame(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, predicted",
    [([], 0), ([(n, 1) for n in range(20)], 1)],
    ids=["none", "all good"],
)
def test_trains_with_empty_or_single_class_labels(spark, labels, predicted):
    docs = frame(spark, [(n, "some words " * n) for n in range(20)])
    model = train_quality_classifier(docs, make_labels_df(spark, labels))
    results = classify_quality(docs, model).collect()
    assert {row.predicted for row in results} == {predicted}
    assert labels or {row.score for row in results} == {0.5}
    assert classify_quality(frame(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    results = collect_by_id(queries.quality_scores(spark, f"{data_dir}/sf0.1"))
    assert len(results) == 10_000
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in results.items()
    )
    for label in (0, 1):
        rows = [
            results[doc_id]
            for doc_id, quality, _ in read_table_rows(f"{data_dir}/sf0.1", "labels")
            if quality == label
        ]
        assert np.mean([row.predicted == label for row in rows if row.held_out]) > 0.95
