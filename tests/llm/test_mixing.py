from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from hiremart.llm import queries
from hiremart.llm.mixing import mix, plan_mix, assign_cyclic_weights
from tests.comparison import collect_as_dict, collect_sorted_rows
from tests.llm.samples import (
    collect_by_id,
    frame,
    make_edge_case_rows,
    one_per_id,
    generate_words,
    read_table_rows,
    words_of,
)


def reference_mixing_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, Fraction]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped: dict[str | None, Fraction] = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if words_per_weight * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                **capped,
                **{
                    source: words_per_weight * weight
                    for source, weight in uncapped.items()
                },
            }
        capped |= newly_capped


def assert_plan_meets_targets(plan: dict, texts: dict[int, str | None]) -> None:
    assert plan.keys() == texts.keys()
    assert all(
        row["size"] == len(words_of(texts[doc_id])) for doc_id, row in plan.items()
    )
    sizes, sampled_counts = Counter(), Counter()
    for row in plan.values():
        sizes[row.source] += row["size"]
        sampled_counts[row.source] += row.taken
    targets = reference_mixing_targets(sizes)
    for row in plan.values():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert (
            0 <= row.taken <= 3 * row["size"]
            and abs(sampled_counts[row.source] - targets[row.source]) <= 0.5
        )


def sources() -> list[tuple]:
    """Build rows for a dominant source, one capped immediately, one capped after redistribution, and one with no words."""
    rng = random.Random(4)
    source_names = (
        ["big"] * 600 + ["Tiny"] * 3 + ["é"] * 170 + ["\U0001f682"] * 200 + ["￮"] * 60
    )
    rows = [
        (doc_id, " \n".join(generate_words(rng, rng.randint(0, 200))), None, name)
        for doc_id, name in enumerate(source_names)
    ]
    return [*rows, (5000, "", None, "silent"), *make_edge_case_rows(2**40)]


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, sources())


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))


def test_plan_meets_target_for_each_source(plan):
    assert_plan_meets_targets(collect_by_id(plan), one_per_id(sources()))


def test_documents_are_sampled_in_hash_order_each_epoch(plan):
    ordered_rows = plan.orderBy(F.xxhash64("doc_id", F.lit(0))).collect()
    remaining_budget = {row.source: int(row.target + 0.5) for row in ordered_rows}
    sampled_counts = Counter()
    for row in ordered_rows * 3:
        sampled_counts[row.doc_id] += (
            num_words := min(remaining_budget[row.source], row["size"])
        )
        remaining_budget[row.source] -= num_words
    assert collect_as_dict(plan, "doc_id", "taken") == sampled_counts


def test_mix_matches_planned_word_counts_regardless_of_partitioning(docs, plan):
    mixed_df = mix(docs.repartition(5), assign_cyclic_weights(docs, (5, 2, 1)))
    texts = one_per_id(sources())
    word_counts = Counter()
    for row in mixed_df.collect():
        assert (
            texts[row.doc_id].startswith(row.text)
            and row.n_chars == len(row.text)
            and row["taken"] == "extra"
        )
        word_counts[row.doc_id] += len(words_of(row.text))
    assert mixed_df.dtypes == docs.dtypes
    assert word_counts == collect_as_dict(plan.where("taken > 0"), "doc_id", "taken")


def test_plan_skips_unweighted_sources_and_respects_epoch_limit(spark):
    docs = frame(
        spark, [(1, "a b", None, "x"), (2, "c d e f", None, "y"), (3, "g", None, "z")]
    )
    weights_df = spark.createDataFrame(
        [("x", 1), ("z", 0), ("gone", 9)], "source string, weight int"
    )
    assert collect_sorted_rows(
        plan_mix(docs, weights_df, share=2, most_epochs=4), "doc_id", "taken"
    ) == [(1, 8), (2, 0), (3, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_plan_samples_no_words_from_empty_input(spark, rows):
    docs = frame(spark, rows)
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).collect() == [
        (1, 0, 0, 0.0, 0, None)
    ] * len(rows)


def test_source_mix_query_meets_targets(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    assert_plan_meets_targets(
        collect_by_id(queries.source_mix(spark, dataset_dir)),
        one_per_id(read_table_rows(dataset_dir, "documents")),
    )
