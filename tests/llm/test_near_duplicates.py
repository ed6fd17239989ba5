from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from hiremart.llm import near_duplicates, queries, spreading
from hiremart.llm.near_duplicates import near_duplicate_classes
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    apply_random_edits,
    frame,
    make_edge_case_rows,
    one_per_id,
    generate_words,
    read_table_rows,
    words_of,
)


def brute_force_duplicate_clusters(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> list[tuple]:
    sizes = {}
    inverted_index = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, text in texts.items():
        words = words_of(text, lower=True)
        shingles = {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        sizes[doc_id] = len(shingles)
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= percent * (len(shingles) + sizes[other_id] - overlap):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parent[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [(doc_id, sizes[doc_id], find_root(doc_id)) for doc_id in texts]


def make_near_duplicate_rows() -> list[tuple]:
    """Build copies above and below the similarity threshold, a chain of cumulative edits, a shared passage, and short texts."""
    rng = random.Random(3)
    passage = generate_words(rng, 60)
    chain_words = generate_words(rng, 100)
    texts = []
    for length, num_copies in ((12, 6), (40, 25), (145, 200), (900, 12)):
        base_words = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base_words, rng.randint(0, 1 + length // 28))
            for _ in range(num_copies)
        ]
    for _ in range(30):
        texts += [
            chain_words := apply_random_edits(rng, chain_words, 2),
            generate_words(rng, rng.randint(0, 40)) + passage,
        ]
    texts += [
        ["Two", "words"],
        ["two", "WORDS"],
        ["two"],
        ["É"],
        ["é"],
        ["ha"] * 7,
        ["ha"] * 70,
    ]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *make_edge_case_rows(2**40)]


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_clusters_match_brute_force(spark, monkeypatch, width, percent):
    if width == 2:
        monkeypatch.setattr(near_duplicates, "GROUPS_PER_TILE", 4)
        monkeypatch.setattr(spreading, "MOST_BROADCAST_BYTES", 0)
    result_df = near_duplicate_classes(
        frame(spark, make_near_duplicate_rows()), width, percent
    )
    assert_same_rows(
        result_df.collect(),
        brute_force_duplicate_clusters(
            one_per_id(make_near_duplicate_rows()), width, percent
        ),
    )


def test_inaccurate_rarity_order_does_not_change_clusters(spark):
    result_df = near_duplicate_classes(
        frame(spark, make_near_duplicate_rows()), rarity_bits=8
    )
    assert_same_rows(
        result_df.collect(),
        brute_force_duplicate_clusters(one_per_id(make_near_duplicate_rows())),
    )


def test_threshold_is_inclusive_and_prefix_group_can_contain_multiple_clusters(spark):
    common_words = [f"common{i}" for i in range(14)]
    same_prefix = [
        ["p", "q", "r", *suffix]
        for suffix in (
            common_words[:7],
            common_words[7:],
            [*common_words[8:], common_words[0]],
        )
    ]
    texts = [list("abcd"), list("abcde"), list("abc"), *same_prefix, common_words * 50]
    result_df = near_duplicate_classes(
        frame(spark, enumerate(map(" ".join, texts))), shingle_words=1
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_isolated_pairs_at_threshold_are_linked_regardless_of_group_centre(spark):
    """Each pair shares 80 of 90 words. Repeated words control the rarity order so its two witnesses can have different centres."""
    texts = []
    for pair_id in range(12):
        shared, left_only, right_only = (
            [f"{prefix}{pair_id}-{i}" for i in range(size)]
            for prefix, size in zip("sab", (80, 10, 10))
        )
        common_words = shared + shared[1:] * 3
        texts += [
            left_only + common_words,
            right_only + right_only[:1] * 3 + common_words,
        ][:: 1 if pair_id % 2 else -1]
    rows = list(enumerate(map(" ".join, texts)))
    actual = near_duplicate_classes(frame(spark, rows), shingle_words=1).collect()
    assert sum(row.component_id != row.doc_id for row in actual) == 12
    assert_same_rows(actual, brute_force_duplicate_clusters(dict(rows), width=1))


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(frame(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    result_df = queries.near_duplicates(spark, f"{data_dir}/sf0.01")
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert_same_rows(
        result_df.collect(),
        brute_force_duplicate_clusters(
            one_per_id(read_table_rows(f"{data_dir}/sf0.01", "documents"))
        ),
    )
