"""Tests for spelling variant grouping. The misspellings are intentional test data."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hiremart.llm.scratch import ScratchDir
from hiremart.llm.spelling import (
    _assign_candidate_groups,
    group_variants,
    extract_words,
    build_vocabulary,
)
from tests.comparison import assert_same_rows, collect_as_dict
from tests.llm.samples import collect_by_id, frame, make_edge_case_rows, words_of


def reference_letter_runs(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", " ".join(words_of(text, lower=True)))


def brute_force_spelling_variants(counts: dict[str, int]) -> list[tuple]:
    """Find spelling variants by trying every single-character insertion, deletion and substitution."""
    letters = ["", *set("".join(counts))]
    neighbors = {}
    parents = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        neighbors[word] = (
            {head + letter + tail for head, tail in splits for letter in letters}
            - {word}
        ) & counts.keys()
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        parents[word] = best if counts.get(best, 0) >= 5 * n else None

    def find_root(word: str) -> str:
        return word if parents[word] is None else find_root(parents[word])

    return [
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    ]


def make_word_counts_df(spark, rows):
    words = spark.createDataFrame(list(rows), "word string, n long").coalesce(2)
    return words.withColumns(
        dict.fromkeys(["root", "key", "count", "longer", "a.b"], F.lit("extra"))
    )


@pytest.mark.parametrize("words_per_group", [3, 256])
def test_variant_groups_match_brute_force(spark, words_per_group):
    rng, counts = random.Random(words_per_group), {}
    for _ in range(3000):
        word = rng.choice(["", "", "inter"]) + "".join(
            rng.choices("abé🚂\x00", k=rng.randint(0, 6))
        )
        counts[word] = 5 ** rng.randint(0, 6)
    expected = brute_force_spelling_variants(counts)
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)
    result_df = group_variants(
        make_word_counts_df(spark, counts.items()), words_per_group=words_per_group
    )
    assert_same_rows(result_df.collect(), expected)


def test_handles_variant_chains_ties_and_edge_case_rows(spark):
    long_word = "ab" * 100_000
    chain_rows = [
        ("color", 125),
        ("colour", 20),
        ("colour", 5),
        ("colours", 5),
        ("colors", 26),
        ("ccolours", 1),
    ]
    other_rows = [
        ("grey", 10),
        ("gréy", 10),
        ("gry", 2),
        ("gery", 1),
        (long_word, 5),
        (long_word[:-7] + long_word[-6:], 1),
    ]
    results = collect_by_id(
        group_variants(
            make_word_counts_df(
                spark,
                [*chain_rows, *other_rows, (None, 9), ("gray", None), ("groy", 0)],
            )
        ),
        "word",
    )
    assert [
        results[word][1:]
        for word in ("color", "colour", "colors", "colours", "ccolours", "gry")
    ] == [
        (None, "color", 125, 2, None),
        ("color", "color", 25, 2, 125),
        (None, "colors", 26, 2, None),
        ("colors", "colors", 5, 3, 26),
        ("colours", "colors", 1, 1, 5),
        ("grey", "grey", 2, 3, 10),
    ]
    assert (
        len(results) == 11
        and results[long_word[:-7] + long_word[-6:]].root == long_word
    )


def test_group_size_is_bounded_for_words_sharing_prefix_and_suffix(spark):
    words = spark.range(5000).selectExpr(
        "concat('international', string(id), 'isationally') AS word", "id + 1 AS n"
    )
    with ScratchDir(spark) as scratch:
        sizes = _assign_candidate_groups(words, 50, scratch).groupBy("key").count()
        assert sizes.agg(F.max("count")).first()[0] <= 50


def test_vocabulary_counts_all_letter_runs_across_rows(spark):
    rows = [
        (1, "ÉCOLES écoles Écoles×2 short SHORTER3shorter ćwiczenie"),
        *make_edge_case_rows(10),
    ]
    word_counts = Counter(
        word for _, text in rows for word in reference_letter_runs(text)
    )
    expected = {word: n for word, n in word_counts.items() if len(word) >= 6}
    assert (
        expected.items()
        >= {
            "Écoles": 1,
            "Écoles×": 1,
            "shorter": 2,
            "wiczenie": 1,
            "x" * 300_000: 1,
        }.items()
    )
    assert (
        collect_as_dict(
            build_vocabulary(extract_words(frame(spark, rows)), least_count=1),
            "word",
            "n",
        )
        == expected
    )
    frequent_words = build_vocabulary(extract_words(frame(spark, rows)))
    assert collect_as_dict(frequent_words, "word", "n") == {
        word: n for word, n in expected.items() if n >= 5
    }


def test_empty_input_returns_no_variants(spark):
    assert (
        group_variants(build_vocabulary(extract_words(frame(spark, [])))).collect()
        == []
    )


def test_rejects_dominance_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(make_word_counts_df(spark, []), dominance=1)
