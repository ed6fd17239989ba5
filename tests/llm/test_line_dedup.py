from __future__ import annotations

import random

import pytest

from hiremart.llm import line_dedup, queries, spreading
from hiremart.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    apply_random_edits,
    frame,
    make_edge_case_rows,
    one_per_id,
    generate_words,
    read_table_rows,
    words_of,
)


def brute_force_line_dedup(
    texts: dict[int, str | None], percent: int = 80
) -> list[tuple]:
    seen_word_sets: set[frozenset[str]] = set()

    def is_near_duplicate(line: str) -> bool:
        words = frozenset(words_of(line, lower=True))
        sizes = (
            (len(words & other), len(words) + len(other)) for other in seen_word_sets
        )
        has_match = bool(words) and any(
            100 * overlap >= percent * (total_size - overlap)
            for overlap, total_size in sizes
        )
        seen_word_sets.add(words)
        return has_match

    results = []
    for doc_id, text in texts.items():
        lines = [] if text is None else text.split("\n")
        removed_indices = [i for i, line in enumerate(lines) if is_near_duplicate(line)]
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append(
            (doc_id, text and deduplicated_text, len(lines), removed_indices)
        )
    return results


def documents() -> list[tuple]:
    """Build documents from near-duplicate lines of varying lengths and many short lines with a small vocabulary."""
    rng = random.Random(8)
    lines = ["", " ", "Same WORDS", "words same same"] * 3 + [
        " ".join(generate_words(rng, 6, 12)) for _ in range(150)
    ]
    for length, num_copies in ((3, 10), (10, 60), (25, 300), (150, 40), (1500, 8)):
        base_words = generate_words(rng, length)
        lines += [
            " ".join(
                apply_random_edits(rng, base_words, rng.randint(0, 1 + length // 6))
            )
            for _ in range(num_copies)
        ]
    rng.shuffle(lines)
    return [
        *((i - 50, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)),
        *make_edge_case_rows(2**40),
    ]


@pytest.mark.parametrize(("percent", "block"), [(80, 2048), (80, 16), (50, 64)])
def test_dedup_lines_matches_brute_force(spark, monkeypatch, percent, block):
    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", block)
    monkeypatch.setattr(spreading, "MOST_BROADCAST_BYTES", block)
    result_df = dedup_lines(frame(spark, documents()), percent)
    assert_same_rows(
        result_df.collect(), brute_force_line_dedup(one_per_id(documents()), percent)
    )


def test_drops_duplicates_of_removed_lines_and_documents_left_empty(spark):
    docs = frame(
        spark,
        [
            (1, "a b c d\nx"),
            (2, "a b c d e\n\nX"),
            (3, "a b c\na b c d e f"),
            (4, " "),
            (5, None),
        ],
    )
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(1, "a b c d\nx", 9), (3, "a b c", 5), (4, " ", 1), (5, None, None)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_chars") == expected


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(frame(spark, [])).collect() == []


def test_deduplicated_lines_query_matches_brute_force(spark, sample_folder):
    expected = brute_force_line_dedup(
        one_per_id(read_table_rows(sample_folder, "documents"))
    )
    result_df = queries.deduplicated_lines(spark, sample_folder)
    assert_same_rows(result_df.collect(), [(*row[:3], len(row[3])) for row in expected])
