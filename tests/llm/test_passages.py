from __future__ import annotations

import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hiremart.llm import passage_search, passage_seeds, passage_sieve, queries
from hiremart.llm.alignment import FlankedSpans, PassageRules, find_best_passages
from hiremart.llm.chaining import (
    GAP_COST,
    Match,
    build_chains,
    find_minimal_cover,
    edit_distance,
)
from hiremart.llm.passage_seeds import SeedSpan, find_islands
from hiremart.llm.passages import remove_repeated_passages
from tests.comparison import get_plan_metrics
from tests.llm.samples import (
    collect_by_id,
    apply_random_edits,
    frame,
    make_edge_case_rows,
    one_per_id,
    generate_words,
    read_table_rows,
    words_of,
)

POSITIONS = st.tuples(st.integers(0, 60), st.integers(0, 60), st.integers(1, 8))
MATCHES = st.lists(
    POSITIONS.map(lambda pos: Match(pos[0], pos[0] + pos[2], pos[1], pos[1] + pos[2])),
    max_size=8,
    unique=True,
)


def levenshtein(words: list, other_words: list) -> int:
    row = list(range(len(other_words) + 1))
    for word in words:
        prev_row, row = row, [row[0] + 1]
        for column, other_word in enumerate(other_words):
            row.append(
                min(
                    prev_row[column] + (word != other_word),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def covered(matches) -> set[int]:
    return {position for match in matches for position in range(match.start, match.end)}


def assert_sound_and_complete(
    results: dict, texts: dict[int, str | None], least_words: int = 50
) -> None:
    """Assert that passages cover all exact repeats, are within the edit threshold, and are exactly the text removed."""
    words_by_id = {doc_id: words_of(text, lower=True) for doc_id, text in texts.items()}
    first_doc_by_hash: dict[int, int] = {}
    assert results.keys() == texts.keys()
    for doc_id, words in words_by_id.items():
        row = results[doc_id]
        removed = covered(row.passages)
        for start in range(len(words) - least_words + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + least_words])), doc_id
                )
                != doc_id
            ):
                assert removed.issuperset(range(start, start + least_words))
        for passage in row.passages:
            copy = words[passage.start : passage.end]
            source = words_by_id[passage.source_id][passage[3] : passage[4]]
            assert passage.source_id < doc_id and len(copy) >= least_words
            assert (
                edit_distance(copy, source)
                <= passage.edits
                <= 0.2 * max(len(copy), len(source))
            )
        assert words_of(row.text) == [
            word for i, word in enumerate(words_of(texts[doc_id])) if i not in removed
        ]
        assert (row.n_words, row.removed_words) == (len(words), len(removed))
        assert removed or row.text == (texts[doc_id] or "")


@given(st.lists(st.integers(0, 2)), st.lists(st.integers(0, 2)))
def test_edit_distance_matches_reference_levenshtein(words, other_words):
    assert edit_distance(words, other_words) == levenshtein(words, other_words)


@given(MATCHES)
def test_chains_partition_anchors_and_first_chain_is_optimal(anchors):
    def score(chain) -> float:
        gaps = [
            gap
            for a, b in pairwise(chain)
            for gap in (b.start - a.end, b.source_start - a.source_end)
        ]
        return (
            sum(match.span() for match in chain) - GAP_COST * sum(gaps)
            if min(gaps, default=0) >= 0
            else -1
        )

    chains = list(build_chains(anchors, longest_gap=100))
    subsets = (
        subset
        for size in range(len(anchors) + 1)
        for subset in combinations(sorted(anchors), size)
    )
    assert sorted(match for chain in chains for match in chain) == sorted(anchors)
    assert score(chains[0] if chains else []) == pytest.approx(max(map(score, subsets)))


@given(MATCHES)
def test_minimal_cover_preserves_coverage(matches):
    assert covered(find_minimal_cover(matches)) == covered(matches)


def make_repeated_passage_rows() -> list[tuple]:
    rng = random.Random(10)

    def random_words(length: int) -> list[str]:
        return [f"w{rng.randrange(10**12)}" for _ in range(length)]

    passage = random_words(150)
    short_passage = random_words(50)
    edited = [
        f"changed{i}" if i % 25 == 12 else word
        for i, word in enumerate(passage)
        if i != 100
    ]
    texts = [
        short_passage[:47],
        short_passage[3:],
        random_words(30) + passage + random_words(20) + short_passage,
        random_words(10) + [word.upper() for word in passage] + random_words(10),
        random_words(7) + edited[:60] + random_words(3) + edited[60:] + random_words(9),
        random_words(5) + passage[:49] + random_words(60),
        random_words(5) + short_passage + random_words(5),
        random_words(60) * 3,
        ["ha"] * 70,
        ["ha"] * 900,
        *(random_words(rng.randint(0, 20)) + passage[40:110] for _ in range(300)),
    ]
    return [
        *enumerate(map(" ".join, texts)),
        *make_edge_case_rows(2**40),
        (2**41, make_edge_case_rows(2**40)[4][1]),
    ]


@pytest.fixture(scope="module")
def found(spark):
    return collect_by_id(
        remove_repeated_passages(frame(spark, make_repeated_passage_rows()))
    )


def test_sound_and_complete_on_synthetic_and_edge_case_rows(found):
    assert_sound_and_complete(found, one_per_id(make_repeated_passage_rows()))


def test_detects_full_span_of_edited_copy(found):
    assert list(map(tuple, found[3].passages)) == [(10, 160, 2, 30, 180, 0)]
    assert list(map(tuple, found[4].passages)) == [(7, 159, 2, 30, 180, 10)]


def test_keeps_first_occurrences_short_repeats_and_intra_document_repeats(found):
    assert [found[doc_id].removed_words for doc_id in (0, 1, 2, 5, 7, 8)] == [0] * 6


def test_detects_passage_when_fragments_appear_in_earlier_documents(found):
    assert list(map(tuple, found[6].passages)) == [(5, 55, 2, 200, 250, 0)]


def brute_force_anchored_words(
    source: list, words: list, least_words: int = 50, width: int = 4
) -> set[int]:
    """Return the word positions of exact-match runs in any qualifying alignment, using full edit-distance tables."""

    def find_extensions(flank: list, source_flank: list) -> np.ndarray:
        extensions = [(0, 0, 0)]
        row = list(range(len(source_flank) + 1))
        for length, word in enumerate(flank, 1):
            prev_row, row = row, [length]
            for column, source_word in enumerate(source_flank):
                row.append(
                    min(
                        prev_row[column] + (word != source_word),
                        prev_row[column + 1] + 1,
                        row[-1] + 1,
                    )
                )
                if word == source_word:
                    extensions.append((length, column + 1, row[-1]))
        return np.array(extensions)

    anchored: set[int] = set()
    for start, source_start in product(
        range(len(words) - width + 1), range(len(source) - width + 1)
    ):
        if words[start : start + width] == source[source_start : source_start + width]:
            left = find_extensions(words[:start][::-1], source[:source_start][::-1])
            right = find_extensions(
                words[start + width :], source[source_start + width :]
            )
            length, source_length, edits = (left[:, None] + right + (width, width, 0)).T
            if (
                (length >= least_words)
                & (5 * edits <= np.maximum(length, source_length))
            ).any():
                anchored.update(range(start, start + width))
    return anchored


@given(
    st.lists(st.integers(2, 4), min_size=6, max_size=14),
    st.lists(st.integers(2, 4), min_size=6, max_size=14),
)
def test_passage_anchors_match_brute_force(words, source):
    start_pairs = product(range(len(words) - 1), range(len(source) - 1))
    seeds = [(i, j) for i, j in start_pairs if words[i : i + 2] == source[j : j + 2]]
    sides = zip((words, source), np.array(seeds, int).reshape(-1, 2).T)
    spans, source_spans = (
        FlankedSpans(np.array(tokens), starts, starts + 2, 0, len(tokens))
        for tokens, starts in sides
    )
    matched, passages = (
        find_best_passages(spans, source_spans, PassageRules(6, seed_words=2))
        if seeds
        else ([], [])
    )
    assert {
        i + offset for i in spans.starts[matched] for offset in (0, 1)
    } == brute_force_anchored_words(source, words, 6, 2)
    for start, end, source_start, source_end, edits in passages:
        assert levenshtein(words[start:end], source[source_start:source_end]) <= edits


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 80), st.integers(1, 9)), max_size=12
    )
)
def test_islands_transitively_merge_spans_of_same_or_earlier_origin(span_specs):
    spans = [
        SeedSpan(origin, start, start + length, length)
        for origin, start, length in span_specs
    ]
    expected = set()
    for origin, start, end, _ in spans:
        for _ in spans:
            nearby = [
                span
                for span in spans
                if span.origin <= origin
                and span.start <= end + 5
                and start <= span.end + 5
            ]
            start, end = min(span.start for span in nearby), max(
                span.end for span in nearby
            )
        expected.add((origin, start, end, sum(span.seeds for span in nearby)))
    assert sorted(find_islands(spans, longest_gap=5)) == sorted(expected)


def test_keeps_original_text_after_long_copy_and_aligns_very_long_copy(spark):
    # The copies are synthetic and intentionally corrupted.
    rng = random.Random(14)
    footer = "all rights are reserved".split()
    copied = [f"c{i}" for i in range(1000)]
    long_doc = generate_words(rng, 100_000)
    unique_words = [[f"{prefix}{i}" for i in range(200)] for prefix in "ab"]
    texts = [
        *(copied + words + footer for words in unique_words),
        long_doc,
        apply_random_edits(rng, long_doc, 8000),
    ]
    results = collect_by_id(
        remove_repeated_passages(frame(spark, enumerate(map(" ".join, texts))))
    )
    assert words_of(results[1].text) == unique_words[1] + footer
    assert (
        results[3].removed_words > 0.999 * len(texts[3])
        and results[2].removed_words == 0
    )


def test_finds_source_among_documents_sharing_boilerplate(spark, monkeypatch):
    # The copies are synthetic and intentionally corrupted.
    monkeypatch.setattr(passage_search, "WORDS_PER_TILE", 15_000)
    monkeypatch.setattr(passage_seeds, "BYTES_PER_BUCKET", 40_000)
    boilerplate = [f"stock{i}" for i in range(18)]
    texts = [
        boilerplate + [f"w{doc_id}x{i}" for i in range(32)] for doc_id in range(900)
    ]
    for source in texts[100::100]:
        texts.append(
            [
                f"new{len(texts)}" if i >= 18 and i % 4 == 2 else word
                for i, word in enumerate(source)
            ]
        )
    results = collect_by_id(
        remove_repeated_passages(
            frame(spark, enumerate(map(" ".join, texts))).repartition(5)
        )
    )
    assert {
        doc_id: list(map(tuple, row.passages))
        for doc_id, row in results.items()
        if row.passages
    } == {899 + i: [(0, 50, 100 * i, 0, 50, 8)] for i in range(1, 9)}


def test_detects_all_copies_with_up_to_20_percent_edits(spark):
    # The copies are synthetic and intentionally corrupted.
    rng, pairs = random.Random(12), []
    for length, step in ((60, 8), (203, 6), (54, 5), (299, 5)):
        source = generate_words(rng, length)
        pairs.append(
            (
                source,
                [
                    f"changed{i}" if (i + 1) % step == 0 else word
                    for i, word in enumerate(source)
                ],
            )
        )
    for length, percent, _ in product((50, 55, 60, 90), (5, 10, 15, 20, 25), range(6)):
        source = generate_words(rng, length)
        copy = apply_random_edits(rng, source, length * percent // 100)
        pairs.append(
            tuple(
                generate_words(rng, 8) + words + generate_words(rng, 8)
                for words in (source, copy)
            )
        )
    rows = list(enumerate(" ".join(words) for pair in pairs for words in pair))
    results = collect_by_id(remove_repeated_passages(frame(spark, rows)))
    assert_sound_and_complete(results, dict(rows))
    expected = {
        2 * i + 1: positions
        for i, pair in enumerate(pairs)
        if (positions := brute_force_anchored_words(*pair))
    }
    recalled = sum(
        positions <= covered(results[doc_id].passages)
        for doc_id, positions in expected.items()
    )
    assert recalled == len(expected) > 80
    assert [results[doc_id].text for doc_id in (1, 3, 5, 7)] == [""] * 4


def test_detects_edited_copy_when_fragments_appear_in_earlier_documents(spark):
    # The copies are synthetic and intentionally corrupted.
    short, long = (
        [f"{prefix}{i}" for i in range(length)]
        for prefix, length in (("s", 50), ("l", 90))
    )
    texts = [short[:47], short[3:], short, [*short[:25], "changed", *short[26:]]]
    texts += [
        long[:60],
        long[55:],
        long,
        [*long[:60], "changed", *long[61:]],
        *[long[:60]] * 70,
    ]
    results = collect_by_id(
        remove_repeated_passages(frame(spark, enumerate(map(" ".join, texts))))
    )
    assert list(map(tuple, results[3].passages)) == [(0, 50, 2, 0, 50, 1)]
    assert list(map(tuple, results[7].passages)) == [(0, 90, 6, 0, 90, 1)]


def test_every_earlier_document_is_a_candidate_source(spark):
    rng = random.Random(13)
    phrases = [generate_words(rng, rng.randint(2, 7), vocabulary=40) for _ in range(12)]
    texts = [
        apply_random_edits(rng, sum(rng.choices(phrases, k=6), []), 2)
        for _ in range(40)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    results = collect_by_id(
        remove_repeated_passages(frame(spark, rows), PassageRules(17))
    )
    assert_sound_and_complete(results, dict(rows), least_words=17)
    for (_, source), (doc_id, words) in combinations(enumerate(texts), 2):
        assert brute_force_anchored_words(source, words, least_words=17) <= covered(
            results[doc_id].passages
        )


def test_sound_and_complete_with_small_vocabulary(spark):
    rng = random.Random(11)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randint(0, 300), vocabulary=4)))
        for doc_id in range(60)
    ]
    result_df = remove_repeated_passages(
        frame(spark, rows), PassageRules(12, seed_words=4, longest_gap=8)
    )
    assert_sound_and_complete(collect_by_id(result_df), dict(rows), least_words=12)


def test_empty_input_returns_no_passages(spark):
    assert remove_repeated_passages(frame(spark, [])).collect() == []


def test_query_is_sound_and_complete(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    results = collect_by_id(queries.repeated_passages(spark, dataset_dir))
    assert_sound_and_complete(
        results, one_per_id(read_table_rows(dataset_dir, "documents"))
    )


@pytest.mark.parametrize("corpora_per_turn", [100, 1], ids=["at_once", "in_turns"])
def test_excerpts_sharing_only_boilerplate_are_pruned_before_text_join(
    spark, monkeypatch, corpora_per_turn
):
    monkeypatch.setattr(passage_sieve, "LEAST_WORDS_PER_TURN", 1)
    monkeypatch.setattr(passage_sieve, "CORPORA_PER_TURN", corpora_per_turn)
    joined_doc_ids = []
    original_with_text = passage_search._with_text

    def with_text_spy(excerpts, *args):
        joined_doc_ids.append({row.doc_id for row in excerpts.collect()})
        return original_with_text(excerpts, *args)

    monkeypatch.setattr(passage_search, "_with_text", with_text_spy)
    texts = [
        [f"stock{doc_id % 2}x{i}" if i < 14 else f"w{doc_id}x{i}" for i in range(50)]
        for doc_id in range(300)
    ]
    # The copy is synthetic and intentionally corrupted.
    texts.append(
        [
            "changed" if i >= 14 and i % 4 == 2 else word
            for i, word in enumerate(texts[77])
        ]
    )
    results = collect_by_id(
        remove_repeated_passages(frame(spark, enumerate(map(" ".join, texts))))
    )
    assert [
        (doc_id, *passage)
        for doc_id, row in results.items()
        for passage in row.passages
    ] == [(300, 0, 50, 77, 0, 50, 9)]
    assert joined_doc_ids[-1] == {77, 300}


def test_documents_without_excerpts_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    corpus = spark.range(1000).selectExpr("id AS doc_id", "concat('a b ', id) AS text")
    excerpts = spark.range(5, 7).selectExpr(
        "id AS doc_id", "1L AS start", "3L AS `end`"
    )
    result_df = passage_search._with_text(excerpts, corpus)
    assert sorted(row.text for row in result_df.collect()) == ["b 5", "b 6"]
    assert max(get_plan_metrics(result_df, "Exchange", "shuffleRecordsWritten")) == 2
