from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from statistics import mean

import pytest

from hiremart.llm import queries
from hiremart.llm.language_model import END, START, score_ppm, score_unigrams, train_ppm
from tests.comparison import collect_as_dict
from tests.llm.samples import (
    collect_by_id,
    frame,
    make_edge_case_rows,
    one_per_id,
    generate_words,
    read_table_rows,
    words_of,
)


class ReferencePpm:
    """Reference implementation of PPM method C with exclusion, evaluated one symbol at a time."""

    def __init__(self, texts: Iterable[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for (context, symbol), count in Counter(
            step for text in texts for step in self.steps(text)
        ).items():
            for start in range(order + 1):
                self.followers[context[start:]][symbol] += count

    def steps(self, text: str | None) -> Iterator[tuple[bytes, int]]:
        data = (
            bytes([START] * self.order)
            + " ".join(words_of(text, lower=True)).encode()
            + bytes([END])
        )
        return (
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        )

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if symbol_counts := self.followers.get(context[start:]):
                total = len(symbol_counts) + sum(
                    count
                    for other, count in symbol_counts.items()
                    if other not in excluded
                )
                if symbol in symbol_counts:
                    return escape_prob * symbol_counts[symbol] / total
                escape_prob, excluded = (
                    escape_prob * len(symbol_counts) / total,
                    excluded | symbol_counts.keys(),
                )
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            count * math.log10(self.probability(*step))
            for step, count in Counter(self.steps(text)).items()
        )


def compute_unigram_scores(
    texts: dict[int, str | None], training_texts: Iterable[str | None]
) -> dict[int, tuple]:
    counts = Counter(
        token
        for text in training_texts
        for token in [*words_of(text, lower=True), None]
    )
    total, scores = counts.total(), {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in [*words_of(text, lower=True), None]]
        score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        scores[doc_id] = (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(score, rel=1e-9),
        )
    return scores


TRAINING_ROWS = [
    (doc_id, " ".join(generate_words(random.Random(doc_id), 50)))
    for doc_id in range(30)
] + [(30, None), (31, "A\tB ")]
SCORING_ROWS = [
    *TRAINING_ROWS[-5:],
    (40, " ".join(generate_words(random.Random(40), 200))),
    (41, "QZ#! unseen"),
    *make_edge_case_rows(2**40),
]


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra"], 2)
    for context in (b"ra", b"da", b"zz", bytes([START, START])):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "most_broadcast"), [(4, 2**19), (2, 20), (0, 0)])
def test_ppm_scores_match_reference(spark, order, most_broadcast):
    result_df = score_ppm(
        frame(spark, SCORING_ROWS),
        train_ppm(frame(spark, TRAINING_ROWS * 2), order),
        most_broadcast,
    )
    model = ReferencePpm(one_per_id(TRAINING_ROWS).values(), order)
    expected = {
        doc_id: model.score(text) for doc_id, text in one_per_id(SCORING_ROWS).items()
    }
    assert collect_as_dict(result_df, "doc_id", "score") == pytest.approx(
        expected, rel=1e-9
    )


def test_unigram_scores_match_reference(spark):
    actual = collect_by_id(
        score_unigrams(
            frame(spark, SCORING_ROWS), frame(spark, TRAINING_ROWS), most_broadcast=10
        )
    )
    expected = compute_unigram_scores(
        one_per_id(SCORING_ROWS), one_per_id(TRAINING_ROWS).values()
    )
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == expected


def test_handles_empty_inputs(spark):
    empty_df = frame(spark, [])
    docs = frame(spark, [(1, "ab")])
    untrained_model = train_ppm(empty_df, order=1)
    assert score_ppm(docs, untrained_model).first().bits_per_symbol == pytest.approx(8)
    assert score_ppm(empty_df, untrained_model).collect() == []
    assert score_unigrams(docs, empty_df).collect() == [(1, 2, 0, 0, 0.0)]


def test_language_model_query_trains_on_nine_folds_and_scores_all_documents(
    spark, data_dir
):
    dataset_dir = f"{data_dir}/sf0.01"
    actual = collect_by_id(queries.language_model_scores(spark, dataset_dir))
    texts = one_per_id(read_table_rows(dataset_dir, "documents"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    assert {doc_id for doc_id, row in actual.items() if row.held_out} == held_out_ids
    assert {
        doc_id: row[2:6] for doc_id, row in actual.items()
    } == compute_unigram_scores(texts, training_texts)

    model = ReferencePpm(training_texts, 4)
    assert all(
        actual[doc_id].score == pytest.approx(model.score(texts[doc_id]), rel=1e-9)
        for doc_id in held_out_ids
    )
    assert mean(actual[doc_id].bits_per_symbol for doc_id in held_out_ids) < 3
