"""Tests for rule-based quality filtering. The low-quality texts are synthetic."""

from __future__ import annotations

import math
import random
import string
from collections import Counter
from itertools import accumulate

import pytest

from hiremart.llm import queries
from hiremart.llm.binomial import clopper_pearson_upper_bound
from hiremart.llm.quality import (
    GRID_STEPS,
    THRESHOLD_LEVELS,
    assess_quality,
    calibrate,
    drop_low_quality,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    frame,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    words_of,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int, good string"


def brute_force_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    """Return documents and quality labels.

    Every fifth text is pipe-delimited and, except in `tables`, labelled low quality. `rare` has very few labels.
    """
    rng, docs, labels = random.Random(6), [], []
    for lang, count in (("en", 900), (None, 300), ("tables", 200), ("rare", 20)):
        for i in range(count):
            has_pipes = i % 5 == 0
            docs.append(
                (
                    len(docs),
                    (" | " if has_pipes else " ").join(generate_words(rng, 80)),
                    lang,
                )
            )
            labels.append(
                (docs[-1][0], int(not has_pipes or lang == "tables"), "extra")
            )
    return docs, [*labels, (1, 0, None), (2, None, None), (None, 1, None), labels[3]]


@pytest.fixture(scope="module")
def calibration(spark):
    docs, labels = make_labelled_corpus()
    return calibrate(
        frame(spark, docs + make_edge_case_rows(2**40)),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize(("events", "trials"), [(0, 59), (3, 100), (40, 500), (9, 10)])
def test_clopper_pearson_bound_is_exact(events, trials):
    rate = clopper_pearson_upper_bound(events, trials, 0.05)
    cdf = sum(
        math.comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(events + 1)
    )
    assert cdf == pytest.approx(0.05)


def test_clopper_pearson_bound_handles_extreme_inputs():
    assert (
        clopper_pearson_upper_bound(0, 0, 0.05)
        == clopper_pearson_upper_bound(7, 7, 0.05)
        == 1
    )
    assert clopper_pearson_upper_bound(10**7, 10**9, 0.05) == pytest.approx(
        0.01 + 1.645 * math.sqrt(0.0099 / 10**9), abs=1e-8
    )


def test_only_strata_within_bonferroni_corrected_bound_get_cutoffs(calibration):
    strata = collect_by_id(calibration.strata, "stratum")
    assert {"en", None} <= strata.keys() and "rare" not in strata
    for row in strata.values():
        assert row.risk_bound == pytest.approx(
            clopper_pearson_upper_bound(row.good_rejected, row.good, 0.05 / 4)
        )
        assert row.risk_bound <= 0.05


def brute_force_grid_steps(text: str) -> dict[str, int]:
    _, n_words, n_chars, n_symbols, repeated_lines, repeated_words, _ = (
        brute_force_base_metrics(None, text)
    )
    char_classes = {
        "punctuation": string.punctuation,
        "capitals": string.ascii_uppercase,
        "digits": string.digits,
    }
    counts = {name: sum(map(text.count, chars)) for name, chars in char_classes.items()}
    counts |= {
        "symbols": n_symbols,
        "short_words": n_words,
        "long_words": n_chars - n_words,
    }
    ratios = {name: count / n_chars for name, count in counts.items()}
    ratios |= {
        "repeated_lines": repeated_lines / len(text.splitlines()),
        "repeated_words": repeated_words / n_words,
    }
    return {name: math.ceil(ratio * GRID_STEPS) for name, ratio in ratios.items()}


def test_cutoffs_and_threshold_levels_match_reference(spark, calibration):
    docs, labels = make_labelled_corpus()
    holdout_ids = {
        doc_id
        for (doc_id,) in spark.range(len(docs))
        .where("pmod(xxhash64(id), 100) < 70")
        .collect()
    }
    train = []
    holdout = {lang: [] for _, _, lang in docs}
    for (doc_id, text, lang), (_, good, _) in zip(docs, labels):
        if doc_id != 1 and not brute_force_base_metrics(doc_id, text)[-1]:
            (holdout[lang] if doc_id in holdout_ids else train).append(
                (brute_force_grid_steps(text), good)
            )

    def find_best_cutoff(signal: str, penalty: int) -> int:
        counts = Counter((steps[signal], good) for steps, good in train).items()
        gains = [
            sum(
                n * (-penalty if good else 1)
                for (step, good), n in counts
                if step > cutoff
            )
            for cutoff in range(GRID_STEPS + 1)
        ]
        best = [cutoff for cutoff, gain in enumerate(gains) if 0 < gain == max(gains)]
        return best[len(best) // 2] if best else GRID_STEPS

    cutoffs = {
        name: [
            *accumulate(
                (find_best_cutoff(name, penalty) for penalty in THRESHOLD_LEVELS), min
            )
        ]
        for name in train[0][0]
    }
    assert calibration.cutoffs == cutoffs
    errors = {lang: [] for lang in holdout}
    for lang, rows in holdout.items():
        for level in range(len(THRESHOLD_LEVELS)):
            outcomes = Counter(
                (good, any(steps[name] > cutoffs[name][level] for name in steps))
                for steps, good in rows
            )
            if (
                clopper_pearson_upper_bound(
                    outcomes[1, True],
                    outcomes[1, True] + outcomes[1, False],
                    0.05 / len(holdout),
                )
                > 0.05
            ):
                break
            errors[lang].append(outcomes[1, True] + outcomes[0, False])
    levels = {
        lang: error_counts.index(min(error_counts))
        for lang, error_counts in errors.items()
        if error_counts
    }
    assert {row.stratum: row.rung for row in calibration.strata.collect()} == levels


def test_drops_low_quality_only_where_false_rejection_rate_is_bounded(
    spark, calibration
):
    rows, _ = make_labelled_corpus()
    docs = frame(spark, rows)
    filtered_df = drop_low_quality(docs, calibration)
    assert filtered_df.dtypes == docs.dtypes
    outcomes = Counter((row.lang, "|" in row.text) for row in filtered_df.collect())
    assert [outcomes[lang, True] for lang in ("en", None, "tables", "rare")] == [
        0,
        0,
        40,
        4,
    ]
    assert outcomes["en", False] >= 0.95 * 720 and outcomes[None, False] >= 0.95 * 240


def test_computes_base_metrics_for_every_row(spark, calibration):
    distinct_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        distinct_words,
        distinct_words[:49],
        distinct_words + ["a"] * 50,
        distinct_words + ["a"] * 51,
    ]
    rows = [
        *enumerate(map(" ".join, boundary_cases)),
        (4, "a b\n\n \na b\na b \n<é>\n \na b"),
        *make_edge_case_rows(100),
    ]
    result_df = assess_quality(frame(spark, rows), calibration)
    assert_same_rows(
        result_df.select(*BASE_COLUMNS).collect(),
        (brute_force_base_metrics(*row) for row in rows),
    )
    assert [
        row.base_failed for row in sorted(result_df.where("doc_id < 4").collect())
    ] == [False, True, False, True]
    assert result_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_applies_only_base_rules_without_labels(spark):
    calibration = calibrate(frame(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert assess_quality(frame(spark, []), calibration).collect() == []
    assert (
        drop_low_quality(
            frame(spark, [*make_labelled_corpus()[0][:10], (99, "short")]), calibration
        ).count()
        == 10
    )


def test_query_matches_reference_metrics_and_labels(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.1"
    results = collect_by_id(queries.quality_verdicts(spark, dataset_dir))
    assert all(
        results[row[0]][:7] == brute_force_base_metrics(*row[:2])
        for row in read_table_rows(dataset_dir, "documents")
    )
    labels = read_table_rows(dataset_dir, "labels")
    outcomes = Counter(
        (good, results[doc_id].kept)
        for doc_id, good, _ in labels
        if not results[doc_id].base_failed
    )
    assert (
        outcomes[1, False] < 0.05 * outcomes[1, True]
        and outcomes[0, True] < 0.5 * outcomes[0, False]
    )
