"""Tests for PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremart.llm import queries
from hiremart.llm.identifiers import mentions, patterns, find_seed_mentions
from hiremart.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.samples import (
    collect_by_id,
    frame,
    make_edge_case_rows,
    one_per_id,
    read_table_rows,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text: str) -> list[tuple[int, int, str]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(character) for character in value if character.isdigit()][::-1]
        if kind == "card":
            luhn = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return (
            max(map(int, value.split("."))) <= 255
            if kind == "ip"
            else kind == "email" or 8 <= len(digits) <= 15
        )

    candidates = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (*match.span(), kind) for kind, match in candidates if is_valid(kind, match[0])
    ]


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-_+ (é07",
                "b.c",
                "@x.y",
                "25",
                "256",
                "1.2.3",
                "4111 1111",
                "1111-1111",
                "+1",
            ]
        )
    )
)
def test_seed_mentions_match_reference(parts):
    assert find_seed_mentions("".join(parts)) == reference_pii_spans("".join(parts))


@pytest.mark.parametrize("unit", ["a", "7", "1 ", "1.", "a@", "+1", "(1)", "a.b@c"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert len(mentions(unit * 100_000 + "@")) <= 100_000


def test_context_uses_whole_words_of_any_length_from_same_line():
    long_word = "Kontaktaufnahme" * 9
    number_list = "55501," * 50_000
    text = f"above\n{long_word}: 555-0100 ext.\nbelow"
    assert list(patterns(text, mentions(text))) == [
        [
            "[999-9999]",
            f"{long_word.lower()}: <number>",
            f"{long_word.lower()}: <number> ext.",
        ]
    ]
    assert (
        max(
            len(pattern)
            for matched in patterns(number_list, mentions(number_list))
            for pattern in matched
        )
        < 30
    )


def test_minimum_identifier_digits_is_configurable():
    assert mentions("room 4711") == [] and mentions("room 4711", least_digits=4) == [
        (5, 9, None)
    ]


def reference_phone_bootstrap(
    texts: list[str], config: BootstrapConfig
) -> list[dict[str, float]]:
    """Return confidence scores for the seeds, then for each pass's new values. Assumes all seeds are phone numbers."""
    values_by_pattern, passes = defaultdict(set), [{}]
    for text in texts:
        passes[0].update(
            {text[start:end]: 1.0 for start, end, _ in find_seed_mentions(text)}
        )
        for (start, end, _), matched_patterns in zip(
            mentions(text), patterns(text, mentions(text))
        ):
            for pattern in matched_patterns:
                values_by_pattern[pattern].add(text[start:end])
    confidence_by_value: dict[str, float] = {}
    while passes[-1]:
        confidence_by_value |= passes[-1]
        error_probs = defaultdict(list)
        for values in values_by_pattern.values():
            known_scores = [
                confidence_by_value[value]
                for value in values & confidence_by_value.keys()
            ]
            pattern_confidence = sum(known_scores) / (len(values) + config.doubt)
            if (
                len(known_scores) >= config.least_support
                and pattern_confidence >= config.least_confidence
            ):
                for value in values - confidence_by_value.keys():
                    error_probs[value].append(1 - pattern_confidence)
        passes.append(
            {value: 1 - math.prod(probs) for value, probs in error_probs.items()}
        )
    return passes[:-1]


def test_bootstrap_runs_until_convergence(spark):
    formats = ["+44 20 7946 {:04}", "555-{:04}", "66.{:04}", "7{:05}", "8-8-{:04}"]
    numbers = [
        [fmt.format(n) for n in range(size)]
        for fmt, size in zip(formats, (100, 50, 25, 12, 5))
    ]
    templates = (
        "please call {} right now",
        "just dial {} at once",
        "do ring {} by noon",
        "or text {} any time",
    )
    texts = [
        template.format(value)
        for i, template in enumerate(templates)
        for value in numbers[i] + numbers[i + 1]
    ]
    passes = reference_phone_bootstrap(texts, BootstrapConfig())
    assert list(map(sorted, passes)) == numbers
    results = collect_by_id(find_personal_data(frame(spark, enumerate(texts))))
    actual = {
        texts[doc_id][span.start : span.end]: span.confidence
        for doc_id in results
        for span in results[doc_id].spans
    }
    assert actual == pytest.approx(
        {value: score for discovered in passes for value, score in discovered.items()}
    )


def make_contact_page_rows() -> list[tuple]:
    """Build rows where local numbers share one context with international numbers and another with a short number."""
    texts = [f"please call +44 20 7946 0{number:03} today" for number in range(60)]
    texts += [f"please call 555-01{number:02} today" for number in range(14)]
    texts += [f"helpdesk line 555-01{number:02}" for number in range(14)]
    texts += [f"order 9{number:05} shipped" for number in range(20)] + [
        "order +44 20 7946 0999 shipped"
    ] * 50
    cases = [
        "helpdesk line 88012",
        "🚂 mail Ann@Example.org from 10.0.0.1",
        "badge ZX-90210",
        "clean words only",
    ]
    cases.append("please call 4111111111111112 today, or please call 10.0.0.256 today")
    return [*enumerate(cases), *enumerate(texts, 100), *make_edge_case_rows(2**40)]


@pytest.fixture(scope="module")
def found(spark):
    known_identifiers = spark.createDataFrame(
        [("zx-90210", "badge"), (None, "badge")], "value string, kind string"
    )
    return collect_by_id(
        find_personal_data(frame(spark, make_contact_page_rows()), known_identifiers)
    )


def test_span_offsets_are_in_code_points(found):
    assert list(map(tuple, found[1].spans)) == [
        (7, 22, "email", 1.0, True),
        (28, 36, "ip", 1.0, True),
    ]


def test_high_confidence_patterns_discover_unseen_identifiers(found):
    for doc_id in (0, 160, 187):
        assert [(span.kind, span.well_formed) for span in found[doc_id].spans] == [
            ("phone", False)
        ]


def test_transitive_discovery_requires_second_pass(spark):
    results = collect_by_id(
        find_personal_data(
            frame(spark, make_contact_page_rows()), rules=BootstrapConfig(passes=1)
        )
    )
    assert results[160].spans and not results[0].spans


def test_duplicate_seeds_do_not_inflate_pattern_confidence(found):
    assert not any(found[doc_id].spans for doc_id in range(188, 208))


def test_numbers_failing_validation_are_not_flagged(found):
    assert found[4].spans == []


def test_known_identifiers_are_flagged(found):
    assert [span[:3] for span in found[2].spans] == [(6, 14, "badge")]


def test_clean_and_edge_case_rows_have_no_spans(found):
    assert found.keys() == one_per_id(make_contact_page_rows()).keys()
    assert all(
        found[doc_id].spans == []
        for doc_id in (3, *one_per_id(make_edge_case_rows(2**40)))
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(frame(spark, [])).collect() == []


def test_query_returns_all_well_formed_spans(spark, data_dir):
    results = collect_by_id(queries.personal_data(spark, f"{data_dir}/sf0.01"))
    for doc_id, text in one_per_id(
        read_table_rows(f"{data_dir}/sf0.01", "documents")
    ).items():
        spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in reference_pii_spans(text or "")
        ]
        counts = [sum(span.startswith(kind) for span in spans) for kind in PII_PATTERNS]
        assert results[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span for span in results[doc_id].spans.split(",") if span in spans
        ] == spans
