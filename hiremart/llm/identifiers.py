"""Detect identifiers in a single text: both format-validated matches and unverified candidates."""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
MIN_DIGITS = 5

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_CARD_LENGTHS = range(16, 20)
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A candidate is a sequence of digit groups, or a single token containing a digit or an at sign.
_DIGIT_GROUP = r"(?:\([0-9]++\)|[0-9]++)"
_CANDIDATE_RE = re.compile(
    rf"(?<![\w.%+@-])(?:\+?{_DIGIT_GROUP}(?:[ .-]{_DIGIT_GROUP})++|(?:[^\W0-9]|[.%+-])*+[0-9@])[\w.%+@-]*+"
)
# A context word is a run of letters or digits plus trailing punctuation, or punctuation alone. Two are read from each
# side of a mention on the same line; the left context is matched against the reversed text.
_ALPHANUMERIC = r"(?:[^\W0-9]++|[0-9]++)?"
_MARKS = r"[^\w\s]*+"
_BLANKS = r"[^\S\n]*+"
_TWO_WORDS_RE = re.compile(f"{_BLANKS}({_ALPHANUMERIC}{_MARKS})" * 2)
_TWO_WORDS_REVERSED_RE = re.compile(f"{_BLANKS}({_MARKS}{_ALPHANUMERIC})" * 2)


class Mention(NamedTuple):
    """A span in code points. `kind` is set only if the span passes format validation."""

    start: int
    end: int
    kind: str | None


def find_seed_mentions(text: str) -> list[Mention]:
    """Find valid emails, IPv4 addresses, card numbers and international phone numbers, ordered by kind and start.

    Matches of each kind are leftmost and non-overlapping. If a match fails validation, its substrings are not retried.
    """
    seeds = [Mention(*span, "email") for span in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        seeds += [
            Mention(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return seeds


def mentions(text: str, least_digits: int = MIN_DIGITS) -> list[Mention]:
    """Return the seed mentions, plus candidates not covered by a seed that have enough digits or an inner at sign."""
    seeds = sorted(find_seed_mentions(text))
    starts = [seed.start for seed in seeds]
    max_ends = [0, *accumulate((seed.end for seed in seeds), max)]
    candidates = []
    for match in _CANDIDATE_RE.finditer(text):
        value = match[0].rstrip(".%+@-_")
        start = match.start()
        end = match.start() + len(value)
        if (
            "@" in value[1:] or len(_extract_digits(value)) >= least_digits
        ) and end > max_ends[bisect_right(starts, start)]:
            candidates.append(Mention(start, end, None))
    return seeds + candidates


def is_look_alike(value: str) -> bool:
    """Return whether a value is formatted like a card number or an IP address but fails validation."""
    if _IP_RE.fullmatch(value):
        return not _is_ip(value)
    return (
        bool(_CARD_RE.fullmatch(value))
        and len(_extract_digits(value)) in _CARD_LENGTHS
        and not _is_card(value)
    )


def patterns(text: str, spans: Iterable[Mention]) -> Iterator[list[str]]:
    """Yield each mention's lexical patterns: its word shape and context templates of whole words on the same line."""
    reversed_text = text[::-1]
    for start, end, _ in spans:
        value, right = text[start:end], _normalize_context(
            _TWO_WORDS_RE.match(text, end).groups()
        )
        left = _normalize_context(
            word[::-1]
            for word in _TWO_WORDS_REVERSED_RE.match(
                reversed_text, len(text) - start
            ).group(2, 1)
        )
        placeholder = (
            "<address>"
            if "@" in value
            else "<code>" if any(map(str.isalpha, value)) else "<number>"
        )
        shape = re.sub(r"[^\W0-9]+", "a", re.sub("[0-9]", "9", value))
        context_patterns = [
            " ".join([*left[len(left) - n_before :], placeholder, *right[:n_after]])
            for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
            if n_before <= len(left) and n_after <= len(right)
        ]
        yield [f"[{shape}]", *context_patterns]


def _normalize_context(words: Iterable[str]) -> list[str]:
    return [re.sub("[0-9]", "9", word.lower()) for word in words if word]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by extending each domain leftward. Unlike searching for the local part, this is linear time."""
    min_start = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, min_start


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return len(digits) in _CARD_LENGTHS and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15
