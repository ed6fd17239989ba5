"""Passage matching criteria and an exact, vectorised seed-and-extend search for the best passage around each match."""

from __future__ import annotations

from dataclasses import dataclass
from math import inf
from typing import NamedTuple

import numpy as np

# Sentinel below any real alignment score that can still be doubled and packed above a 32-bit index without overflow.
_UNREACHABLE_SCORE = -(2**29)


@dataclass(frozen=True)
class PassageRules:
    """Matching thresholds: a passage has at least `least_words` words and `percent` similarity to its aligned source.

    Its first and last words match, and at most `longest_gap` consecutive words lie outside exact matches of
    `seed_words` words. At 80 percent every passage contains 4-word seeds; longer seeds are cheaper but miss dense edits.
    """

    least_words: int = 50
    percent: int = 80
    seed_words: int = 4
    longest_gap: int = 40

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The agreement must be above 0 and at most 100 percent.")
        if not 1 < self.seed_words <= self.least_words:
            raise ValueError(
                "A seed has at least two words, and no more than a passage."
            )

    @property
    def reach(self) -> int:
        """Maximum extension from an exact match, in words, so that a long match cannot absorb arbitrary unrelated text."""
        return self.least_words + self.longest_gap

    @property
    def source_reach(self) -> int:
        return self.reach * 100 // self.percent

    def fewest_shared(self, ngram_size: int) -> int:
        """Return the minimum number of shared n-grams in a passage; an edit breaks up to n (Jokinen and Ukkonen, 1991)."""
        return max(
            -(-self.least_words * self._unspoilt_percent(ngram_size) // 100)
            - (ngram_size - 1),
            1,
        )

    def longest_with(self, seed_count: int) -> float:
        """Return the maximum length of a passage or its source with `seed_count` seeds, by the same n-gram bound."""
        intact_percent = self._unspoilt_percent(self.seed_words)
        return (
            (seed_count + self.seed_words - 1) * 100 // intact_percent
            if intact_percent > 0
            else inf
        )

    def _unspoilt_percent(self, ngram_size: int) -> int:
        return 100 - ngram_size * (100 - self.percent)


class FlankedSpans(NamedTuple):
    """Spans of `words`, each of which can be extended left to its `floor` and right to its `ceiling`."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    floor: np.ndarray | int
    ceiling: np.ndarray | int

    def flanks(self, max_length: int, pad_value: int) -> np.ndarray:
        """Return a padded matrix with a column for each span's reversed left flank, then one for each right flank."""
        offsets = np.arange(max_length)[:, None]
        left = self.starts - 1 - offsets
        right = self.ends + offsets
        in_bounds = np.hstack((left >= self.floor, right < self.ceiling))
        flanks = np.where(
            in_bounds, self.words.take(np.hstack((left, right)), mode="clip"), pad_value
        )
        return flanks[: max(in_bounds.any(axis=1).sum(), 1)]


def find_best_passages(
    text: FlankedSpans, source: FlankedSpans, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the exact matches that extend to a passage, and the best passage for each.

    Passages are ranked by their margin over the similarity threshold. Each is a row of
    (start, end, source start, source end, edit distance).
    """
    num_matches = len(text.starts)
    max_edit_percent = 100 - rules.percent
    match_lengths = text.ends - text.starts
    flank_idx, length, source_length, edits = _align_prefixes(
        text.flanks(rules.reach, 0), source.flanks(rules.source_reach, 1)
    )

    # Similarity is relative to the longer side, so score each extension by both its text length and its source length.
    best_scores = np.full(
        (2, 2 * num_matches, rules.reach + 1), _UNREACHABLE_SCORE << 32
    )
    for side_scores, side_length in zip(best_scores, (length, source_length)):
        packed_scores = (
            max_edit_percent * side_length - 100 * edits
        ) << 32 | np.arange(len(flank_idx))
        np.maximum.at(
            side_scores.ravel(), flank_idx * (rules.reach + 1) + length, packed_scores
        )
    suffix_max = np.maximum.accumulate(best_scores[:, num_matches:, ::-1], axis=2)[
        :, :, ::-1
    ]
    min_right_length = np.maximum(
        rules.least_words - match_lengths[:, None] - np.arange(rules.reach + 1), 0
    )
    left_scores = np.hstack(best_scores[:, :num_matches])
    right_scores = np.hstack(
        np.take_along_axis(suffix_max, min_right_length[None], axis=2)
    )

    total_scores = (
        (left_scores >> 32)
        + (right_scores >> 32)
        + max_edit_percent * match_lengths[:, None]
    )
    match_idx = np.flatnonzero(total_scores.max(axis=1) >= 0)
    left_idx, right_idx = (
        scores[match_idx, total_scores[match_idx].argmax(axis=1)] & (2**32 - 1)
        for scores in (left_scores, right_scores)
    )
    text_bounds = (
        text.starts[match_idx] - length[left_idx],
        text.ends[match_idx] + length[right_idx],
    )
    source_bounds = (
        source.starts[match_idx] - source_length[left_idx],
        source.ends[match_idx] + source_length[right_idx],
    )
    return match_idx, np.column_stack(
        (*text_bounds, *source_bounds, edits[left_idx] + edits[right_idx])
    )


def _align_prefixes(
    words: np.ndarray, source_words: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the column, both lengths and the edit distance of each prefix pair that is empty or ends in the same word.

    The edit distance matrices of all column pairs are filled together, one antidiagonal at a time.
    """
    height = len(words) + 1
    width = len(source_words) + 1
    num_pairs = words.shape[1]
    is_mismatch = np.ones((height, width, num_pairs), bool)
    is_mismatch[0, 0] = False
    np.not_equal(words[:, None], source_words, out=is_mismatch[1:, 1:])
    edits = np.empty(is_mismatch.shape, np.min_scalar_type(height + width))
    edits[:, 0], edits[0] = np.arange(height)[:, None], np.arange(width)[:, None]
    cells = edits.reshape(-1, num_pairs)
    costs = is_mismatch.reshape(-1, num_pairs).view(np.uint8)
    step = width - 1
    for diagonal in range(2, height + width - 1):
        start = diagonal + max(diagonal - step, 1) * step
        stop = diagonal + min(diagonal - 1, height - 1) * step + 1
        indel_cost = (
            np.minimum(
                cells[start - 1 : stop - 1 : step],
                cells[start - width : stop - width : step],
            )
            + 1
        )
        substitution_cost = (
            cells[start - width - 1 : stop - width - 1 : step] + costs[start:stop:step]
        )
        np.minimum(indel_cost, substitution_cost, out=cells[start:stop:step])
    match_idx = np.flatnonzero(~is_mismatch)
    length, source_length, column = np.unravel_index(match_idx, is_mismatch.shape)
    return column, length, source_length, edits.take(match_idx).astype(np.int64)
