"""Chain exact matches between two texts and align the chains into passages. Positions are word offsets."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Gap penalty for each word a chain skips in either text; a matched word scores 1.
GAP_COST = 0.1
_MAX_EDITS_WITHOUT_GAIN = 3


class Match(NamedTuple):
    """A text span that is within `edits` word edits of a span in its source."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    def span(self) -> int:
        return max(self.end - self.start, self.source_end - self.source_start)


class MaxFenwickTree:
    """Fenwick tree supporting point updates and prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int, initial: tuple) -> None:
        self._nodes = [initial] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def best(self, prefix_length: int) -> tuple:
        result = self._nodes[0]
        while prefix_length:
            result = max(result, self._nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return result


def find_minimal_cover(matches: Sequence[Match]) -> list[Match]:
    """Return, in order, the fewest matches that cover the same words. Repetitive text yields many redundant matches."""
    cover: list[Match] = []
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.source_start)
    ):
        if not cover or match.end > cover[-1].end:
            if len(cover) > 1 and match.start <= cover[-2].end:
                cover.pop()
            cover.append(match)
    return cover


def build_chains(anchors: Sequence[Match], longest_gap: int) -> Iterator[list[Match]]:
    """Group exact matches into collinear chains, highest score first, splitting at gaps longer than `longest_gap`.

    The gap cost is a sum of one term per endpoint. The best predecessor is therefore a prefix maximum over
    source end positions, among the anchors that a sweep line over the text has already passed.
    """
    anchors = sorted(anchors)
    source_ends = sorted({anchor.source_end for anchor in anchors})
    tree = MaxFenwickTree(len(source_ends), (0.0, -1))
    by_end = sorted(
        range(len(anchors)), key=lambda index: anchors[index].end, reverse=True
    )
    scores, predecessors = [], []
    for anchor in anchors:
        while anchors[by_end[-1]].end <= anchor.start:
            index = by_end.pop()
            end_sum = anchors[index].end + anchors[index].source_end
            tree.offer(
                bisect_left(source_ends, anchors[index].source_end),
                (scores[index] + GAP_COST * end_sum, index),
            )
        best_score, index = tree.best(bisect_right(source_ends, anchor.source_start))
        gain = best_score - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.span() + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)

    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain: list[Match] = []
        while index not in visited:
            if chain and _gap(anchors[index], chain[-1]).span() > longest_gap:
                yield chain[::-1]
                chain = []
            chain.append(anchors[index])
            visited.add(index)
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Sequence[Match],
    context: Sequence[Sequence[int]],
    source_context: Sequence[Sequence[int]],
    min_percent: int,
) -> Iterator[Match]:
    """Yield the passages of a chain in which at least `min_percent` percent of the words match.

    `context` and `source_context` hold the words before, between and after the chain's matches. Both ends are extended
    as far as they meet the threshold. A passage below the threshold is split at the gap with the most edits.
    """
    gap_edits = list(map(edit_distance, context[1:-1], source_context[1:-1]))
    stack = [(0, len(chain) - 1)]
    while stack:
        first, last = stack.pop()
        left = _extend_match(
            context[first][::-1], source_context[first][::-1], min_percent
        )
        right = _extend_match(context[last + 1], source_context[last + 1], min_percent)
        passage = Match(
            chain[first].start - left.end,
            chain[last].end + right.end,
            chain[first].source_start - left.source_end,
            chain[last].source_end + right.source_end,
            left.edits + sum(gap_edits[first:last]) + right.edits,
        )
        if 100 * passage.edits <= (100 - min_percent) * passage.span():
            yield passage
        else:
            worst_gap = max(
                range(first, last),
                key=lambda gap: (gap_edits[gap], -abs(2 * gap - first - last)),
            )
            stack += [(worst_gap + 1, last), (first, worst_gap)]


def edit_distance(words: Sequence[int], others: Sequence[int]) -> int:
    last_diagonal = len(others) - len(words)
    return next(
        edits
        for edits, front in enumerate(_iter_wavefronts(words, others))
        if front.get(last_diagonal) == len(words)
    )


def _gap(before: Match, after: Match) -> Match:
    return Match(before.end, after.start, before.source_end, after.source_start)


def _extend_match(
    words: Sequence[int], others: Sequence[int], min_percent: int
) -> Match:
    """Return the prefix alignment that most exceeds the similarity threshold. Stop after a few edits without gain."""
    best_score, best_match = 0, Match(0, 0, 0, 0)
    for edits, front in enumerate(_iter_wavefronts(words, others)):
        for diagonal, offset in front.items():
            score = (100 - min_percent) * min(offset, offset + diagonal) - 100 * edits
            if score > best_score or not edits:
                best_score = score
                best_match = Match(0, offset, 0, offset + diagonal, edits)
        if edits - best_match.edits == _MAX_EDITS_WITHOUT_GAIN:
            break
    return best_match


def _iter_wavefronts(
    words: Sequence[int], others: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield the furthest offset into `words` reached on each diagonal after 0, 1, 2... edits (Ukkonen, 1985)."""
    front = {0: 0}
    while front:
        next_front: dict[int, int] = {}
        for diagonal, pos in front.items():
            while (
                pos < len(words)
                and pos + diagonal < len(others)
                and words[pos] == others[pos + diagonal]
            ):
                pos += 1
            front[diagonal] = pos
            for next_diagonal, next_pos in (
                (diagonal, pos + 1),
                (diagonal - 1, pos + 1),
                (diagonal + 1, pos),
            ):
                if (
                    next_front.get(next_diagonal, -1)
                    < next_pos
                    <= min(len(words), len(others) - next_diagonal)
                ):
                    next_front[next_diagonal] = next_pos
        yield front
        front = next_front
