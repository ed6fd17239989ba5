"""Find the seeds shared between documents and derive candidate regions for repeated passages.

A seed's origin is the first document that contains it. An island of a given origin is a sequence of seeds from that
origin or earlier ones, with no gap longer than a passage allows. A passage and its source both lie in islands of the
latest origin among the passage's seeds. Therefore only islands with the same origin need to be compared, and within
them only the excerpts within reach of that origin's own seeds.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hiremart.llm.alignment import PassageRules
from hiremart.llm.arrays import (
    counts_to_offsets,
    ragged_indices,
    run_starts,
    iter_text_chunks,
)
from hiremart.llm.parcels import PACKED_BLOCK_SCHEMA, apply_by_bucket, pack_by_bucket
from hiremart.llm.words import Tokens, WordSpans, hash_ngrams

BYTES_PER_BUCKET = 2**22
SEEDS_PER_CHUNK = 2**19
# The multiplier of a common 64-bit linear congruential generator.
HASH_MULTIPLIER = 6364136223846793005

_BUCKET_MASK = 2**31 - 1
_NO_ORIGIN = 2**63 - 1
# A packed position holds a seed's length in the high bits and its start in the low bits.
# A request row that represents several seeds has no position.
_START_BITS, _NO_PLACE = 32, -1


class SeedSpan(NamedTuple):
    """A word range from `start` to `end`, with its number of `seeds` and their latest `origin`."""

    origin: int
    start: int
    end: int
    seeds: int


class Seeds(NamedTuple):
    """The seeds of several texts, sorted by text index (`owners`)."""

    keys: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


_SPAN_LIST_TYPE = pa.list_(pa.struct(dict.fromkeys(SeedSpan._fields, pa.int64())))
_SHARED_SEEDS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "runs": _SPAN_LIST_TYPE, "excerpts": _SPAN_LIST_TYPE}
)


def extract_seeds(words: Tokens, rules: PassageRules) -> Seeds:
    """Extract every n-gram of `seed_words` words as a seed, except for low-complexity n-grams.

    An n-gram is low-complexity if at least half its words repeat the previous word. These often match between
    unrelated texts, so each is replaced by all the n-grams of minimum passage length that contain it.
    """
    ngrams = hash_ngrams(words, rules.seed_words)
    width = rules.seed_words
    doc_idx, starts = ragged_indices(ngrams.counts)
    cum_repeats = counts_to_offsets(words.keys[1:] == words.keys[:-1])
    word_idx = counts_to_offsets(words.counts)[doc_idx] + starts
    is_low_complexity = (
        2 * (cum_repeats[word_idx + width - 1] - cum_repeats[word_idx]) >= width
    )
    window = rules.least_words - width + 1
    cum_low_complexity = counts_to_offsets(is_low_complexity)
    short_idx = np.flatnonzero(~is_low_complexity)
    long_idx = np.flatnonzero(
        cum_low_complexity[window:] > cum_low_complexity[:-window]
    )
    long_idx = long_idx[starts[long_idx] + window <= ngrams.counts[doc_idx[long_idx]]]
    long_keys = ngrams.keys[long_idx + window - 1]
    for offset in range(0, window, width):
        long_keys = long_keys * HASH_MULTIPLIER + ngrams.keys[long_idx + offset]

    order = np.argsort(seed_idx := np.concatenate((short_idx, long_idx)), kind="stable")
    keys = np.concatenate((ngrams.keys[short_idx], long_keys))[order]
    seed_idx = seed_idx[order]
    return Seeds(
        keys,
        doc_idx[seed_idx],
        starts[seed_idx],
        np.where(order < len(short_idx), width, rules.least_words),
    )


def find_shared_seeds(corpus: DataFrame, rules: PassageRules) -> DataFrame:
    """Return each `doc_id` with its seed `runs` and the `excerpts` of islands with enough seeds for a passage.

    Each chunk of the corpus requests the origin of a seed only once, so very frequent seeds do not skew the buckets.
    The responses are then shuffled back to the requesting chunks.
    """
    buckets = (
        1
        + (corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // BYTES_PER_BUCKET
    )

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_origin_requests(*seed_chunk, buckets)
            for seed_chunk in _iter_seed_chunks(batches, rules)
        )

    requests = corpus.sortWithinPartitions("doc_id").mapInArrow(
        build_requests, from_arrow_schema(PACKED_BLOCK_SCHEMA)
    )
    responses = apply_by_bucket(requests, _resolve_origins, PACKED_BLOCK_SCHEMA)
    return apply_by_bucket(
        responses,
        lambda _, rows: _group_runs_by_document(_merge_seed_runs(rows), rules),
        _SHARED_SEEDS_SCHEMA,
    )


def find_islands(
    runs: Iterable[SeedSpan], longest_gap: int, min_seeds: int = 1
) -> Iterator[SeedSpan]:
    """Yield the islands of each origin in one document's runs, merging intervals as later origins are added."""
    starts, ends, seed_counts = [], [], []
    for origin, origin_runs in groupby(sorted(runs), itemgetter(0)):
        islands: dict[int, SeedSpan] = {}
        for _, start, end, n_seeds in origin_runs:
            lo = bisect_left(ends, start - longest_gap)
            hi = bisect_right(starts, end + longest_gap)
            if lo < hi:
                start = min(start, starts[lo])
                end = max(end, ends[hi - 1])
                n_seeds = n_seeds + sum(seed_counts[lo:hi])
            starts[lo:hi], ends[lo:hi], seed_counts[lo:hi] = [start], [end], [n_seeds]
            if n_seeds >= min_seeds:
                islands[start] = SeedSpan(origin, start, end, n_seeds)
        yield from islands.values()


class _ExcerptFinder:
    """Finds, for each origin, the regions of a document where a passage could contain one of that origin's seeds."""

    def __init__(self, rules: PassageRules) -> None:
        self._reach = rules.source_reach
        self._gap = rules.longest_gap
        self._enough = rules.fewest_shared(rules.seed_words)
        self._longest_with = [
            rules.longest_with(n_seeds) for n_seeds in range(rules.least_words // 2)
        ]

    def excerpts(self, runs: Sequence[SeedSpan]) -> Iterator[SeedSpan]:
        """Yield candidate excerpts, each counting only the seeds of its own origin."""
        runs, in_order = sorted(runs), sorted(runs, key=itemgetter(1))
        starts = [start for _, start, _, _ in in_order]
        for origin, island_start, island_end, total_seeds in find_islands(
            runs, self._gap, self._enough
        ):
            low = max(island_start - self._gap, 0)
            high = island_end + self._gap
            if total_seeds < len(self._longest_with):
                if not (
                    bounds := self._spans(
                        in_order[
                            bisect_left(starts, island_start) : bisect_left(
                                starts, island_end
                            )
                        ],
                        origin,
                    )
                ):
                    continue
                low = max(low, min(bounds))
                high = min(high, max(bounds))
            origin_runs = runs[
                bisect_left(runs, (origin, max(island_start, low))) : bisect_left(
                    runs, (origin, min(island_end, high))
                )
            ]
            for _, start, end, n_seeds in (
                find_islands(origin_runs, 2 * self._reach)
                if len(origin_runs) > 1
                else origin_runs
            ):
                yield SeedSpan(
                    origin,
                    max(start - self._reach, low),
                    min(end + self._reach, high),
                    n_seeds,
                )

    def _spans(self, in_order: Sequence[SeedSpan], origin: int) -> list[float]:
        """Return the bounds of each passage that adjacent runs could form; few seeds allow only a short passage."""
        in_order, bounds = [run for run in in_order if run[0] <= origin], []
        for i, (_, span_start, span_end, _) in enumerate(in_order):
            total_seeds, has_origin = 0, False
            for run_origin, _, end, n_seeds in in_order[i:]:
                total_seeds = total_seeds + n_seeds
                has_origin = has_origin or run_origin == origin
                span_end = max(span_end, end)
                if (
                    has_origin
                    and total_seeds >= self._enough
                    and span_end - span_start
                    <= (max_length := self._longest_with[total_seeds])
                ):
                    bounds += span_end - max_length, span_start + max_length
        return bounds


def _iter_seed_chunks(
    batches: Iterable[pa.RecordBatch], rules: PassageRules
) -> Iterator[np.ndarray]:
    """Yield chunks of seed keys, document ids and packed positions, never splitting a document across chunks."""
    buffered: list[np.ndarray] = []
    for chunk in iter_text_chunks(batches):
        keys, doc_idx, starts, lengths = extract_seeds(
            WordSpans(chunk["text"], lower=True).tokens(), rules
        )
        if len(keys):
            buffered.append(
                np.stack(
                    (
                        keys,
                        chunk["doc_id"].to_numpy()[doc_idx],
                        lengths << _START_BITS | starts,
                    )
                )
            )
        if sum(table.shape[1] for table in buffered) >= SEEDS_PER_CHUNK:
            seed_chunk, buffered = np.hstack(buffered), []
            yield seed_chunk
    if buffered:
        yield np.hstack(buffered)


def _build_origin_requests(
    keys: np.ndarray, ids: np.ndarray, positions: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Route one request per distinct key to that key's bucket, and seeds with duplicate keys to a per-chunk bucket.

    Only half of each hash is shuffled alongside its bucket number. Hash collisions merely enlarge the islands.
    """
    keys = keys >> 32 << 32 | keys % buckets
    chunk_id = int(ids[0]) % _BUCKET_MASK
    unique_keys, group_ids, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    is_duplicate = counts > 1
    grouped_requests = (
        unique_keys[is_duplicate],
        _min_by_group(group_ids, ids)[is_duplicate],
        np.full(is_duplicate.sum(), _NO_PLACE),
    )
    rows = np.full((4, len(keys) + len(grouped_requests[0])), chunk_id)
    rows[:3, : len(keys)], rows[:3, len(keys) :] = (
        keys,
        ids,
        positions,
    ), grouped_requests
    target_buckets = rows[0] & _BUCKET_MASK
    target_buckets[: len(keys)][is_duplicate[group_ids]] = ~chunk_id
    return pack_by_bucket(rows, target_buckets)


def _resolve_origins(bucket: int, questions: np.ndarray) -> pa.RecordBatch:
    """Return the rows whose key occurs in several documents, with their origin. Per-chunk buckets return all rows."""
    keys, ids, _, chunk_ids = questions
    group_ids = np.unique_inverse(keys).inverse_indices
    min_ids = _min_by_group(group_ids, ids)
    max_ids = ~_min_by_group(group_ids, ~ids)
    origins = np.where(min_ids < max_ids, min_ids, _NO_ORIGIN)[group_ids]
    response_idx = np.flatnonzero((origins != _NO_ORIGIN) | (bucket < 0))
    return pack_by_bucket(
        np.vstack((questions[:3].take(response_idx, axis=1), origins[response_idx])),
        chunk_ids[response_idx],
    )


def _merge_seed_runs(responses: np.ndarray) -> np.ndarray:
    """Merge adjacent seeds with the same origin into (doc_id, origin, start, end) rows, sorted by document."""
    group_ids = np.unique_inverse(responses[0]).inverse_indices
    responses[3] = _min_by_group(group_ids, responses[3])[group_ids]
    shared_seeds = responses[1:].compress(
        (responses[3] != _NO_ORIGIN) & (responses[2] != _NO_PLACE), axis=1
    )
    ids, positions, origins = shared_seeds.take(
        np.lexsort((shared_seeds[1], shared_seeds[0])), axis=1
    )
    run_offsets = np.flatnonzero(
        run_starts(ids, origins, positions - np.arange(len(positions)))
    )
    counts, (lengths, starts) = np.diff(run_offsets, append=len(ids)), np.divmod(
        positions[run_offsets], 1 << _START_BITS
    )
    return np.column_stack(
        (ids[run_offsets], origins[run_offsets], starts, starts + lengths + counts - 1)
    )


def _group_runs_by_document(runs: np.ndarray, rules: PassageRules) -> pa.RecordBatch:
    finder, rows = _ExcerptFinder(rules), []
    for doc_id, doc_runs in groupby(runs.tolist(), itemgetter(0)):
        doc_runs = [
            (origin, start, end, end - start - rules.seed_words + 1)
            for _, origin, start, end in doc_runs
        ]
        if excerpts := list(finder.excerpts(doc_runs)):
            rows.append({"doc_id": doc_id, "runs": doc_runs, "excerpts": excerpts})
    return pa.RecordBatch.from_pylist(rows, _SHARED_SEEDS_SCHEMA)


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(group_ids.max() + 1, _NO_ORIGIN)
    np.minimum.at(minimums, group_ids, values)
    return minimums
