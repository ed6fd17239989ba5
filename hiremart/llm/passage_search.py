"""Search excerpts for passages shared with earlier excerpts of the same origin.

The excerpts of each origin are partitioned into tiles of bounded size. Within a tile, inverted indexes count the
seeds and bigrams that a query excerpt shares with every source at once, which prunes nearly all sources. Matches
with the best candidate source are chained and aligned. Every match, with any source, that still includes an
uncovered word is then extended by exact alignment of its surrounding words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hiremart.llm.alignment import FlankedSpans, PassageRules, find_best_passages
from hiremart.llm.arrays import (
    CHUNK_BYTES,
    counts_to_offsets,
    slice_by_weight,
    ragged_indices,
    run_starts,
    iter_text_chunks,
)
from hiremart.llm.chaining import Match, align_chain, build_chains
from hiremart.llm.passage_seeds import HASH_MULTIPLIER, extract_seeds
from hiremart.llm.passage_sieve import prefilter_excerpts
from hiremart.llm.scratch import ScratchDir
from hiremart.llm.spreading import (
    is_broadcastable,
    broadcast_or_salted_join,
    assign_tiles,
)
from hiremart.llm.words import Tokens, WordSpans, hash_ngrams
from hiremart.operators.rows import get_schema_ddl, union_by_name

PASSAGES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        **dict.fromkeys(Match._fields, pa.int32()),
    }
)
WORDS_PER_TILE = 2**20

_WORDS_PER_BATCH = 2**13
_HITS_PER_BATCH = 2**18
_MATCHES_PER_BATCH = 64
# Low bits of each inverted index key that store the source index. Truncating keys only adds false positives to a filter.
_SOURCE_INDEX_BITS = 24
_SOURCE_INDEX_MASK = 2**_SOURCE_INDEX_BITS - 1


def search(
    corpus: DataFrame,
    queries: DataFrame,
    sources: DataFrame,
    rules: PassageRules,
    scratch: ScratchDir,
    sieve: bool = False,
) -> DataFrame:
    """Find passages that, with a query's `known` passages, cover every seed it shares with a source in any passage.

    `queries` and `sources` are excerpts of the corpus, with `doc_id`, `origin` and `start` and `end` word offsets.
    When few excerpts contain a passage, set `sieve` to prefilter them and avoid shuffling the text of the rest.
    """

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages: list[tuple] = []
        for _, rows in groupby(
            _iter_excerpts(batches, rules),
            lambda row: (row[0]["origin"], row[0]["tile"]),
        ):
            tile = _Tile(rules)
            for row, excerpt in rows:
                if row["known"] is None:
                    tile.sources.append(excerpt)
                    tile.thinned = sieve and row["thinned"]
                elif tile.sources:
                    passages += tile.passages(
                        _QueryExcerpt(excerpt, row["known"], rules)
                    )
                if len(passages) > _WORDS_PER_BATCH:
                    yield pa.record_batch(list(zip(*passages)), PASSAGES_SCHEMA)
                    passages = []
        if passages:
            yield pa.record_batch(list(zip(*passages)), PASSAGES_SCHEMA)

    with ScratchDir(corpus.sparkSession) as local_scratch:
        num_partitions = int(
            corpus.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        excerpts = _assign_tiles(queries, sources, local_scratch)
        if sieve:
            excerpts = prefilter_excerpts(excerpts, corpus, rules, local_scratch)
        partitioned = _with_text(excerpts, corpus).repartition(
            num_partitions, "origin", "tile"
        )
        sources_first = partitioned.sortWithinPartitions(
            "origin", "tile", F.isnotnull("known"), "doc_id", "start"
        )
        return scratch.store(
            sources_first.mapInArrow(search_tiles, from_arrow_schema(PASSAGES_SCHEMA))
        )


def _assign_tiles(
    queries: DataFrame, sources: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the queries that have an earlier source and the sources that have a later query, one row per `tile`."""
    columns = ["doc_id", "origin", "start", "end"]
    queries = queries.select(*columns, "known")
    sources = sources.select(*columns)
    last_queries = queries.groupBy("origin").agg(F.max("doc_id").alias("last_visitor"))
    first_sources = sources.groupBy("origin").agg(F.min("doc_id").alias("first_source"))
    origin_bounds = scratch.store(
        last_queries.join(first_sources, "origin").where("first_source < last_visitor")
    )
    all_excerpts = broadcast_or_salted_join(
        union_by_name([queries, sources]), origin_bounds, ["origin"]
    )
    eligible = scratch.store(
        all_excerpts.where(
            "IF(known IS NULL, doc_id < last_visitor, doc_id > first_source)"
        )
    )
    sides = eligible.where("known IS NOT NULL").select(
        *columns, "known"
    ), eligible.where("known IS NULL").select(*columns)
    return union_by_name(
        assign_tiles(*sides, "origin", WORDS_PER_TILE, scratch, weight="`end` - start")
    )


def _with_text(excerpts: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add each excerpt's `text`. Each document is tokenized once, regardless of how many excerpts it has."""

    def extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, excerpt_batch = WordSpans(
                chunk["text"]
            ), pa.RecordBatch.from_struct_array(chunk["excerpts"].flatten())
            doc_indices = ragged_indices(chunk["excerpts"].value_lengths().to_numpy())[
                0
            ]
            starts = excerpt_batch["start"].to_numpy()
            ends = np.minimum(
                excerpt_batch["end"].to_numpy(), words.counts[doc_indices]
            )
            byte_starts, byte_ends = (
                words.starts[words.bounds[doc_indices] + starts],
                words.ends[words.bounds[doc_indices] + ends - 1],
            )
            for batch_slice in slice_by_weight(byte_ends - byte_starts, CHUNK_BYTES):
                texts = [
                    words.data[start:end].tobytes()
                    for start, end in zip(
                        byte_starts[batch_slice], byte_ends[batch_slice]
                    )
                ]
                yield excerpt_batch[batch_slice].append_column(
                    "text", pa.array(texts, pa.string())
                )

    excerpts_by_doc = excerpts.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("excerpts")
    )
    docs_with_excerpts = _join_excerpt_text(corpus, excerpts).join(
        excerpts_by_doc, "doc_id"
    )
    return docs_with_excerpts.mapInArrow(
        extract_excerpts, f"{get_schema_ddl(excerpts)}, text string"
    )


def _join_excerpt_text(corpus: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Filter the corpus to documents with excerpts before any shuffle, if their ids are small enough to broadcast."""
    doc_ids = excerpts.select("doc_id").distinct()
    return (
        corpus.join(F.broadcast(doc_ids), "doc_id", "left_semi")
        if is_broadcastable(doc_ids)
        else corpus
    )


class _Excerpt(NamedTuple):
    """A tokenized excerpt: hashed `words` starting at `offset`, bigram keys (`pairs`) and `seeds` (key, start, end)."""

    doc_id: int
    offset: int
    words: np.ndarray
    pairs: np.ndarray
    seeds: np.ndarray


def _iter_excerpts(
    batches: Iterable[pa.RecordBatch], rules: PassageRules
) -> Iterator[tuple[dict, _Excerpt]]:
    for chunk in iter_text_chunks(batches):
        words = WordSpans(chunk["text"], lower=True).tokens()
        keys, row_indices, starts, lengths = extract_seeds(words, rules)
        seeds = np.stack((keys, starts, starts + lengths)), np.bincount(
            row_indices, minlength=len(chunk)
        )
        ragged_arrays = [
            (values, counts_to_offsets(counts).tolist())
            for values, counts in (
                words,
                _rekey_repeated_tokens(hash_ngrams(words, 2)),
                seeds,
            )
        ]
        for i, row in enumerate(chunk.drop_columns("text").to_pylist()):
            row_arrays = [
                values[..., offsets[i] : offsets[i + 1]]
                for values, offsets in ragged_arrays
            ]
            yield row, _Excerpt(row["doc_id"], row["start"], *row_arrays)


def _rekey_repeated_tokens(tokens: Tokens) -> Tokens:
    """Give each occurrence of a token within a text its own key, so that shared keys count the multiset overlap."""
    key_bits = 64 - _SOURCE_INDEX_BITS
    sorted_keys = np.sort(tokens.owners() << key_bits | tokens.keys & (2**key_bits - 1))
    positions = np.arange(len(sorted_keys))
    occurrence_indices = positions - np.maximum.accumulate(
        positions * run_starts(sorted_keys)
    )
    return Tokens(
        (sorted_keys + occurrence_indices * HASH_MULTIPLIER) << _SOURCE_INDEX_BITS,
        tokens.counts,
    )


class _InvertedIndex:
    """Maps each key to the sources that contain it."""

    def __init__(self, keys_by_source: Sequence[np.ndarray]) -> None:
        entries = np.sort(
            np.concatenate(keys_by_source) & ~_SOURCE_INDEX_MASK
            | np.arange(len(keys_by_source)).repeat(list(map(len, keys_by_source)))
        )
        entries = entries[run_starts(entries)]
        self._keys = entries & ~_SOURCE_INDEX_MASK
        self._holders = entries & _SOURCE_INDEX_MASK
        self._sources = len(keys_by_source)

    def shared(self, keys: np.ndarray) -> np.ndarray:
        """Return an upper bound on how many of `keys` each source contains.

        A key found in most sources is counted for all of them, without scanning its postings.
        """
        keys = keys & ~_SOURCE_INDEX_MASK
        ends = self._keys.searchsorted(keys, "right")
        counts = ends - self._keys.searchsorted(keys)
        is_frequent = counts > self._sources // 2 + _MATCHES_PER_BATCH
        counts[is_frequent] = 0
        entry_indices = (ends - counts.cumsum()).repeat(counts)
        entry_indices += np.arange(len(entry_indices))
        return np.count_nonzero(is_frequent) + np.bincount(
            self._holders[entry_indices], minlength=self._sources
        )


class _Tile:
    """One tile's `sources`, sorted by id and indexed lazily. `thinned` is set if the prefilter removed any sources."""

    def __init__(self, rules: PassageRules) -> None:
        self.sources: list[_Excerpt] = []
        self.thinned = False
        self._enough_pairs = rules.fewest_shared(2)

    def passages(self, query: _QueryExcerpt) -> list[tuple]:
        if (
            len(self.sources) == 1
            and not self.thinned
            and self.sources[0].doc_id < query.text.doc_id
        ):
            query.chain_with(self.sources[0])
            if not len(self._promising(np.arange(1), query)):
                return query.found
        bigram_counts = self._pairs.shared(query.text.pairs)[
            : self._ids.searchsorted(query.text.doc_id)
        ]
        if not len(candidates := np.flatnonzero(bigram_counts >= self._enough_pairs)):
            return query.found
        candidates = self._promising(
            candidates[np.argsort(-bigram_counts[candidates], kind="stable")], query
        )
        while len(candidates) and query.chain_with(self.sources[candidates[0]]):
            candidates = self._promising(candidates, query)
        for batch_slice in (
            slice_by_weight(self._sizes[candidates], _WORDS_PER_BATCH)
            if len(candidates)
            else ()
        ):
            query.align_with([self.sources[index] for index in candidates[batch_slice]])
        return query.found

    def _promising(self, candidates: np.ndarray, query: _QueryExcerpt) -> np.ndarray:
        """Return the candidates that may share an open seed with the query, by descending number of such seeds."""
        if not len(candidates) or not len(open_seed_keys := query.open_seeds()[0]):
            return candidates[:0]
        seed_counts = self._seeds.shared(open_seed_keys)[candidates]
        return candidates[
            np.argsort(-seed_counts, kind="stable")[: np.count_nonzero(seed_counts)]
        ]

    @cached_property
    def _ids(self) -> np.ndarray:
        return np.array([source.doc_id for source in self.sources])

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.array([len(source.words) for source in self.sources])

    @cached_property
    def _pairs(self) -> _InvertedIndex:
        return _InvertedIndex([source.pairs for source in self.sources])

    @cached_property
    def _seeds(self) -> _InvertedIndex:
        return _InvertedIndex([source.seeds[0] for source in self.sources])


class _QueryExcerpt:
    """A query excerpt and the passages `found` in it so far. A span is open if it has a word that no passage covers."""

    def __init__(
        self, text: _Excerpt, known_passages: Iterable[dict], rules: PassageRules
    ) -> None:
        self.text = text
        self.found = []
        self._rules = rules
        self._gone = np.zeros(len(text.words), bool)
        self._chained = set()
        for passage in known_passages:
            self._gone[
                max(passage["start"] - text.offset, 0) : max(
                    passage["end"] - text.offset, 0
                )
            ] = True

    def open_seeds(self) -> np.ndarray:
        (_, starts, ends), uncovered_cumsum = self.text.seeds, counts_to_offsets(
            ~self._gone
        )
        return self.text.seeds.compress(
            uncovered_cumsum[ends] > uncovered_cumsum[starts], axis=1
        )

    def chain_with(self, source: _Excerpt) -> bool:
        """Chain and align the exact matches with a source, at most once. Return whether any new word was covered."""
        if (source.doc_id, source.offset) in self._chained:
            return False
        self._chained.add((source.doc_id, source.offset))
        words = memoryview(self.text.words)
        source_words = memoryview(source.words)
        initial_count = len(self.found)
        max_gap = self._rules.longest_gap
        for chain in build_chains(list(self._long_matches(source)), max_gap):
            context = _get_surrounding_words(
                words, [boundary for match in chain for boundary in match[:2]], max_gap
            )
            source_context = _get_surrounding_words(
                source_words,
                [boundary for match in chain for boundary in match[2:4]],
                max_gap,
            )
            for passage in align_chain(
                chain, context, source_context, self._rules.percent
            ):
                self._take(passage, source)
        return len(self.found) > initial_count

    def align_with(self, sources: Sequence[_Excerpt]) -> None:
        """Align every open match with any of the sources. A source that contains a passage is chained first."""
        words = self.text.words
        offsets = counts_to_offsets([len(source.words) for source in sources])
        source_words = np.concatenate([source.words for source in sources])
        for source_indices, starts, source_starts, lengths in self._open_matches(
            sources
        ):
            lower_bounds = offsets[source_indices]
            upper_bounds = offsets[source_indices + 1]
            query_spans = FlankedSpans(words, starts, starts + lengths, 0, len(words))
            source_spans = FlankedSpans(
                source_words,
                lower_bounds + source_starts,
                lower_bounds + source_starts + lengths,
                lower_bounds,
                upper_bounds,
            )
            for match_index, passage in zip(
                *find_best_passages(query_spans, source_spans, self._rules)
            ):
                source, covered = (
                    sources[source_indices[match_index]],
                    self._gone[
                        query_spans.starts[match_index] : query_spans.ends[match_index]
                    ],
                )
                passage[2:4] -= lower_bounds[match_index]
                if not covered.all():
                    self.chain_with(source)
                if not covered.all():
                    self._take(Match(*passage.tolist()), source)

    def _take(self, passage: Match, source: _Excerpt) -> None:
        start, end, source_start, source_end, edits = passage
        if end - start >= self._rules.least_words and not self._gone[start:end].all():
            self._gone[start:end] = True
            query_offset = self.text.offset
            source_offset = source.offset
            positions = (
                query_offset + start,
                query_offset + end,
                source_offset + source_start,
                source_offset + source_end,
            )
            self.found.append((self.text.doc_id, source.doc_id, *positions, edits))

    def _long_matches(self, source: _Excerpt) -> Iterator[Match]:
        """Extend seeds into exact matches that don't overlap in the query.

        A seed that is repeated in the source uses its next occurrence.
        """
        keys, positions, _ = source.seeds.take(
            np.argsort(source.seeds[0], kind="stable"), axis=1
        )
        first_hits = keys.searchsorted(self.text.seeds[0])
        is_shared = keys.take(first_hits, mode="clip") == self.text.seeds[0]
        starts = memoryview(self.text.seeds[1][is_shared])
        first_hits = first_hits[is_shared]
        positions = memoryview(positions)
        words = memoryview(self.text.words)
        source_words = memoryview(source.words)
        end = 0
        source_end = 0
        while (next_seed := bisect_left(starts, end)) < len(starts):
            start = starts[next_seed]
            first_hit = first_hits[next_seed]
            occurrences = positions[
                first_hit : keys.searchsorted(keys[first_hit], "right")
            ]
            source_start = occurrences[
                bisect_left(occurrences, source_end) % len(occurrences)
            ]
            length = _common_prefix_length(words[start:], source_words[source_start:])
            end = start + max(length, 1)
            source_end = source_start + length
            if length:
                yield Match(start, end, source_start, source_end)

    def _open_matches(self, sources: Sequence[_Excerpt]) -> Iterator[np.ndarray]:
        """Yield all matches of open seeds in batches, longest first, as (source index, start, source start, length)."""
        query_seeds = self.open_seeds()
        source_seeds = [source.seeds for source in sources]
        keys, starts, ends = query_seeds.take(np.argsort(query_seeds[0]), axis=1)
        source_indices, (source_keys, source_starts, _) = ragged_indices(
            np.array([len(seeds.T) for seeds in source_seeds])
        )[0], np.hstack(source_seeds)
        first_hits = keys.searchsorted(source_keys)
        hit_counts = keys.searchsorted(source_keys, "right") - first_hits
        for batch_slice in slice_by_weight(hit_counts, _HITS_PER_BATCH):
            source_hits, hit_offsets = ragged_indices(hit_counts[batch_slice])
            query_hits = first_hits[batch_slice][source_hits] + hit_offsets
            matches = _merge_adjacent_matches(
                np.stack(
                    (
                        source_indices[batch_slice][source_hits],
                        starts[query_hits],
                        source_starts[batch_slice][source_hits],
                        ends[query_hits] - starts[query_hits],
                    )
                )
            )
            while len((matches := self._still_open(matches)).T):
                # A match long enough to be a passage is likely to cover the remaining ones, so yield it alone.
                batch_size = (
                    1
                    if matches[3, 0] >= self._rules.least_words
                    else _MATCHES_PER_BATCH
                )
                yield matches[:, :batch_size]
                matches = matches[:, batch_size:]

    def _still_open(self, matches: np.ndarray) -> np.ndarray:
        (_, starts, _, lengths), uncovered_cumsum = matches, counts_to_offsets(
            ~self._gone
        )
        return matches.compress(
            uncovered_cumsum[starts + lengths] > uncovered_cumsum[starts], axis=1
        )


def _merge_adjacent_matches(matches: np.ndarray) -> np.ndarray:
    """Merge equal-length matches that are consecutive in both texts, and sort the result by descending length."""
    source_indices, starts, source_starts, lengths = matches
    matches = matches.take(
        np.lexsort((starts, source_starts - starts, lengths, source_indices)), axis=1
    )
    indices = np.arange(len(starts))
    run_offsets = np.flatnonzero(
        run_starts(matches[0], matches[1] - indices, matches[2] - indices, matches[3])
    )
    merged = matches.take(run_offsets, axis=1)
    merged[3] += np.diff(run_offsets, append=len(indices)) - 1
    return merged.take(np.argsort(-merged[3], kind="stable"), axis=1)


def _common_prefix_length(words: Sequence[int], other_words: Sequence[int]) -> int:
    mismatches = (
        i
        for i, (word, other_word) in enumerate(zip(words, other_words))
        if word != other_word
    )
    return next(mismatches, min(len(words), len(other_words)))


def _get_surrounding_words(
    words: memoryview, boundaries: Sequence[int], margin: int
) -> list[list[int]]:
    """Return the words before, between and after the spans whose alternating starts and ends are in `boundaries`."""
    split_points = [
        max(boundaries[0] - margin, 0),
        *boundaries,
        boundaries[-1] + margin,
    ]
    return [
        words[start:end].tolist()
        for start, end in zip(split_points[::2], split_points[1::2])
    ]
