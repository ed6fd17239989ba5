"""Prefilter excerpts before their text is shuffled.

The larger the corpus, the more seeds match by chance, until most excerpts contain no passage. Excerpts are therefore
compared first as sketches with one byte per word. Equal words hash to equal bytes, so two sketches share every bigram
that their texts share, and the filter has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.llm.alignment import PassageRules
from hiremart.llm.arrays import (
    counts_to_offsets,
    slice_by_weight,
    ragged_indices,
    release_memory,
    run_starts,
    iter_text_chunks,
)
from hiremart.llm.scratch import ScratchDir
from hiremart.llm.words import WordSpans, to_utf8_buffer
from hiremart.operators.rows import get_schema_ddl, union_by_name

# Tiles are processed in rounds, so the sketches on disk at any time cover the corpus at most this many times.
CORPORA_PER_TURN = 2
LEAST_WORDS_PER_TURN = 2**27

_WORDS_PER_BATCH = 2**16
_HITS_PER_BATCH = 2**18


def prefilter_excerpts(
    excerpts: DataFrame, corpus: DataFrame, rules: PassageRules, scratch: ScratchDir
) -> DataFrame:
    """Return the excerpts that may share a passage within their tile. `thinned` flags tiles with a dropped source."""
    min_shared = rules.fewest_shared(2)
    schema = f"{get_schema_ddl(excerpts)}, thinned boolean"

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_candidate_pairs(tiles, min_shared)
            for tiles in _iter_complete_tiles(batches)
        )

    def run_round(round_idx: int) -> DataFrame:
        round_excerpts = excerpts.where(
            F.pmod(F.xxhash64("origin", "tile"), F.lit(num_rounds)) == round_idx
        )
        sketch_slice = F.expr(
            "substring(sketch, int(start + 1), int(`end` - start)) AS sketch"
        )
        partitioned = (
            sketches.join(round_excerpts, "doc_id")
            .select(*excerpts.columns, sketch_slice)
            .repartition(num_partitions, "origin", "tile")
        )
        return scratch.store(
            partitioned.sortWithinPartitions(
                "origin", "tile", F.isnotnull("known")
            ).mapInArrow(filter_partition, schema)
        )

    num_partitions = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketches = scratch.store(
        corpus.mapInArrow(_build_sketches, "doc_id long, words long, sketch binary")
    )
    words_per_round = max(
        CORPORA_PER_TURN * (sketches.agg(F.sum("words")).first()[0] or 0),
        LEAST_WORDS_PER_TURN,
    )
    num_rounds = math.ceil(
        (excerpts.selectExpr("sum(`end` - start)").first()[0] or 1) / words_per_round
    )
    return union_by_name(map(run_round, range(num_rounds)))


def _build_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = WordSpans(chunk["text"], lower=True)
        buffers = map(
            pa.py_buffer,
            (words.bounds.astype(np.int32), words.tokens().keys.astype(np.uint8)),
        )
        sketch = pa.Array.from_buffers(pa.binary(), len(chunk), [None, *buffers])
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "words": words.counts, "sketch": sketch}
        )


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in slice_by_weight(
            np.diff(to_utf8_buffer(batch["sketch"])[1]), _WORDS_PER_BATCH
        ):
            if last_tile_start := int(
                np.flatnonzero(_tile_starts(batch[row_slice]))[-1]
            ):
                yield pa.concat_batches([*buffered, batch[row_slice][:last_tile_start]])
                buffered.clear()
            buffered.append(batch[row_slice][last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)
    release_memory()


def _tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    return run_starts(rows["origin"].to_numpy(), rows["tile"].to_numpy())


def _pairs(sketches: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the distinct byte bigrams in each sketch, returning row indices (sorted), bigrams and counts."""
    data, offsets = to_utf8_buffer(sketches)
    row_idx, positions = ragged_indices(np.maximum(np.diff(offsets) - 1, 0))
    positions += offsets[row_idx]
    entries = np.sort((row_idx << 8 | data[positions]) << 8 | data[positions + 1])
    group_starts = np.flatnonzero(run_starts(entries))
    return (
        entries[group_starts] >> 16,
        entries[group_starts] & 0xFFFF,
        np.diff(group_starts, append=len(entries)),
    )


def _find_candidate_pairs(rows: pa.RecordBatch, min_shared: int) -> pa.RecordBatch:
    """Keep every query excerpt and earlier source excerpt that share at least `min_shared` bigrams.

    `rows` must contain complete tiles, each with its sources first.
    """
    ids = rows["doc_id"].to_numpy()
    is_source = rows["known"].is_null().to_numpy(zero_copy_only=False)
    tile_ids = _tile_starts(rows).cumsum() - 1
    first_source = tile_ids.searchsorted(tile_ids)
    n_sources = np.bincount(tile_ids[is_source], minlength=len(rows))[tile_ids]
    row_idx, bigrams, counts = _pairs(rows["sketch"])
    keys = tile_ids[row_idx] << 16 | bigrams
    source_idx = np.flatnonzero(is_source[row_idx])
    is_query = ~is_source[row_idx]
    source_idx = source_idx[np.argsort(keys[source_idx])]
    source_keys = keys[source_idx]
    source_rows = row_idx[source_idx]
    source_counts = counts[source_idx]
    keys = keys[is_query]
    query_rows = row_idx[is_query]
    counts = counts[is_query]
    hit_starts = source_keys.searchsorted(keys)
    hits = source_keys.searchsorted(keys, "right") - hit_starts

    is_candidate = np.bincount(query_rows, counts * (hits > 0), len(rows)) >= min_shared
    # If most sources of a large tile contain a bigram, assume they all do instead of enumerating the matches.
    is_frequent = hits > n_sources[query_rows] // 2 + 64
    still_required = min_shared - np.bincount(
        query_rows, counts * is_frequent, len(rows)
    )
    hits[is_frequent | ~is_candidate[query_rows]] = 0
    n_pairs = n_sources * is_candidate
    keep_mask = np.zeros(len(rows), bool)
    for row_slice in slice_by_weight(
        n_pairs + np.bincount(query_rows, hits, len(rows)).astype(np.int64),
        _HITS_PER_BATCH,
    ):
        low, high = query_rows.searchsorted([row_slice.start, row_slice.stop])
        entry_idx, hit_idx = ragged_indices(hits[low:high])
        entry_idx = entry_idx + low
        pair_offsets = counts_to_offsets(n_pairs[row_slice])
        hit_rows = query_rows[entry_idx]
        match_idx = hit_starts[entry_idx] + hit_idx
        pair_idx = (
            pair_offsets[hit_rows - row_slice.start]
            + source_rows[match_idx]
            - first_source[hit_rows]
        )
        shared_counts = np.bincount(
            pair_idx,
            np.minimum(counts[entry_idx], source_counts[match_idx]),
            pair_offsets[-1],
        )
        matched_pairs = np.flatnonzero(
            shared_counts >= still_required[row_slice].repeat(n_pairs[row_slice])
        )
        local_query_idx = pair_offsets.searchsorted(matched_pairs, "right") - 1
        matched_queries = row_slice.start + local_query_idx
        matched_sources = (
            first_source[matched_queries]
            + matched_pairs
            - pair_offsets[local_query_idx]
        )
        is_earlier = ids[matched_sources] < ids[matched_queries]
        keep_mask[matched_queries[is_earlier]] = keep_mask[
            matched_sources[is_earlier]
        ] = True
    has_dropped_source = (
        np.bincount(tile_ids[is_source & ~keep_mask], minlength=len(rows))[tile_ids] > 0
    )
    return (
        rows.drop_columns("sketch")
        .append_column("thinned", pa.array(has_dropped_source))
        .filter(pa.array(keep_mask))
    )
