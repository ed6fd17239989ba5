"""Near-duplicate line removal using an exact set-similarity join (Xiao et al., 2008).

Lines with identical word sets are deduplicated first. The rest are bucketed by their rarest words (prefix filtering),
and the length, positional and bitmap filters (Sandes et al., 2017) then prune nearly all candidate pairs.

A single match is enough to remove a line, so a line with many candidates is first verified against only the
best ones. Only lines that remain unresolved are then verified against all of their candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.llm.arrays import (
    counts_to_offsets,
    slice_by_weight,
    ragged_indices,
    run_starts,
    iter_text_chunks,
    iter_complete_groups,
)
from hiremart.llm.corpus import (
    packed,
    select_texts,
    deduplicate_by_id,
    unpack_with_text,
)
from hiremart.llm.scratch import ScratchDir, stored
from hiremart.llm.spreading import (
    broadcast_if_small,
    hash_join,
    assign_blocks,
    assign_tiles,
)
from hiremart.llm.token_sets import (
    RARITY_BITS,
    JaccardThreshold,
    to_list_array,
    compute_token_rarity,
    hash_sets,
    build_ordered_sets,
)
from hiremart.llm.words import Tokens, WordSpans, lines
from hiremart.operators.ranking import top

LINES_PER_BLOCK = 2048
_MAX_LISTED_CANDIDATES = 4
_PAIRS_PER_BATCH = 2**19
# Upper bound on the bytes a pair adds to the table of lines to re-read: an id, a list and a line number per side.
_LISTED_BYTES_PER_PAIR = 48
_BITMAP_COLUMNS = ("low_bits", "high_bits")

# Role flags for a posting: it probes for earlier lines, it can be matched, its bucket has only some of the token's postings.
_ASKS, _ANSWERS, _PARTIAL = 1, 2, 4


def dedup_lines(
    docs: DataFrame, percent: int = 80, rarity_bits: int = RARITY_BITS
) -> DataFrame:
    """Return each `doc_id` with its deduplicated `text`, `n_lines` and the zero-based `removed_lines`.

    A line is removed when its word set (A-Z lowercased) has a Jaccard similarity of at least `percent` with any
    earlier line, ordered by document id and then line number. Lines without words are always kept, and a null
    text stays null with zero lines. Null ids are dropped and duplicate ids count once. `rarity_bits` sets the
    size of the table used to order words by rarity, and only affects performance.

    Texts are never truncated. Extra columns are ignored regardless of name. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs).select("doc_id", "text")
    return _rewrite_documents(docs, JaccardThreshold(percent), rarity_bits).select(
        "doc_id", "text", "n_lines", "removed_lines"
    )


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Deduplicate lines as in `dedup_lines`, preserving all columns and dropping documents that lose all their words."""
    rewritten = _rewrite_documents(
        deduplicate_by_id(docs), JaccardThreshold(percent), RARITY_BITS
    )
    return unpack_with_text(rewritten.where(~F.col("emptied")), F.col("text"))


def _rewrite_documents(
    docs: DataFrame, rule: JaccardThreshold, rarity_bits: int
) -> DataFrame:
    duplicates = _find_duplicate_lines(select_texts(docs), rule, rarity_bits)
    joined = hash_join(packed(docs, "doc_id"), duplicates, "doc_id", "left")
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])"
    return joined.withColumn("lines", F.split("row.text", "\n")).selectExpr(
        "doc_id",
        "row",
        f"IF(removed_lines IS NULL, row.text, array_join({kept_lines_expr}, '\\n')) AS text",
        "coalesce(array_size(lines), 0) AS n_lines",
        "coalesce(removed_lines, array()) AS removed_lines",
        "coalesce(emptied, false) AS emptied",
    )


def _find_duplicate_lines(
    corpus: DataFrame, rule: JaccardThreshold, rarity_bits: int
) -> DataFrame:
    """Return the documents that have duplicate lines, with those line numbers and `emptied` set if no words remain."""
    rarity = compute_token_rarity(corpus, _tokenize_words, rarity_bits)
    with ScratchDir(corpus.sparkSession) as scratch:
        with ScratchDir(corpus.sparkSession) as signature_scratch:
            signatures = signature_scratch.store(
                _compute_signatures(corpus, rule, rarity)
            )
            all_lines = scratch.store(signatures.select("doc_id", "line"))
            unique_lines = scratch.store(
                top(signatures, 1, ["digest"], ["doc_id", "line"]).drop(
                    "digest", "position"
                )
            )
        verify = partial(
            _verify_candidates, corpus=corpus, rule=rule, rarity=rarity, scratch=scratch
        )

        top_candidates = scratch.store(
            _find_top_candidates(unique_lines, rule, scratch), narrow=True
        )
        matched = verify(top_candidates.where("a != b"))
        unresolved = (
            top_candidates.where("a = b")
            .select("a.*")
            .join(matched, ["doc_id", "line"], "left_anti")
        )
        unresolved = scratch.store(unresolved.distinct())
        if not unresolved.isEmpty():
            matched = matched.union(
                verify(_find_all_candidates(unresolved, unique_lines, rule, scratch))
            )

        # A line is kept if it is the first with its word set and matches no earlier line, so it occurs exactly twice here.
        occurrences = all_lines.union(unique_lines.select("doc_id", "line")).union(
            matched
        )
        flagged_lines = (
            occurrences.repartition("doc_id")
            .groupBy("doc_id", "line")
            .agg((F.count("*") != 2).alias("goes"))
        )
        duplicates = flagged_lines.groupBy("doc_id").agg(
            F.sort_array(
                F.collect_list(F.when(F.col("goes"), F.col("line").cast("int")))
            ).alias("removed_lines"),
            F.bool_and("goes").alias("emptied"),
        )
        return stored(duplicates.where(F.size("removed_lines") > 0), "repeated-lines")


def _tokenize_words(text: pa.Array) -> Tokens:
    return WordSpans(text, lower=True).tokens()


def _compute_signatures(
    corpus: DataFrame, rule: JaccardThreshold, rarity: Broadcast
) -> DataFrame:
    """Return a signature for each line with words. Each word flips one of 128 bits, so shared words cancel under XOR."""

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            line_texts, line_counts = lines(chunk["text"])
            doc_indices, line_numbers = ragged_indices(line_counts)
            token_sets = build_ordered_sets(_tokenize_words(line_texts), rarity.value)
            bitmaps = np.zeros(2 * len(line_texts), np.int64)
            np.bitwise_xor.at(
                bitmaps,
                2 * token_sets.owners() + (token_sets.keys >> 6 & 1),
                1 << (token_sets.keys & 63),
            )
            columns = {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "line": line_numbers,
                "size": token_sets.counts,
                "low_bits": bitmaps[0::2],
                "high_bits": bitmaps[1::2],
                "digest": hash_sets(token_sets),
                "prefix": to_list_array(rule.prefixes(token_sets)),
            }
            yield pa.record_batch(columns).filter(token_sets.counts > 0)

    schema = "doc_id long, line long, size long, low_bits long, high_bits long, digest binary, prefix array<long>"
    return corpus.mapInArrow(compute_batch_signatures, schema)


def _build_postings(signatures: DataFrame, rule: JaccardThreshold) -> DataFrame:
    return rule.postings(signatures, "doc_id", "line", *_BITMAP_COLUMNS).drop(
        "position"
    )


def _find_top_candidates(
    unique_lines: DataFrame, rule: JaccardThreshold, scratch: ScratchDir
) -> DataFrame:
    """Return each line's candidates per token, keeping only the best if there are many.

    A line paired with itself signals that its candidate list may be incomplete.
    """
    postings = assign_blocks(
        _build_postings(unique_lines, rule), "token", LINES_PER_BLOCK, scratch
    )
    role = F.when(F.col("blocks") > 1, _ASKS | _ANSWERS | _PARTIAL).otherwise(
        _ASKS | _ANSWERS
    )
    return _find_candidate_pairs(
        postings.withColumn("role", role),
        F.xxhash64("token", "block"),
        rule,
        exhaustive=False,
    )


def _find_all_candidates(
    unresolved: DataFrame,
    unique_lines: DataFrame,
    rule: JaccardThreshold,
    scratch: ScratchDir,
) -> DataFrame:
    """Return every candidate pair for the unresolved lines, once per token."""
    probe_postings = scratch.store(
        _build_postings(
            unique_lines.join(broadcast_if_small(unresolved), ["doc_id", "line"]), rule
        )
    )
    index_postings = _build_postings(unique_lines, rule).join(
        broadcast_if_small(probe_postings.select("token")), "token", "left_semi"
    )
    left, right = assign_tiles(
        probe_postings,
        scratch.store(index_postings),
        "token",
        LINES_PER_BLOCK // 8,
        scratch,
    )
    postings = left.withColumn("role", F.lit(_ASKS)).unionByName(
        right.withColumn("role", F.lit(_ANSWERS))
    )
    return _find_candidate_pairs(
        postings, F.xxhash64("token", "tile"), rule, exhaustive=True
    )


def _find_candidate_pairs(
    postings: DataFrame, bucket: Column, rule: JaccardThreshold, exhaustive: bool
) -> DataFrame:
    """Return pairs of a later line `a` and an earlier line `b` that share a bucket and pass the filters, with the smaller `size`."""

    def search_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_complete_groups(batches, "bucket"):
            pair_batches = _iter_filtered_pairs(rows, rule)
            for later, earlier, *_ in (
                pair_batches
                if exhaustive
                else _prune_candidates(pair_batches, rows["role"] & _PARTIAL > 0)
            ):
                id_columns = [
                    rows[column][side]
                    for side in (later, earlier)
                    for column in ("doc_id", "line")
                ]
                min_size = np.minimum(rows["size"][later], rows["size"][earlier])
                yield pa.record_batch(
                    [*id_columns, min_size],
                    ["doc_id", "line", "b_doc", "b_line", "size"],
                )

    rows = postings.select(
        bucket.alias("bucket"),
        "size",
        "reach",
        "role",
        "doc_id",
        "line",
        *_BITMAP_COLUMNS,
    )
    sorted_rows = rows.repartition("bucket").sortWithinPartitions("bucket", "size")
    pairs = sorted_rows.mapInArrow(
        search_buckets, "doc_id long, line long, b_doc long, b_line long, size long"
    )
    return pairs.selectExpr(
        "struct(doc_id, line) AS a",
        "struct(b_doc AS doc_id, b_line AS line) AS b",
        "size",
    )


def _iter_filtered_pairs(
    rows: dict[str, np.ndarray], rule: JaccardThreshold
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of later and earlier lines that may match, with a lower bound on how many words differ."""
    size, max_overlap, role, doc_id, line = (
        rows[name] for name in ("size", "reach", "role", "doc_id", "line")
    )
    bucket_offset = np.cumsum(run_starts(rows["bucket"])) << 40
    # Rows are sorted by size, so the candidates that pass a line's length and positional filters directly follow it.
    max_size = np.maximum(
        np.minimum(size, max_overlap) * (100 + rule.percent) // rule.percent - size, 0
    )
    candidate_counts = np.maximum(
        np.searchsorted(bucket_offset + size, bucket_offset + max_size, "right")
        - np.arange(len(size))
        - 1,
        0,
    )
    for batch_slice in slice_by_weight(candidate_counts, _PAIRS_PER_BATCH):
        small, offset = ragged_indices(candidate_counts[batch_slice])
        small += batch_slice.start
        large = small + offset + 1
        hamming_distance = sum(
            np.bitwise_count(
                (rows[column][small] ^ rows[column][large]).view(np.uint64)
            )
            for column in _BITMAP_COLUMNS
        )
        total_size = size[small] + size[large]
        may_match = rule.met_by(
            np.minimum(max_overlap[large], (total_size - hamming_distance) // 2),
            total_size,
        )
        small, large, hamming_distance = (
            small[may_match],
            large[may_match],
            hamming_distance[may_match],
        )

        small_is_earlier = np.where(
            doc_id[small] == doc_id[large],
            line[small] < line[large],
            doc_id[small] < doc_id[large],
        )
        later = np.where(small_is_earlier, large, small)
        earlier = np.where(small_is_earlier, small, large)
        is_distinct = (doc_id[small] != doc_id[large]) | (line[small] != line[large])
        keep_mask = (
            is_distinct & (role[later] & _ASKS > 0) & (role[earlier] & _ANSWERS > 0)
        )
        yield later[keep_mask], earlier[keep_mask], hamming_distance[keep_mask]


def _prune_candidates(
    pair_batches: Iterable[tuple[np.ndarray, ...]], is_incomplete: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Keep only the closest candidate for rows with too many, then yield a self-pair for each row with an incomplete list."""
    for later, earlier, hamming_distance in pair_batches:
        exceeds_limit = (
            np.bincount(later, minlength=len(is_incomplete)) > _MAX_LISTED_CANDIDATES
        )
        sort_key = (hamming_distance.astype(np.int64) << 32) | earlier
        min_sort_key = np.full(len(is_incomplete), np.iinfo(np.int64).max)
        np.minimum.at(min_sort_key, later, sort_key)
        keep_mask = ~exceeds_limit[later] | (sort_key == min_sort_key[later])
        is_incomplete = is_incomplete | exceeds_limit
        yield later[keep_mask], earlier[keep_mask]
    yield np.flatnonzero(is_incomplete), np.flatnonzero(is_incomplete)


def _verify_candidates(
    candidates: DataFrame,
    corpus: DataFrame,
    rule: JaccardThreshold,
    rarity: Broadcast,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the lines that meet the threshold with at least one candidate. Only the lines involved are re-tokenized."""

    def tokenize_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            line_texts, line_counts = lines(chunk["text"])
            doc_indices, _ = ragged_indices(chunk["lines"].value_lengths().to_numpy())
            line_numbers = chunk["lines"].flatten().to_numpy()
            token_sets = build_ordered_sets(
                _tokenize_words(
                    line_texts.take(
                        counts_to_offsets(line_counts)[doc_indices] + line_numbers
                    )
                ),
                rarity.value,
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "line": line_numbers,
                    "tokens": to_list_array(token_sets),
                }
            )

    count_filtered = (
        candidates.groupBy("a", "b", "size")
        .count()
        .where(F.col("count") >= rule.witnesses(F.col("size")))
    )
    pairs = scratch.store(count_filtered.select("a", "b"))
    candidate_lines = pairs.select(F.inline(F.array("a", "b")))
    candidate_docs = corpus.join(
        broadcast_if_small(candidate_lines.select("doc_id")), "doc_id", "left_semi"
    )
    lines_by_doc = candidate_lines.groupBy("doc_id").agg(
        F.collect_set("line").alias("lines")
    )
    docs_with_lines = hash_join(
        candidate_docs,
        lines_by_doc,
        "doc_id",
        table_bytes=_LISTED_BYTES_PER_PAIR * pairs.count(),
    )
    token_sets = docs_with_lines.mapInArrow(
        tokenize_lines, "doc_id long, line long, tokens array<long>"
    )
    token_sets = scratch.store(
        token_sets.selectExpr("struct(doc_id, line) AS id", "tokens")
    )
    return scratch.store(
        rule.verified(pairs, token_sets, scratch).select("a.*").distinct()
    )
