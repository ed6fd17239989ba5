"""Remove passages that exactly or nearly duplicate an earlier document, using seed-chain-align.

Every short word n-gram is a seed. Seeds shared between documents identify the excerpts that could contain a passage,
and only those are shuffled. Each excerpt is first searched against the origin of its seeds alone, which resolves a
cluster of duplicates in linear time. Any excerpt that still has an uncovered seed is then searched against all
earlier excerpts with the same origin.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremart.llm.alignment import PassageRules
from hiremart.llm.arrays import counts_to_offsets, ragged_indices, iter_text_chunks
from hiremart.llm.corpus import select_texts, deduplicate_by_id
from hiremart.llm.passage_search import search
from hiremart.llm.passage_seeds import find_shared_seeds
from hiremart.llm.scratch import ScratchDir, stored
from hiremart.llm.spreading import hash_join, is_broadcastable
from hiremart.llm.words import WordSpans
from hiremart.sizing import sized_for

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, end: int>>)"


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return each `doc_id` with its deduplicated `text`, original `n_words`, `removed_words` and removed `passages`.

    A passage has `start`, `end`, `source_id`, `source_start`, `source_end` and `edits`, measured in words. Offsets
    are zero-based and end-exclusive, and passages may overlap. Word comparison ignores ASCII case. The document with
    the smallest id keeps a passage, and repeats within a single document are not removed.

    Texts are never truncated, and a null text becomes empty. Rows with a null id are dropped, and the rest are
    deduplicated by id. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    corpus = select_texts(deduplicate_by_id(docs))
    with sized_for(corpus), ScratchDir(docs.sparkSession) as scratch:
        shared_seeds = scratch.store(find_shared_seeds(corpus, rules))
        excerpts = shared_seeds.select("doc_id", F.inline("excerpts"))
        likely_matches = excerpts.where(
            2 * F.col("seeds") >= rules.least_words
        ).withColumn("known", F.expr(_EMPTY_SPANS_SQL))
        known_passages = search(
            corpus, likely_matches, excerpts.where("origin = doc_id"), rules, scratch
        )
        unresolved = scratch.store(
            _get_unresolved_excerpts(
                shared_seeds,
                scratch.store(_group_passages_by_document(known_passages)),
                rules,
            )
        )
        remaining_passages = search(
            corpus, unresolved, excerpts, rules, scratch, sieve=True
        )
        passages = stored(
            _group_passages_by_document(known_passages.union(remaining_passages)),
            "passages",
        )
    return _strip_passages(_attach_passages(corpus, passages))


def _attach_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Left join the materialised `passages` without sorting the documents, defaulting to an empty array."""
    if is_broadcastable(passages):
        joined = docs.join(F.broadcast(passages), "doc_id", "left")
    else:
        joined = hash_join(docs, passages, "doc_id", "left")
    return joined.withColumn("passages", F.coalesce("passages", F.array()))


def _get_unresolved_excerpts(
    shared_seeds: DataFrame, known_passages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the parts of excerpts within reach of an uncovered seed run, with the `known` passages they overlap."""

    def overlaps_excerpt(span: Column) -> Column:
        return (span["start"] < F.col("end")) & (F.col("start") < span["end"])

    def is_uncovered(run: Column) -> Column:
        return ~F.exists(
            "passages",
            lambda passage: (passage["start"] <= run["start"])
            & (run["end"] <= passage["end"]),
        )

    joined = _attach_passages(shared_seeds, known_passages)
    narrowed_bounds = {
        "start": F.greatest("start", F.array_min("runs.start") - rules.reach),
        "end": F.least("end", F.array_max("runs.end") + rules.reach),
    }
    return (
        joined.withColumn(
            "runs",
            F.filter(
                "runs",
                lambda run: (run["origin"] < F.col("doc_id")) & is_uncovered(run),
            ),
        )
        .select("doc_id", "passages", "runs", F.inline("excerpts"))
        .withColumn(
            "runs",
            F.filter(
                "runs",
                lambda run: overlaps_excerpt(run) & (run["origin"] <= F.col("origin")),
            ),
        )
        .where(F.size("runs") > 0)
        .withColumns(narrowed_bounds)
        .withColumn("known", F.filter("passages", overlaps_excerpt))
        .select("doc_id", "origin", "start", "end", "known")
    )


def _group_passages_by_document(passages: DataFrame) -> DataFrame:
    """Collect sorted `passages` per `doc_id`, dropping nested ones. For identical spans, keep the earliest source."""
    passage = F.struct(
        "start", "end", "source_id", "source_start", "source_end", "edits"
    )
    window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), passage)
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost = passages.withColumn("reached", max_previous_end).where(
        "reached IS NULL OR reached < end"
    )
    return outermost.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(passage)).alias("passages")
    )


def _strip_passages(docs: DataFrame) -> DataFrame:
    """Remove each text's passages, from first word to last, preserving the surrounding whitespace."""

    def strip_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words, passages = WordSpans(chunk["text"]), chunk["passages"].flatten()
            doc_offsets = words.bounds[
                ragged_indices(chunk["passages"].value_lengths().to_numpy())[0]
            ]
            removed_word_mask, kept_byte_mask = np.zeros(
                len(words.starts), bool
            ), np.ones(len(words.data), bool)
            for start, end in zip(
                doc_offsets + passages.field("start"),
                doc_offsets + passages.field("end"),
            ):
                removed_word_mask[start:end] = True
                kept_byte_mask[words.starts[start] : words.ends[end - 1]] = False
            cleaned_texts = [
                words.data[start:end][kept_byte_mask[start:end]].tobytes()
                for start, end in pairwise(words.offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text": pa.array(cleaned_texts, pa.string()),
                    "n_words": words.counts,
                    "removed_words": np.diff(
                        counts_to_offsets(removed_word_mask)[words.bounds]
                    ),
                    "passages": chunk["passages"],
                }
            )

    count_cols = [
        F.lit(None).cast("long").alias(name) for name in ("n_words", "removed_words")
    ]
    return docs.mapInArrow(
        strip_partition, docs.select("doc_id", "text", *count_cols, "passages").schema
    )
