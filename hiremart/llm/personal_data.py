"""Detect personal data by bootstrapping from well-formed identifiers (Brin, 1998; Agichtein and Gravano, 2000).

Identifiers and the lexical patterns they match form a bipartite graph. A pattern is accepted when most of its
identifiers are known to be of one kind, and an unknown identifier is scored from the accepted patterns it matches.
Identifiers discovered in one pass support further patterns in the next. Each identifier counts once per
pattern, so duplicate pages add no evidence. Look-alikes, such as order numbers that fail the card checksum,
count against their patterns and are never discovered.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hiremart.llm.arrays import iter_text_chunks
from hiremart.llm.corpus import select_texts, deduplicate_by_id
from hiremart.llm.identifiers import MIN_DIGITS, is_look_alike, mentions, patterns
from hiremart.llm.scratch import ScratchDir, stored
from hiremart.llm.spreading import broadcast_or_salted_join

_MENTIONS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "value": pa.string(),
        "look_alike": pa.bool_(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns and identifiers during bootstrapping.

    A pattern needs at least `least_support` known identifiers, and its precision is smoothed with a pseudo-count of
    `doubt` negatives. Patterns and identifiers are accepted at or above `least_confidence`. Iteration stops when a
    pass discovers nothing, or after `passes` passes if set. An identifier without an at sign needs at least
    `least_digits` digits, which excludes years, prices and page numbers.
    """

    least_support: int = 5
    doubt: float = 2.0
    least_confidence: float = 0.6
    passes: int | None = None
    least_digits: int = MIN_DIGITS


def find_personal_data(
    docs: DataFrame,
    known_identifiers: DataFrame | None = None,
    rules: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each `doc_id` with its `spans` in text order: `start`, `end`, `kind`, `confidence` and `well_formed`.

    Offsets are in code points and end-exclusive. Well-formed spans are always returned, and seed the search together
    with any `known_identifiers` (`value`, `kind`). Ties between kinds are broken alphabetically.

    Texts are never truncated, and a null or empty text has no spans. Rows with a null id are dropped, and the rest
    are deduplicated by id. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    corpus = select_texts(deduplicate_by_id(docs))
    with ScratchDir(docs.sparkSession) as scratch:
        all_mentions = scratch.store(_extract_mentions(corpus, rules.least_digits))
        well_formed = all_mentions.where(F.col("kind").isNotNull())
        seeds = well_formed.select("value", "kind")
        if known_identifiers is not None:
            seeds = seeds.union(
                known_identifiers.select(F.lower("value"), "kind").dropna()
            )
        edges = scratch.store(
            all_mentions.select(
                "value", "look_alike", F.explode("patterns").alias("pattern")
            ).distinct()
        )
        accepted = _bootstrap_identifiers(
            _select_most_likely_kind(seeds.withColumn("confidence", F.lit(1.0))),
            edges,
            rules,
            scratch,
        )

        candidates = all_mentions.where(F.col("kind").isNull()).select(
            "doc_id", "start", "end", "value"
        )
        discovered = broadcast_or_salted_join(
            candidates, accepted, ["value"]
        ).withColumn("well_formed", F.lit(False))
        validated = well_formed.withColumns(
            {"confidence": F.lit(1.0), "well_formed": F.lit(True)}
        )
        span = F.struct("start", "end", "kind", "confidence", "well_formed")
        all_spans = validated.select(*discovered.columns).union(discovered)
        spans = stored(
            all_spans.groupBy("doc_id").agg(
                F.sort_array(F.collect_list(span)).alias("spans")
            ),
            "personal-data",
        )
    return corpus.join(spans, "doc_id", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _extract_mentions(corpus: DataFrame, min_digits: int) -> DataFrame:
    def find_mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows = []
            for doc_id, text in zip(
                chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()
            ):
                doc_mentions = mentions(text, min_digits)
                for mention, matched_patterns in zip(
                    doc_mentions, patterns(text, doc_mentions)
                ):
                    value = text[mention.start : mention.end]
                    rows.append(
                        (
                            doc_id,
                            *mention,
                            value.lower(),
                            is_look_alike(value),
                            matched_patterns,
                        )
                    )
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_MENTIONS_SCHEMA)

    # Every mention contains a digit or an at sign, so filter in the JVM to avoid sending other texts to Python.
    return corpus.where(F.col("text").rlike("[0-9@]")).mapInArrow(
        find_mentions, from_arrow_schema(_MENTIONS_SCHEMA)
    )


def _bootstrap_identifiers(
    seeds: DataFrame, edges: DataFrame, rules: BootstrapConfig, scratch: ScratchDir
) -> DataFrame:
    """Return every accepted `value` with its `kind` and its `confidence` when first accepted."""
    accepted = scratch.store(seeds)
    pattern_counts = scratch.store(
        edges.groupBy("pattern").count().where(F.col("count") > rules.least_support)
    )
    edges = scratch.store(
        broadcast_or_salted_join(
            edges, pattern_counts, ["pattern"], counts=pattern_counts
        ).withColumnRenamed("count", "size")
    )
    is_confident = F.col("confidence") >= rules.least_confidence
    for _ in islice(count(), rules.passes):
        labelled = scratch.store(
            broadcast_or_salted_join(edges, accepted, ["value"], "left")
        )
        evidence = labelled.where(F.col("kind").isNotNull()).groupBy(
            "pattern", "size", "kind"
        )
        precision = F.round(F.sum("confidence") / (F.col("size") + rules.doubt), 9)
        scored = evidence.agg(
            precision.alias("confidence"), F.count("*").alias("support")
        )
        accepted_patterns = scored.where(
            is_confident & (F.col("support") >= rules.least_support)
        ).drop("size", "support")
        accepted_patterns = scratch.store(accepted_patterns)

        unlabelled = labelled.where("kind IS NULL AND NOT look_alike").select(
            "value", "pattern"
        )
        votes = broadcast_or_salted_join(
            unlabelled, accepted_patterns, ["pattern"], counts=pattern_counts
        ).groupBy("value", "kind")
        noisy_or = F.round(1 - F.product(1 - F.col("confidence")), 9)
        discovered = scratch.store(
            _select_most_likely_kind(
                votes.agg(noisy_or.alias("confidence")).where(is_confident)
            )
        )
        if discovered.isEmpty():
            break
        accepted = scratch.store(accepted.union(discovered))
    return accepted


def _select_most_likely_kind(candidates: DataFrame) -> DataFrame:
    kind = F.min_by("kind", F.struct(-F.col("confidence"), "kind"))
    return candidates.groupBy("value").agg(
        kind.alias("kind"), F.max("confidence").alias("confidence")
    )
