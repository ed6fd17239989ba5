"""Mix sources to target weights with exact word budgets, using only DataFrame functions.

Each source is ordered by a seeded hash, repeated for as many epochs as its budget requires, and truncated at the
budget. Each document's word offset is a prefix sum over that order, computed per hash range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremart.llm.corpus import (
    WORD_PATTERN,
    packed,
    deduplicate_by_id,
    unpack_with_text,
    sanitize_text,
)
from hiremart.llm.scratch import ScratchDir, stored
from hiremart.llm.spreading import hash_join, broadcast_or_salted_join
from hiremart.operators.ranking import with_group_rank


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with the null source last."""
    ranked_sources = with_group_rank(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("position") - 1) % len(cycle)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each `doc_id` with its `size` in words, `source_size`, `target`, `source` and number of words `taken`.

    The total budget, `share` of all words, is split across sources by `weights` (`source`, `weight`). Each source
    is capped at `most_epochs` times its size, and any shortfall is redistributed to the others. The words taken
    from a source sum to its rounded target, so at most one of its documents is truncated.

    Null is treated as a separate source. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. Null text counts as zero words. Rows with a null id are dropped, the rest are
    deduplicated by id, and ties are broken by id.

    Word counts cover the full text, regardless of length. Other columns are ignored, regardless of name. Empty
    input returns no rows.
    """
    return _plan(deduplicate_by_id(docs), weights, share, most_epochs, seed)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by `plan_mix`, with all columns, once per epoch. Partial copies are truncated."""
    docs = deduplicate_by_id(docs)
    selected = (
        _plan(docs, weights, share, most_epochs, seed)
        .where("taken > 0")
        .select("doc_id", "size", "taken")
    )
    copies = hash_join(packed(docs, "doc_id"), selected, "doc_id")
    copies = copies.withColumn(
        "left", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    )
    text = F.col("row.text")
    return unpack_with_text(
        copies,
        F.when(
            F.expr("left < size"), _truncate_to_words(text, F.col("left"))
        ).otherwise(text),
    )


def _plan(
    docs: DataFrame, weights: DataFrame, share: float, most_epochs: int, seed: int
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias("pool")
    with ScratchDir(docs.sparkSession) as scratch:
        word_count = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")
        doc_sizes = scratch.store(
            docs.select(
                F.col("doc_id").cast("long"), source_key, word_count.alias("size")
            )
        )
        source_weights = (
            weights.where("weight > 0")
            .groupBy(source_key)
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources = doc_sizes.groupBy("pool").agg(
            F.count("*").alias("count"), F.sum("size").alias("source_size")
        )
        sources = _allocate_targets(
            scratch.store(sources.join(source_weights, "pool", "left")),
            share,
            most_epochs,
        )

        with_offsets = _with_cumulative_words(
            broadcast_or_salted_join(doc_sizes, sources, ["pool"], counts=sources),
            seed,
            scratch,
        )
        budget = "bigint(round(target))"
        epoch_size = "greatest(source_size, 1)"
        last_epoch_words = f"least(greatest({budget} % {epoch_size} - before, 0), size)"
        taken_expr = f"({budget} DIV {epoch_size}) * size + {last_epoch_words} AS taken"
        return stored(
            with_offsets.selectExpr(
                "doc_id", "size", "source_size", "target", taken_expr, "pool.source"
            ),
            "mix",
        )


def _allocate_targets(sources: DataFrame, share: float, most_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until uncapped sources cover the shortfall."""
    weight = F.coalesce("weight", F.lit(0.0))
    max_words = F.when(weight > 0, F.col("source_size") * most_epochs).otherwise(0)
    level = 0.0
    while True:
        is_capped = max_words <= weight * level
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            remaining_budget / F.sum(F.when(~is_capped, weight))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(max_words, weight * level)
            ).drop("weight")
        level = next_level


def _with_cumulative_words(df: DataFrame, seed: int, scratch: ScratchDir) -> DataFrame:
    """Add `before`, the total word count of the same source's preceding documents in hash order.

    Hashes are uniform, so equal-width ranges are balanced without sampling. A source with n documents is split into
    sqrt(n) ranges, so no task sorts more than about sqrt(n) of its documents or sums more than sqrt(n) of its ranges.
    """
    hashed = df.withColumn("key", F.xxhash64("doc_id", F.lit(seed)))
    normalized_hash = F.col("key") / 2.0**64 + 0.5
    bucketed = scratch.store(
        hashed.withColumn(
            "range", F.floor(normalized_hash * F.ceil(F.sqrt("count")))
        ).drop("count")
    )

    range_offset = F.sum("words").over(
        Window.partitionBy("pool").orderBy("range")
    ) - F.col("words")
    range_totals = bucketed.groupBy("pool", "range").agg(F.sum("size").alias("words"))
    offsets = range_totals.select("pool", "range", range_offset.alias("offset"))
    offset_in_range = F.sum("size").over(
        Window.partitionBy("pool", "range").orderBy("key", "doc_id")
    ) - F.col("size")
    return bucketed.join(offsets, ["pool", "range"]).withColumn(
        "before", F.col("offset") + offset_in_range
    )


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    segments = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(segments, 1, num_words.cast("int")), "")
