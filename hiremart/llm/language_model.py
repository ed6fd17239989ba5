"""Text scoring with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

The model is a trie of byte contexts and their successor counts, stored as a table. Each byte is predicted from
its longest context. If it was never seen in that context, the model applies an escape probability, estimated from
the number of distinct successors, and backs off to the next shorter context with those successors excluded.

With a pretrained model, a byte's code length depends only on the byte and its context. It is therefore computed
once per distinct n-gram, one trie level at a time, and each document's score is the sum over its n-grams.

Texts are normalized to words separated by single spaces, with A-Z lowercased and an end marker appended.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremart.llm.arrays import counts_to_offsets
from hiremart.llm.corpus import select_texts, deduplicate_by_id
from hiremart.llm.key_counts import (
    MAX_BROADCAST_KEYS,
    count_keys,
    filter_most_frequent,
    sum_by_document,
)
from hiremart.llm.scratch import stored
from hiremart.llm.words import Tokens, WordSpans, read_uint64_windows

# Start and end markers. Neither byte occurs in valid UTF-8.
START, END = 0xFF, 0xFE
_ALPHABET_SIZE = 256
_MAX_ORDER = 6
_END_TOKEN = 0


class ContextTrie(NamedTuple):
    """A PPM trie stored as its leaves: one `count` per `key` of `order + 1` bytes. Inner counts are derived from these.

    A key's lowest byte is the oldest context byte, and its highest is the predicted byte. `value` is the
    log10 probability of the predicted byte, which needs no escape.
    """

    order: int
    leaves: DataFrame


def train_ppm(docs: DataFrame, order: int = 4) -> ContextTrie:
    """Train a PPM model by counting each byte in its context. Null ids are dropped and duplicate ids count once."""
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {_MAX_ORDER}.")
    counts = count_keys(
        select_texts(deduplicate_by_id(docs)),
        partial(_extract_byte_ngrams, order=order),
    )
    log_prob = F.log10(
        F.col("count") / F.sum(F.col("count") + 1).over(_context_window(order))
    )
    return ContextTrie(order, stored(counts.withColumn("value", log_prob), "ppm"))


def score_ppm(
    docs: DataFrame, model: ContextTrie, most_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return each `doc_id` with its log10 probability `score`, `n_symbols` (including the end marker) and `bits_per_symbol`.

    A null or empty text is scored as just the end marker, and a model trained on no data is uniform over bytes.
    Null ids are dropped and duplicate ids count once. `most_broadcast` only affects performance.

    Texts are never truncated. Extra columns are ignored regardless of name. Empty input returns no rows.
    """

    def score_ngrams(ngrams: DataFrame) -> DataFrame:
        leaves = model.leaves.drop("value").union(ngrams.withColumn("count", F.lit(0)))
        return _compute_log_probabilities(leaves, model.order).select(
            "key", "value", (F.col("count") > 0).alias("known")
        )

    corpus = select_texts(deduplicate_by_id(docs))
    extract_ngrams = partial(_extract_byte_ngrams, order=model.order)
    doc_totals = sum_by_document(
        corpus,
        extract_ngrams,
        filter_most_frequent(model.leaves, most_broadcast),
        score_ngrams,
    )
    scores = doc_totals.selectExpr("doc_id", "total AS score", "n_keys AS n_symbols")
    return scores.withColumn(
        "bits_per_symbol", -F.col("score") * math.log2(10) / F.col("n_symbols")
    )


def score_unigrams(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = 0.1,
    most_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score documents with an additively smoothed unigram model of words and end markers, as a baseline for `score_ppm`.

    Returns each `doc_id` with `n_tokens`, the in-vocabulary count `n_known`, the training size `train_tokens` and the
    log10 probability `base_score`. Unseen words share one extra vocabulary entry. Edge cases follow `score_ppm`.
    """
    counts = stored(
        count_keys(
            select_texts(deduplicate_by_id(train_docs)), _tokenize_with_end_token
        ),
        "unigrams",
    )
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    log_prob = F.log10(
        (F.coalesce("count", F.lit(0)) + smoothing)
        / (total_tokens + smoothing * (vocab_size + 1))
    ).alias("value")

    def score_words(words: DataFrame) -> DataFrame:
        return words.join(counts, "key", "left").select(
            "key", log_prob, F.isnotnull("count").alias("known")
        )

    frequent_words = filter_most_frequent(counts, most_broadcast).select(
        "key", log_prob
    )
    doc_totals = sum_by_document(
        select_texts(deduplicate_by_id(docs)),
        _tokenize_with_end_token,
        frequent_words,
        score_words,
    )
    return doc_totals.selectExpr(
        "doc_id",
        "n_keys AS n_tokens",
        "n_known",
        f"{total_tokens}L AS train_tokens",
        "total AS base_score",
    )


def _context_window(order: int) -> Window:
    return Window.partitionBy(F.col("key") % _ALPHABET_SIZE**order)


def _compute_log_probabilities(leaves: DataFrame, order: int) -> DataFrame:
    """Return each leaf's `key`, `count` and log10 probability `value`. Unseen leaves have a count of 0.

    A context's `mass` is the sum of its successor and escape counts. A context has at most 256 successors,
    which bounds the size of each window partition.
    """
    count, lower_order = F.col("count"), None
    for context_length in range(order + 1):
        nodes = leaves.groupBy(
            F.shiftright("key", 8 * (order - context_length)).alias("key")
        ).agg(F.sum(count).alias("count"))
        if lower_order is None:
            uniform = {
                "shorter_count": 1,
                "shorter_mass": _ALPHABET_SIZE,
                "shorter_value": -math.log10(_ALPHABET_SIZE),
            }
            nodes = nodes.withColumns(
                {name: F.lit(value) for name, value in uniform.items()}
            )
        else:
            # The first two levels have at most 256^2 nodes, so they are small enough to broadcast.
            lower_order = (
                F.broadcast(lower_order) if context_length <= 2 else lower_order
            )
            nodes = nodes.withColumn("suffix", F.shiftright("key", 8)).join(
                lower_order, "suffix"
            )
        window = _context_window(context_length)
        escape_count = F.count_if(count > 0).over(window)
        mass = F.sum(count).over(window) + escape_count
        remaining_mass = F.col("shorter_mass") - F.sum(
            F.when(count > 0, F.col("shorter_count"))
        ).over(window)
        log_backoff = F.when(
            escape_count > 0,
            F.log10(escape_count / mass * F.col("shorter_mass") / remaining_mass),
        ).otherwise(0)
        log_prob = F.when(count > 0, F.log10(count / mass)).otherwise(
            log_backoff + F.col("shorter_value")
        )
        level = nodes.select("key", count, mass.alias("mass"), log_prob.alias("value"))
        lower_order = level.toDF(
            "suffix", "shorter_count", "shorter_mass", "shorter_value"
        )
    return level


def _extract_byte_ngrams(text: pa.Array, order: int) -> Tokens:
    """Return one n-gram key per symbol of each text, packing the symbol with the `order` bytes before it."""
    words = WordSpans(text, lower=True)
    is_first_word = np.zeros(len(words.starts) + 1, bool)
    is_first_word[words.bounds] = True
    space_positions = words.starts[~is_first_word[:-1]] - 1
    data = words.data.copy()
    keep_mask = words.in_word.copy()
    data[space_positions], keep_mask[space_positions] = ord(" "), True
    lengths = np.diff(
        counts_to_offsets(words.ends - words.starts)[words.bounds]
    ) + np.maximum(words.counts - 1, 0)

    separator = np.array([END, *[START] * order], np.uint8)
    padded = np.insert(
        data[keep_mask],
        np.repeat(counts_to_offsets(lengths), order + 1),
        np.tile(separator, len(text) + 1),
    )[1:]
    # N-grams start at the first `length + 1` bytes of a padded text; the next `order` would cross into the next text.
    run_lengths = np.column_stack((lengths + 1, np.full(len(text), order))).ravel()
    is_ngram_start = np.repeat(np.tile([True, False], len(text)), run_lengths)
    keys = read_uint64_windows(padded)[: len(is_ngram_start)].view(np.int64) & (
        _ALPHABET_SIZE ** (order + 1) - 1
    )
    return Tokens(keys[is_ngram_start], lengths + 1)


def _tokenize_with_end_token(text: pa.Array) -> Tokens:
    words = WordSpans(text, lower=True)
    return Tokens(
        np.insert(words.tokens().keys, words.bounds[1:], _END_TOKEN), words.counts + 1
    )
