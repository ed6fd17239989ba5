"""Group spelling variants: words at edit distance 1 (one code point inserted, deleted or substituted).

Two distinct words are neighbours if and only if their common prefix and suffix lengths sum to at least the longer
word's length minus one. Blocks of words are encoded as padded code point matrices, forwards and reversed, and each
pair of blocks is compared with dense array operations.

Blocking limits comparisons to candidate groups. If two neighbours first differ within a range of positions, they
match everywhere outside it, so the text outside the range is the blocking key. An oversized group is split by halving
its range. Each neighbour pair therefore belongs to exactly one group, and common prefixes or suffixes cause no skew.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hiremart.llm.arrays import ragged_indices, run_starts, iter_complete_groups
from hiremart.llm.corpus import sanitize_text
from hiremart.llm.scratch import ScratchDir, stored
from hiremart.llm.spreading import broadcast_or_salted_join
from hiremart.operators.rows import union_by_name

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 6
MIN_WORD_COUNT = 5
# Candidate groups larger than this are split. This affects performance only, not results.
WORDS_PER_GROUP = 256

_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "best": pa.string(),
        "best_n": pa.int64(),
    }
)
_WORDS_PER_BLOCK = 64
_CELLS_PER_TILE = 2**22


def extract_words(docs: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each maximal run of at least `min_length` letters, lowercasing A-Z.

    Texts are never truncated, and duplicate rows and rows without an id are included. Null texts produce no rows.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def build_vocabulary(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    least_count: int = MIN_WORD_COUNT,
) -> DataFrame:
    """Return each `word` that meets the minimum length and frequency, with its occurrence count `n`."""
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.where(F.col("n") >= least_count)


def group_variants(
    words: DataFrame, dominance: float = 5, words_per_group: int = WORDS_PER_GROUP
) -> DataFrame:
    """Map each `word`, given its count `n`, to its preferred spelling.

    Returns `word`, `form`, `root`, `n`, `n_near` and `form_n`. `n_near` counts the neighbours at edit distance 1.
    `form` is the most frequent neighbour, with ties broken by code point order, if it is at least `dominance` times
    as frequent as the word; otherwise it is null. `root` is the word reached by following `form` links transitively.

    Words are never truncated. Null words and counts below one are dropped, and the counts of duplicate words are
    summed. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could lead in a circle."
        )
    valid_by_word = words.where("word IS NOT NULL AND n >= 1").groupBy(
        sanitize_text("word").alias("word")
    )
    with ScratchDir(words.sparkSession) as scratch:
        words = scratch.store(valid_by_word.agg(F.sum("n").cast("long").alias("n")))
        neighbours = _find_neighbours(
            _assign_candidate_groups(words, words_per_group, scratch)
        )
        is_dominant = F.col("best_n") >= dominance * F.col("n")
        forms = words.join(neighbours, "word", "left").select(
            "word",
            F.when(is_dominant, F.col("best")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_dominant, F.col("best_n")).alias("form_n"),
        )
        forms = scratch.store(forms)
        with_roots = forms.join(
            _resolve_roots(forms, scratch), "word", "left"
        ).withColumn("root", F.coalesce("root", "word"))
        return stored(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n"),
            "spelling-variants",
        )


def _assign_candidate_groups(
    words: DataFrame, words_per_group: int, scratch: ScratchDir
) -> DataFrame:
    """Assign words to candidate groups. Each covers the pairs of one `longer` length that first differ in one range."""
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    pending = words.select("word", "n", longer).selectExpr(
        "*", "0 AS low", "longer AS high"
    )
    completed = []
    while True:
        pending = scratch.store(_split_ranges(pending))
        group_sizes = pending.where("high - low > 1").groupBy("key").count()
        oversized = scratch.store(group_sizes.where(F.col("count") > words_per_group))
        if oversized.isEmpty():
            return union_by_name([*completed, pending])
        with_counts = broadcast_or_salted_join(
            pending, oversized, ["key"], "left", counts=oversized
        )
        completed.append(with_counts.where("count IS NULL").drop("count"))
        pending = with_counts.where("count IS NOT NULL")


def _split_ranges(candidates: DataFrame) -> DataFrame:
    """Emit a row for each non-empty half of [`low`, `high`), with a blocking `key` hashed from the text outside it."""
    midpoint = "int((low + high) DIV 2)"
    halves = candidates.selectExpr(
        "word",
        "n",
        "longer",
        f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
    )
    key_expr = (
        "xxhash64(longer, low, high, left(word, low), right(word, longer - high))"
    )
    return halves.where("low < high").withColumn("key", F.expr(key_expr))


def _find_neighbours(candidates: DataFrame) -> DataFrame:
    """Return each `word` with neighbours, their count `n_near`, the most frequent one `best` and its count `best_n`."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in iter_complete_groups(batches, "key"):
            for start, end in pairwise(
                [*np.flatnonzero(run_starts(columns["longer"])), len(columns["key"])]
            ):
                yield _compare_groups(
                    {name: column[start:end] for name, column in columns.items()}
                )

    sorted_candidates = candidates.repartition("key").sortWithinPartitions(
        "longer", "key", F.desc("n"), "word"
    )
    return (
        sorted_candidates.mapInArrow(
            compare_partition, from_arrow_schema(_NEIGHBOURS_SCHEMA)
        )
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min_by("best", F.struct(-F.col("best_n"), "best")).alias("best"),
            F.max("best_n").alias("best_n"),
        )
    )


def _compare_groups(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Find neighbours in complete groups of one `longer` length, sorted by key. Only blocks sharing a key are compared."""
    words = columns["word"]
    keys = columns["key"]
    longer = int(columns["longer"][0])
    lengths = np.fromiter(map(len, words), np.int64)
    forwards, backwards = _to_code_points(words, lengths, longer + 1)
    block_size = min(
        max(math.isqrt(_CELLS_PER_TILE // (longer + 1)), 1), _WORDS_PER_BLOCK
    )
    n_near = np.zeros(len(words), np.int64)
    best_idx = np.zeros(len(words), np.int64)
    for left_start in range(0, len(words), block_size):
        left = slice(left_start, left_start + block_size)
        group_end = keys.searchsorted(keys[left][-1], "right")
        for right_start in range(
            keys.searchsorted(keys[left_start]), group_end, block_size
        ):
            right = slice(right_start, min(right_start + block_size, group_end))
            prefix_len, suffix_len = (
                _common_prefix_length(matrix[left], matrix[right])
                for matrix in (forwards, backwards)
            )
            is_neighbour = (prefix_len + suffix_len >= longer - 1) & (
                np.maximum(lengths[left, None], lengths[right]) == longer
            )
            is_neighbour &= (keys[left, None] == keys[right]) & (
                prefix_len < columns["high"][left, None]
            )
            best_idx[left] = np.where(
                n_near[left] > 0,
                best_idx[left],
                right_start + is_neighbour.argmax(axis=1),
            )
            n_near[left] += is_neighbour.sum(axis=1)
    matched = np.flatnonzero(n_near)
    return pa.record_batch(
        [
            words[matched],
            n_near[matched],
            words[best_idx[matched]],
            columns["n"][best_idx[matched]],
        ],
        _NEIGHBOURS_SCHEMA,
    )


def _to_code_points(words: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Encode words as forward and reversed code point matrices, with one row per word, padded with -1."""
    code_points, (row, position) = np.frombuffer(
        "".join(words).encode("utf-32-le"), "<i4"
    ), ragged_indices(lengths)
    matrices = np.full((2, len(words), width), -1, np.int32)
    matrices[0, row, position] = matrices[1, row, lengths[row] - 1 - position] = (
        code_points
    )
    return matrices


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of rows. Every row must end in padding, which never matches."""
    return (np.where(left < 0, -2, left)[:, None, :] != right).argmax(axis=2)


def _resolve_roots(forms: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Resolve the `root` of each `word` that has a form by pointer jumping, doubling the links followed on each pass."""
    links = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = scratch.store(
            broadcast_or_salted_join(
                links, links.toDF("root", "further"), ["root"], "left"
            )
        )
        if next_hops.where("further IS NOT NULL").isEmpty():
            return links
        links = next_hops.selectExpr("word", "coalesce(further, root) AS root")
