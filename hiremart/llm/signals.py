"""Text quality signals: raw counts and the ratios derived from them."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremart.llm.arrays import ragged_indices, run_starts, iter_text_slices
from hiremart.llm.words import WordSpans, lines, hash_ngrams

SYMBOLS = "#*$%&|<>"
REPEAT_NGRAM_SIZE = 3
_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_marks": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
COUNTS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def text_counts(text: Column) -> Column:
    """Return a struct of the `COUNTS` fields for a non-null text column.

    `word_chars` counts code points in words. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate
    an earlier line. `n_repeat_words` counts the words covered by any trigram that occurs more than once.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count_signals(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_counts(texts[text_slice])
                for text_slice in iter_text_slices(texts)
            ]
        )

    return count_signals(text)


def signal_ratios(counts: Column) -> dict[str, Column]:
    """Return quality ratios by name, from 0 to 1 where higher is worse. A zero denominator gives 0."""

    def ratio(numerator: Column, denominator_field: str) -> Column:
        return numerator / F.greatest(counts[denominator_field], F.lit(1))

    return {
        "symbols": ratio(counts["n_symbols"], "word_chars"),
        "punctuation": ratio(counts["n_marks"], "word_chars"),
        "capitals": ratio(counts["n_capitals"], "word_chars"),
        "digits": ratio(counts["n_digits"], "word_chars"),
        "repeated_lines": ratio(counts["n_dup_lines"], "n_lines"),
        "repeated_words": ratio(counts["n_repeat_words"], "n_words"),
        "short_words": ratio(counts["n_words"], "word_chars"),
        "long_words": ratio(counts["word_chars"] - counts["n_words"], "word_chars"),
    }


def _compute_counts(texts: pa.Array) -> pa.Array:
    words = WordSpans(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.offsets))

    def count_char_class(characters: str) -> np.ndarray:
        lookup = bytes(chr(byte) in characters for byte in range(256))
        return count_per_text(
            np.frombuffer(words.data.tobytes().translate(lookup), bool)
        )

    is_continuation_byte = (words.data & 0xC0) == 0x80
    word_chars = np.diff(words.offsets) - count_per_text(
        is_continuation_byte | ~words.in_word
    )
    class_counts = map(count_char_class, _CHARACTER_CLASSES.values())
    return pa.StructArray.from_arrays(
        [
            words.counts,
            word_chars,
            *class_counts,
            *_count_lines(texts),
            _count_repeated_words(words),
        ],
        COUNTS,
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-blank lines in each text and how many of them are duplicates."""
    all_lines, line_counts = lines(texts)
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(all_lines)).to_numpy() > 0
    text_idx = ragged_indices(line_counts)[0][has_word]
    distinct_keys = np.unique(
        (text_idx << 32) | pc.dictionary_encode(all_lines).indices.to_numpy()[has_word]
    )
    total = np.bincount(text_idx, minlength=len(texts))
    return total, total - np.bincount(distinct_keys >> 32, minlength=len(texts))


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    ngrams = hash_ngrams(words.tokens(), REPEAT_NGRAM_SIZE)
    text_idx, position = ragged_indices(ngrams.counts)
    keys = ngrams.keys + text_idx
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~run_starts(keys[order]))
    repeat_starts = (words.bounds[text_idx] + position)[
        order[np.concatenate((duplicate_idx - 1, duplicate_idx))]
    ]
    covered = np.zeros(len(words.starts), bool)
    covered[repeat_starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return np.diff(np.searchsorted(np.flatnonzero(covered), words.bounds))
