"""Vectorised tokenisation and hashing of text batches, without creating a Python object per word.

Words and n-grams are compared by their 64-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hiremart.llm.arrays import counts_to_offsets, ragged_indices

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class Tokens(NamedTuple):
    """Flattened 64-bit token hashes for a batch of texts, in reading order, with the token count per text."""

    keys: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


class WordSpans:
    """UTF-8 byte offsets of the words in a batch of non-null texts. `lower` lowercases A-Z only."""

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        self.data, self.offsets = to_utf8_buffer(
            pc.ascii_lower(texts) if lower else texts
        )
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        padded = np.concatenate(([False], self.in_word, [False]))
        prev_in_word = padded[:-1]
        next_in_word = padded[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def tokens(self) -> Tokens:
        """Hash each word by summing the hashes of its 8-byte chunks."""
        windows = read_uint64_windows(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (np.maximum(8 - remaining, 0) * 8).view(np.uint64)
            return _mix_bits(
                (windows[starts] << unused_bits)
                ^ (remaining.view(np.uint64) * _GOLDEN_RATIO_64)
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        byte_offset = 8 * (chunk_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + byte_offset, lengths[word_idx] - byte_offset
            ),
        )
        return Tokens(hashes.view(np.int64), self.counts)


def hash_ngrams(words: Tokens, ngram_size: int, keep_short: bool = False) -> Tokens:
    """Hash each word n-gram. With `keep_short`, a non-empty text shorter than `ngram_size` is hashed as one n-gram."""
    word_text_idx = words.owners()
    padded = np.zeros(len(words.keys) + (len(words.counts) + 1) * ngram_size, np.uint64)
    padded[np.arange(len(word_text_idx)) + word_text_idx * ngram_size] = (
        words.keys.view(np.uint64)
    )
    hashes = padded[:-ngram_size].copy()
    for step in range(1, ngram_size):
        hashes *= _GOLDEN_RATIO_64
        hashes += padded[step : step - ngram_size]
    counts = np.maximum(words.counts - ngram_size + 1, (words.counts > 0) & keep_short)
    text_idx, position = ragged_indices(counts)
    text_offsets = counts_to_offsets(words.counts + ngram_size)
    return Tokens(
        _mix_bits(hashes[text_offsets[text_idx] + position]).view(np.int64), counts
    )


def lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on line feeds and return the flattened lines and the line count per text."""
    line_lists = pc.split_pattern(texts, "\n")
    return line_lists.flatten(), line_lists.value_lengths().to_numpy()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)
