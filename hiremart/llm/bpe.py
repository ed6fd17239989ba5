"""Byte-level BPE encoding and decoding, implemented as a tree reduction.

Encodings form a monoid: `join(encode(a), encode(b)) == encode(a + b)`. Each piece produced by the split pattern is
halved recursively, and adjacent encodings are joined bottom-up. Identical subtrees are encoded only once.

Merges never cross piece boundaries, so joining pieces is plain concatenation. Within a piece, a token sequence is
the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes: the first merge across
any boundary would also happen in that pair alone. A join therefore re-encodes a window around the boundary and
widens it until the pairs at both edges are stable. All tokens outside the window are then final.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
from array import array
from collections.abc import Callable, Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.llm.arrays import (
    counts_to_offsets,
    list_array,
    slice_by_weight,
    ragged_indices,
    release_memory,
)
from hiremart.llm.corpus import sanitize_text
from hiremart.llm.words import to_utf8_buffer

# The pre-tokenization pattern used to build the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_BYTES_PER_BATCH = 2**20
_TOKENS_PER_BATCH = 2**18
# Per-task cache budgets for text segments (whole words), boundary windows and half pieces.
_STRETCH_BYTES = 32 * 2**20
_WINDOW_BYTES = 24 * 2**20
_HALF_BYTES = 8 * 2**20
_BYTES_PER_ENTRY = 64
_MAX_SHORT_LENGTH = 64
_MAX_CHILDREN = 64

Encoding = tuple[bytes, ...]


class Tokenizer:
    """Byte-level BPE tokenizer. The ranked vocabulary must contain all 256 single bytes and is broadcast once."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = spark.sparkContext.broadcast(ranks)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | None = None) -> Tokenizer:
        """Load a file with one base64 token and rank per line, by default `DEFAULT_RANK_FILE` in `$TOKENIZER_DIR`."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            spark, {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def encode(self, text: Column, verify: bool = False) -> Column:
        """Encode text as token ids. Null yields an empty array, and special tokens are treated as ordinary text.

        With `verify`, the ids are decoded again and the job fails if the round trip does not reproduce the text.
        """
        ranks = self._ranks

        @F.arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab = _tokens_by_id(ranks.value)
            with closing(TreeEncoder(ranks.value)) as encoder:
                for texts in (batch.fill_null("") for batch in batches):
                    for chunk in slice_by_weight(
                        pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
                    ):
                        ids = encoder.ids(texts[chunk])
                        if verify and not _decode_token_lists(ids, vocab).equals(
                            texts[chunk].cast(pa.binary())
                        ):
                            raise RuntimeError(
                                "Token ids don't decode to their text. Do two tokens share a rank?"
                            )
                        yield ids

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. The result is null if the array is null or contains a null or unknown id."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab = _tokens_by_id(ranks.value)
            for id_lists in batches:
                for chunk in slice_by_weight(
                    id_lists.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_BATCH
                ):
                    yield _decode_token_lists(id_lists[chunk], vocab)

        return decode_ids(ids)


def tokenize(docs: DataFrame, tokenizer: Tokenizer, verify: bool = False) -> DataFrame:
    """Return `doc_id`, token `ids` and `n_tokens` for every row, including rows with a duplicate or null id.

    Texts are never truncated, and null text is treated as empty. Other columns are ignored regardless of their names.
    Empty input returns no rows.
    """
    encoded_df = docs.select(
        "doc_id", tokenizer.encode(sanitize_text(), verify).alias("ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


class _BoundedCache(dict):
    """Memoization cache that evicts all entries whenever it exceeds its byte budget."""

    def __init__(self, func: Callable, max_bytes: int) -> None:
        super().__init__()
        self._function = func
        self._budget = max_bytes
        self._spent = 0

    def __missing__(self, key: str | bytes) -> bytes | Encoding:
        result = self[key] = self._function(key)
        self._spent += sys.getsizeof(key) + sys.getsizeof(result) + _BYTES_PER_ENTRY
        if self._spent > self._budget:
            self.clear()
            self._spent = 0
        return result


class TreeEncoder:
    """Per-task BPE encoder. Subtrees repeat frequently in text, so recent results are cached."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._shared_token = dict(zip(ranks, ranks))
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._stretches = _BoundedCache(self._stretch_ids, _STRETCH_BYTES)
        self._windows, self._halves = _BoundedCache(
            self.merged, _WINDOW_BYTES
        ), _BoundedCache(self.encoding, _HALF_BYTES)

    def close(self) -> None:
        for cache in (self._stretches, self._windows, self._halves, self._shared_token):
            cache.clear()
        release_memory()

    def ids(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, encoding each distinct segment between safe split points only once."""
        data, offsets = to_utf8_buffer(texts)
        splits = _find_safe_split_points(data, offsets)
        segments = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        packed = list(
            map(
                self._stretches.__getitem__,
                segments.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        distinct = list_array(
            np.frombuffer(b"".join(packed), np.int32),
            counts_to_offsets(list(map(len, packed))) // 4,
        )
        segment_ids = distinct.take(segments.indices)
        return list_array(
            segment_ids.values,
            segment_ids.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )

    def encoding(self, data: bytes) -> Encoding:
        """Encode a piece, or part of one, by recursively halving it and joining the results."""
        if len(data) <= 3:
            return self._windows[data]
        middle = len(data) // 2
        encode = (
            self._halves.__getitem__ if middle < _MAX_SHORT_LENGTH else self.encoding
        )
        return self.join(encode(data[:middle]), encode(data[middle:]))

    def join(self, left: Encoding, right: Encoding) -> Encoding:
        """Combine two adjacent encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left + right
        window = self._windows[left[-1] + right[0]]
        n_left = n_right = 1
        while True:
            left_stable = n_left >= len(left) or self._holds(
                left[-n_left - 1], window[0]
            )
            right_stable = n_right >= len(right) or self._holds(
                window[-1], right[n_right]
            )
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right
            data = b"".join(left[-n_left:] + right[:n_right])
            window = (
                self._windows[data]
                if len(data) < _MAX_SHORT_LENGTH
                else self.merged(data)
            )

    def merged(self, data: bytes) -> Encoding:
        """Encode a window with standard BPE: apply the lowest-rank merge first, and the leftmost on ties."""
        get_rank, size = self._ranks.get, len(data)
        token_end = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        pairs = (
            (get_rank(data[pos : pos + 2]), pos, pos + 1, pos + 2)
            for pos in range(size - 1)
        )
        heap = [pair for pair in pairs if pair[0] is not None]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_end[start] != middle or token_end[middle] != end:
                continue
            token_end[start], token_end[middle], prev_start[end] = end, 0, start
            if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_start[start], start, end))
            if (
                end < size
                and (rank := get_rank(data[start : token_end[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, token_end[end]))
        return tuple(
            [
                self._shared_token[data[start:end]]
                for start, end in zip(range(size), token_end)
                if end
            ]
        )

    def _holds(self, first: bytes, second: bytes) -> bool:
        return self._windows[first + second] == (first, second)

    def _stretch_ids(self, segment: str) -> bytes:
        tokens: list[bytes] = []
        for piece in map(str.encode, self._pieces(segment)):
            tokens += (piece,) if piece in self._ranks else self.encoding(piece)
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries, plus offsets where the split pattern starts a piece regardless of wider context.

    A piece always starts at an ASCII non-letter that follows an ASCII letter. One also starts at a space or line feed
    that follows visible ASCII or a two-byte character from U+00C0 upward, none of which is whitespace.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    ends_letter_run = is_letter[1:-1] & ~is_letter[2:] & (data[2:] < 0x80)
    after_visible = ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (data[:-2] >= 0xC3)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[2:-1] = ends_letter_run | (
        after_visible & ((data[2:] == 0x20) | (data[2:] == 0x0A))
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-token lookup array. The last entry is a null sentinel for unknown ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


def _decode_token_lists(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    """Decode all id lists at once, concatenating tokens level by level until each list is reduced to one node."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    nodes = vocab.take(np.where((ids < 0) | (ids >= len(vocab)), len(vocab) - 1, ids))
    separator = pa.scalar(b"", pa.binary())
    while (lengths != 1).any():
        n_parents = np.maximum(-(-lengths // _MAX_CHILDREN), 1)
        list_index, position = ragged_indices(n_parents)
        starts = counts_to_offsets(lengths)[list_index] + position * _MAX_CHILDREN
        nodes = pc.binary_join(
            list_array(nodes, np.append(starts, len(nodes))), separator
        )
        lengths = n_parents
    return pc.if_else(id_lists.is_valid(), nodes, None)
