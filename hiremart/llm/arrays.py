"""NumPy and Arrow helpers for code that runs on the executors.

Ragged arrays are stored as flat `values` with `offsets`: sequence i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**19


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence lengths, return each element's sequence index and its position within that sequence."""
    sequence_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        sequence_idx,
        np.arange(len(sequence_idx)) - counts_to_offsets(counts)[sequence_idx],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and for rows that differ from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight is at most `limit` plus the weight of their first element."""
    split_points = np.flatnonzero(
        run_starts(np.cumsum(weights, dtype=np.int64) // limit)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*split_points.tolist(), len(weights)])
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, sized so that their working arrays fit in the CPU cache."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks using `iter_text_slices`."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            yield batch[text_slice]
    release_memory()


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[dict[str, np.ndarray]]:
    """Rechunk batches sorted by `key` so that no group is split, yielding each chunk as a dict of column arrays."""
    buffer: list[pa.RecordBatch] = []

    def buffer_to_arrays() -> dict[str, np.ndarray]:
        table = pa.Table.from_batches(buffer)
        return {name: table[name].to_numpy() for name in table.column_names}

    for batch in filter(len, batches):
        last_group_start = int(np.flatnonzero(run_starts(batch[key].to_numpy()))[-1])
        if last_group_start:
            buffer.append(batch[:last_group_start])
            yield buffer_to_arrays()
            buffer.clear()
        buffer.append(batch[last_group_start:])
    if buffer:
        yield buffer_to_arrays()
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers outlive their tasks and would otherwise hold it while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
