"""Quantised integer vectors. Their inner products are exact, so rankings are reproducible across machines."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremart.llm.arrays import ragged_indices


def quantise(embedding: Column, scale: int = 256) -> Column:
    """Return `floor(scale * x)` per component, or null if the vector is null or has a null or non-finite component."""
    all_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to `width`.

    Truncating to the other operand's width is safe, as the dropped components would be multiplied by zero.
    """
    row, column = ragged_indices(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = column < width
    matrix[row[in_bounds], column[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, in float64 if all partial sums fit in 53 bits, else in Python ints clipped to int64."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < 2**53
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -(2**63), 2**63 - 1
    ).astype(np.int64)
