"""Range predicates that let a Parquet scan skip files and pages using min/max statistics."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RANGES = 32


def covering_ranges(
    keys: Iterable[int], max_ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return at most `max_ranges` inclusive ranges that cover all keys and as few other values as possible."""
    keys = sorted(set(keys))
    gap_indices = [i for i in range(1, len(keys)) if keys[i] - keys[i - 1] > 1]
    split_indices = sorted(gap_indices, key=lambda i: keys[i - 1] - keys[i])[
        : max_ranges - 1
    ]
    return [
        (keys[start], keys[end - 1])
        for start, end in pairwise(sorted({0, *split_indices, len(keys)}))
    ]


def key_range_predicate(column: str, keys: Iterable[int]) -> Column:
    """Build a range predicate that matches all keys and few other values.

    With a plain IN list, Parquet would skip pages using only the list's minimum and maximum.
    """
    conditions = (
        f"({column} >= {lower} AND {column} <= {upper})"
        for lower, upper in covering_ranges(keys)
    )
    return F.expr(" OR ".join(conditions) or "false")
