"""Detect skewed keys in cleaned tables that need salting in joins."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Row

from hiremart.cleaning.definitions import SOURCE_BY_CLEAN_TABLE
from hiremart.cleaning.lanes import BYTES_PER_TASK
from hiremart.operators.skew import crowded_keys, estimate_size_bytes
from hiremart.tables import Tables


def get_skewed_keys(tables: Tables, name: str, *keys: str) -> list[Row]:
    """Return the skewed values of the key columns, computed once per build. Empty if the table fits in one task."""
    return tables.measured(_SkewedKeySearch(name, keys))


class _SkewedKeySearch(NamedTuple):
    name: str
    keys: tuple[str, ...]

    def __call__(self, tables: Tables) -> list[Row]:
        stored_df = tables.get(
            self.name
            if tables.is_stored(self.name)
            else SOURCE_BY_CLEAN_TABLE[self.name]
        )
        if estimate_size_bytes(stored_df) <= BYTES_PER_TASK:
            return []
        return crowded_keys(tables.get(self.name, *self.keys), self.keys)
