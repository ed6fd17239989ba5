"""Resolve tables by name, reading them from storage if materialised and otherwise deriving them from their inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from hiremart.settings import Settings

Figure = TypeVar("Figure")

# The partition column of stored fact tables and the bucket column of the stored event log. They are not part of
# any table's logical schema and are read only when explicitly requested.
YEAR, LANE = "year", "lane"


@dataclass(frozen=True)
class RequiredColumns:
    """The columns requested by a caller. An empty tuple means all columns.

    Spark prunes unused columns, but it cannot eliminate an unused left join because it does not know
    that the right side's join key is unique. Table definitions use this class to skip such joins.
    """

    columns: tuple[str, ...] = ()

    def __call__(self, *names: str) -> bool:
        return bool(self.among(names))

    def among(self, names: Iterable[str]) -> list[str]:
        return [name for name in names if not self.columns or name in self.columns]

    def finish(
        self,
        rows: DataFrame,
        output_columns: Iterable[str],
        **derived: Callable[[], Column],
    ) -> DataFrame:
        """Add the requested `derived` columns, and select `output_columns` if the whole table was requested."""
        if requested := self.among(derived):
            rows = rows.withColumns({name: derived[name]() for name in requested})
        return rows if self.columns else rows.selectExpr(*output_columns)


Reader = Callable[[], DataFrame]
Definition = Callable[["Tables", RequiredColumns], DataFrame]


class Tables:
    """A single catalog of raw sources, cleaned tables and star schema tables.

    The same report can run against raw exports, a built warehouse or a published export,
    computing only the tables that have not been materialised.
    """

    def __init__(
        self,
        spark: SparkSession,
        readers: Mapping[str, Reader],
        definitions: Mapping[str, Definition],
        settings: Settings,
        stats_cache: dict[Callable, Any] | None = None,
        summaries: Mapping[str, Reader] | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self._stored = dict(readers)
        self._definitions = definitions
        self._figures = {} if stats_cache is None else stats_cache
        self._summaries = {
            name: cache(reader) for name, reader in (summaries or {}).items()
        }
        self._files: dict[str, DataFrame] = {}
        self._plans: dict[tuple[str, tuple[str, ...]], DataFrame] = {}

    def get(self, name: str, *columns: str) -> DataFrame:
        """Return a table, optionally projected to the given columns."""
        columns = tuple(dict.fromkeys(columns))
        if (name, columns) not in self._plans:
            self._plans[name, columns] = self._plan(name, columns)
        return self._plans[name, columns]

    def is_stored(self, name: str) -> bool:
        return name in self._stored

    def is_stored_with(self, name: str, column: str) -> bool:
        return self.is_stored(name) and column in self._read(name).columns

    def summary(self, name: str) -> DataFrame | None:
        """Return the named summary table aggregated from exactly these tables, or None if there is none."""
        return self._summaries[name]() if name in self._summaries else None

    def measured(self, compute_stat: Callable[[Tables], Figure]) -> Figure:
        """Return a statistic used for query planning, such as a row count. It is computed once and cached."""
        if compute_stat not in self._figures:
            self._figures[compute_stat] = compute_stat(self)
        return self._figures[compute_stat]

    def building(self, name: str, sibling_readers: Mapping[str, Reader]) -> Tables:
        """Return the catalog for one build job: it recomputes `name`, reads sibling tables and shares cached statistics."""
        readers = {
            table_name: reader
            for table_name, reader in {**self._stored, **sibling_readers}.items()
            if table_name != name
        }
        return Tables(
            self.spark, readers, self._definitions, self.settings, self._figures
        )

    def with_stored(self, readers: Mapping[str, Reader]) -> Tables:
        """Return a copy that reads the given tables instead of deriving them."""
        return Tables(
            self.spark, {**self._stored, **readers}, self._definitions, self.settings
        )

    def without_stored(self, *names: str) -> Tables:
        """Return a copy that recomputes the named tables even if they are stored."""
        readers = {
            name: reader for name, reader in self._stored.items() if name not in names
        }
        return Tables(self.spark, readers, self._definitions, self.settings)

    def with_summaries(self, summaries: Mapping[str, Reader]) -> Tables:
        """Return a copy with summary tables attached. Later copies that replace a table drop the summaries."""
        return Tables(
            self.spark,
            self._stored,
            self._definitions,
            self.settings,
            self._figures,
            summaries,
        )

    def register_views(self, *names: str) -> None:
        """Register the named tables as temporary views for `spark.sql`."""
        for name in names:
            self.get(name).createOrReplaceTempView(name)

    def _read(self, name: str) -> DataFrame:
        if name not in self._files:
            self._files[name] = self._stored[name]()
        return self._files[name]

    def _plan(self, name: str, columns: tuple[str, ...]) -> DataFrame:
        if name in self._stored:
            df = self._read(name) if columns else self._read(name).drop(YEAR, LANE)
        elif name in self._definitions:
            df = self._definitions[name](self, RequiredColumns(columns))
        else:
            raise LookupError(
                f"Table {name!r} is not stored here and cannot be derived."
            )
        return df.selectExpr(*columns) if columns else df
